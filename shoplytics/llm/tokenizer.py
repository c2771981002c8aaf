"""Encoding whole texts with a byte-level BPE vocabulary.

Byte-level BPE never merges across the boundary between a non-space character and the
single space that starts the next word, so a text's ids are the ids of its
space-separated pieces in order.  Natural text repeats its words, so each Python worker
keeps the ids of pieces it has met and only runs the BPE merges on new ones.  A text that
holds one of the vocabulary's added tokens, which may span pieces, is encoded whole.  The
ids are exactly those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable

from tokenizers import Tokenizer

#: Remembered pieces per Python worker (about 220 bytes each); beyond it memory starts anew.
CACHED_PIECES = 1_000_000
#: Longer pieces are rarely met again and are not remembered.
CACHED_PIECE_CHARS = 40

VOCABULARY = "byte_bpe_50k.json"

#: A space with white space on either side belongs to a longer run and is no boundary.
_IRREGULAR = re.compile(r"\s | \s|\A | \Z")
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
#: A plain Latin word with full stops or commas: two units for the merges.
_PLAIN = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([.,]*)")


def _byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the others for U+0100 onwards in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(0x100 + k) for k, b in enumerate(hidden)}


_CHARACTERS = _byte_characters()


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the default file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering frequent pieces.

    An added token inside a text, such as ``<|endoftext|>``, has its own id.
    """

    _shared: dict[str, TextEncoder] = {}

    def __init__(self, vocabulary_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._merges = self._tokenizer.model
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, vocabulary_json: str) -> TextEncoder:
        """One encoder per Python worker process, so pieces are remembered across tasks."""
        encoder = cls._shared.get(vocabulary_json)
        if encoder is None:
            encoder = cls._shared[vocabulary_json] = cls(vocabulary_json)
        return encoder

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as bytes; null counts as empty.

        The first piece of a text has no space before it and is encoded apart; all others are
        looked up without the space that each of them has.
        """
        known = self._known
        if len(known) > CACHED_PIECES:
            known.clear()
        encoded = []
        for text in texts:
            text = text or ""
            if any(token in text for token in self._added):
                encoded.append(_packed(self._tokenizer.encode(text, add_special_tokens=False).ids))
                continue
            pieces = _BOUNDARY.split(text) if _IRREGULAR.search(text) else text.split(" ")
            first = self._ids(pieces.pop(0))
            found = list(map(known.get, pieces))
            if None in found:
                for k, ids in enumerate(found):
                    if ids is None:
                        found[k] = self._learn(pieces[k])
            encoded.append(first + b"".join(found))
        return encoded

    def _learn(self, piece: str) -> bytes:
        ids = self._known.get(piece)  # it may repeat within its text
        if ids is None:
            ids = self._ids(" " + piece)
            if len(piece) <= CACHED_PIECE_CHARS:
                self._known[piece] = ids
        return ids

    def _ids(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece, 1) if piece[:1] == " " else None
        if plain:
            word = plain[1] if piece.isascii() else plain[1].encode().decode("latin-1").translate(_CHARACTERS)
            units = [_CHARACTERS[0x20] + word, plain[2]] if plain[2] else [_CHARACTERS[0x20] + word]
        else:
            units = [unit for unit, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(piece)]
        return _packed([token.id for unit in units for token in self._merges.tokenize(unit)])
