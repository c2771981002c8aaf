"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries.

A file holds the ids of consecutive documents as one array.  Where each document starts is
a rising sequence of numbers; Elias-Fano coding stores it in about 2 + log2(mean length)
bits per document and still answers "where does document i start" directly, so no table
of 64-bit offsets is needed.  The document ids, rising as well, are stored the same way.

Layout, all little-endian: 8 bytes ``TOKENEF1``; six u64: documents without an id (they
come first), documents with one, number of ids, bytes per token id, length of the boundary
block, length of the id block; the lowest document id as i64; the two blocks; the token ids.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.tokenizer import TextEncoder, vocabulary_path
from shoplytics.session import Scratch, work_dir
from shoplytics.sources.tables import table_path

MAGIC = b"TOKENEF1"
_HEADER = struct.Struct("<8s6Qq")
END_ID = 0
#: A task starts a new file after this many ids (16 MB of two-byte ids).
FILE_IDS = 8_000_000

MANIFEST = "path string, first_id long, last_id long, part int, documents long, ids long"


class EliasFano:
    """A non-decreasing sequence of unsigned numbers in near-minimal space.

    The low bits of each value are stored as they are; the high bits as a bit vector whose
    i-th one stands at position (high part of value i) + i.  Every 256th position of a one
    is sampled, so ``select`` reads only a short stretch of the vector.
    """

    SAMPLE = 256
    _HEAD = struct.Struct("<4Q")

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max((top // n).bit_length() - 1, 0) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), ones[::cls.SAMPLE].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = self._HEAD.pack(self.n, self.low_bits, len(self.low), len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> EliasFano:
        n, low_bits, low, high = cls._HEAD.unpack_from(data)
        at = cls._HEAD.size
        return cls(n, low_bits, np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low),
                   np.frombuffer(data, "<u4", -(-n // cls.SAMPLE), at + low + high))

    def _low_parts(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, dtype=np.uint64)
        begin, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[begin // 8:-(-end // 8)], bitorder="little")[begin % 8:][:end - begin]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(-1, self.low_bits).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """The i-th value."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        begin = int(self.samples[i // self.SAMPLE])
        left = i % self.SAMPLE
        byte = begin // 8
        skip = begin % 8
        while True:  # a few hundred bytes at most, unless values jump
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 256], bitorder="little")[skip:])
            if left < len(ones):
                position = byte * 8 + skip + int(ones[left])
                return (position - i << self.low_bits) + int(self._low_parts(i, i + 1)[0])
            left -= len(ones)
            byte, skip = byte + 256, 0

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        return (ones.astype(np.uint64) << np.uint64(self.low_bits)) + self._low_parts(0, self.n)


def encode_file(doc_ids: list[int | None], texts_ids: list[bytes]) -> bytes:
    """One file from the ids (32-bit, as bytes) of documents in ascending order, null ids first."""
    ids = np.frombuffer(b"".join(texts_ids), dtype="<u4")
    width = 2 if len(ids) == 0 or int(ids.max()) < 1 << 16 else 4
    ends = np.cumsum([len(x) // 4 for x in texts_ids], dtype=np.int64)
    boundaries = EliasFano.encode(ends).to_bytes()
    named = np.array([x for x in doc_ids if x is not None], dtype=np.int64)
    lowest = int(named[0]) if len(named) else 0
    names = EliasFano.encode(named.view(np.uint64) - np.uint64(lowest & (1 << 64) - 1)).to_bytes()
    head = _HEADER.pack(MAGIC, len(doc_ids) - len(named), len(named), len(ids), width, len(boundaries), len(names), lowest)
    return head + boundaries + names + ids.astype(f"<u{width}").tobytes()


class TokenFile:
    """Reads a token-id file held in memory."""

    def __init__(self, data: bytes):
        view = memoryview(data)
        magic, unnamed, named, self.n_ids, width, boundaries, names, lowest = _HEADER.unpack_from(view)
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        at = _HEADER.size
        self._ends = EliasFano.from_bytes(view[at:at + boundaries])
        self._names = EliasFano.from_bytes(view[at + boundaries:at + boundaries + names])
        self._unnamed, self._lowest = unnamed, lowest
        self._ids = np.frombuffer(view, f"<u{width}", self.n_ids, at + boundaries + names)
        self.documents = unnamed + named

    def doc_ids(self) -> list[int | None]:
        names = (self._names.values() + np.uint64(self._lowest & (1 << 64) - 1)).view(np.int64)
        return [None] * self._unnamed + names.tolist()

    def boundaries(self) -> np.ndarray:
        """Where each document starts, and the number of all ids."""
        return np.concatenate([[0], self._ends.values().astype(np.int64)])

    def ids(self, i: int) -> np.ndarray:
        """The token ids of the i-th document."""
        return self._ids[self._ends.select(i - 1) if i else 0:self._ends.select(i)]

    def slice(self, start: int, end: int) -> np.ndarray:
        return self._ids[start:end]


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, file_ids: int = FILE_IDS, vocabulary: str | None = None) -> DataFrame:
    """Encode all texts and write them in ascending id order; returns the list of files.

    Tasks write through the file system that ``folder`` names.  Only files in the returned
    list count: a retried task writes new files and its first ones are never listed, so
    evaluate the list once and save it.  A null text is a document that holds only
    ``end_id``; rows without an id come first; rows that share an id stand together.
    """
    model = Path(vocabulary_path(vocabulary)).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(model)
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        names: list[int | None] = []
        texts: list[bytes] = []
        held = part = 0

        def flush() -> pa.RecordBatch:
            path = f"{base}/{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(path) as out:
                out.write(encode_file(names, texts))
            row = [path, names[0], names[-1], part, len(names), held]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                names=["path", "first_id", "last_id", "part", "documents", "ids"])

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                names.append(name)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= file_ids:
                    yield flush()
                    names, texts, held, part = [], [], 0, part + 1
        if names:
            yield flush()

    def prepare() -> None:
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)

    prepare()
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, MANIFEST))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the listed files.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (checksum of its ids as little-endian unsigned 32-bit integers).
    """
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), F.col("last_id").asc_nulls_first(),
                            "part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file of several megabytes, so this window stays small
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_stream(path) as source:
                    tokens = TokenFile(source.read())
                bounds = tokens.boundaries()
                sums = [zlib.crc32(tokens.slice(a, b).astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.doc_ids(), pa.int64()), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (placed.repartition(max(files.count(), 1), "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token-id files and list what the files hold per document."""
    folder = work_dir(spark, "token-files")
    if "://" not in folder and not folder.startswith("file:"):
        folder = Path(folder).absolute().as_uri()
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    with Scratch(spark, "token-file-list") as scratch:
        files = scratch.save(write_token_files(docs, folder), keep=True)
    return read_token_files(files, folder)
