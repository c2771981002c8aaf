"""Benchmark decontamination: find test questions and answers inside training texts.

Every run of ten consecutive words of a benchmark item is one pattern.  All patterns form
one Aho-Corasick automaton, which reads each normalised text once and reports every
occurrence; matched words are mapped back to character positions of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.sources.tables import table_path

WINDOW = 10
#: Patterns in one automaton (roughly 1 kB each).  More patterns are searched in several
#: passes over the texts, so a task's memory does not grow with the benchmark.
PATTERNS_PER_PASS = 50_000

#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
_NORMALISE = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                   for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = "n_words long, hits array<struct<first:int,last:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; null has none."""
    return (text or "").encode("utf-8", "replace").translate(_NORMALISE).split()


def item_windows(items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> dict[bytes, set[str]]:
    """Each run of ``window`` words of the items with the ids of the items it stands in.

    An item of fewer words, but not none, is one run.
    """
    found: dict[bytes, set[str]] = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for k in range(max(len(words) - window, 0) + 1 if words else 0):
            found[b" ".join(words[k:k + window])].add("" if item_id is None else str(item_id))
    return found


def _automaton(patterns: list[tuple[bytes, list[str]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, ids in patterns:
        # the spaces around a pattern make it match whole words only
        automaton.add_word(f" {pattern.decode('latin-1')} ", (pattern.count(b" ") + 1, ids))
    automaton.make_automaton()
    return automaton


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged


def _passes(benchmark: DataFrame, window: int, patterns_per_pass: int) -> list[list[tuple[bytes, list[str]]]]:
    """The benchmark's patterns, in portions for one automaton each; at least one portion."""
    rows = ((row.item_id, row.text) for row in benchmark.select("item_id", "text").toLocalIterator())
    patterns = [(pattern, sorted(ids)) for pattern, ids in sorted(item_windows(rows, window).items())]
    return [patterns[k:k + patterns_per_pass] for k in range(0, max(len(patterns), 1), patterns_per_pass)]


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               window: int = WINDOW, patterns_per_pass: int = PATTERNS_PER_PASS) -> DataFrame:
    """Search all texts for runs of ``window`` words of any benchmark item.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (sorted ids of the items found) and ``spans`` (half-open character
    ranges of the original text that the occurrences cover).  Null and empty texts have no
    words and no hits; a repeated row is judged each time.  Of ``docs`` only the id and the
    text are read, so other columns may have any name.  ``benchmark`` has ``item_id`` and
    ``text``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.lit(None).cast("long").alias("n_words"),
                        F.lit(None).cast("array<struct<first:int,last:int>>").alias("hits"),
                        F.lit(None).cast("array<string>").alias("items"))
    for part in _passes(benchmark, window, patterns_per_pass):
        found = found.mapInArrow(_search(part), f"id {id_type}, text string, {HITS}")
    located = found.mapInArrow(_locate, f"id {id_type}, n_words long, n_hit long, items array<string>, "
                                        "spans array<struct<start:int,end:int>>")
    return located.withColumnRenamed("id", id_col)


def _search(patterns: list[tuple[bytes, list[str]]]):
    """One pass over the texts; hits of earlier passes are kept."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(patterns) if patterns else None
        for batch in batches:
            counts, hits, items = [], [], []
            before = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist())
            for text, (old_hits, old_items) in zip(batch.column("text").to_pylist(), before):
                words = words_of(text)
                counts.append(len(words))
                matches = []
                if automaton is not None and words:
                    line = f" {b' '.join(words).decode('latin-1')} "
                    matches = list(automaton.iter(line))
                if matches:
                    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
                    ends = np.searchsorted(spaces, [end for end, _ in matches])
                    spans = [(int(e) - n, int(e) - 1) for e, (_, (n, _)) in zip(ends, matches)]
                    spans += [(h["first"], h["last"]) for h in old_hits or []]
                    hits.append([{"first": a, "last": b} for a, b in _merge(spans)])
                    items.append(sorted({i for _, (_, ids) in matches for i in ids} | set(old_items or [])))
                else:
                    hits.append(old_hits)
                    items.append(old_items)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), pa.array(counts, pa.int64()),
                 pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                 pa.array(items, pa.list_(pa.string()))], names=["id", "text", "n_words", "hits", "items"])

    return search


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn word positions into character ranges of the original text."""
    for batch in batches:
        n_hit, spans, items = [], [], []
        for text, hits, found in zip(batch.column("text"), batch.column("hits").to_pylist(),
                                     batch.column("items").to_pylist()):
            items.append(found or [])
            n_hit.append(sum(h["last"] - h["first"] + 1 for h in hits or []))
            if hits:
                places = [m.span() for m in _WORD.finditer(text.as_py())]
                spans.append([{"start": places[h["first"]][0], "end": places[h["last"]][1]} for h in hits])
            else:
                spans.append([])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("n_words"), pa.array(n_hit, pa.int64()),
             pa.array(items, pa.list_(pa.string())),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            names=["id", "n_words", "n_hit", "items", "spans"])


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                    patterns_per_pass: int = PATTERNS_PER_PASS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no run of words of any item."""
    for part in _passes(benchmark, window, patterns_per_pass):
        docs = docs.mapInArrow(_without(part), docs.schema)
    return docs


def _without(patterns: list[tuple[bytes, list[str]]]):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(patterns) if patterns else None
        for batch in batches:
            lines = (f" {b' '.join(words_of(text)).decode('latin-1')} " for text in batch.column("text").to_pylist())
            yield batch.filter(pa.array([automaton is None or next(automaton.iter(line), None) is None for line in lines], pa.bool_()))

    return choose


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats ten-word runs of the benchmark."""
    found = find_items(spark.read.parquet(table_path(data_dir, "documents")),
                       spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
