"""Packing tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces and one shorter first piece; the
pieces are then placed by the sum-of-squares rule: put each one where the sum, over all
residual gaps, of the squared number of open sequences with that gap becomes smallest.
The rule keeps gaps of many sizes available, so later pieces nearly always find one that
they fill.  Pieces are dealt at random into groups of bounded size that tasks pack on their
own; a group leaves only a handful of sequences partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.tokenizer import TextEncoder, vocabulary_path
from shoplytics.session import Scratch
from shoplytics.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Pieces that one task packs together on average.
GROUP_PIECES = 8192


def document_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                    vocabulary: str | None = None) -> DataFrame:
    """Encode every text, append ``end_id`` and cut what is longer than a sequence.

    One row per piece: the id, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids_crc32`` (checksum of its ids as little-endian 32-bit
    integers).  A null text counts as empty and is one piece that holds the end id.
    """
    model = Path(vocabulary_path(vocabulary)).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(model)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids += end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % sequence_tokens + 1
                piece = 0
                while start < total:
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(memoryview(ids)[4 * start:4 * stop]))
                    start, stop, piece = stop, stop + sequence_tokens, piece + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_col))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed one after another, longest first.

    A new sequence is begun only when no open one has room.
    """
    bins = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    open_bins = np.zeros(capacity + 1, dtype=np.int64)  # by gap; full ones are not open
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for k in np.argsort(-lengths, kind="stable"):
        size = int(lengths[k])
        room = open_bins[size:capacity] > 0
        if room.any():
            # moving one sequence from gap g to gap g - size changes the sum by this much
            change = 2 * (open_bins[:capacity - size] - open_bins[size:capacity]) + 2
            change[0] = 1 - 2 * open_bins[size]  # filled up: nothing is added elsewhere
            gap = size + int(np.where(room, change, np.iinfo(np.int64).max).argmin())
            chosen = by_gap[gap].pop()
            open_bins[gap] -= 1
        else:
            gap, chosen, made = capacity, made, made + 1
        bins[k], offsets[k] = chosen, capacity - gap
        if gap > size:
            by_gap[gap - size].append(chosen)
            open_bins[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, groups: int, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (which has ``length``).

    No sequence holds more than ``sequence_tokens`` and none has a gap before its end.
    ``groups`` should be about the number of pieces / 8192.
    """
    columns = pieces.columns

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = sum_of_squares(group["length"].to_numpy(), sequence_tokens)
        return group[columns].assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode and pack all documents (``doc_id``, ``text``); an empty table gives no rows."""
    with Scratch(spark, "packing") as scratch:
        pieces = scratch.save(document_pieces(docs, sequence_tokens=sequence_tokens), keep=True)
    return pack(pieces, max(1, pieces.count() // GROUP_PIECES), sequence_tokens)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 1024 tokens."""
    return packed_documents(spark, spark.read.parquet(table_path(data_dir, "documents")))
