"""Token counts: an exact histogram of encoded document lengths.

One pass encodes every text and keeps only (length, documents) pairs, which are summed
per length.  Suffix sums over that small table then answer, for every context limit at
once, how many documents exceed it and how many tokens remain when texts are cut there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.tokenizer import TextEncoder, vocabulary_path
from shoplytics.session import Scratch
from shoplytics.sources.tables import table_path

#: Lengths are summed within blocks of this many, so that no window spans all lengths.
BLOCK = 1024


def length_histogram(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Number of documents per encoded length: ``n_tokens``, ``documents``.

    A null or empty text has length 0; repeated rows count each time; an empty table gives
    no rows.  Other columns of ``docs`` are not read.
    """
    model = Path(vocabulary_path(vocabulary)).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(model)
        for batch in batches:
            lengths = [len(ids) // 4 for ids in encoder.encode(batch.column(0).to_pylist())]
            values, documents = np.unique(np.array(lengths, dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(documents.astype(np.int64))],
                                             names=["n_tokens", "documents"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "n_tokens long, documents long")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit, what the corpus holds.

    Columns: ``n_tokens`` (the limit), ``documents`` of exactly that length,
    ``documents_longer``, ``tokens`` in the documents of that length, ``tokens_truncated``
    (total when every text is cut at the limit) and ``share_fitting`` (share of documents
    that fit, so the q-quantile is the smallest limit with a share of at least q).
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn(
        "tokens", F.col("n_tokens") * F.col("documents"))
    # one row per block of lengths: at most the longest text / 1024 rows
    up = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    blocks = blocks.select("block",
                           F.coalesce(F.sum("d").over(up), F.lit(0)).alias("documents_before"),
                           F.coalesce(F.sum("t").over(up), F.lit(0)).alias("tokens_before"),
                           F.sum("d").over(everything).alias("all_documents"))
    within = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.col("documents_before") + F.sum("documents").over(within)
    held = F.col("tokens_before") + F.sum("tokens").over(within)
    longer = F.col("all_documents") - F.col("documents_fitting")
    return (rows.join(blocks, "block")
            .withColumns({"documents_fitting": fitting, "tokens_fitting": held})
            .select("n_tokens", "documents", longer.alias("documents_longer"), "tokens",
                    (F.col("tokens_fitting") + F.col("n_tokens") * longer).alias("tokens_truncated"),
                    (F.col("documents_fitting") / F.col("all_documents")).alias("share_fitting")))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> dict[int, int]:
    """Total tokens when every text is cut at each of ``limits``; any limits, one pass."""
    if not limits:
        return {}
    row = histogram.agg(*[F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("documents")), F.lit(0))
                          .alias(f"l{k}") for k, limit in enumerate(limits)]).first()
    return {limit: row[f"l{k}"] for k, limit in enumerate(limits)}


def document_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all ``documents`` for every context limit that a document's length marks."""
    with Scratch(spark, "lengths") as scratch:  # the totals read the histogram twice
        histogram = scratch.save(length_histogram(spark.read.parquet(table_path(data_dir, "documents"))), keep=True)
    return context_totals(histogram)
