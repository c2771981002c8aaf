"""Readers for comma-separated text deliveries.

``read_delimited`` mirrors a plain line split: lines equal to the header are dropped,
trailing empty fields do not count, and only lines with the exact field count are kept.
``read_csv`` is the CSV reader with a declared schema (quotes, NULL for empty fields).
``in_file_order`` numbers the rows of any reader as they stand in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.functions import lines as L
from shoplytics.session import Scratch


def read_delimited(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...],
                   header: str | None = None) -> DataFrame:
    """Lines of text files split on commas into string columns ``columns``.

    Lines equal to ``header`` (default: the column names joined by commas) are dropped;
    after one trailing carriage return and the trailing empty fields are removed, a line
    must have exactly ``len(columns)`` fields.  Fields stay untrimmed text.
    """
    header = header if header is not None else ",".join(columns)
    raw = spark.read.text(path)
    return delimited_fields(raw, "value", columns, header)


def delimited_fields(df: DataFrame, line_col: str, columns, header: str,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Split ``line_col`` as ``read_delimited`` does, keeping the ``keep`` columns."""
    body = L.strip_cr(F.col(line_col))
    parts = L.split_fields(body)
    out = df.where((body != F.lit(header)) & (F.size(parts) == len(columns)))
    return out.select(*keep, *[F.get(parts, i).alias(c) for i, c in enumerate(columns)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, strict: bool = False) -> DataFrame:
    """Headered CSV.  With a schema nothing is inferred; empty fields become NULL.

    With ``strict`` a header that differs from the schema and values that do not fit their
    type are errors; otherwise such values become NULL.
    """
    reader = spark.read.option("header", header).option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if strict:
        reader = reader.option("enforceSchema", False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def in_file_order(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows``, straight from a file reader, with their places in the files.

    Adds ``file_name``, ``file_row`` (from 1 in each file) and ``row`` (from 1 over all files, in
    the order of their paths); both have no gaps.  Large files are read in splits by many tasks:
    rows are first numbered within their split, and a table of one row per split (some 128 MB of
    input) says how many rows come before it.  The rows are saved in ``scratch``.
    """
    placed = scratch.save(rows.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_name").alias("file_name"),
                                      F.col("_metadata.file_block_start").alias("__start"), F.monotonically_increasing_id().alias("__place")))
    splits = placed.groupBy("__path", "__start").agg(F.min("__place").alias("__first"), F.count("*").alias("__n"))
    over_files, in_file = Window.orderBy("__path", "__start"), Window.partitionBy("__path").orderBy("__start")
    shifts = splits.select("__path", "__start", *[(F.sum("__n").over(w) - F.col("__n") - F.col("__first") + 1).alias(name)
                                                  for w, name in ((over_files, "__before"), (in_file, "__in_file"))])
    return (placed.join(F.broadcast(shifts), ["__path", "__start"])  # so the rows are not shuffled
            .select(*rows.columns, "file_name", (F.col("__place") + F.col("__in_file")).alias("file_row"), (F.col("__place") + F.col("__before")).alias("row")))
