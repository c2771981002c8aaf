"""Import of the shop's original files into the typed tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.schemas import LOG_LINES, TABLES
from shoplytics.session import Scratch, work_dir
from shoplytics.sources.tables import conform, read_table, table_path
from shoplytics.sources.text import in_file_order, read_csv

#: Per table: the column that holds a row's place in its file, or None where order has no meaning.
CSV_TABLES = {"user_log": "log_seq", "user_info": None, "train_pairs": "pair_seq", "test_pairs": "pair_seq"}


def import_csv_table(spark: SparkSession, path: str, name: str, out_dir: str) -> None:
    """Write the CSV file (or folder of CSV files, in the order of their names) as table ``name``.

    The header must name the table's columns.  Empty fields become NULL, days lose their
    leading zero, repeated rows stay.  The sequence column counts the rows in file order from 1.
    """
    schema, place = TABLES[name], CSV_TABLES[name]
    rows = read_csv(spark, path, T.StructType([f for f in schema.fields if f.name != place]), strict=True)
    with Scratch(spark, f"import-{name}") as scratch:
        if place:
            rows = in_file_order(rows, scratch).withColumnRenamed("row", place)
        conform(rows, schema).write.mode("errorifexists").parquet(table_path(out_dir, name))


def import_csv_files(spark: SparkSession, data_dir: str, out_dir: str | None = None, files: dict[str, str] | None = None) -> DataFrame:
    """Import the log, profiles and pairs from ``<table>.csv`` files; returns the imported log.

    ``files`` gives other file names per table.  The tables are written under ``out_dir``, which
    is then the data folder of the other jobs; existing tables are never overwritten.
    """
    out_dir = out_dir or work_dir(spark, "imported")
    names = {name: f"{name}.csv" for name in CSV_TABLES} | (files or {})
    for name in CSV_TABLES:
        import_csv_table(spark, f"{data_dir.rstrip('/')}/{names[name]}", name, out_dir)
    return read_table(spark, out_dir, "user_log")


def import_log_files(spark: SparkSession, data_dir: str, out_dir: str | None = None, pattern: str = "*") -> DataFrame:
    """Import raw log deliveries, one text file each, as ``log_lines``; returns that table.

    Every line is kept as it is, headers and a trailing carriage return included, with its file,
    its number there and its place over all files in the order of their names.
    """
    out_dir = out_dir or work_dir(spark, "imported")
    lines = spark.read.option("lineSep", "\n").text(f"{data_dir.rstrip('/')}/{pattern}").withColumnRenamed("value", "line")
    with Scratch(spark, "import-lines") as scratch:
        numbered = in_file_order(lines, scratch).select(F.col("row").alias("line_seq"), "file_name", F.col("file_row").alias("line_no"), "line")
        conform(numbered, LOG_LINES).write.mode("errorifexists").parquet(table_path(out_dir, "log_lines"))
    return read_table(spark, out_dir, "log_lines")
