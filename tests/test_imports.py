"""Import of original files: row numbers over splits, types, and jobs on the imported tables."""

import os

import pytest
from pyspark.sql import functions as F

from shoplytics.plans.imports import CSV_TABLES, import_csv_files, import_log_files
from shoplytics.session import Scratch
from shoplytics.sources.text import in_file_order, read_csv
from shoplytics.plans.lines import parse_log_lines
from shoplytics.plans.rankings import hot_items, hot_items_dedup, young_merchants
from shoplytics.schemas import LOG_HEADER, TABLES

HEADERS = {name: ",".join(f.name for f in TABLES[name].fields if f.name != place) for name, place in CSV_TABLES.items()}


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rows_are_numbered_over_splits_and_files(spark, scratch, small_splits):
    # made-up rows; the user id says where a row stands
    rows = [f"{i},{i % 7 or ''},5,9,,{'0511' if i % 2 else '1111'},{i % 4}" for i in range(1, 401)]
    _write(scratch, "user_log.csv/part-1.csv", [HEADERS["user_log"], *rows[:250]])
    _write(scratch, "user_log.csv/part-2.csv", [HEADERS["user_log"]])
    _write(scratch, "user_log.csv/part-3.csv", [HEADERS["user_log"], *rows[250:]])
    _write(scratch, "user_info.csv", [HEADERS["user_info"], "1,2,", "1,2,", ",,1"])
    _write(scratch, "train_pairs.csv", [HEADERS["train_pairs"], "7,9,1", "3,9,0"])
    _write(scratch, "scores.csv", [HEADERS["test_pairs"], "5,9,", "5,8,0.25"])
    out = os.path.join(scratch, "tables")
    log = import_csv_files(spark, scratch, out, files={"test_pairs": "scores.csv"})
    assert [f.dataType for f in log.schema] == [f.dataType for f in TABLES["user_log"]]
    got = log.orderBy("log_seq").collect()
    assert [(r.log_seq, r.user_id, r.item_id, r.brand_id, r.time_stamp) for r in got] == [
        (i, i, i % 7 or None, None, 511 if i % 2 else 1111) for i in range(1, 401)]
    tables = {name: sorted(map(tuple, spark.read.parquet(f"{out}/{name}.parquet").collect()), key=repr) for name in CSV_TABLES}
    assert tables["user_info"] == [(1, 2, None), (1, 2, None), (None, None, 1)]
    assert tables["train_pairs"] == [(1, 7, 9, 1), (2, 3, 9, 0)]
    assert tables["test_pairs"] == [(1, 5, 9, None), (2, 5, 8, 0.25)]
    with pytest.raises(Exception, match="already exists"):
        import_csv_files(spark, scratch, out, files={"test_pairs": "scores.csv"})


@pytest.mark.parametrize("lines", [["user_id,gender,age_range", "1,2,0"], [HEADERS["user_info"], "1,young,0"]])
def test_wrong_headers_and_values_stop_the_import(spark, scratch, lines):
    for name in CSV_TABLES:
        _write(scratch, f"{name}.csv", [HEADERS[name]])
    _write(scratch, "user_info.csv", lines)
    with pytest.raises(Exception):
        import_csv_files(spark, scratch).count()


def test_jobs_agree_on_imported_tables(spark, scratch, small_dir):
    for name, place in CSV_TABLES.items():
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        rows = rows.orderBy(place).drop(place) if place else rows
        rows.write.option("header", True).csv(f"{scratch}/{name}.csv")
    out = os.path.join(scratch, "tables")
    log = import_csv_files(spark, scratch, out)
    original = spark.read.parquet(f"{small_dir}/user_log.parquet")
    assert log.agg(F.min("log_seq"), F.max("log_seq"), F.count_distinct("log_seq")).first() == (1, original.count(), original.count())
    assert log.drop("log_seq").exceptAll(original.drop("log_seq")).isEmpty()
    for job in (hot_items, hot_items_dedup, young_merchants):
        assert job(spark, out).collect() == job(spark, small_dir).collect()


def test_log_files_become_lines(spark, scratch, small_splits):
    # made-up deliveries
    files = {"a.txt": [LOG_HEADER, "1,2,3,4,5,1111,2\r", "", "junk"] * 40, "b.txt": ["7,2,3,4,5,0511,0"]}
    for name, lines in files.items():
        _write(scratch, f"deliveries/{name}", lines)
    out = os.path.join(scratch, "tables")
    got = import_log_files(spark, os.path.join(scratch, "deliveries"), out).orderBy("line_seq").collect()
    want = [(name, k, line) for name, lines in files.items() for k, line in enumerate(lines, 1)]
    assert [tuple(r) for r in got] == [(i, *row) for i, row in enumerate(want, 1)]
    assert parse_log_lines(spark, out).count() == 41


def test_rows_are_numbered_without_a_shuffle(spark, scratch):
    spark.range(30).repartition(3).write.csv(f"{scratch}/ids.csv")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large files
    try:
        with Scratch(spark, "test") as tables:
            rows = in_file_order(read_csv(spark, f"{scratch}/ids.csv", header=False), tables)
            assert sorted(r.row for r in rows.collect()) == list(range(1, 31))
            assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
