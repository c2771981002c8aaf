"""Readers and writers: delimited text, CSV, ranking files, versioned tables."""

import os

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import rankings as RK
from shoplytics.sources.sinks import VersionedTable, write_csv, write_ranking
from shoplytics.sources.text import read_csv, read_delimited
from shoplytics.schemas import USER_INFO
from tests.fixtures import edge_log


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_read_delimited_drops_header_and_short_lines(spark, scratch):
    path = os.path.join(scratch, "info.csv")
    # Made-up profile lines: an empty last field drops a line, an interior gap does not.
    _write(path, "user_id,age_range,gender\n1,2,1\n5,1,\n4,,1\n9,3,0,,\n7,2\r\n")
    rows = read_delimited(spark, path, ["user_id", "age_range", "gender"]).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "2", "1"), ("4", "", "1"), ("9", "3", "0")]


def test_read_csv_with_schema_gives_nulls(spark, scratch):
    path = os.path.join(scratch, "info.csv")
    _write(path, "user_id,age_range,gender\n1,2,1\n5,1,\n4,,1\n")
    rows = sorted(tuple(r) for r in read_csv(spark, path, USER_INFO).collect())
    assert rows == [(1, 2, 1), (4, None, 1), (5, 1, None)]


@pytest.mark.parametrize("style,expected", [("tsv", "3\t7"), ("tuple", "(3,7)")])
def test_ranking_file_formats(spark, scratch, style, expected):
    out = os.path.join(scratch, f"rank-{style}")
    write_ranking(RK.hot_items(edge_log(spark)), out, "item_id", style=style)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    lines = open(os.path.join(out, files[0])).read().splitlines()
    assert lines[0] == expected and len(lines) == 4


def test_ranking_file_refuses_overwrite(spark, scratch):
    out = os.path.join(scratch, "rank")
    ranking = RK.hot_items(edge_log(spark))
    write_ranking(ranking, out, "item_id", style="tuple", overwrite=False)
    with pytest.raises(Exception):
        write_ranking(ranking, out, "item_id", style="tuple", overwrite=False)
    write_ranking(ranking, out, "item_id", style="tsv", overwrite=True)


def test_csv_round_trip(spark, scratch):
    out = os.path.join(scratch, "csv")
    df = edge_log(spark)
    write_csv(df, out)
    back = spark.read.csv(out, header=True, schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_versioned_table_keeps_previous_version_until_commit(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    assert table.current_version() is None
    table.commit(spark.range(3))
    assert table.read().count() == 3
    # An uncommitted write of the next version is invisible to readers.
    spark.range(10).write.parquet(os.path.join(scratch, "t", "version=1"))
    assert table.read().count() == 3
    table.commit(spark.range(5).where(F.col("id") > 0))
    assert table.current_version() == 1 and table.read().count() == 4


def test_replaying_a_committed_version_leaves_its_readers_alone(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "replayed"))
    table.commit(spark.range(3), version=7)
    held = table.read()
    files = held.inputFiles()
    assert table.commit(spark.range(3), version=7) == 7
    assert held.count() == 3 and table.read().inputFiles() == files
    # A version that was written but never committed is written again.
    spark.range(10).write.parquet(os.path.join(scratch, "replayed", "version=8"))
    table.commit(spark.range(4), version=8)
    assert table.read().count() == 4 and table.read_before(8).count() == 3
