"""Raw delivery lines: classification, parsing, CSV reading and the exactly-once loader."""

import os

from pyspark.sql import functions as F

from shoplytics.operators import lines as LN
from shoplytics.plans import lines as LP
from shoplytics.schemas import LOG_HEADER, LOG_LINES
from shoplytics.sources.loader import DeliveryLoader
from shoplytics.sources.tables import read_table

# Made-up delivery lines covering the dirty cases.
LINES = [
    LOG_HEADER,
    "1,10,5,100,9,1111,2",
    "1,10,5,100,,1111,+2\r",
    "2,11,5,100,9,0511,0,,",
    "",
    "\r",
    "3,12,5,100,9,1111",
    "3,12,5,100,9,1111,2,7",
    "4,13,5,100,9,1111,x",
    "5,14,5,100,9,11/11,2",
    "6,15,5,100,9,1111,２",
    " 7,16,5,100,9,1111,2",
    "8,abc,5,100,9,1111,3",
    "99999999999999999999,1,1,1,1,1111,1",
    "9,17,5,100,9,1111,-1",
    LOG_HEADER + "\r",
]


def lines_df(spark, lines=LINES, file_name="d1.csv", start=1):
    rows = [(start + i, file_name, i + 1, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_LINES)


def test_every_line_is_header_valid_or_rejected(spark):
    kinds = {r.line_no: (r.kind, r.reason) for r in LN.classify_lines(lines_df(spark)).collect()}
    assert kinds[1] == ("header", None)
    assert kinds[2] == ("valid", None) and kinds[3] == ("valid", None) and kinds[4] == ("valid", None)
    assert kinds[5] == ("rejected", "blank") and kinds[6] == ("rejected", "blank")
    assert kinds[7] == ("rejected", "field_count") and kinds[8] == ("rejected", "field_count")
    for n in (9, 10, 11, 12, 13, 14, 16):
        assert kinds[n] == ("rejected", "bad_value"), n
    assert kinds[15] == ("valid", None)


def test_parse_values(spark):
    rows = {r.line_no: r for r in LN.parse_log_lines(lines_df(spark)).collect()}
    assert rows[3].action_type == 2 and rows[3].brand_id is None
    assert rows[4].time_stamp == 511 and rows[4].action_type == 0
    assert rows[15].action_type == -1
    quarantined = LN.quarantine_log_lines(lines_df(spark)).count()
    assert len(rows) + quarantined + 1 == len(LINES)


def test_text_rankings_use_raw_tokens(spark):
    df = lines_df(spark)
    items = {r.item_key: r.score for r in LN.item_ranking_from_lines(df).collect()}
    # Item "16" comes from a user field with a leading space; it still counts as text.
    assert items == {"10": 4, "16": 2, "abc": 3, "1": 1, "17": -1}
    dedup = {r.item_key: r.score for r in LN.item_ranking_dedup_from_lines(df).collect()}
    assert dedup["10"] == 2


def test_buyer_counts_read_quoted_csv(spark):
    info = spark.createDataFrame([(1, 2, 1), (2, 3, 0), (3, 0, 0)], "user_id long, age_range int, gender int")
    lines = ['"1","10",5,100,9,"1111",2', '2,"a, b",5,100,9,1111,+2', "3,1,1,1,1,1111,2",
             "1,10,5,100,9,1111,2,extra", "2,10,5,100,9,1111, 2"]
    out = {(r.dimension, r.code): r.buyers for r in LN.buyer_counts_from_lines(lines_df(spark, lines), info).collect()}
    assert out == {("gender", 1): 1, ("gender", 0): 1, ("age_range", 2): 1, ("age_range", 3): 1}


def test_loader_is_exactly_once_across_restarts(spark, scratch):
    data = lines_df(spark, LINES, "a.csv", 1).unionByName(lines_df(spark, LINES, "b.csv", 100))
    loader = DeliveryLoader(spark, os.path.join(scratch, "loads"))
    first_lines = data.where("line_no <= 3")  # both files arrive in two parts
    loader.write_rows(first_lines)  # a run that stopped before recording its batch
    assert loader.load(first_lines) == 2
    assert loader.load(data) == 2
    assert loader.load(data) == 0
    rows = loader.log()
    assert rows.count() == 2 * 4 and rows.select("log_seq").distinct().count() == 8
    assert loader.quarantine().count() == 2 * 11


def test_line_terminators_and_huge_numbers_never_fail_a_job(spark):
    # Made-up lines that end in characters which some patterns take for the end of a line.
    ends = ["\r\r", "\n", "\u0085", "\u2028"]
    lines = [f"1,1,1,1,1,1111,2{end}" for end in ends] + ["1,7,1,1,1,1111,9223372036854775807"] * 2
    df = lines_df(spark, lines)
    assert LN.parse_log_lines(df).count() == 0
    assert {r.reason for r in LN.quarantine_log_lines(df).collect()} == {"bad_value"}
    assert [tuple(r)[1:] for r in LN.item_ranking_from_lines(df).collect()] == [("7", 2**63 - 1)]


def test_quotes_in_csv_lines(spark):
    info = spark.createDataFrame([(1, 2, 1), (2, 3, 0)], "user_id long, age_range int, gender int")
    lines = ['1,"a\\",5,100,9,1111,2', '2,"say ""x"", y",5,100,9,1111,2']
    out = LN.buyer_counts_from_lines(lines_df(spark, lines), info).where("dimension = 'gender'")
    assert {(r.code, r.buyers) for r in out.collect()} == {(0, 1), (1, 1)}


def test_load_log_lines_job(spark, data_dir, scratch):
    out = LP.load_log_lines(spark, data_dir, os.path.join(scratch, "job"))
    again = LP.load_log_lines(spark, data_dir, os.path.join(scratch, "job"))
    expected = read_table(spark, data_dir, "user_log").count() + LP.parse_log_lines(spark, data_dir).count()
    assert out.count() == expected and again.count() == expected


def test_ranking_jobs_write_their_files(spark, data_dir, scratch):
    import pytest

    out = os.path.join(scratch, "items")
    ranking = LP.item_ranking_from_lines(spark, data_dir, out)
    top = ranking.orderBy("rank").first()
    lines = spark.read.text(out).collect()
    assert len(lines) == ranking.count() and f"({top.item_key},{top.score})" in {r.value for r in lines}
    with pytest.raises(Exception):
        LP.item_ranking_from_lines(spark, data_dir, out)
    tsv = os.path.join(scratch, "merchants")
    LP.merchant_ranking_dedup_from_lines(spark, data_dir, tsv)
    again = LP.merchant_ranking_dedup_from_lines(spark, data_dir, tsv)
    first = again.orderBy("rank").first()
    assert f"{first.merchant_key}\t{first.score}" in {r.value for r in spark.read.text(tsv).collect()}
