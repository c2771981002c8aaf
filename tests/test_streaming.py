"""Streaming jobs: final results equal the batch jobs, across a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import features as FE
from shoplytics.operators import lines as LN
from shoplytics.operators import rankings as RK
from shoplytics.operators import demographics as D
from shoplytics.plans import streaming
from shoplytics.schemas import USER_LOG
from shoplytics.plans.streaming import streaming_hot_items, streaming_hot_items_late_drop
from shoplytics.sources.sinks import CountTable
from shoplytics.sources.tables import read_table
from shoplytics.streaming import jobs
from shoplytics.streaming.common import deliver_in_order, stage_deliveries


def _same(a, b):
    cols = b.columns
    assert sorted(map(tuple, a.select(*cols).collect())) == sorted(map(tuple, b.collect()))


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return read_table(spark, data_dir, "user_log")


def _two_deliveries(log, order_by, root):
    """Stage the first half, return a function that stages the second half."""
    mid = log.agg(F.percentile_approx(order_by, 0.5)).first()[0]
    src = os.path.join(root, "source")
    stage_deliveries(log.where(F.col(order_by) <= mid), order_by, src, 3)
    return src, lambda: stage_deliveries(log.where(F.col(order_by) > mid), order_by, src, 3, append=True)


def test_hot_items_survives_restart(spark, log, scratch):
    src, rest = _two_deliveries(log, "log_seq", scratch)
    state = os.path.join(scratch, "state")
    first = jobs.hot_items(spark, src, state).read()
    assert first.count() <= 100
    rest()
    _same(jobs.hot_items(spark, src, state).read(), RK.hot_items(log))


def test_pair_activity_survives_restart(spark, log, scratch):
    src, rest = _two_deliveries(log, "log_seq", scratch)
    state = os.path.join(scratch, "state")
    jobs.pair_activity(spark, src, state)
    rest()
    _same(jobs.pair_activity(spark, src, state).read(), FE.pair_activity(log))


def test_pair_activity_keeps_no_state_in_memory(spark, log, scratch):
    src = stage_deliveries(log.limit(500), "log_seq", os.path.join(scratch, "source"), 2)
    jobs.pair_activity(spark, src, os.path.join(scratch, "state"))
    folders = [name for _, names, _ in os.walk(os.path.join(scratch, "state")) for name in names]
    assert "offsets" in folders and "state" not in folders  # where Spark keeps a stream's state


def _bytes(path):
    return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet"))


def test_count_table_writes_changes_alone(spark, scratch):
    table = CountTable(spark, scratch, ("k",), ("n",))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(spark.range(100_000).select(F.col("id").alias("k"), F.lit(1).alias("n")), 0)
    whole = _bytes(scratch)
    table.add(spark.range(100_000).select(F.col("id").alias("k"), F.lit(1).alias("n")), 1)
    before = _bytes(scratch)
    for batch in range(2, 7):
        for _ in range(2):  # a replayed batch counts once
            table.add(spark.createDataFrame([(5, 10), (-batch, 1)], "k long, n long"), batch)
    assert _bytes(scratch) - before < 0.1 * whole
    got = {r.k: r.n for r in table.read().where("k <= 5").collect()}
    assert got == {0: 2, 1: 2, 2: 2, 3: 2, 4: 2, 5: 52, -2: 1, -3: 1, -4: 1, -5: 1, -6: 1}
    assert table.summary.current_version() == 1


def test_count_table_folds_many_changes(spark, scratch, monkeypatch):
    monkeypatch.setattr(CountTable, "MAX_CHANGES", 3)
    table = CountTable(spark, scratch, ("k",), ("n",))
    table.add(spark.range(50).select(F.col("id").alias("k"), F.lit(1).alias("n")), 0)
    for batch in range(1, 6):
        table.add(spark.createDataFrame([(7, 1)], "k long, n long"), batch)
    assert table.summary.current_version() == 4
    assert table.read().agg(F.count("*"), F.sum("n")).first() == (50, 55)


def test_buyer_gender_share_and_daily_counts(spark, log, data_dir, scratch):
    info = read_table(spark, data_dir, "user_info")
    src, rest = _two_deliveries(log, "log_seq", scratch)
    jobs.buyer_gender_share(spark, src, info, os.path.join(scratch, "g"))
    jobs.daily_action_counts(spark, src, os.path.join(scratch, "d"))
    rest()
    _same(jobs.buyer_gender_share(spark, src, info, os.path.join(scratch, "g")).read(),
          D.buyer_gender_share(log, info))
    counts = jobs.daily_action_counts(spark, src, os.path.join(scratch, "d")).read()
    want = (log.where("time_stamp IS NOT NULL AND action_type IS NOT NULL")
               .groupBy("time_stamp", "action_type").count().withColumnRenamed("count", "rows"))
    _same(counts, want)


def test_young_merchants_stream(spark, log, data_dir, scratch):
    info = read_table(spark, data_dir, "user_info")
    src = stage_deliveries(log, "log_seq", os.path.join(scratch, "src"), 4)
    _same(jobs.young_merchants(spark, src, info, os.path.join(scratch, "s")).read(),
          RK.young_merchants(log, info))


def test_log_ingest_exactly_once(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "log_lines")
    src, rest = _two_deliveries(lines, "line_seq", scratch)
    state = os.path.join(scratch, "state")
    jobs.log_ingest(spark, src, state)
    rest()
    appended, rejected = jobs.log_ingest(spark, src, state)
    got = spark.read.parquet(appended).drop("batch")
    _same(got, LN.parse_log_lines(lines).drop("file_name", "line_no"))
    assert spark.read.parquet(rejected).count() == LN.quarantine_log_lines(lines).count()


def test_late_rows_are_dropped_only_beyond_the_lateness(spark, scratch):
    # Made-up log: day 1111 rows, then rows of 1120 and 1121, then a late 1111 row.
    # Spark drops rows older than the watermark in force one batch earlier.
    rows = [(1, 1, 10, 1, 1, 1, 1111, 2), (2, 1, 11, 1, 1, 1, 1111, 3),
            (3, 2, 12, 1, 1, 1, 1120, 0), (4, 2, 12, 1, 1, 1, 1121, 0),
            (5, 3, 10, 1, 1, 1, 1111, 2)]
    log = spark.createDataFrame(rows, USER_LOG)
    src = os.path.join(scratch, "src")
    for part in (rows[:2], rows[2:3], rows[3:4], rows[4:]):
        spark.createDataFrame(part, log.schema).coalesce(1).write.mode("append").parquet(src)
    strict = jobs.hot_items_late_drop(spark, src, os.path.join(scratch, "strict"),
                                      allowed_lateness_days=3).read()
    loose = jobs.hot_items_late_drop(spark, src, os.path.join(scratch, "loose"),
                                     allowed_lateness_days=30).read()
    assert {r.item_id: r.score for r in loose.collect()} == {10: 4, 11: 3}
    assert {r.item_id: r.score for r in strict.collect()} == {10: 2, 11: 3}


def test_deliveries_are_read_in_order(spark, log, scratch):
    src = os.path.join(scratch, "source")
    files = deliver_in_order(log, "log_seq", src, (0.25, 0.5, 0.9), file_rows=20_000)
    assert files == 2
    parts = sorted((os.path.join(src, f) for f in os.listdir(src) if f.startswith("part-")), key=os.path.getmtime)
    ends = [spark.read.parquet(*parts[i:i + files]).agg(F.min("log_seq"), F.max("log_seq")).first() for i in range(0, len(parts), files)]
    assert len(ends) == 4 and all(a[1] < b[0] for a, b in zip(ends, ends[1:]))
    assert spark.read.parquet(src).count() == log.count()


def test_late_drop_leaves_out_exactly_the_late_rows(spark, log, data_dir):
    cuts = log.agg(F.percentile_approx("log_seq", [1 - 0.5 ** k for k in range(1, 10)], 100_000)).first()[0]
    delivery = sum(((F.col("log_seq") > c).cast("int") for c in cuts), F.lit(0))
    dealt = log.withColumn("delivery", delivery)
    newer = dealt.where("time_stamp > 1111").agg(F.min("delivery")).first()[0]
    counted = dealt.where(F.col("delivery") < newer + 2).drop("delivery")
    got = streaming_hot_items_late_drop(spark, data_dir)
    _same(got, RK.hot_items(counted))
    assert got.collect() != streaming_hot_items(spark, data_dir).collect()


def test_a_delivery_of_raw_lines_is_parsed_by_several_tasks(spark, data_dir, monkeypatch):
    files, ingest = [], streaming.jobs.log_ingest

    def watched(*args, files_per_batch):
        files.append(files_per_batch)
        return ingest(*args, files_per_batch=files_per_batch)

    monkeypatch.setattr(streaming.jobs, "log_ingest", watched)
    monkeypatch.setattr(streaming, "LINES_PER_FILE", 400)
    lines = read_table(spark, data_dir, "log_lines")
    got = streaming.streaming_log_ingest(spark, data_dir, deliveries=2)
    assert files == [round(lines.count() / 2 / 400)] and files[0] > 1
    assert sorted(r.log_seq for r in got.collect()) == sorted(r.log_seq for r in LN.parse_log_lines(lines).collect())
