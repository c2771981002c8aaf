"""Streaming jobs over the action log and raw deliveries.

Every job takes ``source`` (a folder of delivery files) and ``state_dir`` (where its
checkpoint and output tables live); running it again with the same folders resumes
where it stopped.  The ``*_stream`` plan functions stage the stored tables as
deliveries and run the job to the end, returning the final published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.columns import count_when
from shoplytics.operators import lines as LN
from shoplytics.operators.cleaning import age_cohort, known_demographics
from shoplytics.operators.features import ACTION_FEATURES
from shoplytics.operators.rankings import top_k
from shoplytics.schemas import COUNT_FEATURES, LOG_LINES, PURCHASE, SALE_DAY, UNDER_30, USER_LOG
from shoplytics.sources.sinks import CountTable, VersionedTable
from shoplytics.streaming.common import ranked_publisher, read_deliveries, run_to_end


def hot_items(spark: SparkSession, source: str, state_dir: str, day: int = SALE_DAY,
              k: int = 100, files_per_batch: int = 1) -> VersionedTable:
    """Running item scores of the sale day; the top k is published after each batch."""
    log = read_deliveries(spark, source, USER_LOG, files_per_batch)
    scores = (log.where((F.col("time_stamp") == day) & F.col("action_type").isNotNull()
                        & F.col("item_id").isNotNull())
                 .groupBy("item_id").agg(F.sum("action_type").cast("bigint").alias("score")))
    table = VersionedTable(spark, f"{state_dir}/ranking")
    run_to_end(scores.writeStream.outputMode("complete")
               .foreachBatch(ranked_publisher(table, "item_id", k)), f"{state_dir}/checkpoint")
    return table


def young_merchants(spark: SparkSession, source: str, info: DataFrame, state_dir: str,
                    day: int = SALE_DAY, ages=UNDER_30, k: int = 100,
                    files_per_batch: int = 1) -> VersionedTable:
    """Running seller scores of young users on the sale day; top k after each batch."""
    log = read_deliveries(spark, source, USER_LOG, files_per_batch)
    cohort = age_cohort(info, ages, require_gender=True)
    rows = log.where((F.col("time_stamp") == day) & F.col("action_type").isNotNull()
                     & F.col("seller_id").isNotNull())
    scores = (rows.join(cohort, "user_id", "left_semi")
                  .groupBy("seller_id").agg(F.sum("action_type").cast("bigint").alias("score")))
    table = VersionedTable(spark, f"{state_dir}/ranking")
    run_to_end(scores.writeStream.outputMode("complete")
               .foreachBatch(ranked_publisher(table, "seller_id", k)), f"{state_dir}/checkpoint")
    return table


def daily_action_counts(spark: SparkSession, source: str, state_dir: str,
                        files_per_batch: int = 1) -> VersionedTable:
    """Running rows per (day, action code); late rows count into their own day."""
    log = read_deliveries(spark, source, USER_LOG, files_per_batch)
    counts = (log.where(F.col("time_stamp").isNotNull() & F.col("action_type").isNotNull())
                 .groupBy("time_stamp", "action_type").agg(F.count(F.lit(1)).alias("rows")))
    table = VersionedTable(spark, f"{state_dir}/counts")

    def _publish(batch, batch_id):
        table.commit(batch, version=int(batch_id))

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(_publish),
               f"{state_dir}/checkpoint")
    return table


def buyer_gender_share(spark: SparkSession, source: str, info: DataFrame, state_dir: str,
                       day: int = SALE_DAY, files_per_batch: int = 1) -> VersionedTable:
    """Running female and male shares of sale-day buyers.

    The set of buyers seen so far is the state of a streaming de-duplication; each new
    buyer is matched to the fixed profiles and counted once.
    """
    log = read_deliveries(spark, source, USER_LOG, files_per_batch)
    buyers = (log.where((F.col("time_stamp") == day) & (F.col("action_type") == PURCHASE))
                 .select("user_id").dropDuplicates(["user_id"]))
    profiles = known_demographics(info, keep_null_age=True).distinct()
    matches = buyers.join(profiles, "user_id")
    counts = matches.groupBy().agg(count_when(F.col("gender") == 0).alias("g0"),
                                   count_when(F.col("gender") == 1).alias("g1"),
                                   F.count(F.lit(1)).alias("total"))
    table = VersionedTable(spark, f"{state_dir}/shares")

    def _publish(batch, batch_id):
        out = batch.selectExpr("stack(2, 0, g0, 1, g1) as (gender, buyers)", "total").select(
            F.col("gender").cast("int"), F.col("buyers").cast("bigint"),
            F.col("total").cast("bigint"),
            F.try_divide(F.col("buyers").cast("double"), F.col("total")).alias("share"))
        table.commit(out, version=int(batch_id))

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(_publish),
               f"{state_dir}/checkpoint")
    return table


PAIR_KEYS = ("user_id", "merchant_id")
DISTINCT_FEATURES = (("unique_item_ids", "item_id"), ("categories", "cat_id"),
                     ("browse_days", "time_stamp"))
PLAIN_COUNTS = ("total_logs", "one_clicks", "shopping_carts", "purchase_times", "favourite_times")


class PairActivityTable:
    """Counts per pair and combination of item, category and day, read as counts per pair."""

    def __init__(self, spark: SparkSession, root: str):
        self.actions = CountTable(spark, root, (*PAIR_KEYS, *[c for _, c in DISTINCT_FEATURES]), PLAIN_COUNTS)

    def read(self) -> DataFrame:
        return (self.actions.parts().groupBy(*PAIR_KEYS)
                .agg(*[F.sum(n).alias(n) for n in PLAIN_COUNTS], *[F.size(F.collect_set(c)).alias(n) for n, c in DISTINCT_FEATURES])
                .select(*PAIR_KEYS, *[F.col(n).cast("bigint").alias(n) for n in COUNT_FEATURES]))


def pair_activity(spark: SparkSession, source: str, state_dir: str,
                  files_per_batch: int = 1) -> PairActivityTable:
    """Pair activity counts updated after each batch, distinct counts exact.

    A batch adds its own counts for every combination of pair, item, category and day.  The
    table so knows every value seen, and the stream itself keeps no state in memory,
    however many pairs there are.
    """
    log = read_deliveries(spark, source, USER_LOG, files_per_batch)
    rows = log.where(F.col("seller_id").isNotNull()).withColumnRenamed("seller_id", "merchant_id")
    has_item = F.col("item_id").isNotNull()
    table = PairActivityTable(spark, f"{state_dir}/activity")

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        table.actions.add(batch.groupBy(*table.actions.keys).agg(
            F.count("item_id").alias("total_logs"),
            *[count_when(has_item & (F.col("action_type") == code)).alias(name) for name, code in ACTION_FEATURES]), int(batch_id))

    run_to_end(rows.writeStream.foreachBatch(add_counts), f"{state_dir}/checkpoint-activity")
    return table


def hot_items_late_drop(spark: SparkSession, source: str, state_dir: str, day: int = SALE_DAY,
                        allowed_lateness_days: int = 3, k: int = 100, year: int = 2016,
                        files_per_batch: int = 1) -> VersionedTable:
    """Sale-day item ranking that stops accepting rows arriving too late.

    Day codes become event dates of ``year``; rows of days more than ``allowed_lateness_days``
    before the latest day seen are dropped by the state store (their day's state is evicted
    too).  Item scores are merged per batch.
    """
    log = read_deliveries(spark, source, USER_LOG, files_per_batch)
    def as_event_time(mmdd):
        # NULL for codes that are not a calendar day of ``year``.
        text = F.concat(F.lit(str(year)), F.lpad(mmdd.cast("string"), 4, "0"))
        return F.try_to_timestamp(text, F.lit("yyyyMMdd"))

    # The day filter is written on event_time so Spark keeps it above the watermark:
    # every row, of any day, moves the watermark forward.
    wanted = F.when(F.col("event_time") == as_event_time(F.lit(day)),
                    F.col("action_type").isNotNull() & F.col("item_id").isNotNull()
                    ).otherwise(F.lit(False))
    rows = (log.withColumn("event_time", as_event_time(F.col("time_stamp")))
               # Spark also drops rows exactly at the watermark
               .withWatermark("event_time", f"{allowed_lateness_days + 1} days")
               .where(wanted))
    scores = rows.groupBy("event_time", "item_id").agg(
        F.sum("action_type").cast("bigint").alias("score"))
    table = VersionedTable(spark, f"{state_dir}/scores")
    ranking = VersionedTable(spark, f"{state_dir}/ranking")

    def _merge(batch: DataFrame, batch_id: int) -> None:
        upd = batch.select("item_id", "score")
        prev = table.read_before(int(batch_id))
        merged = upd if prev is None else (
            prev.join(upd.withColumnRenamed("score", "__new"), "item_id", "full_outer")
                .select("item_id", F.coalesce("__new", "score").alias("score")))
        table.commit(merged, version=int(batch_id))
        ranking.commit(top_k(table.read(int(batch_id)), "score", "item_id", k), version=int(batch_id))

    run_to_end(scores.writeStream.outputMode("update").foreachBatch(_merge),
               f"{state_dir}/checkpoint")
    return ranking


def log_ingest(spark: SparkSession, source: str, state_dir: str,
               files_per_batch: int = 1) -> tuple[str, str]:
    """Validate streamed delivery lines; append valid rows and quarantine the rest.

    Rows of batch n land in ``<state_dir>/user_log/batch=n`` and rejected lines in
    ``<state_dir>/quarantine/batch=n``; a replayed batch overwrites its own partition.
    Returns the two table folders.
    """
    lines = read_deliveries(spark, source, LOG_LINES, files_per_batch)
    appended = f"{state_dir}/user_log"
    rejected = f"{state_dir}/quarantine"

    def _load(batch: DataFrame, batch_id: int) -> None:
        parsed = LN.parse_log_lines(batch).drop("file_name", "line_no")
        parsed.write.mode("overwrite").parquet(f"{appended}/batch={int(batch_id)}")
        LN.quarantine_log_lines(batch).write.mode("overwrite").parquet(
            f"{rejected}/batch={int(batch_id)}")

    run_to_end(lines.writeStream.foreachBatch(_load), f"{state_dir}/checkpoint")
    return appended, rejected
