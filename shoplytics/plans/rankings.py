"""Ranking jobs over the typed action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import cleaning, rankings, sketches
from shoplytics.schemas import SALE_DAY, UNDER_30, UNDER_35
from shoplytics.session import materialize, work_dir
from shoplytics.sources.tables import read_table


def hot_items(spark: SparkSession, data_dir: str, day: int = SALE_DAY, k: int = 100) -> DataFrame:
    """Top items of the sale day by summed action codes."""
    return rankings.hot_items(read_table(spark, data_dir, "user_log"), day, k)


def hot_items_dedup(spark: SparkSession, data_dir: str, day: int = SALE_DAY,
                    k: int = 100) -> DataFrame:
    """Top sale-day items counting each user's first non-click action per item."""
    return rankings.hot_items_dedup(read_table(spark, data_dir, "user_log"), day, k)


def young_merchants(spark: SparkSession, data_dir: str, day: int = SALE_DAY,
                    ages=UNDER_30, k: int = 100) -> DataFrame:
    """Top sale-day merchants among users under 30."""
    return rankings.young_merchants(read_table(spark, data_dir, "user_log"),
                                    read_table(spark, data_dir, "user_info"), day, ages, k)


def young_merchants_dedup(spark: SparkSession, data_dir: str, ages=UNDER_35,
                          k: int = 100) -> DataFrame:
    """Top merchants over all days among users under 35, first action per user and item."""
    return rankings.young_merchants_dedup(read_table(spark, data_dir, "user_log"),
                                          read_table(spark, data_dir, "user_info"), ages, k)


def daily_hot_items(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top items of every day."""
    return rankings.daily_hot_items(read_table(spark, data_dir, "user_log"), k)


def item_ranking_comparison(spark: SparkSession, data_dir: str, day: int = SALE_DAY,
                            k: int = 100) -> DataFrame:
    """Both sale-day item rankings side by side.

    The per-item scores are written once under the checkpoint folder and read by both
    rankings and the final join, so the log is scanned once.
    """
    log = read_table(spark, data_dir, "user_log")
    scores = materialize(rankings.both_item_scores(log, day), spark, "item-scores")
    return rankings.item_ranking_comparison(log, day, k, scores)


def first_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First logged action of every user on every item."""
    return rankings.first_actions(read_table(spark, data_dir, "user_log"))


def log_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First rows of the log in arrival order."""
    return rankings.log_preview(read_table(spark, data_dir, "user_log"), n)


def dedup_log_replays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop twice-loaded deliveries (one row per log_seq) and write the clean log.

    The clean log is written as Parquet to ``out_dir`` (default: a new folder under
    the checkpoint folder) and the written table is returned.
    """
    out_dir = out_dir or work_dir(spark, "user_log_dedup")
    clean = cleaning.dedup_by_key(read_table(spark, data_dir, "user_log"), "log_seq")
    clean.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def approx_hot_items(spark: SparkSession, data_dir: str, day: int = SALE_DAY, k: int = 100,
                     counters: int = 2000) -> DataFrame:
    """Estimated top sale-day items from per-task Misra-Gries summaries."""
    return sketches.approx_hot_items(read_table(spark, data_dir, "user_log"), day, k, counters)


def approx_distinct_buyers_per_merchant(spark: SparkSession, data_dir: str, day: int = SALE_DAY,
                                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sale-day buyers of every merchant (HyperLogLog++)."""
    return sketches.approx_distinct_buyers_per_merchant(read_table(spark, data_dir, "user_log"), day, rsd)
