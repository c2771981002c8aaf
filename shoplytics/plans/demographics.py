"""Sale-day buyer demographics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import demographics as D
from shoplytics.schemas import SALE_DAY
from shoplytics.sources.tables import read_table


def _tables(spark, data_dir):
    return read_table(spark, data_dir, "user_log"), read_table(spark, data_dir, "user_info")


def buyer_gender_share(spark: SparkSession, data_dir: str, day: int = SALE_DAY) -> DataFrame:
    """Female and male shares of sale-day buyers with a known gender and non-zero age."""
    return D.buyer_gender_share(*_tables(spark, data_dir), day)


def buyer_age_share(spark: SparkSession, data_dir: str, day: int = SALE_DAY) -> DataFrame:
    """Age-band shares of the same buyers; all seven bands."""
    return D.buyer_age_share(*_tables(spark, data_dir), day)


def buyer_gender_counts(spark: SparkSession, data_dir: str, day: int = SALE_DAY) -> DataFrame:
    """Buyers per gender among profiles with both fields known."""
    return D.buyer_counts_by(*_tables(spark, data_dir), "gender", day)


def buyer_age_counts(spark: SparkSession, data_dir: str, day: int = SALE_DAY) -> DataFrame:
    """Buyers per raw age code among profiles with both fields known."""
    return D.buyer_counts_by(*_tables(spark, data_dir), "age_range", day)


def buyer_age_counts_ranked(spark: SparkSession, data_dir: str, day: int = SALE_DAY) -> DataFrame:
    """The age-code buyer counts ranked from most to fewest buyers."""
    return D.ranked_counts(buyer_age_counts(spark, data_dir, day), "buyers", "age_range")


def daily_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, distinct users at each action stage and the click-to-purchase rate."""
    return D.daily_action_funnel(read_table(spark, data_dir, "user_log"))


def user_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: active days, runs of consecutive active days and the longest run."""
    return D.activity_runs(read_table(spark, data_dir, "user_log"))
