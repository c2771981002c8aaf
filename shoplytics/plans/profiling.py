"""Exploration jobs: distributions and column profiles of the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import cleaning, profiling as P
from shoplytics.sources.tables import read_table


def normalized_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with every unknown age or gender as -1."""
    return cleaning.normalize_unknowns(read_table(spark, data_dir, "user_info"))


def age_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in each of the seven age bands and the unknown band."""
    return P.age_band_distribution(read_table(spark, data_dir, "user_info"))


def age_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per age code, unknown (0 or NULL) as -1."""
    return P.age_code_distribution(read_table(spark, data_dir, "user_info"))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per gender code, unknown (2 or NULL) as -1."""
    return P.gender_distribution(read_table(spark, data_dir, "user_info"))


def age_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per age code split by gender, every combination shown."""
    return P.age_gender_crosstab(read_table(spark, data_dir, "user_info"))


def time_stamp_histogram(spark: SparkSession, data_dir: str, bins: int = 9) -> DataFrame:
    """Equal-width bins over the integer day codes of the log."""
    return P.histogram(read_table(spark, data_dir, "user_log"), "time_stamp", bins)


def action_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged actions per action code 0-3."""
    return P.action_type_distribution(read_table(spark, data_dir, "user_log"))


def user_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count per column of the action log."""
    return P.profile(read_table(spark, data_dir, "user_log"))


def user_info_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count per column of the profiles."""
    return P.profile(read_table(spark, data_dir, "user_info"))


def approx_log_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Log profile with HyperLogLog++ distinct counts (bounded memory)."""
    return P.profile(read_table(spark, data_dir, "user_log"), approx_distinct=True, rsd=rsd)


def pairs_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles of both pair tables."""
    parts = [P.profile(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*")
             for t in ("train_pairs", "test_pairs")]
    return parts[0].unionByName(parts[1])
