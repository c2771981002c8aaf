"""Row filters and cleaning steps for the action log and the profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.columns import known_gender, normalized_age, normalized_gender
from shoplytics.functions.lines import parse_signed_int
from shoplytics.schemas import SALE_DAY


def on_day(log: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Actions of one day code (MMDD)."""
    return log.where(F.col("time_stamp") == F.lit(day))


def with_actions(log: DataFrame, include=None, exclude=None) -> DataFrame:
    """Keep actions whose code is in ``include`` and not in ``exclude``; NULL codes never pass."""
    cond = F.col("action_type").isNotNull()
    if include is not None:
        cond = cond & F.col("action_type").isin(*include)
    if exclude is not None:
        cond = cond & ~F.col("action_type").isin(*exclude)
    return log.where(cond)


def drop_incomplete(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (all columns by default)."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def age_cohort(info: DataFrame, codes=(1, 2, 3), require_gender: bool = False) -> DataFrame:
    """Distinct user ids with at least one profile row whose age code is in ``codes``."""
    cond = F.col("age_range").isin(*codes)
    if require_gender:
        cond = cond & F.col("gender").isNotNull()
    return info.where(cond).select("user_id").distinct()


def known_demographics(info: DataFrame, keep_null_age: bool = False) -> DataFrame:
    """Profiles with gender 0 or 1 and a non-zero age code.

    With ``keep_null_age`` a NULL age passes too; otherwise the age must be 1 to 8.
    """
    gender_ok = known_gender("gender")
    if keep_null_age:
        age_ok = F.col("age_range").isNull() | (F.col("age_range") != 0)
    else:
        age_ok = F.col("age_range").between(1, 8)
    return info.where(gender_ok & age_ok)


def normalize_unknowns(info: DataFrame, fill: int = -1) -> DataFrame:
    """Profiles with unknown age (0, NULL) and gender (2, NULL) replaced by ``fill``."""
    return info.select("user_id",
                       normalized_age("age_range", fill).alias("age_range"),
                       normalized_gender("gender", fill).alias("gender"))


def split_by_label(df: DataFrame, label: str = "label", minority: int = 1):
    """``(minority rows, majority rows)``."""
    return df.where(F.col(label) == minority), df.where(F.col(label) != minority)


#: Rows of a large table that one task sums up at a time.
TASK_ROWS = 500_000


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, in partitions of about ``TASK_ROWS`` rows.

    Larger tables get more partitions, so summing up by ``keys`` takes no more memory in a task.
    """
    return df.repartition(max(1, -(-df.count() // TASK_ROWS)), *keys)


def dedup_by_key(df: DataFrame, key: str = "log_seq") -> DataFrame:
    """One row per ``key`` value; rows sharing a key are assumed identical copies."""
    return dealt_by(df, key).dropDuplicates([key])


def valid_integers(df: DataFrame, col: str, type_: str = "int") -> DataFrame:
    """Rows whose text ``col`` is an optionally signed integer, with ``col`` parsed."""
    parsed = parse_signed_int(F.col(col), type_)
    return df.withColumn(col, parsed).where(F.col(col).isNotNull())


def with_profile(df: DataFrame, info: DataFrame, how: str = "inner") -> DataFrame:
    """Attach profile columns by user_id (inner for actions and buyers, left for pairs)."""
    return df.join(info, "user_id", how)


def in_cohort(log: DataFrame, cohort: DataFrame, key: str = "user_id") -> DataFrame:
    """Log rows whose ``key`` is one of the cohort's user ids (a semi-join).

    Spark broadcasts the cohort when its measured size is under the broadcast
    threshold and shuffles both sides otherwise.
    """
    return log.join(cohort.select(F.col("user_id").alias(key)), key, "left_semi")
