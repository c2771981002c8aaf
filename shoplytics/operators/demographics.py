"""Who buys on the sale day: gender and age shares and counts of distinct buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import age_band, count_when
from shoplytics.operators.cleaning import known_demographics, on_day
from shoplytics.schemas import AGE_BAND_ORDER, PURCHASE, SALE_DAY


def distinct_buyers(log: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """One row per user who made a purchase on ``day``."""
    return (on_day(log, day).where(F.col("action_type") == PURCHASE)
            .select("user_id").distinct())


def buyer_profile_matches(log: DataFrame, info: DataFrame, day: int = SALE_DAY,
                          keep_null_age: bool = True) -> DataFrame:
    """(buyer, distinct qualifying profile row) matches on user_id.

    Buyers are made distinct before the join so the join input is one row per user.
    """
    profiles = known_demographics(info, keep_null_age=keep_null_age).distinct()
    return distinct_buyers(log, day).join(profiles, "user_id")


def _unpivot_one_row(row: DataFrame, entries, key_name: str, key_type: str) -> DataFrame:
    """Turn a one-row aggregate into rows: ``entries`` is ``[(key literal, column)]``."""
    stack = ", ".join(f"{k!r}, `{c}`" if isinstance(k, str) else f"{k}, `{c}`"
                      for k, c in entries)
    out = row.selectExpr(f"stack({len(entries)}, {stack}) as (k, buyers)", "total")
    return out.select(F.col("k").cast(key_type).alias(key_name), "buyers", "total")


def buyer_gender_share(log: DataFrame, info: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """``(gender, buyers, total, share)`` for female (0) and male (1) buyers."""
    p = buyer_profile_matches(log, info, day)
    row = p.agg(count_when(F.col("gender") == 0).alias("g0"),
                count_when(F.col("gender") == 1).alias("g1"),
                F.count(F.lit(1)).alias("total"))
    out = _unpivot_one_row(row, [(0, "g0"), (1, "g1")], "gender", "int")
    return out.withColumn("share", F.try_divide(F.col("buyers").cast("double"), F.col("total")))


def buyer_age_share(log: DataFrame, info: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """``(age_band, buyers, total, share)`` for all seven bands.

    Matches with a NULL age count in the total but in no band.
    """
    p = buyer_profile_matches(log, info, day).withColumn("band", age_band("age_range", None))
    aggs = [count_when(F.col("band") == b).alias(f"b{i}") for i, b in enumerate(AGE_BAND_ORDER)]
    row = p.agg(*aggs, F.count(F.lit(1)).alias("total"))
    out = _unpivot_one_row(row, [(b, f"b{i}") for i, b in enumerate(AGE_BAND_ORDER)],
                           "age_band", "string")
    return out.withColumn("share", F.try_divide(F.col("buyers").cast("double"), F.col("total")))


def buyer_counts_by(log: DataFrame, info: DataFrame, column: str,
                    day: int = SALE_DAY) -> DataFrame:
    """Distinct buyers per code of ``column`` among profiles with age 1-8 and gender 0/1."""
    p = buyer_profile_matches(log, info, day, keep_null_age=False)
    return (p.groupBy(column).agg(F.count_distinct("user_id").alias("buyers"))
             .select(F.col(column).cast("int").alias(column), "buyers"))


def ranked_counts(df: DataFrame, count: str, key: str) -> DataFrame:
    """Adds ``rank`` by ``count`` descending then ``key``; for small grouped results."""
    w = Window.orderBy(F.desc(count), F.asc(key))
    return df.select(F.row_number().over(w).cast("int").alias("rank"), key, count)


def count_by(df: DataFrame, *cols: str, sort: bool = False) -> DataFrame:
    """Rows per group of ``cols`` as ``count``; with ``sort``, most frequent first."""
    out = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.desc("count"), *cols) if sort else out


def share_by(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` with ``total`` and ``share`` (NULL when the total is 0).

    The total is a window over the grouped rows, which are few.
    """
    counts = count_by(df, col)
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(col, F.col("count"), total.alias("total"),
                         F.try_divide(F.col("count").cast("double"), total).alias("share"))


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class label."""
    return count_by(df, label)


def daily_action_funnel(log: DataFrame) -> DataFrame:
    """Per day: distinct users who clicked, added to cart, bought and favourited, and the
    share of clicking users who also bought that day (NULL without clicks).

    One aggregate: per (day, user) the set of action codes seen, then per day the counts.
    """
    per_user = (log.where(F.col("time_stamp").isNotNull() & F.col("action_type").isin(0, 1, 2, 3))
                   .groupBy("time_stamp", "user_id")
                   .agg(*[F.max(F.when(F.col("action_type") == c, 1).otherwise(0)).alias(f"a{c}")
                          for c in (0, 1, 2, 3)]))
    out = per_user.groupBy("time_stamp").agg(
        F.sum("a0").alias("clickers"), F.sum("a1").alias("carters"),
        F.sum("a2").alias("buyers"), F.sum("a3").alias("favouriters"),
        F.sum(F.col("a0") * F.col("a2")).alias("clicking_buyers"))
    return out.select(F.col("time_stamp").cast("int"),
                      *[F.col(c).cast("bigint") for c in ("clickers", "carters", "buyers", "favouriters")],
                      F.try_divide(F.col("clicking_buyers").cast("double"), F.col("clickers"))
                      .alias("purchase_rate"))


def activity_runs(log: DataFrame, year: int = 2016) -> DataFrame:
    """Per user: active days, runs of consecutive active days and the longest run.

    Day codes become dates of ``year`` (codes that are no calendar day are skipped).
    Days are made distinct per user first, so the per-user window holds at most one
    row per calendar day however active the user is; a run is a gaps-and-islands group
    where day number minus rank is constant.
    """
    text = F.concat(F.lit(str(year)), F.lpad(F.col("time_stamp").cast("string"), 4, "0"))
    day = F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd")))
    days = (log.where(F.col("time_stamp").isNotNull())
               .select("user_id", day.alias("day")).where(F.col("day").isNotNull()).distinct())
    w = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("island", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("user_id", "island").agg(F.count(F.lit(1)).alias("length"))
    return runs.groupBy("user_id").agg(
        F.sum("length").cast("bigint").alias("active_days"),
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.max("length").cast("bigint").alias("longest_run"))
