"""Engagement rankings: summed action codes per key and top-k lists.

Scores are sums of action codes (click 0, cart 1, purchase 2, favourite 3), so a
favourite outweighs a purchase and click-only keys score 0 but still rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.cleaning import age_cohort, in_cohort, on_day, with_actions
from shoplytics.schemas import CLICK, SALE_DAY, UNDER_30, UNDER_35, USER_LOG_COLUMNS


def engagement_score(log: DataFrame, key, score: str = "score") -> DataFrame:
    """Sum of action codes per key (partial aggregation before the shuffle)."""
    keys = [key] if isinstance(key, str) else list(key)
    return log.groupBy(*keys).agg(F.sum("action_type").cast("bigint").alias(score))


def top_k(df: DataFrame, score: str, key: str, k: int = 100, rank: str = "rank") -> DataFrame:
    """The k highest scores, ties by ascending key, with a 1-based rank.

    The limit runs as a per-partition top-k followed by a merge of k rows per
    partition, so no full sort of the scores happens.
    """
    order = [F.desc(score), F.asc(key)]
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank),
                       key, score)


def top_k_per_group(df: DataFrame, group: str, score: str, key: str, k: int = 100,
                    rank: str = "rank") -> DataFrame:
    """Top k keys within each group; Spark limits each partition before the shuffle."""
    w = Window.partitionBy(group).orderBy(F.desc(score), F.asc(key))
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
              .where(F.col(rank) <= k)
              .select(group, rank, key, score))


def first_per_key(df: DataFrame, keys, order_by: str = "log_seq", columns=None) -> DataFrame:
    """The row with the smallest ``order_by`` for each key.

    Each output column is ``min_by(column, order_by)``, an aggregate Spark combines on
    the map side, so a key with a very large number of rows never sits in one task's
    memory.  Rows sharing the smallest ``order_by`` must be identical.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    aggs = [F.min_by(F.col(c), F.col(order_by)).alias(c) if c != order_by
            else F.min(order_by).alias(order_by) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def scored_items(log: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Per item, the summed action codes of one day; every row counts."""
    rows = on_day(log, day).where(F.col("action_type").isNotNull() & F.col("item_id").isNotNull())
    return engagement_score(rows, "item_id")


def hot_items(log: DataFrame, day: int = SALE_DAY, k: int = 100) -> DataFrame:
    """Top k items of a day by summed action codes: ``(rank, item_id, score)``."""
    return top_k(scored_items(log, day), "score", "item_id", k)


def first_non_click_scores(log: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Per item, summed codes of each user's first non-click action on it that day."""
    rows = with_actions(on_day(log, day), exclude=(CLICK,)).where(F.col("item_id").isNotNull())
    first = first_per_key(rows.select("user_id", "item_id", "log_seq", "action_type"),
                          ["user_id", "item_id"], columns=["action_type"])
    return engagement_score(first, "item_id")


def hot_items_dedup(log: DataFrame, day: int = SALE_DAY, k: int = 100) -> DataFrame:
    """Top k items counting only each user's first non-click action per item."""
    return top_k(first_non_click_scores(log, day), "score", "item_id", k)


def young_merchants(log: DataFrame, info: DataFrame, day: int = SALE_DAY,
                    ages=UNDER_30, k: int = 100) -> DataFrame:
    """Top k sellers of a day by summed codes of users in an age cohort.

    The cohort requires a non-null gender.  Log rows are pre-aggregated per
    (user, seller) before the semi-join, so the join sees one row per pair.
    """
    rows = on_day(log, day).where(F.col("action_type").isNotNull() & F.col("seller_id").isNotNull())
    per_pair = engagement_score(rows, ["user_id", "seller_id"])
    young = in_cohort(per_pair, age_cohort(info, ages, require_gender=True))
    scores = young.groupBy("seller_id").agg(F.sum("score").cast("bigint").alias("score"))
    return top_k(scores, "score", "seller_id", k)


def young_merchants_dedup(log: DataFrame, info: DataFrame, ages=UNDER_35, k: int = 100,
                          cohort_key: str = "user_id") -> DataFrame:
    """Top k sellers over all days, first action per user and item, for an age cohort.

    Clicks are kept, so a first click scores 0 and hides later actions on that item.
    ``cohort_key`` is the log column probed against the cohort's user ids.
    """
    rows = log.where(F.col("action_type").isNotNull() & F.col("item_id").isNotNull())
    if cohort_key == "user_id":
        # The cohort is a property of the user, so first actions can be taken before the
        # semi-join; a very active user then reaches the join as one row per item.
        first = first_per_key(rows.select("user_id", "item_id", "seller_id", "log_seq", "action_type"),
                              ["user_id", "item_id"], columns=["seller_id", "action_type"])
        first = in_cohort(first, age_cohort(info, ages))
    else:
        rows = in_cohort(rows, age_cohort(info, ages), cohort_key)
        first = first_per_key(rows.select("user_id", "item_id", "seller_id", "log_seq", "action_type"),
                              ["user_id", "item_id"], columns=["seller_id", "action_type"])
    scores = engagement_score(first.where(F.col("seller_id").isNotNull()), "seller_id")
    return top_k(scores, "score", "seller_id", k)


def daily_hot_items(log: DataFrame, k: int = 100) -> DataFrame:
    """Top k items of every day: ``(time_stamp, rank, item_id, score)``."""
    rows = log.where(F.col("time_stamp").isNotNull() & F.col("action_type").isNotNull()
                     & F.col("item_id").isNotNull())
    scores = engagement_score(rows, ["time_stamp", "item_id"])
    return top_k_per_group(scores, "time_stamp", "score", "item_id", k)


def both_item_scores(log: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Per item of a day, ``full_score`` (every action) and ``dedup_score`` (first non-click
    action per user; NULL when the item has no non-click action), from one scan: per
    (user, item) the action sum and the first non-click code, then per item the sums."""
    rows = on_day(log, day).where(F.col("action_type").isNotNull() & F.col("item_id").isNotNull())
    first_non_click = F.when(F.col("action_type") != CLICK, F.col("log_seq"))
    per_user = rows.groupBy("user_id", "item_id").agg(
        F.sum("action_type").alias("full"),
        F.min_by(F.col("action_type"), first_non_click).alias("dedup"))
    return per_user.groupBy("item_id").agg(
        F.sum("full").cast("bigint").alias("full_score"),
        F.sum("dedup").cast("bigint").alias("dedup_score"))


def item_ranking_comparison(log: DataFrame, day: int = SALE_DAY, k: int = 100,
                            scores: DataFrame | None = None) -> DataFrame:
    """Items in either top k (all actions, first non-click) with both scores and ranks.

    ``scores`` is ``both_item_scores`` when already computed (for example written to
    storage once, since it is read three times).
    """
    scores = both_item_scores(log, day) if scores is None else scores
    full_top = top_k(scores, "full_score", "item_id", k).select(
        "item_id", F.col("rank").alias("full_rank"))
    dedup_top = top_k(scores.where(F.col("dedup_score").isNotNull()), "dedup_score", "item_id", k)
    dedup_top = dedup_top.select("item_id", F.col("rank").alias("dedup_rank"))
    # Both lists hold at most k rows, so broadcasting them is bounded by k.
    keys = full_top.join(dedup_top, "item_id", "full_outer")
    return (scores.join(F.broadcast(keys), "item_id")
                  .select("item_id", "full_score",
                          F.coalesce("dedup_score", F.lit(0)).cast("bigint").alias("dedup_score"),
                          "full_rank", "dedup_rank"))


def first_actions(log: DataFrame) -> DataFrame:
    """The whole row with the smallest log_seq for every (user_id, item_id)."""
    first = first_per_key(log.where(F.col("item_id").isNotNull()), ["user_id", "item_id"])
    return first.select(*USER_LOG_COLUMNS)


def log_preview(log: DataFrame, n: int = 5, order_by: str = "log_seq") -> DataFrame:
    """The first n rows in arrival order with a 1-based position."""
    head = log.orderBy(order_by).limit(n)
    return head.select(F.row_number().over(Window.orderBy(order_by)).cast("int").alias("position"),
                       *log.columns)
