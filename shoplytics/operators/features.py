"""User x merchant features for the repeat-buyer models.

Activity counts come from one aggregate over the log; profile codes from one aggregate
over the profiles; both are left-joined to the pairs.  Gaps can be forward-filled in
pair file order or set to neutral values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import count_when, normalized_age, normalized_gender
from shoplytics.schemas import COUNT_FEATURES, FEATURES, PROFILE_FEATURES, PURCHASE, SALE_DAY

ACTION_FEATURES = (("one_clicks", 0), ("shopping_carts", 1), ("purchase_times", 2),
                   ("favourite_times", 3))


def pair_activity(log: DataFrame, approx: bool = False, lg_k: int = 14) -> DataFrame:
    """Activity counts per (user_id, seller_id as merchant_id) over all days.

    total_logs counts rows with an item; the three distinct counts are exact, or
    HyperLogLog estimates with ``approx``.  A pair's sketches hold its few values as they
    are and never grow beyond 2**lg_k registers; the relative error is about 0.8% for 14.
    Exact counts come from one set per pair and column, so a row is shuffled at most once.
    """
    has_item = F.col("item_id").isNotNull()
    if approx:
        def distinct(c):
            return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
    else:
        def distinct(c):
            return F.size(F.collect_set(c))
    total = F.count("item_id")
    extra = []
    if approx:
        # Exact non-null counts bound the estimates from above.
        extra = [F.count(c).alias(f"__n_{c}") for c in ("item_id", "cat_id", "time_stamp")]
    out = (log.where(F.col("seller_id").isNotNull())
              .groupBy("user_id", F.col("seller_id").alias("merchant_id"))
              .agg(total.alias("total_logs"),
                   distinct("item_id").alias("unique_item_ids"),
                   distinct("cat_id").alias("categories"),
                   distinct("time_stamp").alias("browse_days"),
                   *[count_when(has_item & (F.col("action_type") == code)).alias(name)
                     for name, code in ACTION_FEATURES],
                   *extra))
    if approx:
        caps = {"unique_item_ids": "item_id", "categories": "cat_id", "browse_days": "time_stamp"}
        out = out.select("user_id", "merchant_id", "total_logs",
                         *[F.least(F.col(c), F.col(f"__n_{v}")).alias(c) for c, v in caps.items()],
                         *[name for name, _ in ACTION_FEATURES])
    return out.select("user_id", "merchant_id",
                      *[F.col(c).cast("bigint").alias(c) for c in COUNT_FEATURES])


def sale_day_pairs(log: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Each user and merchant (``merchant_id``) with a purchase on ``day``, once."""
    return (log.where((F.col("time_stamp") == day) & (F.col("action_type") == PURCHASE) & F.col("seller_id").isNotNull())
               .select("user_id", F.col("seller_id").alias("merchant_id")).distinct())


def user_codes(info: DataFrame) -> DataFrame:
    """One row per user: largest normalized age and gender code over the user's rows."""
    return info.groupBy("user_id").agg(
        F.max(normalized_age("age_range")).alias("age_range"),
        F.max(normalized_gender("gender")).alias("gender"))


def pair_features(pairs: DataFrame, log: DataFrame, info: DataFrame,
                  keep=("pair_seq", "user_id", "merchant_id")) -> DataFrame:
    """Profile codes and activity counts for each pair, NULL where data is missing.

    The log is semi-joined to the pairs before aggregating, so only activity of the
    requested pairs is counted.
    """
    wanted = pairs.select("user_id", F.col("merchant_id").alias("seller_id")).distinct()
    relevant = log.join(wanted, ["user_id", "seller_id"], "left_semi")
    activity = pair_activity(relevant)
    out = (pairs.select(*keep)
                .join(user_codes(info), "user_id", "left")
                .join(activity, ["user_id", "merchant_id"], "left"))
    return out.select(*keep, *[F.col(c) for c in FEATURES])


def zero_fill(df: DataFrame, counts=COUNT_FEATURES, codes=PROFILE_FEATURES) -> DataFrame:
    """Missing counts become 0 and missing profile codes -1."""
    return df.fillna(0, subset=list(counts)).fillna(-1, subset=list(codes))


def forward_fill(df: DataFrame, columns, order_by: str, buckets: int | None = None,
                 bounds: tuple[int, int] | None = None) -> DataFrame:
    """Replace each NULL by the column's last non-null value earlier in ``order_by`` order.

    Leading NULLs stay NULL.  Instead of one window over the whole table (a single
    task), rows are cut into ``buckets`` ranges of ``order_by``: each bucket is filled
    by its own window, and the last non-null value of every earlier bucket, from a
    table of one row per bucket, fills what remains.  ``bounds`` (min, max of
    ``order_by``) can be passed when known, saving a pass over ``df``.
    """
    columns = list(columns)
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    o = F.col(order_by)
    # Bucket by position in the order_by range; min and max are two scalars.
    lo, hi = bounds if bounds is not None else df.agg(F.min(o), F.max(o)).first()
    if lo is None:
        return df
    width = max(1, -(-(int(hi) - int(lo) + 1) // buckets))
    staged = df.withColumn("__b", F.floor((o - F.lit(lo)) / F.lit(width)).cast("long"))
    within = Window.partitionBy("__b").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    filled = staged.select(*df.columns, "__b",
                           *[F.last(c, ignorenulls=True).over(within).alias(f"__f_{c}")
                             for c in columns])
    # Last non-null value per bucket, then carried across buckets (one row per bucket).
    tails = staged.groupBy("__b").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(f"__t_{c}") for c in columns])
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("__b", *[F.last(f"__t_{c}", ignorenulls=True).over(before).alias(f"__c_{c}")
                                  for c in columns])
    out = filled.join(F.broadcast(carry), "__b", "left")
    return out.select(*[F.coalesce(F.col(f"__f_{c}"), F.col(f"__c_{c}")).alias(c)
                        if c in columns else F.col(c) for c in df.columns])
