"""What customers buy: items bought by the same users, returning customers, and segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.cleaning import dealt_by
from shoplytics.operators.models import canonical_layout
from shoplytics.schemas import PURCHASE, SALE_DAY
from shoplytics.session import Scratch

#: Items of one user that are paired in one place, on average.
ITEM_BLOCK = 256
#: Users who bought more shared items than this do not have all their items paired.
BUSY_ITEMS = 1000

SEGMENT_MEASURES = ("purchases", "merchants", "purchase_days", "sale_share")


def purchases(log: DataFrame, *needed: str) -> DataFrame:
    """Purchases whose ``needed`` columns are known."""
    rows = log.where(F.col("action_type") == PURCHASE)
    for column in needed:
        rows = rows.where(F.col(column).isNotNull())
    return rows


def items_bought_together(log: DataFrame, scratch: Scratch, least_buyers: int = 2) -> DataFrame:
    """Pairs of items that at least ``least_buyers`` (two or more) users both bought, with their lift.

    Pairs grow with the square of a user's items, and most pairs of a very busy user are nobody
    else's.  So a busy user's items are only paired where a still busier one bought them too; for
    every pair found, the busy users who bought both are then counted from the lists of its two items.
    What remains of a user is dealt into blocks of bounded size, and every pair of blocks is a row of
    its own, made by many tasks.  Items with too few buyers are left out first.
    """
    if least_buyers < 2:
        raise ValueError("a pair needs at least two buyers")
    bought = scratch.save(purchases(log, "item_id").select("user_id", "item_id").distinct())
    users = bought.select("user_id").distinct().count()
    buyers = scratch.save(bought.groupBy("item_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= least_buyers), keep=True)
    shared = scratch.save(bought.join(buyers, "item_id", "left_semi"))
    busy = scratch.save(shared.groupBy("user_id").agg(F.count("*").alias("items")).where(F.col("items") > BUSY_ITEMS))
    # per item its busy buyers, the busiest last
    fans = scratch.save(shared.join(busy, "user_id").groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("items", "user_id")))["user_id"].alias("fans")))
    # whoever bought both items of a pair and is not the busiest of those is not the last of either list
    again = fans.where(F.size("fans") > 1).select(F.explode(F.slice("fans", 1, F.size("fans") - 1)).alias("user_id"), "item_id")
    paired = scratch.save(shared.join(busy, "user_id", "left_anti").select("user_id", "item_id", F.lit(1).alias("counts"))
                          .union(again.select("user_id", "item_id", F.lit(0))))
    sizes = paired.groupBy("user_id").agg(F.ceil(F.count("*") / ITEM_BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (paired.join(sizes, "user_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .groupBy("user_id", "counts", "blocks", F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int").alias("block"))
             .agg(F.collect_list("item_id").alias("items")))
    dealt = scratch.save(dealt)
    within = dealt.select("counts", F.explode("items").alias("x"), "items").select("counts", "x", F.explode("items").alias("y")).where("x < y")
    split = dealt.where("blocks > 1")
    across = (split.where("block < blocks - 1").select("user_id", "counts", "items", F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias("block"))
              .join(split.select("user_id", "block", F.col("items").alias("others")), ["user_id", "block"])
              .select("counts", F.explode("items").alias("x"), "others").select("counts", "x", F.explode("others").alias("y")))
    pairs = (within.union(across).groupBy(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"))
             .agg(F.sum("counts").alias("buyers_both")))
    for side in "ab":
        pairs = pairs.join(fans.select(F.col("item_id").alias(f"item_{side}"), F.col("fans").alias(f"fans_{side}")), f"item_{side}", "left")
    fans_both = F.when(F.col("fans_a").isNotNull() & F.col("fans_b").isNotNull(), F.size(F.array_intersect("fans_a", "fans_b"))).otherwise(0)
    pairs = pairs.select("item_a", "item_b", (F.col("buyers_both") + fans_both).alias("buyers_both")).where(F.col("buyers_both") >= least_buyers)
    pairs = scratch.save(pairs, keep=True)
    return (pairs.join(buyers.select(F.col("item_id").alias("item_a"), F.col("buyers").alias("buyers_a")), "item_a")
            .join(buyers.select(F.col("item_id").alias("item_b"), F.col("buyers").alias("buyers_b")), "item_b")
            .select("item_a", "item_b", "buyers_both", "buyers_a", "buyers_b",
                    (F.col("buyers_both").cast("double") * users / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift")))


def repeat_purchase_cohorts(log: DataFrame) -> DataFrame:
    """Customers of a merchant by the month of their first purchase there, and how many buy in later months.

    A customer is a user and merchant; every month with any purchase is shown from a cohort's
    own month on, also when none of its customers came back.
    """
    month = F.floor(F.col("time_stamp") / 100).cast("int")
    active = purchases(log, "seller_id", "time_stamp").groupBy("user_id", "seller_id").agg(F.collect_set(month).alias("months"))
    counts = (active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active")))
    # day codes have at most a hundred months, so from here on the tables are tiny
    sizes = counts.where("month = cohort_month").select("cohort_month", F.col("active").alias("customers"))
    grid = sizes.join(counts.select("month").distinct(), F.col("month") >= F.col("cohort_month"))
    return grid.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "customers", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("share"))


def buyer_measures(log: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Per buyer: purchases, distinct merchants and days of purchase, and the share made on ``day``."""
    return purchases(log).groupBy("user_id").agg(
        F.count("*").alias("purchases"), F.count_distinct("seller_id").alias("merchants"), F.count_distinct("time_stamp").alias("purchase_days"),
        (F.count(F.when(F.col("time_stamp") == day, 1)) / F.count("*")).alias("sale_share"))


def segment_buyers(measures: DataFrame, scratch: Scratch, k: int = 5, seed: int = 17) -> DataFrame:
    """Add ``segment``, from 1 by descending average purchases: k-means over the scaled measures.

    Buyers with equal measures are one weighted point, which keeps them together and leaves few
    points to cluster.  Counts enter by their logarithm; every measure is scaled to mean 0 and
    deviation 1 over all buyers, and a constant one to 0.  With fewer than ``k`` different
    points each is a segment.
    """
    measures = scratch.save(measures, keep=True)
    points = measures.groupBy(*SEGMENT_MEASURES).agg(F.count("*").alias("buyers"))
    logs = {c: F.log1p(F.col(c)) for c in SEGMENT_MEASURES[:3]} | {"sale_share": F.col("sale_share")}
    moments = measures.agg(*[f(x).alias(f"{name}_{c}") for c, x in logs.items() for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).first()
    scaled = [(x - (moments[f"mean_{c}"] or 0.0)) / moments[f"deviation_{c}"] if (moments[f"deviation_{c}"] or 0) > 1e-12 else F.lit(0.0)
              for c, x in logs.items()]
    points = scratch.save(points.withColumn("at", array_to_vector(F.array(*scaled))))
    distinct = points.count()
    if distinct <= k:
        found = points.withColumn("cluster", F.xxhash64(*SEGMENT_MEASURES))
    else:
        rows = canonical_layout(points.drop("at")).withColumn("at", array_to_vector(F.array(*scaled))).cache()
        for start in range(seed, seed + 20):  # a start may leave a cluster empty
            model = KMeans(k=k, seed=start, featuresCol="at", weightCol="buyers", predictionCol="cluster", initSteps=5, maxIter=200, tol=1e-9).fit(rows)
            found = scratch.save(model.transform(rows))
            if found.select("cluster").distinct().count() == k:
                break
        rows.unpersist()
    order = found.groupBy("cluster").agg((F.sum(F.col("purchases") * F.col("buyers")) / F.sum("buyers")).alias("average")).collect()
    order = sorted(order, key=lambda r: (-r.average, r.cluster))  # at most k rows
    segment = F.coalesce(*[F.when(F.col("cluster") == r.cluster, i) for i, r in enumerate(order, 1)], F.lit(None)).cast("int")
    found = scratch.save(found.select(*SEGMENT_MEASURES, segment.alias("segment")), keep=True)
    return measures.join(found, list(SEGMENT_MEASURES)).select("user_id", *SEGMENT_MEASURES, "segment")


def merchant_sales(log: DataFrame) -> DataFrame:
    """Visitors, buyers and purchases per merchant and month, with totals over either and both.

    All rows of a user are in one partition, so users are told apart there for every total, and
    only sums are shuffled again.
    """
    month = F.floor(F.col("time_stamp") / 100).cast("int")
    rows = log.where(F.col("seller_id").isNotNull() & F.col("time_stamp").isNotNull()).select(
        "user_id", F.col("seller_id").alias("merchant_id"), month.alias("month"), "action_type")
    users = dealt_by(rows, "user_id").groupBy("user_id", "merchant_id", "month").agg(F.count(F.when(F.col("action_type") == PURCHASE, 1)).alias("bought"))

    def level(name: str, *keys: str) -> DataFrame:
        sums = (users.groupBy("user_id", *keys).agg(F.sum("bought").alias("bought")).groupBy(F.lit(name).alias("level"), *keys)
                .agg(F.count("user_id").alias("visitors"), F.count(F.when(F.col("bought") > 0, F.col("user_id"))).alias("buyers"), F.sum("bought").alias("purchases")))
        ids = [F.col(c) if c in keys else F.lit(None).cast(t).alias(c) for c, t in (("merchant_id", "bigint"), ("month", "int"))]
        return sums.select("level", *ids, "visitors", "buyers", "purchases", (F.col("buyers") / F.col("visitors")).alias("conversion"))

    return (level("merchant_month", "merchant_id", "month").union(level("merchant", "merchant_id"))
            .union(level("month", "month")).union(level("total")))


def unfinished_purchases(log: DataFrame) -> DataFrame:
    """Items in a user's cart or among the favourites that the user has not bought since.

    A purchase settles every wish of the same or an earlier day.  Rows are summed up per day
    first, so at most one entry per day code comes together for a user and item.
    """
    known = log.where(F.col("item_id").isNotNull() & F.col("time_stamp").isNotNull() & F.col("action_type").isNotNull())
    days = known.where("action_type IN (1, 2, 3)").groupBy("user_id", "item_id", F.col("time_stamp").alias("day")).agg(
        *[F.count(F.when(F.col("action_type") == code, 1)).alias(name) for name, code in (("carts", 1), ("bought", PURCHASE), ("favourites", 3))])
    items = days.groupBy("user_id", "item_id").agg(
        F.max(F.when(F.col("bought") > 0, F.col("day"))).alias("bought_on"), F.collect_list(F.struct("day", "carts", "favourites")).alias("wishes"))
    wishes = F.filter("wishes", lambda w: (w["carts"] + w["favourites"] > 0) & (F.col("bought_on").isNull() | (w["day"] > F.col("bought_on"))))
    items = items.withColumn("wishes", wishes).where(F.size("wishes") > 0)

    def total(name):
        return F.aggregate("wishes", F.lit(0).cast("bigint"), lambda n, w: n + w[name]).alias(name)

    return items.select("user_id", "item_id", total("carts"), total("favourites"), F.array_min("wishes.day").alias("first_day"),
                        F.array_max("wishes.day").alias("last_day"), F.col("bought_on").isNotNull().alias("bought_before"))


def fill_log_gaps(log: DataFrame, columns: tuple[str, ...] = ("cat_id", "seller_id", "brand_id")) -> DataFrame:
    """Missing ``columns`` taken from the most frequent value of the same item (ties: the smallest).

    Adds ``filled``, the number of columns filled in a row.  Only rows with a gap are joined to
    the items' values; complete rows are not shuffled.
    """
    gap = F.col("item_id").isNotNull() & F.greatest(*[F.col(c).isNull().cast("int") for c in columns]).cast("boolean")
    filled = log.where(gap)
    for column in columns:
        counts = log.where(F.col("item_id").isNotNull() & F.col(column).isNotNull()).groupBy("item_id", column).agg(F.count("*").alias("n"))
        usual = counts.groupBy("item_id").agg(F.max_by(column, F.struct("n", -F.col(column))).alias(f"usual_{column}"))
        filled = filled.join(usual, "item_id", "left")
    count = sum((F.col(c).isNull() & F.col(f"usual_{c}").isNotNull()).cast("int") for c in columns)
    filled = filled.select(*[F.coalesce(c, f"usual_{c}").alias(c) if c in columns else c for c in log.columns], count.alias("filled"))
    return log.where(~gap).withColumn("filled", F.lit(0)).unionByName(filled)
