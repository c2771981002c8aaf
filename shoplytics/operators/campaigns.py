"""Whom to reach before a sale day: merchants for a joint campaign, and users likely to buy."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.features import user_codes
from shoplytics.operators.models import canonical_layout
from shoplytics.operators.purchases import purchases
from shoplytics.schemas import PURCHASE, SALE_DAY
from shoplytics.session import Scratch

#: Merchants whose shared buyers are counted at once: at most 2 ** 12 counts reach the driver.
CANDIDATES = 12

REACH_SCHEMA = "rank int, merchant_id bigint, buyers bigint, new_buyers bigint, reached bigint, share double"


def campaign_reach(log: DataFrame, scratch: Scratch, most: int = 100) -> DataFrame:
    """Up to ``most`` merchants, each adding the most buyers that those before it don't reach.

    Ties go to the smaller id.  Each pass over the buyers not yet reached takes the merchants that
    lead now and counts how they share buyers.  From that it ranks merchants as long as none of
    the others, whose numbers can only fall, could come first.
    """
    pairs = scratch.save(purchases(log, "seller_id", "user_id").select("user_id", F.col("seller_id").alias("merchant_id")).distinct())
    users = pairs.select("user_id").distinct().count()
    chosen: list[tuple[int, int]] = []
    left = pairs
    while len(chosen) < most:
        top = left.groupBy("merchant_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "merchant_id").limit(CANDIDATES + 1).collect()
        if not top:
            break
        ids = [r.merchant_id for r in top[:CANDIDATES]]
        others = (top[-1].n, -top[-1].merchant_id) if len(top) > CANDIDATES else (0, 0)
        bit = F.coalesce(*[F.when(F.col("merchant_id") == m, 1 << i) for i, m in enumerate(ids)])
        shared = (left.where(F.col("merchant_id").isin(ids)).groupBy("user_id").agg(F.bit_or(bit).alias("merchants"))
                  .groupBy("merchants").agg(F.count("*").alias("n")).collect())
        taken = 0
        while len(chosen) < most:
            new, _, i = max((sum(r.n for r in shared if r.merchants >> i & 1 and not r.merchants & taken), -m, i) for i, m in enumerate(ids))
            if new == 0 or (taken and (new, -ids[i]) < others):
                break
            taken |= 1 << i
            chosen.append((ids[i], new))
        reached = left.where(F.col("merchant_id").isin([m for i, m in enumerate(ids) if taken >> i & 1])).select("user_id").distinct()
        rest = scratch.save(left.join(reached, "user_id", "left_anti"))
        if left is not pairs:
            scratch.drop(left)
        left = rest
    buyers = {r.merchant_id: r["count"] for r in pairs.where(F.col("merchant_id").isin([m for m, _ in chosen])).groupBy("merchant_id").count().collect()}
    rows, total = [], 0
    for rank, (merchant, new) in enumerate(chosen, 1):
        total += new
        rows.append((rank, merchant, buyers[merchant], new, total, total / users))
    return log.sparkSession.createDataFrame(rows, REACH_SCHEMA)


_COUNTS = ("actions", "clicks", "carts", "purchases", "favourites", "days", "merchants", "recent_actions", "recent_carts", "recent_favourites")
_PROFILE = ("age_known", "young", "female", "male")
SALE_FEATURES = tuple(f"log_{c}" for c in _COUNTS) + tuple(f"square_{c}" for c in _COUNTS) + _PROFILE


def sale_day_features(log: DataFrame, info: DataFrame, day: int = SALE_DAY, recent: int = 10) -> DataFrame:
    """Per user with rows before ``day``: what they did until then, and their profile.

    Counts enter by logarithm and its square.  Recent are the last ``recent`` day codes before ``day``.
    """
    def actions(code, since=0):
        return F.count(F.when((F.col("action_type") == code) & (F.col("time_stamp") >= since), 1))

    since = day - recent
    seen = log.where(F.col("user_id").isNotNull() & (F.col("time_stamp") < day)).groupBy("user_id").agg(
        F.count("*").alias("actions"), actions(0).alias("clicks"), actions(1).alias("carts"), actions(PURCHASE).alias("purchases"),
        actions(3).alias("favourites"), F.count_distinct("time_stamp").alias("days"), F.count_distinct("seller_id").alias("merchants"),
        F.count(F.when(F.col("time_stamp") >= since, 1)).alias("recent_actions"), actions(1, since).alias("recent_carts"),
        actions(3, since).alias("recent_favourites"))
    age, gender = F.coalesce("age_range", F.lit(-1)), F.coalesce("gender", F.lit(-1))
    profile = {"age_known": age > 0, "young": age.between(1, 3), "female": gender == 0, "male": gender == 1}
    return seen.join(user_codes(info), "user_id", "left").select(
        "user_id", *[F.log1p(c).alias(f"log_{c}") for c in _COUNTS], *[(F.log1p(c) ** 2).alias(f"square_{c}") for c in _COUNTS],
        *[value.cast("double").alias(name) for name, value in profile.items()])


def fit_sale_day_model(users: DataFrame) -> PipelineModel:
    """A logistic regression of ``bought`` on the features of ``users``."""
    rows = canonical_layout(users.select(*SALE_FEATURES, F.col("bought").cast("double").alias("label")))
    return Pipeline(stages=[VectorAssembler(inputCols=[*SALE_FEATURES], outputCol="features"),
                            LogisticRegression(maxIter=100, regParam=1e-4)]).fit(rows)


def score_sale_day_users(model: PipelineModel, users: DataFrame) -> DataFrame:
    """``users`` with ``prob``, the model's probability that they buy on the sale day."""
    scored = model.transform(users).withColumn("prob", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(*users.columns, "prob")


def predict_sale_day_buyers(log: DataFrame, info: DataFrame, scratch: Scratch, model_path: str, day: int = SALE_DAY) -> DataFrame:
    """``user_id``, ``bought`` and ``prob`` of every user seen before ``day``.

    Users are halved by their id, and each half is scored by a model that learned from the other.
    A model of all users is saved at ``model_path``, for the next sale day.  With users in
    one half only there is nothing to learn from others, and every probability is 0.5.
    """
    buyers = log.where((F.col("time_stamp") == day) & (F.col("action_type") == PURCHASE)).select("user_id", F.lit(True).alias("bought")).distinct()
    half = F.pmod(F.xxhash64("user_id"), F.lit(2))
    users = scratch.save(sale_day_features(log, info, day).join(buyers, "user_id", "left")
                         .withColumns({"bought": F.coalesce("bought", F.lit(False)), "half": half}))
    if not users.isEmpty():
        fit_sale_day_model(users).write().save(model_path)
    scored = [score_sale_day_users(fit_sale_day_model(others), users.where(F.col("half") == part))
              for part in (0, 1) if not (others := users.where(F.col("half") != part)).isEmpty()]
    if len(scored) < 2:
        return scratch.save(users.select("user_id", "bought", F.lit(0.5).alias("prob")), keep=True)
    return scratch.save(scored[0].union(scored[1]).select("user_id", "bought", "prob"), keep=True)
