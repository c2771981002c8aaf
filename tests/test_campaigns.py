"""Campaign reach against a plain greedy search; sale-day predictions by their laws and accuracy."""

import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shoplytics.operators import campaigns as CA
from shoplytics.plans import customers
from shoplytics.sources.tables import read_table

LOG = "user_id long, seller_id long, action_type int"


def _greedy(pairs, most):
    buyers = {}
    for user, merchant in pairs:
        buyers.setdefault(merchant, set()).add(user)
    users, reached, rows = {u for u, _ in pairs}, set(), []
    while len(rows) < most:
        new, merchant = max(((len(b - reached), -m) for m, b in buyers.items()), default=(0, 0))
        if new == 0:
            break
        reached |= buyers[-merchant]
        rows.append((len(rows) + 1, -merchant, len(buyers[-merchant]), new, len(reached), len(reached) / len(users)))
    return rows


def test_campaign_reach_equals_greedy_search(spark, scratch):
    rng = np.random.default_rng(5)
    rows = [(int(u), int(m), 2) for u, m in zip(rng.integers(0, 150, 500), rng.zipf(1.3, 500) % 70)]
    odd = [(1, None, 2), (None, 3, 2), (900, 4, 0), (901, 5, None)]
    log = spark.createDataFrame(rows + rows[:50] + odd, LOG)
    with CA.Scratch(spark, "test") as tables:
        for most in (100, 5):
            got = [tuple(r) for r in CA.campaign_reach(log, tables, most).orderBy("rank").collect()]
            assert got == _greedy({(u, m) for u, m, _ in rows}, most)
        assert CA.campaign_reach(log.where("action_type = 0"), tables).count() == 0


def test_sale_day_predictions(spark, small_dir):
    """Run over the largest tables, since accuracy is stated for at least 5,000 users."""
    data_dir = os.path.join(os.path.dirname(small_dir), "sf0.1")
    path = CA.Scratch(spark, "test-model").root
    rows = customers.predict_sale_day_buyers(spark, data_dir, path).orderBy("prob", "user_id").toPandas()
    log = read_table(spark, data_dir, "user_log")
    assert len(rows) == log.where("time_stamp < 1111").select("user_id").distinct().count() >= 5000
    place = np.argsort(np.argsort(rows.prob)) + 1
    bought = rows.bought.to_numpy()
    auc = (place[bought].sum() - bought.sum() * (bought.sum() + 1) / 2) / (bought.sum() * (~bought).sum())
    assert auc >= 0.78, auc
    for group in np.array_split(np.arange(len(rows)), 10):
        assert abs(rows.prob[group].mean() - bought[group].mean()) < 0.1
    users = CA.sale_day_features(log, read_table(spark, data_dir, "user_info"))
    again = CA.score_sale_day_users(PipelineModel.load(path), users)
    assert again.where(F.col("prob").between(0, 1)).count() == len(rows)
