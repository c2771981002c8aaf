"""Customer jobs: pairs of items, cohorts, segments, recommendations and new buyers.

The rows are made up for the tests, apart from those of the shared tables.
"""

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoplytics.operators import cleaning
from shoplytics.operators import purchases as PU
from shoplytics.operators.recommend import _best, factorise, recommend, top_merchants
from shoplytics.plans import customers
from shoplytics.schemas import  TABLES
from shoplytics.session import Scratch


def _log(spark, rows):
    """``rows``: user, item, seller, day, action."""
    return spark.createDataFrame([(i, u, item, 5, s, None, day, a) for i, (u, item, s, day, a) in enumerate(rows)], TABLES["user_log"])


def test_pairs_of_a_user_with_thousands_of_items(spark):
    rng = random.Random(2)
    rows = [(1, item, 9, 1111, 2) for item in range(3000)]
    rows += [(u, rng.randrange(2000 if u < 90 else 5000), 9, 511, rng.choice([0, 2, 2, None])) for u in range(2, 120) for _ in range(30)]
    rows += rows[:50] + [(2, None, 9, 511, 2), (5000, 77777, 9, 511, 2)]
    with Scratch(spark, "test") as scratch:
        got = {(r.item_a, r.item_b): (r.buyers_both, r.buyers_a, r.buyers_b, r.lift) for r in PU.items_bought_together(_log(spark, rows), scratch).collect()}
    items = defaultdict(set)
    for u, item, _, _, action in rows:
        if action == 2 and item is not None:
            items[u].add(item)
    buyers = Counter(i for found in items.values() for i in found)
    both = Counter()
    for found in items.values():
        both.update(combinations(sorted(i for i in found if buyers[i] > 1), 2))
    want = {(a, b): (n, buyers[a], buyers[b], pytest.approx(n * len(items) / (buyers[a] * buyers[b]))) for (a, b), n in both.items() if n > 1}
    assert len(want) > 1000 and got == want


class _Lists(Scratch):
    """Keeps note of the users whose items are listed to be paired."""

    users = frozenset()

    def save(self, df, keep=False):
        saved = super().save(df, keep)
        if dict(saved.dtypes).get("items") == "array<bigint>":
            self.users = {r.user_id for r in saved.select("user_id").distinct().collect()}
        return saved


def test_pairs_of_busy_users(spark, monkeypatch):
    monkeypatch.setattr(PU, "BUSY_ITEMS", 12)
    monkeypatch.setattr(PU, "ITEM_BLOCK", 8)
    rng = random.Random(5)
    # users 1 to 4 are busy; only 1 and 2 buy the items from 100 on, and 1 is the busiest
    found = {1: {*range(60), *range(100, 130)}, 2: {*range(0, 60, 3), *range(100, 130)}, 3: set(range(20, 50)), 4: set(range(40, 56))}
    found |= {u: {rng.randrange(60) for _ in range(6)} for u in range(5, 15)}
    with _Lists(spark, "test") as scratch:
        rows = PU.items_bought_together(_log(spark, [(u, i, 9, 511, 2) for u, items in found.items() for i in items]), scratch).collect()
        assert 1 not in scratch.users and 2 in scratch.users
    both = Counter(pair for items in found.values() for pair in combinations(sorted(items), 2))
    assert {(r.item_a, r.item_b): r.buyers_both for r in rows} == {pair: n for pair, n in both.items() if n > 1}


def test_cohorts_show_months_without_returns(spark):
    rows = [(1, 3, 9, 511, 2), (1, 3, 9, 530, 2), (1, 3, 9, 1111, 2), (2, 3, 9, 611, 2), (3, 3, 8, 511, 2), (3, 3, 8, 401, 0),
            (4, 3, None, 401, 2), (4, 3, 8, None, 2), (5, 3, 8, 1111, 2), (5, 3, 8, 1111, 2)]
    got = {(r.cohort_month, r.month): (r.customers, r.active, r.share) for r in PU.repeat_purchase_cohorts(_log(spark, rows)).collect()}
    assert got == {(5, 5): (2, 2, 1.0), (5, 6): (2, 0, 0.0), (5, 11): (2, 1, 0.5), (6, 6): (1, 1, 1.0), (6, 11): (1, 0, 0.0), (11, 11): (1, 1, 1.0)}


def test_segments_are_nearest_to_their_own_mean(spark, data_dir):
    rows = customers.customer_segments(spark, data_dir).collect()
    x = np.array([[np.log1p(r.purchases), np.log1p(r.merchants), np.log1p(r.purchase_days), r.sale_share] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    segment = np.array([r.segment for r in rows])
    means = np.array([x[segment == k].mean(axis=0) for k in range(1, 6)])
    nearest = ((x[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest == segment).mean() >= 0.99
    average = [np.mean([r.purchases for r in rows if r.segment == k]) for k in range(1, 6)]
    assert average == sorted(average, reverse=True)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, customers.customer_segments(spark, data_dir).collect()))


@pytest.mark.parametrize("buyers,segments", [(0, 0), (1, 1), (3, 3), (6, 5), (9, 5)])
def test_segments_of_few_buyers(spark, buyers, segments):
    rows = [(u, 3, s, 511, 2) for u in range(buyers) for s in range(u + 1)] + [(100 + u, 3, 0, 511, 2) for u in range(3) if buyers]
    with Scratch(spark, "test") as scratch:
        got = {r.user_id: r.segment for r in PU.segment_buyers(PU.buyer_measures(_log(spark, rows)), scratch).collect()}
    assert set(got.values()) == set(range(1, segments + 1))
    assert all(got[100 + u] == got[0] for u in range(3) if buyers)


def test_top_merchants_equal_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr("shoplytics.operators.recommend.USER_BLOCK", 7)
    monkeypatch.setattr("shoplytics.operators.recommend.MERCHANT_BLOCK", 5)
    rng = np.random.default_rng(4)
    u, m = rng.integers(-2, 3, (30, 3)).astype(float), rng.integers(-2, 3, (23, 3)).astype(float)  # many ties
    bought = {i: set(rng.choice(23, rng.integers(0, 23), replace=False).tolist()) for i in range(30)}
    tables = [spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], f"{key} long, factor array<double>") for x, key in ((u, "user_id"), (m, "seller_id"))]
    rows = spark.createDataFrame([(i, s) for i, known in bought.items() for s in known], "user_id long, seller_id long")
    got = defaultdict(list)
    for r in top_merchants(*tables, rows, 10).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r["rank"], r.merchant_id, r.score))
    for i in range(30):
        best = sorted((s for s in range(23) if s not in bought[i]), key=lambda s: (-(u[i] @ m[s]), s))[:10]
        assert got[i] == [(k, s, u[i] @ m[s]) for k, s in enumerate(best, 1)]


def test_hidden_merchants_score_higher(spark):
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "user_log.parquet"))
    rows = [(r.user_id, r.seller_id) for r in PU.purchases(log, "seller_id").select("user_id", "seller_id").orderBy("log_seq").collect()]
    known = defaultdict(set)
    for user, merchant in rows:
        known[user].add(merchant)
    rng = random.Random(8)
    merchants = sorted({m for found in known.values() for m in found})
    hidden = {user: rng.choice(sorted(found)) for user, found in known.items() if len(found) > 1}
    rest = spark.createDataFrame([r for r in rows if hidden.get(r[0]) != r[1]], "user_id long, seller_id long")
    with Scratch(spark, "test") as scratch:
        users, sellers = ({r[0]: np.array(r[1]) for r in f.collect()} for f in factorise(rest, scratch))
    wins = []
    for user, merchant in hidden.items():
        other = rng.choice([m for m in rng.sample(merchants, 200) if m not in known[user]])
        wins.append(users[user] @ sellers.get(merchant, np.zeros(8)) > users[user] @ sellers.get(other, np.zeros(8)))
    assert len(known) > 5000 and np.mean(wins) >= 0.65


def test_recommendations_without_purchases(spark):
    with Scratch(spark, "test") as scratch:
        assert recommend(PU.purchases(_log(spark, []), "seller_id"), scratch).count() == 0


def test_totals_of_merchants_are_dealt_by_rows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 10)
    rows = [(u, 3, u % 4 or None, day, u % 3) for u in range(100) for day in (511, 530, 611)]
    sales = PU.merchant_sales(_log(spark, rows))
    assert {(r.level, r.merchant_id, r.month): (r.visitors, r.buyers, r.purchases) for r in sales.where("coalesce(merchant_id, 1) = 1").collect()} == {
        ("merchant_month", 1, 5): (25, 8, 16), ("merchant_month", 1, 6): (25, 8, 8), ("merchant", 1, None): (25, 8, 24),
        ("month", None, 5): (75, 25, 50), ("month", None, 6): (75, 25, 25), ("total", None, None): (75, 25, 75)}
    plan = sales._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id#\d+L, 23\)", plan)  # 225 rows with a merchant


def test_replays_are_dealt_by_rows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 10)
    clean = cleaning.dedup_by_key(spark.range(120).selectExpr("id % 60 AS log_seq", "id % 60 AS user_id"))
    assert clean.count() == 60 and clean.rdd.getNumPartitions() == 12


def test_best_merchants_take_one_pair_of_blocks_at_a_time():
    merchants = [{"seller_id": i, "factor": [i / 2000, 1.0]} for i in range(2000)]
    row = {"users": [{"user_id": 1, "factor": [1.0, 0.0], "bought": [1999]}], "merchants": merchants}
    peaks = []
    for rows in (2, 40):
        batch = pa.RecordBatch.from_pylist([row] * rows)
        tracemalloc.start()
        for found in _best(2)([batch]):
            assert found.column("merchant_id").to_pylist() == [1998, 1997]
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
