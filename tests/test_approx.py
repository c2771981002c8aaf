"""Bounded-memory estimates stay within their stated error bounds."""

from pyspark.sql import functions as F

from shoplytics.operators import features as FE
from shoplytics.operators import profiling as P
from shoplytics.operators import rankings as RK
from shoplytics.operators import sketches as SK
from shoplytics.sources.tables import read_table


def test_heavy_hitters_bounds(spark, data_dir):
    log = read_table(spark, data_dir, "user_log")
    est = {r.item_id: r.score for r in SK.approx_hot_items(log).collect()}
    true = {r.item_id: r.score for r in RK.scored_items(log).collect()}
    total = sum(true.values())
    t = sorted(true.values(), reverse=True)[99]
    assert len(est) == 100
    assert all(abs(est[i] - true[i]) <= 0.001 * total for i in est)
    assert all(i in est for i, v in true.items() if v > t + 0.002 * total)
    assert all(true[i] >= t - 0.002 * total for i in est)


def test_heavy_hitters_with_few_counters_still_underestimate(spark, data_dir):
    log = read_table(spark, data_dir, "user_log").where("time_stamp = 1111 AND item_id IS NOT NULL AND action_type IS NOT NULL")
    est = {r.item_id: r.score for r in SK.heavy_hitters(log.repartition(4), "item_id", "action_type", 50).collect()}
    true = {r.item_id: r.score for r in RK.scored_items(log).collect()}
    total = sum(true.values())
    assert all(true[i] - total / 51 <= est[i] <= true[i] for i in est)


def test_distinct_buyers_estimate(spark, data_dir):
    log = read_table(spark, data_dir, "user_log")
    est = {r.seller_id: r.buyers for r in SK.approx_distinct_buyers_per_merchant(log).collect()}
    rows = log.where("time_stamp = 1111 AND action_type = 2 AND seller_id IS NOT NULL")
    true = {r.seller_id: (r.d, r.n) for r in rows.groupBy("seller_id").agg(
        F.count_distinct("user_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert est.keys() == true.keys()
    assert all(1 <= est[s] <= true[s][1] for s in est)
    close = sum(abs(est[s] - true[s][0]) <= 0.05 * true[s][0] for s in est)
    assert close >= 0.95 * len(est)


def test_approx_profile_and_pair_activity(spark, data_dir):
    log = read_table(spark, data_dir, "user_log")
    prof = P.profile(log, approx_distinct=True).collect()
    for r in prof:
        true = log.select(r.column_name).distinct().where(F.col(r.column_name).isNotNull()).count()
        assert abs(r.distinct_values - true) <= 0.05 * true and r.distinct_values <= r.non_null
    approx = {(r.user_id, r.merchant_id): r for r in FE.pair_activity(log, approx=True).collect()}
    exact = {(r.user_id, r.merchant_id): r for r in FE.pair_activity(log).collect()}
    assert approx.keys() == exact.keys()
    ok = 0
    for key, a in approx.items():
        e = exact[key]
        assert (a.total_logs, a.one_clicks, a.purchase_times) == (e.total_logs, e.one_clicks, e.purchase_times)
        good = True
        for c in ("unique_item_ids", "categories", "browse_days"):
            assert (a[c] == 0) == (e[c] == 0)
            # Rows without an item can give more distinct values than total_logs.
            assert a[c] <= a.total_logs or e[c] > e.total_logs
            good = good and abs(a[c] - e[c]) <= 0.05 * e[c]
        ok += good
    assert ok >= 0.95 * len(approx)
