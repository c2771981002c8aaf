"""Rankings, demographics and pair features on hand-made rows that separate the rules."""

import pytest

from shoplytics.operators import demographics as D
from shoplytics.operators import features as FE
from shoplytics.operators import rankings as RK
from tests.fixtures import edge_info, edge_log, ranking


@pytest.fixture(scope="module")
def log(spark):
    return edge_log(spark)


@pytest.fixture(scope="module")
def info(spark):
    return edge_info(spark)


def test_hot_items_ties_by_key_and_click_only_scores_zero(log):
    assert ranking(RK.hot_items(log), "item_id") == [(3, 7), (23, 7), (24, 4), (25, 0)]


def test_hot_items_dedup_counts_first_non_click(log):
    assert ranking(RK.hot_items_dedup(log), "item_id") == [(3, 7), (23, 4), (24, 4)]


def test_young_merchants_requires_gender_and_age_under_30(log, info):
    assert ranking(RK.young_merchants(log, info), "seller_id") == [(100, 7)]


def test_young_merchants_dedup_first_click_hides_purchase(log, info):
    assert ranking(RK.young_merchants_dedup(log, info), "seller_id") == [(100, 4), (200, 3)]


def test_young_merchants_dedup_probing_item_ids(log, info):
    out = RK.young_merchants_dedup(log, info, cohort_key="item_id")
    assert ranking(out, "seller_id") == [(200, 7)]


def test_top_k_limit(log):
    assert ranking(RK.hot_items(log, k=2), "item_id") == [(3, 7), (23, 7)]


def test_gender_share_keeps_null_age(log, info):
    rows = {r.gender: (r.buyers, r.total, r.share) for r in D.buyer_gender_share(log, info).collect()}
    assert rows == {0: (3, 5, 0.6), 1: (2, 5, 0.4)}


def test_age_share_bands_can_sum_below_one(log, info):
    rows = {r.age_band: (r.buyers, r.total, r.share) for r in D.buyer_age_share(log, info).collect()}
    assert len(rows) == 7
    for band in ("18-24", "25-29", "30-34", ">=50"):
        assert rows[band] == (1, 5, 0.2)
    for band in ("<18", "35-39", "40-49"):
        assert rows[band] == (0, 5, 0.0)


def test_share_of_empty_population_is_null(spark, log, info):
    rows = D.buyer_gender_share(log, info, day=101).collect()
    assert {r.gender: (r.buyers, r.total, r.share) for r in rows} == {0: (0, 0, None), 1: (0, 0, None)}


def test_buyer_counts_need_both_fields(log, info):
    by_gender = {r.gender: r.buyers for r in D.buyer_counts_by(log, info, "gender").collect()}
    by_age = {r.age_range: r.buyers for r in D.buyer_counts_by(log, info, "age_range").collect()}
    assert by_gender == {0: 3, 1: 1}
    assert by_age == {2: 1, 3: 1, 4: 1, 7: 1}


def test_pair_activity_does_not_repeat_rows_for_distinct_counts(log):
    plan = FE.pair_activity(log)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Expand" not in plan


def test_pair_activity_counts(log):
    rows = {(r.user_id, r.merchant_id): tuple(r)[2:] for r in FE.pair_activity(log).collect()}
    assert rows[(1, 100)] == (4, 1, 1, 1, 1, 0, 1, 1)
    assert rows[(2, 100)] == (2, 2, 2, 2, 0, 0, 2, 0)


def test_first_actions_whole_row(log):
    rows = {(r.user_id, r.item_id): (r.log_seq, r.action_type) for r in RK.first_actions(log).collect()}
    assert rows[(1, 23)] == (1, 0)
    assert len(rows) == 10


def test_results_do_not_depend_on_partitioning(log, info):
    one = ranking(RK.hot_items_dedup(log.coalesce(1)), "item_id")
    many = ranking(RK.hot_items_dedup(log.repartition(7)), "item_id")
    assert one == many


def test_comparison_leaves_click_only_items_out_of_the_dedup_ranking(log):
    rows = {r.item_id: tuple(r)[1:] for r in RK.item_ranking_comparison(log).collect()}
    assert rows[25] == (0, 0, 4, None)
    assert rows[3] == (7, 7, 1, 1) and rows[23] == (7, 4, 2, 2) and rows[24] == (4, 4, 3, 3)


def test_generic_counts_and_shares(spark, log, info):
    from shoplytics.operators import cleaning as C
    buyers = D.distinct_buyers(log)
    joined = C.with_profile(buyers, C.known_demographics(info, keep_null_age=True))
    shares = {r.gender: (r["count"], r.total, r.share) for r in D.share_by(joined, "gender").collect()}
    assert shares == {0: (3, 5, 0.6), 1: (2, 5, 0.4)}
    ranked = [tuple(r) for r in D.count_by(log, "seller_id", sort=True).collect()]
    assert ranked[0] == (100, 8)


def test_valid_integers_parses_signed_tokens(spark):
    from shoplytics.operators.cleaning import valid_integers
    # Made-up action tokens as they arrive in raw text.
    df = spark.createDataFrame([("+2",), ("-1",), ("x",), ("+",), ("2.0",), (" 2",), ("3",)], "a string")
    assert sorted(r.a for r in valid_integers(df, "a").collect()) == [-1, 2, 3]


def test_histogram_edges(spark):
    from shoplytics.operators.profiling import histogram
    one = spark.createDataFrame([(1111,), (1111,)], "time_stamp int")
    rows = histogram(one, "time_stamp").orderBy("bin").collect()
    assert [r.rows for r in rows] == [0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert rows[0].lower == 1110.5 and abs(rows[-1].upper - 1111.5) < 1e-9
    spread = spark.createDataFrame([(v,) for v in (511, 520, 1112, None)], "time_stamp int")
    counts = [r.rows for r in histogram(spread, "time_stamp").orderBy("bin").collect()]
    assert counts == [2, 0, 0, 0, 0, 0, 0, 0, 1]


def test_activity_runs_gaps_and_islands(spark):
    # Made-up activity: user 1 on May 30-31 and Jun 1 (one run across the month end),
    # then Jun 3; user 2 twice on one day and on an invalid day code.
    rows = [(1, 530), (1, 531), (1, 601), (1, 601), (1, 603), (2, 1111), (2, 1111), (2, 1399)]
    log = spark.createDataFrame([(i, u, 1, 1, 1, 1, d, 0) for i, (u, d) in enumerate(rows)],
                                edge_log(spark).schema)
    got = {r.user_id: (r.active_days, r.runs, r.longest_run) for r in D.activity_runs(log).collect()}
    assert got == {1: (4, 2, 3), 2: (1, 1, 1)}


def test_daily_action_funnel(log):
    rows = {r.time_stamp: tuple(r)[1:] for r in D.daily_action_funnel(log).collect()}
    # Day 1111: clickers {1, 6}, carters {5}, buyers {1, 12, 2, 3, 4, 7, 99}, favouriters {1}.
    assert rows[1111] == (2, 1, 7, 1, 0.5)
    assert rows[601] == (0, 0, 1, 0, None)
