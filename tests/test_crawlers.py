"""Accounts that act like programs.  All log rows are made up for the tests."""

import numpy as np

from shoplytics.operators.crawlers import crawler_accounts
from shoplytics.session import Scratch

LOG = "user_id long, item_id long, time_stamp int, action_type int"


def _people(rng, users):
    """Shoppers who return to a few items and buy some of them, more on some days than on others."""
    return [(user, int(item), 600 + int(day), int(action)) for user in range(users)
            for item, day, action in zip(rng.integers(0, 40, 150), rng.zipf(1.5, 150) % 30, rng.choice([0, 0, 0, 0, 2, 3], 150))]


def _signs(spark, rows):
    with Scratch(spark, "test") as scratch:
        found = crawler_accounts(spark.createDataFrame(rows, LOG), scratch).collect()
    names = ("too_busy", "only_looks", "never_returns", "steady")
    return {r.user_id: {n for n in names if r[n]} for r in found}


def test_programs_are_found_and_people_are_not(spark):
    people = _people(np.random.default_rng(3), 60)
    sweeper = [(1000, k, 600 + k // 20, 0) for k in range(400)]  # each item once, 20 a day
    watcher = [(1001, k % 20, 600 + k // 20, 0) for k in range(400)]  # the same 20 items every day
    burst = [(1002, k % 300, 601, 2 if k % 5 == 0 else 0) for k in range(1001)]
    window_shopper = [(1003, k % 30, 600 + int(k ** 0.5), 0) for k in range(200)]  # never buys, otherwise like people
    full_day = [(1004, k % 300, 601, 2 if k % 5 == 0 else 0) for k in range(1000)]
    assert _signs(spark, people + sweeper + watcher + burst + window_shopper + full_day) == {
        1000: {"only_looks", "never_returns", "steady"}, 1001: {"only_looks", "steady"}, 1002: {"too_busy"}}


def test_one_huge_account_does_not_hide_itself(spark):
    """It makes up most of the log, so shares of all rows would call its habits usual."""
    people = _people(np.random.default_rng(4), 30)
    assert _signs(spark, people + [(1000, k, 600 + k % 20, 0) for k in range(15_000)]) == {1000: {"only_looks", "never_returns", "steady"}}


def test_missing_values_and_empty_log(spark):
    assert _signs(spark, []) == {}
    assert _signs(spark, [(1, None, None, None)] * 50 + [(None, 1, 600, 0)] * 2000 + [(2, 5, None, 2)]) == {}
