"""Accounts that act like programs rather than people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.schemas import CLICK
from shoplytics.session import Scratch

#: More actions than a person makes on one day: two a minute for over eight hours.
MOST_A_DAY = 1000
#: A habit is called missing if it was to be expected this often and was seen in at most a tenth of that.
LEAST_EXPECTED = 10
#: Days and actions a day from which an even pace is telling.
STEADY_DAYS, STEADY_ACTIONS = 10, 5


def account_habits(log: DataFrame) -> DataFrame:
    """Per user: ``actions``, how many are no clicks (``interested``), how many return to an item seen
    before (``returns``), active ``days``, and mean, variance and maximum of the actions on those days.

    Rows without an action type, item or day count in ``actions`` only.  Rows of one user are
    summed per item and per day before they meet.
    """
    items = log.groupBy("user_id", "item_id").agg(
        F.count("*").alias("actions"), F.count(F.when(F.col("action_type") != CLICK, 1)).alias("interested"))
    days = log.where(F.col("time_stamp").isNotNull()).groupBy("user_id", "time_stamp").agg(F.count("*").alias("n"))
    return items.groupBy("user_id").agg(
        F.sum("actions").alias("actions"), F.sum("interested").alias("interested"),
        F.coalesce(F.sum(F.when(F.col("item_id").isNotNull(), F.col("actions") - 1)), F.lit(0)).alias("returns"),
    ).join(days.groupBy("user_id").agg(
        F.count("*").alias("days"), F.avg("n").alias("daily_mean"), F.var_pop("n").alias("daily_variance"),
        F.max("n").alias("busiest_day")), "user_id", "left")


def crawler_accounts(log: DataFrame, scratch: Scratch) -> DataFrame:
    """Users that no person can be, or that lack two habits of people.

    ``too_busy``: over ``MOST_A_DAY`` actions on one day; this alone is enough.  Of the others two are needed:
    ``only_looks``: hardly ever puts in the cart, buys or marks anything.
    ``never_returns``: hardly ever comes back to an item.
    ``steady``: about the same number of actions every day, far more even than chance.
    What is usual is the average of all users' shares, so one huge account does not shift it.
    To leave these accounts out, join the log with them by ``left_anti`` on ``user_id``.
    """
    users = scratch.save(account_habits(log.where(F.col("user_id").isNotNull())))
    usual = users.agg(*[F.coalesce(F.avg(F.col(c) / F.col("actions")), F.lit(0.0)) for c in ("interested", "returns")]).first()

    def missing(habit: str, share: float):
        expected = F.col("actions") * share
        return (expected >= LEAST_EXPECTED) & (F.col(habit) <= expected / 10)

    signs = {"too_busy": F.col("busiest_day") > MOST_A_DAY, "only_looks": missing("interested", usual[0]), "never_returns": missing("returns", usual[1]),
             "steady": (F.col("days") >= STEADY_DAYS) & (F.col("daily_mean") >= STEADY_ACTIONS) & (F.col("daily_variance") <= F.col("daily_mean") / 4)}
    judged = users.select("user_id", "actions", "interested", "returns", F.coalesce("days", F.lit(0)).alias("days"),
                          F.coalesce("busiest_day", F.lit(0)).alias("busiest_day"), *[F.coalesce(sign, F.lit(False)).alias(name) for name, sign in signs.items()])
    lacking = sum(F.col(c).cast("int") for c in ("only_looks", "never_returns", "steady"))
    return scratch.save(judged.where(F.col("too_busy") | (lacking >= 2)), keep=True)
