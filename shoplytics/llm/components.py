"""Connected components of a graph of any size, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.session import Scratch

ROUNDS = 60  # a graph of n nodes needs about log(n) rounds; this only stops a faulty loop


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every node of ``edges`` (``a``, ``b``).

    Each round first points every node's larger neighbours at the smallest node next to it
    and then does the same with its smaller neighbours, until only stars around the smallest
    ids remain.  Work per round is linear in the edges.  Edges with a null end and loops count
    for nothing; nodes without any other edge are not returned.
    """
    current = scratch.save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(current)
    for _ in range(ROUNDS):
        if state[0] == 0:
            break
        both = current.union(current.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # saved, since it is read twice
        upward = scratch.save(both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        lowest = upward.groupBy("a").agg(F.min("b").alias("m"))
        downward = upward.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = scratch.save(downward.union(lowest.select("a", "m")).distinct())
        new_state = _state(following)
        scratch.drop(upward)
        scratch.drop(current)
        current = following
        if new_state == state:
            break
        state = new_state
    else:
        raise RuntimeError(f"components not settled after {ROUNDS} rounds")
    stars = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(current.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
