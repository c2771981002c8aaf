"""Merchant recommendations by matrix factorisation and an exact blocked top-k search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.models import canonical_layout
from shoplytics.operators.ordering import with_positions
from shoplytics.session import Scratch

#: Users and merchants compared in one task at a time, on average.
USER_BLOCK, MERCHANT_BLOCK = 1024, 8192


def _numbered(ids: DataFrame, column: str, name: str, scratch: Scratch) -> DataFrame:
    """Distinct ids with 32-bit numbers, which the factorisation needs."""
    ids = ids.select(column).distinct().withColumn("all", F.lit(0))
    return scratch.save(with_positions(ids, "all", [column], scratch).select(column, F.col("position").cast("int").alias(name)))


def factorise(bought: DataFrame, scratch: Scratch, rank: int = 8, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Factors of users (``user_id``, ``factor``) and merchants (``seller_id``, ``factor``).

    ``bought`` has one row per purchase.  How often a user bought from a merchant weighs by its
    logarithm, so a single very active account does not decide the factors.
    """
    pairs = scratch.save(bought.groupBy("user_id", "seller_id").agg(F.log1p(F.count("*")).cast("float").alias("weight")))
    users, merchants = _numbered(pairs, "user_id", "u", scratch), _numbered(pairs, "seller_id", "m", scratch)
    ratings = scratch.save(canonical_layout(pairs.join(users, "user_id").join(merchants, "seller_id").select("u", "m", "weight")))
    model = ALS(rank=rank, maxIter=12, regParam=1.0, alpha=1.0, implicitPrefs=True, seed=seed, userCol="u", itemCol="m", ratingCol="weight").fit(ratings)
    factors = [scratch.save(ids.join(found.withColumnRenamed("id", number), number).select(key, F.col("features").alias("factor")))
               for ids, found, number, key in ((users, model.userFactors, "u", "user_id"), (merchants, model.itemFactors, "m", "seller_id"))]
    return factors[0], factors[1]


def _best(k: int):
    """The ``k`` best merchants of a block for every user of another, without those bought from."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(batch.num_rows):  # a pair of blocks is large, and a batch may hold thousands
                row = batch.slice(place, 1).to_pylist()[0]
                users, merchants = row["users"], row["merchants"]
                ids = np.array([m["seller_id"] for m in merchants])
                order = np.argsort(ids)
                ids = ids[order]
                factors = np.array([m["factor"] for m in merchants], dtype=float)[order]
                scores = np.array([u["factor"] for u in users], dtype=float) @ factors.T
                for i, user in enumerate(users):
                    known = np.array(user["bought"], dtype=ids.dtype)
                    at = np.searchsorted(ids, known)
                    inside = at < len(ids)
                    scores[i, at[inside][ids[at[inside]] == known[inside]]] = -np.inf
                # ties go to the smaller merchant id, which comes first
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, top, axis=1)
                u, nth = np.nonzero(found > -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array(np.array([u["user_id"] for u in users])[u]), pa.array(ids[top[u, nth]]),
                                                  pa.array(found[u, nth])], names=["user_id", "merchant_id", "score"])

    return best


def _in_blocks(rows: DataFrame, key: str, size: int, name: str) -> tuple[DataFrame, int]:
    blocks = max(1, -(-rows.count() // size))
    return rows.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias(f"{name}_block")).agg(
        F.collect_list(F.struct(*rows.columns)).alias(name)), blocks


def top_merchants(users: DataFrame, merchants: DataFrame, bought: DataFrame, k: int) -> DataFrame:
    """Per user the ``k`` merchants with the largest product of factors, except those bought from.

    Blocks of users meet blocks of merchants in tasks of their own, which pass on only each
    user's best; the result is exact and holds fewer rows only where fewer merchants remain.
    """
    known = bought.groupBy("user_id").agg(F.collect_set("seller_id").alias("bought"))
    user_blocks, _ = _in_blocks(users.join(known, "user_id", "left").withColumn("bought", F.coalesce("bought", F.array().cast("array<bigint>"))),
                                "user_id", USER_BLOCK, "users")
    merchant_blocks, blocks = _in_blocks(merchants, "seller_id", MERCHANT_BLOCK, "merchants")
    meetings = user_blocks.withColumn("merchants_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(merchant_blocks, "merchants_block")
    found = meetings.select("users", "merchants").mapInArrow(_best(k), "user_id long, merchant_id long, score double")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "merchant_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "merchant_id", "score")


def recommend(bought: DataFrame, scratch: Scratch, k: int = 10, seed: int = 17) -> DataFrame:
    """``k`` new merchants for every user of ``bought`` (``user_id``, ``seller_id``), best first."""
    bought = scratch.save(bought.select("user_id", "seller_id"))
    if bought.isEmpty():
        return bought.sparkSession.createDataFrame([], "user_id long, rank int, merchant_id long, score double")
    users, merchants = factorise(bought, scratch, seed=seed)
    return scratch.save(top_merchants(users, merchants, bought, k), keep=True)
