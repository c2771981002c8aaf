"""Bounded-memory estimates: heavy hitters and distinct counts.

``heavy_hitters`` keeps a weighted Misra-Gries summary of at most ``counters`` keys in
each task, fed one Arrow batch at a time, so a task's memory does not grow with the
number of distinct keys.  Each estimate undercounts its key's true weight by at most
W / (counters + 1), W being the total weight, after the per-task summaries are added
up.  Weights must be non-negative.  Distinct counts use Spark's HyperLogLog++.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.rankings import top_k


def heavy_hitters(df: DataFrame, key: str, weight: str, counters: int = 2000) -> DataFrame:
    """``(key, estimate)``: summed-weight estimates of the heaviest keys."""
    rows = df.select(F.col(key).cast("bigint").alias(key), F.col(weight).cast("bigint").alias(weight))

    # Defined here so the task code travels with the closure (workers need no package).
    def summarize(batches):
        keys = np.empty(0, dtype=np.int64)
        vals = np.empty(0, dtype=np.int64)
        for pdf in batches:
            pdf = pdf[pdf[weight] > 0]
            if pdf.empty:
                continue
            part = pdf.groupby(key, sort=False)[weight].sum()
            merged = pd.concat([pd.Series(vals, index=keys), part]).groupby(level=0).sum()
            if len(merged) > counters:
                # Misra-Gries reduction: subtract the (counters+1)-th largest weight.
                pos = len(merged) - counters - 1
                cut = np.partition(merged.to_numpy(), pos)[pos]
                merged = merged - cut
                merged = merged[merged > 0]
            keys = merged.index.to_numpy(dtype=np.int64)
            vals = merged.to_numpy(dtype=np.int64)
        yield pd.DataFrame({key: keys, "estimate": vals})

    summaries = rows.mapInPandas(summarize, schema=f"{key} bigint, estimate bigint")
    return summaries.groupBy(key).agg(F.sum("estimate").cast("bigint").alias("score"))


def approx_hot_items(log: DataFrame, day: int = 1111, k: int = 100, counters: int = 2000) -> DataFrame:
    """Estimated top k items of a day by summed action codes."""
    rows = log.where((F.col("time_stamp") == day) & F.col("action_type").isNotNull()
                     & F.col("item_id").isNotNull())
    return top_k(heavy_hitters(rows, "item_id", "action_type", counters), "score", "item_id", k)


def approx_distinct_per_key(df: DataFrame, key: str, value: str, name: str,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per ``key``, between 1 and the row count."""
    return df.groupBy(key).agg(
        F.least(F.greatest(F.approx_count_distinct(value, rsd), F.lit(1)),
                F.count(F.lit(1))).cast("bigint").alias(name))


def approx_distinct_buyers_per_merchant(log: DataFrame, day: int = 1111, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers of every merchant on a day."""
    rows = log.where((F.col("time_stamp") == day) & (F.col("action_type") == 2)
                     & F.col("seller_id").isNotNull() & F.col("user_id").isNotNull())
    return approx_distinct_per_key(rows, "seller_id", "user_id", "buyers", rsd)
