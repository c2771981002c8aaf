"""Positions in sorted order, without bringing a whole table or group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import Scratch


def with_positions(rows: DataFrame, group: str, order_by: list[str], scratch: Scratch, keep: bool = False) -> DataFrame:
    """Add ``position`` (from 0 within ``group``, nulls first) and ``size`` (rows of the group).

    ``group`` must not be null; rows that are equal in ``order_by`` are numbered in any order.
    Rows are dealt into sorted ranges and numbered within them; a table of one row per range
    and group says where each begins.  So a group that holds most rows is spread over many
    tasks.  The numbered rows are saved in ``scratch`` (kept there with ``keep``).
    """
    keys = [group, *order_by]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__place", F.monotonically_increasing_id())
    placed = scratch.save(placed, keep=keep).withColumn("__range", F.shiftright("__place", 33))
    ranges = placed.groupBy("__range", group).agg(F.min("__place").alias("__first"), F.count("*").alias("__n"))
    whole = Window.partitionBy(group)
    ranges = ranges.select("__range", group, F.sum("__n").over(whole).alias("size"),
                           (F.sum("__n").over(whole.orderBy("__range")) - F.col("__n") - F.col("__first")).alias("__shift"))
    return (placed.join(scratch.save(ranges, keep=keep), ["__range", group])
            .withColumn("position", F.col("__place") + F.col("__shift")).select(*rows.columns, "position", "size"))
