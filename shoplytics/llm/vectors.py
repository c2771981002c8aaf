"""Embedding near-duplicates by quantised tile products with proven error bounds.

Vectors are scaled to length 1 and rounded to 8-bit numbers; how far the rounding moved each
vector is known exactly.  Tasks multiply tiles of rounded vectors, which is cheap, and the
two distances bound the error of every product.  Only pairs that may reach the threshold
within that bound are computed again in double precision, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.components import connected_components
from shoplytics.session import Scratch
from shoplytics.sources.tables import table_path

THRESHOLD = 0.93
#: Different vectors per tile side on average.
TILE = 1024
#: Pairs recomputed at once.
_EXACT_PAIRS = 100_000
#: Dimensions multiplied at once: sums of 8-bit products stay exact in 32-bit floats.
_DIMENSIONS = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows (as floats), their scale, and how far rounding moved each unit vector."""
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None]).astype(np.int8)
    moved = np.linalg.norm(unit - rounded * scale[:, None], axis=1)
    return rounded.astype(np.float32), scale, moved


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``x`` and ``y`` whose cosine is at least ``threshold``."""
    x, y = x.astype(np.float64), y.astype(np.float64)
    x_length, y_length = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    (qx, sx, ex), (qy, sy, ey) = quantise(x / x_length[:, None]), quantise(y / y_length[:, None])
    products = np.zeros((len(x), len(y)))
    for d in range(0, x.shape[1], _DIMENSIONS):
        products += qx[:, d:d + _DIMENSIONS] @ qy[:, d:d + _DIMENSIONS].T
    # |x.y - qx.qy| <= |x||y - qy| + |x - qx||qy|, with |x| = 1 and |qy| <= 1 + |y - qy|
    bound = ey[None, :] + ex[:, None] * (1 + ey[None, :]) + 1e-9
    rows, columns = np.nonzero(products * sx[:, None] * sy[None, :] + bound >= threshold)
    exact = [np.einsum("ij,ij->i", x[rows[k:k + _EXACT_PAIRS]], y[columns[k:k + _EXACT_PAIRS]])
             for k in range(0, len(rows), _EXACT_PAIRS)]
    if not exact:
        return rows, columns
    linked = np.concatenate(exact) / (x_length[rows] * y_length[columns]) >= threshold
    return rows[linked], columns[linked]


def _smallest_reachable(left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple:
    """Smallest id that each side's vectors reach over the links of one tile."""
    left, right = left.copy(), right.copy()
    while True:
        before = left.sum(), right.sum()
        np.minimum.at(left, rows, right[columns])
        np.minimum.at(right, columns, left[rows])
        if before == (left.sum(), right.sum()):
            return left, right


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                (ids_x, copies_x, x), (ids_y, copies_y, y) = (
                    (np.array([v["id"] for v in tile[side]]), np.array([v["copies"] for v in tile[side]]),
                     np.array([v["vector"] for v in tile[side]])) for side in ("x", "y"))
                rows, columns = linked_pairs(x, y, threshold)
                if tile["same"]:  # both orders of a pair are there; a vector doesn't link to itself
                    other = rows != columns
                    rows, columns = rows[other], columns[other]
                low_x, low_y = _smallest_reachable(ids_x, ids_y, rows, columns)
                sides = [(ids_x, np.bincount(rows, copies_y[columns], len(ids_x)), low_x)]
                if not tile["same"]:
                    sides.append((ids_y, np.bincount(columns, copies_x[rows], len(ids_y)), low_y))
                for ids, links, low in sides:
                    some = links > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(low[some])],
                                                     names=["id", "links", "low"])

    return compare


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Returns one row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id reachable)
    and ``kept`` (true for that vector).  Equal vectors are compared once and counted as
    often as they occur.  Vectors that are null, empty, all zero or hold null, NaN or
    infinite numbers, vectors without a label or id, and vectors of different lengths link
    with nothing.  Other columns are not read.
    """
    value = F.col("embedding")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & value.isNotNull()
              & ~F.exists(value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(value, lambda v: v != 0))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    keys = ["label", "size", "k0", "k1"]
    keyed = rows.withColumns({"size": F.size("embedding"), "k0": F.xxhash64("embedding"), "k1": F.xxhash64(F.lit(1), "embedding")})
    with Scratch(vectors.sparkSession, "vectors") as scratch:
        distinct = keyed.where("usable").groupBy(*keys).agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
        distinct = scratch.save(distinct, keep=True)
        sides = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
        placed = distinct.join(F.broadcast(sides) if sides.count() <= 10_000 else sides, ["label", "size"])
        blocks = scratch.save(placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
                              .groupBy("label", "size", "tiles", "block")
                              .agg(F.collect_list(F.struct("id", "copies", "vector")).alias("members")))
        # every block meets itself and those after it; a row is a pair of bounded blocks
        pairs = blocks.select("label", "size", "block", F.explode(F.sequence("block", F.col("tiles") - 1)).alias("other"), F.col("members").alias("x"))
        tiles = (pairs.join(blocks.select("label", "size", F.col("block").alias("other"), F.col("members").alias("y")), ["label", "size", "other"])
                 .select("x", "y", (F.col("block") == F.col("other")).alias("same")))
        kind = vectors.schema["vec_id"].dataType.simpleString()
        found = scratch.save(tiles.mapInArrow(_compare(threshold), f"id {kind}, links long, low {kind}"))
        links = scratch.save(found.groupBy("id").agg(F.sum("links").alias("links")), keep=True)
        components = scratch.save(connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")), scratch), keep=True)
    result = (distinct.join(links, "id", "left").join(components, "id", "left")
              .select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    single = F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id"))
    return (keyed.drop("embedding").join(result, keys, "left")
            .select("vec_id", F.when(F.col("usable"), F.col("links")).otherwise(0).alias("n_links"), single.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` of one label at a cosine of 0.93."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
