"""Merkle manifest of a dataset, built level by level with lag and lead.

Every row is a leaf, the digest of its columns.  The leaves of a group, in key order, are the
lowest level of a tree in which every run of ``fan_out`` nodes has one parent, the digest of
theirs; the roots of all groups are leaves of one more tree.  Whoever knows the root can check
a single row with the siblings on its path.

A node sits in the row of its first leaf.  So on each level the siblings of a node lie a fixed
number of rows before or after it, where ``lag`` and ``lead`` find them.  One window covers a
block of 1024 leaves (for two children), whose top nodes are then the leaves of the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.ordering import with_positions
from shoplytics.session import Scratch

#: Leaves in one window at most.
BLOCK = 1024


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: per column its length in bytes, ``:`` and its value, or ``-`` for null.

    The lengths keep apart rows whose values only run together to the same text.
    """
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _climb(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Add ``path`` (siblings before and after, per level) and ``top`` (the block's node, in its first row)."""
    window = "(PARTITION BY `group`, block ORDER BY position{})"
    nodes = nodes.selectExpr("*", f"position DIV {fan_out ** levels} AS block", "digest AS top")
    for level in range(levels):
        step = fan_out ** level  # leaves below a node, and rows from one node to the next
        slot = f"position DIV {step} % {fan_out}"
        over = window.format("")
        before = [f"IF({slot} >= {k}, LAG(top, {k * step}) OVER {over}, '')" for k in range(fan_out - 1, 0, -1)]
        after = [f"IF({slot} < {fan_out - k} AND position + {k * step} < size, LEAD(top, {k * step}) OVER {over}, '')" for k in range(1, fan_out)]
        nodes = nodes.selectExpr("*", f"IF(size > {step} AND position % {step} = 0, STRUCT(CONCAT({', '.join(before)}) AS before, "
                                      f"CONCAT({', '.join(after)}) AS after), NULL) AS siblings{level}")
        parent = f"IF(size > {step}, SHA2(CONCAT(siblings{level}.before, top, siblings{level}.after), 256), top)"
        nodes = nodes.selectExpr("* EXCEPT (top)", f"IF(position % {step * fan_out} = 0, {parent}, NULL) AS top")
    # the node above a leaf is in the last row, up to the leaf's own, that holds one of its level
    so_far = window.format(" ROWS UNBOUNDED PRECEDING")
    path = [f"LAST(siblings{level}) IGNORE NULLS OVER {so_far}" for level in range(levels)]
    return nodes.selectExpr(f"* EXCEPT ({', '.join(f'siblings{level}' for level in range(levels))})", f"ARRAY_COMPACT(ARRAY({', '.join(path)})) AS path")


def _trees(nodes: DataFrame, fan_out: int, scratch: Scratch) -> DataFrame:
    """Add ``path`` and ``root`` to ``nodes`` (``group``, ``position``, ``size``, ``digest``)."""
    largest = nodes.agg(F.max("size")).first()[0] or 1
    levels = 1
    while fan_out ** levels < largest and fan_out ** (levels + 1) <= BLOCK:
        levels += 1
    span = fan_out ** levels
    climbed = _climb(nodes, fan_out, levels)
    tops = scratch.save(climbed.where("top IS NOT NULL").selectExpr(
        "`group`", "block AS position", f"(size + {span - 1}) DIV {span} AS size", "top AS digest"), keep=True)
    if largest > span:
        upper = scratch.save(_trees(tops, fan_out, scratch).selectExpr("`group`", "position AS block", "path AS rest", "root"), keep=True)
    else:
        upper = tops.selectExpr("`group`", "position AS block", "CAST(ARRAY() AS ARRAY<STRUCT<before: STRING, after: STRING>>) AS rest", "digest AS root")
    return climbed.drop("top").join(upper, ["group", "block"]).selectExpr("* EXCEPT (block, path, rest)", "CONCAT(path, rest) AS path")


def manifest(rows: DataFrame, leaf: Column, group: str, key: str, keep: tuple[str, ...] = (), fan_out: int = 2) -> DataFrame:
    """The place of every row in the tree over ``rows``.

    Returns ``key``, the columns of ``keep``, and ``leaf``, ``subroot`` (root of the row's
    group), ``root`` and ``path``: per level, from the leaf up, the digests of the siblings
    ``before`` and ``after`` the node.  Groups come in byte order, null first, and so do keys
    within a group.  Rows with equal keys are ordered by their digests, so repeated rows are
    leaves like any other.  A group of one row has the leaf as its subroot; without rows there
    is no tree.  Only the leaf's digest is sorted and moved, never the row's values.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("group"), F.struct(F.col(key).alias("key"), *[F.col(c) for c in keep]).alias("row"),
                         leaf.alias("digest"))
    with Scratch(rows.sparkSession, "manifest") as scratch:
        leaves = leaves.withColumn("key", F.col("row.key"))
        trees = _trees(with_positions(leaves, "group", ["key", "digest"], scratch, keep=True), fan_out, scratch)
        tops = scratch.save(trees.where("position = 0").select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("root").alias("digest")), keep=True)
        forest = _trees(with_positions(tops, "group", ["name"], scratch, keep=True), fan_out, scratch)
        forest = scratch.save(forest.select(F.col("name").alias("group"), F.col("path").alias("rest"), F.col("root").alias("whole")), keep=True)
    return trees.join(forest, "group").select(
        F.col("row.key").alias(key), *[F.col(f"row.{c}").alias(c) for c in keep], F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
        F.col("whole").alias("root"), F.concat("path", "rest").alias("path"))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; it differs from the true one if the row was changed."""
    return F.aggregate(path, leaf, lambda node, siblings: digest(siblings["before"], node, siblings["after"]))


def path_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the leaf up."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))
