"""MinHash near-duplicates by a chosen-path set similarity join.

Every document is its set of word shingles.  Documents with equal sets are one class from the
start.  Classes then walk down random trees: at each node a few minwise functions are drawn,
and a class goes on to the child named by its minwise value, so two sets stay together with
a probability equal to their similarity.  Small nodes are compared exhaustively; independent
trees are repeated until the target recall is reached.  Every link is confirmed on the full sets.

A large group of near copies would stay together down every path.  So each class is first
compared with one pivot per node, and what these links join is one group: nodes that hold
a single group are done, and only pairs from different groups are compared further on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.components import connected_components
from shoplytics.llm.words import mix64, shingle_hashes, text_slices, word_hashes
from shoplytics.session import Scratch
from shoplytics.sources.tables import table_path

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
#: Nodes are compared exhaustively when at most this many classes are outside their largest group.
FEW_OTHERS = 1024
MAX_DEPTH = 5

#: Minwise functions: one bit of each estimates similarity, and all of them choose paths.  Trees
#: that shared only a few would miss the same pairs, and repeating them would not reach the recall.
FUNCTIONS = 256
BITS = tuple(f"b{k}" for k in range(FUNCTIONS // 64))
#: The odd sketch of a set: bit k says whether an odd number of its shingles hash to k.  Two
#: sketches differ in at most as many bits as their sets differ in shingles, so rejecting by
#: this count loses no link; for texts of up to some hundred words it is nearly exact.
ODD_BITS = 1024
ODD = tuple(f"o{k}" for k in range(ODD_BITS // 64))
SKETCH = ("n_shingles", *BITS, *ODD)
#: How many standard deviations the number of differing bits may lie above the one expected
#: at the threshold before a pair is given up unconfirmed.
DEVIATIONS = 4.75
#: Comparing with pivots ends after this many rounds, or when a round joins fewer than one class in
#: a thousand; the exhaustive comparison settles what they leave.
PIVOT_ROUNDS = 10

_MULTIPLIERS = mix64(np.arange(1000, 1000 + FUNCTIONS, dtype=np.uint64)) | np.uint64(1)
#: Bits in the filter that tells scans which documents are candidates; its size is fixed.
_FILTER_WORDS = 1 << 17


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, shingles, starts, counts) for runs of whole texts; sets are not yet distinct."""
    for first, data, offsets in text_slices(texts):
        shingles, counts = shingle_hashes(*word_hashes(data, offsets), width)
        yield first, shingles, np.cumsum(counts) - counts, counts


def _profile(width: int):
    """Set size, fingerprint, path values, similarity bits and odd sketch of each document."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, starts, counts in _sets(batch.column("text"), width):
                n = len(counts)
                sizes = np.zeros(n, dtype=np.int64)
                prints = np.zeros((2, n), dtype=np.uint64)
                odd = np.zeros((n, ODD_BITS // 8), dtype=np.uint8)
                for i in np.flatnonzero(counts):
                    distinct = np.unique(shingles[starts[i]:starts[i] + counts[i]])
                    sizes[i] = len(distinct)
                    prints[:, i] = distinct.sum(), mix64(distinct).sum()
                    places = (distinct % np.uint64(ODD_BITS)).astype(np.int64)
                    odd[i] = np.packbits((np.bincount(places, minlength=ODD_BITS) & 1).astype(np.uint8))
                filled = np.flatnonzero(counts)
                paths = np.zeros((n, FUNCTIONS), dtype=np.int32)
                bits = np.zeros((len(BITS), n), dtype=np.uint64)
                for k, multiplier in enumerate(_MULTIPLIERS if len(filled) else ()):
                    least = mix64(np.minimum.reduceat(shingles * multiplier, starts[filled]))
                    bits[k // 64, filled] |= (least & np.uint64(1)) << np.uint64(k % 64)
                    paths[filled, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
                empty = counts == 0
                lists = pa.FixedSizeListArray.from_arrays(pa.array(paths.ravel()), FUNCTIONS).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(sizes),
                     *(pa.array(p.view(np.int64), mask=empty) for p in prints), lists,
                     *(pa.array(b.view(np.int64)) for b in bits),
                     *(pa.array(np.ascontiguousarray(o)) for o in odd.view(np.int64).T)],
                    names=["doc_id", "n_shingles", "p0", "p1", "paths", *BITS, *ODD])

    return profile


def trees_for(recall: float, threshold: float = THRESHOLD, depth: int = MAX_DEPTH) -> int:
    """Trees after which a pair at the threshold has met with probability ``recall``.

    A node draws one function, and a second with probability 1/threshold - 1, so that a pair
    at the threshold has one common child on average.
    """
    second = 1 / threshold - 1
    meets = 1.0
    for _ in range(depth):
        part = 1 - threshold * meets
        meets = 1 - ((1 - second) * part + second * part ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _children(node: Column, threshold: float) -> Column:
    """The children of ``node`` that a class goes on to, by its minwise values."""
    def child(draw: int) -> Column:
        place = F.pmod(F.xxhash64(node, F.lit(draw)), F.lit(FUNCTIONS)).cast("int")
        return F.xxhash64(node, place, F.element_at("paths", place + 1))

    second = F.pmod(F.xxhash64(node, F.lit(0)), F.lit(1000)) < int(1000 * (1 / threshold - 1))
    return F.when(second, F.array(child(1), child(2))).otherwise(F.array(child(1)))


def _differing(a: str, b: str, words: tuple[str, ...]) -> Column:
    """Number of bits of ``words`` in which two classes differ."""
    return sum((F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in words), F.lit(0))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two classes may reach the threshold: all but unlikely by their similarity bits,
    and possible by their odd sketches."""
    size = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return ((_differing(a, b, BITS) <= _most_differing(percent / 100))
            & (_differing(a, b, ODD) * (100 + percent) <= size * (100 - percent)))


def _most_differing(threshold: float) -> int:
    """Differing bits that a pair at the threshold practically never exceeds."""
    expected = (1 - threshold) / 2
    return math.ceil(FUNCTIONS * expected + DEVIATIONS * math.sqrt(FUNCTIONS * expected * (1 - expected)))


def _shingle_sets(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``id`` and ``shingles`` of the documents in ``ids`` (and of a few others).

    A filter of fixed size, made from the ids, tells the scan which texts to hash, so the
    texts themselves are never shuffled.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(_FILTER_WORDS * 64))
    words = (ids.select(F.floor(place / 64).cast("int").alias("w"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit"))
             .groupBy("w").agg(F.bit_or("bit").alias("bits")).collect())
    wanted = np.zeros(_FILTER_WORDS, dtype=np.int64)
    for row in words:
        wanted[row.w] = row.bits

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((wanted[at // 64] >> (at % 64) & 1).astype(bool)))
            for first, shingles, starts, counts in _sets(batch.column("text"), width):
                parts = [np.unique(shingles[s:s + c]).view(np.int64) for s, c in zip(starts, counts)]
                ends = np.cumsum([0] + [len(p) for p in parts])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(parts)), lists], names=["id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    candidates = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text").withColumn("place", place)
    return candidates.mapInArrow(sets, f"id {kind}, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("x", "y"))
    similar = 100 * common >= percent * (F.size("x") + F.size("y") - common)
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(similar).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct ones),
    ``component_id`` (smallest doc_id reachable over links) and ``kept`` (true for that
    document).  Texts of fewer words than a shingle have their whole word sequence as the
    only one; null, empty and blank texts have none and link with nothing.  A row without an
    id is grouped by its text but never stands for a group; alone, it is kept with a null
    component.  Rows that share an id count as one document.  Other columns are not read.
    """
    percent = round(100 * threshold)
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        profiles = scratch.save(docs.mapInArrow(
            _profile(shingle_words), f"doc_id {kind}, n_shingles long, p0 long, p1 long, paths array<int>, "
            + ", ".join(f"{b} long" for b in BITS + ODD)), keep=True)
        same = profiles.where("p0 is not null").groupBy("p0", "p1").agg(F.min("doc_id").alias("id"))
        classes = scratch.save(same.where("id is not null"), keep=True)
        described = scratch.save(classes.join(profiles, (profiles.doc_id == classes.id) & (profiles.p0 == classes.p0))
                                 .select("id", "paths", *SKETCH).dropDuplicates(["id"]))

        roots = F.array(*[F.xxhash64(F.lit(f"tree {t}")) for t in range(trees_for(recall, threshold))])
        starts = F.flatten(F.transform(roots, lambda root: _children(root, threshold)))
        members = described.select("id", *SKETCH, F.explode(starts).alias("node"))
        members = scratch.save(_mixed(members.withColumn("g", F.col("id"))))

        # Join large groups of near copies by comparing each class with one pivot per node.
        # Every round takes other pivots and only compares classes that are still apart.
        links = groups = None
        for turn in range(PIVOT_ROUNDS):
            grouped = members if groups is None else _mixed(_regrouped(members, groups))
            pivots = grouped.groupBy("node").agg(F.min_by(F.struct("id", "g", *SKETCH), F.xxhash64("id", "node", F.lit(turn))).alias("p"))
            pivots = pivots.select("node", "p.*")
            near = (grouped.alias("m").join(pivots.alias("p"), F.col("m.node") == F.col("p.node"))
                    .where((F.col("m.g") != F.col("p.g")) & _may_link("m", "p", percent))
                    .groupBy(F.col("m.id").alias("a")).agg(F.min_by(F.col("p.id"), _differing("m", "p", BITS + ODD)).alias("b")))
            near = scratch.save(near)
            if near.isEmpty():
                break
            sets = scratch.save(_shingle_sets(near.select(F.col("a").alias("id")).union(near.select("b")), docs, shingle_words))
            found = scratch.save(_confirmed(near, sets, percent))
            scratch.drop(near)
            scratch.drop(sets)
            joined = found.count()
            if joined == 0:
                break
            links = found if links is None else links.union(found)
            before, groups = groups, _components(links, scratch)
            if before is not None:
                scratch.drop(before)
            if joined * 1000 < described.count():
                break

        wider, pairs = members, None
        for depth in range(1, MAX_DEPTH + 1):
            grouped = scratch.save(_with_largest_group(wider if depth > 1 or groups is None else _regrouped(wider, groups)))
            scratch.drop(wider)
            last = depth == MAX_DEPTH
            near = grouped if last else grouped.where(F.col("others") <= FEW_OTHERS)
            # each pair of different groups has a member outside the largest one
            found = (near.alias("x").join(near.where("g != largest").alias("y"), (F.col("x.node") == F.col("y.node")) & (F.col("x.g") != F.col("y.g"))
                                          & ((F.col("x.g") == F.col("x.largest")) | (F.col("x.id") < F.col("y.id"))) & _may_link("x", "y", percent))
                     .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")))
            found = scratch.save(found.distinct())
            pairs = found if pairs is None else pairs.union(found)
            large = grouped.where(F.col("others") > FEW_OTHERS)
            if last or large.isEmpty():
                break
            wider = scratch.save(large.join(described.select("id", "paths"), "id")
                                 .select("id", *SKETCH, "g", F.explode(_children(F.col("node"), threshold)).alias("node")))
            scratch.drop(grouped)
        scratch.drop(grouped)
        scratch.drop(described)
        pairs = scratch.save(pairs.distinct())
        sets = scratch.save(_shingle_sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), docs, shingle_words))
        found = _confirmed(pairs, sets, percent)
        links = found if links is None else links.union(found)
        components = _components(links, scratch, keep=True)
    classes = classes.join(components, "id", "left").select("p0", "p1", F.coalesce("component", "id").alias("component_id"))
    return (profiles.select("doc_id", "n_shingles", "p0", "p1").join(classes, ["p0", "p1"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def _components(links: DataFrame, scratch: Scratch, keep: bool = False) -> DataFrame:
    """The connected components, saved; the tables of the rounds that found them are removed."""
    with Scratch(links.sparkSession, "components") as rounds:
        return scratch.save(connected_components(links, rounds), keep)


def _regrouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with ``g`` set to the component that links found so far put them in."""
    return members.drop("g").join(groups, "id", "left").withColumn("g", F.coalesce("component", "id")).drop("component")


def _mixed(members: DataFrame) -> DataFrame:
    """Members of nodes that hold more than one group."""
    ends = members.groupBy("node").agg(F.min("g").alias("low"), F.max("g").alias("high"))
    return members.join(ends.where("low != high").select("node"), "node")


def _with_largest_group(members: DataFrame) -> DataFrame:
    """Members of nodes that hold more than one group, with the ``largest`` and how many are in ``others``."""
    sizes = members.groupBy("node", "g").agg(F.count("*").alias("n")).groupBy("node").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "g")).alias("top"))
    sizes = sizes.select("node", F.col("top.g").alias("largest"), (F.col("all") - F.col("top.n")).alias("others"))
    return members.join(sizes.where("others > 0"), "node")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` by four-word shingles at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), shingle_words=4)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, of one document of each near-duplicate group.

    Of rows that repeat both id and text, one stays.  Rows without an id can't be named as a
    group's other members and stay, once for each text.
    """
    judged = near_duplicates(docs)
    rejected = judged.where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])
