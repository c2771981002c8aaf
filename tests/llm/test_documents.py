"""Manifest, spot signatures and periodic runs against plain versions, on small tables with odd rows.

All texts are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplytics.llm.manifest import folded_root, manifest, path_digest, row_digest
from shoplytics.llm.periodic_runs import find_runs, periodic_runs
from shoplytics.llm.spot_signatures import COMMON_WORDS, as_text, similarity, size_class, with_fingerprint

COLUMNS = "doc_id long, text string, lang string, position int, size int, digest string, path string"  # most clash with names used inside


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["the", "of", "der", "la", "Ball", "kick", "über", "x1", "rain"]
    texts = [" ".join(rng.choices(words, k=k)) for k in (1, 2, 3, 12, 13, 30, 200, 3000)] * 3
    texts += [None, "", " \n\t ", "the of", "a b " * 40, "same " * 500, "x y z " * 9, "😀\x00 the ball"]
    langs = ["en", "de", None, "", "en", "en", "ü"]
    rows = [(i, t, langs[i % 7] if i < 20 else "en", 7, 7, "d", "p") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4], rows[4], (None, "kick the ball", "en", None, None, None, None)], COLUMNS)


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fan_out):
    """Root, and for every node the siblings before and after it on each level."""
    own, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, own):
            first = i - i % fan_out
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + fan_out])))
        nodes = [_sha(*nodes[i:i + fan_out]) for i in range(0, len(nodes), fan_out)]
        own = [i // fan_out for i in own]
    return nodes[0], paths


@pytest.mark.parametrize("fan_out", [2, 3])
def test_manifest_equals_plain_tree(spark, docs, fan_out, monkeypatch):
    monkeypatch.setattr("shoplytics.llm.manifest.BLOCK", 9)  # several passes even for few rows
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    got = manifest(docs, leaf, "lang", "doc_id", keep=("size",), fan_out=fan_out)
    assert got.columns == ["doc_id", "size", "leaf", "subroot", "root", "path"]
    groups = {}
    for r in docs.collect():
        digest = _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.text)))
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([d for *_, d in sorted(groups[g])], fan_out) for g in names}
    root, tops = _tree([trees[g][0] for g in names], fan_out)
    want = [(key if known else None, digest, trees[g][0], root, path + top)
            for g, top in zip(names, tops) for (known, key, digest), path in zip(sorted(groups[g]), trees[g][1])]
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got.collect()], key=repr) == sorted(want, key=repr)


def test_manifest_finds_changed_rows(docs):
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    changed = docs.withColumn("now", F.when(F.col("doc_id") % 5 == 0, row_digest(F.col("doc_id"), F.concat(F.coalesce("text", F.lit("")), F.lit("!")))).otherwise(leaf))
    for r in manifest(changed, leaf, "lang", "doc_id", keep=("now",)).select(
            "doc_id", (folded_root(F.col("now"), F.col("path")) == F.col("root")).alias("fits"), path_digest(F.col("path")).alias("proof")).collect():
        assert r.fits == (r.doc_id is None or r.doc_id % 5 != 0) and len(r.proof) == 64


def test_manifest_of_one_row_and_of_none(docs):
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    only = manifest(docs.where("doc_id = 5"), leaf, "lang", "doc_id").first()
    assert only.leaf == only.subroot == only.root and only.path == []
    assert manifest(docs.where("false"), leaf, "lang", "doc_id").count() == 0


def _signatures(text, chain):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    places = [("", 0)] + [(w, i) for i, w in enumerate(words) if w in COMMON_WORDS]
    chains = {(a, *[w for w in words[i:] if w not in COMMON_WORDS][:chain]) for a, i in places}
    return {c for c in chains if len(c) > 1}


@pytest.mark.parametrize("chain", [1, 2, 3])
def test_fingerprints_equal_plain_signatures(docs, chain):
    rows = with_fingerprint(docs, "text", "print", chain).withColumn("other", F.first("print").over(Window.partitionBy("lang").orderBy("doc_id")))
    rows = rows.select("text", "print", as_text("print").alias("as_text"), similarity("print", "other", 0.05).alias("near"), "other").collect()
    prints = {}
    for r in rows:
        assert len(r.print) == len(_signatures(r.text, chain)) and len(r.as_text) == 8 * len(r.print)
        assert prints.setdefault(r.text, r.as_text) == r.as_text
        a, b = set(r.print), set(r.other)
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert r.near == pytest.approx(exact) or (r.near == 0 and exact < 0.05)


def test_size_classes_keep_similar_sets_together(spark):
    least = 0.3
    got = {r.id: r.c for r in spark.range(1, 400).select("id", size_class(F.col("id"), least).alias("c")).collect()}
    assert all(abs(got[m] - got[n]) <= 1 for n in got for m in range(-(-3 * n // 10), n) if m >= least * n and m > 0)


def _plain_runs(x, min_length):
    runs = {}
    for q in range(1, len(x) // 2 + 1):
        equal = np.diff(np.concatenate([[0], (x[q:] == x[:-q]).astype(int), [0]]))
        for start, end in zip(np.flatnonzero(equal == 1), np.flatnonzero(equal == -1)):
            if end - start + q >= max(min_length, 2 * q):
                runs.setdefault((int(start), int(end - start + q)), q)
    return sorted((*stretch, q) for stretch, q in runs.items())


def test_runs_equal_exhaustive_search():
    rng = random.Random(11)
    for _ in range(400):
        n, letters = rng.choice([0, 1, 12, 40, 150, 300]), rng.choice([1, 2, 3, 6])
        x = [rng.randrange(letters) for _ in range(n)]
        if rng.random() < 0.6:  # repetitions inside repetitions, with a few faults
            unit = [0] * rng.randrange(1, 9) + [1]
            x = ((unit * rng.randrange(1, 5) + x[:rng.randrange(1, 6)]) * n)[:n]
            for _ in range(rng.randrange(3) if n else 0):
                x[rng.randrange(n)] = 2
        min_length = rng.choice([4, 7, 12, 12, 30])
        found = find_runs(np.array([-1, *x, -2]), min_length)
        assert [(s - 1, length, q) for s, length, q in zip(*map(np.ndarray.tolist, found))] == _plain_runs(np.array(x), min_length)


def test_runs_of_documents(docs, monkeypatch):
    monkeypatch.setattr("shoplytics.llm.periodic_runs.SLICE_WORDS", 100)
    got = periodic_runs(docs).collect()
    assert len(got) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in got:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", texts[r.doc_id] or "") if w]
        numbers = {w: i for i, w in enumerate(words)}
        runs = _plain_runs(np.array([numbers[w] for w in words]), 12)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert (r.n_words, [tuple(run) for run in r.runs]) == (len(words), runs)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs(docs.where("false")).count() == 0
