"""Corpus operators against brute-force versions, on small tables with odd rows.

All texts are made up for the tests.
"""

import collections
import functools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplytics.llm import (contamination, lengths, link_graph, near_duplicates, packing, quality, token_files,
                            toxicity, vectors, words)
from shoplytics.llm.classifiers import filter_texts, held_out, score_texts
from shoplytics.llm.tokenizer import TextEncoder, vocabulary_path
from shoplytics.session import Scratch

DOCS = "doc_id long, text string, label string, id int, n int"  # the last three clash with names used inside
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu") for b in ("ra", "so", "ti", "vé", "zu")]


def _texts():
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=k)) for k in (1, 2, 3, 4, 5, 40, 60, 200, 900)]
    base = rng.choices(WORDS, k=120)
    for k in range(12):  # near copies
        copy = list(base)
        copy[rng.randrange(120)] = "changed"
        texts.append(" ".join(copy) + " end" * (k % 3))
    return texts + texts[:4] + [None, "", "  \n\t ", "Ka,  ra.\nLO so  ", "ümlaut 😀 x\x00y", "z" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "l", 1, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [rows[5], (None, "ka ra", None, None, None)], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_added_tokens_have_their_own_ids(ids_of):
    with open(vocabulary_path(), encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    # made up for the test
    texts = ["a<|endoftext|>b", "<|endoftext|>", "ka  ra <|endoftext|> lo. <|endoftext|>\n", "ka <|endoftext> ra"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert got == [ids_of(t) for t in texts] and got[0] == [64, 50256, 65]


def _crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_length_totals(docs, none, ids_of):
    sizes = [len(ids_of(r.text)) for r in docs.collect()]
    got = {r.n_tokens: r for r in lengths.context_totals(lengths.length_histogram(docs)).collect()}
    assert {k: r.documents for k, r in got.items()} == collections.Counter(sizes)
    for limit, row in got.items():
        assert row.documents_longer == sum(s > limit for s in sizes)
        assert row.tokens_truncated == sum(min(s, limit) for s in sizes)
        assert row.share_fitting == pytest.approx(sum(s <= limit for s in sizes) / len(sizes))
    assert lengths.truncated_totals(lengths.length_histogram(docs), [0, 77]) == {0: 0, 77: sum(min(s, 77) for s in sizes)}
    assert lengths.context_totals(lengths.length_histogram(none)).count() == 0


def test_packing_holds_every_piece_once(docs, none, spark, ids_of):
    rows = packing.packed_documents(spark, docs.where("doc_id is not null").dropDuplicates(), sequence_tokens=64).collect()
    ids = {r.doc_id: ids_of(r.text) + [2] for r in docs.where("doc_id is not null").collect()}
    sequences = collections.defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == _crc(ids[r.doc_id][r.start:r.start + r.length])
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    assert all(r.length == 64 or r.piece == 0 for r in rows)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= math.ceil(sum(map(len, ids.values())) / 64) + 1
    assert packing.packed_documents(spark, none).count() == 0


def test_token_files_round_trip(docs, none, scratch, ids_of):
    folder = f"file://{scratch}/tokens"
    files = token_files.write_token_files(docs, folder, file_ids=500)
    files = files.sparkSession.createDataFrame(files.collect(), files.schema)
    got = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    want = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for r, w in zip(got, want, strict=True):
        ids = ids_of(w.text) + [0]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (w.doc_id, start, len(ids), _crc(ids))
        start += len(ids)
    assert token_files.write_token_files(none, folder).count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 7], list(range(0, 90000, 17)), [3, 3, 1 << 40]])
def test_elias_fano(values):
    coded = token_files.EliasFano.from_bytes(memoryview(token_files.EliasFano.encode(np.array(values, np.uint64)).to_bytes()))
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(0, len(values), 41)] == values[::41]


@pytest.mark.parametrize("per_pass", [5, 10_000])
def test_benchmark_search(spark, docs, per_pass):
    texts = [r.text for r in docs.collect()]
    items = spark.createDataFrame([(3, texts[7][300:500]), (1, "KA, ra"), (2, None), (4, ""), (5, texts[6]), (5, texts[6])], "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = lambda t: re.findall(pattern, (t or "").translate(lower))
    windows = [(str(r.item_id), words(r.text)[k:k + 10]) for r in items.collect() for k in range(max(len(words(r.text)) - 9, 1)) if words(r.text)]
    found = contamination.find_items(docs, items, patterns_per_pass=per_pass).collect()
    for r, text in zip(found, texts, strict=True):
        w = words(text)
        hit, ids = set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if w[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    ids.add(item)
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(ids))
        assert sum(len(words(text[s.start:s.end])) for s in r.spans) == len(hit)
    clean = contamination.clean_documents(docs, items, patterns_per_pass=per_pass)
    assert clean.columns == docs.columns and clean.count() == sum(r.n_hit == 0 for r in found)


def _groups(nodes, links):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates(docs, none, width):
    named = docs.where("doc_id is not null")
    sets = {}
    for r in named.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(w[k:k + width]) for k in range(max(len(w) - width + 1, 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = _groups(sets, links)
    for r in near_duplicates.near_duplicates(docs, shingle_words=width).where("doc_id is not null").collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), low[r.doc_id], low[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicates(none).count() == 0
    left = near_duplicates.without_near_duplicates(named)
    assert left.columns == docs.columns and left.count() == len(set(low.values()))


def test_trees_reach_their_recall_at_the_greatest_depth(spark):
    n, threshold = 5_000, near_duplicates.THRESHOLD
    value = lambda k: F.when(F.pmod(F.xxhash64("pair", k), F.lit(1000)) < int(1000 * threshold), k).otherwise(-1 - F.col("side"))
    sides = spark.range(n).select(F.col("id").alias("pair"), F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    sides = sides.withColumn("paths", F.transform(F.sequence(F.lit(0), F.lit(near_duplicates.FUNCTIONS - 1)), value)).repartition(8).cache()
    nodes = sides.withColumn("node", F.explode(F.array(*[F.xxhash64(F.lit(f"tree {t}")) for t in range(near_duplicates.trees_for(near_duplicates.RECALL))])))
    for _ in range(near_duplicates.MAX_DEPTH):
        nodes = nodes.select("pair", "side", "paths", F.explode(near_duplicates._children(F.col("node"), threshold)).alias("node"))
    met = nodes.groupBy("pair", "node").agg(F.count_distinct("side").alias("sides")).where("sides = 2").select("pair").distinct().count()
    sides.unpersist()
    assert met / n > 0.997


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.25).tolist(), i % 2) for i in range(90)]
    rows += [(100, rows[0][1], 0), (101, rows[0][1], 0), (102, [0.0] * 16, 0), (103, None, 0), (104, [None] * 16, 0), (105, rows[0][1], None),
             (106, [math.nan] * 16, 1), (107, [math.inf] * 16, 1), (108, [1.0, 2.0], 1), (109, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = [(r.vec_id, np.array(r.embedding, float), r.label) for r in table.collect()
              if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    links = [(a, b) for a, x, k in usable for b, y, m in usable
             if a < b and k == m and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93]
    low, count = _groups([r[0] for r in rows], links), collections.Counter(n for pair in links for n in pair)
    got = vectors.near_vectors(table, tile=16).collect()
    assert len(got) == len(rows) and len(links) > 20
    for r in got:
        assert (r.n_links, r.component_id, r.kept) == (count[r.vec_id], low[r.vec_id], low[r.vec_id] == r.vec_id)
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_url_rules_and_propagation(spark):
    urls = ["http://A.org/x", "https://b.example.org/en/12?q#f", "http://x.com/fr/1", "http://x.com/de/1", "http://good.net/1", "http://bad.net", None, "no host", "://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([(urls[0], urls[4]), (urls[5], urls[1]), (None, urls[0])], "source_url string, target_url string")
    got = [tuple(r)[1:5] for r in link_graph.judge_urls(pages, links).orderBy("page_id").collect()]
    assert got == [("a.org", "/x", "org/", "allow"), ("b.example.org", "/en/12", "example.org/en/1", "block"), ("x.com", "/fr/1", "com/fr/", "allow"),
                   ("x.com", "/de/1", "com/de/", "block"), ("good.net", "/1", None, "allow"), ("bad.net", "", None, "block"),
                   ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_distrust_reaches_hosts_many_links_away(spark):
    urls = [f"http://h{k}.net/" for k in range(15)] + ["http://x.com/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame(list(zip(urls, urls[1:])), "source_url string, target_url string")
    assert {r.verdict for r in link_graph.judge_urls(pages, links).collect()} == {"block"}


def test_quality_cut_covers_all_labelled_documents(spark, data_dir, monkeypatch):
    monkeypatch.setattr(quality, "LABELLED_DOCUMENTS", 100)
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    known = labels.where("quality is not null").where(~held_out()).join(docs.select("doc_id"), "doc_id")
    rejected = score_texts(docs, quality.learn_quality(docs, labels)).where("predicted = 0").join(known, "doc_id").count()
    assert known.count() > 200 and rejected == known.where("quality = 0").count()


@pytest.mark.parametrize("learn, label", [(quality.learn_quality, "quality"), (toxicity.learn_toxicity, "toxic")])
def test_classifiers_on_held_out_documents(spark, data_dir, docs, none, learn, label):
    table = lambda name: spark.read.parquet(os.path.join(data_dir.replace("sf0.01", "sf0.1"), f"{name}.parquet"))
    model = learn(table("documents"), table("labels"))
    judged = score_texts(table("documents"), model).join(table("labels"), "doc_id").where(held_out()).where(f"{label} is not null")
    right = judged.where(f"predicted = {label}").count() / judged.count()
    assert right > 0.96
    scores = score_texts(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert filter_texts(docs, model, 1).count() == sum(r.predicted for r in scores)
    without = learn(none, table("labels"))  # nothing to learn from
    assert score_texts(docs, without).count() == docs.count()


def test_terms_that_matter_only_together(spark):
    """Made-up texts: toxic if exactly one of two common words is there, so neither tells anything alone."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(6000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(3000)}x" for _ in range(20)] + ["insult"] * a + ["people"] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(a != b)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = score_texts(docs, toxicity.learn_toxicity(docs, labels)).join(labels, "doc_id").where(held_out())
    assert scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] >= 0.95


def test_long_texts_are_hashed_like_short_ones(monkeypatch):
    texts = pa.array([" ".join(WORDS * 9), "", "x" * 500, "a  b", None])

    def hashes():
        return [np.concatenate([words.word_hashes(data, offsets, table, opening)[k] for _, data, offsets in words.text_slices(texts)])
                for table in (words.SPACED, words.ALPHANUMERIC) for opening in (None, 4) for k in (0, 1)]

    whole = hashes()
    monkeypatch.setattr(words, "PIECE_BYTES", 50)
    assert all(np.array_equal(a, b) for a, b in zip(whole, hashes()))


def test_family_around_the_threshold_with_a_shared_passage(spark):
    """Made-up texts: versions of one text, some just above and some just below the threshold, and others that share a passage."""
    rng = random.Random(9)
    base, passage = [f"b{i}" for i in range(100)], [f"p{i}" for i in range(60)]
    texts = []
    for _ in range(400):
        version = list(base)
        for _ in range(rng.randrange(4)):
            version[rng.randrange(100)] = f"v{rng.randrange(10**6)}"
        texts.append(version)
    texts += [passage + [f"o{rng.randrange(10**6)}" for _ in range(40)] for _ in range(200)]
    sets = [{tuple(t[i:i + 4]) for i in range(len(t) - 3)} for t in texts]
    component = list(range(len(texts)))
    for i, j in ((i, j) for i in range(len(texts)) for j in range(i)):
        common = len(sets[i] & sets[j])
        if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common) and component[i] != component[j]:
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 4).collect()}
    assert got == dict(enumerate(component))


def test_near_duplicates_drop_tables_no_longer_read(docs, monkeypatch):
    """However many rounds it takes, few intermediate tables exist at once."""
    alive, most, save, remove = set(), [], Scratch.save, Scratch._remove

    def saved(self, df, keep=False):
        table = save(self, df, keep)
        if not keep:
            alive.add(self._made[id(table)])
            most.append(len(alive))
        return table

    def removed(self, path):
        alive.discard(path)
        remove(self, path)

    monkeypatch.setattr(Scratch, "save", saved)
    monkeypatch.setattr(Scratch, "_remove", removed)
    near_duplicates.near_duplicates(docs)
    assert max(most) <= 12
    assert not alive
