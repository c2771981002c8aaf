"""Quality classifier: Bradley-Terry ranking learned from preference pairs.

Each document has a score, and the chance that one document is preferred over another is
the logistic function of the difference of their scores.  Scores are linear in features of
how a text is written, so learning them is a logistic regression on feature differences of
(better, worse) pairs.  Documents are then kept by a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.classifiers import held_out, known_labels, labelled_sample, score_texts
from shoplytics.llm.words import PIECE_BYTES, text_slices, word_hashes
from shoplytics.session import Scratch
from shoplytics.sources.tables import table_path

#: Labelled documents to learn from at most; more do not sharpen some 150 weights.
LABELLED_DOCUMENTS = 10_000
PAIRS_PER_DOCUMENT = 2
#: The score at the quantile that separates kept from rejected documents.
CUT_SCORE = 0.3

#: Groups of characters whose order in a text shows how it is written.
_GROUPS = ("\n\r\t\v\f", " ", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
           ".", ",", "!?", "|<>[]{}\\", "#$%&*+=@^_~/", "\"'`()-:;")


def _byte_groups() -> np.ndarray:
    table = np.full(256, len(_GROUPS), dtype=np.int64)  # letters beyond ASCII and control characters
    for number, characters in enumerate(_GROUPS):
        table[[ord(c) for c in characters]] = number
    return table


_GROUP_OF = _byte_groups()
_N = len(_GROUPS) + 1
#: Shares of neighbouring character groups, then: length, word length, repeats of the last and last but one word.
FEATURES = _N * _N + 4


def style_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each text of a slice; an empty text has zeros."""
    texts = len(offsets) - 1
    out = np.zeros((texts, FEATURES))
    lengths = np.diff(offsets)
    counts = np.zeros(texts * _N * _N, dtype=np.int64)
    for first in range(0, len(data) - 1, PIECE_BYTES):
        group = _GROUP_OF[data[first:first + PIECE_BYTES + 1]]
        row = np.repeat(np.arange(texts), np.diff(np.clip(offsets, first, first + len(group))))
        same = row[1:] == row[:-1]
        pair = (row[1:] * _N * _N + group[:-1] * _N + group[1:])[same]
        counts += np.bincount(pair, minlength=len(counts))
    out[:, :_N * _N] = np.sqrt(counts.reshape(texts, -1) / np.maximum(lengths - 1, 1)[:, None])
    words, per_text = word_hashes(data, offsets)
    out[:, -4] = np.log1p(lengths) / 10
    out[:, -3] = np.log1p(lengths / np.maximum(per_text, 1)) / 5
    text_of = np.repeat(np.arange(texts), per_text)
    for back in (1, 2):
        again = (words[back:] == words[:-back]) & (text_of[back:] == text_of[:-back])
        out[:, -back] = np.bincount(text_of[back:][again], minlength=texts) / np.maximum(per_text, 1)
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            rows = style_features(data, offsets)
            part = batch.slice(first, len(rows))
            features = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), FEATURES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), features],
                                             names=["doc_id", "label", "features"])


def _raw_scores(weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                raw = style_features(data, offsets) @ weights
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(raw)), pa.array(raw)], names=["doc_id", "raw"])

    return score


def preference_pairs(labelled: DataFrame, per_document: int = PAIRS_PER_DOCUMENT) -> DataFrame:
    """Pair every good document (label 1) with ``per_document`` bad ones.

    Both classes are numbered within groups of about 2000 documents and matched by number, so
    the pairs grow with the documents, not with their product.  Columns ``better`` and
    ``worse`` hold features.
    """
    groups = max(1, labelled.count() // 2000)
    numbered = labelled.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("g"), "label", "features",
        F.row_number().over(Window.partitionBy(F.pmod(F.xxhash64("doc_id"), F.lit(groups)), "label")
                            .orderBy("doc_id")).alias("k"))
    bad = numbered.where("label = 0")
    sizes = bad.groupBy("g").agg(F.max("k").alias("n"))
    good = (numbered.where("label = 1").join(sizes, "g")
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(per_document - 1))))
            .select("g", F.col("features").alias("better"), ((F.col("k") * per_document + F.col("turn")) % F.col("n") + 1).alias("k")))
    return good.join(bad.select("g", "k", F.col("features").alias("worse")), ["g", "k"]).select("better", "worse")


def learn_preferences(pairs: DataFrame) -> np.ndarray:
    """Weights that maximise the likelihood of the preferences; zeros when there are none."""
    # the loss is symmetric, so half of the pairs are turned round to give the two classes
    turned = F.pmod(F.xxhash64("better", "worse"), F.lit(2))
    rows = pairs.select(turned.cast("double").alias("label"), array_to_vector(
        F.zip_with("better", "worse", lambda a, b: (a - b) * (2 * turned - 1))).alias("features"))
    if rows.select("label").distinct().count() < 2:
        return np.zeros(FEATURES)
    model = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=60).fit(rows)
    return model.coefficients.toArray()


@dataclass
class StyleModel:
    """Weights of the style features, and the raw score at the cut."""

    weights: np.ndarray
    raw_cut: float
    cut: float = CUT_SCORE

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        above = style_features(data, offsets) @ self.weights - self.raw_cut
        odds = (1 - self.cut) / self.cut
        return 1 / (1 + odds * np.exp(-np.clip(above, -500, 500)))


def learn_quality(docs: DataFrame, labels: DataFrame) -> StyleModel:
    """Learn from the documents that ``labels`` marks in ``quality`` (1 good, 0 bad).

    Weights are learned from a sample.  The cut lies at the quantile of the scores of all
    labelled documents not held out that equals the share of bad ones among them, to a
    millionth of their number.  Without both kinds every text scores the cut and
    is kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    with Scratch(docs.sparkSession, "quality") as scratch:
        sample = labelled_sample(docs, labels, "quality", LABELLED_DOCUMENTS)
        sample = scratch.save(sample.mapInArrow(_features, f"doc_id {kind}, label int, features array<double>"))
        n, bad = sample.agg(F.count("*"), F.count(F.when(F.col("label") == 0, 1))).first()
        if bad in (0, n):
            return StyleModel(np.zeros(FEATURES), 0.0)
        weights = learn_preferences(preference_pairs(sample))
        # texts are scored where they are read; only scores meet the labels
        scores = docs.select("doc_id", "text").mapInArrow(_raw_scores(weights), f"doc_id {kind}, raw double")
        scores = scratch.save(scores.join(known_labels(labels, "quality"), "doc_id"))
        n, bad = scores.agg(F.count("*"), F.count(F.when(F.col("label") == 0, 1))).first()
        # halfway between the last score below the cut and the first above it
        around = scores.agg(F.percentile_approx("raw", [(bad - 0.5) / n, (bad + 0.5) / n], 1_000_000)).first()[0]
        return StyleModel(weights, sum(around) / 2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the rows of ``labels`` not held out.

    Null texts are scored as empty ones and repeated rows each get their score.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    scored = score_texts(docs, learn_quality(docs, spark.read.parquet(table_path(data_dir, "labels"))))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
