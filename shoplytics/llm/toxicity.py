"""Toxicity classifier: a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two terms' vectors is the
weight of their appearing together.  A text in which an insult meets the mention of a group
can so score higher than the sum of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.classifiers import held_out, labelled_sample, score_texts
from shoplytics.llm.words import ALPHANUMERIC, text_slices, word_hashes
from shoplytics.session import Scratch
from shoplytics.sources.tables import table_path

#: Labelled documents to learn from at most.
LABELLED_DOCUMENTS = 20_000
#: Terms are hashed to this many numbers.  Learned are the terms most related to the label, and as
#: many of the most frequent ones: a term can tell nothing alone and much together with another.
BUCKETS = 1 << 20
TERMS = 1024
#: A term must occur in this many labelled documents.
LEAST_DOCUMENTS = 5
#: Chi-square that one unrelated term in a thousand exceeds; terms below it are not called related.
CHANCE = 10.83
FACTORS = 4
#: Besides whole words, their first bytes are terms, which inflected and joined words share.
OPENINGS = (None, 4, 6, 8)


def document_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed term for each term occurrence of a slice."""
    texts, terms = [], []
    for kind, opening in enumerate(OPENINGS):
        words, counts = word_hashes(data, offsets, ALPHANUMERIC, opening)
        texts.append(np.repeat(np.arange(len(counts)), counts))
        terms.append(((words + np.uint64(kind)) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(texts), np.concatenate(terms)


@dataclass
class TermModel:
    """Bias, and weight and factors of each learned term (row 0: all other terms)."""

    row_of: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    cut: float = 0.5

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability for each text of a slice; every term counts once."""
        texts = len(offsets) - 1
        text, terms = document_terms(data, offsets)
        rows = self.row_of[terms]
        known = rows > 0
        seen = np.unique(text[known] * len(self.weights) + rows[known])
        text, row = seen // len(self.weights), seen % len(self.weights)
        total = self.bias + np.bincount(text, self.weights[row], texts)
        for factor in self.factors.T:
            v = factor[row]
            total += (np.bincount(text, v, texts) ** 2 - np.bincount(text, v * v, texts)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            texts = len(offsets) - 1
            text, terms = document_terms(data, offsets)
            seen = np.unique(text * BUCKETS + terms)
            parts = np.split(seen % BUCKETS, np.searchsorted(seen, np.arange(1, texts) * BUCKETS))
            terms = pa.array([p.astype(str).tolist() for p in parts], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, texts), terms], names=["label", "terms"])


def telling_terms(labelled: DataFrame, most: int = TERMS, least_documents: int = LEAST_DOCUMENTS) -> list[str]:
    """``most`` terms whose presence depends most on the label, by the chi-square statistic, and
    as many that are in the most documents without being in nearly all."""
    n, positive = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if positive in (0, n):
        return []
    seen = labelled.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("d"), F.sum("label").alias("p"))
    expected = F.col("d") * positive / n
    related = (F.col("p") - expected) ** 2 / (expected * (1 - positive / n) * (1 - F.col("d") / (n + 1)))
    seen = seen.where((F.col("d") >= least_documents) & (F.col("d") <= n - least_documents)).select("term", related.alias("related"), F.least("d", n - F.col("d")).alias("spread"))
    telling = seen.where(F.col("related") > CHANCE).orderBy(F.desc("related"), "term").limit(most).select("term").collect()
    frequent = seen.orderBy(F.desc("spread"), "term").limit(most).select("term").collect()
    return list(dict.fromkeys(row.term for row in telling + frequent))


def learn_terms(labelled: DataFrame) -> TermModel:
    """Fit the factorization machine on ``label`` and ``terms``.

    Without both labels every text gets the probability of the only label seen, or 0.
    """
    terms = telling_terms(labelled)
    row_of = np.zeros(BUCKETS, dtype=np.int32)
    if not terms:
        share = labelled.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return TermModel(row_of, 20.0 if share > 0.5 else -20.0, np.zeros(1), np.zeros((1, FACTORS)))
    row_of[[int(t) for t in terms]] = np.arange(1, len(terms) + 1)
    vectors = CountVectorizerModel.from_vocabulary(terms, "terms", "features").transform(labelled)
    training = vectors.select(F.col("label").cast("double").alias("label"), "features").coalesce(8).cache()
    fitted = FMClassifier(factorSize=FACTORS, stepSize=0.2, maxIter=150, regParam=1e-5, seed=1).fit(training)
    training.unpersist()
    weights = np.concatenate([[0.0], fitted.linear.toArray()])
    factors = np.vstack([np.zeros(FACTORS), fitted.factors.toArray()])
    return TermModel(row_of, fitted.intercept, weights, factors)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> TermModel:
    """Learn from the documents that ``labels`` marks in ``toxic`` (1 toxic, 0 not)."""
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = labelled_sample(docs, labels, "toxic", LABELLED_DOCUMENTS)
        return learn_terms(scratch.save(sample.mapInArrow(_terms, "label int, terms array<string>")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the rows of ``labels`` not held out.

    Null texts are scored as empty ones and repeated rows each get their score.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    scored = score_texts(docs, learn_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels"))))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
