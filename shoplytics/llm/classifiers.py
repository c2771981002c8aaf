"""What the text classifiers share: labelled rows, the held-out split, scoring and filtering."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.words import text_slices

#: One document in this many is never learned from.
HELD_OUT_FOLDS = 5


def held_out(id_col: str = "doc_id", folds: int = HELD_OUT_FOLDS, fold: int = 0) -> Column:
    """Whether a document is kept for measuring, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def known_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the documents to learn from.

    Rows without a label and documents held out are left out; of repeated rows the highest
    label counts.
    """
    return (labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
            .groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label")))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``most`` documents with ``known_labels`` at most.

    Beyond that number a document is taken by the hash of its id, so the sample is the same on
    every run.
    """
    known = known_labels(labels, label_col)
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # bounded by ``most`` rows of two numbers
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


class TextModel(Protocol):
    """A trained classifier; texts with a score of at least ``cut`` are predicted 1."""

    cut: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score of each text of a slice, from 0 to 1."""


def _scores(model: TextModel, texts: pa.Array) -> np.ndarray:
    parts = [model.scores(data, offsets) for _, data, offsets in text_slices(texts)]
    return np.concatenate(parts) if parts else np.zeros(0)


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (0 or 1) of every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array((scores >= model.cut).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def filter_texts(docs: DataFrame, model: TextModel, predicted: int) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the model predicts as ``predicted``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array((_scores(model, batch.column("text")) >= model.cut) == bool(predicted)))

    return docs.mapInArrow(choose, docs.schema)
