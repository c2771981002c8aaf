"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it
kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.llm.classifiers import filter_texts
from shoplytics.llm.contamination import clean_documents
from shoplytics.llm.near_duplicates import without_near_duplicates
from shoplytics.llm.packing import packed_documents
from shoplytics.llm.quality import learn_quality
from shoplytics.llm.toxicity import learn_toxicity
from shoplytics.session import Scratch
from shoplytics.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier marks."""
    return filter_texts(docs, learn_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels"))), predicted=0)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents below the quality ranking's cut."""
    return filter_texts(docs, learn_quality(docs, spark.read.parquet(table_path(data_dir, "labels"))), predicted=1)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat ten words in a row of a benchmark item."""
    return clean_documents(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 1024 tokens."""
    return packed_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    with Scratch(spark, "corpus-pipeline") as scratch:
        for k, (_, stage) in enumerate(STAGES, 1):
            docs = scratch.save(stage(spark, docs, data_dir), keep=k == len(STAGES))
    return docs
