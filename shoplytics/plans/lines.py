"""Jobs over raw log deliveries (``log_lines``): parsing, quarantine and text rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import lines as LN
from shoplytics.schemas import UNDER_30, UNDER_35
from shoplytics.session import materialize, work_dir
from shoplytics.sources.loader import DeliveryLoader
from shoplytics.sources.sinks import write_ranking
from shoplytics.sources.tables import read_table


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action rows of every valid delivery line."""
    return LN.parse_log_lines(read_table(spark, data_dir, "log_lines"))


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected delivery line with its reason."""
    return LN.quarantine_log_lines(read_table(spark, data_dir, "log_lines"))


def _ranking_file(spark, ranking, out_dir, name, key, style, overwrite):
    """Compute the ranking once, write its text file, and return the stored ranking."""
    out_dir = out_dir or work_dir(spark, name)
    stored = materialize(ranking, spark, f"{name}-rows")
    write_ranking(stored, out_dir, key, style=style, overwrite=overwrite)
    return stored


def item_ranking_from_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            k: int = 100) -> DataFrame:
    """Top sale-day items from raw text, written as ``(key,score)`` lines.

    An existing ``out_dir`` is never overwritten.  Returns the ranking.
    """
    ranking = LN.item_ranking_from_lines(read_table(spark, data_dir, "log_lines"), k)
    return _ranking_file(spark, ranking, out_dir, "item_ranking", "item_key", "tuple", overwrite=False)


def item_ranking_dedup_from_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  k: int = 100) -> DataFrame:
    """Top sale-day items from raw text, first non-click per user and item; ``key<TAB>score``."""
    ranking = LN.item_ranking_dedup_from_lines(read_table(spark, data_dir, "log_lines"), k)
    return _ranking_file(spark, ranking, out_dir, "item_ranking_dedup", "item_key", "tsv", overwrite=True)


def merchant_ranking_from_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                ages=UNDER_30, k: int = 100) -> DataFrame:
    """Top sale-day merchants of users under 30 from raw text; ``(key,score)``, no overwrite."""
    ranking = LN.merchant_ranking_from_lines(read_table(spark, data_dir, "log_lines"),
                                             read_table(spark, data_dir, "user_info"), ages, k)
    return _ranking_file(spark, ranking, out_dir, "merchant_ranking", "merchant_key", "tuple",
                         overwrite=False)


def merchant_ranking_dedup_from_lines(spark: SparkSession, data_dir: str,
                                      out_dir: str | None = None, ages=UNDER_35,
                                      k: int = 100) -> DataFrame:
    """Top merchants of users under 35 over all days, first line per user and item; TSV file."""
    ranking = LN.merchant_ranking_dedup_from_lines(read_table(spark, data_dir, "log_lines"),
                                                   read_table(spark, data_dir, "user_info"), ages, k)
    return _ranking_file(spark, ranking, out_dir, "merchant_ranking_dedup", "merchant_key", "tsv",
                         overwrite=True)


def buyer_shares_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and age-band shares of sale-day buyers from raw text."""
    return LN.buyer_shares_from_lines(read_table(spark, data_dir, "log_lines"),
                                      read_table(spark, data_dir, "user_info"))


def buyer_counts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-day buyers per gender and per raw age code from CSV-parsed raw text."""
    return LN.buyer_counts_from_lines(read_table(spark, data_dir, "log_lines"),
                                      read_table(spark, data_dir, "user_info"))


def load_log_lines(spark: SparkSession, data_dir: str, load_dir: str | None = None) -> DataFrame:
    """Load raw deliveries into the action log once; returns the log after the load.

    The log under ``load_dir`` starts with the rows of ``user_log`` and gets the parsed
    lines appended; rejected lines are quarantined (see ``DeliveryLoader``).  Running again
    with the same ``load_dir`` loads only lines not yet recorded.
    """
    loader = DeliveryLoader(spark, load_dir or work_dir(spark, "log-loads"))
    loader.start_from(read_table(spark, data_dir, "user_log"))
    loader.load(read_table(spark, data_dir, "log_lines"))
    return loader.log()
