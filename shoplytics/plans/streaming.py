"""Streaming jobs run over the stored tables replayed as deliveries.

Each function writes the table as deliveries in ``log_seq`` (or ``line_seq``) order under the
checkpoint folder, runs the streaming job until every delivery is processed, one per batch,
and returns what the job last published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.schemas import USER_LOG_COLUMNS
from shoplytics.session import work_dir
from shoplytics.sources.tables import read_table
from shoplytics.streaming import jobs
from shoplytics.streaming.common import deliver_in_order

DELIVERIES = 6
#: Parsing is most of the work on raw lines, and each file of a delivery is parsed by one task.
LINES_PER_FILE = 250_000


def _even(deliveries: int) -> tuple[float, ...]:
    return tuple(k / deliveries for k in range(1, deliveries))


def _catching_up(deliveries: int) -> tuple[float, ...]:
    """Each delivery holds half of what is left, like a backlog worked off."""
    return tuple(1 - 0.5 ** k for k in range(1, deliveries))


def _staged(spark, data_dir, table, order_by, shares, file_rows=2_000_000):
    """Folder of the deliveries, folder for the job's state, and files per delivery."""
    root = work_dir(spark, f"stream-{table}")
    files = deliver_in_order(read_table(spark, data_dir, table), order_by, f"{root}/source", shares, file_rows)
    return f"{root}/source", f"{root}/state", files


def streaming_hot_items(spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES) -> DataFrame:
    """Sale-day top 100 items kept up to date over the streamed log."""
    src, state, files = _staged(spark, data_dir, "user_log", "log_seq", _even(deliveries))
    return jobs.hot_items(spark, src, state, files_per_batch=files).read()


def streaming_young_merchants(spark: SparkSession, data_dir: str,
                              deliveries: int = DELIVERIES) -> DataFrame:
    """Sale-day top 100 merchants of users under 30 over the streamed log."""
    src, state, files = _staged(spark, data_dir, "user_log", "log_seq", _even(deliveries))
    return jobs.young_merchants(spark, src, read_table(spark, data_dir, "user_info"), state, files_per_batch=files).read()


def streaming_daily_action_counts(spark: SparkSession, data_dir: str,
                                  deliveries: int = DELIVERIES) -> DataFrame:
    """Running rows per day and action code, late rows included."""
    src, state, files = _staged(spark, data_dir, "user_log", "log_seq", _even(deliveries))
    out = jobs.daily_action_counts(spark, src, state, files_per_batch=files).read()
    return out.select(F.col("time_stamp").cast("int"), F.col("action_type").cast("int"),
                      F.col("rows").cast("bigint"))


def streaming_buyer_gender_share(spark: SparkSession, data_dir: str,
                                 deliveries: int = DELIVERIES) -> DataFrame:
    """Female and male shares of sale-day buyers over the streamed log."""
    src, state, files = _staged(spark, data_dir, "user_log", "log_seq", _even(deliveries))
    return jobs.buyer_gender_share(spark, src, read_table(spark, data_dir, "user_info"), state, files_per_batch=files).read()


def streaming_pair_activity(spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES) -> DataFrame:
    """Pair activity counts maintained batch by batch, exact distinct counts."""
    src, state, files = _staged(spark, data_dir, "user_log", "log_seq", _even(deliveries))
    return jobs.pair_activity(spark, src, state, files_per_batch=files).read()


def streaming_hot_items_late_drop(spark: SparkSession, data_dir: str, allowed_lateness_days: int = 0,
                                  deliveries: int = 10) -> DataFrame:
    """Sale-day item ranking over the streamed log, dropping rows that arrive too late.

    Sale-day rows no longer count once a day more than ``allowed_lateness_days`` later has
    been seen two deliveries before.
    """
    src, state, files = _staged(spark, data_dir, "user_log", "log_seq", _catching_up(deliveries))
    return jobs.hot_items_late_drop(spark, src, state, allowed_lateness_days=allowed_lateness_days, files_per_batch=files).read()


def streaming_log_ingest(spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES) -> DataFrame:
    """Rows appended to the action log by the streaming ingest of raw deliveries."""
    src, state, files = _staged(spark, data_dir, "log_lines", "line_seq", _even(deliveries), LINES_PER_FILE)
    appended, _ = jobs.log_ingest(spark, src, state, files_per_batch=files)
    return spark.read.parquet(appended).select(*USER_LOG_COLUMNS)
