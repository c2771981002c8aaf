"""Loading raw deliveries into the action log exactly once.

Layout under the loader's root folder:

* ``user_log/batch=<id>`` - the action log: existing rows and those of each load;
* ``quarantine/batch=<id>`` - rejected lines of each load with the reason;
* ``_deliveries`` - the ledger: per batch and delivery file, how many lines were loaded.

A load takes every line whose ``line_seq`` is in no recorded batch, so a file that grows or
arrives in parts is loaded in full.  The ledger row comes last, and batches without one
don't count: a load that stopped half-way is simply done again under a new id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import lines as LN
from shoplytics.schemas import LOG_HEADER, USER_LOG_COLUMNS

EXISTING = "existing"


class DeliveryLoader:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def ledger(self) -> DataFrame | None:
        return self._read("_deliveries")

    def _recorded(self, name: str) -> DataFrame | None:
        """Rows of a table's recorded batches."""
        rows, ledger = self._read(name), self.ledger()
        if rows is None or ledger is None:
            return None
        return rows.join(ledger.select("batch").distinct(), "batch", "left_semi")

    def start_from(self, log: DataFrame) -> None:
        """Begin the action log with the rows of ``log``, unless it has been begun."""
        ledger = self.ledger()
        if ledger is None or ledger.where(F.col("batch") == EXISTING).isEmpty():
            log.select(*USER_LOG_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/user_log/batch={EXISTING}")
            self._record(EXISTING, log.agg(F.lit(None).cast("string").alias("file_name"), F.count("*").alias("lines")))

    def pending(self, lines: DataFrame) -> DataFrame:
        """Lines, other than headers, that no recorded batch holds."""
        todo = lines.where(F.col("line") != LOG_HEADER)
        for name, key in (("user_log", "log_seq"), ("quarantine", "line_seq")):
            done = self._recorded(name)
            if done is not None:
                todo = todo.join(done.where(F.col("batch") != EXISTING).select(F.col(key).alias("line_seq")), "line_seq", "left_anti")
        return todo

    def write_rows(self, lines: DataFrame) -> str:
        """Write parsed rows and rejected lines as a new batch; it doesn't count until recorded."""
        batch = uuid.uuid4().hex
        LN.parse_log_lines(lines).select(*USER_LOG_COLUMNS).write.parquet(f"{self.root}/user_log/batch={batch}")
        LN.quarantine_log_lines(lines).write.parquet(f"{self.root}/quarantine/batch={batch}")
        return batch

    def _record(self, batch: str, summary: DataFrame) -> None:
        (summary.select(F.lit(batch).alias("batch"), "file_name", "lines", F.current_timestamp().alias("loaded_at"))
         .write.mode("append").parquet(f"{self.root}/_deliveries"))

    def load(self, lines: DataFrame) -> int:
        """Load all pending lines; returns from how many files they came."""
        todo = self.pending(lines)
        summary = todo.groupBy("file_name").agg(F.count("*").alias("lines"))
        files = summary.count()
        if files:
            # the ledger row is written from the same lines, before this batch is recorded
            self._record(self.write_rows(todo), summary)
        return files

    def log(self) -> DataFrame | None:
        """The action log after all recorded loads."""
        rows = self._recorded("user_log")
        return None if rows is None else rows.select(*USER_LOG_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        return self._recorded("quarantine")
