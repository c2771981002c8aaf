"""Session and workspace helpers.

Jobs that write files (rankings, feature tables, streaming state) put them under the
session's checkpoint folder, which a cluster points at shared storage through
``spark.checkpoint.dir``.  Nothing here uses a machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Spark's setting to drop the shuffle files of a query when it ends, not when the driver collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_session(app_name: str = "shoplytics", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses the folder already set on the context or named by ``spark.checkpoint.dir``.
    Without either, a local session gets a ``_checkpoints`` folder in its SQL warehouse;
    on a cluster that could be a folder of one machine, so there it is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage of iterative jobs so a lost executor re-reads files instead of
    recomputing every earlier step.
    """
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """Intermediate tables of one run, removed when the run no longer reads them.

    ``save`` writes a table under the checkpoint folder and reads it back, which cuts its
    lineage: a lost executor re-reads files instead of recomputing every earlier step.
    The shuffle files behind a saved table are dropped once it is written.
    Leaving the ``with`` block removes every saved table except those saved with
    ``keep=True``, which a lazily evaluated result may still read.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._made: dict[int, str] = {}
        self._count = 0

    def save(self, df: DataFrame, keep: bool = False) -> DataFrame:
        path = f"{self.root}/{self._count}"
        self._count += 1
        before = self.spark.conf.get(DROP_SHUFFLES, "false")
        self.spark.conf.set(DROP_SHUFFLES, "true")
        try:
            df.write.mode("errorifexists").parquet(path)
        finally:
            self.spark.conf.set(DROP_SHUFFLES, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        if not keep:
            self._made[id(saved)] = path
            saved._scratch_owner = self  # keeps the id unique while the table exists
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove one saved table before the block ends."""
        path = self._made.pop(id(saved), None)
        if path:
            self._remove(path)

    def _remove(self, path: str) -> None:
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        for path in self._made.values():
            self._remove(path)
        self._made.clear()
