"""Writers: ranking text files, headered CSV and versioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_ranking(ranking: DataFrame, path: str, key: str, score: str = "score",
                  style: str = "tsv", overwrite: bool = True) -> None:
    """Write a top-k ranking as one text file in rank order.

    ``style='tsv'`` gives ``key<TAB>score`` lines, ``style='tuple'`` gives ``(key,score)``.
    With ``overwrite=False`` an existing output folder is an error.  The ranking is at
    most k rows, so one output partition is safe.
    """
    if style == "tsv":
        text = F.concat_ws("\t", F.col(key).cast("string"), F.col(score).cast("string"))
    elif style == "tuple":
        text = F.format_string("(%s,%s)", F.col(key).cast("string"), F.col(score).cast("string"))
    else:
        raise ValueError(f"unknown ranking style {style!r}")
    (ranking.select("rank", text.alias("value"))
        .coalesce(1)
        .sortWithinPartitions("rank")
        .select("value")
        .write.mode("overwrite" if overwrite else "errorifexists")
        .text(path))


def write_csv(df: DataFrame, path: str, overwrite: bool = True) -> None:
    """Headered CSV without an index column."""
    df.write.mode("overwrite" if overwrite else "errorifexists").option("header", True).csv(path)


class VersionedTable:
    """A Parquet table whose versions are written side by side.

    Version ``n`` lives in ``<root>/version=<n>`` and becomes current only when its
    commit marker ``<root>/_commits/version=<n>`` is written, after the data.  Readers
    keep seeing the previous version until then, and a writer that dies mid-way leaves
    only an uncommitted folder, which the next commit of that version overwrites.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except Exception as err:  # no commit yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                    or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def current_version(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row.v is None else int(row.v)

    def read_before(self, version: int) -> DataFrame | None:
        """The latest committed version older than ``version``, or None."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.where(F.col("version") < version).agg(F.max("version").alias("v")).first()
        return None if row is None or row.v is None else self.read(int(row.v))

    def read(self, version: int | None = None) -> DataFrame:
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"{self.root} has no committed version")
        return self.spark.read.parquet(f"{self.root}/version={version}")

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next (or the given) version and then mark it committed.

        A given version that is already committed stays as it is, since readers may hold it:
        a batch replayed after its commit brings the same rows again.
        """
        if version is None:
            current = self.current_version()
            version = 0 if current is None else current + 1
        elif (commits := self._commits()) is not None and not commits.where(F.col("version") == version).isEmpty():
            return version
        df.write.mode("overwrite").parquet(f"{self.root}/version={version}")
        marker = self.spark.range(1).select(F.lit(version).cast("int").alias("note"))
        marker.write.mode("overwrite").parquet(f"{self.root}/_commits/version={version}")
        return version

    def paths_after(self, version: int | None) -> list[str]:
        """Folders of all committed versions later than ``version`` (None: of all), oldest first."""
        commits = self._commits()
        if commits is None:
            return []
        later = commits if version is None else commits.where(F.col("version") > version)
        return [f"{self.root}/version={r.version}" for r in later.select("version").distinct().orderBy("version").collect()]


class CountTable:
    """Counts per key that grow batch by batch.

    Each batch writes only its own changes, and reading adds them up.  When the changes hold as
    many rows as the last summary, or come from ``MAX_CHANGES`` batches, they are folded into a new
    summary; so a row is rewritten about as often as the table has doubled.  A replayed batch
    changes nothing, and readers never see half a batch.
    """

    MAX_CHANGES = 64

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...], counts: tuple[str, ...]):
        self.spark = spark
        self.keys, self.counts = keys, counts
        self.changes = VersionedTable(spark, f"{root.rstrip('/')}/changes")
        self.summary = VersionedTable(spark, f"{root.rstrip('/')}/summary")

    def parts(self) -> DataFrame:
        """The last summary and later changes: a key may have several rows, to be added up."""
        summed = self.summary.current_version()
        paths = self.changes.paths_after(summed)
        if summed is not None:
            paths.append(f"{self.summary.root}/version={summed}")
        if not paths:
            raise FileNotFoundError(f"{self.changes.root} has no committed batch")
        return self.spark.read.parquet(*paths)

    def read(self) -> DataFrame:
        """One row per key with the sums over all batches."""
        return self.parts().groupBy(*self.keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in self.counts])

    def add(self, changes: DataFrame, batch: int) -> None:
        """Add the counts of batch ``batch``, a number higher than those of earlier batches."""
        self.changes.commit(changes.select(*self.keys, *[F.col(c).cast("bigint").alias(c) for c in self.counts]), version=batch)
        summed = self.summary.current_version()
        paths = self.changes.paths_after(summed)
        if len(paths) < 2:
            return
        rows = 0 if summed is None else self.summary.read(summed).count()
        if len(paths) >= self.MAX_CHANGES or self.spark.read.parquet(*paths).count() >= max(rows, 1):
            self.summary.commit(self.read(), version=batch)
