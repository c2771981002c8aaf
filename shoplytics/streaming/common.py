"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators.rankings import top_k
from shoplytics.sources.sinks import VersionedTable


def stage_deliveries(df: DataFrame, order_by: str, path: str, files: int = 8,
                     append: bool = False) -> str:
    """Write ``df`` as ``files`` Parquet files of consecutive ``order_by`` ranges.

    A file stream over ``path`` then replays the table roughly in ``order_by`` order,
    as deliveries would arrive.  With ``append`` the files join an existing folder,
    as a later delivery would.
    """
    (df.repartitionByRange(files, order_by).sortWithinPartitions(order_by)
       .write.mode("append" if append else "errorifexists").parquet(path))
    return path


def deliver_in_order(df: DataFrame, order_by: str, path: str, shares: tuple[float, ...], file_rows: int = 2_000_000) -> int:
    """Write ``df`` as deliveries of consecutive ``order_by`` ranges, one after another.

    ``shares`` says after which part of the rows a new delivery begins.  A file stream reads older
    files first, so it gets the deliveries in this order.  All have the same number of files,
    about one per ``file_rows`` rows of the largest; returns that number.
    """
    cuts, rows = df.agg(F.percentile_approx(order_by, list(shares), 100_000), F.count(order_by)).first()
    cuts = [None, *sorted(set(cuts or [])), None]
    largest = max(b - a for a, b in zip((0.0, *shares), (*shares, 1.0)))
    files = max(1, round(rows * largest / file_rows))
    for after, last in zip(cuts, cuts[1:]):
        part = df if after is None else df.where(F.col(order_by) > after)
        part = part if last is None else part.where(F.col(order_by) <= last)
        part.repartitionByRange(files, order_by).sortWithinPartitions(order_by).write.mode("append").parquet(path)
    return files


def read_deliveries(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A file stream over a folder of Parquet deliveries, a few files per micro-batch."""
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(path))


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream until every available file is processed, then stop."""
    query = (writer.option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def publish(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Commit ``batch`` as version ``batch_id`` (a replayed batch keeps a committed version)."""
    table.commit(batch, version=int(batch_id))


def ranked_publisher(table: VersionedTable, key: str, k: int):
    """foreachBatch function: publish the top k of a complete-mode score table."""
    def _publish(batch: DataFrame, batch_id: int) -> None:
        publish(table, top_k(batch, "score", key, k), batch_id)

    return _publish


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) if c in types else F.col(c) for c in df.columns])
