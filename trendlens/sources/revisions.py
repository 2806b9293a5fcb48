"""Revision logs: append-only results of update-mode streams.

Each micro-batch's changed aggregates stand in their own ``batch_id=N`` folder, which
appears whole. A batch replayed after a failure covers the same offsets from the same
state, so a folder that is there already holds its rows and is left as it is: the log has
one copy of each. One output path belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.sources.folders import write_whole


def batch_writer(path: str, write: Callable[[DataFrame, str], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch once, as ``batch_id=N`` under ``path``.

    ``write`` fills the batch's folder; by default it holds the rows as Parquet.
    """
    fill = write or (lambda batch, folder: batch.write.parquet(folder))

    def store(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path.rstrip('/')}/batch_id={batch_id}"
        if not write_whole(batch.sparkSession, folder, lambda hidden: fill(batch, hidden)):
            # the rows are there, but the stream's state still has to take this batch in
            batch.write.format("noop").mode("overwrite").save()

    return store


def _split(log: DataFrame, rising: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key can't be in any other batch, and all others.

    ``rising`` is a key that is higher in later batches but for some overlap, as a window's start
    is where messages are taken in order of arrival: a row is alone if it lies above all of the
    earlier batches and below all later ones. These bounds have one row for each batch, so they
    are joined as a small table. In a log without such order, more rows are in the second part.
    """
    in_order = Window.orderBy("batch_id")
    bounds = (log.groupBy("batch_id").agg(F.min(rising).alias("first"), F.max(rising).alias("last"))
              .select("batch_id", F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_below"),
                      F.min("first").over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("_above")))
    key, below, above = F.col(rising), F.col("_below"), F.col("_above")
    alone = key.isNotNull() & (below.isNull() | (key > below)) & (above.isNull() | (key < above))
    bounded = log.join(F.broadcast(bounds), "batch_id")
    return bounded.where(alone).select(*log.columns), bounded.where(~alone).select(*log.columns)


def read_revisions(spark: SparkSession, path: str, keys: Sequence[str], rising: str | None = None) -> DataFrame:
    """The whole log: each row's batch_id, and its revision among those of its key, from 1.

    With a key that is ``rising`` from batch to batch, only rows near the edges of batches are shuffled.
    """
    log = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("batch_id")).cast("int")
    if not rising:
        return log.withColumn("revision", nth)
    alone, shared = _split(log, rising)
    return alone.withColumn("revision", F.lit(1)).unionByName(shared.withColumn("revision", nth))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], rising: str | None = None) -> DataFrame:
    """The highest revision of every key; ``batch_id`` is dropped.

    A partial aggregate per key (``max_by``), so a hot key never lands whole
    in one task. Null keys are keys like any other. With a key that is ``rising``
    from batch to batch, only rows near the edges of batches are shuffled.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    alone, shared = _split(log, rising) if rising else (None, log)
    latest = (shared.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
              .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))
    return alone.select(*keys, *values).unionByName(latest) if rising else latest
