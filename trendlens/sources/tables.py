"""Reading the service's stored tables.

Each table is a Parquet dataset under one folder, named after the table. The
reader prunes columns and pushes filters into the scan like any Parquet read;
the jobs select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_view_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded hourly topic: topic, partition, offset, arrival time, value."""
    return read_table(spark, tables_dir, "view_messages").select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "value")
