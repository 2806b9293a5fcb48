"""Sinks: space-separated text, JSON that keeps null fields, and Parquet.

Each writer returns the path it wrote so a job can read its own output back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, cols: Sequence[str], mode: str = "errorifexists") -> str:
    """Write rows as text lines, fields joined by single spaces (nulls skipped)."""
    df.select(F.concat_ws(" ", *[F.col(c) for c in cols]).alias("value")).write.mode(mode).text(path)
    return path


def read_lines(spark: SparkSession, path: str, cols: Sequence[str]) -> DataFrame:
    """Read space-separated text lines back into named string columns."""
    parts = F.split(F.col("value"), " ", -1)
    return spark.read.text(path).select(*[F.get(parts, i).alias(c) for i, c in enumerate(cols)])


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write JSON lines, keeping null fields as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def to_json_text(df: DataFrame) -> DataFrame:
    """Each row as one JSON object string, null fields kept."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] = ()) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
