"""A store of hourly page views, loaded from dump files as they are delivered.

Each run reads the files that came since the last one and adds one load, a folder that
appears whole, to each of three tables:

    views/batch_id=N/date=YYYY-MM-DD   page views per dump hour, project, title and device
    bad_lines/batch_id=N               lines without a usable count, with their file's name
    bad_files/batch_id=N               files whose names carry no dump hour, with their lines

Which files were read is kept in the store's checkpoint, so a second run over the same files
adds nothing. A load that stopped half-way is done again by the next run, which leaves the
folders that are there as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.text import field, hourly_dump_hour, parse_count, split_fields
from trendlens.sources.dumps import stream_dump_lines
from trendlens.sources.revisions import batch_writer

KEYS = ["dump_hour", "project", "page_title", "device"]
VIEWS_SCHEMA = ("dump_hour timestamp, project string, page_title string, device string, views long, lines long, batch_id long, date date")


def _typed(lines: DataFrame) -> DataFrame:
    fields = split_fields(F.regexp_replace("line", r"(?U)\A\s+|\s+\z", ""))
    return lines.select("file_name", "line", hourly_dump_hour("file_name").alias("dump_hour"), fields.alias("f")).select(
        "file_name", "line", "dump_hour", field(F.col("f"), 0).alias("project"), field(F.col("f"), 1).alias("page_title"),
        parse_count(field(F.col("f"), 2)).alias("views"), field(F.col("f"), 3).alias("device"))


def _store_load(store: str, prefix: str) -> Callable[[DataFrame, int], None]:
    def run(lines: DataFrame, batch_id: int) -> None:
        rows = _typed(lines).persist()      # each file is read once
        kept = rows.where(F.col("dump_hour").isNotNull() & F.col("line").startswith(prefix))
        tables = {
            "bad_files": rows.where(F.col("dump_hour").isNull()).groupBy("file_name").agg(F.count("*").alias("lines")),
            "bad_lines": kept.where(F.col("views").isNull()).select("file_name", "line"),
            "views": (kept.where(F.col("views").isNotNull()).groupBy(*KEYS)
                      .agg(F.sum("views").alias("views"), F.count("*").alias("lines")).withColumn("date", F.to_date("dump_hour"))),
        }
        try:
            for name, table in tables.items():
                by = ["date"] if name == "views" else []
                batch_writer(f"{store}/{name}", lambda t, folder: t.write.partitionBy(*by).parquet(folder))(table, batch_id)
        finally:
            rows.unpersist()

    return run


def load_new_files(spark: SparkSession, source: str, store: str, prefix: str = "en") -> None:
    """Add the dump files under ``source`` that the store has not read yet.

    Lines of projects that don't start with ``prefix`` are left out.
    """
    (stream_dump_lines(spark, source).writeStream.option("checkpointLocation", f"{store}/checkpoint")
     .foreachBatch(_store_load(store, prefix)).trigger(availableNow=True).start().awaitTermination())


def read_views(spark: SparkSession, store: str) -> DataFrame:
    """Page views and lines per dump hour, project, title and device, over all loads.

    An hour's files may have come in several loads. Filters on ``date`` reach the folders.
    """
    loads = spark.read.schema(VIEWS_SCHEMA).parquet(f"{store}/views")
    return loads.groupBy("date", *KEYS).agg(F.sum("views").alias("views"), F.sum("lines").alias("lines"))


def read_bad_lines(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("file_name string, line string").parquet(f"{store}/bad_lines").drop("batch_id")


def read_bad_files(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("file_name string, lines long").parquet(f"{store}/bad_files").drop("batch_id")
