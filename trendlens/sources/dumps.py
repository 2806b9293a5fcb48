"""Raw pageview dump files to (file_name, line_no, line) rows.

Hourly dumps are gzip text named ``pageviews-YYYYMMDD-HHmmss.gz``; daily
per-article dumps are plain text named ``pageviews-YYYYMMDD-user``. The date
and hour exist only in the file name, so every line carries its file's name
(``_metadata.file_name``); the parsers in :mod:`trendlens.operators.pageviews`
take it from there and skip files whose names carry no valid date.

Gzip does not split, so a compressed file is read by one task and
parallelism comes from the number of files. ``line_no`` numbers lines from 1
in file order without gathering a file in one task: each split's line count
is summed into an offset (one small row per split) and a line's number is
its split's offset plus its position within the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_dump_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Lines of every dump file under ``path`` (optionally a file-name glob)."""
    # Only "\n" ends a line: a trailing carriage return stays part of the line.
    reader = spark.read.format("text").option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.load(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    # One row per file split: where its ids start and how many lines it holds.
    splits = raw.groupBy("file_name", "_start").agg(F.min("_pos").alias("_first"),
                                                     F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_start", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (raw.join(offsets, ["file_name", "_start"])
            .select("file_name",
                    (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
                    "line"))


def stream_dump_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Dump files as they land in a folder or those below it, as a stream of (file_name, line).

    A file is known by its name: one that is delivered again, wherever, is not read again,
    and one that comes late is still read. Line numbers are not available on a stream; the
    parsers do not need them.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n").option("fileNameOnly", "true")
              .option("recursiveFileLookup", "true").option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.col("_metadata.file_name").alias("file_name"),
                                    F.col("value").alias("line"))
