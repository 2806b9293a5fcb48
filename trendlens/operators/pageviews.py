"""Typed pageview rows from dump lines and topic messages, plus line checks.

Three line layouts reach the jobs:

* hourly dump lines ``project page_title views device`` whose date and hour
  exist only in the file name,
* topic messages ``YYYY-MM-DD HH project page_title views device`` (the dump
  line prefixed with its dump's date and hour by the producer),
* daily per-article lines ``project page_title page_id device views hourly``.

Each parser declares its output schema; a bad count becomes null, a short line
gives null fields, and nothing raises on dirty input. Every operator here is a
narrow, map-only transformation (no shuffle), except the per-file reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import (
    COUNT_PATTERN,
    HOURLY_NAME_PATTERN,
    PRODUCER_NAME_PATTERN,
    daily_dump_day,
    decode_utf8,
    field,
    hourly_dump_hour,
    message_event_time,
    parse_count,
    split_fields,
)


def parse_hourly_lines(lines: DataFrame) -> DataFrame:
    """Hourly dump lines (file_name, line_no, line) to typed rows.

    Only files named ``pageviews-YYYYMMDD-HH….gz`` with a valid date give rows;
    ``event_time`` is that dump hour in UTC. Fields are split at single spaces
    and kept exactly as written (an empty field stays an empty string).
    """
    fields = split_fields("line")
    return (lines
            .withColumn("event_time", hourly_dump_hour("file_name"))
            .where(F.col("event_time").isNotNull())
            .select("file_name", "line_no", "event_time",
                    field(fields, 0).alias("project"),
                    field(fields, 1).alias("page_title"),
                    parse_count(field(fields, 2)).alias("views"),
                    field(fields, 3).alias("device")))


def skipped_hourly_files(lines: DataFrame) -> DataFrame:
    """Files whose names carry no usable dump hour, with their line counts."""
    return (lines.where(hourly_dump_hour("file_name").isNull())
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")))


def parse_messages(messages: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Topic messages to typed rows with arrival time and dump (event) time.

    One row per message, redelivered copies and null values included. Values
    are decoded as UTF-8 with invalid bytes replaced, never failing. ``also``
    names further columns to keep.
    """
    fields = split_fields(decode_utf8("value"))
    parsed = messages.select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        fields.alias("_f"), *also)
    date_text, hour_text = field(F.col("_f"), 0), field(F.col("_f"), 1)
    return parsed.select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        message_event_time(date_text, hour_text).alias("event_time"),
        field(F.col("_f"), 2).alias("project"),
        field(F.col("_f"), 3).alias("page_title"),
        parse_count(field(F.col("_f"), 4)).alias("views"),
        field(F.col("_f"), 5).alias("device"), *also)


def parse_daily_lines(lines: DataFrame) -> DataFrame:
    """Daily per-article dump lines to typed rows dated by the file name."""
    fields = split_fields("line")
    return (lines
            .withColumn("day", daily_dump_day("file_name"))
            .where(F.col("day").isNotNull())
            .select("file_name", "line_no", "day",
                    field(fields, 0).alias("project"),
                    field(fields, 1).alias("page_title"),
                    field(fields, 2).alias("page_id"),
                    field(fields, 3).alias("device"),
                    parse_count(field(fields, 4)).alias("views"),
                    field(fields, 5).alias("hourly")))


def trimmed_field_count(line_col: str = "line"):
    """Number of single-space fields after trimming white space at both ends."""
    trimmed = F.regexp_replace(F.col(line_col), r"\A\s+|\s+\z", "")
    return F.size(split_fields(trimmed))


def malformed_daily_lines(lines: DataFrame, min_fields: int = 5) -> DataFrame:
    """Daily lines the anonymiser must drop: fewer than ``min_fields`` fields."""
    return (lines.select("file_name", "line_no", "line",
                         trimmed_field_count().cast("int").alias("field_count"))
            .where(F.col("field_count") < min_fields))


def well_formed_daily_lines(lines: DataFrame, min_fields: int = 5) -> DataFrame:
    """The complement of :func:`malformed_daily_lines`."""
    return lines.where(trimmed_field_count() >= min_fields)


def filter_project(df: DataFrame, project: str = "en") -> DataFrame:
    """Rows whose project equals the code exactly (``en.m`` and ``EN`` fail)."""
    return df.where(F.col("project") == F.lit(project))


def filter_project_prefix(df: DataFrame, prefix: str = "en") -> DataFrame:
    """Rows of every project family with the prefix (``en``, ``en.m``, ``en.wikibooks``)."""
    return df.where(F.col("project").startswith(prefix))


def english_family_lines(lines: DataFrame, prefix: str = "en") -> DataFrame:
    """Raw lines whose first white-space-separated token starts with the prefix."""
    first_token = F.regexp_extract("line", r"\A\s*(\S*)", 1)
    return (lines.where(first_token.startswith(prefix))
            .select("file_name", "line_no", "line"))


def hourly_line_quality(lines: DataFrame) -> DataFrame:
    """Validation report per hourly dump file.

    Lines are split at single spaces without trimming: fewer than four fields
    is a short line, four or more with a non-integer third field is a bad
    count, the rest are good. Repeats count in every column; ``repeated_lines``
    is lines minus distinct line texts. Partial aggregation per (file, line
    fingerprint) keeps a hot file from landing whole in one task.
    """
    fields = split_fields("line")
    n = F.size(fields)
    # Distinct texts are told apart by a 96-bit fingerprint plus the length,
    # so the shuffle carries 16 bytes per distinct line instead of its text.
    per_text = (lines
                .select("file_name",
                        F.xxhash64("line").alias("_h64"), F.hash("line").alias("_h32"),
                        F.length("line").alias("_len"),
                        (n < 4).alias("short"),
                        ((n >= 4) & ~F.coalesce(field(fields, 2).rlike(COUNT_PATTERN),
                                                F.lit(False))).alias("bad"))
                .groupBy("file_name", "_h64", "_h32", "_len", "short", "bad")
                .agg(F.count(F.lit(1)).alias("copies")))
    return (per_text.groupBy("file_name")
            .agg(F.sum("copies").alias("lines"),
                 F.sum(F.when(~F.col("short") & ~F.col("bad"), F.col("copies")).otherwise(0)).alias("good_lines"),
                 F.sum(F.when(F.col("short"), F.col("copies")).otherwise(0)).alias("short_lines"),
                 F.sum(F.when(F.col("bad"), F.col("copies")).otherwise(0)).alias("bad_counts"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("repeated_lines"))
            .select("file_name",
                    hourly_dump_hour("file_name").isNotNull().alias("name_ok"),
                    F.col("lines").cast("bigint"), F.col("good_lines").cast("bigint"),
                    F.col("short_lines").cast("bigint"), F.col("bad_counts").cast("bigint"),
                    F.col("repeated_lines").cast("bigint")))


def producer_messages(lines: DataFrame, prefix: str = "en") -> DataFrame:
    """The producer's enrichment of hourly dump lines into message values.

    Files named ``pageviews-YYYYMMDD-…`` with a valid date and a third
    dash-part give rows; the hour is the first two characters of that part.
    Lines whose raw text starts with the prefix are kept and published as
    ``YYYY-MM-DD HH <trimmed line>``.
    """
    name = F.col("file_name")
    day = F.try_to_date(F.regexp_extract(name, PRODUCER_NAME_PATTERN, 1), "yyyyMMdd")
    hour = F.substring(F.regexp_extract(name, PRODUCER_NAME_PATTERN, 2), 1, 2)
    trimmed = F.regexp_replace(F.col("line"), r"\A\s+|\s+\z", "")
    return (lines
            .where(name.rlike(PRODUCER_NAME_PATTERN) & day.isNotNull()
                   & F.col("line").startswith(prefix))
            .select("file_name", "line_no",
                    F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), hour, trimmed).alias("value")))


def skipped_producer_files(lines: DataFrame) -> DataFrame:
    """Files the producer skips because their names carry no usable date."""
    name = F.col("file_name")
    day = F.try_to_date(F.regexp_extract(name, PRODUCER_NAME_PATTERN, 1), "yyyyMMdd")
    return (lines.where(~name.rlike(PRODUCER_NAME_PATTERN) | day.isNull())
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")))


__all__ = [
    "HOURLY_NAME_PATTERN",
    "english_family_lines", "filter_project", "filter_project_prefix",
    "hourly_line_quality", "malformed_daily_lines", "parse_daily_lines",
    "parse_hourly_lines", "parse_messages", "producer_messages",
    "skipped_hourly_files", "skipped_producer_files", "trimmed_field_count",
    "well_formed_daily_lines",
]
