"""k-anonymous release of daily pageview lines.

Each well-formed English-family line is reduced to four quasi-identifiers:

    project_type   second '.'-part of the project ('other' without one)
    page_category  'Main' if the title contains 'Main_Page', else 'Other'
    access_type    'mobile' if the device contains 'mobile', else 'desktop'
    time_bucket    the dump date, YYYY-MM-DD

Classes are counted over the whole table (never per batch). Rows of classes
with fewer than k rows are generalised to project 'other' and category
'general' and recounted; with suppression, classes still under k are dropped,
so every released class has at least k rows.

Plan: the big input is read once and reduced to class counts by a partial
aggregate (a handful of rows per task). Generalising and recounting work on
that small class table only. Released rows are re-created from the counts in
fixed-size chunks spread over tasks, so a class holding a third of all rows
is still written by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import split_fields
from trendlens.functions.text import daily_dump_day
from trendlens.operators.pageviews import trimmed_field_count

QUASI_IDS = ["project_type", "page_category", "access_type", "time_bucket"]
K = 5
# Rows re-created per task when a released class is expanded back to rows.
EXPAND_CHUNK = 1_000_000


def generalize_views(lines: DataFrame, prefix: str = "en", min_fields: int = 5) -> DataFrame:
    """Quasi-identifiers of every well-formed English-family daily line."""
    fields = split_fields(F.regexp_replace(F.col("line"), r"\A\s+|\s+\z", ""))
    project, title, device = F.get(fields, 0), F.get(fields, 1), F.get(fields, 3)
    rows = (lines
            .withColumn("day", daily_dump_day("file_name"))
            .where(F.col("day").isNotNull() & (trimmed_field_count() >= min_fields)))
    rows = rows.select("file_name", "line_no",
                       project.alias("project"), title.alias("page_title"),
                       device.alias("device"), "day")
    rows = rows.where(F.col("project").startswith(prefix))
    return rows.select(
        "file_name", "line_no",
        F.coalesce(F.get(F.split(F.col("project"), r"\.", -1), 1), F.lit("other")).alias("project_type"),
        F.when(F.col("page_title").contains("Main_Page"), "Main").otherwise("Other").alias("page_category"),
        F.when(F.col("device").contains("mobile"), "mobile").otherwise("desktop").alias("access_type"),
        F.date_format("day", "yyyy-MM-dd").alias("time_bucket"))


def class_sizes(views: DataFrame, quasi_ids: list[str] = QUASI_IDS) -> DataFrame:
    """Rows per quasi-identifier class (a partial aggregate: skew-safe)."""
    return views.groupBy(*quasi_ids).agg(F.count(F.lit(1)).alias("rows"))


def released_class_sizes(sizes: DataFrame, k: int = K, suppress: bool = False) -> DataFrame:
    """Generalise classes under k rows, recount, and optionally drop those still under k."""
    relabelled = sizes.select(
        F.when(F.col("rows") >= k, F.col("project_type")).otherwise(F.lit("other")).alias("project_type"),
        F.when(F.col("rows") >= k, F.col("page_category")).otherwise(F.lit("general")).alias("page_category"),
        "access_type", "time_bucket", "rows")
    released = relabelled.groupBy(*QUASI_IDS).agg(F.sum("rows").cast("bigint").alias("rows"))
    if suppress:
        released = released.where(F.col("rows") >= k)
    return released


def expand_counts(counts: DataFrame, count_col: str = "rows",
                  chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn (class, rows) into ``rows`` copies of the class, chunk by chunk.

    Each class becomes ceil(rows / chunk) chunk rows, which are hash-spread
    over tasks before each chunk is exploded, so output work is balanced even
    when one class is huge.
    """
    keys = [c for c in counts.columns if c != count_col]
    n_chunks = F.ceil(F.col(count_col) / F.lit(chunk)).cast("bigint")
    chunks = (counts.where(F.col(count_col) > 0)
              .select(*keys, count_col, F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("_chunk")))
    size = F.least(F.lit(chunk).cast("bigint"), F.col(count_col) - F.col("_chunk") * chunk)
    spread = chunks.repartition(*[F.col(c) for c in keys], F.col("_chunk"))
    return (spread.select(*keys, F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_i"))
            .select(*keys))


def k_anonymize(views: DataFrame, k: int = K, suppress: bool = True) -> DataFrame:
    """Released rows: one per input line, generalised, every class >= k when suppressing."""
    released = released_class_sizes(class_sizes(views), k=k, suppress=suppress)
    return expand_counts(released)
