"""Daily-dump jobs: parsing, quarantine, English-family extract and the
k-anonymous release.

Jobs that the service runs for their side effect (quarantine, text extract,
anonymised release) write their output under the session's work folder and
return what they wrote, read back, so the written data is what a caller sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import pageviews as pv
from trendlens.operators import privacy as pr
from trendlens.session import scratch_path
from trendlens.sources.sinks import read_lines, write_lines, write_parquet
from trendlens.sources.tables import read_table


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_lines")


def parse_daily_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.parse_daily_lines(_daily(spark, tables_dir))


def split_daily_lines(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write well-formed and quarantined daily lines to separate folders."""
    good = write_parquet(pv.well_formed_daily_lines(lines), f"{out_dir}/good")
    bad = write_parquet(pv.malformed_daily_lines(lines), f"{out_dir}/quarantine")
    return good, bad


def malformed_daily_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, bad = split_daily_lines(_daily(spark, tables_dir), scratch_path(spark, "daily-split"))
    return spark.read.parquet(bad)


def extract_english_lines(lines: DataFrame, out_dir: str) -> str:
    """Write English-family lines as a text folder (one line per row)."""
    return write_lines(pv.english_family_lines(lines), out_dir, ["line"])


def english_family_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = pv.english_family_lines(_daily(spark, tables_dir))
    out = scratch_path(spark, "english-lines")
    write_parquet(lines, out)
    extract_english_lines(_daily(spark, tables_dir), out + "-text")
    return spark.read.parquet(out)


def generalize_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.generalize_views(_daily(spark, tables_dir))


def class_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.class_sizes(generalize_views(spark, tables_dir))


def released_class_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.released_class_sizes(class_sizes(spark, tables_dir), suppress=False)


def anonymize_dump(lines: DataFrame, out_dir: str, k: int = pr.K) -> str:
    """The privacy job: daily lines to k-anonymous space-separated text lines."""
    released = pr.k_anonymize(pr.generalize_views(lines), k=k, suppress=True)
    return write_lines(released, out_dir, pr.QUASI_IDS)


def anonymize_daily_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = anonymize_dump(_daily(spark, tables_dir), scratch_path(spark, "anonymized"))
    return read_lines(spark, out, pr.QUASI_IDS)


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB) over the stored tables.

DAILY_SQL_CTE = r"""
daily AS (
  SELECT file_name, line_no, line,
    CASE WHEN regexp_matches(file_name, '^pageviews-[0-9]{8}-user$')
         THEN try_strptime(substr(file_name, 11, 8), '%Y%m%d')::DATE END AS day
  FROM daily_lines)"""

PARSE_DAILY_DUMP_SQL = "WITH " + DAILY_SQL_CTE + r"""
SELECT file_name, line_no, day, f[1] AS project, f[2] AS page_title, f[3] AS page_id, f[4] AS device,
  CASE WHEN regexp_matches(f[5], '^-?[0-9]+$') THEN TRY_CAST(f[5] AS BIGINT) END AS views, f[6] AS hourly
FROM (SELECT *, string_split(line, ' ') AS f FROM daily WHERE day IS NOT NULL)"""

MALFORMED_DAILY_LINES_SQL = r"""
SELECT file_name, line_no, line, CAST(len(string_split(trim(line, e' \t\n\r\x0b\x0c'), ' ')) AS INTEGER) AS field_count
FROM daily_lines WHERE len(string_split(trim(line, e' \t\n\r\x0b\x0c'), ' ')) < 5"""

ENGLISH_FAMILY_LINES_SQL = r"""
SELECT file_name, line_no, line FROM daily_lines
WHERE starts_with(regexp_extract(line, '^\s*(\S*)', 1), 'en')"""

GENERALIZED_SQL_CTE = DAILY_SQL_CTE + r""",
kept AS (
  SELECT file_name, line_no, day, string_split(trim(line, e' \t\n\r\x0b\x0c'), ' ') AS f
  FROM daily WHERE day IS NOT NULL AND len(string_split(trim(line, e' \t\n\r\x0b\x0c'), ' ')) >= 5),
gen AS (
  SELECT file_name, line_no,
    COALESCE(string_split(f[1], '.')[2], 'other') AS project_type,
    CASE WHEN contains(f[2], 'Main_Page') THEN 'Main' ELSE 'Other' END AS page_category,
    CASE WHEN contains(f[4], 'mobile') THEN 'mobile' ELSE 'desktop' END AS access_type,
    strftime(day, '%Y-%m-%d') AS time_bucket
  FROM kept WHERE starts_with(f[1], 'en')),
sizes AS (
  SELECT project_type, page_category, access_type, time_bucket, count(*) AS rows
  FROM gen GROUP BY ALL),
released AS (
  SELECT CASE WHEN rows >= 5 THEN project_type ELSE 'other' END AS project_type,
         CASE WHEN rows >= 5 THEN page_category ELSE 'general' END AS page_category,
         access_type, time_bucket, CAST(sum(rows) AS BIGINT) AS rows
  FROM sizes GROUP BY ALL)"""

GENERALIZE_VIEWS_SQL = "WITH " + GENERALIZED_SQL_CTE + "\nSELECT * FROM gen"

CLASS_SIZES_SQL = "WITH " + GENERALIZED_SQL_CTE + "\nSELECT * FROM sizes"

RELEASED_CLASS_SIZES_SQL = "WITH " + GENERALIZED_SQL_CTE + "\nSELECT * FROM released"

ANONYMIZE_DAILY_DUMP_SQL = "WITH " + GENERALIZED_SQL_CTE + r"""
SELECT project_type, page_category, access_type, time_bucket
FROM (SELECT *, unnest(range(rows)) AS i FROM released WHERE rows >= 5)"""
