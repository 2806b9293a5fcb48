"""Trending jobs over the recorded hourly topic and the hourly dumps.

Each job takes a session and the folder holding the stored tables and returns
a DataFrame; nothing is collected. The SQL constants state the same results
in plain SQL over the stored tables (DuckDB dialect) and serve as test
oracles for the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import pageviews as pv
from trendlens.operators import trending as tr
from trendlens.session import scratch_path
from trendlens.sources.sinks import write_json, write_parquet
from trendlens.sources.tables import read_table, read_view_messages


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.parse_messages(read_view_messages(spark, tables_dir))


def parsed_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.parse_hourly_lines(read_table(spark, tables_dir, "hourly_lines"))


def parse_view_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_messages(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", F.col("kafka_ts").alias("arrival_time"),
        "event_time", "project", "page_title", "views", "device")


def english_project_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.filter_project(parsed_messages(spark, tables_dir)).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "page_title", "views", "device")


def window_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.window_scores(parsed_messages(spark, tables_dir))


def latest_window_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.latest_per_title(window_scores(spark, tables_dir))


def recent_window_scores(spark: SparkSession, tables_dir: str, as_of=None,
                         horizon: str = "1 hour") -> DataFrame:
    msgs = parsed_messages(spark, tables_dir)
    if as_of is None:
        as_of = msgs.select(F.max("kafka_ts")).scalar()
    else:
        as_of = F.lit(as_of).cast("timestamp")
    # Only messages that can reach a window starting at or after the cut-off
    # are scanned: a window holds times below start + size.
    earliest = as_of - F.expr(f"INTERVAL {horizon}")
    return tr.recent_windows(tr.window_scores(msgs.where(F.col("kafka_ts") >= earliest)),
                             as_of, horizon)


def trending_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.topic_totals(latest_window_per_title(spark, tables_dir))


def trending_leaderboard_batch(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return tr.trending_topics(parsed_messages(spark, tables_dir), k=k)


def sliding_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.sliding_totals(pv.filter_project(parsed_messages(spark, tables_dir)))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.late_message_report(parsed_messages(spark, tables_dir))


def parse_hourly_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hourly rows; files skipped for unusable names are reported beside them."""
    lines = read_table(spark, tables_dir, "hourly_lines")
    write_parquet(pv.skipped_hourly_files(lines), scratch_path(spark, "skipped-hourly-files"))
    return pv.parse_hourly_lines(lines)


def hourly_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.hourly_top_titles(parsed_hourly(spark, tables_dir))


def decayed_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.decayed_popularity(parsed_hourly(spark, tables_dir))


def most_read_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people read most now: the top 100 by views that fade with each hour of age, also as JSON."""
    base = scratch_path(spark, "most-read")
    write_parquet(tr.most_read(tr.decayed_popularity(parsed_hourly(spark, tables_dir))), f"{base}/board")
    board = spark.read.parquet(f"{base}/board")
    write_json(board, f"{base}/board-json")
    return board


def hourly_trending_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 100 at each whole hour, with each title's rank an hour before."""
    return tr.hourly_boards(parsed_messages(spark, tables_dir))


def dump_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.hourly_line_quality(read_table(spark, tables_dir, "hourly_lines"))


def publish_hourly_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.producer_messages(read_table(spark, tables_dir, "hourly_lines"))


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB) over the stored tables.

# Decode message bytes; bytes that never occur in UTF-8 become U+FFFD.
MESSAGES_SQL_CTE = r"""
msg AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
    string_split(COALESCE(TRY(decode(value)),
      decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'),
        lambda p: CASE WHEN p IN ('C0','C1','F5','F6','F7','F8','F9','FA','FB','FC','FD','FE','FF')
                       THEN 'EFBFBD' ELSE p END), '')))), ' ') AS f
  FROM view_messages),
parsed AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
    CASE WHEN regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND regexp_matches(f[2], '^[0-9]{2}$')
         THEN try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H') END AS event_time,
    f[3] AS project, f[4] AS page_title,
    CASE WHEN regexp_matches(f[5], '^-?[0-9]+$') THEN TRY_CAST(f[5] AS BIGINT) END AS views,
    f[6] AS device
  FROM msg)"""

SCORE_WINDOWS_SQL_CTE = MESSAGES_SQL_CTE + r""",
win AS (
  SELECT (epoch_us(kafka_ts) // 10000000) * 10000000 - k * 10000000 AS ws, page_title, views
  FROM parsed, range(0, 6) t(k)),
scores AS (
  SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
    page_title, avg(views) AS avg_view_count,
    sum(views) - count(*) AS decay_exponent, pow(0.9, sum(views) - count(*)) AS decayed_avg
  FROM win GROUP BY ws, page_title)"""

WINDOW_SCORES_SQL = "WITH " + SCORE_WINDOWS_SQL_CTE + "\nSELECT * FROM scores"

LATEST_WINDOW_PER_TITLE_SQL = "WITH " + SCORE_WINDOWS_SQL_CTE + r"""
SELECT page_title, window_start, window_end, avg_view_count, decay_exponent, decayed_avg
FROM (SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY window_start DESC) AS rn FROM scores)
WHERE rn = 1"""

RECENT_WINDOW_SCORES_SQL = "WITH " + SCORE_WINDOWS_SQL_CTE + r"""
SELECT * FROM scores
WHERE window_start >= (SELECT max(kafka_ts) FROM view_messages)::TIMESTAMP - INTERVAL 1 HOUR"""

TRENDING_TOTALS_SQL = "WITH " + SCORE_WINDOWS_SQL_CTE + r"""
SELECT page_title, avg_view_count AS total_pageviews, decay_exponent, decayed_avg
FROM (SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY window_start DESC) AS rn FROM scores)
WHERE rn = 1 AND avg_view_count > 1"""

TRENDING_LEADERBOARD_SQL = "WITH " + SCORE_WINDOWS_SQL_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY decay_exponent, page_title) AS INTEGER) AS rank,
  page_title, avg_view_count AS view_count, decay_exponent, decayed_avg
FROM (SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY window_start DESC) AS rn FROM scores)
WHERE rn = 1 AND avg_view_count > 1
ORDER BY decay_exponent, page_title LIMIT 100"""

SLIDING_TOTALS_SQL = "WITH " + MESSAGES_SQL_CTE + r""",
win AS (
  SELECT (epoch_us(kafka_ts) // 300000000) * 300000000 - k * 300000000 AS ws, project, device, page_title, views
  FROM parsed, range(0, 2) t(k) WHERE project = 'en')
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end,
  project, device, page_title, sum(views) AS total_views
FROM win GROUP BY ws, project, device, page_title"""

PARSE_VIEW_MESSAGES_SQL = "WITH " + MESSAGES_SQL_CTE + r"""
SELECT kafka_partition, kafka_offset, kafka_ts AS arrival_time, event_time, project, page_title, views, device
FROM parsed"""

ENGLISH_PROJECT_VIEWS_SQL = "WITH " + MESSAGES_SQL_CTE + r"""
SELECT kafka_partition, kafka_offset, kafka_ts, page_title, views, device FROM parsed WHERE project = 'en'"""

LATE_MESSAGE_REPORT_SQL = "WITH " + MESSAGES_SQL_CTE + r"""
SELECT event_time, count(*) AS messages,
  count(*) FILTER (WHERE epoch_us(kafka_ts) - epoch_us(event_time) > 7200000000) AS late_messages,
  CAST(floor(max(epoch_us(kafka_ts) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM parsed WHERE event_time IS NOT NULL GROUP BY event_time"""

HOURLY_SQL_CTE = r"""
named AS (
  SELECT file_name, line_no, line,
    CASE WHEN regexp_matches(file_name, '^pageviews-[0-9]{8}-[0-9]{2}[^/]*\.gz$')
         THEN try_strptime(substr(file_name, 11, 8) || substr(file_name, 20, 2), '%Y%m%d%H') END AS event_time
  FROM hourly_lines),
hourly AS (
  SELECT file_name, line_no, event_time, f[1] AS project, f[2] AS page_title,
    CASE WHEN regexp_matches(f[3], '^-?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS views, f[4] AS device
  FROM (SELECT *, string_split(line, ' ') AS f FROM named WHERE event_time IS NOT NULL))"""

PARSE_HOURLY_DUMPS_SQL = "WITH " + HOURLY_SQL_CTE + "\nSELECT * FROM hourly"

HOURLY_TOP_TITLES_SQL = "WITH " + HOURLY_SQL_CTE + r"""
SELECT dump_hour, CAST(rank AS INTEGER) AS rank, page_title, views FROM (
  SELECT event_time AS dump_hour, page_title, sum(views) AS views,
    row_number() OVER (PARTITION BY event_time ORDER BY sum(views) DESC, page_title) AS rank
  FROM hourly WHERE views IS NOT NULL AND page_title IS NOT NULL GROUP BY event_time, page_title)
WHERE rank <= 10"""

DECAYED_POPULARITY_SQL = "WITH " + HOURLY_SQL_CTE + r"""
SELECT page_title,
  sum(views * pow(0.9, floor((epoch_us((SELECT max(event_time) FROM hourly)) - epoch_us(event_time)) / 3600000000))) AS score,
  sum(views) AS views
FROM hourly WHERE views IS NOT NULL AND event_time <= (SELECT max(event_time) FROM hourly)
GROUP BY page_title"""

MOST_READ_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, page_title)::INT AS rank, page_title, score, views
FROM ({DECAYED_POPULARITY_SQL}) ORDER BY rank LIMIT 100"""

DUMP_LINE_QUALITY_SQL = r"""
SELECT file_name,
  regexp_matches(file_name, '^pageviews-[0-9]{8}-[0-9]{2}[^/]*\.gz$')
    AND try_strptime(substr(file_name, 11, 8) || substr(file_name, 20, 2), '%Y%m%d%H') IS NOT NULL AS name_ok,
  count(*) AS lines,
  count(*) FILTER (WHERE len(f) >= 4 AND regexp_matches(f[3], '^-?[0-9]+$')) AS good_lines,
  count(*) FILTER (WHERE len(f) < 4) AS short_lines,
  count(*) FILTER (WHERE len(f) >= 4 AND NOT regexp_matches(f[3], '^-?[0-9]+$')) AS bad_counts,
  count(*) - count(DISTINCT line) AS repeated_lines
FROM (SELECT *, string_split(line, ' ') AS f FROM hourly_lines)
GROUP BY file_name"""

PUBLISH_HOURLY_MESSAGES_SQL = r"""
SELECT file_name, line_no,
  strftime(try_strptime(regexp_extract(file_name, '^pageviews-([0-9]{8})-', 1), '%Y%m%d'), '%Y-%m-%d')
    || ' ' || substr(regexp_extract(file_name, '^pageviews-[0-9]{8}-([^-]*)', 1), 1, 2)
    || ' ' || trim(line, e' \t\n\r\x0b\x0c') AS value
FROM hourly_lines
WHERE regexp_matches(file_name, '^pageviews-[0-9]{8}-')
  AND try_strptime(regexp_extract(file_name, '^pageviews-([0-9]{8})-', 1), '%Y%m%d') IS NOT NULL
  AND starts_with(line, 'en')"""

RECENT_VIEW_REPORTS_SQL = "WITH " + MESSAGES_SQL_CTE + r""",
counted AS (
  SELECT page_title, views, kafka_ts, time_bucket(INTERVAL 5 MINUTE, kafka_ts - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS slot
  FROM parsed WHERE project = 'en' AND views > 0),
spread AS (SELECT page_title, views, slot + unnest(range(12)) * INTERVAL 5 MINUTE AS report_time FROM counted)
SELECT report_time, page_title, CAST(sum(views) AS DOUBLE) AS est_views FROM spread
WHERE report_time <= (SELECT max(kafka_ts) FROM view_messages) GROUP BY ALL"""

HOURLY_TRENDING_BOARDS_SQL = "WITH " + MESSAGES_SQL_CTE + r""",
hourly AS (
  SELECT *, date_trunc('hour', kafka_ts) + INTERVAL 1 HOUR AS board_time FROM parsed),
starts AS (
  SELECT board_time, page_title, time_bucket(INTERVAL 10 SECOND, max(kafka_ts)) AS window_start FROM hourly GROUP BY ALL),
latest AS (
  SELECT s.board_time, s.page_title, avg(views) AS view_count, CAST(sum(views) - count(*) AS BIGINT) AS decay_exponent
  FROM starts s JOIN hourly h ON h.board_time = s.board_time AND h.page_title IS NOT DISTINCT FROM s.page_title
    AND kafka_ts >= window_start AND kafka_ts < window_start + INTERVAL 1 MINUTE
  GROUP BY ALL),
boards AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY board_time ORDER BY decay_exponent, page_title) AS INTEGER) AS rank
  FROM latest WHERE view_count > 1 QUALIFY rank <= 100)
SELECT b.board_time, b.rank, b.page_title, b.view_count, b.decay_exponent, p.rank AS previous_rank
FROM boards b LEFT JOIN boards p ON p.page_title = b.page_title AND p.board_time = b.board_time - INTERVAL 1 HOUR"""
