"""Streaming jobs over the recorded hourly topic, run to completion.

Each job reads the stored topic as a stream from its start, at once or in
periods of arrival, keeps its checkpoint in the session's work folder, and
returns the latest revision of every key.
On a cluster the same functions take a Kafka stream from
:func:`trendlens.sources.topic.read_kafka` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import pageviews as pv
from trendlens.operators import trending as tr
from trendlens.session import scratch_path
from trendlens.sources import topic
from trendlens.sources.folders import exists
from trendlens.sources.revisions import read_revisions
from trendlens.sources.sinks import write_json, write_parquet
from trendlens.sources.tables import read_table, table_path
from trendlens.streaming import jobs as sj


def _messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_log(spark, table_path(tables_dir, "view_messages"))


def stream_window_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_by_day(spark, read_table(spark, tables_dir, "view_messages"), scratch_path(spark, "stream-scores"))


def score_arrivals(spark: SparkSession, base: str, most: int | None = None, write: sj.BatchWriter | None = None) -> None:
    """Score the periods staged under ``base``, at most ``most`` of them, as one micro-batch each.

    Another call goes on where the last one ended or failed; ``write`` stands in for the
    writer of the revision log.
    """
    paths = sj.StreamPaths.under(base)
    sj.run_by_arrival(spark, f"{base}/staged", f"{base}/topic", lambda messages: sj.stream_window_scores(
        messages, paths, available_now=False, write=write), most)


def scores_by_day(spark: SparkSession, messages: DataFrame, base: str) -> DataFrame:
    """The latest scores of messages that are streamed in batches of a day of arrival.

    The watermark drops a day's windows once the next day is in, so memory follows the
    messages of a day and not those of the whole topic.
    """
    topic.stage_by_arrival(messages, f"{base}/staged", "1 day")
    score_arrivals(spark, base)
    paths = sj.StreamPaths.under(base)
    if not exists(spark, paths.output):     # no message, so no batch
        return tr.window_scores(pv.parse_messages(messages))
    return sj.latest_scores(spark, paths)


def score_revisions(spark: SparkSession, base: str) -> DataFrame:
    """The stored log of :func:`score_arrivals`: every revision of each window and title."""
    return read_revisions(spark, sj.StreamPaths.under(base).output, sj.SCORE_KEYS, rising="window_start").select(
        "batch_id", "revision", "window_start", "page_title", "avg_view_count", "decay_exponent")


def stream_sliding_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = sj.StreamPaths.under(scratch_path(spark, "stream-totals"))
    sj.stream_sliding_totals(_messages_stream(spark, tables_dir), paths).awaitTermination()
    return sj.latest_totals(spark, paths)


def stream_event_time_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly scores on dump time, from batches of a day of arrival.

    late_messages counts what came for a window and title after it had closed; the messages
    themselves are set apart in the work folder. Windows that only late messages would have
    filled have a row without a score.
    """
    base = scratch_path(spark, "stream-event-scores")
    staged = topic.stage_by_arrival(read_table(spark, tables_dir, "view_messages"), f"{base}/staged", "1 day")
    sj.run_by_arrival(spark, staged, f"{base}/topic", lambda messages: sj.stream_event_time_scores(
        messages, f"{base}/windows", f"{base}/checkpoint", available_now=False))
    write_parquet(sj.late_messages(spark, f"{base}/topic"), f"{base}/late")
    late = (spark.read.parquet(f"{base}/late").groupBy((F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("window_start"),
                                                       "window_end", "page_title").agg(F.count("*").alias("late_messages")))
    keys = ["window_start", "window_end", "page_title"]
    values = ["avg_view_count", "decay_exponent", "decayed_avg", "messages", "late_messages"]
    both = spark.read.parquet(f"{base}/windows").unionByName(late, allowMissingColumns=True)
    # one side has a row for each key, so the maximum is its value
    return both.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values]).fillna(0, ["messages", "late_messages"])


def recent_views_reports(spark: SparkSession, messages: DataFrame, base: str, every: str = "1 day") -> DataFrame:
    """Run the recent-views stream over messages in batches of ``every`` of arrival; all its reports."""
    paths = sj.StreamPaths.under(base)
    staged = topic.stage_by_arrival(messages, f"{base}/staged", every)
    sj.run_by_arrival(spark, staged, f"{base}/topic",
                      lambda arrived: sj.stream_recent_views(arrived, paths, available_now=False))
    if not exists(spark, paths.output):     # no message, so no batch
        return spark.createDataFrame([], "report_time timestamp, page_title string, est_views double")
    return sj.recent_views(spark, paths)


def approx_recent_views_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's views in the last hour at every whole five minutes, from small summaries kept on the stream."""
    return recent_views_reports(spark, read_table(spark, tables_dir, "view_messages"), scratch_path(spark, "recent-views"))


def leaderboard_from_log(spark: SparkSession, log: str, base: str, k: int = 100) -> DataFrame:
    """Stream scores into a revision log, read the latest revisions, rank, and serve as JSON."""
    scores = scores_by_day(spark, spark.read.schema(topic.MESSAGE_SCHEMA).parquet(log), base)
    write_parquet(tr.top_topics(tr.topic_totals(tr.latest_per_title(scores)), k), f"{base}/leaderboard")
    board = spark.read.parquet(f"{base}/leaderboard")
    write_json(board, f"{base}/leaderboard-json")
    return board


def trending_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trending job: topic from its start -> revision log -> top 100 (also as JSON)."""
    return leaderboard_from_log(spark, table_path(tables_dir, "view_messages"),
                                scratch_path(spark, "trending"))


def publish_hourly_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer: enrich dump lines, publish them to a topic log, report skipped files."""
    lines = read_table(spark, tables_dir, "hourly_lines")
    base = scratch_path(spark, "producer")
    write_parquet(pv.producer_messages(lines), f"{base}/messages")
    write_parquet(pv.skipped_producer_files(lines), f"{base}/skipped_files")
    messages = spark.read.parquet(f"{base}/messages")
    topic.publish_log(messages.select("value"), f"{base}/topic")
    return messages


def publish_and_rank(spark: SparkSession, lines: DataFrame, base: str, k: int = 100) -> DataFrame:
    """Producer output to a topic log under ``base``, streamed into scores and ranked.

    Each dump arrives when its hour is over, so a title's latest window holds its latest
    hour and not its whole history.
    """
    hour = F.try_to_timestamp(F.concat(F.substring("value", 1, 13), F.lit(" +00")), F.lit("yyyy-MM-dd HH x"))
    messages = pv.producer_messages(lines).select("value", (hour + F.expr("INTERVAL 1 HOUR")).alias("arrival"))
    topic.publish_log(messages, f"{base}/topic")
    return leaderboard_from_log(spark, f"{base}/topic", f"{base}/scores", k)


def dump_to_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump files -> producer -> topic log -> streaming scores -> leaderboard."""
    return publish_and_rank(spark, read_table(spark, tables_dir, "hourly_lines"),
                            scratch_path(spark, "dump-to-leaderboard"))


def approx_recent_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = pv.parse_messages(read_table(spark, tables_dir, "view_messages"))
    return tr.approx_recent_views(msgs)
