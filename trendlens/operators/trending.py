"""Trending scores: sliding-window aggregates, the latest window per title,
the leaderboard and a textbook decaying-window popularity.

The windowed score of a title in a window is

    avg_view_count = mean of non-null views
    decay_exponent = sum of non-null views - number of messages
    decayed_avg    = rate ** decay_exponent

``decayed_avg`` falls as views rise and underflows to 0 for large
exponents, so rankings sort on the exact integer ``decay_exponent``.

Plans: the sliding window is Spark's ``window`` (an ``Expand`` into
size/slide copies feeding a partial aggregate), so each map task combines its
own rows before the single shuffle on (window, title). Picking a title's
latest window is a second partial aggregate (``max_by``), so a hot title such
as ``Main_Page`` never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_SIZE = "1 minute"
SCORE_SLIDE = "10 seconds"
TOTALS_SIZE = "10 minutes"
TOTALS_SLIDE = "5 minutes"
DECAY_RATE = 0.9


def _check_rate(rate: float) -> None:
    if not 0.0 < rate < 1.0:
        raise ValueError("rate must lie strictly between 0 and 1")


def score_columns(rate: float = DECAY_RATE) -> list[Column]:
    """Aggregate expressions of the windowed score."""
    _check_rate(rate)
    exponent = F.sum("views") - F.count(F.lit(1))
    return [F.avg("views").alias("avg_view_count"),
            exponent.alias("decay_exponent")]


def with_decayed_avg(df: DataFrame, rate: float = DECAY_RATE) -> DataFrame:
    return df.withColumn("decayed_avg", F.pow(F.lit(rate), F.col("decay_exponent").cast("double")))


def window_scores(pageviews: DataFrame, time_col: str = "kafka_ts",
                  size: str = SCORE_SIZE, slide: str = SCORE_SLIDE,
                  rate: float = DECAY_RATE, count: str | None = None) -> DataFrame:
    """Score per sliding window and page title; projects and devices pooled.

    A row is in every window with ``start <= time < end``; null titles form
    their own group. ``count`` names a column for the number of messages.
    """
    counted = [F.count(F.lit(1)).alias(count)] if count else []
    window = F.window(time_col, size, slide)
    if pageviews.isStreaming:      # the watermark needs the whole window as a key
        keys, start, end = [window.alias("w")], F.col("w.start"), F.col("w.end")
    else:                          # its start alone makes the tables of the partial aggregate smaller
        keys, start = [window["start"].alias("window_start")], F.col("window_start")
        end = start + F.expr(f"INTERVAL {size}")
    scored = (pageviews.groupBy(*keys, "page_title")
              .agg(*score_columns(rate), *counted)
              .select(start.alias("window_start"), end.alias("window_end"),
                      "page_title", "avg_view_count", "decay_exponent", *[count] * bool(count)))
    return with_decayed_avg(scored, rate)


def latest_per_title(scores: DataFrame) -> DataFrame:
    """Each title's window with the greatest start, as one row per title."""
    latest = (scores.groupBy("page_title")
              .agg(F.max_by(F.struct("window_start", "window_end", "avg_view_count",
                                     "decay_exponent", "decayed_avg"),
                            F.col("window_start")).alias("s")))
    return latest.select("page_title", "s.*")


def recent_windows(scores: DataFrame, as_of: Column, horizon: str = "1 hour") -> DataFrame:
    """Windows starting at or after ``as_of - horizon`` (later ones included)."""
    return scores.where(F.col("window_start") >= as_of - F.expr(f"INTERVAL {horizon}"))


def topic_totals(latest: DataFrame, min_views: float = 1.0) -> DataFrame:
    """Titles whose latest-window mean exceeds ``min_views``."""
    return (latest.where(F.col("avg_view_count") > min_views)
            .select("page_title",
                    F.col("avg_view_count").alias("total_pageviews"),
                    "decay_exponent", "decayed_avg"))


def top_topics(totals: DataFrame, k: int = 100) -> DataFrame:
    """The leaderboard: lowest decay exponent first, then title; ranked 1..k.

    ``orderBy().limit()`` plans as a ``TakeOrderedAndProject``: each task keeps
    its own top k, so only k rows per task reach the final sort. The rank is
    numbered over those k rows only.
    """
    top = totals.orderBy(F.col("decay_exponent").asc_nulls_last(),
                         F.col("page_title").asc_nulls_last()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("decay_exponent").asc_nulls_last(),
                                              F.col("page_title").asc_nulls_last()))
    return top.select(rank.cast("int").alias("rank"), "page_title",
                      F.col("total_pageviews").alias("view_count"),
                      "decay_exponent", "decayed_avg")


def trending_topics(pageviews: DataFrame, k: int = 100, time_col: str = "kafka_ts",
                    rate: float = DECAY_RATE, horizon: str | None = None) -> DataFrame:
    """Window scores -> latest window per title -> mean > 1 -> top k.

    With a ``horizon`` such as "1 hour", only windows that start within it before the
    newest message count, so titles last seen long ago leave the board.
    """
    scores = window_scores(pageviews, time_col=time_col, rate=rate)
    if horizon:
        scores = recent_windows(scores, pageviews.select(F.max(time_col)).scalar(), horizon)
    latest = latest_per_title(scores)
    return top_topics(topic_totals(latest), k)


def sliding_totals(pageviews: DataFrame, time_col: str = "kafka_ts",
                   size: str = TOTALS_SIZE, slide: str = TOTALS_SLIDE) -> DataFrame:
    """Exact view totals per window, project, device and title."""
    return (pageviews
            .groupBy(F.window(time_col, size, slide).alias("w"), "project", "device", "page_title")
            .agg(F.sum("views").alias("total_views"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "project", "device", "page_title", "total_views"))


def decayed_popularity(pageviews: DataFrame, as_of: Column | None = None,
                       rate: float = DECAY_RATE, step_seconds: int = 3600,
                       time_col: str = "event_time") -> DataFrame:
    """Per title, ``sum(views * rate ** age)`` with age in whole steps before ``as_of``.

    ``as_of`` defaults to the latest event time, evaluated as a scalar
    subquery (one small aggregate job), never collected by hand. Rows after
    ``as_of`` are ignored.
    """
    _check_rate(rate)
    if as_of is None:
        as_of = pageviews.select(F.max(time_col)).scalar()
    age = F.floor((F.unix_micros(as_of) - F.unix_micros(F.col(time_col))) / (step_seconds * 1_000_000))
    return (pageviews
            .where((F.col(time_col) <= as_of) & F.col("views").isNotNull())
            .groupBy("page_title")
            .agg(F.sum(F.col("views") * F.pow(F.lit(rate), age)).alias("score"),
                 F.sum("views").alias("views")))


def most_read(popularity: DataFrame, k: int = 100) -> DataFrame:
    """The k titles with the highest decayed score (to 6 decimals), then by title; ranked 1..k."""
    order = [F.round("score", 6).desc(), F.col("page_title").asc_nulls_last()]
    top = popularity.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "page_title", "score", "views")


def hourly_top_titles(pageviews: DataFrame, k: int = 10) -> DataFrame:
    """The k most-viewed titles of each dump hour, summed over projects and devices.

    The sum is a partial aggregate; the per-hour ranking is a window with a
    rank limit, which Spark plans as a ``WindowGroupLimit`` before the
    shuffle, so each hour ships at most k rows per task.
    """
    sums = (pageviews.where(F.col("views").isNotNull() & F.col("page_title").isNotNull())
            .groupBy(F.col("event_time").alias("dump_hour"), "page_title")
            .agg(F.sum("views").alias("views")))
    rank = F.row_number().over(Window.partitionBy("dump_hour")
                               .orderBy(F.col("views").desc(), F.col("page_title").asc()))
    return (sums.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("dump_hour", "rank", "page_title", "views"))


def late_message_report(messages: DataFrame, late_after_seconds: int = 7200) -> DataFrame:
    """Arrival delay per dump hour: message count, late count, largest delay."""
    delay_us = F.unix_micros("kafka_ts") - F.unix_micros("event_time")
    return (messages.where(F.col("event_time").isNotNull())
            .groupBy("event_time")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(delay_us > late_after_seconds * 1_000_000).alias("late_messages"),
                 F.floor(F.max(delay_us) / 1_000_000).cast("bigint").alias("max_delay_seconds")))


def approx_recent_views(messages: DataFrame, as_of: Column | None = None, slot_seconds: int = 300,
                        slots: int = 12, project: str = "en") -> DataFrame:
    """Each title's views in the hour up to ``as_of``, from a summary of one sum per slot of it.

    Only that hour is read. Slots are counted back from ``as_of``, so none lies across the
    hour's edge and the estimate has no error. The streaming form keeps such sums as state.
    """
    if as_of is None:
        as_of = messages.select(F.max("kafka_ts")).scalar()
    age = F.unix_micros(as_of) - F.unix_micros("kafka_ts")
    recent = messages.where((F.col("kafka_ts") <= as_of) & (F.col("kafka_ts") > as_of - F.expr(f"INTERVAL {slot_seconds * slots} SECONDS"))
                            & (F.col("project") == project) & F.col("views").isNotNull())
    summary = (recent.groupBy("page_title", F.floor(age / (slot_seconds * 1_000_000)).alias("slot"))
               .agg(F.sum("views").alias("views")))
    return (summary.groupBy("page_title").agg(F.sum("views").cast("double").alias("est_views"))
            .where(F.col("est_views") > 0))


def hourly_boards(messages: DataFrame, k: int = 100, min_views: float = 1.0) -> DataFrame:
    """The leaderboard as it stood at every whole hour, from the hour before it alone.

    A title's latest window starts with its last ten-second slot, so it holds just that
    slot's messages, and no message has to be copied into overlapping windows. previous_rank
    is the title's rank an hour earlier, null if it was not on that board.
    """
    hour = (F.date_trunc("hour", "kafka_ts") + F.expr("INTERVAL 1 HOUR")).alias("board_time")
    slots = (messages.groupBy(hour, "page_title", F.window("kafka_ts", SCORE_SLIDE).start.alias("slot"))
             .agg(*score_columns()))
    latest = (slots.groupBy("board_time", "page_title")
              .agg(F.max_by(F.struct("avg_view_count", "decay_exponent"), "slot").alias("s"))
              .select("board_time", "page_title", F.col("s.avg_view_count").alias("view_count"), "s.decay_exponent")
              .where(F.col("view_count") > min_views))
    rank = F.row_number().over(Window.partitionBy("board_time").orderBy("decay_exponent", "page_title"))
    boards = latest.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    before = F.lag(F.struct("board_time", "rank")).over(Window.partitionBy("page_title").orderBy("board_time"))
    hour_ago = F.col("board_time") - F.expr("INTERVAL 1 HOUR")
    return boards.withColumn("before", before).select(
        "board_time", "rank", "page_title", "view_count", "decay_exponent",
        F.when(F.col("before.board_time") == hour_ago, F.col("before.rank")).alias("previous_rank"))


def view_spikes(hourly: DataFrame, first_hour: Column, least_views: int = 10, times: float = 10.0, hours: int = 24) -> DataFrame:
    """Hours in which a title was read ``times`` as much as in the mean of the ``hours`` before.

    hourly: page_title, hour and views, one row each; hours without a row count as zero, so
    the mean is a sum over the rows that exist. Hours with less than ``hours`` of data before
    them, from ``first_hour`` on, are left out.
    """
    at = F.unix_timestamp("hour")
    before = Window.partitionBy("page_title").orderBy(at).rangeBetween(-3600 * hours, -1)
    return (hourly.withColumn("usual_views", F.coalesce(F.sum("views").over(before), F.lit(0)) / F.lit(float(hours)))
            .where((F.col("hour") >= first_hour + F.expr(f"INTERVAL {hours} HOURS")) & (F.col("views") >= least_views)
                   & (F.col("views") >= times * F.col("usual_views")))
            .select("page_title", F.col("hour").alias("spike_hour"), "views", "usual_views"))
