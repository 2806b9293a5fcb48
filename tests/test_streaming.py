"""Streaming jobs: final revisions equal the batch answers, across batches and restarts."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trendlens.operators import pageviews as pv
from trendlens.operators import trending as tr
from trendlens.plans import streaming as plan
from trendlens.plans import trending as batch_plan
from trendlens.sources import topic
from trendlens.sources.revisions import batch_writer
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("job,sql", [
    (plan.stream_window_scores, batch_plan.WINDOW_SCORES_SQL),
    (plan.stream_sliding_totals, batch_plan.SLIDING_TOTALS_SQL),
    (plan.trending_leaderboard, batch_plan.TRENDING_LEADERBOARD_SQL),
], ids=["stream_window_scores", "stream_sliding_totals", "trending_leaderboard"])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_stream_equals_batch(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, tables_dir), sql, tables_dir) > 0


def _partition_files(sf_dir, out_dir):
    """Write each log partition as one file, the hardest order for a watermark."""
    table = pq.read_table(os.path.join(sf_dir, "view_messages.parquet")).sort_by("kafka_offset")
    os.makedirs(out_dir)
    for p in sorted(set(table["kafka_partition"].to_pylist())):
        pq.write_table(table.filter(pc.equal(table["kafka_partition"], p)), os.path.join(out_dir, f"part-{p:03d}.parquet"))


def test_large_periods_are_staged_as_several_files(spark, sf_dir, scratch, monkeypatch):
    monkeypatch.setattr(topic, "FILE_MESSAGES", 100)
    messages = spark.read.parquet(os.path.join(sf_dir.replace("sf0.01", "sf0.001"), "view_messages.parquet"))
    staged = topic.stage_by_arrival(messages, f"{scratch}/staged", "20 days")
    files = [f for _, _, names in os.walk(staged) for f in names if f.endswith(".parquet")]
    assert len(files) >= messages.count() / 100
    assert spark.read.parquet(staged).drop("period").exceptAll(messages).count() == 0
    assert spark.read.parquet(staged).count() == messages.count()


def test_score_state_forgets_earlier_days(spark, scratch):
    """Three days of made-up messages, one a day; the last two lie within the watermark."""
    values = [(dt.datetime(2024, 1, day, 12), b"2024-01-01 00 en Often 2 desktop") for day in (1, 2, 3)]
    messages = spark.createDataFrame([("t", 0, n, *v) for n, v in enumerate(values)], topic.MESSAGE_SCHEMA)
    assert plan.scores_by_day(spark, messages, scratch).count() == 18
    state = spark.read.format("statestore").load(os.path.join(scratch, "checkpoint"))
    assert {r.day for r in state.selectExpr("day(key.window.start) AS day").collect()} == {2, 3}
    assert plan.scores_by_day(spark, messages.limit(0), os.path.join(scratch, "empty")).count() == 0


def test_event_time_scores_drop_and_count_late_messages(spark, sf_dir):
    rows = plan.stream_event_time_scores(spark, sf_dir)
    batch = tr.window_scores(pv.parse_messages(spark.read.parquet(os.path.join(sf_dir, "view_messages.parquet")))
                             .where("event_time IS NOT NULL"), time_col="event_time", size="1 hour", slide="1 hour", count="n")
    both = rows.alias("s").join(batch.alias("b"), F.expr("s.window_start = b.window_start AND s.page_title <=> b.page_title"))
    # every message of a closed window either counts in its score or is reported as late
    closed = rows.where("messages > 0").agg(F.max("window_end")).first()[0]
    assert both.where(F.col("s.window_end") <= closed).where("s.messages + s.late_messages <> b.n").count() == 0
    assert both.where("late_messages = 0 AND NOT (s.decay_exponent <=> b.decay_exponent)").count() == 0
    late = rows.agg(F.sum("late_messages")).first()[0]
    assert late > 0 and rows.count() == both.count()


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_recent_views_bounds(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    got = {r.page_title: r.est_views for r in plan.approx_recent_views(spark, sf_dir).collect()}
    cols, rows = duck_rows("WITH " + batch_plan.MESSAGES_SQL_CTE + r"""
        SELECT page_title, sum(views) FROM parsed
        WHERE project = 'en' AND views IS NOT NULL
          AND kafka_ts > (SELECT max(kafka_ts) FROM parsed) - INTERVAL 1 HOUR
          AND kafka_ts <= (SELECT max(kafka_ts) FROM parsed)
        GROUP BY page_title HAVING sum(views) > 0""", sf_dir)
    exact = dict(rows)
    assert set(got) == set(exact)
    assert all(0.5 * exact[t] <= got[t] <= 1.5 * exact[t] for t in exact)


def test_recent_view_reports(spark, sf_dir, odd_dir, scratch):
    small = sf_dir.replace("sf0.01", "sf0.001")
    for tables, every in [(small, "10 days"), (small, "17 hours"), (odd_dir, "3 days")]:
        messages = spark.read.parquet(os.path.join(tables, "view_messages.parquet"))
        got = plan.recent_views_reports(spark, messages, os.path.join(scratch, every.replace(" ", "-")), every)
        assert assert_same(got, batch_plan.RECENT_VIEW_REPORTS_SQL, tables) > 0


def test_summaries_of_idle_titles_are_dropped(spark, scratch):
    """One title is read in the first hour only, another all day; made-up messages."""
    at = lambda h, m: dt.datetime(2024, 1, 1, h, m, 30)
    values = [(at(0, m), "2024-01-01 00 en Once 1 desktop") for m in range(5)] + [(at(h, 7), "2024-01-01 00 en Often 2 desktop") for h in range(12)]
    messages = spark.createDataFrame([("t", 0, n, ts, v.encode()) for n, (ts, v) in enumerate(values)], topic.MESSAGE_SCHEMA)
    plan.recent_views_reports(spark, messages, scratch, "2 hours")
    state = spark.read.format("statestore").load(os.path.join(scratch, "checkpoint"))
    assert [r.key.page_title for r in state.select("key").collect()] == ["Often"]


def test_dump_to_leaderboard_equals_batch_over_its_topic(spark, sf_dir, scratch):
    lines = spark.read.parquet(os.path.join(sf_dir, "hourly_lines.parquet"))
    base = os.path.join(scratch, "d2l")
    board = {r.page_title: (r.rank, r.decay_exponent) for r in plan.publish_and_rank(spark, lines, base).collect()}
    published = spark.read.parquet(os.path.join(base, "topic"))
    assert published.count() == pv.producer_messages(lines).count()
    assert published.where("date_format(kafka_ts, 'mm:ss') = '00:00'").count() == published.count()
    assert published.select("kafka_ts").distinct().count() == pv.producer_messages(lines).selectExpr("substring(value, 1, 13)").distinct().count()
    batch = tr.trending_topics(pv.parse_messages(published))
    assert board == {r.page_title: (r.rank, r.decay_exponent) for r in batch.collect()}
    assert len(board) > 0


def test_topic_log_round_trip(spark, scratch):
    # Made-up producer values, with non-ASCII titles.
    values = ["2024-03-04 01 en Zébei_Gogof 3 desktop", "2024-03-04 01 en 光川鳥 1 mobile-web",
              "2024-03-04 02 en.m X 7 mobile-app"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [bytes(r.value).decode("utf-8") for r in topic.to_kafka_records(df).collect()] == values
    log = os.path.join(scratch, "log")
    topic.publish_log(df, log, partitions=2)
    stream = topic.read_log(spark, log)
    q = (stream.selectExpr("CAST(value AS STRING) AS v", "kafka_partition", "kafka_offset")
         .writeStream.format("memory").queryName("topic_round_trip").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = spark.sql("SELECT * FROM topic_round_trip").collect()
    assert sorted(r.v for r in rows) == sorted(values)
    assert len({(r.kafka_partition, r.kafka_offset) for r in rows}) == len(values)
    parsed = {r.page_title: r.views for r in pv.parse_messages(spark.read.parquet(log)).collect()}
    assert parsed == {"Zébei_Gogof": 3, "光川鳥": 1, "X": 7}


def test_second_append_goes_on_from_the_first(spark, scratch):
    values = spark.createDataFrame([(f"2024-03-04 01 en T{n} 3 desktop",) for n in range(50)], "value string")
    log = os.path.join(scratch, "log")
    topic.publish_log(values, log)
    topic.publish_log(values, log)
    rows = spark.read.parquet(log).select("kafka_partition", "kafka_offset")
    assert rows.count() == rows.distinct().count() == 100
