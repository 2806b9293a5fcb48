"""Small cases with values worked out by hand; all input is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlens.functions import html, text
from trendlens.functions import json as J
from trendlens.operators import pageviews as pv
from trendlens.operators import similarity as sim
from trendlens.operators import trending as tr


def test_dump_lines_and_messages(spark):
    lines = ["en Comet 3 0", "en.m Comet 5 0", "de Komet 7 0", "en Broken many 0", "en Short"]
    rows = [(f, n, line) for f in ("pageviews-20240101-220000.gz", "notes.gz", "pageviews-20241301-220000.gz")
            for n, line in enumerate(lines)]
    parsed = pv.parse_hourly_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert parsed.count() == 5 and {r.page_title for r in parsed.where("views is null").collect()} == {"Broken", "Short"}
    assert pv.filter_project(parsed, "en").count() == 3 and pv.filter_project_prefix(parsed, "en").count() == 4


def test_leaderboard_of_decayed_scores(spark):
    at = dt.datetime(2024, 1, 1, 22, 0, 5)
    views = {"One": [1], "Two": [2], "Gap": [4, None], "Comet": [3, 5], "Huge": [10000], "Blank": [None]}
    rows = [(at, t, v) for t, vs in views.items() for v in vs]
    board = tr.trending_topics(spark.createDataFrame(rows, "kafka_ts timestamp, page_title string, views long")).collect()
    assert [(r.page_title, r.decay_exponent, round(r.decayed_avg, 6)) for r in board] == [
        ("Two", 1, 0.9), ("Gap", 2, 0.81), ("Comet", 6, 0.531441), ("Huge", 9999, 0.0)]


def test_horizon_and_most_read(spark):
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    rows = [(hour(20), "Old", 10), (hour(22), "Old", 10), (hour(22), "New", 18), (hour(10), "Gone", 5)]
    seen = spark.createDataFrame(rows, "kafka_ts timestamp, page_title string, views long")
    assert {r.page_title for r in tr.trending_topics(seen, horizon="1 hour").collect()} == {"Old", "New"}
    top = tr.most_read(tr.decayed_popularity(seen, time_col="kafka_ts"), 2).collect()
    assert [(r.rank, r.page_title, round(r.score, 6), r.views) for r in top] == [(1, "Old", 18.1, 20), (2, "New", 18.0, 18)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_are_utc_in_any_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            F.unix_seconds(text.hourly_dump_hour(F.lit("pageviews-20240101-220000.gz"))).alias("file"),
            F.unix_seconds(text.message_event_time(F.lit("2024-01-01"), F.lit("22"))).alias("message")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.file == row.message == 1704146400


def test_json_bodies(spark):
    J.allow_repeated_keys(spark)
    good = ['{"a": 1}', '{"a": 1, "a": 2}', ' [] ', '{}\n']
    bad = ['{"a": 1} trailing', '{"a": 1', '{},{}', '', '{"a": 1}}', None]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    assert [r.ok for r in rows.select(J.parse_body(F.col("body")).isNotNull().alias("ok")).collect()] == [True] * 4 + [False] * 6


def test_entities_of_any_length(spark):
    source = "&#0000000000065;&#x00000000042;&#99999999999;&#x1F600;&amp;lt;&nope;"
    assert spark.range(1).select(html.decode_entities(F.lit(source)).alias("t")).first().t == "AB�\U0001F600&lt;&nope;"


def test_corpus_order_loses_no_article(spark):
    articles = spark.range(0, 60_000, 1, 16).select(
        F.col("id").alias("article_id"), F.lit("t").alias("title"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 16).alias("content"))
    rows = sim.shuffled_corpus(sim.corpus(articles)).select("doc_id", "article_id", F.length("document").alias("n"))
    assert tuple(rows.agg(F.count("*"), F.countDistinct("doc_id"), F.countDistinct("article_id"), F.min("doc_id"),
                          F.max("doc_id")).first()) == (60_000, 60_000, 60_000, 0, 59_999)
