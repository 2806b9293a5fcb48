"""The command-line runner lists jobs and stores a job's result."""

import os

from trendlens.__main__ import jobs, main


def test_lists_every_job_family():
    names = set(jobs())
    assert {"trending_leaderboard", "anonymize_daily_dump", "news_digest", "story_buckets",
            "stream_window_scores", "extract_articles", "window_scores"} <= names


def test_runs_a_job_to_parquet(spark, sf_dir, scratch):
    out = os.path.join(scratch, "board")
    assert main(["hourly_top_titles", sf_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
