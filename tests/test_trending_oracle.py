"""Trending and dump jobs against their SQL statements, on clean and odd tables."""

import pytest

from trendlens.plans import trending as plan
from tests.oracle import assert_same

CASES = [
    (plan.parse_view_messages, plan.PARSE_VIEW_MESSAGES_SQL),
    (plan.english_project_views, plan.ENGLISH_PROJECT_VIEWS_SQL),
    (plan.window_scores, plan.WINDOW_SCORES_SQL),
    (plan.latest_window_per_title, plan.LATEST_WINDOW_PER_TITLE_SQL),
    (plan.recent_window_scores, plan.RECENT_WINDOW_SCORES_SQL),
    (plan.trending_totals, plan.TRENDING_TOTALS_SQL),
    (plan.trending_leaderboard_batch, plan.TRENDING_LEADERBOARD_SQL),
    (plan.sliding_totals, plan.SLIDING_TOTALS_SQL),
    (plan.late_message_report, plan.LATE_MESSAGE_REPORT_SQL),
    (plan.parse_hourly_dumps, plan.PARSE_HOURLY_DUMPS_SQL),
    (plan.hourly_top_titles, plan.HOURLY_TOP_TITLES_SQL),
    (plan.decayed_popularity, plan.DECAYED_POPULARITY_SQL),
    (plan.most_read_leaderboard, plan.MOST_READ_LEADERBOARD_SQL),
    (plan.dump_line_quality, plan.DUMP_LINE_QUALITY_SQL),
    (plan.publish_hourly_messages, plan.PUBLISH_HOURLY_MESSAGES_SQL),
    (plan.hourly_trending_boards, plan.HOURLY_TRENDING_BOARDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, tables_dir), sql, tables_dir) > 0


def test_skipped_files_report(spark, sf_dir):
    from trendlens.operators import pageviews as pv
    lines = spark.read.parquet(f"{sf_dir}/hourly_lines.parquet")
    skipped = {r.file_name for r in pv.skipped_hourly_files(lines).collect()}
    assert "notes.gz" in skipped and all(not n.startswith("pageviews-202403") for n in skipped)
