"""Physical plans: no cartesian products, no Python outside the model hook, pruned scans."""

import pytest

from trendlens.plans import digest, news, privacy, similarity, trending

JOBS = [
    trending.window_scores, trending.latest_window_per_title, trending.trending_leaderboard_batch,
    trending.sliding_totals, trending.hourly_top_titles, trending.decayed_popularity,
    trending.dump_line_quality, trending.late_message_report,
    privacy.generalize_views, privacy.class_sizes, privacy.released_class_sizes,
    news.provider_requests, news.provider_listings, news.provider_error_log, news.harvest_urls,
    news.top_article_urls, news.page_fetch_outcomes, news.extract_articles, news.attach_page_content,
    news.lookup_article_by_url, news.match_topics_to_articles, news.trending_news_links,
    similarity.article_shingles, similarity.minhash_signatures, similarity.jaccard_pairs, digest.summarize_articles,
    similarity.cosine_pairs, digest.token_attribution, digest.top_attributed_tokens,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(trending.window_scores(spark, sf_dir))
    assert "ReadSchema: struct<kafka_ts:timestamp,value:binary>" in plan
    plan = _plan(privacy.class_sizes(spark, sf_dir))
    assert "ReadSchema: struct<file_name:string,line:string>" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf_dir):
    plan = _plan(trending.window_scores(spark, sf_dir))
    assert plan.count("Exchange") == 1 and "partial_" in plan
    assert "WindowGroupLimit" in _plan(trending.hourly_top_titles(spark, sf_dir))
    assert "TakeOrderedAndProject" in _plan(trending.trending_leaderboard_batch(spark, sf_dir))


def test_window_scores_group_by_plain_values(spark, sf_dir):
    """A window as a key would hold both its ends in each row of the aggregate's tables."""
    assert "keys=[window#" not in _plan(trending.window_scores(spark, sf_dir))


def test_article_summaries_need_no_shuffle(spark, sf_dir):
    assert "Exchange" not in _plan(digest.summarize_articles(spark, sf_dir))
