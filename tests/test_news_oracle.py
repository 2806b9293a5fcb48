"""News jobs against their SQL statements, on clean and odd tables."""

import pytest

from trendlens.plans import digest, news as plan
from tests.oracle import assert_same

CASES = [
    (plan.provider_requests, plan.PROVIDER_REQUESTS_SQL),
    (plan.newsapi_listings, plan.NEWSAPI_LISTINGS_SQL),
    (plan.marketaux_listings, plan.MARKETAUX_LISTINGS_SQL),
    (plan.provider_listings, plan.PROVIDER_LISTINGS_SQL),
    (plan.provider_error_log, plan.PROVIDER_ERROR_LOG_SQL),
    (plan.harvest_urls, plan.HARVEST_URLS_SQL),
    (plan.top_article_urls, plan.TOP_ARTICLE_URLS_SQL),
    (plan.article_cards, plan.ARTICLE_CARDS_SQL),
    (plan.page_fetch_outcomes, plan.PAGE_FETCH_OUTCOMES_SQL),
    (plan.extract_articles, plan.EXTRACT_ARTICLES_SQL),
    (plan.attach_page_content, plan.ATTACH_PAGE_CONTENT_SQL),
    (plan.summary_inputs, plan.SUMMARY_INPUTS_SQL),
    (plan.lookup_article_by_url, plan.LOOKUP_ARTICLE_BY_URL_SQL),
    (plan.match_topics_to_articles, plan.MATCH_TOPICS_TO_ARTICLES_SQL),
    (plan.trending_news_links, plan.TRENDING_NEWS_LINKS_SQL),
    (plan.refresh_provider_searches, plan.REFRESH_PROVIDER_SEARCHES_SQL),
    (plan.news_since_last_request, plan.NEWS_SINCE_LAST_REQUEST_SQL),
    (plan.views_news_correlation, plan.VIEWS_NEWS_CORRELATION_SQL),
    (plan.explain_view_spikes, plan.EXPLAIN_VIEW_SPIKES_SQL),
    (plan.build_news_corpus, plan.BUILD_NEWS_CORPUS_SQL),
    (digest.digest_with_reference_model, digest.DIGEST_WITH_REFERENCE_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, tables_dir), sql, tables_dir) >= 0
