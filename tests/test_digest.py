"""Summaries, the digest and attention attribution."""

import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendlens.operators import summarize as su
from trendlens.plans import digest as plan
from trendlens.plans import news as news_plan
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [(plan.token_attribution, plan.TOKEN_ATTRIBUTION_SQL),
                                     (plan.top_attributed_tokens, plan.TOP_ATTRIBUTED_TOKENS_SQL)],
                         ids=["token_attribution", "top_attributed_tokens"])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_attention_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, tables_dir), sql, tables_dir) > 0


def test_attention_by_hand(spark):
    w = spark.createDataFrame([(1, 0, 0, 0, "a", 0.2), (1, 1, 0, 0, "a", 0.4),
                               (1, 0, 0, 1, "b", 0.6), (1, 1, 0, 1, "b", 0.6),
                               (1, 0, 0, 2, "c", None)],
                              "doc_id bigint, layer int, head int, pos int, token string, weight double")
    got = {r.pos: r.attribution for r in su.token_attribution(w).collect()}
    assert got[0] == pytest.approx(0.5) and got[1] == pytest.approx(1.0) and got[2] is None


def identity(texts: pd.Series, min_length: int, max_length: int) -> pd.Series:
    return texts


def test_digest_with_identity_model(spark, sf_dir):
    out = plan.news_digest(spark, sf_dir, model=identity)
    rows = {r.request_id: r for r in out.collect()}
    reqs = spark.read.parquet(f"{sf_dir}/topic_requests.parquet").collect()
    expected_ids = {r.request_id for r in reqs if r.keyword is not None and r.keyword.strip() != ""}
    assert set(rows) == expected_ids
    top = {}
    for r in news_plan.top_article_urls(spark, sf_dir).collect():
        top.setdefault(r.request_id, []).append((r.article_rank, r.url))
    inputs = {}
    for r in news_plan.summary_inputs(spark, sf_dir).collect():
        inputs.setdefault(r.request_id, []).append((r.article_rank, r.url, r.input_text))
    for rid, row in rows.items():
        assert row.urls == [u for _, u in sorted(top.get(rid, []))]
        assert len(row.articles) <= 5
        arts = sorted(inputs.get(rid, []))
        assert row.summarized_urls == [u for _, u, _ in arts]
        if arts:
            assert row.page_summary == "\n".join(t for _, _, t in arts)
        else:
            assert row.page_summary is None


def test_default_model_limits_length(spark, sf_dir):
    out = plan.summarize_articles(spark, sf_dir).collect()
    assert out and all(r.summary is not None and len(r.summary.split()) <= 250 for r in out)


def _luhn(text):
    """The default summary written out in plain Python."""
    sentences = [x for x in re.split(r"(?<=[.!?])\s+", text) if x.strip()]
    words = [re.findall(r"\w+", x.lower()) for x in sentences]
    count = Counter(w for ws in words for w in ws if len(w) > 3)
    frequent = set(sorted(count, key=lambda w: (-count[w], w))[:max(1, len(count) // 10)])
    score = [sum(w in frequent for w in ws) ** 2 / max(len(ws), 1) for ws in words]
    chosen, size = [], 0
    for i in sorted(range(len(sentences)), key=lambda i: (-score[i], i)):
        if size < 200:
            chosen.append(i)
            size += len(sentences[i].split())
    out = " ".join(sentences[i] for i in sorted(chosen))
    return " ".join(out.split()[:250]) if len(out.split()) > 250 else out


def test_default_summaries_equal_a_written_out_version(spark):
    # Made-up prose: sentences of 90 words, short ones, one sentence of 900, and small and odd texts.
    texts = [" ".join(" ".join(f"word{(i * k) % 50}" for k in range(size)) + "." for i in range(1, count + 1))
             for size, count in ((90, 30), (7, 400), (900, 1))]
    texts += ["Short one. Another.", "!!! ...", "Été été été! Ou  alors? one two"]
    rows = [(n, t, "x", 1) for n, t in enumerate([*texts, texts[1], "", None, " \n"])]
    found = su.summarize_articles(spark.createDataFrame(rows, "id int, input_text string, key string, i int")).collect()
    got = {r.id: r.summary for r in found}
    assert len(found) == len(rows) and [got[n] for n in range(len(texts) + 1)] == [_luhn(t) for t in [*texts, texts[1]]]
    assert [got[n] for n in (7, 8, 9)] == ["", None, ""]
    assert all(200 <= len(got[n].split()) <= 250 for n in range(3))


def test_default_summaries_shuffle_nothing(spark):
    texts = spark.createDataFrame([(1, "One two three. Four five.")], "id int, input_text string")
    assert "Exchange" not in su.summarize_articles(texts)._jdf.queryExecution().executedPlan().toString()


def test_trending_digest_with_identity_model(spark, sf_dir):
    from trendlens.plans import news as news_plan
    rows = {r.page_title: r for r in plan.trending_digest(spark, sf_dir, model=identity).collect()}
    board = news_plan.tr.trending_topics(news_plan.parsed_messages(spark, sf_dir), k=100).collect()
    assert set(rows) == {r.page_title for r in board}
    links = {}
    for r in news_plan.trending_news_links(spark, sf_dir).collect():
        links.setdefault(r.page_title, []).append((r.article_rank, r.article_id))
    arts = {r.article_id: r for r in spark.read.parquet(f"{sf_dir}/news_articles.parquet").collect()}
    for title, row in rows.items():
        want = [a for _, a in sorted(links.get(title, []))]
        assert row.article_ids == want
        if want:
            texts = [" \n ".join(x for x in (arts[a].title, arts[a].content) if x is not None) for a in want]
            assert row.page_summary == "\n".join(texts)
        else:
            assert row.page_summary is None


def test_summarize_topics_joins_in_rank_order(spark, sf_dir):
    out = {r.request_id: r for r in plan.summarize_topics(spark, sf_dir, model=identity).collect()}
    inputs = {}
    for r in news_plan.summary_inputs(spark, sf_dir).collect():
        inputs.setdefault(r.request_id, []).append((r.article_rank, r.input_text))
    assert set(out) == set(inputs)
    for rid, rows in inputs.items():
        assert out[rid].page_summary == "\n".join(t for _, t in sorted(rows))
