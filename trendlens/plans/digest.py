"""Summary, digest and attention jobs.

The digest runs every request in one job: listings and top URLs come from
the stored provider responses, article text from the stored crawl (each URL
is extracted once, from its latest good fetch, however many requests chose
it), and each distinct article is summarised once before the per-request
topic summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import news as nw
from trendlens.operators import summarize as su
from trendlens.operators import trending as tr
from trendlens.plans import news as news_plan
from trendlens.plans.trending import parsed_messages
from trendlens.session import materialize, scratch_path
from trendlens.sources import http
from trendlens.sources.sinks import write_json, write_parquet
from trendlens.sources.tables import read_table

LISTING_TYPE = ("array<struct<title:string,source_name:string,url:string,url_to_image:string,"
                "content:string,description:string>>")


def _article_summaries(attached: DataFrame, model: su.Model | None, **limits) -> DataFrame:
    """Summaries of each distinct chosen article (one model call per URL)."""
    per_url = (nw.summary_inputs(attached).select("url", "input_text")
               .dropDuplicates(["url"]))
    return su.summarize_articles(per_url, "input_text", model, **limits).select("url", "summary")


def summarize_articles(spark: SparkSession, tables_dir: str, model: su.Model | None = None) -> DataFrame:
    """Summary of every good page fetch: title and text through the model."""
    articles = nw.extract_articles(read_table(spark, tables_dir, "crawled_pages"))
    inputs = articles.select("fetch_id", "url", "title",
                             F.concat_ws(" \n ", "title", "content").alias("input_text"))
    return su.summarize_articles(inputs, "input_text", model).select("fetch_id", "url", "title", "summary")


def _attached(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    listings = nw.all_listings(read_table(spark, tables_dir, "news_responses"))
    top = nw.top_article_urls(listings)
    attached = nw.attach_content(top, read_table(spark, tables_dir, "crawled_pages"))
    return listings, attached


def summarize_topics(spark: SparkSession, tables_dir: str, model: su.Model | None = None) -> DataFrame:
    """Per request: its articles' summaries in rank order, summarised again."""
    _, attached = _attached(spark, tables_dir)
    summaries = attached.select("request_id", "article_rank", "url").join(
        _article_summaries(attached, model), "url")
    topics = su.summarize_topics(summaries, "request_id", "article_rank", model)
    requests = read_table(spark, tables_dir, "topic_requests").select(
        "request_id", F.trim("keyword").alias("keyword"))
    return topics.join(requests, "request_id").select("request_id", "keyword", "page_summary")


def digest(requests: DataFrame, responses: DataFrame, pages: DataFrame,
           model: su.Model | None = None, k: int = nw.TOP_K, **limits) -> DataFrame:
    """One row per non-blank keyword request: listings, URLs, summarised URLs, summary.

    ``limits`` are those of the summaries' input and output.
    """
    reqs = (requests.select("request_id", F.regexp_replace("keyword", r"(?U)\A\s+|\s+\z", "").alias("keyword"))
            .where("keyword <> ''"))
    listings = materialize(nw.all_listings(responses), "listings")
    first = nw.first_listings(listings, k)
    top = materialize(nw.top_article_urls(listings, k), "top-urls")
    urls = top.groupBy("request_id").agg(su.ordered_list("article_rank", "url").alias("_u"))
    good = nw.good_fetches(pages).select("url").distinct()
    summarized = top.join(good, "url", "left_semi")
    s_urls = summarized.groupBy("request_id").agg(su.ordered_list("article_rank", "url").alias("_s"))
    attached = nw.attach_content(top, pages)
    summaries = attached.select("request_id", "article_rank", "url").join(
        _article_summaries(attached, model, **limits), "url")
    topics = su.summarize_topics(summaries, "request_id", "article_rank", model, **limits)
    empty = F.array().cast("array<string>")
    return (reqs.join(first, "request_id", "left")
            .join(urls, "request_id", "left")
            .join(s_urls, "request_id", "left")
            .join(topics.select("request_id", "page_summary"), "request_id", "left")
            .select("request_id", "keyword",
                    F.coalesce("articles", F.array().cast(LISTING_TYPE)).alias("articles"),
                    F.coalesce("_u", empty).alias("urls"),
                    F.coalesce("_s", empty).alias("summarized_urls"),
                    "page_summary"))


def live_digest(spark: SparkSession, requests: DataFrame, responses: DataFrame,
                transport: http.Transport, out_dir: str, model: su.Model | None = None) -> DataFrame:
    """The digest with pages fetched now: each chosen URL is fetched once, stored, then used."""
    urls = nw.top_article_urls(nw.all_listings(responses)).select("url")
    pages = write_parquet(http.fetch_pages(urls, transport), f"{out_dir}/pages")
    out = digest(requests, responses, spark.read.parquet(pages), model)
    path = write_json(out, f"{out_dir}/digests")
    return spark.read.schema(out.schema).json(path)


def news_digest(spark: SparkSession, tables_dir: str, model: su.Model | None = None) -> DataFrame:
    """The digest job; writes digests as JSON (nulls kept) and returns them."""
    out = digest(read_table(spark, tables_dir, "topic_requests"),
                 read_table(spark, tables_dir, "news_responses"),
                 read_table(spark, tables_dir, "crawled_pages"), model)
    path = write_json(out, scratch_path(spark, "digests"))
    return spark.read.schema(out.schema).json(path)


def digest_with_reference_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digest with a model that changes nothing, so every summary shows the text behind it."""
    out = digest(read_table(spark, tables_dir, "topic_requests"), read_table(spark, tables_dir, "news_responses"),
                 read_table(spark, tables_dir, "crawled_pages"), su.unchanged, max_input=None).drop("articles")
    path = write_json(out, scratch_path(spark, "reference-digests"))
    return spark.read.schema(out.schema).json(path)


def token_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return su.token_attribution(read_table(spark, tables_dir, "attention_weights"))


def top_attributed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return su.top_attributed_tokens(token_attribution(spark, tables_dir))


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB) over the stored tables.

_MEANS_SQL_CTE = r"""
means AS (
  SELECT doc_id, pos, min(token) AS token, avg(weight) AS mean_weight
  FROM attention_weights GROUP BY doc_id, pos),
attributed AS (
  SELECT *, CASE WHEN max(mean_weight) OVER (PARTITION BY doc_id) = 0 THEN NULL
                 ELSE mean_weight / max(mean_weight) OVER (PARTITION BY doc_id) END AS attribution
  FROM means)"""

TOKEN_ATTRIBUTION_SQL = "WITH " + _MEANS_SQL_CTE + "\nSELECT doc_id, pos, token, mean_weight, attribution FROM attributed"

TOP_ATTRIBUTED_TOKENS_SQL = "WITH " + _MEANS_SQL_CTE + r"""
SELECT doc_id, CAST(r AS INTEGER) AS rank, pos, token, attribution FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY mean_weight DESC, pos) AS r
  FROM attributed WHERE mean_weight IS NOT NULL) WHERE r <= 5"""


def trending_digest(spark: SparkSession, tables_dir: str, model: su.Model | None = None,
                    k: int = 5) -> DataFrame:
    """Digest of the trending leaderboard from the stored article corpus.

    For each of the top 100 titles: the k newest stored articles that
    mention it as a phrase, each summarised once (an article linked to
    several titles is summarised once), then those summaries joined in
    order and summarised again. Titles without articles keep their row with
    an empty list and a null summary.
    """
    board = tr.trending_topics(parsed_messages(spark, tables_dir), k=100).select("rank", "page_title")
    links = materialize(news_plan.trending_news_links(spark, tables_dir, k=k), "trending-links")
    articles = (read_table(spark, tables_dir, "news_articles")
                .select("article_id", "title", "content").dropDuplicates(["article_id"]))
    linked = links.select("article_id").distinct().join(articles, "article_id")
    texts = linked.select("article_id", F.concat_ws(" \n ", "title", "content").alias("input_text"))
    summaries = su.summarize_articles(texts, "input_text", model).select("article_id", "summary")
    per_title = links.join(summaries, "article_id")
    topics = su.summarize_topics(per_title.withColumnRenamed("page_title", "title_key"),
                                 "title_key", "article_rank", model)
    ids = links.groupBy("page_title").agg(su.ordered_list("article_rank", "article_id").alias("_ids"))
    return (board.join(ids, "page_title", "left")
            .join(topics.select(F.col("title_key").alias("page_title"), "page_summary"), "page_title", "left")
            .select("rank", "page_title",
                    F.coalesce("_ids", F.array().cast("array<bigint>")).alias("article_ids"),
                    "page_summary"))


DIGEST_WITH_REFERENCE_MODEL_SQL = "WITH " + news_plan.ATTACHED_SQL_CTE + r""",
u AS (SELECT request_id, list(url ORDER BY article_rank) AS urls FROM top_urls GROUP BY request_id),
s AS (SELECT request_id, list(url ORDER BY article_rank) AS summarized_urls,
             string_agg(title || e' \n ' || content, e'\n' ORDER BY article_rank) AS page_summary FROM attached GROUP BY request_id)
SELECT request_id, trim(keyword) AS keyword, COALESCE(urls, []) AS urls, COALESCE(summarized_urls, []) AS summarized_urls, page_summary
FROM topic_requests LEFT JOIN u USING (request_id) LEFT JOIN s USING (request_id) WHERE trim(keyword) <> ''"""
