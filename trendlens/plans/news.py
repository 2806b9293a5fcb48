"""News jobs over the stored requests, provider responses, crawl and corpus.

Each job takes a session and the folder holding the stored tables and returns
a DataFrame. The SQL constants state the same results over the stored tables
(DuckDB dialect) and serve as test oracles.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.text import hourly_dump_hour
from trendlens.operators import news as nw
from trendlens.operators import pageviews as pv
from trendlens.operators import trending as tr
from trendlens.plans.trending import HOURLY_SQL_CTE, SCORE_WINDOWS_SQL_CTE, parsed_messages
from trendlens.session import materialize, scratch_path
from trendlens.sources.corpus import read_corpus, update_corpus
from trendlens.sources.sinks import write_parquet
from trendlens.sources.tables import read_table


def _responses(spark, tables_dir):
    return read_table(spark, tables_dir, "news_responses")


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "crawled_pages")


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.all_listings(_responses(spark, tables_dir))


def provider_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.provider_requests(read_table(spark, tables_dir, "topic_requests"))


def newsapi_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.provider_listings(_responses(spark, tables_dir), "newsapi")


def marketaux_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.provider_listings(_responses(spark, tables_dir), "marketaux")


def provider_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings(spark, tables_dir)


def provider_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed responses, written apart for retrying, read back."""
    out = write_parquet(nw.error_log(_responses(spark, tables_dir)), scratch_path(spark, "provider-errors"))
    return spark.read.parquet(out)


def harvest_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.harvest_urls(_responses(spark, tables_dir))


def top_article_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.top_article_urls(listings(spark, tables_dir))


def article_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.article_cards(listings(spark, tables_dir))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.extract_articles(_pages(spark, tables_dir))


def page_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.page_fetch_outcomes(_pages(spark, tables_dir))


def attach_page_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.attach_content(top_article_urls(spark, tables_dir), _pages(spark, tables_dir))


def summary_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.summary_inputs(attach_page_content(spark, tables_dir))


def build_news_corpus(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Update the stored article corpus from provider answers and fetched pages; returns it."""
    store = store or scratch_path(spark, "news-corpus")
    update_corpus(nw.found_articles(read_table(spark, tables_dir, "topic_requests"), _responses(spark, tables_dir),
                                    _pages(spark, tables_dir)), store)
    return read_corpus(spark, store).drop("fetched_at", "fetch_id")


def lookup_article_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.lookup_articles_by_url(top_article_urls(spark, tables_dir),
                                     read_table(spark, tables_dir, "news_articles"))


def _article_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored articles with title and content normalised for matching."""
    articles = (read_table(spark, tables_dir, "news_articles")
                .select("article_id", "title", "content", "published_at")
                .dropDuplicates(["article_id"]))
    text = F.concat_ws("\n", nw.normalize_phrase(F.col("title")), nw.normalize_phrase(F.col("content")))
    return articles.select(F.col("article_id").alias("doc_key"), text.alias("text"), "published_at")


def _newest_matches(matches: DataFrame, docs: DataFrame, key: str, k: int) -> DataFrame:
    dated = matches.join(docs.select("doc_key", "published_at"), "doc_key")
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col("published_at").desc(),
                                                              F.col("doc_key").asc()))
    return dated.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def refresh_provider_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searches that a scheduled refresh sends, asking only for news since each provider's last answer."""
    return nw.refresh_searches(read_table(spark, tables_dir, "topic_requests"), _responses(spark, tables_dir))


def news_since_last_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request, the articles on its keyword that appeared since that keyword was last asked for."""
    requests = (read_table(spark, tables_dir, "topic_requests")
                .select("request_id", nw.normalize_phrase(F.col("keyword")).alias("keyword"), "requested_at")
                .where(F.col("keyword") != ""))
    docs = materialize(_article_docs(spark, tables_dir), "article-texts")
    matches = nw.match_phrases(requests.select(F.col("keyword").alias("phrase")).distinct(), docs).join(
        docs.select("doc_key", "published_at"), "doc_key")
    matches = matches.select(F.col("phrase").alias("keyword"), F.col("doc_key").alias("article_id"), "published_at")
    return nw.news_since_last_request(requests, materialize(matches, "keyword-articles"))


def _english_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per exact title and dump hour, over projects that start with 'en'."""
    parsed = pv.parse_hourly_lines(read_table(spark, tables_dir, "hourly_lines"))
    return (parsed.where(F.col("project").startswith("en") & F.col("views").isNotNull())
            .groupBy("page_title", F.col("event_time").alias("hour")).agg(F.sum("views").alias("views")))


def explain_view_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sharp rise in a page's hourly views, with the news on it of the day before."""
    first = (read_table(spark, tables_dir, "hourly_lines").select(F.min(hourly_dump_hour("file_name"))).scalar())
    spikes = materialize(tr.view_spikes(_english_hourly_views(spark, tables_dir), first)
                         .withColumn("phrase", nw.normalize_phrase(F.col("page_title"))), "view-spikes")
    docs = materialize(_article_docs(spark, tables_dir), "article-texts")
    spikes = spikes.withColumn("since", F.col("spike_hour") - F.expr("INTERVAL 24 HOURS"))
    matches = nw.match_phrases(spikes.where("phrase <> ''"), docs, since="since", span="25 hours")
    # titles that read the same share their news
    news = (matches.groupBy("phrase", "since")
            .agg(F.count("*").alias("articles"), F.min(F.struct("published_at", "doc_key")).alias("first")))
    return spikes.join(news, ["phrase", "since"], "left").select(
        "page_title", "spike_hour", "views", "usual_views", F.coalesce("articles", F.lit(0)).alias("articles"),
        F.col("first.doc_key").alias("first_article_id"))


def views_news_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per news topic, how the hourly views of its page move with the number of articles on it."""
    hours = (read_table(spark, tables_dir, "hourly_lines").select("file_name").distinct().select(hourly_dump_hour("file_name").alias("hour"))
             .agg(F.min("hour").alias("first"), F.max("hour").alias("last")))
    views = _english_hourly_views(spark, tables_dir).withColumn("topic", nw.normalize_phrase(F.col("page_title")))
    articles = (read_table(spark, tables_dir, "news_articles").dropDuplicates(["article_id"])
                .select(nw.normalize_phrase(F.col("topic")).alias("topic"), F.date_trunc("hour", "published_at").alias("hour"))
                .where(F.col("topic") != ""))
    return nw.views_news_correlation(views, articles, hours)


def match_topics_to_articles(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    keywords = (read_table(spark, tables_dir, "topic_requests")
                .select(nw.normalize_phrase(F.col("keyword")).alias("phrase"))
                .where(F.col("phrase").isNotNull() & (F.col("phrase") != ""))
                .distinct())
    docs = _article_docs(spark, tables_dir)
    top = _newest_matches(nw.match_phrases(keywords, docs), docs, "phrase", k)
    return top.select(F.col("phrase").alias("keyword"), "rank",
                      F.col("doc_key").alias("article_id"), "published_at")


def trending_news_links(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    board = tr.trending_topics(parsed_messages(spark, tables_dir), k=100)
    # The leaderboard has at most 100 rows by construction.
    phrases = F.broadcast(board.select("rank", "page_title",
                                       nw.normalize_phrase(F.col("page_title")).alias("phrase"))
                          .where(F.col("phrase") != ""))
    docs = _article_docs(spark, tables_dir)
    matches = nw.match_phrases(phrases.select("phrase").distinct(), docs)
    top = _newest_matches(matches, docs, "phrase", k)
    ranked = top.select("phrase", F.col("rank").alias("article_rank"), F.col("doc_key").alias("article_id"))
    return (phrases.join(ranked, "phrase")
            .select("rank", "page_title", "article_rank", "article_id"))


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB) over the stored tables.

LISTINGS_SQL_CTE = r"""
bodies AS (
  SELECT request_id, response_id, provider, CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM news_responses),
items AS (
  SELECT request_id, response_id, provider, 1 AS provider_rank, doc->'$.articles' AS arr FROM bodies
  WHERE provider = 'newsapi' AND json_type(doc->'$.articles') = 'ARRAY'
  UNION ALL
  SELECT request_id, response_id, provider, 2, doc->'$.data' FROM bodies
  WHERE provider = 'marketaux' AND json_type(doc->'$.data') = 'ARRAY'),
elems AS (
  SELECT request_id, response_id, provider, provider_rank, CAST(i AS INTEGER) AS pos, arr->(CAST(i AS INTEGER)) AS e
  FROM items, range(0, CAST(json_array_length(arr) AS BIGINT)) t(i)),
listings AS (
  SELECT request_id, response_id, provider, CAST(provider_rank AS INTEGER) AS provider_rank, pos,
    e->>'$.title' AS title,
    CASE WHEN provider = 'newsapi' THEN e->>'$.source.name' ELSE e->>'$.source' END AS source_name,
    e->>'$.url' AS url,
    CASE WHEN provider = 'newsapi' THEN e->>'$.urlToImage' ELSE e->>'$.image_url' END AS url_to_image,
    CASE WHEN provider = 'newsapi' THEN e->>'$.content' ELSE e->>'$.snippet' END AS content,
    e->>'$.description' AS description
  FROM elems),
first_url AS (
  SELECT request_id, url, min((provider_rank, response_id, pos)) AS o FROM listings
  WHERE url IS NOT NULL GROUP BY request_id, url),
top_urls AS (
  SELECT request_id, CAST(r AS INTEGER) AS article_rank, url FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY o) AS r FROM first_url) WHERE r <= 5)"""

PROVIDER_LISTINGS_SQL = "WITH " + LISTINGS_SQL_CTE + "\nSELECT * FROM listings"
NEWSAPI_LISTINGS_SQL = "WITH " + LISTINGS_SQL_CTE + "\nSELECT * FROM listings WHERE provider = 'newsapi'"
MARKETAUX_LISTINGS_SQL = "WITH " + LISTINGS_SQL_CTE + "\nSELECT * FROM listings WHERE provider = 'marketaux'"
TOP_ARTICLE_URLS_SQL = "WITH " + LISTINGS_SQL_CTE + "\nSELECT * FROM top_urls"
ARTICLE_CARDS_SQL = "WITH " + LISTINGS_SQL_CTE + r"""
SELECT response_id, pos, title, description, url, url_to_image,
  COALESCE(NULLIF(source_name, ''), 'Unknown') AS source FROM listings"""

PROVIDER_ERROR_LOG_SQL = "WITH " + LISTINGS_SQL_CTE + r"""
SELECT response_id, request_id, provider, http_status,
  CASE WHEN body IS NULL THEN 'no_body'
       WHEN NOT json_valid(body) THEN 'invalid_json'
       WHEN json_type(body::JSON) = 'OBJECT' AND (json_exists(body::JSON, '$.error')
            OR (body::JSON)->>'$.status' = 'error') THEN 'error'
       ELSE 'empty' END AS reason
FROM news_responses
WHERE response_id NOT IN (SELECT response_id FROM listings)"""

PROVIDER_REQUESTS_SQL = r"""
SELECT request_id, p.provider, CAST(p.provider_rank AS INTEGER) AS provider_rank, q AS query,
  replace(replace(replace(url_encode(q), '+', '%20'), '*', '%2A'), '%7E', '~') AS query_encoded,
  'en' AS language
FROM (SELECT request_id, regexp_replace(keyword, '^\s+|\s+$', '', 'g') AS q FROM topic_requests
      WHERE keyword IS NOT NULL AND trim(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) <> ''),
  (VALUES ('newsapi', 1), ('marketaux', 2)) p(provider, provider_rank)"""

HARVEST_URLS_SQL = r"""
WITH toks AS (
  SELECT response_id, regexp_extract_all(body,
    '"(?:[^"\\]|\\.)*"(?:\s*:\s*"(?:[^"\\]|\\.)*")?') AS t
  FROM news_responses WHERE json_valid(body)),
urls AS (
  SELECT response_id, list_transform(list_filter(t, lambda x: regexp_matches(x, '^"url"\s*:\s*"')),
    lambda x: regexp_extract(x, '^"url"\s*:\s*("(?s:.*))$', 1)) AS u FROM toks)
SELECT response_id, CAST(i AS INTEGER) AS ord, (u[i + 1])::JSON->>'$' AS url
FROM urls, range(0, CAST(len(u) AS BIGINT)) t(i)"""

PAGE_FETCH_OUTCOMES_SQL = r"""
WITH o AS (
  SELECT url, fetch_id, fetched_at,
    CASE WHEN http_status IS NULL THEN 'timeout'
         WHEN http_status = 200 AND length(html) > 0 THEN 'ok'
         WHEN http_status = 200 THEN 'empty'
         WHEN http_status = 401 THEN 'unauthorized'
         WHEN http_status = 403 THEN 'forbidden' ELSE 'error' END AS outcome
  FROM crawled_pages)
SELECT url, count(*) AS attempts, arg_max(fetch_id, (fetched_at, fetch_id)) AS last_fetch_id,
  arg_max(outcome, (fetched_at, fetch_id)) AS last_outcome, bool_or(outcome = 'ok') AS ever_ok
FROM o GROUP BY url"""

# Named entities the oracle decodes (the Spark job decodes all of HTML5's).
_ORACLE_ENTITIES = ["amp", "quot", "apos", "lt", "gt", "nbsp", "copy", "middot", "reg", "hellip",
                    "mdash", "ndash", "rsquo", "lsquo", "rdquo", "ldquo", "eacute", "euro"]
_ENTITY_CASES = " ".join(
    "WHEN '{}' THEN '{}'".format(name, html.entities.html5[name + ";"].replace("'", "''"))
    for name in _ORACLE_ENTITIES)


def _text_sql(expr: str) -> str:
    """DuckDB: strip tags from an HTML fragment, then decode character references."""
    stripped = f"regexp_replace({expr}, '<[^>]*>', '', 'gs')"
    ent = r"&(#[0-9]{1,8}|#[xX][0-9a-fA-F]{1,7}|[A-Za-z][A-Za-z0-9]{0,31});"
    return (f"array_to_string(list_transform(list_zip(string_split_regex({stripped}, '{ent}'), "
            f"list_concat(list_transform(regexp_extract_all({stripped}, '{ent}', 1), lambda r: "
            f"CASE WHEN regexp_matches(r, '^#[0-9]+$') THEN chr(CAST(substr(r, 2) AS INTEGER)) "
            f"WHEN regexp_matches(r, '^#[xX]') THEN chr(CAST(('0x' || substr(r, 3)) AS INTEGER)) "
            f"ELSE CASE r {_ENTITY_CASES} ELSE '&' || r || ';' END END), [''])), "
            f"lambda z: z[1] || z[2]), '')")


_CLEAN = (r"regexp_replace(html, '(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g')")
_CONTAINERS = ("body|html|div|section|article|main|header|footer|nav|aside|li|ul|ol|"
               "td|th|tr|table|blockquote|form|figure|figcaption|details|dd|dl")

ARTICLES_SQL_CTE = r"""
clean AS (
  SELECT fetch_id, url, fetched_at, """ + _CLEAN + r""" AS c
  FROM crawled_pages WHERE http_status = 200 AND length(html) > 0),
paras AS (
  SELECT fetch_id, list_transform(string_split_regex(c, '(?is)<p\b[^>]*>'), lambda s: s) AS parts, c FROM clean),
articles AS (
  SELECT fetch_id, url,
    CASE WHEN regexp_matches(c, '(?is)<h1\b[^>]*>(.*?)</h1\s*>')
         THEN """ + _text_sql(r"regexp_extract(c, '(?is)<h1\b[^>]*>(.*?)</h1\s*>', 1)") + r"""
         ELSE 'No Title Found' END AS title,
    array_to_string(list_transform(parts[2:], lambda s: """ + _text_sql(
    r"regexp_replace(s, '(?is)(</p\s*>|</(?:" + _CONTAINERS + r")\s*>).*$', '')") + r"""), e'\n') AS content
  FROM paras JOIN clean USING (fetch_id, c))"""

EXTRACT_ARTICLES_SQL = "WITH " + ARTICLES_SQL_CTE + "\nSELECT fetch_id, url, title, content FROM articles"

ATTACHED_SQL_CTE = LISTINGS_SQL_CTE + "," + ARTICLES_SQL_CTE + r""",
latest AS (
  SELECT url, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM clean GROUP BY url),
attached AS (
  SELECT t.request_id, t.article_rank, t.url, l.fetch_id, a.title, a.content
  FROM top_urls t JOIN latest l USING (url) JOIN articles a ON a.fetch_id = l.fetch_id)"""

ATTACH_PAGE_CONTENT_SQL = "WITH " + ATTACHED_SQL_CTE + "\nSELECT * FROM attached"
SUMMARY_INPUTS_SQL = "WITH " + ATTACHED_SQL_CTE + r"""
SELECT request_id, article_rank, url, title || e' \n ' || content AS input_text FROM attached"""

LOOKUP_ARTICLE_BY_URL_SQL = "WITH " + LISTINGS_SQL_CTE + r"""
SELECT t.request_id, t.article_rank, t.url, a.article_id IS NOT NULL AS found, a.article_id
FROM top_urls t LEFT JOIN (SELECT url, min(article_id) AS article_id FROM news_articles
                           WHERE url IS NOT NULL GROUP BY url) a USING (url)"""


def _norm_sql(expr: str) -> str:
    return (f"trim(regexp_replace(replace(lower(nfc_normalize({expr})), '_', ' '), "
            f"'[\\s\\x{{85}}\\pZ]+', ' ', 'g'), ' ')")


MATCH_SQL_CTE = r"""
docs AS (
  SELECT article_id, any_value(published_at) AS published_at,
    any_value(""" + _norm_sql("title") + r""" || e'\n' || COALESCE(""" + _norm_sql("content") + r""", '')) AS text
  FROM news_articles GROUP BY article_id)"""

MATCH_TOPICS_TO_ARTICLES_SQL = "WITH " + MATCH_SQL_CTE + r""",
kw AS (SELECT DISTINCT """ + _norm_sql("keyword") + r""" AS keyword FROM topic_requests
       WHERE keyword IS NOT NULL AND """ + _norm_sql("keyword") + r""" <> ''),
hits AS (
  SELECT keyword, article_id, published_at FROM kw, docs
  WHERE regexp_matches(text, '(^|[^\pL\pN])' || regexp_escape(keyword) || '($|[^\pL\pN])'))
SELECT keyword, CAST(r AS INTEGER) AS rank, article_id, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY published_at DESC, article_id) AS r FROM hits)
WHERE r <= 20"""

TRENDING_NEWS_LINKS_SQL = "WITH " + MATCH_SQL_CTE + ", " + SCORE_WINDOWS_SQL_CTE + r""",
board AS (
  SELECT CAST(row_number() OVER (ORDER BY decay_exponent, page_title) AS INTEGER) AS rank, page_title
  FROM (SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY window_start DESC) AS rn FROM scores)
  WHERE rn = 1 AND avg_view_count > 1 ORDER BY decay_exponent, page_title LIMIT 100),
phr AS (SELECT rank, page_title, """ + _norm_sql("page_title") + r""" AS phrase FROM board),
hits AS (
  SELECT rank, page_title, article_id, published_at FROM phr, docs
  WHERE phrase <> '' AND regexp_matches(text, '(^|[^\pL\pN])' || regexp_escape(phrase) || '($|[^\pL\pN])'))
SELECT rank, page_title, CAST(r AS INTEGER) AS article_rank, article_id FROM (
  SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY published_at DESC, article_id) AS r FROM hits)
WHERE r <= 5"""

REFRESH_PROVIDER_SEARCHES_SQL = r"""
WITH kw AS (SELECT request_id, """ + _norm_sql("keyword") + r""" AS keyword FROM topic_requests),
pairs AS (SELECT DISTINCT keyword, unnest(['newsapi', 'marketaux']) AS provider FROM kw WHERE keyword <> ''),
answers AS (
  SELECT keyword, provider, max(fetched_at) AS t FROM news_responses JOIN kw USING (request_id)
  WHERE CASE WHEN json_valid(body) THEN json_type(body, CASE provider WHEN 'newsapi' THEN '$.articles' ELSE '$.data' END) END = 'ARRAY'
  GROUP BY ALL)
SELECT p.keyword, p.provider, replace(url_encode(p.keyword), '+', '%20') AS query_encoded,
       CAST(a.t AT TIME ZONE 'UTC' AS DATE) AS from_date, 'en' AS language
FROM pairs p LEFT JOIN answers a ON a.keyword = p.keyword AND a.provider = p.provider"""

NEWS_SINCE_LAST_REQUEST_SQL = "WITH " + MATCH_SQL_CTE + r""",
kw AS (SELECT request_id, requested_at, """ + _norm_sql("keyword") + r""" AS keyword FROM topic_requests),
req AS (
  SELECT *, lag(request_id) OVER w AS previous_request_id, lag(requested_at) OVER w AS since FROM kw WHERE keyword <> ''
  WINDOW w AS (PARTITION BY keyword ORDER BY requested_at, request_id)),
hits AS (
  SELECT keyword, article_id, published_at FROM (SELECT DISTINCT keyword FROM req), docs
  WHERE regexp_matches(text, '(^|[^\pL\pN])' || regexp_escape(keyword) || '($|[^\pL\pN])'))
SELECT request_id, article_id, keyword, previous_request_id, published_at FROM req JOIN hits USING (keyword)
WHERE published_at <= requested_at AND (since IS NULL OR published_at > since)"""

VIEWS_NEWS_CORRELATION_SQL = "WITH " + HOURLY_SQL_CTE + r""",
grid AS (SELECT unnest(generate_series(min(event_time), max(event_time), INTERVAL 1 HOUR)) AS hour FROM hourly),
v AS (SELECT """ + _norm_sql("page_title") + r""" AS topic, event_time AS hour, sum(views) AS v FROM hourly
      WHERE project LIKE 'en%' AND views IS NOT NULL GROUP BY ALL),
a AS (SELECT """ + _norm_sql("topic") + r""" AS topic, date_trunc('hour', published_at) AS hour, count(*) AS a
      FROM (SELECT article_id, any_value(topic) AS topic, any_value(published_at) AS published_at FROM news_articles GROUP BY article_id)
      GROUP BY ALL),
topics AS (SELECT DISTINCT v.topic FROM v JOIN a ON v.topic = a.topic JOIN grid ON grid.hour = a.hour WHERE v.topic <> '')
SELECT topic, CAST(sum(COALESCE(a, 0)) AS BIGINT) AS articles, CAST(sum(COALESCE(v, 0)) AS BIGINT) AS views,
       CASE WHEN min(COALESCE(a, 0)) < max(COALESCE(a, 0)) AND min(COALESCE(v, 0)) < max(COALESCE(v, 0))
            THEN corr(COALESCE(v, 0), COALESCE(a, 0)) END AS correlation
FROM topics CROSS JOIN grid LEFT JOIN v USING (topic, hour) LEFT JOIN a USING (topic, hour) GROUP BY topic"""

EXPLAIN_VIEW_SPIKES_SQL = "WITH " + HOURLY_SQL_CTE + ", " + MATCH_SQL_CTE + r""",
sums AS (SELECT page_title, event_time AS hour, CAST(sum(views) AS BIGINT) AS views FROM hourly
         WHERE project LIKE 'en%' AND views IS NOT NULL GROUP BY ALL),
usual AS (
  SELECT *, COALESCE(sum(views) OVER (PARTITION BY page_title ORDER BY hour
                                      RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) / 24 AS usual_views
  FROM sums),
spikes AS (
  SELECT *, """ + _norm_sql("page_title") + r""" AS phrase FROM usual
  WHERE views >= 10 AND views >= 10 * usual_views AND hour >= (SELECT min(event_time) FROM hourly) + INTERVAL 24 HOUR)
SELECT page_title, hour AS spike_hour, any_value(views) AS views, any_value(usual_views) AS usual_views,
       count(article_id) AS articles, first(article_id ORDER BY published_at, article_id) AS first_article_id
FROM spikes LEFT JOIN docs ON phrase <> '' AND published_at >= hour - INTERVAL 24 HOUR AND published_at < hour + INTERVAL 1 HOUR
  AND contains(text, phrase) AND regexp_matches(text, '(^|[^\pL\pN])' || regexp_escape(phrase) || '($|[^\pL\pN])')
GROUP BY page_title, hour"""

BUILD_NEWS_CORPUS_SQL = "WITH " + ATTACHED_SQL_CTE + r""",
found AS (
  SELECT e->>'$.url' AS url, """ + _norm_sql("keyword") + r""" AS topic,
         CASE provider WHEN 'newsapi' THEN e->>'$.publishedAt' ELSE e->>'$.published_at' END AS t
  FROM elems LEFT JOIN topic_requests USING (request_id)),
urls AS (
  SELECT url, COALESCE(list_sort(list(DISTINCT topic) FILTER (WHERE topic <> '')), []) AS topics,
         min(CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z') THEN TRY_CAST(t AS TIMESTAMPTZ) END) AS published_at
  FROM found WHERE url IS NOT NULL GROUP BY url)
SELECT url, title, content, topics, published_at FROM urls JOIN latest USING (url) JOIN (SELECT fetch_id, title, content FROM articles) USING (fetch_id)"""
