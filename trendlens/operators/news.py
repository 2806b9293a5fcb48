"""News side of the service: provider requests and listings, article URLs,
page fetch outcomes, article extraction and topic matching.

Listings carry explicit order columns (provider_rank, response_id, pos)
because list position decides which articles a digest shows.

Plans: flattening and extraction are map-only. Per-request top-k uses a
partial aggregate to drop repeated URLs and a rank-limited window
(``WindowGroupLimit``) so no request ships more than k rows per task.
Topic matching is an equi-join on one rare token of each phrase followed by
an exact boundary-aware phrase check: no keyword is compared with every
article.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions import html as H
from trendlens.functions import json as J

LISTING_COLUMNS = ["request_id", "response_id", "provider", "provider_rank", "pos"] + J.LISTING_FIELDS
ORDER = ["provider_rank", "response_id", "pos"]
TOP_K = 5


# ---------------------------------------------------------------------------
# Requests

def encode_query(text: Column) -> Column:
    """Percent-encode UTF-8 bytes except ASCII letters, digits and ``-._~``."""
    encoded = F.url_encode(text)
    return F.replace(F.replace(F.replace(encoded, F.lit("+"), F.lit("%20")),
                               F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def provider_requests(requests: DataFrame, providers: Sequence[str] = ("newsapi", "marketaux"),
                      language: str = "en") -> DataFrame:
    """One search request per request and registered provider.

    The provider registry is a short literal array exploded on each request
    row: no join and no shuffle. Credentials are added by the transport and
    never enter a column.
    """
    registry = F.array(*[F.struct(F.lit(name).alias("provider"),
                                  F.lit(J.PROVIDERS[name]["rank"]).alias("provider_rank"))
                         for name in providers])
    query = F.regexp_replace(F.col("keyword"), r"(?U)\A\s+|\s+\z", "")
    base = (requests.where(query != "")
            .select("request_id", query.alias("query"), F.explode(registry).alias("p")))
    return base.select("request_id", "p.provider", "p.provider_rank", "query",
                       encode_query(F.col("query")).alias("query_encoded"),
                       F.lit(language).alias("language"))


# Search endpoints of the registered providers; the transport adds credentials.
SEARCH_TEMPLATES = {
    "newsapi": "https://newsapi.org/v2/everything?q={query}&language={language}&sortBy=publishedAt",
    "marketaux": "https://api.marketaux.com/v1/news/all?search={query}&language={language}",
}


def provider_search_urls(requests: DataFrame) -> DataFrame:
    """Add each provider request's search URL (the query percent-encoded)."""
    url = None
    for name, template in SEARCH_TEMPLATES.items():
        head, rest = template.split("{query}")
        middle, tail = rest.split("{language}")
        built = F.concat(F.lit(head), F.col("query_encoded"), F.lit(middle), F.col("language"), F.lit(tail))
        url = F.when(F.col("provider") == name, built) if url is None else url.when(F.col("provider") == name, built)
    return requests.withColumn("url", url)


# ---------------------------------------------------------------------------
# Listings

def provider_listings(responses: DataFrame, provider: str) -> DataFrame:
    """Flatten one provider's bodies into listing rows, pos from 0."""
    rank = J.PROVIDERS[provider]["rank"]
    J.allow_repeated_keys(responses.sparkSession)
    doc = J.parse_body(F.col("body"))
    rows = (responses.where(F.col("provider") == provider)
            .select("request_id", "response_id", "provider",
                    F.posexplode(J.listing_array(doc, provider)).alias("pos", "element")))
    listing = J.listing_struct(F.col("element"), provider)
    return rows.select("request_id", "response_id", "provider",
                       F.lit(rank).cast("int").alias("provider_rank"),
                       F.col("pos").cast("int").alias("pos"),
                       *[listing[name].alias(name) for name in J.LISTING_FIELDS])


def all_listings(responses: DataFrame, providers: Sequence[str] = ("newsapi", "marketaux")) -> DataFrame:
    """UNION ALL of the providers' listings in registry order."""
    out = None
    for name in providers:
        part = provider_listings(responses, name)
        out = part if out is None else out.unionByName(part)
    return out


def error_log(responses: DataFrame) -> DataFrame:
    """Responses that yield no listing, with the reason, for retrying."""
    J.allow_repeated_keys(responses.sparkSession)
    doc = J.parse_body(F.col("body"))
    n_items = F.coalesce(
        F.when(F.col("provider") == "newsapi", F.size(J.listing_array(doc, "newsapi")))
         .when(F.col("provider") == "marketaux", F.size(J.listing_array(doc, "marketaux"))),
        F.lit(0))
    reason = (F.when(F.col("body").isNull(), "no_body")
              .when(doc.isNull(), "invalid_json")
              .when(J.is_error_body(doc), "error")
              .otherwise("empty"))
    return (responses.where(n_items <= 0)
            .select("response_id", "request_id", "provider", "http_status", reason.alias("reason")))


def harvest_urls(responses: DataFrame) -> DataFrame:
    """Every string under a key named ``url`` in valid bodies, in text order."""
    J.allow_repeated_keys(responses.sparkSession)
    valid = responses.where(J.parse_body(F.col("body")).isNotNull())
    return (valid.select("response_id", F.posexplode(J.url_values(F.col("body"))).alias("ord", "url"))
            .select("response_id", F.col("ord").cast("int").alias("ord"), "url"))


def article_cards(listings: DataFrame) -> DataFrame:
    """Display cards: 'Unknown' stands in for a null or empty source."""
    source = F.coalesce(F.nullif(F.col("source_name"), F.lit("")), F.lit("Unknown"))
    return listings.select("response_id", "pos", "title", "description", "url", "url_to_image",
                           source.alias("source"))


def top_article_urls(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """First k distinct non-null URLs per request, by provider then response order."""
    first = (listings.where(F.col("url").isNotNull())
             .groupBy("request_id", "url")
             .agg(F.min(F.struct(*ORDER)).alias("o")))
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy("o"))
    return (first.withColumn("article_rank", rank.cast("int"))
            .where(F.col("article_rank") <= k)
            .select("request_id", "article_rank", "url"))


def first_listings(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """First k listings per request (null URLs included), as an ordered array."""
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy(*ORDER))
    top = listings.withColumn("_r", rank).where(F.col("_r") <= k)
    item = F.struct(*[F.col(c) for c in J.LISTING_FIELDS])
    return (top.groupBy("request_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("_r"), item.alias("item")))).alias("_a"))
            .select("request_id", F.transform("_a", lambda x: x["item"]).alias("articles")))


# ---------------------------------------------------------------------------
# Page fetches and extraction

def fetch_outcome(status: Column, page: Column) -> Column:
    return (F.when(status.isNull(), "timeout")
            .when((status == 200) & F.coalesce(F.length(page) > 0, F.lit(False)), "ok")
            .when(status == 200, "empty")
            .when(status == 401, "unauthorized")
            .when(status == 403, "forbidden")
            .otherwise("error"))


def good_fetches(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & (F.length("html") > 0))


def page_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Per URL: attempts, the latest fetch and its outcome, and whether any succeeded."""
    outcome = fetch_outcome(F.col("http_status"), F.col("html"))
    return (pages.select("url", "fetched_at", "fetch_id", outcome.alias("outcome"))
            .groupBy("url")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max_by(F.struct("fetch_id", "outcome"), F.struct("fetched_at", "fetch_id")).alias("last"),
                 F.bool_or(F.col("outcome") == "ok").alias("ever_ok"))
            .select("url", "attempts", F.col("last.fetch_id").alias("last_fetch_id"),
                    F.col("last.outcome").alias("last_outcome"), "ever_ok"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Good fetches to (fetch_id, url, title, content)."""
    clean = H.strip_blocks(F.col("html"))
    return (good_fetches(pages)
            .select("fetch_id", "url", clean.alias("_clean"))
            .select("fetch_id", "url", H.article_title(F.col("_clean")).alias("title"),
                    H.article_content(F.col("_clean")).alias("content")))


def latest_good_fetch(pages: DataFrame) -> DataFrame:
    """The latest good fetch of each URL (greatest fetched_at, then fetch_id)."""
    return (good_fetches(pages).groupBy("url")
            .agg(F.max_by(F.struct("fetch_id", "html"), F.struct("fetched_at", "fetch_id")).alias("f"))
            .select("url", F.col("f.fetch_id").alias("fetch_id"), F.col("f.html").alias("html")))


def attach_content(top_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Inner join of chosen URLs to their latest good page, extracted.

    Only URLs that some request chose are extracted: the chosen URL set is
    semi-joined to the crawl before the pages are reduced and parsed.
    """
    wanted = top_urls.select("url").distinct()
    relevant = pages.join(wanted, "url", "left_semi")
    articles = extract_articles(latest_good_fetch(relevant).withColumn("http_status", F.lit(200)))
    return (top_urls.join(articles, "url", "inner")
            .select("request_id", "article_rank", "url", "fetch_id", "title", "content"))


def found_articles(requests: DataFrame, responses: DataFrame, pages: DataFrame) -> DataFrame:
    """One article per listed URL with a good fetch: its latest page, the keywords that found it, its first date.

    Keywords are normalised and sorted. published_at is the earliest valid time among the
    URL's listings, null without one.
    """
    J.allow_repeated_keys(responses.sparkSession)
    doc = J.parse_body(F.col("body"))
    listed = None
    for name, provider in J.PROVIDERS.items():
        read = lambda path: F.try_variant_get(F.col("element"), path, "string")
        part = (responses.where(F.col("provider") == name).select("request_id", F.explode(J.listing_array(doc, name)).alias("element"))
                .select("request_id", read(provider["fields"]["url"]).alias("url"), read(provider["published"]).alias("published")))
        listed = part if listed is None else listed.unionByName(part)
    keywords = requests.select("request_id", F.nullif(normalize_phrase(F.col("keyword")), F.lit("")).alias("keyword"))
    time = F.when(F.col("published").rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"), F.col("published").try_cast("timestamp"))
    urls = (listed.where("url IS NOT NULL").join(keywords, "request_id", "left").groupBy("url")
            .agg(F.array_sort(F.collect_set("keyword")).alias("topics"), F.min(time).alias("published_at")))
    best = latest_good_fetch(pages.join(urls, "url", "left_semi")).withColumn("http_status", F.lit(200))
    times = pages.select("fetch_id", "fetched_at")
    return extract_articles(best).join(urls, "url").join(times, "fetch_id").select(
        "url", "title", "content", "topics", "published_at", "fetched_at", "fetch_id")


def summary_inputs(attached: DataFrame) -> DataFrame:
    """The text a summariser receives: title, space, newline, space, content."""
    return attached.select("request_id", "article_rank", "url",
                           F.concat_ws(" \n ", "title", "content").alias("input_text"))


def lookup_articles_by_url(top_urls: DataFrame, articles: DataFrame) -> DataFrame:
    """Flag whether each chosen URL is in the stored corpus; smallest id wins."""
    ids = (articles.where(F.col("url").isNotNull())
           .groupBy("url").agg(F.min("article_id").alias("article_id")))
    return (top_urls.join(ids, "url", "left")
            .select("request_id", "article_rank", "url",
                    F.col("article_id").isNotNull().alias("found"), "article_id"))


# ---------------------------------------------------------------------------
# Topic matching

@F.pandas_udf(T.StringType())
def _nfc_python(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def _has_icu(spark) -> bool:
    try:
        spark._jvm.java.lang.Class.forName("com.ibm.icu.text.Normalizer")
        return True
    except Exception:  # no ICU4J on this Spark's classpath
        return False


def nfc(text: Column, spark=None) -> Column:
    """Unicode NFC normalisation.

    Spark has no built-in for it, but ships ICU4J (used by its collations);
    ICU's static ``Normalizer.compose(text, false)`` is NFC and is called
    through ``reflect``, so it runs in the JVM. Without ICU4J on the
    classpath an Arrow-batched Python helper does the same.
    """
    from pyspark.sql import SparkSession
    session = spark or SparkSession.getActiveSession()
    if session is not None and _has_icu(session):
        return F.when(text.isNotNull(), F.call_function(
            "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)))
    return _nfc_python(text)


def normalize_phrase(text: Column) -> Column:
    """NFC, lower case, '_' read as a space, white-space runs as one space."""
    lowered = F.lower(nfc(text))
    spaced = F.regexp_replace(F.translate(lowered, "_", " "), r"(?U)\s+", " ")
    return F.regexp_replace(spaced, r"\A | \z", "")


# Tokens for candidate search: runs of letters and digits, or any single
# other non-space character.
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"


def _boundary_pattern(phrase: Column) -> Column:
    quoted = F.concat(F.lit(r"\Q"), F.replace(phrase, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))


def match_phrases(phrases: DataFrame, docs: DataFrame, phrase_col: str = "phrase",
                  since: str | None = None, span: str = "1 day") -> DataFrame:
    """Pairs (phrase, doc) where the phrase occurs in the doc text as a whole phrase.

    ``phrases`` has a normalised ``phrase`` column; ``docs`` has ``doc_key``
    and normalised ``text``. Each phrase is joined only to documents holding
    its rarest token (by document frequency), then checked exactly with a
    boundary-aware pattern. Any occurrence of the phrase must contain that
    token as a whole token, so no match is lost.

    ``since`` names a time column of ``phrases``: the phrase is then looked for only in documents
    whose ``published_at`` lies within ``span`` from that time on, and both times are part of the pair.
    The join matches days as well, so a phrase costs no more when documents go back further.
    """
    keys, day, published = [phrase_col], [], []
    if since:
        keys, day, published = [phrase_col, since], ["_day"], ["published_at"]
        day_of = lambda time: F.floor(F.unix_seconds(time) / 86400)
        docs = docs.withColumn("_day", day_of(F.col("published_at")))
        end = F.col(since) + F.expr(f"INTERVAL {span}")
    doc_tokens = (docs.select("doc_key", *published, *day, F.explode(F.array_distinct(
        F.regexp_extract_all("text", F.lit(_TOKEN), 0))).alias("token")))
    df = doc_tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    p_tokens = (phrases.select(*keys, F.explode(F.array_distinct(
        F.regexp_extract_all(phrase_col, F.lit(_TOKEN), 0))).alias("token")))
    rarest = (p_tokens.join(df, "token", "left")
              .groupBy(*keys)
              .agg(F.min_by("token", F.coalesce(F.col("df"), F.lit(0))).alias("token")))
    if since:
        rarest = rarest.withColumn("_day", F.explode(F.sequence(day_of(F.col(since)), day_of(end))))
    candidates = rarest.join(doc_tokens, ["token", *day])
    if since:
        candidates = candidates.where((F.col("published_at") >= F.col(since)) & (F.col("published_at") < end))
    # a phrase of one word is itself the token that was found; most other texts don't hold the phrase at all
    one_word = F.col(phrase_col).rlike(r"\A[\p{L}\p{N}]+\z")
    return (candidates.select(*keys, "doc_key").join(docs.select("doc_key", *published, "text"), "doc_key")
            .withColumn("_pattern", _boundary_pattern(F.col(phrase_col)))
            .where(one_word | (F.contains("text", phrase_col) & F.expr("text RLIKE _pattern")))
            .select(*keys, "doc_key", *published))


# ---------------------------------------------------------------------------
# Scheduled searches and news since the last request

def refresh_searches(requests: DataFrame, responses: DataFrame, providers: Sequence[str] = ("newsapi", "marketaux"),
                     language: str = "en") -> DataFrame:
    """One search per keyword and provider, from the day on which that provider last answered.

    An answer is a body with a listing array, empty or not; failed calls never move the
    date, and without any answer it is null, which means no start date.
    """
    J.allow_repeated_keys(requests.sparkSession)
    keywords = (requests.select("request_id", normalize_phrase(F.col("keyword")).alias("keyword"))
                .where(F.col("keyword") != ""))
    doc = J.parse_body(F.col("body"))
    answered = F.lit(False)
    for name in providers:
        answered |= (F.col("provider") == name) & J.listing_array(doc, name).isNotNull()
    answers = (responses.where(answered).join(keywords, "request_id").groupBy("keyword", "provider")
               .agg(F.to_date(F.max("fetched_at")).alias("from_date")))
    registry = F.explode(F.array(*map(F.lit, providers))).alias("provider")
    searches = keywords.select("keyword").distinct().select("keyword", registry)
    return searches.join(answers, ["keyword", "provider"], "left").select(
        "keyword", "provider", encode_query(F.col("keyword")).alias("query_encoded"), "from_date",
        F.lit(language).alias("language"))


def news_since_last_request(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Each matching article with the first request for its keyword that could show it.

    requests: request_id, keyword, requested_at; matches: keyword, article_id, published_at.
    That request is the keyword's next one after the article appeared, so no article is shown
    twice for a keyword. The search runs within days; where a day holds no later request, a
    small table with the first and last request of each day leads on, so one much-requested
    keyword is spread over as many tasks as it has days.
    """
    day = lambda time: F.to_date(time).alias("day")
    asked = requests.select("keyword", day("requested_at"), F.struct("requested_at", "request_id").alias("r"))
    found = matches.select("keyword", day("published_at"), "article_id", "published_at")
    days = (asked.select("keyword", "day", "r").unionByName(found.select("keyword", "day").distinct(), allowMissingColumns=True)
            .groupBy("keyword", "day").agg(F.min("r").alias("first"), F.max("r").alias("last")))
    in_order = Window.partitionBy("keyword").orderBy("day")
    days = days.select(
        "keyword", "day", F.first("first", True).over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("next_day"),
        F.last("last", True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("day_before"))
    # an article published at the very time of a request belongs to it, so it sorts first
    events = (asked.withColumn("at", F.col("r.requested_at"))
              .unionByName(found.withColumn("at", F.col("published_at")), allowMissingColumns=True))
    within = Window.partitionBy("keyword", "day").orderBy("at", F.col("r").isNotNull(), "r.request_id", "article_id")
    events = (events.withColumn("next", F.first("r", True).over(within.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("earlier", F.last("r", True).over(within.rowsBetween(Window.unboundedPreceding, -1)))
              .join(days, ["keyword", "day"]))
    previous = (events.where("r IS NOT NULL")
                .select(F.col("r.request_id").alias("request_id"),
                        F.coalesce("earlier", "day_before").getField("request_id").alias("previous_request_id")))
    shown = (events.where("article_id IS NOT NULL")
             .select(F.coalesce("next", "next_day").getField("request_id").alias("request_id"), "article_id", "keyword", "published_at")
             .where("request_id IS NOT NULL"))
    return shown.join(previous, "request_id").select("request_id", "article_id", "keyword", "previous_request_id", "published_at")


def views_news_correlation(views: DataFrame, articles: DataFrame, hours: DataFrame) -> DataFrame:
    """Pearson's correlation of a topic's hourly page views with its hourly number of articles.

    views: topic, hour, views; articles: topic, hour; hours: one row (first, last) that spans
    the hours compared. Hours without views or articles count as zeros; they add nothing to
    the sums behind the coefficient, so only their number is needed and no grid is built. The
    sums are whole numbers, so a series that never varies is told exactly and gives null.
    """
    both = (views.withColumn("a", F.lit(0)).select("topic", "hour", F.col("views").alias("v"), "a", F.lit(1).alias("n"))
            .unionByName(articles.select("topic", "hour", F.lit(0).alias("v"), F.lit(1).alias("a"), F.lit(0).alias("n"))))
    hourly = (both.join(F.broadcast(hours), F.col("hour").between(F.col("first"), F.col("last")))
              .groupBy("topic", "hour", "first", "last").agg(*[F.sum(c).alias(c) for c in "van"]))
    number = lambda c: c.cast("decimal(19,0)")
    v, a = number(F.col("v")), number(F.col("a"))
    sums = hourly.groupBy("topic", "first", "last").agg(
        F.sum("v").alias("v"), F.sum("a").alias("a"), F.sum("n").alias("n"),
        F.sum(v * v).alias("vv"), F.sum(a * a).alias("aa"), F.sum(v * a).alias("va")).where("a > 0 AND n > 0")
    count = number((F.unix_timestamp("last") - F.unix_timestamp("first")) / 3600 + 1)
    spread = lambda xy, x, y: (count * F.col(xy) - number(F.col(x)) * number(F.col(y))).cast("double")
    vv, aa = spread("vv", "v", "v"), spread("aa", "a", "a")
    return sums.select("topic", F.col("a").alias("articles"), F.col("v").alias("views"),
                       F.when((vv > 0) & (aa > 0), spread("va", "v", "a") / F.sqrt(vv) / F.sqrt(aa)).alias("correlation"))
