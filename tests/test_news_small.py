"""Hand-built rows for extraction, listings, URL harvesting and encoding.

All page bodies, JSON bodies and keywords here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlens.functions import html
from trendlens.operators import news as nw
from trendlens.sources import corpus, folders


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, "u%d" % i, None, s, h) for i, (s, h) in enumerate(rows)],
        "fetch_id bigint, url string, fetched_at timestamp, http_status int, html string")


def test_extraction_rules(spark):
    rows = [
        (200, "<h1>A &amp; B</h1><h1>C</h1><p>One <b>two</b></p><p>Three</p>"),
        (200, "<div>text</div>"),
        (200, '<script>t="<p>x</p>"</script><h1>T</h1><p>a<p>b</p>'),
        (200, "<!-- <p>hidden</p> --><style>p{}</style><h1>&#72;&#x49; &copy; &amp;lt;</h1>"
              "<div><p>in div</div><p>&nbsp;x&unknown;</p>"),
        (200, ""), (401, "<p>no</p>"), (None, None),
    ]
    got = {r.fetch_id: (r.title, r.content) for r in nw.extract_articles(_pages(spark, rows)).collect()}
    assert got[0] == ("A & B", "One two\nThree")
    assert got[1] == ("No Title Found", "")
    assert got[2] == ("T", "a\nb")
    assert got[3] == ("HI © &lt;", "in div\n x&unknown;")
    assert set(got) == {0, 1, 2, 3}


def test_fetch_outcomes(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 4)
    pages = spark.createDataFrame([
        (1, "a", t, 200, "<p>x</p>"), (2, "a", t + dt.timedelta(1), 403, None),
        (3, "b", t, None, None), (4, "b", t, 200, ""), (5, "c", t, 500, "err")],
        "fetch_id bigint, url string, fetched_at timestamp, http_status int, html string")
    got = {r.url: (r.attempts, r.last_fetch_id, r.last_outcome, r.ever_ok)
           for r in nw.page_fetch_outcomes(pages).collect()}
    assert got == {"a": (2, 2, "forbidden", True), "b": (2, 4, "empty", False), "c": (1, 5, "error", False)}


def _responses(spark, rows):
    return spark.createDataFrame([(i, 100 + i // 2, p, 200, b) for i, (p, b) in enumerate(rows)],
                                 "response_id bigint, request_id bigint, provider string, http_status int, body string")


def test_listings_errors_and_top_urls(spark):
    rows = [
        ("newsapi", '{"status":"ok","articles":[{"url":"a","source":{"name":""},"urlToImage":"i"},'
                    '{"url":null},{"url":"b","title":"é ☃"}]}'),
        ("marketaux", '{"data":[{"url":"a","source":"S","image_url":"j","snippet":"s"},{"url":"c"},{"url":"d"}]}'),
        ("newsapi", '{"error":"timeout"}'),
        ("marketaux", '{"data": ['),
        ("newsapi", "{}"),
        ("marketaux", None),
    ]
    resp = _responses(spark, rows)
    listings = nw.all_listings(resp)
    assert listings.count() == 6
    cards = {(r.response_id, r.pos): r.source for r in nw.article_cards(listings).collect()}
    assert cards[(0, 0)] == "Unknown" and cards[(1, 0)] == "S"
    top = sorted((r.article_rank, r.url) for r in nw.top_article_urls(listings, 3).collect())
    assert top == [(1, "a"), (2, "b"), (3, "c")]
    reasons = {r.response_id: r.reason for r in nw.error_log(resp).collect()}
    assert reasons == {2: "error", 3: "invalid_json", 4: "empty", 5: "no_body"}


def test_harvest_urls_in_document_order(spark):
    body = ('{"z":{"url":"u1"},"url":{"url":"u2"},"a":[{"url":"u1"},{"url":7}],'
            '"image_url":"no","t":"say \\"url\\": \\"x\\"","e":"\\u00e9\\/"}')
    resp = _responses(spark, [("newsapi", body), ("newsapi", '{"url": "cut')])
    got = [(r.response_id, r.ord, r.url) for r in nw.harvest_urls(resp).orderBy("response_id", "ord").collect()]
    assert got == [(0, 0, "u1"), (0, 1, "u2"), (0, 2, "u1")]


def test_query_encoding(spark):
    reqs = spark.createDataFrame([(1, "  a b~*+é/_  "), (2, "   "), (3, None), (4, "x")],
                                 "request_id bigint, keyword string")
    got = {(r.request_id, r.provider): r.query_encoded for r in nw.provider_requests(reqs).collect()}
    assert got[(1, "newsapi")] == "a%20b~%2A%2B%C3%A9%2F_"
    assert {k[0] for k in got} == {1, 4}
    assert len(got) == 4


def test_phrase_matching_boundaries(spark):
    docs = spark.createDataFrame([
        (1, "the braene so (symi) story"), (2, "xbraene so (symi)"), (3, "braene so (symi)x"),
        (4, "braene so (symi)"), (5, "other text entirely")], "doc_key bigint, text string")
    phrases = spark.createDataFrame([("braene so (symi)",), ("entirely",)], "phrase string")
    got = sorted((r.phrase, r.doc_key) for r in nw.match_phrases(phrases, docs).collect())
    assert got == [("braene so (symi)", 1), ("braene so (symi)", 4),
                   ("entirely", 5)]
    norm = spark.createDataFrame([("Zébei_Gogof  X",)], "t string").select(
        nw.normalize_phrase(F.col("t")).alias("n")).first().n
    assert norm == "zébei gogof x"


def test_phrases_are_searched_from_a_time_on(spark):
    """Only articles within the span count, its start included; words, signs and several words alike."""
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    docs = spark.createDataFrame([
        (1, "foo and c ++", at(2, 22)), (2, "foo bar", at(2, 23)), (3, "foo, bar", at(4, 0) - dt.timedelta(microseconds=1)),
        (4, "foo bar", at(4, 0)), (5, "foos c++", at(3, 5)), (6, "foo bar", None), (7, "c ++", at(3, 23))],
        "doc_key bigint, text string, published_at timestamp")
    phrases = spark.createDataFrame(
        [(p, at(2, 23)) for p in ("foo", "foo bar", "++", "foo bar", "none", None, "")] + [("foo", at(2, 0)), ("foo", None)],
        "phrase string, since timestamp")
    found = nw.match_phrases(phrases, docs, since="since", span="25 hours")
    assert sorted((r.phrase, r.since, r.doc_key) for r in found.collect()) == [
        ("++", at(2, 23), 7), ("foo", at(2, 0), 1), ("foo", at(2, 0), 2),
        ("foo", at(2, 23), 2), ("foo", at(2, 23), 3), ("foo bar", at(2, 23), 2)]
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert any("token" in line and "_day" in line for line in joins)      # old articles are not even candidates


@pytest.mark.parametrize("page,title,paragraphs", [
    ('<p title="a>b">x', None, ["x"]),
    ("<p>1 < 2 and 3 > 2</p>", None, ["1 < 2 and 3 > 2"]),
    ("<span><p>in</span>out", None, ["in"]),
    ("<p-x>no</p-x><p>yes", None, ["yes"]),
    ("<p><b>a<p>b</b>c</div>d</p>e<br>f", None, ["a", "bcd"]),
    ("<div><p>a<i>b</div>c<p>d<hr>e", None, ["ab", "de"]),
    ('<a href="x""><p>k</p></a>z', None, ["k"]),
    ("<p>x<script>if(a<b)'</p>'</script>y<script-x>z", None, ["xyz"]),
    ("<H1 class='c>d'>T&amp;U</h1><P>q</P>r", "T&U", ["q"]),
    ("no tags", None, []),
])
def test_paragraph_reader(spark, page, title, paragraphs):
    clean = html.strip_blocks(F.lit(page))
    row = spark.range(1).select(html.article_title(clean).alias("t"), html.element_texts(clean, "p").alias("p")).first()
    assert row.t == (title or html.NO_TITLE) and row.p == paragraphs


def test_each_article_goes_to_the_next_request(spark):
    """Requests on three days, two at the same time; articles before, between, at and after them."""
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    requests = [(1, "k", at(2, 9)), (2, "k", at(2, 15)), (4, "k", at(5, 8)), (3, "k", at(5, 8)), (9, "other", at(1, 0))]
    articles = [(10, 1, 0, 1), (11, 2, 9, 1), (12, 2, 10, 2), (13, 2, 16, 3), (14, 4, 0, 3), (15, 5, 8, 3), (16, 5, 9, None), (17, 9, 9, None)]
    found = nw.news_since_last_request(
        spark.createDataFrame(requests, "request_id bigint, keyword string, requested_at timestamp"),
        spark.createDataFrame([("k", n, at(d, h)) for n, d, h, _ in articles], "keyword string, article_id bigint, published_at timestamp"))
    before = {1: None, 2: 1, 3: 2, 4: 3}
    assert {(r.article_id, r.request_id, r.previous_request_id) for r in found.collect()} == \
        {(n, r, before[r]) for n, _, _, r in articles if r}


def test_blank_keywords_ask_no_provider(spark):
    rows = [(1, "\u00a0"), (2, " \u2003Foo\u00a0"), (3, None), (4, "")]
    found = nw.provider_requests(spark.createDataFrame(rows, "request_id bigint, keyword string")).collect()
    assert {(r.request_id, r["query"]) for r in found} == {(2, "Foo")}


def test_corpus_updates(spark, scratch):
    """A second run changes nothing; a newer page, a further topic and an earlier date are merged."""
    schema = "url string, title string, content string, topics array<string>, published_at timestamp, fetched_at timestamp, fetch_id bigint"
    day = lambda d: dt.datetime(2024, 3, d)
    rows = [("u", "old", "x", ["b"], day(5), day(6), 1), ("v", "only", "", [], None, day(6), 2)]
    store = f"{scratch}/corpus"
    for _ in range(2):
        corpus.update_corpus(spark.createDataFrame(rows, schema), store)
    assert folders.names(spark, store) == ["version=1"]
    corpus.update_corpus(spark.createDataFrame([("u", "new", "y", ["a", "b"], day(4), day(7), 3)], schema), store)
    assert sorted(map(tuple, corpus.read_corpus(spark, store).collect())) == [
        ("u", "new", "y", ["a", "b"], day(4), day(7), 3), ("v", "only", "", [], None, day(6), 2)]
