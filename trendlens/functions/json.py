"""Provider response bodies: validity, listing arrays and URL harvesting.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
is null for anything that is not JSON, including truncated bodies. Listing
fields are read per element with ``try_variant_get``, so one odd element
(a null, a number) yields a listing of nulls instead of hiding its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The registered providers, in registry order, and where each keeps its
# listing array and fields. A listing is normalised to:
#   title, source_name, url, url_to_image, content, description
PROVIDERS = {
    "newsapi": {
        "rank": 1,
        "array": "$.articles",
        "published": "$.publishedAt",
        "fields": {"title": "$.title", "source_name": "$.source.name", "url": "$.url",
                   "url_to_image": "$.urlToImage", "content": "$.content",
                   "description": "$.description"},
    },
    "marketaux": {
        "rank": 2,
        "array": "$.data",
        "published": "$.published_at",
        "fields": {"title": "$.title", "source_name": "$.source", "url": "$.url",
                   "url_to_image": "$.image_url", "content": "$.snippet",
                   "description": "$.description"},
    },
}

LISTING_FIELDS = ["title", "source_name", "url", "url_to_image", "content", "description"]

# One JSON string token (possessive quantifiers keep long strings off the
# regex stack), optionally followed by a colon and a string value.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_TOKEN = _STRING + r"(?:\s*+:\s*+" + _STRING + r")?"
_URL_PAIR = r'\A"url"\s*:\s*("(?s:.*))\z'


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session read objects that repeat a key, as JSON permits; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_body(body: Column) -> Column:
    """VARIANT of a JSON body, or null when the body is not valid JSON.

    The parser alone would ignore text after the first value, so the body is also
    read as the only element of an array.
    """
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("\n]"))), "$", "array<variant>")
    return F.when(F.size(alone) == 1, F.try_parse_json(body))


def listing_array(doc: Column, provider: str) -> Column:
    """The provider's listing array as ARRAY<VARIANT>, or null without one."""
    return F.try_variant_get(doc, PROVIDERS[provider]["array"], "array<variant>")


def listing_struct(element: Column, provider: str) -> Column:
    """One listing element normalised to the common listing fields."""
    paths = PROVIDERS[provider]["fields"]
    return F.struct(*[F.try_variant_get(element, paths[name], "string").alias(name)
                      for name in LISTING_FIELDS])


def is_error_body(doc: Column) -> Column:
    """A JSON object with an 'error' key, or with status 'error'."""
    has_error_key = F.try_variant_get(doc, "$.error", "variant").isNotNull()
    status_error = F.try_variant_get(doc, "$.status", "string") == F.lit("error")
    return has_error_key | F.coalesce(status_error, F.lit(False))


def url_values(body: Column) -> Column:
    """Every string stored under a key named exactly ``url``, in text order.

    The body is scanned left to right one JSON string token at a time, so
    quotes inside strings never start a false token. A key followed by a
    string value is consumed together with it; a key followed by an object
    or array is not, so the scan continues inside it. Values are unescaped
    with the JSON parser.
    """
    tokens = F.regexp_extract_all(body, F.lit(_TOKEN), 0)
    pairs = F.filter(tokens, lambda t: t.rlike(_URL_PAIR))
    raw = F.transform(pairs, lambda t: F.regexp_extract(t, _URL_PAIR, 1))
    return F.transform(raw, lambda v: F.get(
        F.from_json(F.concat(F.lit("["), v, F.lit("]")), "array<string>"), 0))
