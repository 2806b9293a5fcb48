"""HTTP enrichment of URL tables through an injected transport.

A *transport* is a callable ``transport(url) -> (status, body)`` that may
raise; credentials, headers, timeouts and rate limits are its business, so
none of them ever enters a column. Fetching runs in ``mapInPandas`` over the
distinct URLs, in tasks of a few hundred each; a failed request
becomes an error value and the others continue. Results should be written
before use (the jobs do), so every URL is fetched once per run even when
later stages run twice. A task retried after an executor loss may repeat
its requests; transports must tolerate that.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.session import materialize

URLS_EACH = 500     # that one task fetches
PASSED_ON = 32      # pages that a task holds before it passes them on

Transport = Callable[[str], tuple[int | None, str | None]]

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def urllib_transport(timeout: float = 10.0, headers: dict[str, str] | None = None) -> Transport:
    """A plain HTTP GET transport (for deployments with network access)."""
    def get(url: str) -> tuple[int | None, str | None]:
        req = urllib.request.Request(url, headers=headers or {})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None
    return get


def _fetcher(transport: Transport, body_only_on_200: bool):
    def one(url: str) -> tuple:
        status, body, error = None, None, None
        try:
            status, body = transport(url)
        except Exception as exc:  # a failed call is data, not a job failure
            error = f"{type(exc).__name__}: {exc}"
        if body_only_on_200 and status != 200:
            body = None
        return url, status, body, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PASSED_ON):
                rows = [one(url) for url in batch["url"].iloc[start:start + PASSED_ON]]
                yield pd.DataFrame(rows, columns=FETCH_SCHEMA.fieldNames()).astype({"http_status": "Int32"})
    return run


def fetch(urls: DataFrame, transport: Transport, partitions: int | None = None,
          body_only_on_200: bool = False) -> DataFrame:
    """(url, http_status, body, error, fetched_at) for each distinct non-null URL.

    Without ``partitions``, the number of tasks follows that of the URLs.
    """
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    if partitions is None:
        distinct = materialize(distinct, "urls")
        partitions = max(distinct.sparkSession.sparkContext.defaultParallelism, -(-distinct.count() // URLS_EACH))
    return distinct.repartition(partitions, "url").mapInPandas(_fetcher(transport, body_only_on_200), FETCH_SCHEMA)


def fetch_json(requests: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """Join each request row (with a ``url``) to the JSON body or error of its call."""
    fetched = fetch(requests, transport, partitions)
    return requests.join(fetched, "url", "left")


def fetch_pages(urls: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """Page fetches: only status 200 keeps a body; other statuses and errors give null.

    Rows have the columns of a stored crawl (fetch_id, url, fetched_at,
    http_status, html) plus the error text, so they feed extraction directly.
    """
    pages = fetch(urls, transport, partitions, body_only_on_200=True).withColumnRenamed("body", "html")
    return pages.select(F.xxhash64("url", "fetched_at").alias("fetch_id"), "url", "fetched_at",
                        "http_status", "html", "error")
