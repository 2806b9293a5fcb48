"""The stored article corpus: one row per URL, updated by each run.

    version=N    the whole corpus after the N-th update; readers take the newest

A version appears whole, so readers never see half an update. A run that brings nothing new
adds no version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import materialize
from trendlens.sources.folders import names, write_whole

COLUMNS = ["url", "title", "content", "topics", "published_at", "fetched_at", "fetch_id"]


def _newest(spark: SparkSession, store: str) -> int:
    return max((int(n.partition("=")[2]) for n in names(spark, store)), default=0)


def read_corpus(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/version={_newest(spark, store)}").select(*COLUMNS)


def update_corpus(articles: DataFrame, store: str) -> None:
    """Merge articles into the corpus at ``store``.

    Of a URL's pages the latest fetch stays; its topics are joined, and its earliest date counts.
    """
    spark = articles.sparkSession
    last = _newest(spark, store)
    articles = articles.select(*COLUMNS)
    old = read_corpus(spark, store) if last else articles.limit(0)
    page = F.max_by(F.struct("title", "content", "fetched_at", "fetch_id"), F.struct("fetched_at", "fetch_id"))
    topics = F.array_sort(F.array_distinct(F.flatten(F.collect_list("topics"))))
    merged = (old.unionByName(articles).groupBy("url")
              .agg(page.alias("p"), topics.alias("topics"), F.min("published_at").alias("published_at"))
              .select("url", "p.title", "p.content", "topics", "published_at", "p.fetched_at", "p.fetch_id"))
    merged = materialize(merged, "merged-corpus")
    if not last or not merged.exceptAll(old).isEmpty():
        write_whole(spark, f"{store}/version={last + 1}", lambda folder: merged.write.parquet(folder))
