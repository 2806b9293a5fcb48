"""Summaries through a caller-supplied model, and attention attribution.

A *model* is any callable ``model(texts, min_length, max_length)`` taking a
pandas Series of input texts and returning a Series of summaries. It runs
inside Arrow-batched pandas UDFs, so a transformer pipeline can be loaded
once per worker and fed whole batches. Input is cut to ``max_input`` words
on the JVM side before it is shipped to Python.

Without a model, summaries are extractive (Luhn 1958): sentences are scored by the
density of the document's frequent words and the best ones are kept, in their original
order, until they have ``min_len`` words; what goes beyond ``max_len`` words is cut off.
A summary needs nothing but its own row, so sentences and words are never shuffled, and no
text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions.text import words

MAX_INPUT = 4096
MIN_LEN = 200
MAX_LEN = 250

Model = Callable[[pd.Series, int, int], pd.Series]

SENTENCE_END = r"(?<=[.!?])\s+"
FREQUENT = 10     # one in so many different words of a text counts as frequent


def unchanged(texts: pd.Series, min_length: int, max_length: int) -> pd.Series:
    """A model that returns its input, for checking what the summaries are made from."""
    return texts


def cut_words(text: Column, max_words: int | None) -> Column:
    """The text unchanged if it has at most ``max_words`` words (or without a limit), else its
    first ``max_words`` words joined by single spaces."""
    if max_words is None:
        return text
    w = words(text)
    return F.when(F.size(w) <= max_words, text).otherwise(F.array_join(F.slice(w, 1, max_words), " "))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once for each row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _frequent_terms(terms: Column) -> Column:
    """The most used tenth of the different terms of over three letters, equal counts by name."""
    long = F.array_sort(F.filter(F.flatten(terms), lambda t: F.length(t) > 3))

    def most_used(t: Column) -> Column:
        starts = F.filter(F.transform(t, lambda term, i: F.when((i == 0) | (term != F.get(t, i - 1)), i)), F.isnotnull)
        return _with(starts, lambda first: F.slice(F.array_sort(F.transform(first, lambda at, k: F.struct(
            (at - F.coalesce(F.get(first, k + 1), F.size(t))).alias("less"), F.get(t, at).alias("term")))),
            1, F.greatest(F.floor(F.size(first) / FREQUENT), F.lit(1)).cast("int")))

    return F.transform(_with(long, most_used), lambda x: x["term"])


def extractive_summary(text: Column, min_len: int = MIN_LEN, max_len: int = MAX_LEN) -> Column:
    """The text's best sentences; a text without a word has an empty summary, a null text a null one.

    Frequent are the most used tenth of a text's words of over three letters. A sentence
    scores its frequent words squared over all its words; equal scores go by position.
    """
    def score(terms: Column, frequent: Column) -> Column:
        hits = F.size(F.filter(terms, lambda t: F.array_contains(frequent, t)))
        return F.when(F.size(terms) > 0, F.pow(hits, F.lit(2)) / F.size(terms)).otherwise(F.lit(0.0))

    def best_first(sentences: Column, terms: Column) -> Column:
        return _with(_frequent_terms(terms), lambda frequent: F.array_sort(F.transform(sentences, lambda s, i: F.struct(
            (F.lit(0.0) - score(F.get(terms, i), frequent)).alias("less"), i.alias("i"), F.size(words(s)).alias("n")))))

    def chosen(ranked: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.array().cast("array<int>").alias("kept"))
        return F.aggregate(ranked, start, lambda acc, x: F.when(acc["n"] < min_len, F.struct(
            (acc["n"] + x["n"]).alias("n"), F.array_append(acc["kept"], x["i"]).alias("kept"))).otherwise(acc),
            lambda acc: F.array_sort(acc["kept"]))

    def summary(sentences: Column) -> Column:
        terms = F.transform(sentences, lambda s: F.regexp_extract_all(F.lower(s), F.lit(r"(?U)\w+"), F.lit(0)))
        kept = _with(terms, lambda t: chosen(best_first(sentences, t)))
        return F.array_join(F.transform(kept, lambda i: F.get(sentences, i)), " ")

    sentences = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(r"(?U)\S"))
    return _with(_with(sentences, summary), lambda joined: cut_words(joined, max_len))


def summarize_articles(articles: DataFrame, text_col: str = "input_text", model: Model | None = None,
                       max_input: int | None = MAX_INPUT, min_len: int = MIN_LEN, max_len: int = MAX_LEN) -> DataFrame:
    """Add ``summary`` for each row's text: by ``model`` in Arrow batches, or extractive without one.

    A null text has a null summary, an empty one an empty one.
    """
    text = cut_words(F.col(text_col), max_input)
    if model is not None:
        @F.pandas_udf(T.StringType())
        def summarize(batch: pd.Series) -> pd.Series:
            return model(batch, min_len, max_len)

        return articles.withColumn("summary", summarize(text))
    return articles.withColumn("summary", extractive_summary(text, min_len, max_len))


def ordered_list(rank_col: str, value_col: str) -> Column:
    """Aggregate: the group's values as an array in rank order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rank_col), F.col(value_col))))
    return F.transform(ordered, lambda x: x[value_col])


def join_in_order(rank_col: str, text_col: str, between: str = "\n") -> Column:
    """Aggregate: the group's texts joined in rank order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rank_col), F.col(text_col))))
    return F.array_join(F.transform(ordered, lambda x: x[text_col]), between)


def summarize_topics(summaries: DataFrame, key: str = "request_id", rank_col: str = "article_rank",
                     model: Model | None = None, **limits) -> DataFrame:
    """Per key: article summaries joined in rank order, then summarised again."""
    joined = summaries.groupBy(key).agg(join_in_order(rank_col, "summary").alias("joined"))
    return summarize_articles(joined, "joined", model, **limits).select(key, "joined", F.col("summary").alias("page_summary"))


# ---------------------------------------------------------------------------
# Attention attribution

def token_attribution(weights: DataFrame) -> DataFrame:
    """Mean weight per document position over layers and heads, scaled by the doc's largest mean."""
    means = (weights.groupBy("doc_id", "pos")
             .agg(F.min("token").alias("token"), F.avg("weight").alias("mean_weight")))
    top = F.max("mean_weight").over(Window.partitionBy("doc_id"))
    return means.select("doc_id", "pos", "token", "mean_weight",
                        F.try_divide(F.col("mean_weight"), top).alias("attribution"))


def top_attributed_tokens(attributed: DataFrame, k: int = 5) -> DataFrame:
    """The k most-attended positions per document (all-null positions left out)."""
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.col("mean_weight").desc(),
                                                                   F.col("pos").asc()))
    return (attributed.where(F.col("mean_weight").isNotNull())
            .withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("doc_id", "rank", "pos", "token", "attribution"))
