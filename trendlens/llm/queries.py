"""The text operators as jobs over stored tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import (bpe, exact_dedup, html_extract, lm, mixing, quality, quality_model, simhash, toxicity,
                           url_filter)
from trendlens.sources.tables import read_table


# Address prefixes that are judged by hand, and whether they are blocked.
URL_RULES = [
    ("org/", False),
    ("example.org/es/", True),
    ("example.org/en/1", True),
    ("com/fr/", False),
    ("com/de/", True),
]


def _bucket(parts: int):
    """Which of ``parts`` folds a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by path template."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether it passes."""
    return quality.judge_documents(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints over three words, linked at two differing bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return html_extract.extract_pages(read_table(spark, tables_dir, "pages"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine folds of ten."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (_bucket(10) == 0).alias("held_out"))
    return lm.score_documents(docs, vocabulary_path())


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of each document, encoded and decoded again."""
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), vocabulary_path())


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a mixture in which all sources weigh the same."""
    return mixing.place_documents(read_table(spark, tables_dir, "documents").select("doc_id", "source"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds of five."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(_bucket(5) != 0))
    return toxicity.score_documents(docs, model).select(
        "doc_id", (_bucket(5) == 0).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds of five."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality_model.train(docs, labels.where(_bucket(5) != 0))
    return quality_model.score_documents(docs, model).select(
        "doc_id", (_bucket(5) == 0).alias("held_out"), "score", "predicted")
