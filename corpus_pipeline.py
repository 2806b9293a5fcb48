"""From raw documents to a token stream: five stages, each over all that the last one kept.

Each stage takes (spark, docs, sf_dir), docs having the columns of the documents table,
and is written as a table that the next one reads. Mixing adds each document's slot and
position, by which the token table can be read in the order of the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import bpe, exact_dedup, mixing, simhash, toxicity
from trendlens.llm.common import keep_rows
from trendlens.llm.queries import vocabulary_path
from trendlens.session import materialize
from trendlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity model, trained on the labelled ones, rejects."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return keep_rows(docs, exact_dedup.duplicate_groups)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of linked SimHash fingerprints: three words, two bits."""
    return keep_rows(docs, lambda texts: simhash.near_duplicates(texts).select(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives the documents their places in a mixture in which all sources weigh the same."""
    return mixing.mixed_order(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token ids, slot and position of every document."""
    return bpe.encode_documents(docs, vocabulary_path(), also=["slot", "position"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
