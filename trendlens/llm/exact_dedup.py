"""Exact duplicates by deterministic block naming.

Every text, without its white space, is cut into blocks of a fixed size. Equal blocks
get one integer name: they are sorted together and take the number of their first
occurrence. Then adjacent pairs of names are named the same way, again and again, until
each document is one name. Names come from comparing whole blocks and whole pairs, never
from hashes, so two texts share their last name only if they are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.common import row_numbers, salted_left_join, texts_of
from trendlens.session import scratch_path

BLOCK_BYTES = 16384
_WHITE = b" \t\n\v\f\r"
_BLOCKS = """row long, doc_id long, position int, blocks int, code_points int, text_sha256 string,
number long, same_as long, block binary"""


def _cut(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = row_numbers()
        for batch in batches:
            seen: dict[bytes, int] = {}
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                points = len(text.decode("utf-8", "replace"))
                bare = text.translate(None, _WHITE)
                digest = hashlib.sha256(bare).hexdigest()
                cuts = range(0, max(len(bare), 1), block_bytes)
                row = None
                for position, at in enumerate(cuts):
                    number, block = next(numbers), bare[at:at + block_bytes]
                    row = number if row is None else row
                    first = seen.setdefault(block, number)
                    out.append((row, doc_id, position, len(cuts), points, digest if not position else None,
                                number, first, block if first == number else None))
            if out:
                columns = list(zip(*out))
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string(),
                         pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["row", "doc_id", "position", "blocks", "code_points", "text_sha256",
                     "number", "same_as", "block"])
    return run


def identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row's doc_id, code_points, text_sha256 and identity (level, name), equal for equal texts.

    The blocks are stored once in the work folder, a block that repeats within a batch
    only once, so a group of copies is thinned out before its blocks are sorted.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "block-names")
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(block_bytes), _BLOCKS)
     .write.option("compression", "zstd").parquet(f"{base}/blocks"))
    blocks = spark.read.parquet(f"{base}/blocks")
    equal = Window.partitionBy("block").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    names = (blocks.where(F.col("block").isNotNull())
             .select(F.col("number").alias("same_as"), F.first("number").over(equal).alias("name")))
    rows = blocks.select("row", "doc_id", "position", "blocks", "code_points", "text_sha256", "same_as")
    rows.join(names, "same_as").drop("same_as").write.parquet(f"{base}/level-0")
    named = spark.read.parquet(f"{base}/level-0")
    docs_of = named.where("position = 0").select("row", "doc_id", "code_points", "text_sha256")
    done = named.where("blocks = 1").select("row", F.lit(0).alias("level"), "name")
    parts = named.where("blocks > 1").select("row", "position", "blocks", "name")
    level = 0
    while not parts.isEmpty():
        level += 1
        pairs = (parts.groupBy("row", F.expr("position div 2").cast("int").alias("position"),
                               F.expr("(blocks + 1) div 2").cast("int").alias("blocks"))
                 .agg(F.min(F.when(F.col("position") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.min(F.when(F.col("position") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
                 .withColumn("number", F.col("row") + F.col("position")))
        first = pairs.groupBy("left", "right").agg(F.min("number").alias("name"))
        (salted_left_join(pairs.drop("number"), first, ["left", "right"])
         .select("row", "position", "blocks", "name").write.parquet(f"{base}/level-{level}"))
        parts = spark.read.parquet(f"{base}/level-{level}")
        done = done.unionByName(parts.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        parts = parts.where("blocks > 1")
    return docs_of.join(done, "row")


def duplicate_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are the same without white space; null counts as empty.
    Of equal texts the one with the most characters stays, then the one with the smallest
    doc_id (rows without an id come last; of fully equal rows, one stays). An empty table
    gives no rows, and other columns are not read.
    """
    rows = identities(docs, block_bytes)
    order = F.struct(-F.col("code_points"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = (rows.groupBy("level", "name")
              .agg(F.count("*").alias("size"), F.min(order).alias("best"))
              .where("size > 1")
              .select("level", "name", "size", F.col("best.doc_id").alias("best_id"), F.col("best.row").alias("best_row")))
    return salted_left_join(rows, groups, ["level", "name"]).select(
        "doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("best_row"), F.lit(True)).alias("kept"), "text_sha256")
