"""Near duplicates: SimHash fingerprints, linked through a vantage-point tree.

A document's fingerprint keeps the bits that are set in over half the hashes of its word
shingles, so similar documents differ in few bits. To find all fingerprints within a
small distance of each other, a vantage-point tree deals them to shards: at each level
they are parted by their Hamming distance to a vantage point. By the triangle inequality
two fingerprints that differ in r bits lie at most r apart in that distance, so those
just beyond the border are put on both sides, and each linked pair meets in some shard.
Shards are searched exactly, and links are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.common import salted_left_join, texts_of
from trendlens.operators.graph import component_labels
from trendlens.session import materialize

SHINGLE = 3
MAX_BITS = 2
SHARD_ROWS = 4_000   # fingerprints that a shard of the tree should hold
LEAF = 256            # fingerprints that are compared directly
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The majority bits of the XXH64 hashes of a text's word shingles, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(g), SEED) for g in grams], ">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp): each row's fingerprint as a signed long; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle) for t in texts_of(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _vantage(level: int) -> int:
    """A fixed vantage point for each level of the tree."""
    return xxhash.xxh64_intdigest(b"vantage", level) - (1 << 63)


def _descend(shards: Column, sides: Column) -> Column:
    return F.flatten(F.transform(shards, lambda s: F.transform(sides, lambda side: s * 2 + side)))


def _shards(marks: DataFrame, max_bits: int, shard_rows: int) -> DataFrame:
    """(shard, fp): the tree's leaves. All nodes of a level share its vantage point and border."""
    n = marks.count()
    levels = max(0, int(np.ceil(np.log2(max(n, 1) / shard_rows))))
    if not levels:
        return marks.select(F.lit(0).cast("long").alias("shard"), "fp")
    away = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(_vantage(k)))) for k in range(levels)]
    borders = marks.agg(*[F.percentile_approx(a, 0.5).alias(f"b{k}") for k, a in enumerate(away)]).first()
    shard = F.array(F.lit(0).cast("long"))
    for a, border in zip(away, borders):
        sides = (F.when(a <= border, F.array(F.lit(0)))
                 .when(a > border + max_bits, F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1))))
        shard = _descend(shard, sides)
    return marks.select(F.explode(shard).alias("shard"), "fp")


def _by_meeting_point(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of a crowd within 2 bits, in proportion to its size.

    Two fingerprints are within 2 bits just if one flip or none takes both to one point,
    so each is linked to the first that reaches a point with it.
    """
    flips = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
    points, origin = (fps[:, None] ^ flips).ravel(), np.repeat(fps, 65)
    order = np.argsort(points, kind="stable")
    points, origin = points[order], origin[order]
    new = np.ones(len(points), bool)
    new[1:] = points[1:] != points[:-1]
    return origin, origin[np.maximum.accumulate(np.where(new, np.arange(len(points)), 0))]


def _by_rows(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within max_bits, a block of rows against all at a time."""
    for i in range(0, len(fps), LEAF):
        a, b = np.nonzero(np.bitwise_count(fps[i:i + LEAF, None] ^ fps) <= max_bits)
        yield fps[i + a], fps[b]


def link_shard(fps: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join every pair within max_bits, by a vantage-point tree over one shard."""
    todo = [fps]
    while todo:
        part = todo.pop()
        if len(part) <= LEAF:
            yield from _by_rows(part, max_bits)
            continue
        away = np.bitwise_count(part ^ part[len(part) // 2]).astype(int)
        border = int(np.median(away))
        near, far = part[away <= border + max_bits], part[away > border]
        if max(len(near), len(far)) <= 0.9 * len(part):
            todo += [near, far]
        elif max_bits == 2:
            yield _by_meeting_point(part)
        else:
            yield from _by_rows(part, max_bits)


def _forest(links: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[list[int], list[int]]:
    """At most one link a fingerprint, with the same components."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        apart = a != b
        for x, y in zip(a[apart].tolist(), b[apart].tolist()):
            x, y = find(x), find(y)
            if x != y:
                root[max(x, y)] = min(x, y)
    return [x for x in root if find(x) != x], [find(x) for x in root if find(x) != x]


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(src, dst): links between the distinct values of ``fp`` whose components are those of all pairs within max_bits."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _forest(link_shard(rows["fp"].to_numpy().view(np.uint64), max_bits))
        return pd.DataFrame({"src": np.array(a, np.uint64).view(np.int64), "dst": np.array(b, np.uint64).view(np.int64)})

    return _shards(marks, max_bits, shard_rows).groupBy("shard").applyInPandas(search, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that can be reached over links of at most
    ``max_bits`` differing bits. Texts without words have fingerprint zero and are linked
    like any other. Rows without a doc_id take part, but name no component unless all its
    rows lack one. An empty table gives no rows.
    """
    rows = materialize(fingerprints(docs, shingle), "fingerprints")
    marks = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")), "distinct-fingerprints")
    links = component_labels(fingerprint_links(marks.select("fp"), max_bits))
    joined = marks.join(links.withColumnRenamed("id", "fp"), "fp", "left")
    linked = joined.where(F.col("label").isNotNull())
    smallest = linked.groupBy("label").agg(F.min("least").alias("component_id"))
    # only fingerprints of several documents need a look-up; others are their own component
    groups = (linked.join(smallest, "label").select("fp", "component_id")
              .unionByName(joined.where("label is null and n > 1").select("fp", F.col("least").alias("component_id"))))
    return salted_left_join(rows, groups, ["fp"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
