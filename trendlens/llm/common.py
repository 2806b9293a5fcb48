"""Helpers that the text operators share: Arrow columns, joins on hot keys, words in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import materialize

SLICE_BYTES = 1 << 20
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_rng = np.random.default_rng(2024)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def salted_left_join(rows: DataFrame, groups: DataFrame, key: list[str], salts: int = 16) -> DataFrame:
    """Left-join ``groups`` (one row a key) onto ``rows`` when one key may hold a third of the rows.

    Each row goes to one of ``salts`` copies of its group, so a hot key is dealt to many tasks.
    """
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    return dealt.join(copies, [*key, "_salt"], "left").drop("_salt")


def texts_of(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as empty."""
    return [b if b is not None else b"" for b in column.cast(pa.binary()).to_pylist()]


def row_numbers() -> Iterator[int]:
    """Numbers that are unique among all rows that one job's tasks read."""
    n = TaskContext.get().partitionId() << 36
    while True:
        yield n
        n += 1


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes; a longer text stands alone."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


_powers: dict[str, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of an odd base modulo 2^64, or of its inverse."""
    name = "inverse" if inverse else "base"
    if name not in _powers or len(_powers[name]) < n:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        np.cumprod(steps, out=steps)
        if n > 4 * SLICE_BYTES:
            return steps
        _powers[name] = steps
    return _powers[name][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def sums(values: np.ndarray) -> np.ndarray:
    """Running sums with a leading zero."""
    out = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=out[1:])
    return out


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of some texts, as arrays.

    data: all bytes, each text followed by a newline; begin: where texts start;
    start, end, text: of each word; hash: a 64-bit rolling hash of its bytes.
    """

    def __init__(self, texts: list[bytes], lower: bool = False) -> None:
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.data = _LOWER[data] if lower else data
        self.begin = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.white = _WHITE[data]
        edge = np.diff(self.white.view(np.int8), prepend=np.int8(1))
        self.start, self.end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        self.text = np.searchsorted(self.begin, self.start, "right") - 1
        self.running = sums(BYTE_VALUES[self.data] * powers(len(data)))
        self.hash = self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans: equal bytes give equal hashes wherever they stand."""
        return mixed((self.running[end] - self.running[start]) * powers(len(self.data), True)[start])

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        return np.add.reduceat(mask, self.begin[:-1], dtype=np.int64)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur twice or more. Only those that share a bucket are sorted."""
    out = np.zeros(len(keys), bool)
    if len(keys) < 2:
        return out
    bits = max(8, int(len(keys)).bit_length() + 2)
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    near = np.flatnonzero(np.bincount(bucket, minlength=1 << bits)[bucket] > 1)
    order = near[np.argsort(keys[near], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def keep_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns.

    ``judge`` takes (doc_id, text) and returns (doc_id, kept), one row for each. Where an id
    is missing or stands on several rows, ids can't carry the verdicts: the rows are then
    stored with a number of their own, and judged and kept by that.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        dropped = judge(docs.select("doc_id", "text")).where(~F.col("kept")).select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    numbered = materialize(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("n")),
                           "numbered-documents")
    dropped = judge(numbered.select(F.col("n").alias("doc_id"), "row.text")).where(~F.col("kept")).select(F.col("doc_id").alias("n"))
    return numbered.join(dropped, "n", "left_anti").select("row.*")
