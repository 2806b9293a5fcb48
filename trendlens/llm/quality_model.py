"""A text quality classifier on learned subword embeddings.

Every word, pair of neighbouring words and run of two to four bytes has a vector, found by
its hash. A document is the average of its vectors, and a softmax layer on top tells good
text from bad. Vectors and layer are trained together by stochastic gradient descent.

A pair's hash is that of its words' difference, so a word that follows itself has the same
vector whichever word it is, and repetition is learned from a few examples. Since the layer
is linear, a trained model collapses into one number for each vector, and a text of any
length is scored at a fixed cost per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.common import Words, slices, texts_of

BUCKETS = 1 << 15          # vectors that all words, pairs and byte runs share
DIMENSIONS = 16
RUNS = (2, 3, 4)           # bytes in a run
MAX_TRAINING_DOCS = 2000   # labelled documents of each label that the model is fitted on
EPOCHS = 6
LEARNING_RATE = 0.5
SCORE_CUT = 0.3            # a document is predicted good from this score on
SCHEMA = "doc_id long, score double, predicted int"


def _bucket(keys: np.ndarray, kind: int) -> np.ndarray:
    """The vector of each key; ``kind`` keeps the keys of words, pairs and runs apart."""
    mixed = (keys + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, pairs and runs in turn: the text of each one and its vector's number."""
    w = Words(texts)
    yield w.text, _bucket(w.hash, 1)
    same = w.text[1:] == w.text[:-1]
    yield w.text[1:][same], _bucket((w.hash[1:] ^ w.hash[:-1])[same], 2)
    # white space ends a run: it may stand at either side of one, never inside
    data = np.where(w.white, np.uint8(32), w.data).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(w.begin))
    places, numbers = [text[:0]], [text[:0]]
    for n in RUNS:
        starts = len(data) - n + 1
        if starts < 1:
            continue
        key, broken = np.zeros(starts, np.uint64), w.white[:starts] & w.white[n - 1:]
        for k in range(n):
            key = key << np.uint64(8) | data[k:k + starts]
            if 0 < k < n - 1:
                broken = broken | w.white[k:k + starts]
        keep = ~broken & (text[:starts] == text[n - 1:])
        places.append(text[:starts][keep])
        numbers.append(_bucket(key[keep], 2 + n))
    yield np.concatenate(places), np.concatenate(numbers)


def document_vectors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the numbers of its vectors and their shares in its average."""
    kinds = []
    for text, number in features(texts):
        total = np.bincount(text, minlength=len(texts))
        kinds.append((number[np.argsort(text, kind="stable")], total, np.cumsum(total)))
    for i in range(len(texts)):
        share = np.zeros(BUCKETS)
        for number, total, end in kinds:
            share += np.bincount(number[end[i] - total[i]:end[i]], minlength=BUCKETS) / (3 * max(total[i], 1))
        used = np.flatnonzero(share)
        yield used.astype(np.uint16), share[used].astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """weights: what each vector adds to the evidence for good text; bias: evidence without any."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The softmax share of good text, 0 to 1; 0 for texts without a word."""
        evidence, some = np.full(len(texts), self.bias), np.zeros(len(texts), bool)
        for text, number in features(texts):
            total = np.bincount(text, minlength=len(texts))
            evidence += np.bincount(text, self.weights[number], len(texts)) / (3 * np.maximum(total, 1))
            some |= total > 0
        return np.where(some, 1 / (1 + np.exp(-np.clip(evidence, -40, 40))), 0.0)


def fit(docs: list[tuple[np.ndarray, np.ndarray]], good: list[int], seed: int = 7) -> QualityModel:
    """Train on documents given as :func:`document_vectors`. With one label only, all texts get its side."""
    labels = np.array(good, int)
    if not len(labels) or labels.min() == labels.max():
        return QualityModel(np.zeros(BUCKETS), 4.0 if len(labels) and labels.max() else -4.0)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(docs), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(docs)):
            used, share = docs[i]
            rate = np.float32(LEARNING_RATE * (1 - done / steps))
            done += 1
            mean = share @ vectors[used]
            odds = mean @ layer + bias
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            back = layer @ wrong
            layer -= rate * np.outer(mean, wrong)
            bias -= rate * wrong
            # a vector's step is its share of the average, scaled so that long texts move as far as short ones
            vectors[used] -= (rate / np.float32(share @ share)) * np.outer(share, back)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(float), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Fit on at most ``max_docs`` documents of each label, taken by a hash of their ids.

    Tasks turn the whole texts into vector numbers and shares; only these reach the
    driver, at most ``BUCKETS`` of each a document, however long it is.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == k).orderBy(order, "doc_id").limit(max_docs) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = texts_of(batch.column(1))
            for a, b in slices(whole):
                pairs = [(u.tobytes(), s.tobytes()) for u, s in document_vectors(whole[a:b])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a),
                     pa.array([u for u, _ in pairs], pa.binary()), pa.array([s for _, s in pairs], pa.binary())],
                    ["doc_id", "quality", "used", "share"])

    rows = (texts.select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int"))
            .mapInArrow(run, "doc_id long, quality int, used binary, share binary").collect())
    rows = sorted((r for r in rows if r.used), key=lambda r: (r.doc_id, r.quality, r.used))
    return fit([(np.frombuffer(r.used, np.uint16), np.frombuffer(r.share, np.float32)) for r in rows],
               [r.quality for r in rows])


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per input row: doc_id, score (0 to 1) and predicted (1 from a score of 0.3 on).

    Whole texts are scored. Null, empty and blank texts score 0. Repeated rows give repeated
    results, other columns play no part, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            scores = [shared.value.score(texts[a:b]) for a, b in slices(texts)]
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= SCORE_CUT).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
