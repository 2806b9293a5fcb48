"""Toxicity scores from a gapped-subsequence string kernel.

Insults hide behind inserted characters ("i.d.i-o_t", "i d i o t") and word endings, so
words are compared by the letters they share in order, gaps allowed: the kernel of two
words sums, over each triple of letters that both contain in that order, the product
of their weights, which fall with the stretch a triple spans. A support vector machine
is trained on the Nystroem features of that kernel, against landmark words. Because its
kernel is a sum over letter triples, the trained machine collapses into one weight for
each triple, and a whole text is scored in numpy at a fixed cost per letter.

Sentences inherit their document's label. In those of toxic documents, the
witnesses are words far more frequent there than in clean ones; every word of a clean
document is a counter-example, and each training pass adds those it misjudged most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.common import slices, texts_of

SPAN = 6          # letters that a triple may stretch over
DECAY = 0.6       # weight lost with each letter of that stretch
LETTERS = 32      # a-z, and five classes of other letters
MAX_TRAINING_DOCS = 2000   # labelled documents of each label that the machine is fitted on
LANDMARKS = 600
ROUNDS = 6         # training passes, each with the clean words that the last one misjudged most
SCHEMA = "doc_id long, score double, predicted int"

_PAIRS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]


def _letter_codes() -> np.ndarray:
    """0 for white space, 255 for what is skipped, else the letter's class from 1."""
    codes = np.full(0x10000, 255, np.uint8)
    for c in range(0x10000):
        ch = chr(c)
        if ch in " \t\n\r\v\f":
            codes[c] = 0
        elif ch.isalpha():
            low = ch.lower()[0]
            codes[c] = ord(low) - 96 if "a" <= low <= "z" else 27 + c % 5
    return codes


_codes = np.zeros(0, np.uint8)


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter classes of all texts, the word of each letter, and the text of each word.

    Characters that are no letters are skipped inside a word. Single letters in a row
    count as one word, so that a spaced-out insult is read as written.
    """
    global _codes
    if not len(_codes):
        _codes = _letter_codes()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _codes[np.minimum(points, 0xFFFF)]
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])
    at = np.flatnonzero((codes != 255) & (codes != 0))
    gaps = np.cumsum(codes == 0)[at]
    word = np.cumsum(np.diff(gaps, prepend=-1) != 0) - 1
    text = np.searchsorted(begin, at, "right") - 1
    if not len(at):
        return codes[:0], word, text
    first = np.flatnonzero(np.diff(word, prepend=-1))
    size, of = np.diff(first, append=len(at)), text[first]
    joined = np.zeros(len(first), bool)
    joined[1:] = (size[1:] == 1) & (size[:-1] == 1) & (of[1:] == of[:-1])
    word = (np.cumsum(~joined) - 1)[word]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return codes[at], word, text[first]


def _length_norm(sizes: np.ndarray) -> np.ndarray:
    """The kernel norm of a word of that many distinct letters."""
    total = np.zeros(len(sizes))
    for _, j in _PAIRS:
        total += np.maximum(0, sizes - j) * DECAY ** (2 * (j + 1))
    return np.sqrt(np.maximum(total, DECAY ** 6))


def word_margins(codes: np.ndarray, word: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each word, the sum of its letter triples' weights, by its length's norm."""
    if not len(codes):
        return np.zeros(0)
    pad = np.zeros(SPAN, np.int32)
    third = np.concatenate([codes.astype(np.int32), pad])
    second, start = third * LETTERS, codes.astype(np.int32) * LETTERS * LETTERS
    words = np.concatenate([word, pad - 1])
    n, total = len(codes), np.zeros(len(codes), np.float32)
    for j in range(2, SPAN):
        inside = words[j:j + n] == word
        part = np.zeros(n, np.float32)
        for i in range(1, j):
            part += weights[start + second[i:i + n] + third[j:j + n]]
        total += part * inside * np.float32(DECAY ** (j + 1))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return np.add.reduceat(total, first) / _length_norm(np.diff(first, append=n))


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' letter triples: of which word, which triple, and its weight by the word's norm."""
    codes, word, of = letters_of(words)
    codes, norm = codes.astype(np.int64), _length_norm(np.bincount(of[word], minlength=len(words)))
    parts = []
    for i, j in _PAIRS:
        at = np.flatnonzero(word[j:] == word[:-j])
        owner = of[word[at]]
        parts.append((owner, (codes[at] * LETTERS + codes[at + i]) * LETTERS + codes[at + j],
                      DECAY ** (j + 1) / norm[owner]))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _features(words: list[str], column: np.ndarray) -> np.ndarray:
    """Each word's weights for the letter triples that have a column."""
    out = np.zeros((len(words), column.max() + 1))
    owner, triple, weight = _triples(words)
    has = column[triple] >= 0
    np.add.at(out, (owner[has], column[triple[has]]), weight[has])
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """weights: of each letter triple; slope and offset turn a text's highest margin into a score."""

    weights: np.ndarray
    slope: float
    offset: float

    def highest(self, texts: list[str]) -> np.ndarray:
        """The highest word margin of each text; -1 where a text has no word."""
        codes, word, of = letters_of(texts)
        top = np.full(len(texts), -1.0)
        np.maximum.at(top, of, word_margins(codes, word, self.weights))
        return top

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts) + self.offset, -40, 40)))


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 40) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss.

    Newton's method: each step solves for the rows that are within the margin.
    """
    w, inside = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(steps):
        left, right = np.eye(len(w)), np.zeros(len(w))
        for i in range(0, len(x), 2000):
            near = x[i:i + 2000][inside[i:i + 2000]].astype(float)
            scaled = near * cost[i:i + 2000][inside[i:i + 2000], None]
            left += scaled.T @ near
            right += scaled.T @ y[i:i + 2000][inside[i:i + 2000]]
        w = np.linalg.solve(left, right)
        now = y * (x @ w.astype(np.float32)) < 1
        if (now == inside).all():
            break
        inside = now
    return w


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Train on whole labelled texts. With one label only, every text gets that label's side."""
    labels = np.array(toxic, int)
    if not len(labels) or labels.min() == labels.max():
        sure = 4.0 if len(labels) and labels.max() else -4.0
        return ToxicityModel(np.zeros(LETTERS ** 3, np.float32), 0.0, sure)
    seen = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        words = {w if w.isalpha() else re.sub(r"[\W\d_]+", "", w) for w in set(text.lower().split())} - {""}
        seen[label].update(words)
    n_clean, n_toxic = np.bincount(labels, minlength=2)
    telling = {w: n / n_toxic - 3 * seen[0][w] / n_clean for w, n in seen[1].items()
               if len(w) > 2 and n / n_toxic > max(4 * (seen[0][w] + 1) / n_clean, 0.004)}
    bad = sorted(telling, key=lambda w: (-telling[w], w))[:2000]
    clean = [w for w, _ in sorted(seen[0].items(), key=lambda p: (-p[1], p[0])) if len(w) > 2]
    every = sorted(set(clean) | set(bad))
    rivals, weights, bias = clean[:1000] + clean[1000::max(1, len(clean) // 3000)], np.zeros(LETTERS ** 3, np.float32), 0.0
    for _ in range(ROUNDS if bad else 0):
        # only triples of insults can speak for one, so the kernel is taken over these
        column = np.full(LETTERS ** 3, -1)
        used = np.unique(_triples(bad)[1])
        column[used] = np.arange(len(used))
        marks = _features(bad[:LANDMARKS // 2] + rivals[::-1][:LANDMARKS // 2], column)
        value, vector = np.linalg.eigh(marks @ marks.T)
        keep = value > 1e-5 * value.max()
        project = marks.T @ (vector[:, keep] / np.sqrt(value[keep]))   # triples to Nystroem features
        told = np.array([min(seen[1][w], 100) for w in bad] + [100] * len(rivals), float)
        words = bad + rivals
        x = np.ones((len(words), project.shape[1] + 1), np.float32)
        for i in range(0, len(words), 1000):
            x[i:i + 1000, :-1] = _features(words[i:i + 1000], column) @ project
        solved = _svm(x, np.repeat([1.0, -1.0], [len(bad), len(rivals)]), told)
        weights[:] = 0
        weights[used], bias = project @ solved[:-1], solved[-1]
        margin = np.zeros(len(every))
        for i in range(0, len(every), 20_000):
            codes, word, of = letters_of(every[i:i + 20_000])
            margin[i + of] = word_margins(codes, word, weights) + bias
        by_word = dict(zip(every, margin))
        # the clean words judged worst join the rivals
        taken = set(rivals)
        rivals += [w for w in sorted(clean, key=by_word.get, reverse=True)[:2000] if w not in taken and by_word[w] > -1]
    model = ToxicityModel(weights, 1.0, 0.0)
    top = np.concatenate([model.highest(texts[i:i + 16]) for i in range(0, len(texts), 16)])
    cut = _best_cut(top, labels)
    spread = max(np.abs(top - cut).mean(), 1e-3)
    return ToxicityModel(weights, float(4 / spread), float(-4 * cut / spread))


def _best_cut(top: np.ndarray, labels: np.ndarray) -> float:
    """The margin that splits the labels with the fewest errors, amid its gap."""
    order = np.argsort(top, kind="stable")
    x, y = top[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum(1 - y[::-1])[::-1], [0]])
    ends = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
    best = np.flatnonzero(errors == errors.min())
    k = best[np.argmax(ends[best + 1] - ends[best])]
    return float((ends[k] + ends[k + 1]) / 2)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Fit on at most ``max_docs`` documents of each label, taken by a hash of their ids."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(max_docs) for k in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").collect())
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text))
    return fit([r.text for r in rows], [r.toxic for r in rows])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per input row: doc_id, score (0 to 1) and predicted (1 from a score of 0.5 on).

    Whole texts are scored. Null and empty texts get the score of a text without any word.
    Repeated rows give repeated results; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            scores = [shared.value.score([t.decode("utf-8", "replace") for t in texts[a:b]])
                      for a, b in slices(texts)]
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text is not predicted toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(at))
            for a, b in slices(texts):
                score = shared.value.score([t.decode("utf-8", "replace") for t in texts[a:b]])
                yield batch.slice(a, b - a).filter(pa.array(score < 0.5))

    return docs.mapInArrow(run, docs.schema)
