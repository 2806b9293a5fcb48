"""Quality rules on repetition: how much of a text stands inside repeated passages.

Rolling hashes over words, lines and characters find every n-gram that occurs more than
once in its text, for several n at a time, over all texts of a batch in numpy. A text is
rejected when repeated n-grams or lines cover too many of its characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.common import Words, mixed, powers, repeated, slices, sums, texts_of

# Words in an n-gram, and the share of word characters that repeated ones may cover.
NGRAM_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
LINE_LIMIT = 0.30        # share of word characters in repeated lines
MARK_LIMIT = 0.10        # share of characters in repeated three-character runs of marks
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30  # of words in repeated windows of BASE_WINDOW words
BASE_WINDOW = 8
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), [c for c in range(128) if not chr(c).isalnum()])
SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
n_repeat_words long, base_failed boolean, kept boolean"""


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks positions that lie in a window of n from one of the starts."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + n, -1)
    return np.cumsum(edge[:-1]) > 0


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts and the verdict of each text; see :func:`judge_documents`."""
    w, n_texts = Words(texts), len(texts)
    own = mixed(np.arange(1, n_texts + 1, dtype=np.uint64))   # keeps equal passages of two texts apart
    letter = (w.data & 0xC0) != 0x80
    chars = sums((letter & ~w.white).astype(np.int64))
    length = chars[w.end] - chars[w.start]
    count = lambda of, values=None: np.bincount(of, values, n_texts)
    n_words, word_chars = count(w.text), count(w.text, length)

    breaks = np.flatnonzero(w.data == 10)
    line_start = np.concatenate([[0], breaks[:-1] + 1])
    line_chars = chars[breaks] - chars[line_start]
    full = line_chars > 0
    line_text = np.searchsorted(w.begin, line_start[full], "right") - 1
    key = w.span_hash(line_start[full], breaks[full]) ^ own[line_text]
    twice = repeated(key)
    _, first = np.unique(key[twice], return_index=True)
    again = np.flatnonzero(twice)
    later = np.delete(again, first) if len(again) else again
    dup_lines = count(line_text[later])
    bad = count(line_text[later], line_chars[full][later]) > LINE_LIMIT * word_chars

    place = powers(len(w.hash) + 1)
    running = sums(mixed(w.hash ^ own[w.text]) * place[:len(w.hash)])
    back = powers(len(w.hash) + 1, True)
    candidates, repeat_words = np.arange(len(w.hash)), np.zeros(n_texts)
    for n in sorted({*NGRAM_LIMITS, BASE_WINDOW}):
        # a repeated n-gram starts with a repeated shorter one, so few are left to look at
        candidates = candidates[candidates + n <= len(w.hash)]
        candidates = candidates[w.text[candidates + n - 1] == w.text[candidates]]
        grams = mixed((running[candidates + n] - running[candidates]) * back[candidates])
        candidates = candidates[repeated(grams)]
        inside = _covered(candidates, n, len(w.hash))
        if n == BASE_WINDOW:
            repeat_words = count(w.text[inside])
        if n in NGRAM_LIMITS:
            bad |= count(w.text[inside], length[inside]) > NGRAM_LIMITS[n] * word_chars

    mark = _MARK[w.data]
    runs = np.flatnonzero(mark[:-2] & mark[1:-1] & mark[2:] & ~(w.white[:-2] & w.white[1:-1] & w.white[2:]))
    run_text = np.searchsorted(w.begin, runs, "right") - 1
    run = w.data[runs].astype(np.uint64) << np.uint64(16) | w.data[runs + 1].astype(np.uint64) << np.uint64(8) | w.data[runs + 2]
    marked = _covered(runs[repeated(mixed(run ^ own[run_text]))], 3, len(w.data))
    bad |= w.per_text(marked) > MARK_LIMIT * w.per_text(letter)

    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": w.per_text(_SYMBOL[w.data]),
            "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "base_failed": failed, "kept": ~failed & ~bad}


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per input row: word, symbol and repetition counts of the whole text, and verdicts.

    n_dup_lines counts lines with a word that equal an earlier one; n_repeat_words the
    words in eight-word windows that occur more than once. base_failed: under 20 words, or
    over 30% of them repeated. kept: neither that, nor too many characters inside repeated
    n-grams, lines or runs of marks. Null texts count as empty and fail; an empty table
    gives no rows.
    """
    names = [f.split()[0] for f in SCHEMA.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, b in slices(texts):
                found = measure(texts[a:b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a),
                     *(pa.array(v if v.dtype == bool else v.astype(np.int64)) for v in found.values())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
