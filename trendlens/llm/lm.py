"""Score texts with a causal self-attention model over words and subword ids, trained in numpy.

A frequent word is one id; any other word is spelled by its subword ids. The model reads
the ids before a token through one attention layer and predicts the class of the next id. A
word that the training corpus holds has the probability of the class of its first id, times
its share of that class's words. Any other word is spelled id by id, at the share of new
words that the corpus itself leads to expect. Texts are read in overlapping windows: each
window attends to all its ids but scores only those that no earlier window scored, so every
token is scored once, with context from its own text.

Everything is learned from all training texts. Counts of words, and of the company that ids
keep, are summed in Spark; the latter give the ids' embeddings and classes. The attention
layer is then fitted on every text: the corpus is dealt into parts of a fixed size, tasks
train the layer on a part each, and the trained layers are averaged. Results don't depend on
how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.bpe import ChunkCodec
from trendlens.llm.common import Words, row_numbers, slices, sums, texts_of
from trendlens.session import materialize

WIDTH = 16               # of the embedding and the attention head
STARTS, INNER = 40, 24   # classes of ids that start a word (0 is the end of a text), and of others
WINDOW, STRIDE = 32, 24  # ids that a window reads, and that it scores after a text's first window
PART = 65_536            # windows that one copy of the attention layer is trained on, about
COMMON_WORDS = 100_000   # most frequent words, which are one id each; others are spelled, and joined to their counts
_END = 0                 # id of the end of a text; subword ids are shifted by one, then come the frequent words
_TRAINED = ("out", "bias")
_PLACE = np.arange(WINDOW)
_NEARNESS = np.tril(2.0 ** ((_PLACE - _PLACE[:, None]) / WINDOW)).astype(np.float32)   # halves over a window; 0 for later ids


@dataclass
class Attention:
    """One causal attention layer from ids to the class of the next one.

    Ids attend to those that keep like company, and more to near ones than to far ones.
    """

    embed: np.ndarray      # (ids, WIDTH)
    out: np.ndarray        # (2 * WIDTH, STARTS + INNER)
    bias: np.ndarray
    group: np.ndarray      # class of each id
    within: np.ndarray     # log10 share of each subword id within those of its class
    size: np.ndarray       # log10 count of each class in the corpus

    def read(self, ids: np.ndarray) -> tuple:
        """What the layer knows after each id of (windows, WINDOW) ids, and its attention."""
        x = self.embed.take(ids, 0)
        score = _bounded_power((x * np.float32(0.5 * WIDTH ** -0.5)) @ x.transpose(0, 2, 1))
        score *= _NEARNESS[:ids.shape[1], :ids.shape[1]]
        _shares(score.reshape(-1, ids.shape[1]))
        return np.concatenate([x, score @ x], 2), score

    def chances(self, known: np.ndarray) -> np.ndarray:
        """Probabilities of the next id's class."""
        chance = known.reshape(-1, 2 * WIDTH) @ self.out
        chance += self.bias
        return _shares(_bounded_power(chance)).reshape(*known.shape[:-1], len(self.bias))

    def id_scores(self, ids: np.ndarray, start: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted id: log10 probability of its class, and that a word starts there.

        ``start`` gives the place of each text's leading end mark. No window reads ids of
        an earlier text.
        """
        length = np.diff(start, append=len(ids) - 1)
        per_text = 1 + np.maximum(0, -(-(length - WINDOW) // STRIDE))
        text = np.repeat(np.arange(len(start)), per_text)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        begin, end = start[text] + nth * STRIDE, (start + length)[text]
        skipped = np.where(nth > 0, WINDOW - STRIDE, 0)
        padded, step = np.concatenate([ids, np.zeros(WINDOW, ids.dtype)]), np.arange(WINDOW)
        own, starts = np.zeros(len(ids), np.float32), np.zeros(len(ids), np.float32)
        for i in range(0, len(begin), 256):
            at = begin[i:i + 256, None] + step
            fresh = (step >= skipped[i:i + 256, None]) & (at < end[i:i + 256, None])
            fresh[fresh] = wanted[at[fresh] + 1]
            chance, after = self.chances(self.read(padded[at])[0][fresh]), at[fresh] + 1
            own[after] = chance[np.arange(len(after)), self.group[ids[after]]]
            starts[after] = chance[:, :STARTS].sum(1)
        return np.log10(np.maximum(own, 1e-30)), np.log10(np.maximum(starts, 1e-30))


def _bounded_power(x: np.ndarray) -> np.ndarray:
    """2 ** x in place, of values held where sums of float32 neither overflow nor vanish."""
    np.clip(x, -90, 90, out=x)
    return np.exp2(x, out=x)


def _shares(x: np.ndarray) -> np.ndarray:
    """Each row of a matrix divided by its sum, in place."""
    x *= 1 / (x @ np.ones((x.shape[-1], 1), np.float32))
    return x


def company(ids: np.ndarray, start: np.ndarray, starts_word: np.ndarray) -> np.ndarray:
    """(ids, WIDTH + 1): how often each id stands in the texts, and a sketch of what stands around it.

    Each id has fixed random signs. The sketch adds up, over all places of an id, those of the
    next id in one half and those of all ids up to half a window away in the other. The first
    sign isn't random: it tells whether the id goes on with a word. These are whole numbers, so sums over many tasks don't depend on their order.
    """
    half, ends, n_ids = WIDTH // 2, np.append(start[1:], len(ids) - 1), len(starts_word)
    signs = np.random.default_rng(5).integers(0, 2, (n_ids, WIDTH), np.int8) * np.int8(2) - np.int8(1)
    signs[:, 0] = np.where(starts_word, -1, 1)
    first, last = np.repeat(start, ends - start), np.repeat(ends, ends - start)
    of, place = ids[:-1], np.arange(len(ids) - 1)
    running = np.zeros((len(ids) + 1, half), np.int32)
    np.cumsum(signs[:, half:].take(ids, 0), 0, np.int32, running[1:])
    near = running[np.minimum(place + WINDOW // 2, last) + 1] - running[np.maximum(place - WINDOW // 2, first)]
    after = signs[:, :half].take(ids[1:], 0)
    columns = [np.bincount(of, minlength=n_ids), *(np.bincount(of, c, n_ids) for c in (*after.T, *near.T))]
    return np.stack(columns, 1).astype(np.int64)


def new_layer(seen: np.ndarray, starts_word: np.ndarray, spelled: int) -> Attention:
    """An untrained layer whose embeddings and classes come from the ids' summed ``company``.

    ``starts_word`` marks the ids that start a word; the first ``spelled`` ids are subword ids.
    """
    counts, sketch = seen[:, 0].astype(float), seen[:, 1:].astype(float)
    embed = (sketch - counts[:, None] * (sketch.sum(0) / max(counts.sum(), 1))) / (counts + 10)[:, None]
    embed /= np.sqrt(counts @ embed ** 2 / max(counts.sum(), 1)) + 1e-6
    embed = np.clip(embed, -4, 4)
    group, classes = _classes(embed, counts, starts_word), STARTS + INNER
    share = np.bincount(group, counts + 0.1, classes) + 1e-9
    spelling = np.bincount(group[:spelled], counts[:spelled] + 0.1, classes) + 1e-9
    return Attention(embed.astype(np.float32), np.zeros((2 * WIDTH, classes), np.float32),
                     np.log2((share + 1) / (share + 1).sum()).astype(np.float32), group,
                     np.log10((counts + 0.1) / spelling[group]), np.log10(np.maximum(np.bincount(group, counts, classes), 1)))


def _classes(embed: np.ndarray, counts: np.ndarray, starts_word: np.ndarray) -> np.ndarray:
    """Group ids that keep like company, by k-means over their embeddings, weighted by counts.

    Ids that start a word and those that go on with one have classes of their own; the
    last class of each kind takes the ids that the corpus doesn't show.
    """
    group = np.zeros(len(counts), np.int64)
    for kind, first, classes in ((True, 1, STARTS - 1), (False, STARTS, INNER)):
        of = np.flatnonzero(starts_word == kind)
        of = of[of != _END]
        group[of] = first + classes - 1
        shown = of[counts[of] > 0]
        if len(shown) < classes:
            continue
        rows, weight = embed[shown], counts[shown]
        centre = rows[np.argsort(-weight, kind="stable")[:classes - 1]]
        nearest = lambda: (rows @ centre.T - (centre ** 2).sum(1) / 2).argmax(1)
        for _ in range(10):
            near = nearest()
            total = np.bincount(near, weight, len(centre))
            mean = np.stack([np.bincount(near, weight * c, len(centre)) for c in rows.T], 1) / np.maximum(total, 1)[:, None]
            centre = np.where(total[:, None] > 0, mean, centre)
        group[shown] = first + nearest()
    return group


def fit(m: Attention, windows: np.ndarray, least_steps: int = 200, rate: float = 0.02) -> Attention:
    """The layer after training on all of (n, WINDOW + 1) ids by Adam; -1 fills up short windows.

    A small number of windows is gone through as often as ``least_steps`` needs.
    """
    rng, m = np.random.default_rng(1), replace(m, **{p: getattr(m, p).copy() for p in _TRAINED})
    state = {p: [np.zeros_like(getattr(m, p)), np.zeros_like(getattr(m, p))] for p in _TRAINED}
    per_pass = max(1, -(-len(windows) // 256))
    passes = -(-least_steps // per_pass)
    step, steps = 0, passes * per_pass
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), 256):
            step += 1
            batch = windows[order[i:i + 256]]
            target = np.where(batch[:, 1:] < 0, -1, m.group[batch[:, 1:]])
            for name, g in _gradients(m, np.maximum(batch[:, :-1], 0), target).items():
                first, second = state[name]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                pace = rate * (1 - 0.9 * step / steps) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                getattr(m, name)[...] -= (pace * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
    return m


def train_attention(windows: np.ndarray, counts: np.ndarray, starts_word: np.ndarray, least_steps: int = 200) -> Attention:
    """A layer that is built from and fitted on (n, WINDOW + 1) ids alone.

    ``counts`` are the ids' counts, ``starts_word`` marks those that start a word.
    """
    seen = company(np.append(windows.ravel(), _END), np.arange(len(windows)) * (WINDOW + 1), starts_word)
    seen[:, 0] = counts
    return fit(new_layer(seen, starts_word, len(counts)), windows, least_steps)


def _gradients(m: Attention, ids: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean loss over all places whose target isn't -1."""
    known, target = m.read(ids)[0].reshape(-1, 2 * WIDTH), target.ravel()
    d = m.chances(known)
    d[np.arange(len(d)), target] -= 1
    d[target < 0] = 0
    d *= np.float32(np.log(2) / max(1, np.count_nonzero(target >= 0)))
    return {"out": known.T @ d, "bias": np.ones(len(d), np.float32) @ d}


class _Reader:
    """Turns texts into ids: one for each frequent word, subword ids for any other."""

    def __init__(self, definition: str, frequent: np.ndarray) -> None:
        self.codec, self.frequent = ChunkCodec(definition=definition), frequent
        self.spelled = len(self.codec.names) + 1   # ids from here on are frequent words
        self.starts_word = np.array([True, *(self.codec.decode([i]).startswith(" ") for i in range(self.spelled - 1)),
                                     *[True] * len(frequent)])

    def _spell(self, w: Words, which: np.ndarray) -> np.ndarray:
        """Subword ids of some words in a row. The first id of each word, and no other, starts with a space."""
        start, n = w.start[which], (w.end - w.start)[which] + 1
        first = np.cumsum(n) - n
        spaced = w.data[np.repeat(start - 1 - first, n) + np.arange(n.sum())]
        spaced[first] = 32
        text = spaced.tobytes().decode("utf-8", "replace")
        # words that hold other white space could run into their neighbours
        words = [text] if len(text.split()) == len(which) else [" " + t for t in text.split(" ")[1:]]
        return np.array([i for t in words for i in self.codec.encode_word(t)], np.int64) + 1

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, with an end mark before, between and after the texts; the place of each text's
        leading end mark; the hashes of all spelled words, and their texts."""
        w = Words(texts, lower=True)
        word, n = w.hash.view(np.int64), np.ones(len(w.hash), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, word), max(len(self.frequent) - 1, 0))
        other = np.flatnonzero(self.frequent[at] != word) if len(self.frequent) else np.arange(len(word))
        spelled = self._spell(w, other)
        n[other] = np.diff(np.flatnonzero(self.starts_word[spelled]), append=len(spelled))
        first = np.cumsum(n) - n + w.text + 1
        ids = np.full(n.sum() + len(texts) + 1, _END)
        ids[first] = at + self.spelled
        ids[np.repeat(first[other] - np.cumsum(n[other]) + n[other], n[other]) + np.arange(len(spelled))] = spelled
        per_text = np.bincount(w.text, n, len(texts)).astype(np.int64) + 1
        return ids, np.cumsum(per_text) - per_text, word[other], w.text[other]


def _blobs(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary column whose rows are the values between each two edges."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
        None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _ids_of(low: pa.Array, high: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some stored texts as ``_Reader.read`` gives them, and where each text starts."""
    low, high = low.to_pylist(), high.to_pylist()
    ids = np.frombuffer(b"".join(low), np.uint16) + (np.frombuffer(b"".join(high), np.uint8).astype(np.int64) << 16)
    size = np.fromiter(map(len, high), np.int64, len(high))
    return np.append(ids, _END), np.cumsum(size) - size


def count_words(docs: DataFrame) -> DataFrame:
    """(word, c): how often words stand in the training documents.

    ``docs`` has text and held_out. Words are A-Z lower-cased and named by a 64-bit hash,
    the end of a text counts as word 0. Tasks count before they shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(0))
            parts = [np.zeros(len(texts), np.int64), *(Words(texts[a:b], lower=True).hash.view(np.int64) for a, b in slices(texts))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(parts), return_counts=True)], ["word", "c"])

    return docs.where("not held_out").select("text").mapInArrow(run, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def read_documents(docs: DataFrame, definition, frequent) -> DataFrame:
    """(doc_id, held_out, low, high, others): the ids of each text, and the hashes of its spelled words.

    Ids begin with an end mark and are split into their low 16 bits and the rest, which packs well.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(definition.value, frequent.value[0])
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, b in slices(texts):
                ids, start, other, text = reader.read(texts[a:b])
                edges = np.append(start, len(ids) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), _blobs(ids.astype(np.uint16), edges),
                     _blobs((ids >> 16).astype(np.uint8), edges), _blobs(other, np.searchsorted(text, np.arange(b - a + 1)))],
                    ["doc_id", "held_out", "low", "high", "others"])

    return docs.select("doc_id", "text", "held_out").mapInArrow(
        run, "doc_id long, held_out boolean, low binary, high binary, others binary")


def company_of_ids(read: DataFrame, starts_word: np.ndarray) -> np.ndarray:
    """The ``company`` of all ids, summed over all training texts."""
    names, n_ids = [f"s{i}" for i in range(WIDTH + 1)], len(starts_word)
    shared = read.sparkSession.sparkContext.broadcast(starts_word)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_ids, WIDTH + 1), np.int64)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                total += company(*_ids_of(*batch.slice(i, 1000).columns), shared.value)
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["id", *names])

    rows = (read.where("not held_out").select("low", "high").mapInArrow(run, "id long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("id").agg(*(F.sum(n).alias(n) for n in names)).toArrow())   # one row for each id of the vocabulary
    seen = np.zeros((n_ids, WIDTH + 1), np.int64)
    seen[rows["id"].to_numpy()] = np.stack([rows[n].to_numpy() for n in names], 1)
    return seen


def _windows(ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """(n, WINDOW + 1) ids in which each id of each text is the next one once; -1 fills up a text's last window."""
    length = np.diff(start, append=len(ids) - 1)
    per_text = -(-length // WINDOW)
    nth = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at = (np.repeat(start, per_text) + nth * WINDOW)[:, None] + np.arange(WINDOW + 1)
    return np.where(at <= np.repeat(start + length, per_text)[:, None], ids[np.minimum(at, len(ids) - 1)], -1).astype(np.int32)


def fit_on_all(read: DataFrame, layer: Attention, n_windows: int) -> Attention:
    """The mean of copies of the layer that are each trained on one part of all training texts.

    Texts are dealt into parts, and ordered there, by a hash: neither depends on partitions.
    """
    shared = read.sparkSession.sparkContext.broadcast(layer)

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by("key")
        windows = np.concatenate([_windows(*_ids_of(p["low"], p["high"])) for p in part.to_batches(1000)])
        m = fit(shared.value, windows)
        return pa.table({"n": [len(windows)], "out": [m.out.tobytes()], "bias": [m.bias.tobytes()]})

    key = F.xxhash64("doc_id", "low")
    rows = (read.where("not held_out").select(F.pmod(key, F.lit(-(-n_windows // PART) or 1)).alias("part"), key.alias("key"), "low", "high")
            .groupBy("part").applyInArrow(run, "n long, out binary, bias binary").collect())
    if not rows:
        return layer
    mean = lambda name: np.average([np.frombuffer(r[name], np.float32) for r in rows], 0, [r.n for r in rows]).astype(np.float32)
    return replace(layer, out=mean("out").reshape(layer.out.shape), bias=mean("bias"))


def score_documents(docs: DataFrame, tokenizer_path: str, common_words: int = COMMON_WORDS) -> DataFrame:
    """One row per input row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``docs`` has doc_id, text and held_out; the model learns from rows that are not held
    out. base_score is the smoothed unigram log10 probability of the whole text, its end
    counted as a token; score is the model's. Null texts count as empty: only their end is
    scored. Repeated rows get repeated results; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    definition = spark.sparkContext.broadcast(text)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    words = materialize(count_words(docs), "word-counts")
    n_train, v_train, once, end_c = words.agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.count(F.when(F.col("c") == 1, 1)),
        F.coalesce(F.sum(F.when(F.col("word") == 0, F.col("c"))), F.lit(0))).first()
    top = words.where("word != 0").orderBy(F.desc("c"), "word").limit(common_words).toPandas().sort_values("word")
    frequent = spark.sparkContext.broadcast((top["word"].to_numpy(np.int64), top["c"].to_numpy(np.int64)))
    read = materialize(read_documents(docs, definition, frequent), "read-documents", compression="zstd")
    reader = _Reader(text, frequent.value[0])
    seen = company_of_ids(read, reader.starts_word)
    layer = new_layer(seen, reader.starts_word, reader.spelled)
    model = fit_on_all(read, layer, int(seen[:, 0].sum()) // WINDOW + end_c // 2)
    shared = spark.sparkContext.broadcast((model, reader.starts_word, reader.spelled))
    total = n_train + 0.1 * (v_train + 1)
    # words seen once tell how many of the next ones will be new
    new = (once + 1) / (n_train + 2)
    log_new, log_known = float(np.log10(new)), float(np.log10(1 - new)) if new < 1 else -1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model, starts_word, spelled), known, numbers = shared.value, frequent.value[1], row_numbers()
        for rows in (batch.slice(i, 500) for batch in batches for i in range(0, len(batch), 500)):
            n_texts, held = len(rows), np.array(rows.column(1).to_pylist(), bool)
            ids, start = _ids_of(rows.column(2), rows.column(3))
            ends = np.append(start[1:], len(ids) - 1)
            text = np.repeat(np.arange(n_texts), ends - start)
            begins = np.append(starts_word[ids[:-1]], True)   # a word or an end mark
            # every word of a training text is known, so only held-out texts may need spelling
            own, starts = model.id_scores(ids, start, begins | np.append(held[text], True))
            group = model.group[ids]
            context = (own - starts).astype(float)            # of the word's class, as a word starts here
            common = np.flatnonzero(ids >= spelled)
            c, of = known[ids[common] - spelled], text[common]
            base = np.bincount(of, np.log10((c + 0.1) / total), n_texts)
            score = np.bincount(of, context[common] + np.log10(c) - model.size[group[common]] + log_known, n_texts)
            places = np.flatnonzero(begins)
            nth = np.flatnonzero((ids[places] != _END) & (ids[places] < spelled))
            other, after = places[nth], places[nth + 1]       # spelled words, and what follows them
            running = sums(own + model.within[ids])
            spelling = running[after] - running[other] - starts[other] + starts[after] + log_new
            spelling[~held[text[other]]] = 0
            edge = pa.array(np.searchsorted(text[other], np.arange(n_texts + 1)), pa.int32())
            hashes = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.int64)
            rare = [pa.ListArray.from_arrays(edge, pa.array(v)) for v in (
                hashes, (context[other] - model.size[group[other]] + log_known).astype(np.float32), spelling.astype(np.float32))]
            n_common = np.bincount(of, minlength=n_texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(numbers) for _ in range(n_texts)]), rows.column(0), rows.column(1),
                 pa.array(n_common + np.bincount(text[other], minlength=n_texts) + 1), pa.array(n_common + (end_c > 0)),
                 pa.array(base + np.log10((end_c + 0.1) / total)), pa.array(score + context[ends]), *rare],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare", "if_known", "if_new"])

    scored = materialize(read.mapInArrow(run, """row long, doc_id long, held_out boolean, n_tokens long, n_known long,
        base double, score double, rare array<long>, if_known array<float>, if_new array<float>"""), "common-word-scores")
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "if_known", "if_new")).alias("w"))
            .select("row", F.col("w.rare").alias("word"), "w.if_known", "w.if_new").join(words, "word", "left"))
    c = F.coalesce("c", F.lit(0))
    rest = rare.groupBy("row").agg(
        F.count("c").alias("more_known"), F.sum(F.log10((c + 0.1) / F.lit(total))).alias("more_base"),
        F.sum(F.when(c > 0, F.col("if_known") + F.log10(c)).otherwise(F.col("if_new"))).alias("more_score"))
    zero = F.lit(0)
    return scored.drop("rare", "if_known", "if_new").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))
