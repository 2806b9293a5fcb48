"""Byte-pair encoding with content-defined chunk reuse.

Texts are cut where a rolling hash of the last bytes hits a pattern, so a passage that
many documents share falls into the same chunks wherever it stands, and each is encoded
once. A cut may split a word. The joins are repaired: what stands around a cut, from the
last point in one chunk to the first in the next where the tokenizer is sure to split, is
put together and encoded anew; where a chunk has no such point, the repair goes on into
the next chunk. So ids are exactly those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlens.llm.common import BYTE_VALUES, texts_of

WINDOW = 16            # bytes that the rolling hash sees
MEAN_CHUNK = 1024      # bytes between cuts, on average
MAX_CACHED = 20_000    # chunks that a task keeps; then it starts afresh
_SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# a space between two ASCII characters that are not white space always starts a new token
_SURE = re.compile(r"(?<=[!-~]) (?=[!-~])")

# White space so long that the splitting pattern would run out of stack on it.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class ChunkCodec:
    """Encodes and decodes with the byte-level BPE vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, path: str | None = None, definition: str | None = None) -> None:
        if definition is None:
            with open(path, encoding="utf-8") as f:
                definition = f.read()
        spec = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_of()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self._bpe = tiktoken.Encoding("chunks", pat_str=_SPLITS, mergeable_ranks=ranks, special_tokens={})
        self._marks = re.compile("|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) or "(?!)")
        pieces = [b""] * (max([*ranks.values(), *self.special.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            pieces[i] = token
        self._pieces, self.names = pieces, [str(i) for i in range(len(pieces))]
        self._chunks: dict[str, tuple] = {}

    def _encode_words(self, text: str) -> list[int]:
        """Token ids of text without special tokens.

        The pattern takes a run of white space as one piece, but leaves its last character to
        what follows; long runs are cut out here by the same rule.
        """
        out, at = [], 0
        for m in _LONG_SPACE.finditer(text):
            end = m.end() - (m.end() < len(text))
            out += self._bpe.encode_ordinary(text[at:m.start()])
            out += self._bpe._encode_single_piece(text[m.start():end])
            at = end
        return out + self._bpe.encode_ordinary(text[at:])

    def cuts(self, data: bytes) -> list[int]:
        """Byte offsets at which the rolling hash cuts a text, always between characters."""
        if len(data) <= 2 * WINDOW:
            return []
        b = np.frombuffer(data, np.uint8)
        run = np.cumsum(BYTE_VALUES[b])
        rolling = (run[WINDOW:] - run[:-WINDOW]) * np.uint64(0x9E3779B97F4A7C15)
        hit = np.flatnonzero(rolling < np.uint64((1 << 64) // MEAN_CHUNK)) + WINDOW
        return hit[(b[hit] & 0xC0) != 0x80].tolist()

    def _parts(self, chunk: str) -> tuple[str, list[int], str] | None:
        """A chunk's head, the ids between its first and last sure split, and its tail."""
        if chunk in self._chunks:
            return self._chunks[chunk]
        first, found = _SURE.search(chunk), None
        if first:
            last = chunk.rfind(" ")
            while not _SURE.match(chunk, last):
                last = chunk.rfind(" ", 0, last)
            found = (chunk[:first.start()], self._encode_words(chunk[first.start():last]), chunk[last:])
        if len(self._chunks) >= MAX_CACHED:
            self._chunks.clear()
        self._chunks[chunk] = found
        return found

    def _encode_plain(self, text: str) -> list[int]:
        data, out, open_end, at = text.encode("utf-8"), [], "", 0
        for end in [*self.cuts(data), len(data)]:
            chunk, at = data[at:end].decode("utf-8"), end
            parts = self._parts(chunk)
            if parts is None:
                open_end += chunk
            else:
                out += self._encode_words(open_end + parts[0])
                out += parts[1]
                open_end = parts[2]
        return out + self._encode_words(open_end)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text. The strings of special tokens become those tokens."""
        out, at = [], 0
        for m in self._marks.finditer(text):
            out += [*self._encode_plain(text[at:m.start()]), self.special[m[0]]]
            at = m.end()
        return out + self._encode_plain(text[at:])

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a single word, read as ordinary text."""
        return self._encode_words(word)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included."""
        return b"".join(map(self._pieces.__getitem__, ids)).decode("utf-8", "replace")


def _definition(docs: DataFrame, path: str):
    """The tokenizer's file, read once and sent to the tasks; a vocabulary has a fixed size."""
    with open(path, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer_path: str, also: Sequence[str] = ()) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text; null and empty texts have none.

    The columns that ``also`` names are passed on.
    """
    shared = _definition(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(definition=shared.value)
        for batch in batches:
            ids = [codec.encode(t.decode("utf-8")) for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), *batch.columns[2:]],
                                             ["doc_id", "ids", *also])

    schema = StructType.fromDDL("doc_id long, ids array<int>")
    return docs.select(F.col("doc_id").cast("long"), "text", *also).mapInArrow(
        run, StructType([*schema, *docs.select(*also).schema]))


def decode_documents(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, text) of (doc_id, ids); null ids give an empty text."""
    shared = _definition(tokens, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(definition=shared.value)
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each whole text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are of the ids in decimal, joined by commas, and of the decoded text. One
    row per input row, repeated rows included; null counts as empty.
    """
    shared = _definition(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, sha = ChunkCodec(definition=shared.value), hashlib.sha256
        name = codec.names.__getitem__
        for batch in batches:
            out = []
            for text in texts_of(batch.column(1)):
                ids = codec.encode(text.decode("utf-8"))
                out.append((len(ids), sha(",".join(map(name, ids)).encode()).hexdigest(),
                            sha(codec.decode(ids).encode()).hexdigest()))
            n, coded, decoded = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
