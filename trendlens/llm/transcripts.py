"""Turn raw chat transcripts into canonical turns with a hidden Markov model.

Each line of a transcript shows features: a speaker marker ("User:", "**Bot**:", "Q:", an
unknown name, or none), its length, whether it asks, and whether it follows a blank line.
Hidden states are a role and whether the line begins that role's turn. Viterbi decoding
finds the likeliest states of a whole transcript, so turns without a marker are recovered
from their neighbours and shape. Turns are then rendered in one format.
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

ROLES = ("system", "user", "assistant")
_STATES = 2 * len(ROLES)      # even: the line begins a turn; odd: it goes on
_NAMES = {name: kind for kind, names in enumerate([
    "system instruction instructions context", "user human question q customer me prompt you",
    "assistant ai bot answer a model agent chatbot"], 1) for name in names.split()}
_MARKER = re.compile(r"\s*(?:\[[\d: .-]+\]\s*)?[*_<\[#]*\s*([^\W\d_][\w-]{0,20})\s*[*_>\]]*\s*:[*_]*\s*")
_TIMED = re.compile(r"\s*\[[\d: .-]+\]")
_SIZES = (5, 10, 2, 2)        # values of each feature


def markers(lines: list[str]) -> list[re.Match | None]:
    """Each line's speaker marker: a known name, one behind a time of day, or one that recurs.

    Any other word before a colon ("Note: ...") is text.
    """
    found = [_MARKER.match(line) for line in lines]
    names = Counter(m[1].lower() for m in found if m)
    return [m if m and (m[1].lower() in _NAMES or names[m[1].lower()] > 1 or _TIMED.match(m[0])) else None for m in found]


def features(lines: list[str]) -> np.ndarray:
    """(lines, 4): marker kind, length class, asks, follows a blank line or nothing."""
    out = np.zeros((len(lines), 4), int)
    for i, (line, m) in enumerate(zip(lines, markers(lines))):
        kind = _NAMES.get(m[1].lower(), 4) if m else 0
        out[i] = (kind, min(9, len(line).bit_length()), line.rstrip().endswith("?"), i == 0 or not lines[i - 1].strip())
    return out


@dataclass(frozen=True)
class TurnModel:
    """Log probabilities: of first states, of the next state, and of each feature's values by state."""

    first: np.ndarray
    step: np.ndarray
    shows: list[np.ndarray]

    def states(self, lines: list[str]) -> list[int]:
        """The likeliest state of each line."""
        seen = features(lines)
        fit = sum(table[:, seen[:, f]] for f, table in enumerate(self.shows)).T
        best, back = self.first + fit[0], np.zeros((len(lines), _STATES), int)
        for i in range(1, len(lines)):
            ways = best[:, None] + self.step
            back[i] = ways.argmax(0)
            best = ways.max(0) + fit[i]
        path = [int(best.argmax())]
        for i in range(len(lines) - 1, 0, -1):
            path.append(int(back[i, path[-1]]))
        return path[::-1]

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """(role, text) of each turn, without its speaker marker. Blank transcripts have none."""
        if not transcript.strip():
            return []
        lines = transcript.split("\n")
        out: list[tuple[str, list[str]]] = []
        for line, m, state in zip(lines, markers(lines), self.states(lines)):
            if state % 2 == 0 or not out:
                out.append((ROLES[state // 2], [line[m.end():] if m else line]))
            else:
                out[-1][1].append(line)
        return [(role, "\n".join(text).strip()) for role, text in out]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in the canonical format: a role header, the text, and an end mark."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def fit(labelled: DataFrame) -> TurnModel:
    """Train on (transcript, line_roles): a role for each line, with ``+`` where a turn begins.

    Tasks count states and features; the driver sees only the model's own few cells.
    """
    shape = (_STATES + 1 + sum(_SIZES), _STATES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for text, roles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = (text or "").split("\n")
                if not roles or len(roles) != len(lines) or any(r is None or r.rstrip("+") not in ROLES for r in roles):
                    continue
                state = np.array([2 * ROLES.index(r.rstrip("+")) + (not r.endswith("+")) for r in roles])
                counts[0, state[0]] += 1
                np.add.at(counts, (1 + state[:-1], state[1:]), 1)
                seen, row = features(lines), 1 + _STATES
                for f, size in enumerate(_SIZES):
                    np.add.at(counts, (row + seen[:, f], state), 1)
                    row += size
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], ["cell", "n"])

    total = np.zeros(shape)
    found = labelled.select("transcript", "line_roles").mapInArrow(run, "cell long, n long")
    for r in found.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        total.ravel()[r.cell] = r.n
    step = total[1:1 + _STATES] + 0.5
    for state in range(_STATES):     # a turn goes on only in its own role
        step[[s for s in range(_STATES) if s // 2 != state // 2], state] *= 1 if state % 2 == 0 else 1e-9
    first = total[0] + 0.5
    first[1::2] *= 1e-9
    shows, row = [], 1 + _STATES
    for size in _SIZES:
        table = total[row:row + size].T + 0.5
        shows.append(np.log(table / table.sum(1, keepdims=True)))
        row += size
    return TurnModel(np.log(first / first.sum()), np.log(step / step.sum(1, keepdims=True)), shows)


def format_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """All columns of ``transcripts`` but its text, with n_turns, roles and the rendered chat.

    One row per input row. Null, empty and blank transcripts have no turns and an empty chat.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in transcripts.columns if c not in ("transcript", "n_turns", "roles", "chat")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [shared.value.turns(t or "") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([len(t) for t in turns], pa.int32()),
                 pa.array([[role for role, _ in t] for t in turns], pa.list_(pa.string())),
                 pa.array([render(t) for t in turns], pa.string())], [*rest, "n_turns", "roles", "chat"])

    kept = transcripts.select("transcript", *rest)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[1:]),
                        "n_turns int, roles array<string>, chat string"])
    return kept.mapInArrow(run, schema)
