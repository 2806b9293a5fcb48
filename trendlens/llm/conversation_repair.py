"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and
an assistant's turn. Rows may be kept, given another role or deleted, and empty turns may be
inserted; of all cheapest repairs, the one whose edits read first in ASCII order is taken.

What may follow depends only on the last turn's role, so a repair is a path over four
states. It is found by divide and conquer (Hirschberg): costs are carried forward to the
middle of the rows and backward from their end, four numbers each; where the two meet,
the cheapest state is fixed and both halves are solved alike. No table of all rows and
states is kept. Blocks of a long conversation are summed up as four by four costs, the
states between blocks are found over these, and then each block is solved by its own task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.session import materialize

BLOCK_BITS = 16    # a block holds at most 2^16 different rows
DELETE, CHANGE, CUT_SHORT = 4, 3, 3     # costs: delete; insert or give a role; keep a truncated text
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_TURN = (USER, USER, ASSISTANT, USER)    # the turn that can follow each state, other than a system turn
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
_BLANK, _ENDED = r"\A[\x20\x09-\x0D]*\z", r"[.!?][\x20\x09-\x0D]*\z"


@dataclass(frozen=True, eq=False)
class Step:
    """What one row, or a whole block, costs from each state to each state.

    moves[a][b]: the cost, and what orders the cheapest edits from a to the several b.
    """

    moves: tuple[tuple[tuple[float, str | int], ...], ...]


def _row_step(kind: str) -> Step:
    """The edits of one row, with the turns inserted before it.

    kind: the role's initial, or x for other roles; a capital for a truncated text; d for
    rows that must go. Three inserted turns lead no further than one.
    """
    moves = []
    for start in range(4):
        best, at = [(inf, "")] * 4, start
        for inserted in range(3):
            edits = [("D", at, DELETE)]
            if kind != "d":
                short = CUT_SHORT * kind.isupper()
                edits.append(("R", NEXT_TURN[at], CHANGE + short))
                edits += [("K", to, short) for before, to in KEPT[kind.lower()].items() if before == at]
            for letter, to, cost in edits:
                best[to] = min(best[to], (CHANGE * inserted + cost, "I" * inserted + letter))
            at = NEXT_TURN[at]
        moves.append(tuple(best))
    return Step(tuple(moves))


ROW_STEPS = {kind: _row_step(kind) for kind in "suaxSUAXd"}
_NEVER = ((inf, ""),) * 3
# turns inserted after the last row, so that the conversation ends with an assistant's or is empty
END = Step((((0, ""), *_NEVER), ((2 * CHANGE, "II"), *_NEVER), ((CHANGE, "I"), *_NEVER), ((0, ""), *_NEVER)))


def _from(state: int) -> tuple[tuple[float, int], ...]:
    return tuple((0, 0) if s == state else (inf, 0) for s in range(4))


@lru_cache(maxsize=1 << 16)
def ahead(costs: tuple[tuple[float, int], ...], step: Step) -> tuple[tuple[tuple[float, int], ...], float]:
    """Costs and order of the cheapest edits to each state, one step further, and the least cost taken off.

    Edits to different states never start alike to their end, so those that come first
    after some rows also come first after all.
    """
    found = [min((costs[a][0] + step.moves[a][b][0], costs[a][1], step.moves[a][b][1]) for a in range(4)
                 if costs[a][0] < inf) for b in range(4)]
    least = min(f[0] for f in found)
    order = {f[1:]: n for n, f in enumerate(sorted((f for f in found if f[0] < inf), key=lambda f: f[1:]))}
    return tuple((f[0] - least, order.get(f[1:], 0) if f[0] < inf else 0) for f in found), least


@lru_cache(maxsize=1 << 16)
def back(costs: tuple[float, ...], step: Step) -> tuple[float, ...]:
    """Costs from each state to the end, one step earlier, less the lowest."""
    found = [min(step.moves[a][b][0] + costs[b] for b in range(4)) for a in range(4)]
    return tuple(f - min(found) for f in found)


def states_between(steps: Sequence[Step], first: int, last: int) -> list[int]:
    """The states before, between and after the steps on the cheapest path, first in order among equals."""
    states = [first] + [last] * len(steps)
    todo = [(0, len(steps))]
    while todo:
        low, high = todo.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        before = _from(states[low])
        for step in steps[low:middle]:
            before, _ = ahead(before, step)
        after = tuple(0 if s == states[high] else inf for s in range(4))
        for step in reversed(steps[middle:high]):
            after = back(after, step)
        states[middle] = min(range(4), key=lambda s: (before[s][0] + after[s], before[s][1]))
        todo += [(low, middle), (middle, high)]
    return states


def _block_step(kinds: str) -> list[tuple[list[float], list[int]]]:
    """A block's rows as one step: for each first state, costs and order of the edits to each last one."""
    out = []
    for first in range(4):
        costs, total = _from(first), 0
        for kind in kinds:
            costs, less = ahead(costs, ROW_STEPS[kind])
            total += less
        out.append(([c + total for c, _ in costs], [n for _, n in costs]))
    return out


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [_block_step(kinds) for kinds in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([[float(c) for s in b for c in s[0]] for b in sums], pa.list_(pa.float64())),
             pa.array([[n for s in b for n in s[1]] for b in sums], pa.list_(pa.int32()))], ["conv_id", "at", "costs", "places"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation's blocks in order: the states that they start and end with."""
    for batch in batches:
        rows = []
        for blocks in batch.column(0).to_pylist():
            steps = [Step(tuple(tuple(zip(b["costs"][i:i + 4], b["places"][i:i + 4])) for i in range(0, 16, 4))) for b in blocks]
            states = states_between([*steps, END], START, START)
            rows += [(b["at"], states[n], states[n + 1], n == len(blocks) - 1) for n, b in enumerate(blocks)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 4, [pa.int64(), pa.int32(), pa.int32(), pa.bool_()])], ["at", "first", "last", "ends"])


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's edits, and the turns that they leave: place of a row, turn within that place, role if not its own."""
    for batch in batches:
        audits, costs, turns = [], [], []
        for row in batch.to_pylist():
            steps = [ROW_STEPS[k] for k in row["kinds"]]
            states = states_between(steps, row["first"], row["last"])
            chosen = [s.moves[a][b] for s, a, b in zip(steps, states, states[1:])]
            edits = [letters for _, letters in chosen]
            more, tail = END.moves[row["last"]][START] if row["ends"] else (0, "")
            left = []
            for seq, letters, at in zip([*row["seqs"], row["seqs"][-1]], [*edits, tail], states):
                for letter in letters:
                    if letter != "D":
                        at = NEXT_TURN[at] if letter != "K" else at
                        left.append({"seq": seq, "nth": len(left), "role": None if letter == "K" else ROLES[at],
                                     "inserted": letter == "I"})
            # copies of a row are deleted right after it
            audits.append("".join(e + "D" * (n - 1) for e, n in zip(edits, row["copies"])) + tail)
            costs.append(int(sum(c for c, _ in chosen) + more + DELETE * sum(n - 1 for n in row["copies"])))
            turns.append(left)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("at"), pa.array(audits, pa.string()), pa.array(costs, pa.int64()), pa.array(turns, pa.list_(pa.struct(
                [("seq", pa.int64()), ("nth", pa.int32()), ("role", pa.string()), ("inserted", pa.bool_())])))],
            ["conv_id", "at", "audit", "cost", "turns"])


def _text_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, which arrive in order; only the running digest is held."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns[:3])):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digest_rows(done)
    if digest is not None:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv_id", "repaired_sha256"])


def _clashes(initials: Column, step: int = 1) -> Column:
    """How many neighbours in a string of initials can't follow each other; every ``step``-th pair counts."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(initials) - 1, F.lit(1)), F.lit(step)),
                        lambda i: F.substring(initials, i, F.lit(2)))
    return F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin(*SOUND_PAIRS))).cast("long")


class Repair:
    """The repair of a table of turns (conv_id, turn, role, text).

    Rows of a conversation are taken by turn (nulls first), then role, then text. Nulls in
    role and text count as empty, a null conv_id as a conversation of its own; other columns
    play no part, and an empty table gives no rows. Blank rows and those whose role and text
    came before must go. Rows whose text lacks a closing mark may stay at a cost.
    """

    def __init__(self, turns: DataFrame) -> None:
        self.rows = turns.select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.unhex(F.sha2("text", 256)))
        # Copies become one row with a count, and the order is that of the texts' first characters,
        # so that whole texts need not be sorted.
        order = ["conv_id", "turn", "role", "opening", "key"]
        narrow = (self.rows.select("*", F.substring("text", 1, 64).alias("opening"), F.col("text").rlike(_BLANK).alias("blank"),
                                   (~F.col("text").rlike(_ENDED)).alias("short"))
                  .groupBy(*order, "blank", "short").agg(F.count("*").alias("copies")))
        self.ordered = materialize(narrow.repartitionByRange(*order).sortWithinPartitions(*order)
                                   .withColumn("seq", F.monotonically_increasing_id()).drop("opening"), "ordered-turns")
        first = (self.ordered.where("not blank").groupBy("conv_id", "role", "key").agg(F.min("seq").alias("seq"))
                 .select("seq", F.lit(True).alias("new")))
        initial = F.substring("role", 1, 1)
        kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
        marked = self.ordered.join(first, "seq", "left").withColumn("new", F.coalesce("new", F.lit(False)))
        marked = marked.select(
            "*", initial.alias("initial"),
            F.when(~F.col("new"), "d").when(F.col("short"), F.upper(kind)).otherwise(kind).alias("kind"))
        rows = F.sort_array(F.collect_list(F.struct("seq", "kind", "copies", "initial")))
        self.blocks = materialize(
            marked.groupBy("conv_id", F.shiftright("seq", BLOCK_BITS).alias("block"))
            .agg(rows.alias("r"), *self._counts()).select(
                "conv_id", F.col("r")[0].seq.alias("at"), F.array_join("r.kind", "").alias("kinds"), F.col("r.seq").alias("seqs"),
                F.col("r.copies").alias("copies"), F.col("r.initial").alias("initials"), "blank", "duplicate", "truncated"),
            "turn-blocks")
        sums = self.blocks.select("conv_id", "at", "kinds").mapInArrow(
            _sum_up, "conv_id long, at long, costs array<double>, places array<int>")
        routes = (sums.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "costs", "places"))).alias("blocks"))
                  .select("blocks").mapInArrow(_join_blocks, "at long, first int, last int, ends boolean"))
        self.edits = materialize(
            self.blocks.select("conv_id", "at", "kinds", "seqs", "copies").join(routes, "at").mapInArrow(
                _edit_rows, "conv_id long, at long, audit string, cost long, "
                            "turns array<struct<seq:long,nth:int,role:string,inserted:boolean>>"),
            "turn-edits")

    @staticmethod
    def _counts() -> list:
        later = F.col("copies") - F.col("new").cast("int")    # all copies but the first to be seen
        return [F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
                F.sum(F.when(F.col("blank"), 0).otherwise(later)).alias("duplicate"),
                F.count_if(F.col("new") & F.col("short")).alias("truncated")]

    def turns(self) -> DataFrame:
        """The repaired conversations: conv_id, seq, nth, role, text; in order of seq and nth within each conv_id."""
        left = self.edits.select("conv_id", F.explode("turns").alias("t")).select("conv_id", "t.*")
        place = F.to_json(F.struct("conv_id", "turn", "role")).alias("place")     # unlike the columns, never null
        own = left.where("not inserted").select("seq", "nth", F.col("role").alias("new_role")).join(
            self.ordered.select("seq", "key", place, "conv_id", "role"), "seq")
        # one text for each row that stays: copies are merged where they are read
        texts = self.rows.groupBy(place, "key").agg(F.first("text").alias("text"))
        kept = own.join(texts, ["place", "key"]).select(
            "conv_id", "seq", "nth", F.coalesce("new_role", "role").alias("role"), "text")
        return kept.unionByName(left.where("inserted").select("conv_id", "seq", "nth", "role", F.lit("").alias("text")))

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """One row per conversation: faults found, cost, edits and digest of the repaired text.

        gaps: missing turn numbers; blank, duplicate, truncated: rows by their first fault;
        illegal: neighbouring roles that can't follow each other; audit: the initials of keep,
        rerole, delete and insert in order; repaired_sha256: of the ``role:text`` lines.
        ``conversations`` names conversations (conv_id) that get a row even without any turn.
        """
        digests = (self.turns().repartition("conv_id").sortWithinPartitions("conv_id", "seq", "nth")
                   .select("conv_id", "role", "text").mapInArrow(_text_digests, "conv_id long, repaired_sha256 string"))
        gaps = (self.ordered.where("turn is not null").groupBy("conv_id", "turn").agg(F.lit(1))
                .groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps")))
        initials = F.array_join(F.transform("initials", lambda i: F.when(i == "", " ").otherwise(i)), "")
        copies = F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c - 1)
        faults = self.blocks.select("conv_id", "blank", "duplicate", "truncated", (_clashes(initials) + copies).alias("illegal"),
                                    F.struct("at", F.concat(F.left(initials, F.lit(1)), F.right(initials, F.lit(1))).alias("ends")).alias("edge"))
        edits = self.edits.select("conv_id", "cost", F.struct("at", "audit").alias("edit"))
        parts = [edits, gaps, digests]
        if conversations is not None:
            parts.append(conversations.select(F.col("conv_id").cast("long")))
        for part in parts:
            faults = faults.unionByName(part, allowMissingColumns=True)
        count = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
        in_order = lambda name, field: F.array_join(F.sort_array(F.collect_list(name)).getField(field), "")
        found = faults.groupBy("conv_id").agg(
            *map(count, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]), in_order("edge", "ends").alias("ends"),
            in_order("edit", "audit").alias("audit"), F.max("repaired_sha256").alias("sha256"))
        # where two blocks meet, the last role of one is followed by the first of the next
        between = _clashes(F.substring("ends", 2, 1 << 30), step=2)
        return found.select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + between).alias("illegal"), "cost", "audit",
            F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
