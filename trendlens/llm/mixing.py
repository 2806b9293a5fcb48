"""Mix sources to target weights by Pfair scheduling.

Each source's documents are dealt into blocks of a fixed size, and the mixture is a row
of slots of one block each. A source of weight w has its k-th block released at slot
floor((k - 1) / w) and due at slot ceil(k / w); each slot goes to the released block that
is due first. So after any number of slots each source is less than one block away from
its target. Weights are taken exactly, as whole numbers without a common factor. After as
many slots as their sum the schedule repeats: at most one period is worked out, and less
if a source runs dry within it.

No document is dropped or repeated. When a source runs dry, a new phase starts in which
the others share its slots in proportion to their weights; readers who want the target
weights only can stop after phase 0.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import materialize

BLOCK_DOCS = 64
BUCKET_DOCS = 4_000   # documents that one task numbers at a time


def whole_weights(weights: Mapping[str | None, float | Fraction]) -> dict[str | None, int]:
    """Whole numbers without a common factor, in the exact proportion of the weights."""
    exact = {s: _fraction(w) for s, w in weights.items()}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    whole = {s: int(w * scale) for s, w in exact.items()}
    common = math.gcd(*whole.values())
    return {s: w // common for s, w in whole.items()}


def _fraction(weight: float | Fraction) -> Fraction:
    """The weight as written: 0.1 is a tenth, not the binary number next to it."""
    exact = Fraction(weight)
    simple = exact.limit_denominator(1_000_000)
    return simple if isinstance(weight, float) and float(simple) == weight else exact


def first_slots(shares: Mapping[str | None, int], length: int) -> dict[str | None, list[int]]:
    """Each source's slots among the first ``length``: earliest deadline first among released blocks."""
    period = sum(shares.values())
    slots: dict[str | None, list[int]] = {s: [] for s in shares}
    coming = [(0, str(s), s is None, s) for s in shares]   # by release
    heapq.heapify(coming)
    ready: list[tuple] = []                                # by deadline
    for slot in range(length):
        while coming and coming[0][0] <= slot:
            _, *name, s = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(len(slots[s]) + 1) * period // shares[s]), *name, s))
        _, *name, s = heapq.heappop(ready)
        slots[s].append(slot)
        heapq.heappush(coming, (len(slots[s]) * period // shares[s], *name, s))
    return slots


def phases(blocks: Mapping[str | None, int], weights: Mapping[str | None, float | Fraction]) -> list[tuple]:
    """(source, phase, first block, end block, first slot, slots of one period, period) for every phase."""
    left, first, start, out = dict(blocks), dict.fromkeys(blocks, 0), 0, []
    phase = 0
    while left := {s: n for s, n in left.items() if n}:
        shares = whole_weights({s: weights[s] for s in left})
        period = sum(shares.values())
        # a source's last block is due by then, so no later slot of the period is needed
        length = min(period, *(-(-n * period // shares[s]) for s, n in left.items()))
        slots = first_slots(shares, length)
        last = min((n - 1) // shares[s] * period + slots[s][(n - 1) % shares[s]]
                   for s, n in left.items() if (n - 1) % shares[s] < len(slots[s]))
        rounds, rest = divmod(last + 1, period)
        for s in left:
            used = rounds * shares[s] + bisect_left(slots[s], rest)
            if used:
                out.append((s, phase, first[s], first[s] + used, start, slots[s], length))
            first[s] += used
            left[s] -= used
        start, phase = start + last + 1, phase + 1
    return out


def place_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                    block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` with its place in the mixture: phase, block (of its source), slot and position.

    ``weights`` gives each source's target weight, above zero; sources it does not name get
    their mean, and all are equal without it. Rows without a source are a source of their own. The order
    within a source follows a hash of doc_id. Positions are unique and rise with the slot;
    as a source's last block may be short, some are left out. An empty table gives no rows.

    The driver sees one count for each source; documents are numbered in buckets, so a
    source with a third of all documents is dealt to many tasks.
    """
    spark = docs.sparkSession
    key = F.xxhash64("doc_id")
    sizes = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    buckets = max(1, max(sizes.values(), default=0) // BUCKET_DOCS)
    bucket = F.pmod(F.shiftright(key, 8), F.lit(buckets))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(docs.groupBy("source", bucket.alias("_bucket")).count()
                         .select("source", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")),
                         "source-buckets")
    given = {s: _fraction(w) for s, w in (weights or {}).items() if s in sizes}
    usual = sum(given.values()) / len(given) if given else Fraction(1)
    plan = spark.createDataFrame(
        phases({s: -(-n // block_docs) for s, n in sizes.items()}, {s: given.get(s, usual) for s in sizes}),
        "_source string, phase int, _first long, _end long, _slot long, _slots array<int>, _period int")
    in_bucket = Window.partitionBy("source", "_bucket").orderBy(key, "doc_id")
    nth = F.row_number().over(in_bucket) - 1
    placed = (docs.withColumn("_bucket", bucket).withColumn("_nth", nth)
              .join(starts.select(F.col("source").alias("_of"), F.col("_bucket").alias("_in"), "_start"),
                    F.col("source").eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_in")))
              .withColumn("_nth", F.col("_nth") + F.col("_start"))
              .withColumn("block", F.expr(f"_nth div {block_docs}")))
    step = F.col("block") - F.col("_first")
    turn = F.size("_slots")
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") >= F.col("_first"))
                        & (F.col("block") < F.col("_end")))
            .withColumn("slot", F.col("_slot") + F.floor(step / turn) * F.col("_period")
                        + F.get("_slots", (step % turn).cast("int")))
            .withColumn("position", F.col("slot") * block_docs + F.col("_nth") % block_docs)
            .select(*docs.columns, "phase", "block", "slot", "position"))


def mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                block_docs: int = BLOCK_DOCS) -> DataFrame:
    """The same documents in the order of the mixture, each with its slot and position.

    Rows are sorted over partitions and within them; once they are stored and read again,
    only the position tells their order. Columns of those two names are replaced.
    """
    docs = docs.drop("slot", "position")
    spark = docs.sparkSession
    narrow = materialize(place_documents(docs.select("doc_id", "source"), weights, block_docs)
                         .select("doc_id", "source", "slot", "position"), "mixture")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = (narrow.agg(F.max("position")).first()[0] or 0) + 1
    # rows that share a doc_id and source take their places in the order of their texts
    again = narrow.groupBy("doc_id", "source").count().where("count > 1").isEmpty()
    ids = ["doc_id", "source"]
    left, right = docs.select(*docs.columns), narrow
    if not again:
        left = left.withColumn("_copy", F.row_number().over(Window.partitionBy(*ids).orderBy("text")))
        right = right.withColumn("_copy", F.row_number().over(Window.partitionBy(*ids).orderBy("position")))
    right = right.select(*[F.col(c).alias(f"_{c}_") for c in right.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}_")) for c in [*ids, *([] if again else ["_copy"])]]
    placed = left.join(right, same)
    return (placed.repartitionById(parts, F.floor(F.col("_position_") * parts / F.lit(end)).cast("int"))
            .sortWithinPartitions("_position_")
            .select(*docs.columns, F.col("_slot_").alias("slot"), F.col("_position_").alias("position")))
