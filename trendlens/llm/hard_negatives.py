"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Each anchor asks for the best rows within a window of scores, over all rows. Anchors form a
spanning tree of short edges. A row's score at an anchor differs from that at its parent by
at most the edge's length times the row's norm, so going down the tree most scores are only
bounded; those whose bounds overlap a window that they could still enter are computed.

Anchors and rows are dealt into groups of bounded size, and each task compares one group of
anchors with one of rows. A task hands on only the best few rows of each window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import materialize

ANCHORS_EACH = 4096        # anchors in one tree
ROWS_EACH = 1 << 16        # rows that a task compares with a tree
SCORES_AT_ONCE = 1 << 19   # scores that a step looks at; later steps profit from the best rows of earlier ones
MOST_TASKS = 20_000
LOWEST, HIGHEST = -(1 << 62), 1 << 62
ANCHOR_FIELDS = [("anchor_id", pa.int64()), ("anchor_label", pa.int64()), ("vector", pa.list_(pa.int64())), ("tree", pa.int64()),
                 ("node", pa.int32()), ("parent", pa.int32()), ("edge", pa.float64())]
ANCHOR_SCHEMA = "anchor_id long, anchor_label long, vector array<long>, tree long, node int, parent int, edge double"


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; shorter ones are filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy().astype(int)
    flat = np.concatenate([c.flatten().to_numpy() for c in column.chunks] or [np.zeros(0, np.int64)])
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order in which rows join the shortest tree, each one's parent as a place in that order, and their distance."""
    n, points = len(vectors), vectors.astype(float)
    near, parent = np.full(n, np.inf), np.zeros(n, int)
    order, parents, edges, left = np.zeros(n, int), np.zeros(n, int), np.zeros(n), np.ones(n, bool)
    at = 0
    for k in range(n):
        order[k], parents[k], edges[k] = at, parent[at], near[at] if k else 0.0
        left[at] = False
        away = np.sqrt(((points - points[at]) ** 2).sum(1))
        closer = left & (away < near)
        near[closer], parent[closer] = away[closer], k
        at = int(np.argmin(np.where(left, near, np.inf)))
    return order, parents, edges


def _with_tree(anchors: pa.Table) -> pa.Table:
    order, parent, edge = spanning_tree(_matrix(anchors["vector"]))
    own = anchors.take(pa.array(order))
    columns = [own[name] for name in ("anchor_id", "anchor_label", "vector", "tree")]
    return pa.table([*columns, pa.array(np.arange(len(order)), pa.int32()), pa.array(parent, pa.int32()), pa.array(edge)],
                    pa.schema(ANCHOR_FIELDS))


def _first(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of (window, score, id) triples, the k with the highest scores of each window, then smallest ids; each once."""
    order = np.lexsort((found[2], -found[1], found[0]))
    window, score, row = (f[order] for f in found)
    new = np.ones(len(window), bool)
    new[1:] = (window[1:] != window[:-1]) | (score[1:] != score[:-1]) | (row[1:] != row[:-1])
    window, score, row = window[new], score[new], row[new]
    place = np.arange(len(window)) - np.searchsorted(window, window)
    return [f[place < k] for f in (window, score, row)]


def search(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same_label: bool, k: int) -> tuple[list[np.ndarray], int]:
    """The best k rows of each anchor's windows, and how many scores were computed.

    anchors: id, label, vector, parent and edge, parents first, and low and high with one column for
    each window; rows: id, label, vector. Windows are numbered through, row by row of ``low``.
    """
    vectors, points = anchors["vector"], rows["vector"]
    most = float(np.abs(vectors).max(initial=0)) * float(np.abs(points).max(initial=0)) * max(vectors.shape[1], 1)
    exact = float if most < 2 ** 53 else np.int64     # whole numbers stay exact in either
    vectors, points = vectors.astype(exact), points.astype(exact)
    norms = np.sqrt((points.astype(float) ** 2).sum(1)) * (1 + 1e-9)
    low, high, windows = anchors["low"].astype(exact), anchors["high"], anchors["low"].shape[1]
    depth = np.zeros(len(vectors), int)
    for node in range(1, len(vectors)):
        depth[node] = depth[anchors["parent"][node]] + 1
    levels = [np.flatnonzero(depth == d) for d in range(depth.max(initial=-1) + 1)]
    best, computed = [np.zeros(0, np.int64)] * 3, 0
    step = max(1, SCORES_AT_ONCE // max(1, len(vectors)))
    for start in range(0, len(points), step):
        part = slice(start, start + step)
        least, greatest = np.zeros((2, len(points[part]), len(vectors)))
        found = [best]
        for level in levels:
            if level[0]:
                parent = anchors["parent"][level]
                apart = norms[part, None] * anchors["edge"][level] + 1e-9 * most + 1
                below, above = least[:, parent] - apart, greatest[:, parent] + apart
            else:
                below, above = np.full((2, len(points[part]), 1), [[[-np.inf]], [[np.inf]]])
            fits = (rows["label"][part, None] == anchors["label"][level]) == same_label
            fits &= rows["id"][part, None] != anchors["id"][level]
            near = fits & (above >= low[level].min(1)) & (below <= high[level].max(1))
            near |= level[0] == 0      # the root's scores are all computed, for its children's bounds
            some = np.flatnonzero(near.any(1))
            scores = points[part][some] @ vectors[level].T
            at, node = np.nonzero(near[some])
            score = scores[at, node]
            below[some[at], node] = above[some[at], node] = score
            least[:, level], greatest[:, level] = below, above
            computed += len(score)
            keep = fits[some[at], node]
            at, node, score = some[at[keep]], level[node[keep]], score[keep]
            for w in range(windows):
                inside = (score >= low[node, w]) & (score <= high[node, w])
                found.append([node[inside] * windows + w, score[inside].astype(np.int64), rows["id"][part][at[inside]]])
        best = _first([np.concatenate(f) for f in zip(*found)], k)
        # a full window takes only rows that score at least as high as its last one
        last = np.flatnonzero(np.diff(best[0], append=-1) != 0)
        full = last[last - np.searchsorted(best[0], best[0][last]) == k - 1]
        low[best[0][full] // windows, best[0][full] % windows] = best[1][full]
    return best, computed


def _compare(same_label: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        names, windows = np.zeros(0, np.int64), 1
        if len(anchors) and len(rows):
            anchors = anchors.sort_by("node")
            points = _matrix(rows["vector"])
            vectors = _matrix(anchors["vector"], points.shape[1])
            points = np.pad(points, ((0, 0), (0, vectors.shape[1] - points.shape[1])))
            low = _matrix(anchors["low"])
            names, windows = anchors["anchor_id"].to_numpy(), low.shape[1]
            found, _ = search(
                {"id": names, "label": anchors["anchor_label"].to_numpy(), "vector": vectors, "parent": anchors["parent"].to_numpy(),
                 "edge": anchors["edge"].to_numpy(), "low": low, "high": _matrix(anchors["high"])},
                {"id": rows["vec_id"].to_numpy(), "label": rows["label"].to_numpy(), "vector": points}, same_label, k)
        window, score, row = found
        return pa.table({"anchor_id": names[window // windows], "window": window % windows, "score": score, "vec_id": row})

    return run


def best_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the k best rows in each of the anchors' windows.

    anchors: the columns of ANCHOR_SCHEMA and the arrays low and high, a pair for each
    window; rows: vec_id, label and vector. Every group of rows meets every tree once.
    """
    n, trees = rows.count(), anchors.agg(F.max("tree")).first()[0] or 0
    groups = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS_EACH))
    tasks = min(4 * groups * (trees + 1), MOST_TASKS)
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    cell = (F.col("tree") * groups + F.col("group")).alias("cell")
    left = anchors.withColumn("group", numbers(groups)).select(cell, "*").drop("group").repartition(tasks, "cell")
    right = (rows.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups))).withColumn("tree", numbers(trees + 1))
             .select(cell, "vec_id", "label", "vector").repartition(tasks, "cell"))
    found = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(
        _compare(same_label, k), "anchor_id long, window long, score long, vec_id long")
    rank = F.dense_rank().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .dropDuplicates(["anchor_id", "window", "rank"]).select("anchor_id", "window", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector): components times ``scale``, rounded down, of the rows that are complete and finite."""
    x = F.transform("embedding", lambda x: x.cast("double"))
    odd = F.exists(x, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.transform(x, lambda x: F.floor(x * scale)).alias("vector")))


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    embeddings: vec_id, embedding, label; ``is_anchor`` picks the anchors among them. A score
    is the inner product of whole-number vectors. An anchor's positives are the best other
    rows of its label; negatives have another label and 80% to 100% of the positive's score.
    Equal scores go by vec_id. Rows with a null or a component that isn't finite take no part,
    repeated rows count once, missing components count as zero, and other columns play no
    part. An anchor without a fitting row, like an empty table, gives no rows.
    """
    rows = materialize(whole_vectors(embeddings), "vectors")
    chosen = (rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a"))
              .select(F.col("vec_id").alias("anchor_id"), F.col("a.label").alias("anchor_label"), F.col("a.vector").alias("vector")))
    trees = -(-rows.where(is_anchor).count() // ANCHORS_EACH)
    tree = F.pmod(F.xxhash64("anchor_id"), F.lit(max(trees, 1))).alias("tree")
    anchors = materialize(chosen.select("*", tree).groupBy("tree").applyInArrow(_with_tree, ANCHOR_SCHEMA), "anchor-trees")
    every = anchors.withColumns({"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))})
    best = materialize(best_in_windows(every, rows, True, positives), "positives")
    scores = (best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p"))
              .select("anchor_id", F.col("p.score").alias("high")))
    # every anchor gets as many windows; those without a positive are empty
    filled = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("high", i), F.lit(LOWEST)))
    asked = anchors.join(scores, "anchor_id").withColumn("high", filled)
    asked = asked.withColumn("low", F.transform("high", lambda p: F.when(p < 0, HIGHEST).otherwise(
        p - ((p - p % 5) / 5).cast("long"))))
    found = best_in_windows(asked, rows, False, negatives)
    return found.select("anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(
        best.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                    F.col("score").alias("positive_score")), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
