"""Connected components of an edge table by alternating star contractions.

Each round runs two steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014). The large star links every larger neighbour of a node to
the smallest node around it; the small star links a node and its smaller
neighbours to the smallest of them. Both keep the components and turn them
into stars around their smallest node in a number of rounds that grows with
the logarithm of the component size, whatever the order of the ids, so there
is no cap on rounds.

Every round is written as a table in the session's work folder and read back:
that cuts lineage (a lost executor recomputes from the last round, not from
the input) and computes each round exactly once. Minima are aggregated before
the shuffle, so a hub is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import scratch_path


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("a"), F.col("v").alias("b")),
        F.struct(F.col("v").alias("a"), F.col("u").alias("b")))).alias("e")).select("e.a", "e.b")


def _smallest(adjacent: DataFrame) -> DataFrame:
    """(a, least): the smallest node among ``a`` and its neighbours."""
    return adjacent.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    near = _both_ways(edges)
    return (near.join(_smallest(near), "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("u"), F.col("least").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    below = edges.select(F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b"))
    least = _smallest(below)
    return (below.join(least, "a").select(F.col("b").alias("u"), F.col("least").alias("v"))
            .unionByName(least.select(F.col("a").alias("u"), F.col("least").alias("v"))))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, label) for every node with an edge; label = smallest id it can reach.

    ``edges`` has columns src and dst of one ordered type. Edges with a null end
    and self-loops link nothing and are left out, as are nodes without edges.
    """
    spark = edges.sparkSession
    base = scratch_path(spark, "components")
    current = _tidy(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                    .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")))
    last, round_no = None, 0
    while True:
        current.write.parquet(f"{base}/round-{round_no}")
        stored = spark.read.parquet(f"{base}/round-{round_no}")
        mark = stored.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == last or mark[0] == 0:
            break
        last, round_no = mark, round_no + 1
        current = _tidy(_small_star(_tidy(_large_star(stored))))
    roots = stored.select(F.col("v").alias("id")).distinct().withColumn("label", F.col("id"))
    return stored.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "id") -> DataFrame:
    """(node, component) with component = smallest node id in the component."""
    ids = nodes.select(F.col(node_col).alias("id")).distinct()
    return (ids.join(component_labels(edges), "id", "left")
            .select(F.col("id").alias(node_col), F.coalesce("label", "id").alias("component")))
