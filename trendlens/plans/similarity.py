"""Similarity jobs over the stored article corpus.

Each job takes a session and the folder holding the stored tables. The SQL
constants state results that are exact (shingles, signatures, exact pairs,
sets, components) over the stored tables in DuckDB SQL; the approximate
jobs (LSH candidates, the word-MinHash graph) are checked against exact
Jaccard instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import similarity as sm
from trendlens.session import materialize, scratch_path
from trendlens.sources.sinks import write_parquet
from trendlens.sources.tables import read_table

EXACT_THRESHOLD = 0.2
GRAPH_THRESHOLD = 0.3
# Three-row bands put the banding S-curve's midpoint, (1/42)^(1/3) ~ 0.29,
# at the word graph's edge threshold. A second family regroups the same slots
# as (i, i+42, i+84); each of its bands shares at most one slot with any band
# of the first, so the two families act almost independently: a pair at
# J = 0.45 is missed with probability about (1 - 0.45^3)^84 ~ 0.0003.
GRAPH_BANDS, GRAPH_ROWS = 42, 3
SWEEP = (0.2, 0.5, 0.8)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.corpus(read_table(spark, tables_dir, "news_articles"))


def _shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle sets, computed once per job and stored: candidate search,
    copy collapsing and verification all read them."""
    return materialize(sm.article_shingles(_docs(spark, tables_dir)), "shingles")


def _exact(spark: SparkSession, tables_dir: str, threshold: float = EXACT_THRESHOLD) -> DataFrame:
    return sm.exact_pairs(_shingles(spark, tables_dir), threshold)


def shuffled_corpus(spark: SparkSession, tables_dir: str, seed: int = sm.SEED) -> DataFrame:
    return sm.shuffled_corpus(_docs(spark, tables_dir), seed)


def article_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.article_shingles(_docs(spark, tables_dir))


def minhash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.minhash(sm.article_shingles(_docs(spark, tables_dir)), "shingles")


def exact_similar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _exact(spark, tables_dir)


def lsh_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    signatures = materialize(minhash_signatures(spark, tables_dir), "signatures")
    return sm.lsh_candidates(signatures, EXACT_THRESHOLD)


def jaccard_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    return sm.score_pairs(sm.same_title_pairs(docs), sm.article_shingles(docs))


def cosine_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = read_table(spark, tables_dir, "news_articles").dropDuplicates(["article_id"])
    docs = articles.select("article_id", "title")
    return sm.cosine_pairs(sm.same_title_pairs(docs), articles.select("article_id", "embedding"))


def neighbor_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, rep_pairs = sm.exact_rep_pairs(_shingles(spark, tables_dir), EXACT_THRESHOLD)
    sets = sm.rep_neighbor_sets(_docs(spark, tables_dir), members, rep_pairs)
    return sm.rep_neighbor_groups(sets)


def group_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, rep_pairs = sm.exact_rep_pairs(_shingles(spark, tables_dir), EXACT_THRESHOLD)
    rep_pairs = materialize(rep_pairs.select("src", "dst"), "similar-rep-pairs")
    return sm.rep_group_graph(_docs(spark, tables_dir), members, rep_pairs)


def _bucket_edges(spark: SparkSession, tables_dir: str, threshold: float = EXACT_THRESHOLD) -> DataFrame:
    """Edges with the components of the exact similar pairs (copies as stars)."""
    members, rep_pairs = sm.exact_rep_pairs(_shingles(spark, tables_dir), threshold)
    return sm.group_edges(rep_pairs, members)


def story_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.buckets(_docs(spark, tables_dir), _bucket_edges(spark, tables_dir))


def bucket_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    return sm.bucket_representatives(sm.buckets(docs, _bucket_edges(spark, tables_dir)), docs)


def story_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who told each story of several articles first, when, and on how many hosts it ran."""
    articles = read_table(spark, tables_dir, "news_articles").dropDuplicates(["article_id"])
    host = F.nullif(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
    told = articles.select("article_id", "published_at", host.alias("host")).join(story_buckets(spark, tables_dir), "article_id")
    first = F.min(F.struct("published_at", "article_id"))
    return (told.groupBy(F.col("bucket_id").alias("story_id"))
            .agg(F.count("*").alias("articles"), first.alias("first"), F.max("published_at").alias("last_published"),
                 F.countDistinct("host").alias("hosts"))
            .where("articles > 1")
            .select("story_id", "articles", F.col("first.article_id").alias("first_article_id"),
                    F.col("first.published_at").alias("first_published"), "last_published", "hosts"))


def threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=SWEEP) -> DataFrame:
    """Pairs, distinct neighbour sets and buckets per threshold.

    Exact pairs among distinct sets are computed once at the lowest
    threshold, stored, and filtered for the others (a pair above a higher
    threshold is above the lowest). Pair counts come from group sizes
    without expanding copies; components see copies as stars. One search finds the
    components of all thresholds: a node is an article at a threshold.
    """
    base = scratch_path(spark, "threshold-sweep")
    write_parquet(_docs(spark, tables_dir).select("article_id"), f"{base}/ids")
    members, rep_pairs = sm.exact_rep_pairs(_shingles(spark, tables_dir), min(thresholds))
    write_parquet(members, f"{base}/members")
    write_parquet(rep_pairs, f"{base}/rep_pairs")
    docs = spark.read.parquet(f"{base}/ids")
    members = spark.read.parquet(f"{base}/members")
    rep_pairs = spark.read.parquet(f"{base}/rep_pairs")
    stats, edges = None, None
    for t in thresholds:
        kept = rep_pairs.where(F.col("jaccard") >= t)
        counts = [
            sm.expanded_pair_count(kept, members).select(F.col("pairs").alias("value"))
            .withColumn("metric", F.lit("pairs")),
            sm.rep_neighbor_groups(sm.rep_neighbor_sets(docs, members, kept))
            .agg(F.count(F.lit(1)).alias("value")).withColumn("metric", F.lit("groups")),
        ]
        at = lambda c: F.struct(F.lit(float(t)).alias("t"), F.col(c).alias("id")).alias(c)
        links = sm.group_edges(kept, members).select(at("src"), at("dst"))
        edges = links if edges is None else edges.unionByName(links)
        for c in counts:
            c = c.withColumn("threshold", F.lit(float(t)))
            stats = c if stats is None else stats.unionByName(c)
    every = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("t")
    nodes = docs.select("article_id", every).select(F.struct("t", F.col("article_id").alias("id")).alias("article_id"))
    stats = stats.unionByName(sm.buckets(nodes, edges).groupBy(F.col("bucket_id.t").alias("threshold"))
                              .agg(F.countDistinct("bucket_id").alias("value")).withColumn("metric", F.lit("buckets")))
    pick = {m: F.max(F.when(F.col("metric") == m, F.col("value"))).cast("bigint").alias(m)
            for m in ("pairs", "groups", "buckets")}
    return stats.groupBy("threshold").agg(pick["pairs"], pick["groups"], pick["buckets"])


def article_similarity_graph(spark: SparkSession, tables_dir: str,
                             threshold: float = GRAPH_THRESHOLD) -> DataFrame:
    """Word-MinHash article graph; writes node and edge tables, returns edges."""
    docs = _docs(spark, tables_dir)
    word_sets = docs.select("article_id", sm.word_set(F.col("document")).alias("words"))
    sigs = materialize(sm.minhash(word_sets, "words").withColumn("planes", sm.slot_planes(F.col("signature"))),
                       "word-signatures")
    width = GRAPH_BANDS * GRAPH_ROWS
    regrouped = [i + GRAPH_BANDS * r for i in range(GRAPH_BANDS) for r in range(GRAPH_ROWS)]
    both_families = sigs.select("article_id", "planes", F.concat(
        F.slice("signature", 1, width),
        F.array(*[F.element_at("signature", k + 1) for k in regrouped])).alias("signature"))
    cand = sm.lsh_close_pairs(both_families, 2 * GRAPH_BANDS, GRAPH_ROWS, threshold)
    left = sigs.select(F.col("article_id").alias("src"), F.col("signature").alias("_a"))
    right = sigs.select(F.col("article_id").alias("dst"), F.col("signature").alias("_b"))
    edges = (cand.join(left, "src").join(right, "dst")
             .select("src", "dst", sm.slot_agreement(F.col("_a"), F.col("_b")).alias("weight"))
             .where(F.col("weight") >= threshold))
    out = scratch_path(spark, "article-graph")
    write_parquet(docs.select(F.col("article_id").alias("id"), "title"), f"{out}/nodes")
    write_parquet(edges, f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def near_duplicate_groups(spark: SparkSession, tables_dir: str, seed: int = sm.SEED) -> DataFrame:
    """The similarity notebook end to end, as one job.

    Seeded corpus order -> 5-word shingles -> 128-slot signatures (written
    for reuse) -> LSH candidates at 0.2 -> connected components. The group
    graph's nodes and edges are written beside the signatures; articles that
    share a band are linked to the smallest of them rather than to each other.
    """
    out = scratch_path(spark, "near-duplicates")
    docs = sm.shuffled_corpus(_docs(spark, tables_dir), seed)
    shingles = sm.article_shingles(docs)
    write_parquet(sm.minhash(shingles, "shingles"), f"{out}/signatures")
    sigs = spark.read.parquet(f"{out}/signatures")
    members, reps = sm.distinct_signatures(sigs)
    links = sm.lsh_links(reps, *sm.band_shape(EXACT_THRESHOLD))
    write_parquet(docs.select(F.col("article_id").alias("id"), "doc_id"), f"{out}/nodes")
    # Links between distinct signatures, plus each copy linked to its
    # representative: the same components as all candidate pairs.
    write_parquet(sm.group_edges(links, members), f"{out}/edges")
    bucketed = sm.buckets(docs.select("article_id"), spark.read.parquet(f"{out}/edges"))
    write_parquet(bucketed, f"{out}/buckets")
    return spark.read.parquet(f"{out}/buckets")


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB) over the stored tables.

SHINGLES_SQL_CTE = r"""
docs AS (
  SELECT article_id, any_value(title) AS title,
    any_value(CASE WHEN content IS NULL THEN title ELSE title || ' ' || content END) AS document
  FROM news_articles GROUP BY article_id),
w AS (SELECT article_id, regexp_extract_all(document, '[^\s\x{85}\pZ]+') AS ws FROM docs),
sh AS (
  SELECT article_id, CASE WHEN len(ws) >= 5 THEN
      list_sort(list_distinct(list_transform(range(1, CAST(len(ws) - 3 AS BIGINT)),
        lambda i: array_to_string(ws[i:i + 4], ' '))))
    ELSE []::VARCHAR[] END AS shingles
  FROM w),
pairs AS (
  SELECT a.article_id AS src, b.article_id AS dst,
    CASE WHEN len(list_distinct(list_concat(a.shingles, b.shingles))) = 0 THEN 0.0
         ELSE len(list_intersect(a.shingles, b.shingles)) / len(list_distinct(list_concat(a.shingles, b.shingles))) END AS jaccard
  FROM sh a JOIN sh b ON a.article_id < b.article_id
  WHERE len(a.shingles) > 0 AND len(b.shingles) > 0)"""

ARTICLE_SHINGLES_SQL = "WITH " + SHINGLES_SQL_CTE + r"""
SELECT article_id, shingles, CAST(len(shingles) AS INTEGER) AS n_shingles FROM sh"""

EXACT_SIMILAR_PAIRS_SQL = "WITH " + SHINGLES_SQL_CTE + "\nSELECT * FROM pairs WHERE jaccard >= 0.2"

JACCARD_PAIRS_SQL = "WITH " + SHINGLES_SQL_CTE + r"""
SELECT a.article_id AS src, b.article_id AS dst,
  CASE WHEN len(list_distinct(list_concat(x.shingles, y.shingles))) = 0 THEN 0.0
       ELSE len(list_intersect(x.shingles, y.shingles)) / len(list_distinct(list_concat(x.shingles, y.shingles))) END AS jaccard
FROM docs a JOIN docs b ON a.title = b.title AND a.article_id < b.article_id
JOIN sh x ON x.article_id = a.article_id JOIN sh y ON y.article_id = b.article_id"""

COSINE_PAIRS_SQL = r"""
WITH a AS (SELECT article_id, any_value(title) AS title, any_value(embedding) AS e FROM news_articles GROUP BY article_id)
SELECT x.article_id AS src, y.article_id AS dst,
  CASE WHEN x.e IS NULL OR y.e IS NULL OR len(x.e) <> len(y.e)
         OR list_dot_product(x.e::DOUBLE[], x.e::DOUBLE[]) = 0 OR list_dot_product(y.e::DOUBLE[], y.e::DOUBLE[]) = 0 THEN NULL
       ELSE list_dot_product(x.e::DOUBLE[], y.e::DOUBLE[])
            / (sqrt(list_dot_product(x.e::DOUBLE[], x.e::DOUBLE[])) * sqrt(list_dot_product(y.e::DOUBLE[], y.e::DOUBLE[]))) END AS cosine
FROM a x JOIN a y ON x.title = y.title AND x.article_id < y.article_id"""

SETS_SQL_CTE = SHINGLES_SQL_CTE + r""",
sim AS (SELECT src, dst FROM pairs WHERE jaccard >= 0.2),
both_dir AS (SELECT src AS a, dst AS b FROM sim UNION ALL SELECT dst, src FROM sim),
sets AS (
  SELECT d.article_id, list_sort(list_distinct(list_concat([d.article_id], COALESCE(list(n.b), [])))) AS members
  FROM docs d LEFT JOIN both_dir n ON n.a = d.article_id GROUP BY d.article_id),
groups AS (SELECT min(article_id) AS group_id, members, CAST(len(members) AS INTEGER) AS size FROM sets GROUP BY members),
reach AS (
  WITH RECURSIVE r(a, b) AS (
    SELECT article_id, article_id FROM docs
    UNION
    SELECT r.a, e.b FROM r JOIN both_dir e ON r.b = e.a)
  SELECT a AS article_id, min(b) AS bucket_id FROM r GROUP BY a)"""

NEIGHBOR_GROUPS_SQL = "WITH " + SETS_SQL_CTE + "\nSELECT * FROM groups"

GROUP_GRAPH_EDGES_SQL = "WITH " + SETS_SQL_CTE + r""",
gid AS (SELECT s.article_id, g.group_id, s.members FROM sets s JOIN groups g USING (members)),
mem AS (SELECT group_id, unnest(members) AS m FROM gid),
edges AS (SELECT DISTINCT x.m AS src, y.m AS dst FROM mem x JOIN mem y ON x.group_id = y.group_id AND x.m < y.m),
label AS (SELECT m AS article_id, max(group_id) AS label FROM mem GROUP BY m)
SELECT e.src, e.dst, ls.label AS label_src, ld.label AS label_dst
FROM edges e JOIN label ls ON ls.article_id = e.src JOIN label ld ON ld.article_id = e.dst"""

STORY_BUCKETS_SQL = "WITH " + SETS_SQL_CTE + "\nSELECT article_id, bucket_id FROM reach"

BUCKET_REPRESENTATIVES_SQL = "WITH " + SETS_SQL_CTE + r"""
SELECT r.bucket_id AS head, count(*) AS size, any_value(d.title) FILTER (WHERE d.article_id = r.bucket_id) AS head_title
FROM reach r JOIN docs d ON d.article_id = r.article_id GROUP BY r.bucket_id"""


def _sweep_sql(t: float) -> str:
    return ("WITH " + SETS_SQL_CTE.replace("WHERE jaccard >= 0.2", f"WHERE jaccard >= {t}") +
            f"\nSELECT CAST({t} AS DOUBLE) AS threshold, (SELECT count(*) FROM sim) AS pairs, "
            f"(SELECT count(*) FROM groups) AS groups, (SELECT count(DISTINCT bucket_id) FROM reach) AS buckets")


THRESHOLD_SWEEP_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({_sweep_sql(t)})" for t in SWEEP)


def _minhash_sql() -> str:
    slots = ", ".join(f"min(({a} * h + {b}) % {sm.PRIME})" for a, b in sm.hash_coefficients())
    return ("WITH " + SHINGLES_SQL_CTE + r""",
hs AS (SELECT article_id, ('0x' || substr(md5(unnest(shingles)), 1, 8))::BIGINT AS h FROM sh)
SELECT article_id, [""" + slots + "]::BIGINT[] AS signature FROM hs GROUP BY article_id")


MINHASH_SIGNATURES_SQL = _minhash_sql()

STORY_SPREAD_SQL = "WITH " + SETS_SQL_CTE + r""",
told AS (
  SELECT bucket_id, article_id, any_value(published_at) AS published_at,
         nullif(lower(regexp_extract(any_value(url), '://([^/?#]*)', 1)), '') AS host
  FROM reach JOIN news_articles USING (article_id) GROUP BY ALL)
SELECT bucket_id AS story_id, count(*) AS articles, first(article_id ORDER BY published_at, article_id) AS first_article_id,
       min(published_at) AS first_published, max(published_at) AS last_published, count(DISTINCT host) AS hosts
FROM told GROUP BY bucket_id HAVING count(*) > 1"""
