"""Near-duplicate article detection: corpus, shingles, MinHash, LSH, exact
pairs, neighbour sets, group graphs and buckets.

Definitions shared by all operators:

* an article's document is its title, a space and its content (the title
  alone when content is null); repeated article rows count once;
* words are maximal runs of non-white-space characters (Unicode white space,
  no-break space included), case and punctuation kept;
* shingles are the distinct sequences of k consecutive words joined by
  single spaces (none for fewer than k words);
* MinHash slot i of a set is ``min((a_i * h(x) + b_i) mod p)`` over its
  members, with h the first 32 bits of the member's MD5, p = 2^31 - 1 and
  (a_i, b_i) drawn from a seeded generator (Broder 1997). Products stay
  below 2^63, so BIGINT arithmetic is exact.

Scale notes: signatures are one explode and one partial aggregate of 128
``min``s (one row per document leaves each task). Exact pairs use prefix
filtering (Chaudhuri et al. 2006): each document joins only on its rarest
shingles, so common shingles never fan out into all pairs; candidates are
then verified exactly. LSH joins on band keys. Components use the iterative
label join in :mod:`trendlens.operators.graph`.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import words
from trendlens.operators.graph import connected_components
from trendlens.session import materialize

NUM_PERM = 128
SHINGLE_SIZE = 5
PRIME = (1 << 31) - 1
SEED = 42


# ---------------------------------------------------------------------------
# Corpus and shingles

def corpus(articles: DataFrame) -> DataFrame:
    """One row per distinct article: article_id, title, document.

    Articles are hash-partitioned on their id into the session's shuffle
    partition count, which both removes repeated rows without a second
    shuffle and spreads the CPU-heavy text work over every task (adaptive
    execution would otherwise merge a few large-but-few-bytes documents into
    one task).
    """
    n = int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = (articles.select("article_id", "title", "content")
                .repartition(n, "article_id").dropDuplicates(["article_id"]))
    return distinct.select("article_id", "title",
                           F.concat_ws(" ", "title", "content").alias("document"))


def shuffled_corpus(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Give each article a doc_id: its position 0..n-1 in a seeded random order.

    The order key is a seeded 64-bit hash of the article id. Positions are
    numbered without a single-partition window: rows are range-partitioned on
    the key and sorted, each partition's row count is summed into an offset
    (one small row per partition), and a row's doc_id is its partition's
    offset plus its index within the partition. The ids equal the global rank
    of the key, so they do not depend on partitioning.
    """
    keyed = docs.withColumn("_k", F.xxhash64(F.lit(seed), F.col("article_id")))
    ordered = (keyed.repartitionByRange("_k", "article_id")
               .sortWithinPartitions("_k", "article_id")
               .withColumn("_p", F.spark_partition_id())
               .withColumn("_i", F.monotonically_increasing_id()))
    # Stored once: a second evaluation may cut the ranges elsewhere, and rows would get lost.
    ordered = materialize(ordered.withColumn("_i", F.col("_i") - F.shiftleft(F.col("_p").cast("bigint"), 33)),
                          "corpus-order")
    counts = ordered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (ordered.join(F.broadcast(offsets), "_p")
            .select("article_id", (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_i")).alias("doc_id"),
                    "document"))


def shingle_array(document: Column, size: int = SHINGLE_SIZE) -> Column:
    """Distinct word k-grams of a text, sorted by code point.

    The word array is zipped with its own shifted copies, so each k-gram is
    built from one struct in a single pass; the words are extracted once per
    document, never once per position.
    """
    w = words(document)
    n = F.size(w)
    shifted = [w] + [F.slice(w, j + 1, F.greatest(n - j, F.lit(1))) for j in range(1, size)]
    zipped = F.slice(F.arrays_zip(*shifted), 1, F.greatest(n - (size - 1), F.lit(1)))
    grams = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[str(j)] for j in range(size)]))
    return F.when(n >= size, F.array_sort(F.array_distinct(grams))).otherwise(
        F.array().cast("array<string>"))


def word_set(document: Column) -> Column:
    return F.array_sort(F.array_distinct(words(document)))


def article_shingles(docs: DataFrame, size: int = SHINGLE_SIZE) -> DataFrame:
    return (docs.select("article_id", shingle_array(F.col("document"), size).alias("shingles"))
            .select("article_id", "shingles", F.size("shingles").cast("int").alias("n_shingles")))


# ---------------------------------------------------------------------------
# MinHash

def hash_coefficients(num_perm: int = NUM_PERM, seed: int = SEED) -> list[tuple[int, int]]:
    """The (a, b) pairs of the universal hash family, drawn from a seeded generator."""
    rng = np.random.RandomState(seed)
    a = rng.randint(1, PRIME, size=num_perm, dtype=np.int64)
    b = rng.randint(0, PRIME, size=num_perm, dtype=np.int64)
    return list(zip(a.tolist(), b.tolist()))


def member_hash(member: Column) -> Column:
    """First 32 bits of the member's MD5 as a non-negative BIGINT."""
    return F.conv(F.substring(F.md5(member), 1, 8), 16, 10).cast("bigint")


def minhash(sets: DataFrame, set_col: str, key: str = "article_id",
            num_perm: int = NUM_PERM, seed: int = SEED) -> DataFrame:
    """(key, signature ARRAY<BIGINT>) for every row with a non-empty set."""
    coeffs = hash_coefficients(num_perm, seed)
    members = sets.select(key, F.explode(set_col).alias("m")).select(key, member_hash(F.col("m")).alias("h"))
    slots = [F.min((F.lit(a) * F.col("h") + F.lit(b)) % F.lit(PRIME)).alias(f"s{i}")
             for i, (a, b) in enumerate(coeffs)]
    agg = members.groupBy(key).agg(*slots)
    return agg.select(key, F.array(*[F.col(f"s{i}") for i in range(num_perm)]).alias("signature"))


def slot_agreement(sig_a: Column, sig_b: Column) -> Column:
    """Share of equal slots of two signatures."""
    equal = F.aggregate(F.zip_with(sig_a, sig_b, lambda x, y: F.when(x == y, 1).otherwise(0)),
                        F.lit(0), lambda acc, x: acc + x)
    return equal / F.size(sig_a)


# ---------------------------------------------------------------------------
# LSH banding

def _false_rates(threshold: float, bands: int, rows: int, steps: int = 200) -> tuple[float, float]:
    def p(s: float) -> float:
        return 1.0 - (1.0 - s ** rows) ** bands
    xs_fp = np.linspace(0.0, threshold, steps)
    xs_fn = np.linspace(threshold, 1.0, steps)
    fp = float(np.trapezoid([p(x) for x in xs_fp], xs_fp))
    fn = float(np.trapezoid([1.0 - p(x) for x in xs_fn], xs_fn))
    return fp, fn


def band_shape(threshold: float, num_perm: int = NUM_PERM,
               fp_weight: float = 0.5, fn_weight: float = 0.5) -> tuple[int, int]:
    """(bands, rows) minimising weighted false-positive and false-negative area."""
    best, best_cost = (1, num_perm), math.inf
    for rows in range(1, num_perm + 1):
        for bands in range(1, num_perm // rows + 1):
            fp, fn = _false_rates(threshold, bands, rows)
            cost = fp_weight * fp + fn_weight * fn
            if cost < best_cost:
                best, best_cost = (bands, rows), cost
    return best


def band_keys(signatures: DataFrame, bands: int, rows: int, key: str = "article_id",
              *also: str) -> DataFrame:
    """(key, band, band_hash): one row per document and band, with the columns ``also``."""
    bucket = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                         lambda b: F.struct(b.alias("band"),
                                            F.xxhash64(F.slice("signature", b * rows + 1, rows)).alias("bh")))
    return signatures.select(key, *also, F.inline(bucket))


def lsh_pairs(signatures: DataFrame, bands: int, rows: int, key: str = "article_id") -> DataFrame:
    """Distinct pairs (src < dst) sharing at least one whole band."""
    bk = band_keys(signatures, bands, rows, key)
    a = bk.select(F.col(key).alias("src"), "band", "bh")
    b = bk.select(F.col(key).alias("dst"), "band", "bh")
    return (a.join(b, ["band", "bh"]).where(F.col("src") < F.col("dst"))
            .select("src", "dst").distinct())


def slot_planes(signature: Column, num_perm: int = NUM_PERM) -> Column:
    """The lowest four bits of all slots, as a struct of one BIGINT for each bit and 64 slots.

    Equal slots have equal bits, so :func:`slots_apart` of two signatures' planes never
    exceeds the number of slots in which they differ.
    """
    def plane(first: int, bit: int) -> Column:
        return F.aggregate(F.slice(signature, first + 1, 64), F.lit(0).cast("bigint"),
                           lambda acc, x: F.shiftleft(acc, 1).bitwiseOR(F.shiftright(x, bit).bitwiseAND(F.lit(1))))
    return F.struct(*[plane(first, bit).alias(f"p{first}_{bit}") for first in range(0, num_perm, 64) for bit in range(4)])


def slots_apart(planes_a: list[Column], planes_b: list[Column]) -> Column:
    """How many slots differ in their lowest four bits."""
    apart = F.lit(0)
    for i in range(0, len(planes_a), 4):
        x = [a.bitwiseXOR(b) for a, b in zip(planes_a[i:i + 4], planes_b[i:i + 4])]
        apart = apart + F.bit_count(x[0].bitwiseOR(x[1]).bitwiseOR(x[2]).bitwiseOR(x[3]))
    return apart


def lsh_close_pairs(signatures: DataFrame, bands: int, rows: int, threshold: float,
                    num_perm: int = NUM_PERM, key: str = "article_id") -> DataFrame:
    """The pairs of :func:`lsh_pairs` without most of those whose slot agreement is below ``threshold``.

    Texts of one language share many bands by chance. Each row carries its slots' lowest bits
    (``planes``, see :func:`slot_planes`), so such pairs go within the join and are never shuffled
    or stored. No pair that reaches the threshold is lost; the others need a look at the signatures.
    """
    keyed = band_keys(signatures, bands, rows, key, "planes.*")
    planes = [c for c in keyed.columns if c not in (key, "band", "bh")]
    a = keyed.withColumnsRenamed({key: "src", **{c: f"a_{c}" for c in planes}})
    b = keyed.withColumnsRenamed({key: "dst", **{c: f"b_{c}" for c in planes}})
    apart = slots_apart([F.col(f"a_{c}") for c in planes], [F.col(f"b_{c}") for c in planes])
    most = math.floor((1 - threshold) * num_perm + 1e-9)
    return a.join(b, ["band", "bh"]).where((F.col("src") < F.col("dst")) & (apart <= most)).select("src", "dst").distinct()


def lsh_links(signatures: DataFrame, bands: int, rows: int, key: str = "article_id") -> DataFrame:
    """Links (src > dst) with the same connected components as :func:`lsh_pairs`.

    Each document links to the smallest one that shares a band with it, so a band that
    many documents share costs one row for each of them instead of all their pairs.
    """
    bk = band_keys(signatures, bands, rows, key)
    least = (bk.groupBy("band", "bh").agg(F.min(key).alias("dst"), F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").drop("_n"))
    return (bk.withColumnRenamed(key, "src").join(least, ["band", "bh"])
            .where(F.col("src") > F.col("dst")).select("src", "dst").distinct())


def distinct_signatures(signatures: DataFrame, key: str = "article_id") -> tuple[DataFrame, DataFrame]:
    """(members, signatures of representatives): identical signatures collapsed to one."""
    members = collapse_identical(signatures, "signature", key)
    return members, signatures.join(members.where(F.col(key) == F.col("rep")).select(key), key)


def lsh_rep_candidates(signatures: DataFrame, threshold: float = 0.2, num_perm: int = NUM_PERM,
                       key: str = "article_id") -> tuple[DataFrame, DataFrame]:
    """(members, rep_pairs): LSH candidates among distinct signatures only.

    Identical signatures share every band, so they are collapsed to one
    representative before the band join; a group of copies then costs one
    row per band instead of all its pairs in every band.
    """
    members, reps = distinct_signatures(signatures, key)
    bands, rows = band_shape(threshold, num_perm)
    return members, lsh_pairs(reps, bands, rows, key)


def lsh_candidates(signatures: DataFrame, threshold: float = 0.2,
                   num_perm: int = NUM_PERM, key: str = "article_id") -> DataFrame:
    """Candidate pairs of documents sharing a band, identical signatures always paired."""
    members, rep_pairs = lsh_rep_candidates(signatures, threshold, num_perm, key)
    return expand_pairs(rep_pairs, members, key).select("src", "dst")


# ---------------------------------------------------------------------------
# Identical sets

def set_fingerprint(set_col: str) -> Column:
    """A 192-bit fingerprint of an array's exact contents (two independent hashes and the size)."""
    return F.struct(F.xxhash64(F.col(set_col)).alias("h"),
                    F.md5(F.array_join(F.col(set_col).cast("array<string>"), "\u0001")).alias("m"),
                    F.size(F.col(set_col)).alias("n"))


def collapse_identical(sets: DataFrame, set_col: str, key: str = "article_id") -> DataFrame:
    """(key, rep) for every non-empty set: rep = smallest key with an identical set.

    Grouping runs on the fingerprint with a partial ``min``; the join back
    to members is skew-split by adaptive execution when one group of copies
    holds a large share of all rows.
    """
    keyed = sets.where(F.size(set_col) > 0).select(key, set_fingerprint(set_col).alias("_fp"))
    reps = keyed.groupBy("_fp").agg(F.min(key).alias("rep"))
    return keyed.join(reps, "_fp").select(key, "rep")


def expand_pairs(rep_pairs: DataFrame, members: DataFrame, key: str = "article_id") -> DataFrame:
    """Document pairs from representative pairs, plus the pairs inside each group of copies.

    Extra columns of ``rep_pairs`` (such as ``jaccard``) are carried over;
    copies of one set pair with each other at Jaccard 1.
    """
    extra = [c for c in rep_pairs.columns if c not in ("src", "dst")]
    a = members.select(F.col(key).alias("_a"), F.col("rep").alias("src"))
    b = members.select(F.col(key).alias("_b"), F.col("rep").alias("dst"))
    across = (rep_pairs.join(a, "src").join(b, "dst")
              .select(F.least("_a", "_b").alias("src"), F.greatest("_a", "_b").alias("dst"), *extra))
    inside = (a.join(b, a["src"] == b["dst"]).where(F.col("_a") < F.col("_b"))
              .select(F.col("_a").alias("src"), F.col("_b").alias("dst"),
                      *[F.lit(1.0).alias(c) if c == "jaccard" else F.lit(None).alias(c) for c in extra]))
    return across.unionByName(inside)


def group_edges(rep_pairs: DataFrame, members: DataFrame, key: str = "article_id") -> DataFrame:
    """Edges with the same connected components as the expanded pairs.

    Each copy links to its representative (a star, not a clique), and
    representatives link as paired, so components never see all pairs of a
    large group of copies.
    """
    stars = (members.where(F.col(key) != F.col("rep"))
             .select(F.col(key).alias("src"), F.col("rep").alias("dst")))
    return rep_pairs.select("src", "dst").unionByName(stars)


def expanded_pair_count(rep_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """One row, ``pairs``: how many document pairs :func:`expand_pairs` yields, without expanding."""
    sizes = members.groupBy("rep").agg(F.count(F.lit(1)).alias("_g"))
    across = (rep_pairs.join(sizes.select(F.col("rep").alias("src"), F.col("_g").alias("_gs")), "src")
              .join(sizes.select(F.col("rep").alias("dst"), F.col("_g").alias("_gd")), "dst")
              .select((F.col("_gs") * F.col("_gd")).alias("_p")))
    inside = sizes.select((F.col("_g") * (F.col("_g") - 1) / 2).cast("bigint").alias("_p"))
    return across.unionByName(inside).agg(F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("pairs"))


# ---------------------------------------------------------------------------
# Exact Jaccard pairs

def jaccard(a: Column, b: Column) -> Column:
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def score_pairs(pairs: DataFrame, sets: DataFrame, set_col: str = "shingles",
                key: str = "article_id") -> DataFrame:
    """Attach the exact Jaccard of each pair's two sets."""
    left = sets.select(F.col(key).alias("src"), F.col(set_col).alias("_a"))
    right = sets.select(F.col(key).alias("dst"), F.col(set_col).alias("_b"))
    return (pairs.join(left, "src").join(right, "dst")
            .select("src", "dst", jaccard(F.col("_a"), F.col("_b")).alias("jaccard")))


def prefix_filter_pairs(sets: DataFrame, threshold: float, set_col: str = "shingles",
                        key: str = "article_id") -> DataFrame:
    """Pairs src < dst of (distinct) sets with Jaccard >= threshold, exactly.

    Prefix filtering with an index/probe split (Bayardo et al. 2007; Xiao
    et al. 2008): members of each set are ordered by global frequency,
    rarest first. For a pair with |x| <= |y| and Jaccard >= t the overlap is
    at least ceil(2t/(1+t)|x|) and at least ceil(t|y|), so x's first
    ``|x| - ceil(2t/(1+t)|x|) + 1`` members (its index prefix) share a member
    with y's first ``|y| - ceil(t|y|) + 1`` (its probe prefix). Only those
    rows are joined, the smaller set always on the index side; a length
    filter drops pairs whose sizes rule them out, and every candidate is
    verified with the exact Jaccard.
    """
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    sized = sets.select(key, set_col, F.size(set_col).alias("_n")).where(F.col("_n") > 0)
    members = sized.select(key, "_n", F.explode(set_col).alias("m"))
    freq = members.groupBy("m").agg(F.count(F.lit(1)).alias("_df"))
    ranked = members.join(freq, "m")
    order = Window.partitionBy(key).orderBy("_df", F.xxhash64("m"), "m")

    def prefix_len(fraction: float) -> Column:
        # Rounding down the required overlap only lengthens the prefix (safe).
        return F.col("_n") - F.ceil(F.lit(fraction) * F.col("_n") - F.lit(1e-9)) + 1

    prefix = (ranked.withColumn("_r", F.row_number().over(order))
              .where(F.col("_r") <= prefix_len(threshold))
              .withColumn("_index", F.col("_r") <= prefix_len(2 * threshold / (1 + threshold)))
              .select(key, "_n", "m", "_index"))
    small = prefix.where("_index").select(F.col(key).alias("_x"), F.col("_n").alias("_nx"), "m")
    large = prefix.select(F.col(key).alias("_y"), F.col("_n").alias("_ny"), "m")
    smaller_first = (F.col("_nx") < F.col("_ny")) | ((F.col("_nx") == F.col("_ny")) & (F.col("_x") < F.col("_y")))
    cand = (small.join(large, "m").where(smaller_first)
            .where(F.col("_nx") >= F.lit(threshold) * F.col("_ny") - 1e-9)
            .select(F.least("_x", "_y").alias("src"), F.greatest("_x", "_y").alias("dst"))
            .distinct())
    scored = score_pairs(cand, sized, set_col, key)
    return scored.where(F.col("jaccard") >= threshold)


def exact_rep_pairs(sets: DataFrame, threshold: float = 0.2, set_col: str = "shingles",
                    key: str = "article_id") -> tuple[DataFrame, DataFrame]:
    """(members, rep_pairs): exact similar pairs among distinct non-empty sets.

    Copies of one set are collapsed first, so prefix filtering only ever
    joins distinct sets: a group of copies holding a third of the corpus is
    one row per prefix member, not all its pairs once per member.
    """
    members = collapse_identical(sets, set_col, key)
    reps = sets.join(members.where(F.col(key) == F.col("rep")).select(key), key)
    return members, prefix_filter_pairs(reps, threshold, set_col, key)


def exact_pairs(sets: DataFrame, threshold: float = 0.2, set_col: str = "shingles",
                key: str = "article_id") -> DataFrame:
    """All pairs src < dst with Jaccard >= threshold, computed exactly."""
    members, rep_pairs = exact_rep_pairs(sets, threshold, set_col, key)
    return expand_pairs(rep_pairs, members, key)


# ---------------------------------------------------------------------------
# Pairs by equal headline

def same_title_pairs(docs: DataFrame) -> DataFrame:
    """Distinct articles src < dst with exactly equal titles."""
    a = docs.select(F.col("article_id").alias("src"), "title")
    b = docs.select(F.col("article_id").alias("dst"), "title")
    return a.join(b, "title").where(F.col("src") < F.col("dst")).select("src", "dst")


def cosine(a: Column, b: Column) -> Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    ok = a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)) & (na > 0) & (nb > 0)
    return F.when(ok, dot / (na * nb))


def cosine_pairs(pairs: DataFrame, vectors: DataFrame, key: str = "article_id",
                 vec_col: str = "embedding") -> DataFrame:
    left = vectors.select(F.col(key).alias("src"), F.col(vec_col).alias("_a"))
    right = vectors.select(F.col(key).alias("dst"), F.col(vec_col).alias("_b"))
    return (pairs.join(left, "src").join(right, "dst")
            .select("src", "dst", cosine(F.col("_a"), F.col("_b")).alias("cosine")))


# ---------------------------------------------------------------------------
# Grouping

def neighbor_sets(ids: DataFrame, pairs: DataFrame, key: str = "article_id") -> DataFrame:
    """(key, members): each article with its similar articles, sorted."""
    both = (pairs.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(pairs.select(F.col("dst").alias("a"), F.col("src").alias("b"))))
    sets = both.groupBy("a").agg(F.collect_set("b").alias("_nb"))
    return (ids.select(F.col(key).alias("a")).distinct().join(sets, "a", "left")
            .select(F.col("a").alias(key),
                    F.array_sort(F.array_union(F.array(F.col("a")),
                                               F.coalesce(F.col("_nb"), F.array().cast("array<bigint>"))))
                    .alias("members")))


def neighbor_groups(sets: DataFrame, key: str = "article_id") -> DataFrame:
    """Distinct neighbour sets with group_id = smallest article owning the set."""
    return (sets.groupBy("members").agg(F.min(key).alias("group_id"))
            .select("group_id", "members", F.size("members").cast("int").alias("size")))


def group_graph(sets: DataFrame, pairs: DataFrame, key: str = "article_id") -> DataFrame:
    """Edges between any two members of a neighbour set, with group labels.

    Two articles share a set exactly when they are similar or have a similar
    article in common, so the edges are the pairs plus two-step paths; sets
    are never expanded into all their pairs in one task.
    """
    both = (pairs.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(pairs.select(F.col("dst").alias("a"), F.col("src").alias("b"))))
    two_step = (both.alias("x").join(both.alias("y"), F.col("x.a") == F.col("y.a"))
                .select(F.least("x.b", "y.b").alias("src"), F.greatest("x.b", "y.b").alias("dst"))
                .where(F.col("src") < F.col("dst")))
    edges = pairs.select("src", "dst").unionByName(two_step).distinct()
    gid = (sets.join(neighbor_groups(sets, key).select("members", "group_id"), "members")
           .select(key, "group_id"))
    # Sets holding x: x's own and each neighbour's.
    holders = (both.join(gid.withColumnRenamed(key, "b"), "b").select(F.col("a").alias(key), "group_id")
               .unionByName(gid))
    label = holders.groupBy(key).agg(F.max("group_id").alias("label"))
    return (edges.join(label.select(F.col(key).alias("src"), F.col("label").alias("label_src")), "src")
            .join(label.select(F.col(key).alias("dst"), F.col("label").alias("label_dst")), "dst")
            .select("src", "dst", "label_src", "label_dst"))


def _all_members(ids: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """(key, rep) for every article; an article without shingles is its own rep."""
    return (ids.select(key).distinct().join(members, key, "left")
            .select(key, F.coalesce(F.col("rep"), F.col(key)).alias("rep")))


def _both_ways(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(pairs.select(F.col("dst").alias("a"), F.col("src").alias("b"))))


def rep_neighbor_sets(ids: DataFrame, members: DataFrame, rep_pairs: DataFrame,
                      key: str = "article_id") -> DataFrame:
    """(rep, members): the neighbour set shared by every copy of a representative.

    A copy's set is its own group of copies plus the groups of every similar
    representative, the same for all copies, so it is built once per
    representative rather than once per article.
    """
    everyone = _all_members(ids, members, key)
    own = everyone.select(F.col("rep").alias("r"), F.col(key).alias("m"))
    via = (_both_ways(rep_pairs).join(everyone.select(F.col("rep").alias("b"), F.col(key).alias("m")), "b")
           .select(F.col("a").alias("r"), "m"))
    return (own.unionByName(via).groupBy("r").agg(F.array_sort(F.collect_list("m")).alias("members"))
            .select(F.col("r").alias("rep"), "members"))


def rep_neighbor_groups(sets: DataFrame) -> DataFrame:
    """Distinct neighbour sets; group_id = smallest article owning the set."""
    return (sets.groupBy("members").agg(F.min("rep").alias("group_id"))
            .select("group_id", "members", F.size("members").cast("int").alias("size")))


def rep_group_graph(ids: DataFrame, members: DataFrame, rep_pairs: DataFrame,
                    key: str = "article_id") -> DataFrame:
    """Edges between any two members of a neighbour set, with group labels.

    Work happens between representatives: two representatives are linked
    when similar or similar to a common one, and a group of two or more
    copies links to itself. Only the final expansion to articles produces
    one row per output edge, so a large group of copies costs its output
    size, never more.
    """
    everyone = _all_members(ids, members, key)
    both = _both_ways(rep_pairs)
    two_step = (both.alias("x").join(both.alias("y"), F.col("x.a") == F.col("y.a"))
                .where(F.col("x.b") != F.col("y.b"))
                .select(F.least("x.b", "y.b").alias("ra"), F.greatest("x.b", "y.b").alias("rb")))
    sizes = everyone.groupBy("rep").agg(F.count(F.lit(1)).alias("_g"))
    selfs = sizes.where(F.col("_g") >= 2).select(F.col("rep").alias("ra"), F.col("rep").alias("rb"))
    rep_edges = (rep_pairs.select(F.col("src").alias("ra"), F.col("dst").alias("rb"))
                 .unionByName(two_step).unionByName(selfs).distinct())
    a = everyone.select(F.col(key).alias("_a"), F.col("rep").alias("ra"))
    b = everyone.select(F.col(key).alias("_b"), F.col("rep").alias("rb"))
    edges = (rep_edges.join(a, "ra").join(b, "rb")
             .where((F.col("ra") != F.col("rb")) | (F.col("_a") < F.col("_b")))
             .select(F.least("_a", "_b").alias("src"), F.greatest("_a", "_b").alias("dst")))
    sets = rep_neighbor_sets(ids, members, rep_pairs, key)
    gid = sets.join(rep_neighbor_groups(sets).select("members", "group_id"), "members").select("rep", "group_id")
    holders = (both.join(gid.withColumnRenamed("rep", "b"), "b").select(F.col("a").alias("rep"), "group_id")
               .unionByName(gid))
    rep_label = holders.groupBy("rep").agg(F.max("group_id").alias("label"))
    label = everyone.join(rep_label, "rep").select(key, "label")
    return (edges.join(label.select(F.col(key).alias("src"), F.col("label").alias("label_src")), "src")
            .join(label.select(F.col(key).alias("dst"), F.col("label").alias("label_dst")), "dst")
            .select("src", "dst", "label_src", "label_dst"))


def buckets(ids: DataFrame, pairs: DataFrame, key: str = "article_id") -> DataFrame:
    """(key, bucket_id): connected components over all articles."""
    comps = connected_components(ids.select(key), pairs.select("src", "dst"), node_col=key)
    return comps.select(key, F.col("component").alias("bucket_id"))


def bucket_representatives(bucketed: DataFrame, docs: DataFrame, key: str = "article_id") -> DataFrame:
    heads = (bucketed.groupBy("bucket_id").agg(F.count(F.lit(1)).alias("size"))
             .withColumnRenamed("bucket_id", "head"))
    titles = docs.select(F.col(key).alias("head"), F.col("title").alias("head_title"))
    return heads.join(titles, "head").select("head", "size", "head_title")
