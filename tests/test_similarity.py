"""Similarity jobs: exact ones against SQL, approximate ones against exact Jaccard."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.operators import similarity as sm
from trendlens.plans import similarity as plan
from tests.oracle import assert_same

CASES = [
    (plan.article_shingles, plan.ARTICLE_SHINGLES_SQL),
    (plan.minhash_signatures, plan.MINHASH_SIGNATURES_SQL),
    (plan.exact_similar_pairs, plan.EXACT_SIMILAR_PAIRS_SQL),
    (plan.jaccard_pairs, plan.JACCARD_PAIRS_SQL),
    (plan.cosine_pairs, plan.COSINE_PAIRS_SQL),
    (plan.neighbor_groups, plan.NEIGHBOR_GROUPS_SQL),
    (plan.group_graph_edges, plan.GROUP_GRAPH_EDGES_SQL),
    (plan.story_buckets, plan.STORY_BUCKETS_SQL),
    (plan.story_spread, plan.STORY_SPREAD_SQL),
    (plan.bucket_representatives, plan.BUCKET_REPRESENTATIVES_SQL),
    (plan.threshold_sweep, plan.THRESHOLD_SWEEP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, tables_dir), sql, tables_dir) >= 0


def _docs(spark, rows):
    return spark.createDataFrame(rows, "article_id bigint, title string, document string")


def test_small_sets_by_hand(spark):
    docs = _docs(spark, [(1, "t", "a b c d e f g"), (2, "t", "a b c d e f g"), (3, "u", "a b c d e f x"),
                         (4, "v", "p q r s t"), (5, "w", "too short")])
    sh = sm.article_shingles(docs)
    assert {r.article_id: r.n_shingles for r in sh.collect()} == {1: 3, 2: 3, 3: 3, 4: 1, 5: 0}
    pairs = {(r.src, r.dst): r.jaccard for r in sm.exact_pairs(sh, 0.2).collect()}
    assert pairs == {(1, 2): 1.0, (1, 3): 0.5, (2, 3): 0.5}
    chain = spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint")
    ids = docs.where("article_id <= 4")
    groups = sorted(tuple(r.members) for r in sm.neighbor_groups(sm.neighbor_sets(ids, chain)).collect())
    assert groups == [(1, 2), (1, 2, 3), (2, 3), (4,)]
    edges = sorted((r.src, r.dst) for r in sm.group_graph(sm.neighbor_sets(ids, chain), chain).collect())
    assert edges == [(1, 2), (1, 3), (2, 3)]
    b = {r.article_id: r.bucket_id for r in sm.buckets(ids, chain).collect()}
    assert b == {1: 1, 2: 1, 3: 1, 4: 4}


def test_cosine_by_hand(spark):
    v = spark.createDataFrame([(1, [3.0, 4.0]), (2, [4.0, 3.0]), (3, [0.0, 0.0]), (4, None)],
                              "article_id bigint, embedding array<float>")
    p = spark.createDataFrame([(1, 2), (1, 3), (1, 4)], "src bigint, dst bigint")
    got = {(r.src, r.dst): r.cosine for r in sm.cosine_pairs(p, v).collect()}
    assert got[(1, 2)] == pytest.approx(0.96)
    assert got[(1, 3)] is None and got[(1, 4)] is None


def test_components_on_a_long_chain(spark):
    n = 300
    ids = spark.range(n).withColumnRenamed("id", "article_id")
    chain = spark.createDataFrame([(i, i + 1) for i in range(n - 1) if i != 150], "src bigint, dst bigint")
    got = {r.article_id: r.bucket_id for r in sm.buckets(ids, chain).collect()}
    assert all(got[i] == (0 if i <= 150 else 151) for i in range(n))


def _exact_by_python(spark, tables_dir):
    rows = plan.article_shingles(spark, tables_dir).collect()
    sets = {r.article_id: set(r.shingles) for r in rows if r.n_shingles > 0}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        out[(a, b)] = j
    return sets, out


def test_lsh_candidates_meet_bounds(spark, sf_dir):
    sets, jac = _exact_by_python(spark, sf_dir)
    cand = {(r.src, r.dst) for r in plan.lsh_candidate_pairs(spark, sf_dir).collect()}
    hi = [p for p, j in jac.items() if j >= 0.5]
    lo = [p for p, j in jac.items() if j >= 0.2]
    assert sum(p in cand for p in hi) >= 0.98 * len(hi)
    assert sum(p in cand for p in lo) >= 0.6 * len(lo)
    assert sum(jac.get(p, 0.0) < 0.05 for p in cand) <= 0.05 * max(len(cand), 1)
    same = [p for p, j in jac.items() if j == 1.0]
    assert all(p in cand for p in same)


def test_signatures_estimate_jaccard(spark, sf_dir):
    sets, jac = _exact_by_python(spark, sf_dir)
    sig = {r.article_id: r.signature for r in plan.minhash_signatures(spark, sf_dir).collect()}
    assert set(sig) == set(sets)
    errs = [abs(sum(x == y for x, y in zip(sig[a], sig[b])) / 128 - j) for (a, b), j in jac.items()]
    assert sum(e <= 0.15 for e in errs) >= 0.95 * len(errs)


def test_near_duplicate_groups_meet_bounds(spark, sf_dir):
    sets, jac = _exact_by_python(spark, sf_dir)
    got = {r.article_id: r.bucket_id for r in plan.near_duplicate_groups(spark, sf_dir).collect()}
    exact = {r.article_id: r.bucket_id for r in plan.story_buckets(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    hi = [p for p, j in jac.items() if j >= 0.5]
    assert sum(got[a] == got[b] for a, b in hi) >= 0.98 * len(hi)
    assert all(got[a] == got[b] for (a, b), j in jac.items() if j == 1.0)
    assert len(set(got.values())) >= 0.95 * len(set(exact.values()))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_word_graph_meets_bounds(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    docs = sm.corpus(plan.read_table(spark, sf_dir, "news_articles")).collect()
    ws = {r.article_id: set(r.document.split()) for r in docs}
    edges = {(r.src, r.dst): r.weight for r in plan.article_similarity_graph(spark, sf_dir).collect()}
    pairs = itertools.combinations(sorted(ws), 2)
    jac = {(a, b): len(ws[a] & ws[b]) / len(ws[a] | ws[b]) for a, b in pairs}
    assert all(p in edges for p, j in jac.items() if j >= 0.45)
    assert all(jac[p] >= 0.15 for p in edges)
    assert sum(abs(w - jac[p]) <= 0.15 for p, w in edges.items()) >= 0.95 * len(edges)


def test_shuffled_corpus_ids(spark, sf_dir):
    a = plan.shuffled_corpus(spark, sf_dir, seed=7)
    rows = a.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(rows)))
    again = {r.article_id: r.doc_id for r in plan.shuffled_corpus(spark, sf_dir, seed=7).repartition(3).collect()}
    assert again == {r.article_id: r.doc_id for r in rows}
    other = {r.article_id: r.doc_id for r in plan.shuffled_corpus(spark, sf_dir, seed=8).collect()}
    assert other != again


def test_rep_level_sets_and_graph_by_hand(spark):
    # Made-up corpus: docs 1-3 are copies, 4 is close to them, 5 is close to 4, 6 is unrelated,
    # 7 is too short to have shingles.
    base = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10"
    rows = [(1, "t", base), (2, "t", base), (3, "t", base), (4, "u", base + " x1"),
            (5, "v", "w6 w7 w8 w9 w10 x1 y1 y2"), (6, "z", "q1 q2 q3 q4 q5 q6"), (7, "s", "short")]
    docs = _docs(spark, rows)
    sh = sm.article_shingles(docs)
    full = {(r.src, r.dst) for r in sm.exact_pairs(sh, 0.2).collect()}
    members, rep_pairs = sm.exact_rep_pairs(sh, 0.2)
    ids = docs.select("article_id")
    want_groups = sorted(tuple(r.members) for r in sm.neighbor_groups(
        sm.neighbor_sets(ids, sm.exact_pairs(sh, 0.2))).collect())
    got_groups = sorted(tuple(r.members) for r in sm.rep_neighbor_groups(
        sm.rep_neighbor_sets(ids, members, rep_pairs)).collect())
    assert got_groups == want_groups
    pairs_df = sm.exact_pairs(sh, 0.2).select("src", "dst")
    want_edges = sorted(tuple(r) for r in sm.group_graph(sm.neighbor_sets(ids, pairs_df), pairs_df).collect())
    got_edges = sorted(tuple(r) for r in sm.rep_group_graph(ids, members, rep_pairs).collect())
    assert got_edges == want_edges
    assert {(1, 2), (1, 3), (2, 3)} <= full
    count = sm.expanded_pair_count(rep_pairs, members).first().pairs
    assert count == len(full)


def test_large_group_of_copies(spark):
    # Made-up corpus where one story is copied 120 times next to 40 unrelated ones.
    story = " ".join(f"s{i}" for i in range(30))
    rows = [(i, "copy", story) for i in range(120)]
    rows += [(1000 + i, f"o{i}", " ".join(f"o{i}w{j}" for j in range(12))) for i in range(40)]
    docs = _docs(spark, rows)
    sh = sm.article_shingles(docs)
    members, rep_pairs = sm.exact_rep_pairs(sh, 0.2)
    assert rep_pairs.count() == 0
    assert sm.exact_pairs(sh, 0.2).count() == 120 * 119 // 2
    b = {r.article_id: r.bucket_id for r in sm.buckets(docs, sm.group_edges(rep_pairs, members)).collect()}
    assert all(b[i] == 0 for i in range(120)) and all(b[1000 + i] == 1000 + i for i in range(40))


@pytest.mark.parametrize("threshold", [0.2, 0.35, 0.5, 0.8])
def test_exact_pairs_equal_brute_force_on_random_sets(spark, threshold):
    import random
    rng = random.Random(7)
    vocab = [f"t{i}" for i in range(40)]
    sets = {}
    for i in range(80):
        base = rng.sample(vocab, rng.randint(1, 25))
        if i % 5 == 0 and sets:
            other = sets[rng.choice(list(sets))]
            base = list(set(other) | set(rng.sample(vocab, rng.randint(0, 4))))
        sets[i] = sorted(set(base))
    df = spark.createDataFrame([(k, v) for k, v in sets.items()], "article_id bigint, shingles array<string>")
    got = {(r.src, r.dst): r.jaccard for r in sm.exact_pairs(df, threshold).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(set(sets[a]) & set(sets[b])) / len(set(sets[a]) | set(sets[b]))
        if j >= threshold:
            want[(a, b)] = j
    assert set(got) == set(want)
    assert all(abs(got[p] - want[p]) < 1e-12 for p in want)


def test_band_links_grow_with_articles_not_pairs(spark):
    """Near copies that share most bands: linear links, the components of all pairs."""
    rows = [(i, [i if k == i % 8 else k for k in range(8)]) for i in range(400)] + [(1000, list(range(50, 58)))]
    sigs = spark.createDataFrame(rows, "article_id bigint, signature array<bigint>")
    ids = sigs.select("article_id")
    links, pairs = sm.lsh_links(sigs, 4, 2), sm.lsh_pairs(sigs, 4, 2)
    assert links.count() <= 4 * 401 and pairs.count() > 50_000
    label = lambda edges: {r.article_id: r.bucket_id for r in sm.buckets(ids, edges).collect()}
    assert label(links) == label(pairs) == {**dict.fromkeys(range(400), 0), 1000: 1000}


def test_close_pairs_leave_out_bands_shared_by_chance(spark):
    """All articles share one band and nothing else, but for two that agree in 40 of 128 slots."""
    rng = np.random.default_rng(3)
    rows = [(i, [7, 7, 7] + rng.integers(0, sm.PRIME, 125).tolist()) for i in range(300)]
    rows.append((300, rows[0][1][:40] + rng.integers(0, sm.PRIME, 88).tolist()))
    sigs = spark.createDataFrame(rows, "article_id bigint, signature array<bigint>").withColumn(
        "planes", sm.slot_planes(F.col("signature")))
    found = [tuple(r) for r in sm.lsh_close_pairs(sigs, 42, 3, 0.3).collect()]
    assert (0, 300) in found and len(found) < 10 and sm.lsh_pairs(sigs, 42, 3).count() == 301 * 300 / 2
