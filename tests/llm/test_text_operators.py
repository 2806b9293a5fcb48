"""Text operators against brute force, round trips and held-out accuracy, on rows made up here."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from trendlens.llm import (bpe, exact_dedup, html_extract, lm, mixing, quality, simhash, toxicity, transcripts,
                           url_filter)
from trendlens.llm.common import keep_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept int, row int, name string"


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, spacing variants, near copies, null, empty, blank and long texts."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 7))) for _ in range(300)] + ["É", "日本", "#", "||"]
    out = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 120]))) for _ in range(120)]
    out += out[:12] + [t.replace(" ", "\n\t", 3) for t in out[:8]] + [t + " " + t for t in out[12:18]]
    out += [" ".join([*t.split()[:-1], "changed"]) for t in out[:40]]
    return [*out, None, "", " \n\v", "a " * 30_000, "x" * 70_000, "x" * 70_000 + " "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table whose other columns have names that the operators use themselves."""
    rows = [(n, t, None if n % 9 == 0 else f"s{min(n % 7, 2)}", 1, n, "x") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("block", [64, exact_dedup.BLOCK_BYTES])
def test_exact_groups(docs, texts, none, block):
    groups = defaultdict(list)
    for n, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), n))
    want = {n: (min(g)[1], len(g), n == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, n in g}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.duplicate_groups(docs, block).collect()} == want
    assert exact_dedup.duplicate_groups(none).count() == 0


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (None, "ab"), (3, "c"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_dedup.duplicate_groups(docs)
    assert sorted(r.keep_id for r in found.where("group_size = 4").collect()) == [1] * 4
    assert found.where("kept").count() == 3
    assert sorted((r.text or "").replace(" ", "") for r in keep_rows(docs, exact_dedup.duplicate_groups).collect()) == ["", "ab", "c"]


def test_pipeline_stages_keep_one_row_of_each_text(spark):
    """Ids that repeat or lack, and columns whose names the stages use themselves."""
    schema = "doc_id long, text string, source string, rows int, stay int, slot int, position int, n int, row int"
    long = " ".join(f"word{n}" for n in range(300))
    texts = [(5, "aaa"), (5, "bbb"), (1, "aaa"), (None, "ccc"), (None, "ccc"), (7, None), (8, ""), (9, long), (9, long + " end"), (9, "other")]
    docs = spark.createDataFrame([(i, t, "s", 1, 2, 3, 4, 5, 6) for i, t in texts], schema)
    once = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r.text or "" for r in once.collect()) == sorted(["aaa", "bbb", "ccc", "", long, long + " end", "other"])
    near = corpus_pipeline.drop_near_copies(spark, once, "")
    left = [r.text or "" for r in near.collect()]
    assert len(left) == 6 and {"aaa", "bbb", "ccc", "other"} < set(left) and near.columns == docs.columns
    tokens = corpus_pipeline.encode_tokens(spark, corpus_pipeline.mix_sources(spark, near, ""), "")
    assert tokens.columns == ["doc_id", "ids", "slot", "position"] and tokens.select("position").distinct().count() == 6
    unique = docs.where("doc_id IN (1, 7)").unionByName(docs.where("doc_id = 8"))
    assert corpus_pipeline.drop_exact_copies(spark, unique, "").count() == 2


def test_near_groups(docs, texts, none):
    marks = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        grams = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    label = list(range(len(marks)))
    for _ in range(20):
        label = [min(label[k] for k, m in enumerate(marks) if (m ^ own).bit_count() <= 2) for own in marks]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {n: (f"{m:016x}", label[n]) for n, m in enumerate(marks)}
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_tree_finds_all_links(spark, bits):
    rng = np.random.default_rng(bits)
    fps = {0} | {int(x) for x in rng.integers(0, 1 << 62, 400)}
    fps |= {f ^ (1 << int(a)) ^ (1 << int(b)) for f, a, b in zip(list(fps) * 2, rng.integers(0, 62, 800), rng.integers(0, 5, 800))}
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long"), bits, 100).collect()
    root = {f: f for f in fps}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in links:
        assert (r.src ^ r.dst).bit_count() < 64
        root[find(r.src)] = find(r.dst)
    array = np.array(sorted(fps), np.uint64)
    for f in array:
        for near in array[np.bitwise_count(array ^ f) <= bits]:
            assert find(int(near)) == find(int(f))


def test_mixture_keeps_to_weights(docs, texts, none):
    weights = {"s0": 1, "s1": 2, "s2": 5}
    rows = mixing.place_documents(docs, weights, block_docs=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and len({r.position for r in rows}) == len(texts)
    share = {**{s: w / (8 + 8 / 3) for s, w in weights.items()}, None: 0.25}
    slots = {r.slot: r.source for r in rows if r.phase == 0}
    seen = Counter()
    for slot in range(len(slots)):
        seen[slots[slot]] += 1
        assert all(abs(seen[s] - w * (slot + 1)) < 1 for s, w in share.items())
    order = [r.doc_id for r in mixing.mixed_order(docs, weights, 4).collect()]
    assert sorted(order) == list(range(len(texts)))
    assert mixing.place_documents(none).count() == 0 and mixing.mixed_order(none).count() == 0


@pytest.mark.parametrize("weights", [
    {"a": 1, "b": 1, "c": 1}, {"a": 0.9, "b": 0.1}, {"a": 0.61, "b": 0.3, "c": 0.09}, {None: 1 / 3, "None": 1 / 6, "c": 0.5},
    {str(n): 1 for n in range(20)}, {"a": 0.123457, "b": 0.654321, "c": 0.2}])
def test_mixture_never_drifts(weights):
    """In every phase each source stays less than a block from its target, over many periods."""
    blocks = {s: 1_000 + 200 * n for n, s in enumerate(weights)}
    runs = defaultdict(dict)
    for s, phase, first, end, start, slots, period in mixing.phases(blocks, weights):
        runs[phase][s] = [start + k // len(slots) * period + slots[k % len(slots)] for k in range(end - first)]
    used, left = 0, dict(blocks)
    for phase in range(len(runs)):
        exact = {s: Fraction(weights[s]).limit_denominator(1_000_000) for s, n in left.items() if n}
        size = sum(map(len, runs[phase].values()))
        assert sorted(sum(runs[phase].values(), [])) == list(range(used, used + size))
        for s, slots in runs[phase].items():
            share = exact[s] / sum(exact.values())
            for k, slot in enumerate(slots):   # just before and just after each of its blocks
                assert abs(share * (slot - used) - k) < 1 and abs(share * (slot - used + 1) - k - 1) < 1
            left[s] -= len(slots)
        used += size
    assert not any(left.values())


def test_token_table_carries_the_mixture(spark, docs, texts):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    tokens = corpus_pipeline.encode_tokens(spark, mixed.repartition(5), "").collect()
    places = {r.doc_id: (r.slot, r.position) for r in mixing.place_documents(docs).collect()}
    assert {r.doc_id: (r.slot, r.position) for r in tokens} == places and len(tokens) == len(texts)
    assert [r.doc_id for r in sorted(tokens, key=lambda r: r.position)] == [r.doc_id for r in mixed.collect()]


def test_bpe_equals_the_tokenizer(docs, texts, none):
    from tokenizers import Tokenizer
    whole, codec, rng = Tokenizer.from_file(vocabulary()), bpe.ChunkCodec(vocabulary()), random.Random(1)
    pieces = ["a", " ", "  ", "\n", "é", "\u3000", "'s", "!", "日", " word", "12", "<|endoftext|>"]
    for text in [*(t or "" for t in texts), *("".join(rng.choices(pieces, k=3000)) for _ in range(30))]:
        want = whole.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == want and codec.decode(want) == whole.decode(want, skip_special_tokens=False)
    for text in [" " * 2_000_000, "a" + " " * 1_000_001 + "b", "\n" * 1_500_000 + " y", "a" * 1_000_000, "\u3000" * 15_000 + "q", "\t" * 10_001]:
        assert codec.encode(text) == whole.encode(text, add_special_tokens=False).ids
    tokens = bpe.encode_documents(docs, vocabulary())
    assert {r.doc_id: r.text for r in bpe.decode_documents(tokens, vocabulary()).collect()} == {n: t or "" for n, t in enumerate(texts)}
    assert bpe.token_digests(docs, vocabulary()).where("n_tokens = 0").count() == 2
    assert bpe.token_digests(none, vocabulary()).count() == 0


def test_quality_counts(docs, texts, none):
    rows = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for n, t in enumerate(texts):
        w = WORD.findall(t or "")
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        inside = {k for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        failed = len(w) < 20 or 100 * len(inside) > 30 * len(w)
        assert tuple(rows[n])[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                                       len(lines) - len(set(lines)), len(inside), failed)
        assert not (failed and rows[n].kept)
    assert quality.judge_documents(none).count() == 0


def test_language_model_scores(spark, docs, texts, none):
    held = docs.withColumn("held_out", F.col("doc_id") % 4 == 0)
    rows = {r.doc_id: r for r in lm.score_documents(held, vocabulary(), common_words=50).collect()}
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    seen = Counter(w for n, ws in enumerate(tokens) if n % 4 for w in ws)
    total = sum(seen.values())
    for n, ws in enumerate(tokens):
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in ws)
        r = rows[n]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(base, rel=1e-6) and r.score < 0
    assert lm.score_documents(none.withColumn("held_out", F.lit(True)), vocabulary()).count() == 0


def test_attention_gradients_and_windows():
    rng = np.random.default_rng(0)
    windows, starts_word = rng.integers(1, 200, (64, lm.WINDOW + 1)), np.arange(200) % 2 == 0
    m = lm.train_attention(windows, np.ones(200), starts_word, least_steps=4)
    loss = lambda: -np.log(np.take_along_axis(m.chances(m.read(windows[:, :-1])[0]).astype(float), m.group[windows[:, 1:]][..., None], 2)).mean()
    for name, g in lm._gradients(m, windows[:, :-1], m.group[windows[:, 1:]]).items():
        p, at = getattr(m, name), np.unravel_index(np.abs(g).argmax(), g.shape)
        p[at] += 1e-2
        up = loss()
        p[at] -= 2e-2
        assert (up - loss()) / 2e-2 == pytest.approx(g[at], rel=0.1, abs=1e-4)
        p[at] += 1e-2

    # three texts in a row, scored at once and one by one from the windows' definition
    texts = [rng.integers(1, 200, n) for n in (100, 0, 31)]
    ids = np.concatenate([[0], *[np.append(t, 0) for t in texts]])
    start = np.array([0, 101, 102])
    own, starts = m.id_scores(ids, start, np.ones(len(ids), bool))
    for s, t in zip(start, texts):
        row = np.concatenate([[0], t, [0]])
        for n in range(1, len(row)):
            k = max(0, -(-(n - lm.WINDOW) // lm.STRIDE)) * lm.STRIDE
            chance = m.chances(m.read(row[None, k:n])[0])[0, -1]
            assert own[s + n] == pytest.approx(np.log10(chance[m.group[row[n]]]), abs=1e-3)
            assert starts[s + n] == pytest.approx(np.log10(chance[:lm.STARTS].sum()), abs=1e-3)


def test_language_model_uses_context(spark):
    """On made-up texts of two vocabularies the model beats word frequencies, whatever the batches."""
    rng = np.random.default_rng(3)
    kinds = [[f"{a}{b}" for a in "bdfg" for b in "aeiou"], [f"{b}{a}" for a in "klmn" for b in "aeiou"]]
    rows = [(n, " ".join(rng.choice(kinds[n % 2], 60)), n % 10 < 2) for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = lm.score_documents(docs.repartition(3), vocabulary()).where("held_out").collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found) + 0.1 * sum(r.n_tokens for r in found)
    again = {r.doc_id: r.score for r in lm.score_documents(docs.repartition(7), vocabulary()).collect()}
    assert all(again[r.doc_id] == pytest.approx(r.score, rel=1e-4) for r in found)


def test_language_model_learns_from_short_texts(spark):
    """Context is learned from every text, also from made-up ones that are shorter than a window."""
    rng = np.random.default_rng(4)
    kinds = [[f"{a}{b}" for a in "bdfg" for b in "aeiou"], [f"{b}{a}" for a in "klmn" for b in "aeiou"]]
    rows = [(n, " ".join(rng.choice(kinds[n % 2], 8)), n % 10 < 2) for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = lm.score_documents(docs, vocabulary()).where("held_out").collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found) + 0.1 * sum(r.n_tokens for r in found)


def test_training_windows_hold_every_id():
    texts = [np.arange(1, n + 1) for n in (0, 5, 31, 32, 33, 100)]
    ids = np.concatenate([[0], *[np.append(t, 0) for t in texts]])
    start = np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])
    windows = lm._windows(ids, start)
    assert [w for w in windows[:, 1:].ravel() if w >= 0] == ids[1:].tolist()
    assert len(windows) == sum(-(-(len(t) + 1) // lm.WINDOW) for t in texts) and (windows[:, 0] >= 0).all()


def test_words_with_odd_white_space_are_spelled_alone():
    words = ["a", "\xa0", "\u3000b", "\xa0", "\xa0", "c\xa0d", "\x85", "naïve", "'s"]
    with open(vocabulary(), encoding="utf-8") as f:
        reader = lm._Reader(f.read(), np.zeros(0, np.int64))
    ids, start, others, text = reader.read([" ".join(words).encode(), b"", b"a"])
    alone = [i + 1 for w in words for i in reader.codec.encode_word(" " + w)]
    last = [i + 1 for i in reader.codec.encode_word(" a")]
    assert ids.tolist() == [0, *alone, 0, 0, *last, 0] and start.tolist() == [0, len(alone) + 1, len(alone) + 2]
    assert len(others) == len(words) + 1 and text.tolist() == [0] * len(words) + [2]


def test_address_rules_and_templates(spark, none):
    rules = [("org/", False), ("bad.org/x", True), ("net/spam/", True), ("net/news/", False)]
    urls = {1: "http://A.Bad.org/xy?q", 2: "https://bad.org/z", 3: "x://org", 4: None, 5: "no host", 6: "http://notbad.org/x1#a"}
    urls |= {n: f"http://n.net/spam/{n}" for n in range(10, 90)} | {n: f"http://n.net/news/{n}" for n in range(100, 180)}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    rows = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(pages, rules).collect()}
    assert rows[1] == ("a.bad.org", "/xy", "bad.org/x", "block") and rows[2] == ("bad.org", "/z", "org/", "allow")
    assert rows[3] == ("org", "", None, "allow") and rows[4] == rows[5] == ("", "", None, "allow")
    assert rows[6][2:] == ("org/", "allow")
    # labels seen on most pages of a template extend to its other pages
    host, path = url_filter.url_parts(F.col("url"))
    judged = pages.where("page_id >= 10").select(host.alias("host"), F.array(F.split(path, "/")[1], F.lit("*")).alias("shape"),
                                                 F.when(F.col("page_id") % 9 > 0, (F.col("page_id") < 100).cast("int")).alias("label"))
    assert [r.shape for r in url_filter.rejected_templates(judged).collect()] == [["spam", "*"]]
    assert url_filter.judge_urls(none.select(F.col("row").alias("page_id"), F.col("text").alias("url")), rules).count() == 0


def test_addresses_are_blocked_on_evidence_of_their_own(spark):
    """Unlabelled pages stay, though nearly all labelled ones of their host and of the table are blocked."""
    rules = [("com/fr/", False), ("com/de/", True)]
    urls = [f"http://a.com/de/{n}" for n in range(60)] + [f"http://a.com/en/{n}" for n in range(20)]
    urls += ["http://a.com/it/1", "http://b.net/x", "http://b.net/y/1", None]
    urls += [f"http://c.com/de/{n}" for n in range(200)] + ["http://c.com/fr/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = {r.page_id for r in url_filter.judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == {n for n, u in enumerate(urls) if u and "/de/" in u}


def test_scripts_are_not_read_as_tags():
    for hidden in ["<script>for(i=0;i<n;i++)f(i);</script>", "<SCRIPT async>if(a<b)s='<!--'</Script >", "<style>a<b{c:'</styles>'}</style>",
                   "<svg><title/><path d='M0'/></svg>", "<template><script>x<y</script><p>no</p></template>", "<title>a <b 'c</title>"]:
        page = html_extract.parse(f"<p>One{hidden}</p><p>two</p><script>g()</script><p>three</p>")
        assert html_extract.text_of(page, np.ones(len(page.tags), bool)) == "One\ntwo\nthree"


def test_page_texts(spark):
    trees, rng = html_extract.train(), random.Random(77)
    right = 0
    for _ in range(200):
        source = html_extract.sample_page(rng)
        page = html_extract.parse(source)
        marked = np.array([n == 0 or " keep" in a for n, a in enumerate(page.attrs)])
        right += html_extract.main_texts([source.replace(" keep", "")], trees)[0] == html_extract.text_of(page, marked)
    assert right >= 180
    page = "<nav><a href=/>Home</a></nav><article><h1>T &amp; U</h1><p>One\n <b>two</b><br>three<p>Four.<script>'</p>'</script></article><footer>End</footer>"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (2, "v", ""), (3, "w", "<p")], "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in html_extract.extract_pages(rows).collect())
    assert got == [(1, "T & U\nOne two three\nFour.", 25), (2, "", 0), (2, "", 0), (3, "", 0)]


@pytest.mark.parametrize("source,shown", [
    ("<p>a</p><svg class='i'/><p>b</p>", ["a", "b"]),
    ('<a href="x"">l</a><p>text</p>', ["l", "text"]),
    ("<p title=it's>one</p><p>two</p>", ["one", "two"]),
    ('<p title="a>b">one</p>', ["one"]),
    ("<select><option>1<p>rest", ["rest"]),
    ("<select><option>1</select>after", ["after"]),
])
def test_wrong_markup_hides_no_text(source, shown):
    assert [text for _, _, text, _ in html_extract.parse(source).pieces] == shown


def test_consistent_choice_equals_trying_all():
    rng = np.random.default_rng(6)
    for _ in range(40):
        n = int(rng.integers(2, 11))
        parent = [-1] + [int(rng.integers(0, i)) for i in range(1, n)]
        score = rng.normal(0, 1, n)
        choices = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
        fits = np.all([choices[:, i] <= choices[:, parent[i]] for i in range(1, n)], 0)
        assert np.isclose(score @ html_extract.decode(parent, score), (choices[fits] @ score).max())


def test_words_before_a_colon_stay():
    """Made-up lines: only known, recurring or timed names are speakers."""
    lines = ["User: hi", "Note: keep this word", "zoe: a", "zoe: b", "[10:32] max: c", "plain"]
    assert [m and m[1] for m in transcripts.markers(lines)] == ["User", None, "zoe", "zoe", "max", None]


def test_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["an", "the", "or", "ti", "sh", "ed"]) for _ in range(rng.randint(1, 4)))
    insults = ["zugbum", "krawfix", "plomqu"]   # made-up insults
    rows = []
    for n in range(600):
        w = [word() for _ in range(40)]
        if n % 3 == 0:
            w[n % 40] = rng.choice(insults)
        rows.append((n, " ".join(w), int(n % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 400"))
    out = {r.doc_id: r for r in toxicity.score_documents(table.where("doc_id >= 400"), model).collect()}
    assert sum(out[n].predicted == t for n, _, t in rows[400:]) >= 194
    hidden, spaced, plain = model.score(["the k.r.a.w-fix an", "the k r a w f i x an", "the an or"])
    assert hidden > 0.5 and spaced > 0.5 and plain < 0.5
    odd = spark.createDataFrame([(1, None), (None, ""), (1, "\n")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score_documents(odd, model).collect())
    assert toxicity.score_documents(none, model).count() == 0 and toxicity.without_toxic(none, model).count() == 0
    assert toxicity.train(none, none.select("doc_id", F.lit(1).alias("toxic"))).score(["a"])[0] < 0.5


def test_roles_of_transcripts(spark, none):
    rng = random.Random(2)
    rows = []   # made-up chats, some speaker markers left out
    for n in range(300):
        lines, roles = [], []
        for turn in range(rng.randint(2, 7)):
            role = ("user", "assistant")[turn % 2]
            marker = {"user": "User: ", "assistant": "**Bot**: "}[role] if turn == 0 or rng.random() < 0.9 else ""
            lines.append(marker + ("why is that?" if role == "user" else "because " * rng.randint(20, 60)))
            roles.append(role + "+")
        rows.append((n, "\n".join(lines), roles))
    table = spark.createDataFrame(rows, "chat long, transcript string, line_roles array<string>")
    model = transcripts.fit(table.where("chat < 200"))
    right = [[r for r, _ in model.turns(t)] == [r.rstrip("+") for r in roles] for _, t, roles in rows[200:]]
    assert sum(right) >= 85
    assert transcripts.render(model.turns("User: hi?\nBot: " + "yes " * 30)).startswith("<|user|>\nhi?\n<|end|>\n<|assistant|>\nyes")
    odd = spark.createDataFrame([(None, 1), ("", 1), (" \n", 2)], "transcript string, roles int")
    assert [r.n_turns for r in transcripts.format_transcripts(odd, model).collect()] == [0, 0, 0]
