"""The embedding classifier: features against a written-out count, held-out accuracy, odd rows. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from trendlens.llm import quality_model as qm

SCHEMA = "doc_id long, text string, score string, predicted string"


def prose(rng, kind):
    """Good text is words in lower case; bad text shouts, carries marks or repeats one word."""
    words = ["".join(rng.choice("aeinorstlé") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(25, 90))]
    if kind == 1:
        return " ".join(words) + "."
    style = rng.randrange(3)
    return " ".join([[w.upper() + "!!" for w in words], [w + "%%%" for w in words], words[:1] * 40][style])


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(5)
    return [(n, prose(rng, n % 2), n % 2) for n in range(500)]


def test_features_equal_a_written_out_count():
    rng = random.Random(1)
    texts = [prose(rng, k % 2) for k in range(6)] + ["", " \n", "a", "é b", "日本 x  y\tz"]
    found = list(qm.document_vectors([t.encode() for t in texts]))
    parts = list(qm.features([t.encode() for t in texts]))
    for i, text in enumerate(texts):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode())
        assert (parts[0][0] == i).sum() == len(words)
        assert (parts[1][0] == i).sum() == max(0, len(words) - 1)
        data = re.sub(rb"[\x20\x09-\x0D]", b" ", text.encode() + b"\n")   # each text is followed by a break
        runs = Counter(data[k:k + n] for n in qm.RUNS for k in range(len(data) - n + 1)
                       if b" " not in data[k + 1:k + n - 1] and not (data[k] == 32 == data[k + n - 1]))
        numbers = parts[2][1][parts[2][0] == i]
        assert len(numbers) == runs.total() and len(runs) - 30 < len(set(numbers.tolist())) <= len(runs)
        assert abs(found[i][1].sum() - (bool(words) + (len(words) > 1) + bool(runs)) / 3) < 1e-4
    again = list(qm.features([b"one one two two"]))[1][1]
    assert again[0] == again[2] != again[1]   # a repeated word's pair is the same for every word


def test_held_out_texts_are_told_apart(spark, labelled):
    docs = spark.createDataFrame([(n, t, "x", "y") for n, t, _ in labelled], SCHEMA)
    labels = spark.createDataFrame([(n, q) for n, _, q in labelled if n % 5], "doc_id long, quality int")
    model = qm.train(docs, labels)
    truth = {n: q for n, _, q in labelled}
    rows = qm.score_documents(docs, model).collect()
    assert len(rows) == len(labelled)
    assert sum(r.predicted == truth[r.doc_id] for r in rows if r.doc_id % 5 == 0) >= 98
    assert all(r.predicted == (r.score >= qm.SCORE_CUT) for r in rows)
    # whole texts are scored alike alone and together, and a long one by all of its text
    texts = [t.encode() for _, t, _ in labelled[:40]]
    assert np.allclose(model.score(texts), [model.score([t])[0] for t in texts])
    good, bad = labelled[1][1], labelled[0][1]
    assert model.score([(good + " " + bad * 400).encode()])[0] < 0.3 < model.score([good.encode() * 400])[0]


def test_odd_rows(spark, labelled):
    rows = [(1, None, "x", "y"), (1, "", "x", "y"), (None, " \n\t", "x", "y"), (2, "w " * 200_000, "x", "y"), (2, "same", "x", "y"), (2, "same", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = qm.fit([next(qm.document_vectors([t.encode()])) for _, t, _ in labelled[:60]], [q for _, _, q in labelled[:60]])
    found = qm.score_documents(docs, model).collect()
    assert len(found) == 6 and [r.score for r in found[:3]] == [0.0] * 3 and found[4] == found[5]
    assert qm.score_documents(docs.limit(0), model).count() == 0
    nothing = qm.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.predicted for r in qm.score_documents(docs, nothing).collect()} == {0}
    odd = spark.createDataFrame([(None, 1), (2, None), (1, 7), (2, 1)], "doc_id long, quality int")
    assert qm.score_documents(docs, qm.train(docs, odd)).where("predicted = 1").count() == 3
