"""The additive quality model on made-up texts."""

import random
import zlib

import numpy as np
import pyarrow as pa

from ledgerflow.llm.quality import FEATURES, features, fit, score_quality


def test_features_of_odd_texts_are_finite():
    x = features(pa.array([None, "", "\n", "A b.", "x" * 50_000, "é " * 10, "!! ##"]))
    assert x.shape == (7, len(FEATURES)) and np.isfinite(x).all()
    assert (x[0] == x[1]).all()
    assert x[3, FEATURES.index("upper_share")] == 0.5
    assert x[6, FEATURES.index("letterless_words")] == 1


def test_model_learns_an_interaction():
    rnd = np.random.default_rng(2)
    x = rnd.random((6000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95


def test_held_out_documents_are_classified(spark):
    rnd = random.Random(6)
    words = ["house", "tree", "river", "of", "and", "the", "light"]
    good = lambda: " ".join(rnd.choices(words, k=rnd.randint(20, 200))).capitalize() + "."
    poor = lambda: " ".join(w.upper() + "!!" for w in rnd.choices(words, k=rnd.randint(20, 200)))
    rows = [(i, good() if i % 3 else poor()) for i in range(900)]
    docs = spark.createDataFrame([*rows, (5000, None), (None, "text")], "doc_id bigint, text string")
    # Labels of held-out documents are wrong on purpose: they must not be learned from.
    out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    labels = spark.createDataFrame([(i, int(bool(i % 3)) ^ out(i)) for i, _ in rows] + [(7, None)], "doc_id bigint, quality int")
    got = {r["doc_id"]: r for r in score_quality(docs, labels).collect()}
    assert len(got) == 902 and all(0 <= r["score"] <= 1 for r in got.values())
    held = [i for i, _ in rows if got[i]["held_out"]]
    assert held == [i for i, _ in rows if out(i)]
    assert np.mean([(got[i]["score"] > 0.5) == bool(i % 3) for i in held]) > 0.98
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    few = {r["doc_id"]: r["score"] for r in score_quality(docs, labels, training_rows=200).collect()}
    assert np.mean([(few[i] > 0.5) == bool(i % 3) for i in held]) > 0.9


def test_empty_table_and_clashing_columns(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    docs = spark.createDataFrame([(1, "a b", 0.1, "x", 3)], "doc_id bigint, text string, score double, features string, quality int")
    assert [r["doc_id"] for r in score_quality(docs, labels).collect()] == [1]
    assert score_quality(docs.limit(0), labels).count() == 0
