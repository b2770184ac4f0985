"""Sampled segmentations: round trips, agreement with exact odds, and odd texts."""

import os
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm.tokenizing import MODEL, Vocabulary, decode_pieces, sample_pieces, sample_texts

TEXTS = [None, "", " ", "a", "  two  spaces\nand a line ", "über 日本 🙂 ▁ sign", "the the the cat", "x" * 3000, "\u0000\x7f\r\n", "ab " * 4000]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return Vocabulary(f.read())


def _all(text, vocabulary):
    """Every segmentation of a text made of vocabulary characters, with its log-probability."""
    ids = {p: i for i, p in enumerate(vocabulary.text)}
    text = "▁" + text.replace(" ", "▁")
    ways = {0: {(): 0.0}}
    for end in range(1, len(text) + 1):
        ways[end] = {
            (*w, ids[text[at:end]]): p + vocabulary.score[ids[text[at:end]]]
            for at in range(end) if text[at:end] in ids for w, p in ways[at].items()
        }
    total = np.logaddexp.reduce(list(ways[len(text)].values()))
    return {w: float(p - total) for w, p in ways[len(text)].items()}


def test_samples_follow_the_exact_odds(vocabulary):
    exact = _all("in the", vocabulary)
    n = 4000
    found = sample_texts(["in the"] * n, np.arange(n), 3, vocabulary)
    first = Counter(tuple(s[0][0]) for s in found)
    # the chance to come second, given that another came first
    second = {w: sum(np.exp(p) * np.exp(q) / (1 - np.exp(q)) for v, q in exact.items() if v != w) for w, p in exact.items()}
    seconds = Counter(tuple(s[1][0]) for s in found)
    for w, p in exact.items():
        assert abs(first[w] / n - np.exp(p)) < 0.035
        assert abs(seconds[w] / n - second[w]) < 0.035
    for samples in found[:300]:
        assert len({tuple(s[0]) for s in samples}) == 3
        assert all(abs(exact[tuple(ids)] - p) < 1e-6 and 0 < chance <= 1 for ids, p, chance in samples)
    # weighting by inclusion makes sums over samples unbiased
    assert abs(np.mean([sum(np.exp(p) / c for _, p, c in samples[:3]) for samples in found]) - 1) < 0.05


def test_round_trip_and_distinct_samples(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "a b", 0)], "doc_id bigint, text string, sample int")
    encoded = sample_pieces(docs, 3)
    rows = decode_pieces(encoded).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
    assert set(by_doc) == {None, *range(len(TEXTS))}
    for i, text in enumerate(TEXTS):
        assert {r["text"] for r in by_doc[i]} == {text or ""}
        assert len({tuple(r["pieces"]) for r in by_doc[i]}) == len(by_doc[i])
        assert [r["sample"] for r in sorted(by_doc[i], key=lambda r: r["sample"])] == list(range(1, len(by_doc[i]) + 1))
    assert [len(by_doc[i]) for i in (0, 1, 6, 9)] == [1, 1, 3, 3]
    again = sample_pieces(docs.repartition(4), 3).collect()
    assert sorted(map(str, again)) == sorted(map(str, encoded.collect()))


def test_empty_table(spark):
    assert sample_pieces(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
