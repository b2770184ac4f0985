"""Weak quality rules: counts against plain Python, and the joint verdict against labels it never saw."""

import random
import re
from collections import Counter

from conftest import data_dir
from pyspark.sql import functions as F

from ledgerflow.llm.quality_rules import RULES, judge_texts, learn_rules, measure_texts, rule_votes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \n\t", "a", "a b c", "a b c a b c", "a a a a", "x y z q x y", "# $ | & <b>\n# $ | & <b>\n\n \nÉÄ one! Two? three.",
    "line one\nline two\nline one\r\nline one", "\x1f odd \x85 spaces   here", "der die das " * 5000,
]


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    rnd = random.Random(2)
    texts = TEXTS + ["".join(rnd.choices(["a", "b", " ", " ", "\n", "é", "|"], k=rnd.randrange(80))) for _ in range(300)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", "", 2), (4, texts[4], "", 3)]
    got = measure_texts(spark.createDataFrame(rows, "doc_id bigint, text string, words string, n_words int")).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r["doc_id"], *(r[c] for c in columns)) for r in got), key=order) == sorted(
        ((i, *_counts(t)) for i, t, _, _ in rows), key=order
    )


def test_verdict_agrees_with_labels(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = judge_texts(docs).join(labels, "doc_id").where("NOT base_failed").select("label", "kept", "quality").collect()
    assert sum(r["kept"] for r in judged if r["label"] == 1) >= 0.98 * sum(r["label"] for r in judged)
    assert sum(r["kept"] for r in judged if r["label"] == 0) <= 0.05 * sum(1 - r["label"] for r in judged)


def test_accuracies_are_estimated_without_labels(spark):
    rnd = random.Random(4)
    right, rows = [0.95, 0.85, 0.75, 0.9, 0.8], []
    for _ in range(20_000):
        good = rnd.random() < 0.7
        rows.append(([0 if rnd.random() < 0.2 else (1 if good else -1) * (1 if rnd.random() < p else -1) for p in right],))
    model = learn_rules(spark.createDataFrame(rows, "votes array<int>"), len(right), close=1e-5)
    assert abs(model.good - 0.7) < 0.03
    assert all(abs(a - p) < 0.03 and abs(votes - 0.8) < 0.02 for (a, votes), p in zip(model.accuracies(), right, strict=True))


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "word " * 60), (2, "word " * 60)], "doc_id bigint, text string")
    judged = judge_texts(docs).collect()
    assert len(judged) == 4 and all(r["base_failed"] and not r["kept"] for r in judged)
    assert judge_texts(docs.limit(0)).count() == 0
    votes = rule_votes(measure_texts(docs.limit(1))).first()["votes"]
    assert len(votes) == len(RULES) and votes[1] == 0  # no words, so no word length
