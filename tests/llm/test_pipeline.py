"""Pipeline stages on made-up documents, some without an id or with one that repeats."""

import os
import random
import tempfile

from corpus_pipeline import STAGES, drop_exact_copies, drop_near_copies, reject_poor_texts

SCHEMA = "doc_id bigint, text string, source string, row string"


def _stage(spark, stage, rows, folder=""):
    return sorted(r["row"] for r in stage(spark, spark.createDataFrame(rows, SCHEMA), folder).collect())


def test_exact_copies_are_judged_by_row(spark):
    unique = [(1, "a b", "s", "a"), (2, "ab", "s", "b"), (3, "c", "s", "c")]
    assert _stage(spark, drop_exact_copies, unique) == ["a", "c"]
    odd = [*unique, (1, "other", "s", "d"), (None, "a  b", "s", "e"), (None, "new", "s", "f"), (7, "twice", "s", "g"), (7, "twice", "s", "g")]
    assert _stage(spark, drop_exact_copies, odd) == ["c", "d", "e", "f", "g"]


def test_near_copies_are_judged_by_row(spark):
    rnd = random.Random(3)
    one, two = (" ".join(f"w{rnd.randrange(5000)}" for _ in range(200)) for _ in range(2))
    rows = [(1, one, "s", "one"), (1, two, "s", "two"), (2, one + " end", "s", "one"), (None, two + " end", "s", "two"), (4, None, "s", "none")]
    assert _stage(spark, drop_near_copies, rows) == ["none", "one", "two"]


def test_poor_texts_are_judged_by_row(spark):
    rnd = random.Random(6)
    words = ["house", "tree", "river", "of", "and", "the", "light"]
    good = lambda: " ".join(rnd.choices(words, k=rnd.randint(20, 200))).capitalize() + "."
    poor = lambda: " ".join(w.upper() + "!!" for w in rnd.choices(words, k=rnd.randint(20, 200)))
    rows = [(i, good() if i % 3 else poor(), "s", "good" if i % 3 else "poor") for i in range(600)]
    folder = tempfile.mkdtemp()
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id bigint, quality int")
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    odd = [(1000, good(), "s", "good"), (1000, poor(), "s", "poor"), (None, good(), "s", "good"), (None, poor(), "s", "poor")]
    assert _stage(spark, reject_poor_texts, rows, folder) == ["good"] * 400
    assert _stage(spark, reject_poor_texts, rows + odd, folder) == ["good"] * 402


def test_stages_before_the_last_keep_columns_and_accept_empty_tables(spark):
    folder = tempfile.mkdtemp()
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and left.count() == 0
