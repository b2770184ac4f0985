"""Exact duplicates on made-up texts, with forced digest clashes and a second delivery."""

import hashlib
import re
import tempfile

from pyspark.sql import functions as F

from ledgerflow.llm.exact_duplicates import _deliver, exact_duplicates, ingest, likely_hits

ROWS = [(1, "a b"), (2, "ab"), (3, " a\tb "), (4, "a b\n\x0b"), (5, None), (6, ""), (7, " \r\x0c"), (8, "Ab"), (9, "a b"),
        (10, "é" * 9000), (11, "é " * 9000), (12, "other"), (12, "other")]


def _brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return sorted(
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g
    )


def _rows(df):
    return sorted(tuple(r)[:5] for r in df.collect())


def test_matches_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id bigint, text string, group_size int")
    assert _rows(exact_duplicates(docs)) == _brute(ROWS)


def test_full_texts_decide_when_digests_clash(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    assert _rows(exact_duplicates(docs, digest=lambda t: F.length(t).cast("string"))) == _brute(ROWS)


def test_later_documents_meet_earlier_state(spark):
    state = tempfile.mkdtemp() + "/state"
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3)
    ingest(docs.where("doc_id % 2 = 0"), state)
    entries = ingest(docs.where("doc_id % 2 = 1"), state)
    got = {(r["digest"], -r["keep"]["minus_id"], r["group_size"]) for r in entries.collect()}
    assert got == {(sha, keep, size) for _, keep, size, _, sha in _brute(ROWS)}


def test_full_texts_decide_across_calls(spark):
    state = tempfile.mkdtemp() + "/state"
    clash = lambda t: F.length(t).cast("string")
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    exact_duplicates(docs.where("doc_id % 2 = 0"), state, clash)
    late = exact_duplicates(docs.where("doc_id % 2 = 1"), state, clash)
    assert _rows(late) == [r for r in _brute(ROWS) if r[0] % 2]


def test_repeated_calls_count_once(spark):
    state = tempfile.mkdtemp() + "/state"
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    first = _rows(exact_duplicates(docs, state))
    assert _rows(exact_duplicates(docs.repartition(3), state)) == first == _brute(ROWS)


def test_a_delivery_that_failed_before_its_stream_can_follow_later(spark):
    state = tempfile.mkdtemp() + "/state"
    clash = lambda t: F.length(t).cast("string")
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    early, late = docs.where("doc_id < 7"), docs.where("doc_id >= 7")
    _deliver(early, state, clash, lasting=True)
    exact_duplicates(late, state, clash)
    assert _rows(exact_duplicates(early, state, clash)) == [r for r in _brute(ROWS) if r[0] < 7]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_few_texts_are_compared(spark):
    digest = F.sha2(F.col("id").cast("string"), 256).alias("digest")
    texts, repeated = spark.range(20_000).select("id", digest), spark.range(0, 20_000, 50).select(digest)
    found = {r["id"] for r in likely_hits(texts, repeated).collect()}
    assert found >= set(range(0, 20_000, 50)) and len(found) < 420
