"""Vector search against brute force on made-up vectors with copies, ties and odd rows."""

import numpy as np
import pytest

from ledgerflow.llm import vector_search
from ledgerflow.llm.vector_search import top_k


@pytest.mark.parametrize("most_routes, query_rows", [(1024, 4096), (2, 7)])
def test_matches_brute_force(spark, monkeypatch, most_routes, query_rows):
    monkeypatch.setattr(vector_search, "MOST_ROUTES", most_routes)  # few routes have several rings each
    monkeypatch.setattr(vector_search, "QUERY_ROWS", query_rows)
    monkeypatch.setattr(vector_search, "NODE_ROWS", 100 if most_routes == 2 else 512)
    rnd = np.random.default_rng(4)
    centres = rnd.integers(-200, 200, (12, 6))
    vectors = centres[rnd.integers(0, 12, 2500)] + rnd.integers(-30, 30, (2500, 6))
    vectors[100:900] = vectors[7]  # one very common vector
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    rows += [(9001, None, 0.5), (9002, [1, None, 3, 4, 5, 6], 0.5), (9003, [1, 2], 0.5), (None, [1] * 6, 0.5), (9100, [0] * 6, 0.5)]
    items = spark.createDataFrame(rows, "id bigint, vector array<bigint>, score double")
    queries = items.where("id % 100 = 0").withColumnRenamed("id", "query_id")
    got = {}
    for r in top_k(items, queries, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    valid = {i: np.array(v) for i, v, _ in rows if i is not None and v and len(v) == 6 and None not in v}
    want = {}
    for q in (i for i in valid if i % 100 == 0):
        scored = sorted((-int(v @ valid[q]), i) for i, v in valid.items() if i != q)[:10]
        want[q] = [(i, -s) for s, i in scored]
    assert got == want


def test_few_items_and_empty_tables(spark):
    schema = "id bigint, vector array<bigint>"
    few = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (3, [-1, 0])], schema)
    rows = top_k(few, few.withColumnRenamed("id", "query_id"), 10).collect()
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in rows) == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    empty = spark.createDataFrame([], schema)
    assert top_k(empty, few.withColumnRenamed("id", "query_id")).count() == 0
    assert top_k(few, empty.withColumnRenamed("id", "query_id")).count() == 0
