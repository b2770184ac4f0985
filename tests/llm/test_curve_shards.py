"""Hilbert order and shards on made-up metadata."""

import itertools
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.curve_shards import hilbert_index, place_on_curve, shard_by_curve, write_shards


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (1, 5)])
def test_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions))).T
    place = hilbert_index(cells, bits)
    assert sorted(place) == list(range(1 << (bits * dimensions)))
    walk = cells[:, np.argsort(place)]
    assert (np.abs(np.diff(walk, axis=1)).sum(axis=0) == 1).all()


def _docs(spark, n):
    return spark.range(n).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.when(F.col("id") % 11 > 0, F.pmod(F.xxhash64("id"), F.lit(1000))).alias("n_chars"), F.lit("x").alias("curve"), F.lit(1).alias("shard"),
    )


@pytest.mark.parametrize("n", [0, 1, 5, 8, 1003])
def test_counts_differ_by_at_most_one_and_slots_have_no_gaps(spark, n):
    rows = shard_by_curve(_docs(spark, n), ["source", "n_chars"]).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(n))
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_written_shards_have_narrow_ranges(spark):
    docs = _docs(spark, 4000).drop("curve", "shard")
    path = tempfile.mkdtemp() + "/shards"
    write_shards(docs, ["source", "n_chars"], path)
    back = spark.read.parquet(path)
    assert back.count() == 4000
    spread = back.groupBy("shard").agg((F.max("n_chars") - F.min("n_chars")).alias("chars"), F.count_distinct("source").alias("sources")).collect()
    assert len(spread) == 8
    assert sum(r["chars"] < 700 or r["sources"] <= 3 for r in spread) >= 6


def test_written_shards_hold_every_row_once(spark):
    rows = [(1, "a", "x"), (1, "b", "y"), (None, "a", "z"), (2, None, "z"), (2, None, "z")]
    path = tempfile.mkdtemp() + "/shards"
    write_shards(spark.createDataFrame(rows, "doc_id bigint, source string, curve string"), ["source"], path, shards=2)
    back = spark.read.parquet(path).select("doc_id", "source", "curve").collect()
    assert sorted(map(str, map(tuple, back))) == sorted(map(str, rows))


def test_texts_are_placed_by_their_whole_value(spark):
    names = [f"common_crawl_{i}" for i in "0123"] + ["common_crawl_\U0001f600", "", None]
    docs = spark.createDataFrame([(i, names[i % 7]) for i in range(70)], "doc_id bigint, source string")
    placed = {tuple(r) for r in place_on_curve(docs, ["source"]).select("source", "curve").collect()}
    assert len(placed) == 7  # equal texts share a cell
    order = [source for source, _ in sorted(placed, key=lambda p: (p[1], p[0] is not None))]
    assert order == [None, "", *names[:5]]


def test_one_very_common_text_leaves_the_others_in_order(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.expr("if(id % 2 = 0, 'm', lpad(id, 4, '0'))").alias("source"))
    placed = [r["curve"] for r in place_on_curve(docs, ["source"]).orderBy("source").select("curve").collect()]
    assert placed == sorted(placed) and len(set(placed)) >= 16
