"""Ranges of processed offsets against plain sets."""

import random

from ledgerflow.operators.offset_ranges import offset_ranges, outside_ranges


def _ranges(offsets):
    out = []
    for o in sorted(offsets):
        if out and out[-1][1] == o - 1:
            out[-1][1] = o
        else:
            out.append([o, o])
    return [tuple(r) for r in out]


def test_ranges_equal_sets_for_any_order_of_increments(spark):
    rnd = random.Random(1)
    schema = "source string, offset bigint, value string"
    seen, ranges = {"a": set(), "b": set()}, None
    for _ in range(4):
        rows = [(s, rnd.randrange(40) + 100, "x") for s in "ab" for _ in range(12)]
        new = spark.createDataFrame(rows, schema)
        fresh = sorted(tuple(r)[:2] for r in outside_ranges(new, ranges).collect())
        assert fresh == sorted((s, o) for s, o, _ in rows if o not in seen[s])
        for s, o, _ in rows:
            seen[s].add(o)
        ranges = spark.createDataFrame(offset_ranges(new, ranges, block_offsets=7).collect(), "source string, low bigint, high bigint")
        assert sorted(map(tuple, ranges.collect())) == [(s, *r) for s in "ab" for r in _ranges(seen[s])]
