"""Conversation repair against a search over all edits; the chat turns are made up for these tests."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from ledgerflow.llm.conversations import repair_conversations, repair_reports

LEGAL = re.compile(r"(s?(ua)+)?")


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _best(rows, faults):
    """Cheapest edits by uniform-cost search over (cost, edits), which needs no states or tables."""
    heap = [(0, "", 0, "", ())]  # cost, edits, rows used, initials, repaired turns
    while heap:
        cost, edits, i, initials, turns = heapq.heappop(heap)
        if i == len(rows) and LEGAL.fullmatch(initials):
            return cost, edits, turns
        if not re.fullmatch(r"s?(ua)*u?", initials):
            continue
        for r in ("user", "assistant"):
            if edits[-2:] != "II":
                heapq.heappush(heap, (cost + 5, edits + "I", i, initials + r[0], (*turns, (r, ""))))
        if i == len(rows):
            continue
        _, role, text = rows[i]
        heapq.heappush(heap, (cost + 2, edits + "D", i + 1, initials, turns))
        if faults[i] in (None, "truncated"):
            more = 5 if faults[i] else 0
            heapq.heappush(heap, (cost + more, edits + "K", i + 1, initials + (role[:1] or "?"), (*turns, (role, text))))
            for r in ("user", "assistant"):
                heapq.heappush(heap, (cost + more + 1, edits + "R", i + 1, initials + r[0], (*turns, (r, text))))


def _expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults = _faults(rows)
    cost, audit, turns = _best(rows, faults)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    text = "\n".join(f"{r}:{x}" for r, x in turns)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def _conversations():
    rnd = random.Random(5)
    made = {2**60 + 1: [(0, "user", "Hi."), (1, "assistant", "Yes?")], None: [(None, None, None), (0, "tool", "é."), (2**60, "user", "Ok!")]}
    for i in range(400):
        made[i] = [
            (rnd.choice([None, *range(12)]), rnd.choice(["user", "assistant", "assistant", "user", "system", "tool", None]),
             rnd.choice(["One.", "Two!", "Three? \n", "cut of", " ", "", None, "漢字.", "Four.", "Five."]))
            for _ in range(rnd.choice([1, 2, 4, 7]))
        ]
    return made


def test_equals_a_search_over_all_edits(spark):
    made = _conversations()
    rows = [(c, t, r, x, "clash") for c, turns in made.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, fault string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in repair_reports(turns).collect()}
    assert got == {c: _expected(t) for c, t in made.items()}
    assert len({a for *_, a, _ in got.values()}) > 50


def test_long_conversation_spans_batches_and_edits_rebuild_it(spark):
    rows = [(i, "user" if i % 2 == 0 or i % 1000 == 1 else "assistant", f"turn {i}.") for i in range(25_000)]
    turns = spark.createDataFrame([(c, *r) for c in (1, 2) for r in rows], "conv_id bigint, turn bigint, role string, text string")
    edits = repair_conversations(turns).where("conv_id = 1").orderBy("step").collect()
    assert [r["step"] for r in edits] == list(range(len(edits)))
    assert [r["edit"] for r in edits] == ["R" if i % 1000 == 1 else "K" for i in range(25_000)]
    kept = [(r["role"], r["text"]) for r in edits if r["edit"] != "D"]
    assert kept == [(("user", "assistant")[i % 2], f"turn {i}.") for i in range(25_000)]
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest()
    reports = repair_reports(turns).select("conv_id", "cost", "repaired_sha256").collect()
    assert sorted(map(tuple, reports)) == [(1, 25, digest), (2, 25, digest)]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair_reports(turns).count() == 0
    assert repair_conversations(turns.withColumn("step", F.lit("x"))).count() == 0
