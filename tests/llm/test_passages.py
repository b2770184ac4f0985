"""Shared passages on made-up texts with planted repeats."""

import itertools
import random

import numpy as np

from ledgerflow.llm.passages import GAP, SEED, align, chains, shared_passages


def test_chains_are_the_best_by_brute_force():
    rnd = random.Random(8)
    for _ in range(60):
        points = sorted({(rnd.randrange(60), rnd.randrange(60)) for _ in range(9)})
        a, b = [p for p, _ in points], [q for _, q in points]

        def score(chain):
            return SEED * len(chain) - GAP * sum(a[j] - a[i] + b[j] - b[i] for i, j in itertools.pairwise(chain))

        rising = [
            c for n in range(1, len(a) + 1) for c in itertools.combinations(range(len(a)), n)
            if all(a[i] < a[j] and b[i] < b[j] for i, j in itertools.pairwise(c))
        ]
        found = chains(a, b)
        assert abs(score(found[0]) - max(map(score, rising))) < 1e-9
        assert sorted(i for c in found for i in c) == list(range(len(a)))


def test_alignment_spans_an_inserted_word():
    x = np.arange(100, 160)
    y = np.concatenate([[1, 2], x[:30], [7], x[30:], [3]])
    assert align(x, y, [5, 40], [7, 43]) == (0, 60, 2, 63, 60)


def test_planted_passages_are_found_and_clean_texts_left_alone(spark):
    rnd = random.Random(1)
    vocabulary = [f"wort{i}" for i in range(500)]
    prose = lambda n: rnd.choices(vocabulary, k=n)
    passage = prose(70)
    fuzzy = [*passage[:25], "changed", *passage[26:48], "more", "words", *passage[48:]]
    docs = {i: prose(rnd.choice([5, 60, 300])) for i in range(1, 30)}
    docs[40] = prose(30) + passage + prose(12)
    docs[41] = passage
    docs[42] = prose(9) + fuzzy
    docs[43] = prose(30) + passage[:45] + prose(20)  # too short to count
    docs[44] = prose(15000) + [w.upper() for w in passage] + prose(1000)
    rows = [(i, " ".join(w), 0) for i, w in docs.items()] + [(50, None, 0), (51, "", 0), (None, " ".join(passage), 0), (41, " ".join(passage), 0)]
    got = {r["doc_id"]: r for r in shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string, at int")).collect()}
    assert {i: (r["source_id"], r["start_word"], r["end_word"], r["source_start"], r["source_end"]) for i, r in got.items()} == {
        41: (40, 0, 70, 30, 100), 42: (40, 9, 81, 30, 100), 44: (40, 15000, 15070, 30, 100),
    }
    assert got[42]["matched"] == 69


def test_changed_passages_are_found(spark):
    rnd = random.Random(11)
    word = lambda: f"w{rnd.randrange(20_000)}"
    docs, planted = [], {}
    for size in (50, 80):
        for every in (5, 8, 10):
            for even in (True, False):
                for _ in range(25):
                    passage = [word() for _ in range(size)]
                    at = range(every - 1, size, every) if even else rnd.sample(range(size), size // every)
                    changed = [word() if i in at else w for i, w in enumerate(passage)]
                    for p in (passage, changed):
                        docs.append((len(docs), " ".join([*(word() for _ in range(30)), *p, *(word() for _ in range(30))])))
                    planted.setdefault((size, every), []).append(len(docs) - 1)
    # Ends that changed do not belong to a match, so a passage of 50 words may come out a little shorter.
    found = {r["doc_id"]: r for r in shared_passages(spark.createDataFrame(docs, "doc_id bigint, text string"), min_words=40, percent=75).collect()}
    assert all(r["source_id"] == i - 1 for i, r in found.items())
    shares = {kind: sum(i in found for i in ids) / len(ids) for kind, ids in planted.items()}
    assert min(shares.values()) >= 0.7 and sum(shares.values()) / len(shares) >= 0.9, shares


def test_passages_are_found_although_earlier_texts_hold_their_parts(spark):
    rnd = random.Random(5)
    prose = lambda n: [f"w{rnd.randrange(20_000)}" for _ in range(n)]
    passage, changed, repeated = prose(70), prose(70), prose(70)
    other = [*changed[:12], "new", *changed[13:50], "new", *changed[51:]]
    texts = [
        prose(20) + passage[:40] + prose(20), prose(9) + passage[30:] + prose(20),
        # These hold a part next to other known text.
        passage[:40] + changed[:40], changed[30:] + passage[30:],
        prose(30) + passage + prose(30), prose(10) + passage + prose(10), prose(15) + changed, prose(25) + other + prose(5),
        repeated[:40] + prose(30) + repeated[30:] + prose(30) + repeated, prose(5) + repeated,
    ]
    rows = shared_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string")).collect()
    found = {(r["doc_id"], r["source_id"], r["start_word"], r["end_word"], r["source_start"], r["matched"]) for r in rows}
    assert found == {(5, 4, 10, 80, 30, 70), (7, 6, 25, 95, 15, 68), (9, 8, 5, 75, 140, 70)}


def test_every_seed_is_compared(spark):
    rnd = random.Random(3)
    prose = lambda n: [f"w{rnd.randrange(20_000)}" for _ in range(n)]
    docs = []
    for _ in range(100):
        passage = prose(54)
        changed = [w if i % 5 != 4 else "new" for i, w in enumerate(passage)]
        docs += [prose(9) + passage, prose(20) + changed + prose(9)]
    rows = shared_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["source_id"]) for r in rows} == {(i, i - 1) for i in range(1, 200, 2)}


def test_empty_table(spark):
    assert shared_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
