"""Near-duplicate groups against a brute-force comparison of all pairs, on made-up texts."""

import random

from ledgerflow.llm.near_duplicates import _links, near_duplicates


def _set(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _brute(docs, size, percent):
    sets = {i: _set(t, size) for i, t in docs if i is not None}
    group = {i: i for i in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_groups_match_brute_force(spark):
    rnd = random.Random(3)
    vocabulary = [f"Wort{i}é" for i in range(400)]
    phrase = " ".join(rnd.choices(vocabulary, k=40))
    docs = []
    for i in range(60):
        words = rnd.choices(vocabulary, k=rnd.choice([3, 30, 120, 400]))
        docs.append(" ".join(words) + (" " + phrase if i % 3 == 0 else ""))
        for _ in range(rnd.choice([0, 0, 1, 12])):
            near = list(words)
            for _ in range(rnd.choice([0, 1, 2, 5])):
                near[rnd.randrange(len(near))] = rnd.choice(vocabulary)
            docs.append("\n".join(near).upper() if i % 2 == 0 else "\t".join(near))
    docs += [None, "", " \n", "one", "ONE", "one two", "one  two", "x " * 5000, "x " * 4000]
    rows = list(enumerate(docs, start=5))
    rnd.shuffle(rows)
    df = spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], "doc_id bigint, text string, n string, component_id int")
    for size, percent in ((3, 85), (5, 80)):
        got = near_duplicates(df, size, percent).collect()
        assert len(got) == len(rows)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _brute(rows, size, percent)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_links_depend_on_full_sets_alone(spark):
    rows = [(1, [1] * 64, list(range(18))), (2, [2] * 64, list(range(2, 20))), (3, [1] * 64, list(range(3, 21)))]
    sets = spark.createDataFrame(rows, "rep bigint, signature array<int>, shingles array<bigint>")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a bigint, b bigint")
    assert [tuple(r) for r in _links(pairs, sets, 80).collect()] == [(1, 2)]  # 16 of 20, and 15 of 21


def test_empty_table_and_odd_ids(spark):
    schema = "doc_id bigint, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f")], schema)
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in near_duplicates(odd).collect())
    assert got == [(0, 0, True), (2, 2, True), (4, 2, False), (4, 2, False)]
