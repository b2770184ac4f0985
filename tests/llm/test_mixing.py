"""Source mixing on made-up documents."""

from collections import Counter

from corpus_pipeline import mix
from ledgerflow.llm.mixing import mix_sources, targets
from ledgerflow.session import shared_root


def _docs(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 37 % 90)), f"s{i % 4}" if i % 9 else None, 7) for i in range(1500)]
    rows += [(2000, None, "s1", 7), (2001, "", "s1", 7), (2002, "\t \n", "only-empty", 7), (2003, "w " * 3000, "s0", 7)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")


def test_words_come_near_their_targets(spark):
    rows, docs = _docs(spark)
    got = mix_sources(docs, [5.0, 2.0, 1.0], share=1.5, block=20).collect()
    source = {r[0]: r[2] for r in rows}
    assert sorted(r["doc_id"] for r in got) == sorted(source)
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        size[source[r["doc_id"]]] += r["size"]
        target[source[r["doc_id"]]] = r["target"]
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    for s, t in target.items():
        assert t <= 2 * size[s] + 1e-6
        assert abs(taken[s] - t) <= (1500 if s == "s0" else 45), s
    again = mix_sources(docs.repartition(5), [5.0, 2.0, 1.0], share=1.5, block=20).collect()
    assert sorted(got) == sorted(again)


def test_excess_is_shared_again_by_weight(spark):
    shared_root(spark)
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 100, 1), ("c", 1000, 1), (None, 500, 1)], "source string, source_size bigint, n_docs bigint")
    got = {r["source"]: r["target"] for r in targets(sizes, [5.0, 2.0, 1.0], 1.0, 2.0).collect()}
    # a stops at 20 and b at 200; c (weight 1) and the null source (weight 5) share 1390, of which null may take 1000.
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 20, "b": 200, "c": 390, None: 1000}


def test_mix_keeps_documents_without_an_id(spark):
    rows = [(None, "", "a", 1), (None, "\n", "a", 2), (3, "", "b", 3)]  # without words, each gets one copy
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    got = mix(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=lambda r: r[3]) == rows


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mix_sources(docs, [1.0]).count() == 0
