"""Window folds, grace, joins and tables on made-up topics, checked against
hand-derived results and brute-force Python versions."""

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import spark_rows, write_topics
from ledgerflow.operators import fold, joins
from ledgerflow.operators.graph import connected_components
from ledgerflow.plans import reconcile, status, tables


@pytest.mark.parametrize(
    "times, first, last",
    [([100], 100, 100), ([300, 100, 200], 100, 300), ([100, 0], 0, 0), ([100, 0, 200, 300], 200, 300),
     ([-5, -3], -5, 0), ([], 0, 0), ([5, 0, 3, -2, 7], -2, 7), ([-1, 0, 5], -1, 5)],
)
def test_first_last_fold(spark, times, first, last):
    entries = F.array(*[F.struct(F.lit(t).cast("bigint").alias("t")) for t in times]) if times else F.array().cast(
        "array<struct<t:bigint>>")
    r = spark.range(1).select(fold.first_last(entries).alias("b")).first()["b"]
    assert (r["first"], r["last"]) == (first, last)


def _status(pid, ms):
    return json.dumps({"PAYMENT_ID": pid, "UPDATE_TIME": ms, "STATUS": "S", "REASON_CODE": "00"})


def test_grace_drops_only_the_late_record(spark):
    # Made-up records of one partition, arriving in this order.
    times = [10000, 419999, 20000, 420000, 30000]
    recs = [("P1", _status("P1", t), 0, i, t) for i, t in enumerate(times)]
    d = write_topics(spark, tempfile.mkdtemp(), {"status_msgs": recs})
    dropped = status.grace_dropped_status_rows(spark, d).collect()
    assert [r["offset"] for r in dropped] == [4]
    assert dropped[0]["lateness_ms"] == 420000 - 30000
    summary = {r["window_start"].timestamp() * 1000: r for r in status.payment_status_summary_frame(spark, d).collect()}
    assert summary[0]["events"] == ['{ "STATUS":"S", "REASON_CODE":"00"}'] * 2
    hexes = {r["window_start"].timestamp() * 1000: r["key_hex"] for r in status.windowed_summary_records(spark, d).collect()}
    assert hexes[300000] == "503100000000000493E0"
    late = status.late_rows_by_partition(spark, d).first()
    assert (late["n_records"], late["n_out_of_order"], late["n_dropped"]) == (5, 2, 1)


def _txn(pid, t=1):
    return json.dumps({"paymentID": pid, "paymenttimeinMS": t, "fromID": "A", "toID": "B"})


def _card(pid, card="C"):
    return json.dumps({"paymentID": pid, "cardID": card})


@pytest.mark.parametrize(
    "parents, children, routes",
    [([0], [120000], ["matched"]), ([120000], [0], ["matched"]), ([0], [120001], ["childless", "orphan"]),
     ([0, 1000], [2000, 3000], ["matched"] * 4)],
)
def test_interval_join_cases(spark, parents, children, routes):
    t = [("K", _txn("K"), 0, i, ms) for i, ms in enumerate(parents)]
    c = [("K", _card("K"), 0, i, ms) for i, ms in enumerate(children)]
    d = write_topics(spark, tempfile.mkdtemp(), {"txn_msgs": t, "card_msgs": c})
    got = sorted(r["route"] for r in reconcile.windowed_reconcile_frame(spark, d, stamp_ms=0).collect())
    assert got == sorted(routes)


def test_interval_join_matches_brute_force(spark):
    # Made-up events: one hot key and many small ones, times near bucket edges.
    rnd = random.Random(7)
    keys = ["HOT"] * 300 + [f"K{i}" for i in range(200)]
    t = [(rnd.choice(keys), _txn("x"), rnd.randint(0, 3), i, rnd.randint(0, 7_200_000)) for i in range(600)]
    c = [(rnd.choice(keys), _card("x"), rnd.randint(0, 3), i, rnd.randint(0, 7_200_000)) for i in range(600)]
    d = write_topics(spark, tempfile.mkdtemp(), {"txn_msgs": t, "card_msgs": c})
    got = sorted(
        (r["route"], r["parent_partition"], r["parent_offset"], r["child_partition"], r["child_offset"])
        for r in reconcile.windowed_pairs(spark, d, bucket_ms=600_000, stamp_ms=0).collect()
    )
    want = []
    for pk, _, pp, po, pt in t:
        m = [(cp, co) for ck, _, cp, co, ct in c if ck == pk and abs(ct - pt) <= 120_000]
        want += [("matched", pp, po, cp, co) for cp, co in m] or [("childless", pp, po, None, None)]
    for ck, _, cp, co, ct in c:
        if not any(pk == ck and abs(ct - pt) <= 120_000 for pk, _, _, _, pt in t):
            want.append(("orphan", None, None, cp, co))
    assert got == sorted(want, key=lambda x: tuple((v is None, v) for v in x)) or sorted(map(str, got)) == sorted(map(str, want))


def test_merge_and_table_changelog(spark):
    # Made-up changelog of one key: p1, c1, c2 (later offset, older time), parent delete, child delete.
    t = [("K", _txn("12345", 12322222), 0, 0, 1000), ("K", None, 0, 1, 5000)]
    c = [("K", _card("12345", "c1"), 0, 0, 2000), ("K", _card("12345", "c2"), 0, 1, 1500), ("K", None, 0, 2, 6000)]
    d = write_topics(spark, tempfile.mkdtemp(), {"txn_msgs": t, "card_msgs": c})
    rows = sorted(reconcile.table_reconcile_changelog(spark, d, stamp_ms=0).collect(), key=lambda r: r["version"])
    assert [r["route"] for r in rows] == ["childless", "matched", "matched", "orphan", "tombstone"]
    assert rows[2]["cardID"] == "c2" and rows[3]["toID"] == "12345" and rows[3]["paymenttimeinMS"] == 0
    assert rows[4]["paymentID"] is None and not rows[4]["parentPresent"]


def test_current_join_merge_rules(spark):
    t = [("B", _txn("12345", 12322222), 0, 0, 1000), ("T", _txn("12345", 12322222), 0, 1, 1000)]
    c = [("B", _card("12345", "1234"), 0, 0, 1000), ("O", _card("12345", "1234"), 0, 1, 1000)]
    d = write_topics(spark, tempfile.mkdtemp(), {"txn_msgs": t, "card_msgs": c})
    got = {r["key"]: r for r in reconcile.current_payment_join(spark, d, stamp_ms=0).collect()}
    assert (got["B"]["cardID"], got["B"]["fromID"], got["B"]["paymenttimeinMS"]) == ("1234", "A", 12322222)
    assert got["T"]["cardID"] is None and got["T"]["toID"] == "B"
    assert (got["O"]["paymenttimeinMS"], got["O"]["fromID"], got["O"]["toID"]) == (0, None, "12345")
    enc = {r["key"]: json.loads(r["json"]) for r in reconcile.encode_full_payments(spark, d).collect()}
    assert enc["T"]["cardID"] is None and "cardID" in enc["T"] and enc["T"]["creationTime"] == 0


@pytest.mark.parametrize("age, passes", [(120001, True), (239999, True), (0, False), (120000, False), (240000, False)])
def test_age_band(spark, age, passes):
    r = spark.range(1).select(joins.age_band(F.lit(1_000_000 - age), F.lit(1_000_000), 120_000).alias("x")).first()
    assert r["x"] is passes


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"N{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes[:5]), rnd.choice(nodes)) for _ in range(60)] + [
        (rnd.choice(nodes), rnd.choice(nodes)) for _ in range(40)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    v = spark.createDataFrame([(n,) for n in nodes], "v string")
    e = spark.createDataFrame(edges, "a string, b string")
    got = {r["v"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == want


def test_running_fold_equals_the_lists(spark):
    updates = status.payment_status_updates(spark, data_dir("sf0.001"))
    want = updates.withColumn("n_events", F.size("events").cast("bigint")).drop("events", "window_end")
    assert spark_rows(status.payment_window_progress(spark, data_dir("sf0.001")).select(*want.columns)) == spark_rows(want)
    rnd = random.Random(6)
    lists = [[rnd.choice([0, 0, 5, 7, 9, -2, -4]) for _ in range(rnd.randrange(1, 9))] for _ in range(200)]
    rows = spark.createDataFrame([(g, i, t) for g, x in enumerate(lists) for i, t in enumerate(x)], "g int, i int, t bigint")
    got = {(r["g"], r["i"]): (r["first"], r["last"], r["n"]) for r in fold.running_first_last(rows, ["g"], ["i"], "t").collect()}
    for g, times in enumerate(lists):
        first = last = 0
        for i, t in enumerate(times):
            first = t if first == 0 or first > t else first
            last = t if first == 0 or last < t else last
            assert got[g, i] == (first, last, i + 1)


def test_updates_end_in_the_summary(spark):
    updates = status.payment_status_updates(spark, data_dir("sf0.001"))
    assert "aggregate(" not in updates._jdf.queryExecution().optimizedPlan().toString()  # no row folds its whole history again
    want = status.payment_status_summary_frame(spark, data_dir("sf0.001"))
    last = F.max_by(F.struct("window_end", "first_event", "last_event", "events"), F.struct("partition", "offset")).alias("last")
    got = updates.groupBy("payment_id", "window_start").agg(last).select("payment_id", "window_start", "last.*")
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_upserts_are_idempotent_and_match_latest(spark):
    # Made-up changelog with copies, deletes and a re-insert.
    t = [("K1", _txn("K1"), 0, 0, 1), ("K1", _txn("K1", 2), 0, 1, 2), ("K2", _txn("K2"), 0, 2, 3),
         ("K2", None, 0, 3, 4), ("K3", None, 0, 4, 5), ("K3", _txn("K3", 9), 0, 5, 6), (None, _txn("N"), 0, 6, 7),
         ("K4", "{bad", 0, 7, 8)]
    t.append(t[1])
    d = write_topics(spark, tempfile.mkdtemp(), {"txn_msgs": t})
    from ledgerflow.sources.topics import read_topic
    from ledgerflow.sources.records import decode_transactions

    table = tables.VersionedTable(spark, tempfile.mkdtemp())
    incs = tables.offset_increments(read_topic(spark, d, "txn_msgs"), 3)
    for inc in incs + [incs[0], incs[2]]:
        tables.apply_changelog_increment(table, inc, decode_transactions, list(reconcile.PARENT_COLS))
    got = sorted(tuple(r) for r in tables.changelog_table(table, list(reconcile.PARENT_COLS)).collect())
    want = sorted(tuple(r) for r in reconcile.latest_transactions(spark, d).collect())
    assert got == want and {r[0] for r in got} == {"K1", "K3"}
