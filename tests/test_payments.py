"""Payment jobs against plain Python on the tables and on made-up accounts."""

import hashlib
import hmac
import json
import random
import tempfile
from collections import defaultdict

from conftest import data_dir
from helpers import write_topics
from ledgerflow.plans import payments, reconcile, status


def test_event_log_lists_every_record_in_order(spark):
    d = data_dir("sf0.001")
    got = payments.payment_event_log(spark, d, bucket_ms=600_000).collect()
    want = []
    for source, decoded in (("transaction", reconcile.decode_transactions_topic), ("card", reconcile.decode_card_details_topic)):
        want += [(r["key"], source, r) for r in decoded(spark, d).where("key IS NOT NULL AND error IS NULL").collect()]
    want += [(r["payment_id"], "status", r) for r in status.valid_status(spark, d, "payment_id", "timestamp").collect()]
    of = defaultdict(list)
    for key, source, r in want:
        of[key].append((r["timestamp"], payments.SOURCES.index(source), r["partition"], r["offset"]))
    numbered = {(key, *r): i for key, rows in of.items() for i, r in enumerate(sorted(rows), 1)}
    assert {(r["payment_id"], r["timestamp"], payments.SOURCES.index(r["source"]), r["partition"], r["offset"]): r["seq"] for r in got} == numbered
    assert len(got) == len(numbered)
    values = {(r["partition"], r["offset"]): r["value"] for r in spark.read.parquet(f"{d}/card_msgs.parquet").collect()}
    assert all(r["value"] == values[r["partition"], r["offset"]] for r in got if r["source"] == "card")


def _topics(spark, paid, accounts=()):
    """Transactions and account states made up for these tests."""
    txn = [(f"K{i}", json.dumps({"paymentID": f"K{i}", "paymenttimeinMS": t, "fromID": a, "toID": b}), 0, i, i) for i, (a, b, t) in enumerate(paid)]
    states = [(k, v, 0, i, t) for i, (k, v, t) in enumerate(accounts)]
    return write_topics(spark, tempfile.mkdtemp(), {"txn_msgs": txn, **({"account_msgs": states} if states else {})})


def test_velocity_equals_brute_force(spark):
    rnd, hour = random.Random(9), 3_600_000
    times = [0, 1, *(rnd.choice([1, 7, 24, 25, 48, 60]) * hour + rnd.choice([-1, 0, 0, 1, 9]) for _ in range(150))]
    paid = [(rnd.choice(["A", "A", "A", "B", None]), rnd.choice(["X", "Y", "Z", "x", None]), t) for t in times]
    got = {r["key"]: tuple(r)[4:] for r in payments.payment_velocity(spark, _topics(spark, paid)).collect()}
    want = {}
    for i, (a, b, t) in enumerate(paid):
        if a is None or t <= 0:
            continue
        own = [(y, u) for x, y, u in paid if x == a and 0 < u <= t]
        day = [y for y, u in own if u > t - 24 * hour]
        new = None if b is None else not any(y == b and u < t for y, u in own)
        want[f"K{i}"] = (sum(u > t - hour for _, u in own), len(day), len({y for y in day if y is not None}), new)
    assert got == want


def test_exposure_follows_the_money(spark):
    paid = [("A", "B", 1), ("B", "C", 1), ("C", "A", 1), ("Z", "C", 1), ("C", "D", 1), ("D", "D", 1), ("Q", "A", 1), ("G", "H", 1), (None, "B", 1)]
    state = lambda s: json.dumps({"accountID": "x", "status": s})
    accounts = [("A", state(" blocked "), 5), ("Z", state("BLOCKED"), 5), ("Q", state("BLOCKED"), 5), ("Q", state("OPEN"), 6), ("G", state("BLOCKED"), 5), ("G", None, 5)]
    got = {tuple(r) for r in payments.blocked_account_exposure(spark, _topics(spark, paid, accounts)).collect()}
    assert got == {("A", 0, "A"), ("Z", 0, "Z"), ("B", 1, "A"), ("C", 1, "Z"), ("D", 2, "Z")}


def test_returning_payments_equal_brute_force(spark):
    rnd = random.Random(4)
    paid = [(rnd.choice("AAABCDEF"), rnd.choice(["A", "B", "B", "C", "D", "E", "F", "G", None]), rnd.randrange(0, 400)) for _ in range(220)]
    got = {tuple(r) for r in payments.payments_returning_to_payer(spark, _topics(spark, paid), max_ms=40).collect()}
    kept = [(f"K{i}", a, b, t) for i, (a, b, t) in enumerate(paid) if b not in (None, a) and t > 0]
    want = set()
    for key, a, b, t in kept:
        ends = {0: [(u, k) for k, x, y, u in kept if (x, y) == (b, a) and t < u <= t + 40]}
        ends[1] = [
            (v, k) for _, x, c, u in kept if x == b and c != a and u > t
            for k, y, z, v in kept if (y, z) == (c, a) and u < v <= t + 40
        ]
        want |= {(key, n, a, b, min(e)[0] - t, min(e)[1]) for n, e in ends.items() if e}
    assert len({n for _, n, *_ in want}) == 2
    assert got == want


def test_tokens_are_keyed_digests_and_still_join(spark):
    d, secret = data_dir("sf0.001"), "made up for this test"
    rows = payments.pseudonymized_payment_topics(spark, d, secret).collect()
    plain = {("transaction", r["partition"], r["offset"]): r for r in reconcile.decode_transactions_topic(spark, d).where("error IS NULL").collect()}
    plain |= {("card", r["partition"], r["offset"]): r for r in reconcile.decode_card_details_topic(spark, d).where("error IS NULL").collect()}
    token = lambda text: None if text is None else hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()
    assert len(rows) == len(plain)
    for r in rows:
        p = plain[r["topic"], r["partition"], r["offset"]].asDict()
        names = {"key": "key", "payment": "paymentID", "from": "fromID", "to": "toID", "card": "cardID"}
        assert [r[f"{n}_token"] for n in names] == [token(p.get(c)) for c in names.values()]
        assert r["paymenttimeinMS"] == p.get("paymenttimeinMS")
    other = payments.pseudonymized_payment_topics(spark, d).collect()
    assert not {r["key_token"] for r in rows if r["key_token"]} & {r["key_token"] for r in other}
