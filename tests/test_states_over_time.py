"""Jobs that look up states at a moment, against brute-force versions on made-up topics."""

import json
import random
from collections import Counter

import pytest

from helpers import norm, write_topics
from ledgerflow.plans import accounts, reconcile, status

MINUTE = 60_000
HOUR = 60 * MINUTE


def _rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def topics(spark, tmp_path_factory):
    """Made-up records of a few hot keys: ties, late records, copies, tombstones and values that are not JSON."""
    rnd = random.Random(8)
    t = lambda: rnd.choice([rnd.randrange(0, 5 * HOUR), rnd.randrange(0, 30) * 10 * MINUTE])
    ids = ["A", "B", "a", "A ", None]
    payment = lambda: json.dumps({"paymentID": "x", "paymenttimeinMS": 5, "fromID": rnd.choice(ids), "toID": rnd.choice(ids)})
    state = lambda: json.dumps({"status": rnd.choice(["OPEN", "blocked ", None, 7, {"x": 1}]), "dailyLimit": 3})
    change = lambda: json.dumps({"PAYMENT_ID": rnd.choice("PQ"), "UPDATE_TIME": 1, "STATUS": rnd.choice(["S", "s"]), "REASON_CODE": rnd.choice(["0", None])})
    odd = [None, "null", "{}", "[]", "{'a"]

    def topic(value, keys, n):
        recs = [(rnd.choice(keys), rnd.choice([value(), value(), value(), rnd.choice(odd)]), i % 2, i, t()) for i in range(n)]
        return recs + recs[:9]

    made = {
        "txn_msgs": topic(payment, ["K1", "K2", "K3", None], 150),
        "card_msgs": topic(lambda: '{"paymentID": "x", "cardID": "c"}', ["K1", "K2", "K4", None], 60),
        "account_msgs": topic(state, ["A", "B", None], 120),
        "status_msgs": topic(change, [None], 400),
    }
    return write_topics(spark, str(tmp_path_factory.mktemp("topics")), made), {k: sorted(set(v), key=lambda r: r[3]) for k, v in made.items()}


def _payments(made):
    for key, value, p, o, ms in made["txn_msgs"]:
        if value and value.startswith("{") and value != "{'a":
            yield key, p, o, ms, json.loads(value).get("fromID"), json.loads(value).get("toID")


def _versions(made):
    for key, value, p, o, ms in made["account_msgs"]:
        if key is not None and value not in ("[]", "{'a"):
            s = (json.loads(value or "null") or {}).get("status")
            yield ms, p, o, key, s if isinstance(s, str) else None


def test_account_state_at_payment_time(spark, topics):
    folder, made = topics
    versions = sorted(_versions(made), key=lambda v: v[:3])

    def state(account, ms):
        found = [v for v in versions if v[3] == account and v[0] <= ms]
        return (found[-1][4], found[-1][0]) if found else (None, None)

    want = Counter((k, p, o, ms, a, *state(a, ms), b, *state(b, ms)) for k, p, o, ms, a, b in _payments(made))
    assert _rows(accounts.transactions_with_account_state(spark, folder)) == want


def test_payments_near_account_change(spark, topics):
    folder, made = topics
    want = Counter()
    for k, p, o, ms, a, b in _payments(made):
        for role, account in (("payer", a), ("payee", b)):
            near = [abs(v[0] - ms) for v in _versions(made) if v[3] == account and abs(v[0] - ms) <= 2 * MINUTE]
            if near:
                want[p, o, role, k, ms, account, len(near), min(near)] += 1
    assert want and _rows(accounts.payments_near_account_change(spark, folder)) == want


def test_status_periods(spark, topics):
    folder, made = topics
    want = Counter()
    fields = lambda v: json.loads(v) if v and v.startswith("{") and v not in ("{}", "{'a") else None
    for payment in "PQ":
        records = sorted((ms, p, o, fields(v)) for _, v, p, o, ms in made["status_msgs"] if fields(v) and fields(v)["PAYMENT_ID"] == payment)
        periods = []
        for ms, _, _, v in records:
            state = (v["STATUS"], "null" if v["REASON_CODE"] is None else v["REASON_CODE"])
            if periods and periods[-1][0] == state:
                periods[-1][2] += 1
            else:
                periods.append([state, ms, 1])
        ends = [x[1] for x in periods[1:]] + [None]
        want.update((payment, i, *s, start, end, n) for i, ((s, start, n), end) in enumerate(zip(periods, ends, strict=True), 1))
    assert _rows(status.payment_status_history(spark, folder)) == want


def test_unmatched_backlog(spark, topics):
    folder, _ = topics
    states = {}
    for r in reconcile._joined_changes(spark, folder, 0).collect():
        states.setdefault(r["key"], []).append((r["version"], r["changed_ms"], r["route"]))
    times = [t for s in states.values() for _, t, _ in s]
    want = Counter()
    for hour in range(min(times) // HOUR + 1, max(times) // HOUR + 2):
        now = [max(x for x in s if x[1] < hour * HOUR) for s in states.values() if any(x[1] < hour * HOUR for x in s)]
        for route in ("orphan", "childless"):
            waiting = [t for _, t, r in now if r == route]
            want[hour * HOUR, route, len(waiting), sum(hour * HOUR - t > 2 * MINUTE for t in waiting)] += 1
    assert _rows(reconcile.unmatched_backlog_hourly(spark, folder)) == want


def test_empty_topics(spark, tmp_path):
    folder = write_topics(spark, str(tmp_path), {t: [] for t in ("txn_msgs", "card_msgs", "account_msgs", "status_msgs")})
    for job in (accounts.transactions_with_account_state, accounts.payments_near_account_change, status.payment_status_history,
                reconcile.unmatched_backlog_hourly):
        assert job(spark, folder).isEmpty()


def test_change_replay_does_not_depend_on_blocks(spark, tmp_path):
    """One made-up payment with a long history on two partitions, against plain Python."""
    rnd = random.Random(6)
    payment, card = '{"paymentID": "p%d", "paymenttimeinMS": 1, "fromID": "F", "toID": "T"}', '{"paymentID": "p%d", "cardID": "c"}'
    topics = {
        name: [("HOT", None if rnd.random() < 0.2 else text % i, i % 2, i, i * 10 + rnd.randrange(-60, 60) + 100) for i in range(150)]
        for name, text in (("txn_msgs", payment), ("card_msgs", card))
    }
    folder = write_topics(spark, str(tmp_path), {name: rows + rows[:20] for name, rows in topics.items()})
    changes = []
    for second, rows in enumerate(topics.values()):
        latest = 0
        for _, value, partition, offset, ms in sorted(rows, key=lambda r: r[2:4]):
            latest = max(latest, ms)
            changes.append((latest, second, partition, offset, value is not None))
    want, present = [], [False, False]
    for version, (_, second, partition, offset, there) in enumerate(sorted(changes), 1):
        present[second] = there
        route = {(True, True): "matched", (True, False): "childless", (False, True): "orphan", (False, False): "tombstone"}[tuple(present)]
        want.append((version, ("parent", "child")[second], partition, offset, route))
    for sizes in ({}, {"block_ms": 70, "block_offsets": 9}):
        got = reconcile.table_reconcile_changelog(spark, folder, stamp_ms=0, **sizes)
        assert sorted(tuple(r) for r in got.select("version", "side", "partition", "offset", "route").collect()) == want
