"""Both reconcile jobs on small made-up topics, with expected rows written by hand."""

import pytest

from helpers import norm, write_topics
from ledgerflow.plans import reconcile

MINUTE = 60_000


@pytest.fixture(scope="module")
def topics(spark, tmp_path_factory):
    """Made-up payments: K1 has both sides, K2 no card details, K3 no transaction, and one value of each side is broken."""
    payment = '{"paymentID": "%s", "paymenttimeinMS": 5, "fromID": "F", "toID": "T"}'
    card = '{"paymentID": "%s", "cardID": "c"}'
    return write_topics(spark, str(tmp_path_factory.mktemp("topics")), {
        "txn_msgs": [("K1", payment % "K1", 0, 0, 0), ("K2", payment % "K2", 0, 1, 0), ("K2", payment % "K2", 0, 1, 0), ("K4", "{'x", 0, 2, 0)],
        "card_msgs": [("K1", card % "K1", 0, 0, MINUTE), ("K3", card % "K3", 0, 1, MINUTE // 2), ("K5", '{"other": 1}', 0, 2, 3 * MINUTE)],
    })


def _rows(df, *cols):
    return sorted(tuple(norm(x) for x in r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", [reconcile.table_reconcile, reconcile.windowed_reconcile])
def test_routes_and_quarantine(spark, topics, tmp_path, job):
    rows = job(spark, topics, dest=str(tmp_path / "out"), stamp_ms=0)
    assert _rows(rows, "key", "route", "fromID", "cardID") == [
        ("K1", "matched", "F", "c"), ("K2", "childless", "F", None), ("K3", "orphan", None, "c"),
    ]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert _rows(bad, "side", "key", "reason") == [("child", "K5", "unknown_field"), ("parent", "K4", "not_json")]


def test_timeouts_report_only_overdue_payments(spark, topics):
    assert _rows(reconcile.timed_out_orphans(spark, topics), "key", "cardID") == [("K3", "c")]
    assert _rows(reconcile.timed_out_childless(spark, topics), "key") == [("K2",)]
    assert reconcile.timed_out_childless(spark, topics, as_of_ms=2 * MINUTE).isEmpty()  # exactly at the timeout
