"""Status jobs on a small made-up topic, with expected rows written by hand."""

import json

import pytest

from helpers import norm, write_topics
from ledgerflow.plans import status

MINUTE = 60_000
DAY = 24 * 60 * MINUTE


def _update(payment, at, state, reason="00"):
    return json.dumps({"PAYMENT_ID": payment, "UPDATE_TIME": at, "STATUS": state, "REASON_CODE": reason})


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """Made-up updates of three payments: a tie in business time, a copy, a retry, a late record and broken values."""
    first = (None, _update("A", 1000, "INITIATED"), 0, 0, 0)
    records = [
        first,
        first,  # the same record landed twice
        (None, _update("A", 3000, "pending "), 0, 1, MINUTE),
        (None, _update("A", 3000, "SETTLED", "R07"), 0, 2, 2 * MINUTE),
        ("k", _update("B", 0, "INITIATED"), 0, 3, 2 * MINUTE),
        ("k", _update("B", 0, "INITIATED"), 0, 7, 2 * MINUTE),  # sent again
        (None, _update("C", 5000, "INITIATED"), 1, 0, DAY),
        (None, _update("A", 2000, "SCREENING"), 1, 1, MINUTE),  # a day late: outside the grace period
        (None, "{'broken", 1, 2, DAY),
        (None, None, 1, 3, DAY),
        (None, None, 1, 4, DAY),
    ]
    return write_topics(spark, str(tmp_path_factory.mktemp("status")), {"status_msgs": records})


def _rows(df, *cols):
    return sorted((tuple(norm(x) for x in r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def test_latest_status_takes_the_later_record_of_a_tie(spark, topic):
    assert _rows(status.latest_payment_status(spark, topic)) == [
        ("A", "SETTLED", "R07", 3000, 4), ("B", "INITIATED", "00", 0, 2), ("C", "INITIATED", "00", 5000, 1),
    ]


def test_lifecycle_bounds_skip_unset_times(spark, topic):
    assert _rows(status.payment_lifecycle_bounds(spark, topic)) == [
        ("A", 1000, 3000, 2000, 4), ("B", None, None, None, 2), ("C", 5000, 5000, 0, 1),
    ]


def test_most_updated_payments(spark, topic):
    assert _rows(status.top_payments_by_events(spark, topic)) == [(1, "A", 4), (2, "B", 2), (3, "C", 1)]


def test_transitions_follow_business_time(spark, topic):
    assert _rows(status.status_transition_counts(spark, topic)) == [
        ("INITIATED", "INITIATED", 1, 1), ("INITIATED", "SCREENING", 1, 1), ("PENDING", "SETTLED", 1, 1), ("SCREENING", "PENDING", 1, 1),
    ]


def test_stuck_payments_need_a_business_time_and_an_open_status(spark, topic):
    assert _rows(status.stuck_payments(spark, topic)) == [("C", "INITIATED", 5000, DAY - 5000)]


def test_largest_windows_equal_the_summary(spark, topic):
    got = _rows(status.largest_status_windows(spark, topic))
    assert got == [(1, "A", 0, 3), (2, "B", 0, 2), (3, "", DAY, 0)]
    summary = status.payment_status_summary_frame(spark, topic).selectExpr("payment_id", "window_start", "size(events)")
    assert _rows(summary) == sorted((r[1:] for r in got), key=repr)


@pytest.mark.parametrize("block", [1, 2, 1 << 16])
def test_numbered_events_equal_the_timeline(spark, topic, block):
    events = {}
    for payment, seq, text in sorted(_rows(status.payment_status_events(spark, topic, block), "payment_id", "seq", "event_text")):
        events.setdefault(payment, []).append(text)
        assert seq == len(events[payment])
    timeline = _rows(status.payment_status_timeline(spark, topic))
    assert [(p, len(e), tuple(e)) for p, e in sorted(events.items())] == timeline
    assert [n for _, n, _ in timeline] == [4, 2, 1]


def test_redelivery_report_and_clean_feed(spark, topic):
    assert _rows(status.redelivered_status_records(spark, topic)) == [(0, 6, 5, 1, 1, 1), (1, 5, 5, 0, 1, 1)]
    assert _rows(status.dedup_status_frame(spark, topic), "partition", "offset") == [
        (0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3),
    ]


def test_summary_job_writes_quarantine_and_summaries(spark, topic, tmp_path):
    summary = status.payment_status_summary(spark, topic, dest=str(tmp_path / "out"))
    assert _rows(summary.selectExpr("payment_id", "window_start", "first_event", "last_event", "size(events)")) == [
        ("", DAY, 0, 0, 0), ("A", 0, 1000, 3000, 3), ("B", 0, 0, 0, 2),
    ]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).where("partition = 1")
    assert _rows(bad, "offset") == [(2,), (3,), (4,)]
