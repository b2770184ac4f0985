"""Tables built from increments in any order equal the batch jobs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import envelope, spark_rows
from ledgerflow.plans import reconcile, status, tables
from ledgerflow.sources.commits import VersionedTable


def _scattered(topic):
    """Increments whose offsets interleave, newest first, one of them twice."""
    parts = [topic.where(F.col("offset") % 3 == i) for i in (2, 0, 1)]
    return [*parts, parts[0]]


def _backwards(topic):
    return tables.offset_increments(topic, 3)[::-1]


@pytest.mark.parametrize("split", [_scattered, _backwards])
@pytest.mark.parametrize(
    ("topic", "decoder", "fields", "batch"),
    [
        ("txn_msgs", tables.decode_transactions, tables.TRANSACTION_FIELDS, reconcile.latest_transactions),
        ("card_msgs", tables.decode_card_details, tables.CARD_FIELDS, reconcile.latest_card_details),
    ],
)
def test_changelog_tables(spark, split, topic, decoder, fields, batch):
    table = VersionedTable(spark, tempfile.mkdtemp())
    records = tables.read_topic(spark, data_dir("sf0.001"), topic)
    for increment in split(records):
        tables.apply_changelog_increment(table, increment, decoder, list(fields))
    want = batch(spark, data_dir("sf0.001"))
    assert spark_rows(tables.changelog_table(table, list(fields)).select(*want.columns)) == spark_rows(want)
    bad = tables.distinct_records(decoder(records).where("key IS NULL OR error IS NOT NULL"))
    assert tables.rejected_records(table).count() == bad.count() > 0
    assert table.part("offsets").count() == records.select("partition").distinct().count()


@pytest.mark.parametrize("split", [_scattered, _backwards])
def test_summary_table(spark, split):
    table = VersionedTable(spark, tempfile.mkdtemp())
    for increment in split(tables.read_topic(spark, data_dir("sf0.001"), "status_msgs")):
        tables.apply_status_increment(table, increment)
    want = status.payment_status_summary(spark, data_dir("sf0.001"))
    assert spark_rows(tables.summary_table(table).select(*want.columns)) == spark_rows(want)


def test_closed_windows_are_written_once(spark):
    def records(minutes, first):
        value = '{"PAYMENT_ID":"P","UPDATE_TIME":%d,"STATUS":"S","REASON_CODE":"0"}'
        return envelope(spark, [("k", value % m, 0, first + i, m * 60_000) for i, m in enumerate(minutes)])

    table = VersionedTable(spark, tempfile.mkdtemp())
    for i in range(5):
        tables.apply_status_increment(table, records([10 * i, 10 * i + 1, 10 * i + 8], 10 * i))
        assert table.part("windows").where("NOT closed").count() == 1
    assert table.all_parts("windows").where("closed").count() == 9
    late = records([2, 3], 100)  # far behind the stream's time
    tables.apply_status_increment(table, late)
    assert sorted(r["events"] and r["first_event"] for r in tables.summary_table(table).collect()) == [1, 10, 20, 30, 40]  # a time of 0 counts as unset


def test_long_window_drops_repeats_in_one_pass(spark):
    value = '{"PAYMENT_ID":"P","UPDATE_TIME":%d,"STATUS":"S%d","REASON_CODE":"0"}'
    records = envelope(spark, [("k", value % (i + 1, i), 0, i, i) for i in range(3000)] + [("k", value % (9, 9), 0, 3000, 900_000)])
    table = VersionedTable(spark, tempfile.mkdtemp())
    for _ in range(2):  # the window is closed, so the second merge stores its entries again
        tables.apply_status_increment(table, records)
    summary = tables.summary_table(table)
    assert "array_distinct(filter(" not in summary._jdf.queryExecution().optimizedPlan().toString()  # would compare all pairs of entries
    (row,) = summary.collect()
    assert row["events"] == ['{ "STATUS":"S%d", "REASON_CODE":"0"}' % i for i in range(3000)]
    assert (row["first_event"], row["last_event"]) == (1, 3000)
