"""Streams over topics landed as several files, stopped midway and restarted."""

import json
import tempfile

import pytest

from pyspark.sql import functions as F

from helpers import spark_rows
from conftest import data_dir
from ledgerflow.plans import reconcile, status, tables
from ledgerflow.streaming import jobs
from ledgerflow.streaming import reconcile as stream

TOPICS = {"extract": ["doc_msgs"], "summary": ["status_msgs"], "join": ["txn_msgs", "card_msgs"]}


def _land(spark, folder, topics, parts):
    """Land the given topic partitions as one more file each, in offset order."""
    for topic in topics:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{topic}.parquet")
        for p in parts:
            rows.where(F.col("partition") == p).orderBy("offset").coalesce(1).write.mode("append").parquet(f"{folder}/{topic}.parquet")


def _run(spark, job, start, **more):
    """Process two partitions, stop, land the others (and the first again), and restart."""
    folder, dest = tempfile.mkdtemp(), tempfile.mkdtemp()
    topics = TOPICS[job]
    parts = sorted(r[0] for r in spark.read.parquet(f"{data_dir('sf0.001')}/{topics[0]}.parquet").select("partition").distinct().collect())
    for again in (parts[:2], [*parts[2:], parts[0]]):
        _land(spark, folder, topics, again)
        jobs.run_to_end(start(spark, folder, dest, f"{dest}/checkpoint", files=3, **more))
    return dest


def test_summary_equals_the_batch_form(spark):
    dest = _run(spark, "summary", jobs.start_status_summary)
    want = status.payment_status_summary(spark, data_dir("sf0.001"))
    assert spark_rows(jobs.read_status_summary(spark, dest).select(*want.columns)) == spark_rows(want)


def _rejected(spark):
    """Join records without a key or with an error, from the batch decoders."""
    sides = (("parent", reconcile.decode_transactions_topic), ("child", reconcile.decode_card_details_topic))
    return sorted(
        (side, r["partition"], r["offset"])
        for side, decoded in sides for r in decoded(spark, data_dir("sf0.001")).where("key IS NULL OR error IS NOT NULL").collect()
    )


def test_windowed_routes_equal_the_batch_form(spark):
    dest = _run(spark, "join", stream.start_windowed_reconcile, partitions=8, stamp_ms=0)
    early = stream.read_windowed_reconcile(spark, dest)
    assert early.where("route <> 'matched'").count() > 200  # most are reported before the end
    stream.finish_windowed_reconcile(spark, dest, stamp_ms=0)
    want = reconcile.windowed_reconcile_frame(spark, data_dir("sf0.001"), stamp_ms=0)
    got = stream.read_windowed_reconcile(spark, dest)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)
    assert all(json.loads(r["value"])["paymentID"] == r["paymentID"] for r in got.collect())
    bad = stream.windowed_table(spark, dest).all_parts("rejected").collect()
    assert sorted((r["side"], r["partition"], r["offset"]) for r in bad) == _rejected(spark)


def test_unseen_partition_holds_reports_back(spark):
    dest = _run(spark, "join", stream.start_windowed_reconcile, partitions=9, stamp_ms=0)
    assert stream.read_windowed_reconcile(spark, dest).where("route <> 'matched'").isEmpty()


def test_table_changes_and_reports(spark):
    dest = _run(spark, "join", stream.start_table_reconcile, partitions=8, stamp_ms=0)
    stream.finish_table_reconcile(spark, dest)
    rows = stream.read_table_reconcile(spark, dest).toPandas()
    changes, reports = rows[rows["event"] == "change"], rows[rows["event"] == "timeout"]
    assert not changes.duplicated(["key", "side", "partition", "offset"]).any()
    last = changes.sort_values("change").drop_duplicates("key", keep="last")
    want = {r["key"]: r for r in reconcile.current_payment_join_frame(reconcile.decoded_sides(spark, data_dir("sf0.001")), 0).collect()}
    fields = ["paymentID", "cardID", "paymenttimeinMS", "fromID", "toID", "parentPresent", "childPresent"]
    live = last[last["route"] != "tombstone"]
    clean = lambda v: None if v != v else v
    assert {r["key"]: [clean(r[f]) for f in fields] for r in live.to_dict("records")} == {k: [r[f] for f in fields] for k, r in want.items()}
    end = max(r["timestamp"] for t in TOPICS["join"] for r in spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").collect())
    alone = {k for k, r in want.items() if r["parentPresent"] != r["childPresent"] and (end - r["last_change"]).total_seconds() > 120}
    assert sorted(reports["key"]) == sorted(alone) and len(alone) > 50
    bad = stream.reconcile_table(spark, dest).all_parts("rejected").collect()
    assert sorted((r["side"], r["partition"], r["offset"]) for r in bad) == _rejected(spark)


def test_table_states_continue_over_batches(spark):
    """Made-up records of few keys: applied in five parts, with copies, they give what they give at once."""
    fields = "live boolean, paymentID string"
    schema = f"key string, side string, partition int, offset bigint, ts_ms bigint, parent struct<{fields}>, child struct<{fields}>"
    rows = []
    for i in range(40):
        side = "parent" if i % 3 else "child"
        value = (i % 7 != 0, f"p{i}")
        rows.append((f"k{i % 4}", side, 0, i, 1000 * i, value if side == "parent" else None, value if side == "child" else None))
    cols = ["key", "side", "partition", "offset", "changes", "parent", "child"]
    whole = stream.apply_table_records(spark.createDataFrame(rows, schema), None)
    assert "Pandas" not in whole._jdf.queryExecution().toString()  # a Python call for each key does not scale
    table, got = tables.VersionedTable(spark, tempfile.mkdtemp()), []
    for i in range(5):
        version = table.version()
        states = table.all_parts("states", stream._holders(version)) if version else None
        part = spark.createDataFrame(rows[max(0, 8 * i - 3) : 8 * i + 8], schema)
        applied = stream.apply_table_records(part, states)
        got += [tuple(r) for r in applied.select(*cols).collect()]
        table.commit(states=stream._next_states(table, applied.where("next_ms IS NULL").select("key", "changes", "parent", "child")))
    assert sorted(got, key=str) == sorted((tuple(r) for r in whole.select(*cols).collect()), key=str)


def test_interrupted_merge_leaves_no_trace(spark):
    topic = tables.read_topic(spark, data_dir("sf0.001"), "txn_msgs")
    table = tables.VersionedTable(spark, tempfile.mkdtemp())
    halves, thirds = tables.offset_increments(topic, 2), tables.offset_increments(topic, 3)
    fields = list(tables.TRANSACTION_FIELDS)

    def broken(records):
        stop = F.when(F.col("offset") >= 0, F.raise_error(F.lit("stopped"))).cast("string")
        return tables.decode_transactions(records).withColumn("paymentID", F.coalesce(stop, "paymentID"))

    with pytest.raises(Exception, match="stopped"):
        tables.apply_changelog_increment(table, halves[0], broken, fields)
    assert table.version() == 0 and table.part("state") is None
    for increment in thirds:
        tables.apply_changelog_increment(table, increment, tables.decode_transactions, fields)
    got = tables.changelog_table(table, fields)
    want = reconcile.latest_transactions(spark, data_dir("sf0.001"))
    common = [c for c in want.columns if c in got.columns]
    assert spark_rows(got.select(*common)) == spark_rows(want.select(*common))
    assert tables.rejected_records(table).count() > 0


def test_sink_records_hold_the_windowed_rows(spark):
    records = reconcile.windowed_reconcile_records(spark, data_dir("sf0.001")).collect()
    want = reconcile.windowed_reconcile_frame(spark, data_dir("sf0.001"), stamp_ms=0).collect()
    place = ["key", "route", "parent_partition", "parent_offset", "child_partition", "child_offset"]
    fields = ["paymentID", "cardID", "paymenttimeinMS", "fromID", "toID", "creationTime", "parentPresent", "childPresent"]
    key = lambda r: str([r[c] for c in place])
    assert {key(r): json.loads(r["value"]) for r in records} == {key(r): {f: r[f] for f in fields} for r in want}
    assert len(records) == len(want)
