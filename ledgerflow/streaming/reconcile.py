"""Transactions and card details reconciled as streams, with unmatched payments reported in time.

Both jobs read the two topics as one stream.  How long to wait for the other side is measured against the slowest topic
partition: an event is overdue once *every* partition has passed its time.  So topics may be landed one partition after the other, and
one that has not been read yet holds all reports back; ``partitions`` says how many there are.  Within a partition records may
be ``lateness_ms`` late.  When the input has ended, the ``finish_`` functions settle what still waits.

Each micro-batch is one write with one commit marker, holding new rows, rejected records and what is still open, so a
repeated batch never writes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import joins
from ledgerflow.operators.offset_ranges import offset_ranges, outside_ranges
from ledgerflow.operators.replay import running_max, running_state
from ledgerflow.plans.reconcile import (
    CHILD_COLS, HOUR_MS, INTERVAL_BUCKET_MS, INTERVAL_MS, PARENT_COLS, TIMEOUT_MS, full_payment_json, joined_columns,
)
from ledgerflow.sources.commits import VersionedTable
from ledgerflow.sources.records import decode_card_details, decode_transactions
from ledgerflow.sources.topics import CARD_TOPIC, TRANSACTION_TOPIC, epoch_ms
from ledgerflow.streaming.jobs import FILES, read_topic_stream, triggered

GRACE_MS = 60_000
LATENESS_MS = 3_600_000
NEVER, ALWAYS = -(1 << 60), 1 << 60


def _both_sides(spark: SparkSession, tables_dir: str, files: int) -> tuple[DataFrame, DataFrame]:
    return read_topic_stream(spark, tables_dir, TRANSACTION_TOPIC, files), read_topic_stream(spark, tables_dir, CARD_TOPIC, files)


def _progress(table: VersionedTable, new: DataFrame) -> DataFrame:
    """Largest record time of each topic partition (``source``) so far."""
    old = table.part("progress")
    times = new.select("source", "ts_ms")
    return (times if old is None else times.unionByName(old)).groupBy("source").agg(F.max("ts_ms").alias("ts_ms"))


def _expiry(progress: DataFrame, partitions: int, lateness_ms: int) -> int:
    """The record time that every partition has passed; ``NEVER`` before all ``partitions`` have been seen."""
    seen, slowest = progress.agg(F.count("*"), F.min("ts_ms")).first()
    return slowest - lateness_ms if seen and seen >= partitions else NEVER


# ---------------------------------------------------------------------------
# Windowed reconcile


def windowed_table(spark: SparkSession, dest: str) -> VersionedTable:
    """Output of the windowed reconcile: parts ``rows`` and ``rejected``, and the open events."""
    return VersionedTable(spark, f"{dest}/windowed")


def _events(decoded: DataFrame, cols: list[str]) -> DataFrame:
    e = decoded.where(F.col("key").isNotNull() & ~F.col("is_tombstone") & F.col("error").isNull())
    return e.select(
        "key", "partition", "offset", epoch_ms("timestamp").alias("ts_ms"), *cols, F.lit(True).alias("fresh"), F.lit(False).alias("settled")
    )


def _settle(table: VersionedTable, sides: list[DataFrame | None], expiry: int, stamp_ms: int | None, **parts: DataFrame) -> None:
    """Write new pairs and the events that stay alone past ``expiry``, and keep the events that can still be paired.

    An event stays for one more interval after it is settled, for partners that are not settled yet.
    """
    due = lambda ts: ts + INTERVAL_MS + GRACE_MS
    open_ = []
    for name, new in zip(("parents", "children"), sides, strict=True):
        old = table.part(name)
        open_.append(old if new is None else new if old is None else old.unionByName(new))
    j = joins.interval_outer_join(*open_, INTERVAL_MS, INTERVAL_BUCKET_MS)
    p, c = F.col("p"), F.col("c")
    alone = p.isNull() | c.isNull()
    overdue = (due(F.coalesce("p.ts_ms", "c.ts_ms")) < expiry) & ~F.coalesce("p.settled", "c.settled")
    rows = j.where(F.when(alone, overdue).otherwise(p["fresh"] | c["fresh"])).select(*joined_columns(stamp_ms))
    waiting = [
        e.where(due(F.col("ts_ms")) + INTERVAL_MS >= expiry)
        .withColumns({"settled": F.col("settled") | (due(F.col("ts_ms")) < expiry), "fresh": F.lit(False)})
        for e in open_
    ]
    table.commit(rows=rows.withColumn("value", full_payment_json()), parents=waiting[0], children=waiting[1], **parts)


def start_windowed_reconcile(
    spark: SparkSession, tables_dir: str, dest: str, checkpoint: str, partitions: int, lateness_ms: int = LATENESS_MS,
    stamp_ms: int | None = None, available_now: bool = True, files: int = FILES,
) -> StreamingQuery:
    """Start the windowed reconcile: matches at once, unmatched events when the slowest of ``partitions`` has passed their interval and grace.

    State holds the events of that time only.  Copies of records are recognised by their offsets, however late they come.
    """
    txn, card = _both_sides(spark, tables_dir, files)
    table = windowed_table(spark, dest)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["source", "offset"]).persist()
        seen = table.part("offsets")
        fresh = outside_ranges(batch, seen).persist()
        decoded = [
            decode(fresh.where(F.col("side") == side)).withColumn("side", F.lit(side))
            for side, decode in (("parent", decode_transactions), ("child", decode_card_details))
        ]
        bad = [d.where("key IS NULL OR error IS NOT NULL").select("side", "partition", "offset", "key", "error") for d in decoded]
        progress = _progress(table, fresh.withColumn("ts_ms", epoch_ms("timestamp")))
        _settle(
            table, [_events(decoded[0], PARENT_COLS), _events(decoded[1], CHILD_COLS)], _expiry(progress, partitions, lateness_ms), stamp_ms,
            progress=progress, offsets=offset_ranges(batch, seen), rejected=bad[0].unionByName(bad[1]),
        )
        fresh.unpersist()
        batch.unpersist()

    both = txn.withColumn("side", F.lit("parent")).unionByName(card.withColumn("side", F.lit("child")))
    w = both.withColumn("source", F.concat_ws(":", "side", "partition")).writeStream.foreachBatch(write)
    return triggered(w.option("checkpointLocation", checkpoint), available_now).start()


def finish_windowed_reconcile(spark: SparkSession, dest: str, stamp_ms: int | None = None) -> None:
    """Report all events that still wait, since no more input comes."""
    table = windowed_table(spark, dest)
    if table.version():
        _settle(table, [None, None], ALWAYS, stamp_ms, progress=table.part("progress"), offsets=table.part("offsets"))


def read_windowed_reconcile(spark: SparkSession, dest: str) -> DataFrame:
    """All routed rows so far, each with ``value``, its record as JSON."""
    return windowed_table(spark, dest).all_parts("rows")


# ---------------------------------------------------------------------------
# Table reconcile with keyed state


def _side_records(decoded: DataFrame, side: str, cols: list[str]) -> DataFrame:
    """Records of one side with their fields in a struct named after it; ``error`` also names a missing key."""
    return decoded.select(
        "key", F.lit(side).alias("side"), "partition", "offset", epoch_ms("timestamp").alias("ts_ms"),
        F.when(F.col("key").isNull(), F.lit("null_key")).otherwise(F.col("error")).alias("error"),
        F.struct((~F.col("is_tombstone")).alias("live"), *cols).alias(side),
    )


def _holders(version: int, above: int = 0) -> list[int]:
    """Versions whose ``states`` together hold all that changed after version ``above``.

    Version ``n`` also repeats what changed in the versions before it, back to ``n - (n & -n)``.  So few versions are read,
    and a state is written again only when the number of versions doubles.
    """
    found = []
    while version > above:
        found.append(version)
        version -= version & -version
    return found


def _newest(states: DataFrame) -> DataFrame:
    return states.groupBy("key").agg(F.max_by(F.struct("changes", "parent", "child"), "changes").alias("s")).select("key", "s.*")


def _next_states(table: VersionedTable, new: DataFrame | None) -> DataFrame:
    """The ``states`` part of the next version, with one row per key: ``new`` ones and those that it repeats."""
    last = table.version()
    held = _holders(last, above=last + 1 - (last + 1 & -(last + 1)))
    if not held:
        return table.part("states").where("false") if new is None else new
    old = table.all_parts("states", held)
    return _newest(old if new is None else old.unionByName(new))


def apply_table_records(records: DataFrame, states: DataFrame | None) -> DataFrame:
    """Apply new records to the ``states`` of their keys and give the state after each, as ``parent`` and ``child``.

    Order is the running maximum record time of a side, then parent before child, then partition and offset.  A record that is not newer than
    its side's current one is a copy or was replaced.  Deleted keys keep a state, so that a late copy cannot bring them back.
    ``next_ms`` is null for a key's last record.
    """
    if states is None:
        rows = records.withColumns({"changes": F.lit(0).cast("bigint"), "last_ms": F.lit(None).cast("bigint")})
        before = {"parent": F.lit(None), "child": F.lit(None)}
    else:
        old = _newest(states.join(records.select("key").distinct(), "key", "left_semi"))
        old = old.select("key", "changes", F.col("parent").alias("old_parent"), F.col("child").alias("old_child"))
        own = lambda field: F.when(F.col("side") == "parent", F.col(f"old_parent.{field}")).otherwise(F.col(f"old_child.{field}"))
        place = F.struct("partition", "offset") > F.struct(own("partition"), own("offset"))
        rows = records.join(old, "key", "left").where(own("offset").isNull() | place).withColumn("last_ms", own("ts_ms"))
        before = {side: F.col(f"old_{side}") for side in ("parent", "child")}
    rows = running_max(rows.fillna(0, ["changes"]), ["key", "side"], "ts_ms", "max_ms")
    rows = rows.withColumns({"changed_ms": F.greatest("max_ms", "last_ms"), "second": F.col("side") == "child"})
    now = {
        side: F.when(F.col("side") == side, F.struct("partition", "offset", F.col("changed_ms").alias("ts_ms"), f"{side}.*"))
        for side in ("parent", "child")
    }
    done = running_state(rows.withColumns(now), "key", "changed_ms", ["second", "partition", "offset"], ["parent", "child"], HOUR_MS)
    return done.select(
        "key", "side", "partition", "offset", "ts_ms", "next_ms", (F.col("changes") + F.col("version")).alias("changes"),
        *(F.coalesce(side, before[side]).alias(side) for side in ("parent", "child")),
    )


def reconcile_table(spark: SparkSession, dest: str) -> VersionedTable:
    """Output of the table reconcile: parts ``changes``, ``reports`` and ``rejected``, and the keys that wait."""
    return VersionedTable(spark, f"{dest}/table")


def _merged(applied: DataFrame, stamp_ms: int | None) -> DataFrame:
    """Joined records as the batch job has them, with their route; ``tombstone`` if neither side is left."""
    live = [F.when(F.col(f"{side}.live"), F.col(side)).alias(short) for side, short in (("parent", "p"), ("child", "c"))]
    route = F.coalesce(joins.route(F.col("p").isNotNull(), F.col("c").isNotNull()), F.lit("tombstone"))
    found = applied.select("*", *live).select(
        "key", F.lit("change").alias("event"), F.col("changes").alias("change"), "side", "partition", "offset",
        F.greatest("parent.ts_ms", "child.ts_ms").alias("last_change"), route.alias("route"),
        *joins.merge_parent_child(F.col("p"), F.col("c"), stamp_ms),
    )
    return found.withColumn("value", F.when(F.col("route") != "tombstone", full_payment_json()))


def _report_overdue(table: VersionedTable, newest: DataFrame | None, expiry: int, timeout_ms: int, **parts: DataFrame) -> None:
    """Write ``parts``, and report the keys that wait for their other side since before ``expiry`` less the timeout.

    ``newest`` has the last change of each key with new records.  Only keys that wait are looked through.  A later change takes a key's
    place, so a match ends the wait.
    """
    old = table.part("waiting")
    states = old if newest is None else newest if old is None else old.unionByName(newest)
    last = states.groupBy("key").agg(F.max_by(F.struct(*states.columns), "change").alias("s")).select("s.*")
    waiting = last.where(F.col("route").isin("orphan", "childless"))
    overdue = F.col("last_change") + timeout_ms < expiry
    table.commit(waiting=waiting.where(~overdue), reports=waiting.where(overdue).withColumn("event", F.lit("timeout")), **parts)


def start_table_reconcile(
    spark: SparkSession, tables_dir: str, dest: str, checkpoint: str, partitions: int, timeout_ms: int = TIMEOUT_MS,
    lateness_ms: int = LATENESS_MS, stamp_ms: int | None = None, available_now: bool = True, files: int = FILES,
) -> StreamingQuery:
    """Start the table reconcile: the joined record after every change of a key, and one report for each unmatched state that lasts too long.

    The state of a key is its current record on each side.  Records that cannot be decoded or have no key are written once to ``rejected``.
    """
    txn, card = _both_sides(spark, tables_dir, files)
    records = _side_records(decode_transactions(txn), "parent", PARENT_COLS).unionByName(
        _side_records(decode_card_details(card), "child", CHILD_COLS), allowMissingColumns=True
    )
    table = reconcile_table(spark, dest)

    def write(batch: DataFrame, batch_id: int) -> None:
        done = table.part("batch")
        if done is not None and done.first()["id"] >= batch_id:
            return  # written before a restart
        place = ["side", "partition", "offset"]
        batch = batch.dropDuplicates(place).persist()
        bad = batch.where(F.col("error").isNotNull()).select(*place, "key", "error", "ts_ms")
        version = table.version()
        if version:
            bad = bad.join(table.all_parts("rejected").select(*place), place, "left_anti")
        states = table.all_parts("states", _holders(version)) if version else None
        applied = apply_table_records(batch.where(F.col("error").isNull()).drop("error"), states).persist()
        timed = applied.select("side", "partition", "ts_ms").unionByName(bad.select("side", "partition", "ts_ms"))
        progress = _progress(table, timed.withColumn("source", F.concat_ws(":", "side", "partition")))
        last = applied.where(F.col("next_ms").isNull())
        _report_overdue(
            table, _merged(last, stamp_ms), _expiry(progress, partitions, lateness_ms), timeout_ms,
            changes=_merged(applied, stamp_ms), states=_next_states(table, last.select("key", "changes", "parent", "child")),
            progress=progress, batch=spark.range(batch_id, batch_id + 1), rejected=bad.drop("ts_ms"),
        )
        applied.unpersist()
        batch.unpersist()

    w = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return triggered(w, available_now).start()


def finish_table_reconcile(spark: SparkSession, dest: str, timeout_ms: int = TIMEOUT_MS) -> None:
    """Report all keys that are overdue at the largest record time, since no more input comes."""
    table = reconcile_table(spark, dest)
    if table.version():
        progress = table.part("progress")
        last = progress.agg(F.max("ts_ms")).first()[0]
        _report_overdue(
            table, None, NEVER if last is None else last, timeout_ms,
            progress=progress, batch=table.part("batch"), states=_next_states(table, None),
        )


def read_table_reconcile(spark: SparkSession, dest: str) -> DataFrame:
    """All changes and timeout reports so far, each with ``value``, the joined record as JSON."""
    table = reconcile_table(spark, dest)
    return table.all_parts("changes").unionByName(table.all_parts("reports"))
