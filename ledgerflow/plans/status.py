"""Jobs over the payment status topic.

The centre is the summary job: status records re-keyed by payment, grouped
into 5-minute tumbling windows of record time, records behind the 2-minute
grace period dropped, and each window folded into its status history and
first/last business update time.  The other jobs read the same parsed
records for field checks, quarantine reports and payment analytics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import json as J
from ledgerflow.operators import fold
from ledgerflow.operators.stream_time import grace_expired, window_start_ms, with_stream_time
from ledgerflow.session import work_dir
from ledgerflow.sources import sinks
from ledgerflow.sources.records import normalized_status, status_records
from ledgerflow.sources.topics import (
    STATUS_TOPIC,
    distinct_records,
    from_epoch_ms,
    read_topic,
    utc_date,
    utc_hour,
)

WINDOW_MS = 5 * 60_000
GRACE_MS = 2 * 60_000
FINAL_STATUSES = ["SETTLED", "REJECTED", "FAILED", "REVERSED", "CANCELLED"]
HISTORY_BLOCK_OFFSETS = 1 << 16
TRANSITION_BUCKET_MS = 3_600_000
HISTORY_BUCKET_MS = 10 * 60_000
#: What the summary and its quarantine report need of a parsed record.
PARSED_COLUMNS = [
    "key", "partition", "offset", "timestamp", "ts_ms", "value_null", "json_ok", "valid", "problem",
    "payment_id", "status", "reason_code", "update_time",
]


def status_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_records(read_topic(spark, tables_dir, STATUS_TOPIC))


def valid_status(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Valid status records (an object with all four fields), one per record."""
    r = status_topic(spark, tables_dir).where("valid")
    return distinct_records(r.select("partition", "offset", *cols))


# ---------------------------------------------------------------------------
# Field reading


def status_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field texts of PAYMENT_ID, STATUS and REASON_CODE for every object."""
    r = status_topic(spark, tables_dir).where("is_object")
    return distinct_records(r.select("partition", "offset", "payment_id", "status", "reason_code"))


def update_time_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPDATE_TIME as a lenient long for every object holding it."""
    r = status_topic(spark, tables_dir).where("has_update_time")
    return distinct_records(r.select("partition", "offset", "update_time"))


def status_event_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History entry text for every object holding STATUS and REASON_CODE."""
    r = status_topic(spark, tables_dir).where("has_status AND has_reason_code")
    return distinct_records(
        r.select("partition", "offset", J.status_event_text("status", "reason_code").alias("event_text"))
    )


def rekey_status_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records keyed by their payload PAYMENT_ID; non-JSON values get key ''."""
    r = status_topic(spark, tables_dir).where("NOT value_null AND (NOT json_ok OR has_payment_id)")
    new_key = F.when(F.col("json_ok"), F.col("payment_id")).otherwise(F.lit(""))
    return distinct_records(r.select("partition", "offset", new_key.alias("new_key"), "value", "timestamp"))


def malformed_status_report(records: DataFrame) -> DataFrame:
    r = records.where(F.col("problem").isNotNull())
    return distinct_records(
        r.select("partition", "offset", "key", "timestamp", F.col("problem").alias("reason"))
    )


def malformed_status_records(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Quarantine report of status records the summary cannot use fully.

    The report is written to ``dest`` (a fresh folder under the shared
    checkpoint folder by default) and returned as written.
    """
    dest = dest or work_dir(spark, "status-quarantine")
    return sinks.materialize(spark, malformed_status_report(status_topic(spark, tables_dir)), dest)


# ---------------------------------------------------------------------------
# Grace period and stream time


def stream_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its partition's stream time (all values count)."""
    return with_stream_time(record_times(spark, tables_dir))


def record_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and time of every status record, read without its payload."""
    return read_topic(spark, tables_dir, STATUS_TOPIC).select(
        "partition", "offset", "timestamp", F.unix_millis("timestamp").alias("ts_ms")
    )


def grace_dropped_status_rows(
    spark: SparkSession, tables_dir: str, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Records the grace period drops as too late for their window."""
    st = stream_times(spark, tables_dir).withColumn("_ws", window_start_ms("ts_ms", window_ms))
    return st.where(grace_expired("_ws", window_ms, grace_ms)).select(
        "partition",
        "offset",
        "timestamp",
        from_epoch_ms("_ws").alias("window_start"),
        from_epoch_ms("stream_time_ms").alias("stream_time"),
        (F.col("stream_time_ms") - F.col("ts_ms")).alias("lateness_ms"),
    )


def late_rows_by_partition(
    spark: SparkSession, tables_dir: str, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Per partition: records, out-of-order records, grace drops, max lateness."""
    st = stream_times(spark, tables_dir).withColumn("_ws", window_start_ms("ts_ms", window_ms))
    return st.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("ts_ms") < F.col("prior_max_ms"), 1)).alias("n_out_of_order"),
        F.count(F.when(grace_expired("_ws", window_ms, grace_ms), 1)).alias("n_dropped"),
        F.coalesce(F.max(F.col("stream_time_ms") - F.col("ts_ms")), F.lit(0)).cast("bigint").alias("max_lateness_ms"),
    )


# ---------------------------------------------------------------------------
# Window summaries


def summary_inputs(records: DataFrame) -> DataFrame:
    """Re-key status records for the summary.

    Valid records are keyed by PAYMENT_ID text; empty or non-JSON values get
    key '' (they open a window but add nothing); null values, non-objects and
    objects lacking a field get a NULL key and are left out later.
    """
    key = F.when(F.col("valid"), F.col("payment_id")).when(~F.col("value_null") & ~F.col("json_ok"), F.lit(""))
    return records.select(
        "partition",
        "offset",
        "ts_ms",
        key.alias("summary_key"),
        "valid",
        "update_time",
        J.status_event_text("status", "reason_code").alias("event_text"),
    )


def kept_summary_records(
    records: DataFrame, window_ms: int = WINDOW_MS, grace_ms: int | None = GRACE_MS, times: DataFrame | None = None
) -> DataFrame:
    """Summary inputs that survive the grace period, one per record.

    ``grace_ms=None`` keeps every record (no late-record drops).  ``times`` from :func:`record_times` spare a second parse.
    """
    inputs = summary_inputs(records).withColumn("window_start_ms", window_start_ms("ts_ms", window_ms))
    if grace_ms is None:
        kept = distinct_records(inputs.where(F.col("summary_key").isNotNull()))
    else:
        timed = with_stream_time(inputs, times=times)
        kept = timed.where(~grace_expired("window_start_ms", window_ms, grace_ms) & F.col("summary_key").isNotNull())
    return kept


def _summary_columns(key: str, ws: str, entries: str, window_ms: int) -> list:
    bounds = fold.first_last(F.col(entries))
    return [
        F.col(key).alias("payment_id"),
        from_epoch_ms(ws).alias("window_start"),
        from_epoch_ms(F.col(ws) + F.lit(window_ms)).alias("window_end"),
        bounds["first"].alias("first_event"),
        bounds["last"].alias("last_event"),
        fold.texts(F.col(entries)).alias("events"),
    ]


def summarize(kept: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Fold kept records per key and window; drop windows of exactly one event."""
    groups = kept.groupBy("summary_key", "window_start_ms").agg(
        F.array_sort(F.collect_list(F.when(F.col("valid"), fold.entry()))).alias("_entries")
    )
    out = groups.select(*_summary_columns("summary_key", "window_start_ms", "_entries", window_ms))
    return out.where(F.size("events") != 1)


def payment_status_summary_frame(
    spark: SparkSession, tables_dir: str, window_ms: int = WINDOW_MS, grace_ms: int | None = GRACE_MS
) -> DataFrame:
    kept = kept_summary_records(status_topic(spark, tables_dir), window_ms, grace_ms, record_times(spark, tables_dir))
    return summarize(kept, window_ms)


def payment_status_summary(
    spark: SparkSession, tables_dir: str, dest: str | None = None,
    window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS,
) -> DataFrame:
    """The summary job in batch.

    Writes the quarantine report and the summaries keyed by payment and
    window start (binary window key, JSON value) and returns the summaries.
    The parsed fields are stored first, so that all outputs share one parse.
    """
    dest = dest or work_dir(spark, "status-summary")
    records = sinks.materialize(spark, status_topic(spark, tables_dir).select(*PARSED_COLUMNS), f"{dest}/parsed")
    sinks.write_table(malformed_status_report(records), f"{dest}/quarantine")
    summary = sinks.materialize(spark, summarize(kept_summary_records(records, window_ms, grace_ms), window_ms), f"{dest}/summary")
    sinks.write_keyed(summary_sink_frame(summary), "key", "value", f"{dest}/records")
    return summary


def multi_event_payment_windows(spark: SparkSession, tables_dir: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Which payments had several status events in one window, and what were
    they: the summary without late-record drops."""
    return payment_status_summary_frame(spark, tables_dir, window_ms, grace_ms=None)


def payment_status_updates(
    spark: SparkSession, tables_dir: str, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """The summary's update stream replayed: the summary after each kept record.

    Each row carries its history so far, so the output grows with the square of a window's records.  The bounds are therefore
    running values, and each window's history is built once, of which every row takes its first events.
    """
    kept = kept_summary_records(status_topic(spark, tables_dir), window_ms, grace_ms, record_times(spark, tables_dir))
    t, text = (F.when(F.col("valid"), F.col(c)).alias(a) for c, a in (("update_time", "t"), ("event_text", "text")))
    group, order = ["summary_key", "window_start_ms"], ["partition", "offset"]
    running = fold.running_first_last(kept.select(*order, *group, t, text), group, order, "t")
    windows = running.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct(*order, "first", "last", "n", "text"))).alias("_rows"))
    history = F.filter(fold.texts(F.col("_rows")), lambda e: e.isNotNull())
    rows = windows.select(*group, history.alias("_history"), "_rows").select(*group, "_history", F.inline("_rows"))
    return rows.where("n <> 1").select(
        *order,
        F.col("summary_key").alias("payment_id"),
        from_epoch_ms("window_start_ms").alias("window_start"),
        from_epoch_ms(F.col("window_start_ms") + F.lit(window_ms)).alias("window_end"),
        F.col("first").alias("first_event"),
        F.col("last").alias("last_event"),
        F.slice("_history", F.lit(1), F.col("n").cast("int")).alias("events"),
    )


def payment_window_progress(
    spark: SparkSession, tables_dir: str, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """The summary's update stream in a form that does not grow with the histories: first and last update time and the number of
    events of a payment's window after each kept record."""
    kept = kept_summary_records(status_topic(spark, tables_dir), window_ms, grace_ms, record_times(spark, tables_dir))
    t = kept.select("partition", "offset", "summary_key", "window_start_ms", F.when(F.col("valid"), F.col("update_time")).alias("t"))
    running = fold.running_first_last(t, ["summary_key", "window_start_ms"], ["partition", "offset"], "t")
    return running.where("n <> 1").select(
        "partition", "offset", F.col("summary_key").alias("payment_id"), from_epoch_ms("window_start_ms").alias("window_start"),
        F.col("first").alias("first_event"), F.col("last").alias("last_event"), F.col("n").alias("n_events"),
    )


def summary_sink_frame(summary: DataFrame) -> DataFrame:
    """Sink records of summaries: binary window key and JSON value."""
    start_ms = F.unix_millis("window_start")
    value = sinks.encode_json(
        F.col("first_event").alias("firstEvent"),
        F.col("last_event").alias("lastEvent"),
        F.col("events").alias("listOfEvents"),
        F.col("payment_id").alias("payment_id"),
    )
    return summary.select(
        "payment_id", "window_start", sinks.windowed_key("payment_id", start_ms).alias("key"), value.alias("value")
    )


def windowed_summary_records(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The summary job's sink records, written to ``dest`` and returned with
    the key as upper-case hex."""
    dest = dest or work_dir(spark, "status-summary-records")
    rec = summary_sink_frame(payment_status_summary_frame(spark, tables_dir))
    written = sinks.materialize(spark, rec, dest)
    return written.select("payment_id", "window_start", F.hex("key").alias("key_hex"), "value")


def largest_status_windows(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The payment windows with the longest status histories."""
    kept = kept_summary_records(status_topic(spark, tables_dir), times=record_times(spark, tables_dir))
    s = (
        kept.groupBy("summary_key", "window_start_ms").agg(F.count(F.when(F.col("valid"), 1)).alias("n_events"))
        .where("n_events <> 1")
        .select(F.col("summary_key").alias("payment_id"), from_epoch_ms("window_start_ms").alias("window_start"), "n_events")
    )
    order = [F.col("n_events").desc(), F.col("payment_id").asc(), F.col("window_start").asc()]
    return _ranked(s.orderBy(*order).limit(top), order, ["payment_id", "window_start", "n_events"])


def _ranked(top_rows: DataFrame, order, cols: list[str]) -> DataFrame:
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


# ---------------------------------------------------------------------------
# Whole-history analytics


def latest_payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status per payment: the update with the largest business time."""
    r = valid_status(spark, tables_dir, "ts_ms", "payment_id", "status", "reason_code", "update_time")
    order = F.struct("update_time", "ts_ms", "partition", "offset")
    g = r.groupBy("payment_id").agg(
        F.max_by(F.struct("status", "reason_code", "update_time"), order).alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return g.select(
        "payment_id",
        F.col("_last.status").alias("status"),
        F.col("_last.reason_code").alias("reason_code"),
        F.col("_last.update_time").alias("update_time"),
        "n_events",
    )


def payment_lifecycle_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last positive business update time per payment."""
    r = valid_status(spark, tables_dir, "payment_id", "update_time")
    positive = F.when(F.col("update_time") > 0, F.col("update_time"))
    g = r.groupBy("payment_id").agg(
        F.min(positive).alias("first_update"),
        F.max(positive).alias("last_update"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return g.select(
        "payment_id",
        "first_update",
        "last_update",
        (F.col("last_update") - F.col("first_update")).alias("duration_ms"),
        "n_events",
    )


def payment_status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's whole status history in arrival order.

    The history is assembled from offset blocks sorted in parallel, so even
    the hottest payment is never sorted by a single task.
    """
    r = valid_status(spark, tables_dir, "payment_id", "status", "reason_code").select(
        "payment_id", "partition", "offset", J.status_event_text("status", "reason_code").alias("event_text")
    )
    item = F.struct("partition", "offset", "event_text")
    chunk = F.struct("partition", F.floor(F.col("offset") / F.lit(HISTORY_BLOCK_OFFSETS)).cast("bigint"))
    hist = fold.ordered_collect(r, ["payment_id"], item, chunk, "_items")
    return hist.select(
        "payment_id",
        F.size("_items").cast("bigint").alias("n_events"),
        F.transform("_items", lambda x: x["event_text"]).alias("events"),
    )


def payment_status_events(
    spark: SparkSession, tables_dir: str, block_offsets: int = HISTORY_BLOCK_OFFSETS
) -> DataFrame:
    """Each payment's status history in arrival order, one row per entry, numbered from 1.

    Entries are numbered within offset blocks; a small table of blocks tells how many entries a payment had
    before.  So neither a row nor a task grows with a payment's history.
    """
    r = valid_status(spark, tables_dir, "payment_id", "status", "reason_code").select(
        "payment_id", "partition", "offset", J.status_event_text("status", "reason_code").alias("event_text"),
        F.floor(F.col("offset") / F.lit(block_offsets)).cast("bigint").alias("block"),
    )
    block = ["payment_id", "partition", "block"]
    nth = F.row_number().over(Window.partitionBy(*block).orderBy("offset"))
    along = Window.partitionBy("payment_id").orderBy("partition", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = r.groupBy(*block).agg(F.count(F.lit(1)).alias("n")).select(
        *block, F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before")
    )
    return r.withColumn("nth", nth).join(before, block).select(
        "payment_id", (F.col("before") + F.col("nth")).alias("seq"), "event_text", "partition", "offset"
    )


def payment_status_history(spark: SparkSession, tables_dir: str, bucket_ms: int = HISTORY_BUCKET_MS) -> DataFrame:
    """Each payment's status periods with start and end, to look up the status at any past moment.

    A period is a run of records with equal status and reason, in order of record time.  Runs are found within time buckets; a
    small table of buckets tells how many periods a payment had before and whether the first one goes on.  So no
    task sorts a hot payment's whole history.
    """
    r = valid_status(spark, tables_dir, "timestamp", "payment_id", "status", "reason_code").select(
        "payment_id", "timestamp", F.struct("status", "reason_code").alias("s"), F.struct("timestamp", "partition", "offset").alias("o"),
        F.floor(F.unix_millis("timestamp") / F.lit(bucket_ms)).cast("bigint").alias("b"),
    )
    inner = Window.partitionBy("payment_id", "b").orderBy("o")
    r = r.withColumn("last_s", F.lag("s").over(inner))
    r = r.withColumn("starts", (F.col("last_s").isNotNull() & ~F.col("s").eqNullSafe(F.col("last_s"))).cast("bigint"))
    r = r.withColumn("nth", F.sum("starts").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = r.groupBy("payment_id", "b").agg(
        F.min_by("s", "o").alias("first"), F.max_by("s", "o").alias("last"), F.sum("starts").alias("inside")
    )
    along = Window.partitionBy("payment_id").orderBy("b")
    buckets = buckets.withColumn("opens", (~F.col("first").eqNullSafe(F.lag("last").over(along))).cast("bigint"))
    buckets = buckets.select(
        "payment_id", "b", "opens", (F.sum(F.col("opens") + F.col("inside")).over(along) - F.col("inside")).alias("before")
    )
    r = r.join(buckets, ["payment_id", "b"]).select(
        "payment_id", "timestamp", "s", (F.col("before") + F.col("nth")).alias("seq"),
        F.when(F.col("last_s").isNull(), F.col("opens")).otherwise(F.col("starts")).alias("starts"),
    )
    # The first record of a period also ends the one before.
    own = F.struct("seq", "s", F.col("timestamp").alias("at"), F.lit(None).cast("timestamp").alias("ends"))
    end = F.struct((F.col("seq") - 1).alias("seq"), F.lit(None).cast(r.schema["s"].dataType).alias("s"),
                   F.lit(None).cast("timestamp").alias("at"), F.col("timestamp").alias("ends"))
    marks = F.when((F.col("starts") == 1) & (F.col("seq") > 1), F.array(own, end)).otherwise(F.array(own))
    periods = r.select("payment_id", F.inline(marks)).groupBy("payment_id", "seq").agg(
        F.max("s").alias("s"), F.min("at").alias("valid_from"), F.max("ends").alias("valid_to"), F.count("at").alias("n_records")
    )
    return periods.select("payment_id", "seq", "s.status", "s.reason_code", "valid_from", "valid_to", "n_records")


def status_transitions(spark: SparkSession, tables_dir: str, bucket_ms: int = TRANSITION_BUCKET_MS) -> DataFrame:
    """Consecutive (from_status, to_status) pairs of each payment's history.

    Histories are ordered by business time, then record time, partition and
    offset, and cut into business-time buckets: pairs inside a bucket come
    from a window over the bucket, and each bucket's first record pairs with
    the last record of the payment's previous non-empty bucket, found in a
    small per-bucket table.  A hot payment is thereby spread over its buckets.
    """
    r = valid_status(spark, tables_dir, "ts_ms", "payment_id", "status", "update_time").select(
        "payment_id",
        normalized_status("status").alias("s"),
        F.struct("update_time", "ts_ms", "partition", "offset").alias("o"),
        F.floor(F.col("update_time") / F.lit(bucket_ms)).cast("bigint").alias("b"),
    )
    inner = Window.partitionBy("payment_id", "b").orderBy("o")
    within = r.select("payment_id", F.lag("s").over(inner).alias("from_status"), F.col("s").alias("to_status"))
    within = within.where(F.col("from_status").isNotNull())
    ends = r.groupBy("payment_id", "b").agg(F.min_by("s", "o").alias("first_s"), F.max_by("s", "o").alias("last_s"))
    across = ends.select(
        "payment_id",
        F.lag("last_s").over(Window.partitionBy("payment_id").orderBy("b")).alias("from_status"),
        F.col("first_s").alias("to_status"),
    ).where(F.col("from_status").isNotNull())
    return within.unionByName(across)


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How payments move between normalized statuses."""
    pairs = status_transitions(spark, tables_dir)
    per_payment = pairs.groupBy("from_status", "to_status", "payment_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_payment.groupBy("from_status", "to_status").agg(
        F.sum("_n").cast("bigint").alias("n_transitions"), F.count(F.lit(1)).alias("n_payments")
    )


def stuck_payments(
    spark: SparkSession, tables_dir: str, max_age_ms: int = 3_600_000, as_of_ms: int | None = None
) -> DataFrame:
    """Payments whose latest status is not final and older than ``max_age_ms``.

    ``as_of_ms`` defaults to the largest record timestamp of the topic.
    """
    latest = latest_payment_status(spark, tables_dir)
    if as_of_ms is None:
        as_of = read_topic(spark, tables_dir, STATUS_TOPIC).select(F.max(F.unix_millis("timestamp"))).scalar()
    else:
        as_of = F.lit(as_of_ms).cast("bigint")
    s = latest.select(
        "payment_id",
        normalized_status("status").alias("status"),
        "update_time",
        (as_of - F.col("update_time")).alias("age_ms"),
    )
    return s.where(
        ~F.col("status").isin(*FINAL_STATUSES) & (F.col("update_time") > 0) & (F.col("age_ms") > F.lit(max_age_ms))
    )


def top_payments_by_events(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The payments with the most valid status updates."""
    counts = valid_status(spark, tables_dir, "payment_id").groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("n_events")
    )
    order = [F.col("n_events").desc(), F.col("payment_id").asc()]
    return _ranked(counts.orderBy(*order).limit(top), order, ["payment_id", "n_events"])


def hourly_status_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, valid records and distinct payments per UTC hour."""
    r = distinct_records(
        status_topic(spark, tables_dir).select(
            "partition", "offset", utc_hour("timestamp").alias("hour"), "valid", "payment_id"
        )
    )
    per_payment = r.groupBy("hour", F.when(F.col("valid"), F.col("payment_id")).alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("valid"), 1)).alias("_v")
    )
    return per_payment.groupBy("hour").agg(
        F.sum("_n").cast("bigint").alias("n_records"),
        F.sum("_v").cast("bigint").alias("n_valid"),
        F.count("_pid").alias("n_payments"),
    )


def status_reason_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts by normalized status and trimmed reason code."""
    r = valid_status(spark, tables_dir, "timestamp", "status", "reason_code")
    return r.groupBy(
        utc_date("timestamp").alias("day"),
        normalized_status("status").alias("status"),
        J.trim_ws(F.col("reason_code")).alias("reason_code"),
    ).agg(F.count(F.lit(1)).alias("n"))


def status_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay quantiles between business time and record time."""
    r = valid_status(spark, tables_dir, "ts_ms", "status", "update_time").where(F.col("update_time") > 0)
    d = r.select(normalized_status("status").alias("status"), (F.col("ts_ms") - F.col("update_time")).alias("delay"))
    g = d.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "status",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


def approx_distinct_payments_per_window(
    spark: SparkSession, tables_dir: str, window_ms: int = WINDOW_MS, lg_config_k: int = 14
) -> DataFrame:
    """Approximate distinct payments per 5-minute window (HLL sketches).

    The sketch keeps exact lists for small windows and mergeable registers for
    large ones, so the aggregate stays a map-side partial aggregate.
    """
    r = valid_status(spark, tables_dir, "ts_ms", "payment_id")
    g = r.groupBy(window_start_ms("ts_ms", window_ms).alias("_ws")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("payment_id", lg_config_k)).cast("double").alias("approx_payments")
    )
    return g.select(from_epoch_ms("_ws").alias("window_start"), "approx_payments")


# ---------------------------------------------------------------------------
# Redelivery


def _retry_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and (key, value, timestamp): landed rows and offsets.

    Values are compared by digest, so payloads are not shuffled.
    """
    raw = read_topic(spark, tables_dir, STATUS_TOPIC).select(
        "partition", "key", F.sha2("value", 256).alias("digest"), "timestamp", "offset"
    )
    record = ["partition", "key", "digest", "timestamp"]
    per_offset = raw.groupBy(*record, "offset").agg(F.count(F.lit(1)).alias("_rows"))
    return per_offset.groupBy(*record).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_offsets"))


def redelivered_status_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: landed rows, records, replays, retries and retry groups."""
    g = _retry_groups(spark, tables_dir)
    return g.groupBy("partition").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_offsets").cast("bigint").alias("n_records"),
        (F.sum("_rows") - F.sum("_offsets")).cast("bigint").alias("n_replayed"),
        F.sum(F.col("_offsets") - 1).cast("bigint").alias("n_retries"),
        F.count(F.when(F.col("_offsets") >= 2, 1)).alias("retry_groups"),
    )


def dedup_status_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record once, producer retries removed (first offset kept)."""
    raw = read_topic(spark, tables_dir, STATUS_TOPIC)
    first = raw.groupBy("partition", "key", "value", "timestamp").agg(F.min("offset").alias("offset"))
    return first.select("key", "value", "partition", "offset", "timestamp")


def dedup_status_feed(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Land a clean copy of the status topic and a redelivery report."""
    dest = dest or work_dir(spark, "status-clean")
    sinks.write_table(redelivered_status_records(spark, tables_dir), f"{dest}/report")
    return sinks.materialize(spark, dedup_status_frame(spark, tables_dir), f"{dest}/records")
