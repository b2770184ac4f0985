"""Reconciliation of payment transactions (parents) and card details (children).

Two jobs match the topics on the record key:

* the *table* reconcile joins the current transaction and current card
  details of each key and routes the merged row to matched, orphan
  (card details only) or childless (transaction only); unmatched keys are
  reported once they have waited longer than a timeout;
* the *windowed* reconcile pairs transaction and card events of a key whose
  record times lie at most two minutes apart.

Around them sit the decoders, changelog tables and account analytics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import joins
from ledgerflow.operators.changelog import latest_per_key
from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.replay import running_max, running_state
from ledgerflow.operators.stream_time import DEFAULT_BLOCK_OFFSETS
from ledgerflow.session import work_dir
from ledgerflow.sources import sinks
from ledgerflow.sources.records import CARD_FIELDS, TRANSACTION_FIELDS, decode_card_details, decode_transactions
from ledgerflow.sources.topics import CARD_TOPIC, TRANSACTION_TOPIC, distinct_records, read_topic, utc_hour

TIMEOUT_MS = 120_000
INTERVAL_MS = 120_000
INTERVAL_BUCKET_MS = 30 * 60_000
HOUR_MS = 3_600_000

PARENT_COLS = list(TRANSACTION_FIELDS)
CHILD_COLS = list(CARD_FIELDS)


def transaction_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_transactions(read_topic(spark, tables_dir, TRANSACTION_TOPIC))


def card_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_card_details(read_topic(spark, tables_dir, CARD_TOPIC))


Sides = tuple[DataFrame, DataFrame]


def stored_sides(spark: SparkSession, tables_dir: str, dest: str) -> Sides:
    """Decoded transactions and card details, stored so that several outputs share one decode."""
    return (
        sinks.materialize(spark, transaction_records(spark, tables_dir), f"{dest}/transactions"),
        sinks.materialize(spark, card_records(spark, tables_dir), f"{dest}/card-details"),
    )


def decoded_sides(spark: SparkSession, tables_dir: str) -> Sides:
    return transaction_records(spark, tables_dir), card_records(spark, tables_dir)


def decode_transactions_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction topic decoded, tombstones kept, errors marked."""
    return distinct_records(transaction_records(spark, tables_dir))


def decode_card_details_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card-details topic decoded, tombstones kept, errors marked."""
    return distinct_records(card_records(spark, tables_dir))


def malformed_join_report(sides: Sides) -> DataFrame:
    reports = []
    for side, recs in zip(("parent", "child"), sides, strict=True):
        r = recs.where(F.col("key").isNotNull() & F.col("error").isNotNull())
        reports.append(
            distinct_records(
                r.select(F.lit(side).alias("side"), "partition", "offset", "key", "timestamp", F.col("error").alias("reason"))
            )
        )
    return reports[0].unionByName(reports[1])


def malformed_join_records(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Quarantine report of join-topic records that fail decoding."""
    dest = dest or work_dir(spark, "join-quarantine")
    return sinks.materialize(spark, malformed_join_report(decoded_sides(spark, tables_dir)), dest)


def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_key(transaction_records(spark, tables_dir), PARENT_COLS)


def current_card_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_key(card_records(spark, tables_dir), CHILD_COLS)


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current transaction per key, deletes applied."""
    return current_transactions(spark, tables_dir).drop("last_change")


def latest_card_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current card details per key, deletes applied."""
    return current_card_details(spark, tables_dir).drop("last_change")


# ---------------------------------------------------------------------------
# Table reconcile


def _joined_tables(sides: Sides) -> DataFrame:
    """Current parent and child per key, full outer joined; with last_change.

    ``last_change`` is the key's largest decoded record time on both sides,
    tombstones included, so each side keeps its tombstoned keys until the
    join has read their times.
    """
    t = latest_per_key(sides[0], PARENT_COLS, keep_tombstones=True)
    c = latest_per_key(sides[1], CHILD_COLS, keep_tombstones=True)
    j = joins.table_outer_join(t, c)
    live_p = F.when(~F.col("p.is_tombstone"), F.col("p"))
    live_c = F.when(~F.col("c.is_tombstone"), F.col("c"))
    return j.select(
        "key",
        live_p.alias("p"),
        live_c.alias("c"),
        F.greatest("p.last_change", "c.last_change").alias("last_change"),
    ).where(F.col("p").isNotNull() | F.col("c").isNotNull())


def current_payment_join_frame(sides: Sides, stamp_ms: int | None = None) -> DataFrame:
    j = _joined_tables(sides)
    return j.select("key", *joins.merge_parent_child(F.col("p"), F.col("c"), stamp_ms), "last_change")


def current_payment_join(spark: SparkSession, tables_dir: str, stamp_ms: int | None = None) -> DataFrame:
    """Current transaction ⟗ current card details per key, merged."""
    return current_payment_join_frame(decoded_sides(spark, tables_dir), stamp_ms).drop("last_change")


def encode_full_payments(spark: SparkSession, tables_dir: str, stamp_ms: int = 0) -> DataFrame:
    """Each merged payment record as JSON with null members written."""
    j = current_payment_join(spark, tables_dir, stamp_ms)
    return j.select("key", full_payment_json().alias("json"))


def full_payment_json() -> F.Column:
    return sinks.encode_json(
        "paymentID", "cardID", "paymenttimeinMS", "fromID", "toID", "creationTime", "parentPresent", "childPresent"
    )


def _as_of(spark: SparkSession, tables_dir: str, as_of_ms: int | None) -> F.Column:
    if as_of_ms is not None:
        return F.lit(as_of_ms).cast("bigint")
    both = read_topic(spark, tables_dir, TRANSACTION_TOPIC).select("timestamp").unionByName(
        read_topic(spark, tables_dir, CARD_TOPIC).select("timestamp")
    )
    return both.select(F.max(F.unix_millis("timestamp"))).scalar()


def table_reconcile_frame(
    spark: SparkSession, tables_dir: str, timeout_ms: int = TIMEOUT_MS, as_of_ms: int | None = None,
    stamp_ms: int | None = None, sides: Sides | None = None,
) -> DataFrame:
    j = current_payment_join_frame(sides or decoded_sides(spark, tables_dir), stamp_ms)
    r = j.withColumn("route", joins.route(F.col("parentPresent"), F.col("childPresent")))
    timed_out = joins.age_band(F.unix_millis("last_change"), _as_of(spark, tables_dir, as_of_ms), timeout_ms)
    r = r.where((F.col("route") == "matched") | timed_out)
    return r.select("key", "route", "last_change", *joins.MERGED_COLUMNS)


def table_reconcile(
    spark: SparkSession, tables_dir: str, dest: str | None = None, timeout_ms: int = TIMEOUT_MS,
    as_of_ms: int | None = None, stamp_ms: int | None = None,
) -> DataFrame:
    """The table reconcile job in batch.

    Writes the decode quarantine and one destination per route (``route=``
    folders holding the key and the JSON-encoded record), then returns the
    routed rows.
    """
    dest = dest or work_dir(spark, "table-reconcile")
    sides = stored_sides(spark, tables_dir, f"{dest}/decoded")
    sinks.write_table(malformed_join_report(sides), f"{dest}/quarantine")
    rows = sinks.materialize(
        spark, table_reconcile_frame(spark, tables_dir, timeout_ms, as_of_ms, stamp_ms, sides), f"{dest}/rows"
    )
    sinks.write_table(rows.select("route", "key", full_payment_json().alias("value")), f"{dest}/routes", ["route"])
    return rows


def timed_out_orphans(
    spark: SparkSession, tables_dir: str, timeout_ms: int = TIMEOUT_MS, as_of_ms: int | None = None
) -> DataFrame:
    """Card details whose key still has no transaction after the timeout."""
    r = table_reconcile_frame(spark, tables_dir, timeout_ms, as_of_ms, 0).where(F.col("route") == "orphan")
    return r.select("key", "paymentID", "cardID", "toID", "last_change")


def timed_out_childless(
    spark: SparkSession, tables_dir: str, timeout_ms: int = TIMEOUT_MS, as_of_ms: int | None = None
) -> DataFrame:
    """Transactions whose key still has no card details after the timeout."""
    r = table_reconcile_frame(spark, tables_dir, timeout_ms, as_of_ms, 0).where(F.col("route") == "childless")
    return r.select("key", "paymentID", "paymenttimeinMS", "fromID", "toID", "last_change")


def table_reconcile_changelog(
    spark: SparkSession, tables_dir: str, stamp_ms: int | None = None, block_ms: int = HOUR_MS, block_offsets: int = DEFAULT_BLOCK_OFFSETS
) -> DataFrame:
    """Replay of the table join's change stream: the joined row after each change.

    Per key, records of both sides apply in order of the running maximum
    record time of their side, then parent before child, then partition and
    offset; each applied record emits the key's merged state, or a tombstone
    row when neither side is present.  A key's history is worked on in blocks of
    time and of offsets, each continued from the state before it.
    """
    return _joined_changes(spark, tables_dir, stamp_ms, block_ms, block_offsets).drop("changed_ms", "next_ms")


def _joined_changes(
    spark: SparkSession, tables_dir: str, stamp_ms: int | None = None, block_ms: int = HOUR_MS, block_offsets: int = DEFAULT_BLOCK_OFFSETS
) -> DataFrame:
    """The table join's change stream with ``changed_ms``, the time that orders a key's changes, and ``next_ms``, that of the next one."""
    def side(recs, name, cols):
        r = recs.where(F.col("key").isNotNull() & F.col("error").isNull())
        return r.select(
            "key", "partition", "offset", F.unix_millis("timestamp").alias("ts_ms"), F.lit(name).alias("side"),
            F.struct("is_tombstone", *cols).alias(name),
        )

    p = side(transaction_records(spark, tables_dir), "parent", PARENT_COLS)
    c = side(card_records(spark, tables_dir), "child", CHILD_COLS)
    u = p.unionByName(c, allowMissingColumns=True).dropDuplicates(["key", "side", "partition", "offset"])
    u = sinks.materialize(spark, u, work_dir(spark, "join-changes"))
    u = running_max(u, ["key", "side"], "ts_ms", "changed_ms", block_offsets)
    u = u.withColumn("second", F.col("side") == "child")
    s = running_state(u, "key", "changed_ms", ["second", "partition", "offset"], ["parent", "child"], block_ms)
    present = lambda state: F.when(~F.col(f"{state}.is_tombstone"), F.col(state))
    changes = ["key", F.col("version").cast("int").alias("version"), "side", "partition", "offset", "changed_ms", "next_ms"]
    s = s.select(*changes, present("parent").alias("p"), present("child").alias("c"))
    merged = joins.merge_parent_child(F.col("p"), F.col("c"), stamp_ms)
    out = s.select("key", "version", "side", "partition", "offset", "changed_ms", "next_ms",
                   joins.route(F.col("p").isNotNull(), F.col("c").isNotNull()).alias("_route"), *merged)
    none = F.col("_route").isNull()
    return out.select(
        "key", "version", "side", "partition", "offset",
        F.coalesce("_route", F.lit("tombstone")).alias("route"),
        "paymentID", "cardID",
        F.when(~none, F.col("paymenttimeinMS")).alias("paymenttimeinMS"),
        "fromID", "toID", "creationTime", "parentPresent", "childPresent", "changed_ms", "next_ms",
    )


def unmatched_backlog_hourly(spark: SparkSession, tables_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Keys that wait for their other side at each full UTC hour, and those that have waited longer than the timeout.

    Each state of a key adds one at the first hour that sees it and takes one off after the last, so a long wait
    costs two rows, however many hours it spans.
    """
    changes = _joined_changes(spark, tables_dir, 0).select("route", F.col("changed_ms").alias("t"), "next_ms")
    hour = lambda ms: F.floor(ms / F.lit(HOUR_MS)).cast("bigint") + 1  # first full hour later than ms
    states = changes.select(
        "route", "t", hour(F.col("t")).alias("waits"), hour(F.col("t") + F.lit(timeout_ms)).alias("late"),
        hour(F.col("next_ms")).alias("over"),
    )
    step = lambda h, waiting, overdue: F.struct(h.alias("h"), F.lit(waiting).alias("waiting"), F.lit(overdue).alias("overdue"))
    over = F.col("over")
    steps = F.array(
        step(F.col("waits"), 1, 0), step(over, -1, 0),
        step(F.when(over.isNull() | (F.col("late") < over), F.col("late")), 0, 1),
        step(F.when(F.col("late") < over, over), 0, -1),
    )
    moves = states.select("route", F.inline(steps)).where("h IS NOT NULL")
    span = states.agg(F.min("waits").alias("a"), F.max("waits").alias("b")).where("a IS NOT NULL")
    hours = span.select(F.explode(F.sequence("a", "b")).alias("h"))
    grid = hours.select("h", F.explode(F.array(F.lit("orphan"), F.lit("childless"))).alias("route"))
    per_hour = moves.groupBy("h", "route").agg(F.sum("waiting").alias("waiting"), F.sum("overdue").alias("overdue"))
    so_far = Window.partitionBy("route").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(per_hour, ["h", "route"], "left").select(
        F.timestamp_millis(F.col("h") * HOUR_MS).alias("hour"), "route",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in ("waiting", "overdue")],
    )


# ---------------------------------------------------------------------------
# Windowed reconcile


def _events(recs: DataFrame, cols: list[str]) -> DataFrame:
    e = recs.where(F.col("key").isNotNull() & ~F.col("is_tombstone") & F.col("error").isNull())
    return distinct_records(
        e.select("key", "partition", "offset", "timestamp", F.unix_millis("timestamp").alias("ts_ms"), *cols)
    )


def windowed_pairs(
    spark: SparkSession, tables_dir: str, within_ms: int = INTERVAL_MS, bucket_ms: int = INTERVAL_BUCKET_MS,
    stamp_ms: int | None = None, sides: Sides | None = None,
) -> DataFrame:
    """Interval outer join of transaction and card events, merged, with each
    side's record time kept for reporting."""
    parents, children = sides or decoded_sides(spark, tables_dir)
    p, c = _events(parents, PARENT_COLS), _events(children, CHILD_COLS)
    j = joins.interval_outer_join(p, c, within_ms, max(bucket_ms, within_ms))
    return j.select(*joined_columns(stamp_ms), F.col("p.ts_ms").alias("parent_ts_ms"), F.col("c.ts_ms").alias("child_ts_ms"))


def joined_columns(stamp_ms: int | None) -> list[F.Column]:
    """Columns of a routed row from ``key`` and the structs ``p`` and ``c`` of an interval join."""
    return [
        F.col("key"),
        joins.route(F.col("p").isNotNull(), F.col("c").isNotNull()).alias("route"),
        F.col("p.partition").alias("parent_partition"),
        F.col("p.offset").alias("parent_offset"),
        F.col("c.partition").alias("child_partition"),
        F.col("c.offset").alias("child_offset"),
        *joins.merge_parent_child(F.col("p"), F.col("c"), stamp_ms),
    ]


WINDOWED_COLUMNS = [
    "key", "route", "parent_partition", "parent_offset", "child_partition", "child_offset", *joins.MERGED_COLUMNS
]


def windowed_reconcile_frame(spark: SparkSession, tables_dir: str, within_ms: int = INTERVAL_MS,
                             stamp_ms: int | None = None, sides: Sides | None = None) -> DataFrame:
    return windowed_pairs(spark, tables_dir, within_ms, stamp_ms=stamp_ms, sides=sides).select(*WINDOWED_COLUMNS)


def windowed_reconcile(
    spark: SparkSession, tables_dir: str, dest: str | None = None, within_ms: int = INTERVAL_MS,
    stamp_ms: int | None = None,
) -> DataFrame:
    """The windowed reconcile job in batch: decode, quarantine, join and write
    matched, orphan and childless rows to their own destinations."""
    dest = dest or work_dir(spark, "windowed-reconcile")
    sides = stored_sides(spark, tables_dir, f"{dest}/decoded")
    sinks.write_table(malformed_join_report(sides), f"{dest}/quarantine")
    return sinks.materialize(
        spark, windowed_reconcile_frame(spark, tables_dir, within_ms, stamp_ms, sides), f"{dest}/routes", ["route"]
    ).select(*WINDOWED_COLUMNS)


def windowed_reconcile_records(
    spark: SparkSession, tables_dir: str, dest: str | None = None, within_ms: int = INTERVAL_MS, stamp_ms: int = 0
) -> DataFrame:
    """The windowed reconcile's sink records: key and JSON value of each row, one destination per route."""
    dest = dest or work_dir(spark, "windowed-reconcile-records")
    names = ["key", "route", "parent_partition", "parent_offset", "child_partition", "child_offset"]
    rows = windowed_reconcile_frame(spark, tables_dir, within_ms, stamp_ms).select(*names, full_payment_json().alias("value"))
    return sinks.materialize(spark, rows, f"{dest}/routes", ["route"]).select(*names, "value")


def reconcile_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly windowed-reconcile rows per route."""
    r = windowed_pairs(spark, tables_dir, stamp_ms=0)
    hour = utc_hour(F.timestamp_millis(F.coalesce("parent_ts_ms", "child_ts_ms")))
    return r.groupBy(hour.alias("hour"), "route").agg(F.count(F.lit(1)).alias("n_rows"))


def match_latency_quantiles(
    spark: SparkSession, tables_dir: str, quantiles: tuple[float, ...] = (0.01, 0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate distribution of card-detail lag among windowed matches."""
    m = windowed_pairs(spark, tables_dir, stamp_ms=0).where(F.col("route") == "matched")
    lat = (F.col("child_ts_ms") - F.col("parent_ts_ms")).alias("lat")
    g = m.select(lat).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("lat", list(quantiles), accuracy).alias("_v"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    z = g.select("n", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))).alias("_z"))
    return z.select(F.col("_z.q").cast("double").alias("q"), "n", F.col("_z.v").cast("bigint").alias("latency_ms"))


# ---------------------------------------------------------------------------
# Checks and analytics


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join-topic records whose key differs from their payload paymentID."""
    out = []
    for side, recs in (("parent", transaction_records), ("child", card_records)):
        r = recs(spark, tables_dir).where(
            F.col("key").isNotNull() & F.col("error").isNull() & ~F.col("is_tombstone")
            & (F.col("paymentID").isNull() | (F.col("paymentID") != F.col("key")))
        )
        out.append(distinct_records(r.select(F.lit(side).alias("side"), "partition", "offset", "key", "paymentID")))
    return out[0].unionByName(out[1])


def account_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment counts and time range per payer/payee pair of current transactions."""
    t = latest_transactions(spark, tables_dir).where(F.col("fromID").isNotNull() & F.col("toID").isNotNull())
    return t.groupBy("fromID", "toID").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.min("paymenttimeinMS").alias("first_payment_ms"),
        F.max("paymenttimeinMS").alias("last_payment_ms"),
    )


def account_flow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the payer/payee graph of current transactions."""
    t = latest_transactions(spark, tables_dir).select("fromID", "toID")
    vertices = t.select(F.col("fromID").alias("v")).unionByName(t.select(F.col("toID").alias("v"))).where(
        F.col("v").isNotNull()
    )
    edges = t.where(F.col("fromID").isNotNull() & F.col("toID").isNotNull()).select(
        F.col("fromID").alias("a"), F.col("toID").alias("b")
    )
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("v").alias("account"), "component", "component_size")


def card_reuse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card tokens currently attached to two or more payment keys."""
    c = latest_card_details(spark, tables_dir).where(F.col("cardID").isNotNull())
    return c.groupBy("cardID").agg(F.count(F.lit(1)).alias("n_keys")).where(F.col("n_keys") >= 2)
