"""Tables kept current by merging increments of a topic, in any order.

An increment is any set of records.  Each merge writes the next version of the table, and merges are
maxima, minima and unions of sets: repeated records, repeated increments and increments that
arrive out of offset order all lead to the same table.  Writing a new version also cuts the lineage of each merge.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import fold
from ledgerflow.operators.as_of import version_in_force
from ledgerflow.operators.changelog import merge_increment
from ledgerflow.operators.offset_ranges import offset_ranges
from ledgerflow.operators.stream_time import window_start_ms
from ledgerflow.plans.status import GRACE_MS, WINDOW_MS, summary_inputs
from ledgerflow.session import configure, work_dir
from ledgerflow.sources.commits import VersionedTable
from ledgerflow.sources.records import CARD_FIELDS, TRANSACTION_FIELDS, decode_card_details, decode_transactions, parsed_once, status_records
from ledgerflow.sources.topics import CARD_TOPIC, STATUS_TOPIC, TRANSACTION_TOPIC, distinct_records, read_topic


def offset_increments(topic: DataFrame, n: int) -> list[DataFrame]:
    """Split a topic into ``n`` increments of offset ranges per partition.

    The ranges are plain numbers, so that each increment reads only the row groups it needs.
    """
    bounds = topic.groupBy("partition").agg(F.min("offset"), F.max("offset")).collect()  # one row per topic partition
    out = []
    for i in range(n):
        parts = [
            (F.col("partition") == p) & F.col("offset").between(low + (high + 1 - low) * i // n, low + (high + 1 - low) * (i + 1) // n - 1)
            for p, low, high in bounds
        ]
        out.append(topic.where(reduce(or_, parts, F.lit(False))))
    return out


def processed_offsets(table: VersionedTable, records: DataFrame) -> DataFrame:
    """Offset ranges merged so far with those of ``records``."""
    return offset_ranges(records.select(F.col("partition").cast("string").alias("source"), "offset"), table.part("offsets"))


def rejected_records(table: VersionedTable) -> DataFrame:
    """Records that no increment could use, each once."""
    return distinct_records(table.all_parts("rejected"))


# ---------------------------------------------------------------------------
# Changelog tables


def apply_changelog_increment(table: VersionedTable, increment: DataFrame, decoder, value_cols: list[str]) -> int:
    """Merge one increment of a changelog topic; quarantine bad records."""
    decoded = decoder(increment)
    rejected = decoded.where(F.col("key").isNull() | F.col("error").isNotNull())
    return table.commit(
        state=merge_increment(table.part("state"), decoded, value_cols),
        offsets=processed_offsets(table, increment),
        rejected=rejected.select("key", "partition", "offset", "timestamp", "error"),
    )


def changelog_table(table: VersionedTable, value_cols: list[str]) -> DataFrame:
    s = table.part("state")
    return s.where(~F.col("is_tombstone")).select("key", *value_cols, "partition", "offset", "timestamp")


def _upsert(spark, tables_dir, topic, decoder, fields, dest, increments):
    configure(spark)
    table = VersionedTable(spark, dest or work_dir(spark, f"{topic}-table"))
    for inc in offset_increments(read_topic(spark, tables_dir, topic), increments):
        apply_changelog_increment(table, inc, decoder, list(fields))
    return changelog_table(table, list(fields))


def transactions_table_upsert(spark: SparkSession, tables_dir: str, dest: str | None = None, increments: int = 4) -> DataFrame:
    """Build the transaction table by merging the topic in increments."""
    return _upsert(spark, tables_dir, TRANSACTION_TOPIC, decode_transactions, TRANSACTION_FIELDS, dest, increments)


def card_details_table_upsert(spark: SparkSession, tables_dir: str, dest: str | None = None, increments: int = 4) -> DataFrame:
    """Build the card-details table by merging the topic in increments."""
    return _upsert(spark, tables_dir, CARD_TOPIC, decode_card_details, CARD_FIELDS, dest, increments)


# ---------------------------------------------------------------------------
# Window summary table


def apply_status_increment(table: VersionedTable, increment: DataFrame, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS) -> int:
    """Merge one increment of status records into the summary table.

    A window closes once every partition seen so far has passed its end and grace.  It is then written a last time, so later
    merges carry open windows only; if records of a closed window still come, reading joins them to it.  Entries stay even if
    they may be too late.  What decides that is kept beside them: for each partition and span of time, the first offset that reached it.
    """
    inputs = summary_inputs(status_records(increment)).persist()  # parsed once for all parts
    text = F.when(F.col("valid"), F.col("event_text"))  # an unreadable record opens a window but has no text
    new = inputs.where(F.col("summary_key").isNotNull()).withColumn("event_text", text).select(
        "summary_key", window_start_ms("ts_ms", window_ms).alias("window_start_ms"), fold.entry().alias("entry")
    )
    old, progress = table.part("windows"), inputs.groupBy("partition").agg(F.max("ts_ms").alias("stream_time_ms"))
    if old is not None:
        new = new.unionByName(old.where(~F.col("closed")).select("summary_key", "window_start_ms", F.explode("entries").alias("entry")))
        progress = progress.unionByName(table.part("progress")).groupBy("partition").agg(F.max("stream_time_ms").alias("stream_time_ms"))
    slowest = progress.agg(F.min("stream_time_ms")).first()[0] or 0
    merged = new.groupBy("summary_key", "window_start_ms").agg(F.collect_set("entry").alias("entries"))
    reached = F.floor((F.col("ts_ms") - grace_ms) / window_ms).cast("bigint")
    version = table.commit(
        windows=merged.withColumn("closed", F.col("window_start_ms") + window_ms + grace_ms <= slowest),
        progress=progress,
        offsets=processed_offsets(table, inputs),
        reached=inputs.groupBy("partition", reached.alias("span")).agg(F.min("offset").alias("offset")),
        rejected=distinct_records(inputs.where(~F.coalesce("valid", F.lit(False))).select("partition", "offset")),
    )
    inputs.unpersist()
    return version


def _closing_offsets(windows: DataFrame, reached: DataFrame, window_ms: int) -> DataFrame:
    """Per window, each partition's first offset that comes too late for it: ``window_start_ms, closing``."""
    later = Window.partitionBy("partition").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, 0)
    first = reached.groupBy("partition", "span").agg(F.min("offset").alias("offset"))
    # Times run backwards here: the next span at or after a window's end is the last one before it.
    steps = first.select(F.col("partition").alias("key"), (-F.col("span")).alias("ts_ms"), F.min("offset").over(later).alias("offset"))
    of_entries = F.array_distinct(F.transform("entries", lambda e: e["partition"]))
    ends = windows.select("window_start_ms", F.explode(of_entries).alias("key")).distinct().select(
        "key", (-F.col("window_start_ms") / window_ms - 1).cast("bigint").alias("ts_ms"), "window_start_ms"
    )
    found = version_in_force(ends, steps, ["offset"], bucket_ms=1024).where("version IS NOT NULL")
    pairs = F.collect_list(F.struct("key", "version.offset"))
    return found.groupBy("window_start_ms").agg(F.map_from_entries(pairs).alias("closing"))


def summary_table(table: VersionedTable, window_ms: int = WINDOW_MS) -> DataFrame:
    """The current summary of every window, windows with exactly one event left out."""
    parts = table.all_parts("windows").where("closed").unionByName(table.part("windows").where("NOT closed"))
    # Sorted entries have their repeats beside them, so that one pass over a long window finds them.
    merged = parts.groupBy("summary_key", "window_start_ms").agg(F.sort_array(F.flatten(F.collect_list("entries"))).alias("entries"))
    timed = merged.join(_closing_offsets(parts, table.all_parts("reached"), window_ms), "window_start_ms", "left")
    in_time = lambda e: F.coalesce(e["offset"] < F.try_element_at("closing", e["partition"]), F.lit(True))
    once = F.filter("entries", lambda e, i: in_time(e) & ~F.get("entries", i - 1).eqNullSafe(e))
    kept = parsed_once(timed.select("summary_key", "window_start_ms", once.alias("entries"))).where(F.size("entries") > 0)
    s = kept.withColumn("entries", F.filter("entries", lambda e: e["text"].isNotNull()))
    bounds = fold.first_last(F.col("entries"))
    out = s.select(
        F.col("summary_key").alias("payment_id"),
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + window_ms).alias("window_end"),
        bounds["first"].alias("first_event"),
        bounds["last"].alias("last_event"),
        fold.texts(F.col("entries")).alias("events"),
    )
    return out.where(F.size("events") != 1)


def status_summary_upsert(spark: SparkSession, tables_dir: str, dest: str | None = None, increments: int = 4) -> DataFrame:
    """Keep the window summary table current by merging status increments."""
    configure(spark)
    table = VersionedTable(spark, dest or work_dir(spark, "status-summary-table"))
    for inc in offset_increments(read_topic(spark, tables_dir, STATUS_TOPIC), increments):
        apply_status_increment(table, inc)
    return summary_table(table)
