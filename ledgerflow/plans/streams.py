"""Streaming jobs run to the end of the landed data, stopped and restarted.

Each function starts its stream with an ``availableNow`` trigger over the
topic files, waits for it to drain, starts it again from the same checkpoint
(the restart finds nothing new and must not write anything twice) and
returns the destination's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.reconcile import TIMEOUT_MS
from ledgerflow.session import configure, work_dir
from ledgerflow.sources.topics import CARD_TOPIC, TRANSACTION_TOPIC, read_topic
from ledgerflow.streaming import jobs, reconcile


def _run_twice(start, spark: SparkSession, tables_dir: str, dest: str, **kw) -> None:
    configure(spark)
    ck = f"{dest}/_checkpoint"
    for _ in range(2):
        jobs.run_to_end(start(spark, tables_dir, dest, ck, **kw))


def customer_extract_stream(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The extract as a restartable stream; returns the rows it wrote."""
    dest = dest or work_dir(spark, "customer-extract-stream")
    _run_twice(jobs.start_customer_extract, spark, tables_dir, dest)
    return jobs.read_extract_output(spark, dest)


def payment_status_summary_stream(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The summary job as a restartable update-mode stream; returns each
    window's latest summary."""
    dest = dest or work_dir(spark, "status-summary-stream")
    _run_twice(jobs.start_status_summary, spark, tables_dir, dest)
    return jobs.read_status_summary(spark, dest)


def _partitions(spark: SparkSession, tables_dir: str) -> int:
    """Number of partitions of both join topics."""
    topics = [read_topic(spark, tables_dir, t).select("partition", F.lit(t)) for t in (TRANSACTION_TOPIC, CARD_TOPIC)]
    return topics[0].union(topics[1]).distinct().count()


def windowed_reconcile_stream(spark: SparkSession, tables_dir: str, dest: str | None = None, stamp_ms: int | None = None) -> DataFrame:
    """The windowed reconcile as a restartable stream over complete topics; returns matched and unmatched rows."""
    dest = dest or work_dir(spark, "windowed-reconcile-stream")
    _run_twice(reconcile.start_windowed_reconcile, spark, tables_dir, dest, partitions=_partitions(spark, tables_dir), stamp_ms=stamp_ms)
    reconcile.finish_windowed_reconcile(spark, dest, stamp_ms)
    return reconcile.read_windowed_reconcile(spark, dest)


def table_reconcile_stream(spark: SparkSession, tables_dir: str, dest: str | None = None, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """The table reconcile as a restartable keyed-state stream over complete topics; returns changes and timeout reports."""
    dest = dest or work_dir(spark, "table-reconcile-stream")
    _run_twice(reconcile.start_table_reconcile, spark, tables_dir, dest, partitions=_partitions(spark, tables_dir), timeout_ms=timeout_ms)
    reconcile.finish_table_reconcile(spark, dest, timeout_ms)
    return reconcile.read_table_reconcile(spark, dest)
