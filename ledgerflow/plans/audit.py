"""Jobs that look across topics: landing audits, identifier hygiene and the
per-payment overview."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import json as J
from ledgerflow.plans import reconcile
from ledgerflow.plans.status import latest_payment_status, status_topic
from ledgerflow.sources.topics import CARD_TOPIC, TOPICS, TRANSACTION_TOPIC, distinct_records, read_topic


def partition_offset_audit(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Per topic and partition: rows, records, repeats, offset range and gaps,
    time range and null values."""
    per_topic = []
    for t in topics or TOPICS:
        raw = read_topic(spark, tables_dir, t)
        per_offset = raw.groupBy("partition", "offset").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(F.col("value").isNull().cast("int")).alias("_null"),
            F.min("timestamp").alias("_min_ts"),
            F.max("timestamp").alias("_max_ts"),
        )
        g = per_offset.groupBy("partition").agg(
            F.sum("_rows").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("_min_ts").alias("min_ts"),
            F.max("_max_ts").alias("max_ts"),
            F.sum("_null").cast("bigint").alias("n_null_values"),
        )
        per_topic.append(
            g.select(
                F.lit(t).alias("topic"),
                "partition",
                "n_rows",
                "n_records",
                (F.col("n_rows") - F.col("n_records")).alias("n_repeated"),
                "min_offset",
                "max_offset",
                (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_gaps"),
                "min_ts",
                "max_ts",
                "n_null_values",
            )
        )
    return reduce(DataFrame.unionByName, per_topic)


def near_duplicate_payment_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment identifiers spelled several ways (case or surrounding blanks)
    across the status payloads and the join topics' keys."""
    status_ids = distinct_records(
        status_topic(spark, tables_dir)
        .where(F.col("is_object") & (F.col("payment_id_kind") == "string"))
        .select(F.lit(0).alias("_t"), "partition", "offset", F.col("payment_id").alias("text"))
    )
    keyed = [
        distinct_records(
            read_topic(spark, tables_dir, topic)
            .where(F.col("key").isNotNull())
            .select(F.lit(i).alias("_t"), "partition", "offset", F.col("key").alias("text"))
        )
        for i, topic in ((1, TRANSACTION_TOPIC), (2, CARD_TOPIC))
    ]
    ids = reduce(DataFrame.unionByName, [status_ids, *keyed])
    per_text = ids.groupBy(F.upper(J.trim_ws(F.col("text"))).alias("canonical"), "text").agg(
        F.count(F.lit(1)).alias("_n")
    )
    g = per_text.groupBy("canonical").agg(
        F.array_sort(F.collect_list("text")).alias("variants"), F.sum("_n").cast("bigint").alias("n_records")
    )
    return g.where(F.size("variants") >= 2)


def payment_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment identifier: current status and reconciliation state."""
    s = latest_payment_status(spark, tables_dir).select(
        F.col("payment_id").alias("_id"), "status", "update_time"
    )
    j = reconcile.current_payment_join(spark, tables_dir, stamp_ms=0).select(
        F.col("key").alias("_id"), "parentPresent", "childPresent", "cardID", "fromID", "toID"
    )
    o = s.join(j, "_id", "full_outer")
    return o.select(
        F.col("_id").alias("payment_id"),
        "status",
        "update_time",
        F.coalesce("parentPresent", F.lit(False)).alias("parentPresent"),
        F.coalesce("childPresent", F.lit(False)).alias("childPresent"),
        "cardID",
        "fromID",
        "toID",
    )
