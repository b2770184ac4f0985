"""Landed topics: reading the envelope and removing redelivered rows.

A topic is landed as a table in the broker envelope
``key string, value string, partition int, offset bigint, timestamp timestamp``.
``(partition, offset)`` names one record; the landing is at-least-once, so a
record may occur as several identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import configure

ENVELOPE = ["key", "value", "partition", "offset", "timestamp"]
ENVELOPE_DDL = "key string, value string, partition int, offset bigint, timestamp timestamp"

STATUS_TOPIC = "status_msgs"
TRANSACTION_TOPIC = "txn_msgs"
CARD_TOPIC = "card_msgs"
DOCUMENT_TOPIC = "doc_msgs"
ACCOUNT_TOPIC = "account_msgs"
TOPICS = [STATUS_TOPIC, TRANSACTION_TOPIC, CARD_TOPIC, DOCUMENT_TOPIC]


def topic_path(tables_dir: str, topic: str) -> str:
    return f"{tables_dir.rstrip('/')}/{topic}.parquet"


def read_topic(
    spark: SparkSession, tables_dir: str, topic: str, fmt: str = "parquet", parts: int | None = None
) -> DataFrame:
    """Read one landed topic in its envelope.

    ``fmt`` may be any batch source that yields the envelope columns
    (``parquet``, ``json``, ``orc``); a broker source is read with
    :func:`read_broker`.  A topic landed as few large files can be dealt to
    ``parts`` tasks before its payloads are parsed; by default the scan's own
    splits stay.
    """
    configure(spark)
    df = as_envelope(spark.read.format(fmt).load(topic_path(tables_dir, topic)))
    return df if parts is None else df.repartition(parts)


def read_broker(spark: SparkSession, topic: str, options: dict[str, str], stream: bool = False) -> DataFrame:
    """Read a topic straight from a Kafka-compatible broker into the envelope.

    Needs the Spark Kafka connector on the classpath.
    """
    configure(spark)
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(subscribe=topic, **options).load()
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def as_envelope(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``.

    Apply after projecting to the columns a job needs: repeated rows are
    identical, so the projection is the same for every copy and the shuffle
    carries only the narrow projected rows instead of whole payloads.
    """
    return df.dropDuplicates(["partition", "offset"])


def epoch_ms(ts) -> F.Column:
    """Timestamp as epoch milliseconds (independent of the session time zone)."""
    return F.unix_millis(ts)


def from_epoch_ms(ms) -> F.Column:
    return F.timestamp_millis(ms)


def floor_ms(ms, width_ms: int) -> F.Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``ms``."""
    return F.floor(ms / F.lit(width_ms)).cast("bigint") * F.lit(width_ms)


def utc_hour(ts) -> F.Column:
    return from_epoch_ms(floor_ms(epoch_ms(ts), 3_600_000))


def utc_date(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(epoch_ms(ts) / F.lit(86_400_000)).cast("int"))
