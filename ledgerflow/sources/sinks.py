"""Sinks: JSON encoding, keyed records and table writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def encode_json(*cols: Column | str) -> Column:
    """Encode columns as one JSON object, writing null members explicitly."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def windowed_key(key: Column | str, window_start_ms: Column | str) -> Column:
    """Binary key of a windowed aggregate: key bytes then the window start as
    an 8-byte big-endian epoch-millisecond number."""
    k = F.col(key) if isinstance(key, str) else key
    ws = F.col(window_start_ms) if isinstance(window_start_ms, str) else window_start_ms
    return F.concat(F.encode(k, "UTF-8"), F.unhex(F.lpad(F.hex(ws), 16, "0")))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def materialize(
    spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table."""
    write_table(df, path, partition_by, fmt)
    return spark.read.format(fmt).load(path)


def write_keyed(df: DataFrame, key: Column | str, value: Column | str, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Write ``key`` / ``value`` records to a destination.

    ``fmt="kafka"`` sends them to a broker topic (``options`` holds the
    connector settings, including ``topic``); file formats write a table.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    out = df.select(k.alias("key"), v.alias("value"))
    writer = out.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("errorifexists").save(path)
