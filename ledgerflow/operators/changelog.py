"""Changelog topics as tables: the current value per key.

A changelog carries successive versions of a key; a tombstone (null value)
deletes the key.  The current value is the key's last record in
``(partition, offset)`` order.  ``max_by`` is a partial aggregate, so the
table is built with one map-side-combined shuffle on the key and hot keys do
not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    decoded: DataFrame, value_cols: list[str], keep_tombstones: bool = False, key: str = "key"
) -> DataFrame:
    """One row per key with its winning record.

    ``decoded`` has ``key``, ``partition``, ``offset``, ``timestamp``,
    ``is_tombstone``, ``error`` and ``value_cols``.  Null keys and decode
    errors are skipped.  Output: key, value columns, winner's partition,
    offset and timestamp, ``is_tombstone`` (when kept) and ``last_change``,
    the largest timestamp among the key's records (tombstones included).
    """
    d = decoded.where(F.col(key).isNotNull() & F.col("error").isNull())
    winner = F.struct("is_tombstone", *value_cols, "partition", "offset", "timestamp")
    g = d.groupBy(key).agg(
        F.max_by(winner, F.struct("partition", "offset")).alias("_w"),
        F.max("timestamp").alias("last_change"),
    )
    out = g.select(key, *[F.col(f"_w.{c}").alias(c) for c in ["is_tombstone", *value_cols, "partition", "offset", "timestamp"]],
                   "last_change")
    if not keep_tombstones:
        out = out.where(~F.col("is_tombstone")).drop("is_tombstone")
    return out


def merge_increment(current: DataFrame | None, increment: DataFrame, value_cols: list[str], key: str = "key") -> DataFrame:
    """Merge decoded changelog records into a table state.

    The state keeps one row per key, tombstones included, so merging is a
    maximum by ``(partition, offset)``: re-applying records or applying
    increments in any grouping gives the same state.
    """
    inc = latest_per_key(increment, value_cols, keep_tombstones=True, key=key).drop("last_change")
    if current is None:
        return inc
    both = current.select(inc.columns).unionByName(inc)
    winner = F.struct("is_tombstone", *value_cols, "partition", "offset", "timestamp")
    g = both.groupBy(key).agg(F.max_by(winner, F.struct("partition", "offset")).alias("_w"))
    return g.select(key, *[F.col(f"_w.{c}").alias(c) for c in ["is_tombstone", *value_cols, "partition", "offset", "timestamp"]])
