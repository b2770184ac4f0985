"""Matching events with the versions of a key by time.

Both operators cut time into buckets and work per ``(key, bucket)``, so that a hot key spreads over its
buckets.  ``events`` and ``versions`` both have ``key`` and ``ts_ms``; rows with a null key must be left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 10 * 60_000


def _bucket(ts, bucket_ms: int) -> F.Column:
    return F.floor(ts / F.lit(bucket_ms)).cast("bigint")


def version_in_force(events: DataFrame, versions: DataFrame, order: list[str], bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``events`` with ``version``: the key's last version not later than the event, null if there is none.

    ``order`` names the columns of ``versions`` that decide between versions of equal time.  An event takes the last version
    of its own bucket, else that of the key's latest earlier bucket with one.
    """
    ids = [c for c in events.columns if c not in ("key", "ts_ms")]
    kept = F.struct("ts_ms", *order, *[c for c in versions.columns if c not in ("key", "ts_ms", *order)])
    v = versions.select("key", "ts_ms", F.lit(0).alias("kind"), F.struct(*order).alias("tie"), kept.alias("version"))
    e = events.select("key", "ts_ms", F.lit(1).alias("kind"), F.struct(*ids).alias("event"))
    both = v.unionByName(e, allowMissingColumns=True).withColumn("bucket", _bucket(F.col("ts_ms"), bucket_ms))
    so_far = Window.partitionBy("key", "bucket").orderBy("ts_ms", "kind", "tie").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("version", F.last("version", ignorenulls=True).over(so_far))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        both.groupBy("key", "bucket").agg(F.max("version").alias("newest"))
        .select("key", "bucket", F.last("newest", ignorenulls=True).over(earlier).alias("before"))
    )
    return (
        placed.where("kind = 1").join(before, ["key", "bucket"])
        .select("key", "ts_ms", "event.*", F.coalesce("version", "before").alias("version"))
    )


def versions_near(events: DataFrame, versions: DataFrame, within_ms: int, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``events`` that have versions of their key within ``within_ms``, with their number and the smallest distance.

    Adds ``n_near`` and ``nearest_ms``.  Counts come from running totals, so events and versions are never paired.
    """
    ids = [c for c in events.columns if c not in ("key", "ts_ms")]
    first, last = (_bucket(F.col("ts_ms") + d, bucket_ms) for d in (-within_ms, within_ms))
    v = versions.select("key", "ts_ms", F.col("ts_ms").alias("at"), F.explode(F.sequence(first, last)).alias("bucket"))
    e = events.select("key", "ts_ms", _bucket(F.col("ts_ms"), bucket_ms).alias("bucket"), F.struct(*ids).alias("event"))
    both = v.unionByName(e, allowMissingColumns=True)
    part = Window.partitionBy("key", "bucket")
    up = part.orderBy("ts_ms")
    down = part.orderBy(F.desc("ts_ms")).rangeBetween(Window.unboundedPreceding, 0)
    counted = both.select(
        "key", "ts_ms", "event",
        (F.count("at").over(up.rangeBetween(Window.unboundedPreceding, within_ms))
         - F.count("at").over(up.rangeBetween(Window.unboundedPreceding, -within_ms - 1))).alias("n_near"),
        F.least(
            F.col("ts_ms") - F.max("at").over(up.rangeBetween(Window.unboundedPreceding, 0)), F.min("at").over(down) - F.col("ts_ms")
        ).alias("nearest_ms"),
    )
    return counted.where("event IS NOT NULL AND n_near > 0").select("key", "ts_ms", "event.*", "n_near", "nearest_ms")
