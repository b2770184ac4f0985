"""Sets of processed records, held as ranges of offsets.

A landed topic may be read in any order and deliver records again, so one highest offset cannot tell new
records from old ones.  Ranges can: consecutive offsets of a partition become one row, however many they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.as_of import version_in_force

BLOCK_OFFSETS = 1 << 20


def offset_ranges(records: DataFrame, earlier: DataFrame | None = None, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Ranges ``source, low, high`` (both inclusive) of the records' offsets, joined with ``earlier`` ranges.

    ``source`` names a topic partition.  Runs are found in blocks of offsets, so no task sorts a whole partition.
    """
    ids = records.select("source", "offset", F.floor(F.col("offset") / block_offsets).alias("block")).distinct()
    place = F.row_number().over(Window.partitionBy("source", "block").orderBy("offset"))
    runs = ids.withColumn("run", F.col("offset") - place).groupBy("source", "block", "run").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high")
    ).select("source", "low", "high")
    if earlier is not None:
        runs = runs.unionByName(earlier)
    in_order = Window.partitionBy("source").orderBy("low", "high")
    reach = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("starts", F.when(F.col("low") <= reach + 1, 0).otherwise(1))
    joined = starts.withColumn("no", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("source", "no").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("no")


def outside_ranges(records: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """The records whose offset lies in none of the ``ranges``, which must not overlap."""
    if ranges is None:
        return records
    starts = ranges.select(F.col("source").alias("key"), F.col("low").alias("ts_ms"), "high")
    kept = F.struct(*records.columns).alias("record")
    placed = version_in_force(records.select(F.col("source").alias("key"), F.col("offset").alias("ts_ms"), kept), starts, ["high"], BLOCK_OFFSETS)
    return placed.where("version IS NULL OR version.high < ts_ms").select("record.*")
