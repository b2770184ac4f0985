"""Running values over the records of a key, in blocks, so that no task sorts a key's whole history.

Values run inside a block and continue from a summary of the key's earlier blocks, which has one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.stream_time import DEFAULT_BLOCK_OFFSETS

_SO_FAR, _EARLIER = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)


def running_max(rows: DataFrame, key: list[str], column: str, name: str, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """``rows`` with ``name``, the largest ``column`` that their ``key`` has had so far, by partition and offset."""
    rows = rows.withColumn("_block", F.floor(F.col("offset") / F.lit(block_offsets)))
    block = [*key, "partition", "_block"]
    earlier = Window.partitionBy(*key).orderBy("partition", "_block").rowsBetween(*_EARLIER)
    before = rows.groupBy(*block).agg(F.max(column).alias("_max")).select(*block, F.max("_max").over(earlier).alias("_before"))
    inside = F.max(column).over(Window.partitionBy(*block).orderBy("offset").rowsBetween(*_SO_FAR))
    return rows.join(before, block).withColumn(name, F.greatest(inside, "_before")).drop("_block", "_before")


def running_state(rows: DataFrame, key: str, at_ms: str, order: list[str], states: list[str], block_ms: int) -> DataFrame:
    """``rows`` with each of ``states`` filled with its last value so far, ``version`` (from 1) and ``next_ms``, the time of the next row.

    Rows of a ``key`` follow each other by ``at_ms``, then by ``order``.
    """
    rows = rows.withColumn("_block", F.floor(F.col(at_ms) / F.lit(block_ms)))
    place = F.struct(at_ms, *order)
    newest = [F.max_by(s, F.when(F.col(s).isNotNull(), place)).alias(s) for s in states]
    blocks = Window.partitionBy(key).orderBy("_block")
    earlier = blocks.rowsBetween(*_EARLIER)
    around = rows.groupBy(key, "_block").agg(F.count("*").alias("_n"), F.min(at_ms).alias("_first"), *newest).select(
        key, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.lead("_first").over(blocks).alias("_next"),
        *(F.last(s, ignorenulls=True).over(earlier).alias(f"_{s}") for s in states),
    )
    inside = Window.partitionBy(key, "_block").orderBy(at_ms, *order)
    return rows.join(around, [key, "_block"]).withColumns({
        "version": F.row_number().over(inside) + F.col("_before"),
        "next_ms": F.coalesce(F.lead(at_ms).over(inside), "_next"),
        **{s: F.coalesce(F.last(s, ignorenulls=True).over(inside.rowsBetween(*_SO_FAR)), f"_{s}") for s in states},
    }).drop("_block", "_before", "_next", *(f"_{s}" for s in states))
