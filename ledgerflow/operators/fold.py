"""Ordered folds: status histories and first/last update times.

Spark aggregates run in partial and final phases, so arrival order is not
preserved by ``collect_list``.  Entries therefore carry their order key
``(partition, offset)`` and are sorted inside each group before folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entry(partition="partition", offset="offset", t="update_time", text="event_text") -> Column:
    """One history entry: order key, lenient update time and entry text."""
    return F.struct(
        F.col(partition).alias("partition"),
        F.col(offset).alias("offset"),
        F.col(t).alias("t"),
        F.col(text).alias("text"),
    )


def first_last(entries: Column) -> Column:
    """Fold sorted entries into ``struct(first, last)`` from ``(0, 0)``.

    0 means unset: ``first`` takes ``t`` when it is 0 or larger than ``t``;
    then ``last`` takes ``t`` when ``first`` is 0 or ``last`` is smaller.
    So an update time of 0 resets both bounds and all-negative times leave
    ``last`` at 0.
    """

    def step(acc, e):
        first = F.when((acc["first"] == 0) | (acc["first"] > e["t"]), e["t"]).otherwise(acc["first"])
        last = F.when((first == 0) | (acc["last"] < e["t"]), e["t"]).otherwise(acc["last"])
        return F.struct(first.alias("first"), last.alias("last"))

    init = F.struct(F.lit(0).cast("bigint").alias("first"), F.lit(0).cast("bigint").alias("last"))
    return F.aggregate(entries, init, step)


def running_first_last(df: DataFrame, group_cols: list[str], order: list[str], t: str) -> DataFrame:
    """Add ``first``, ``last`` and ``n``: the fold of :func:`first_last` after each row, without lists.

    Rows whose ``t`` is null add nothing.  An update time of 0 starts the fold anew until a negative time has come; from then on ``first`` is
    negative and stays the minimum.  So both bounds are running extremes since the last such start.
    """
    now = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    resets = (F.col(t) == 0) & (F.coalesce(F.min(t).over(now), F.lit(0)) >= 0)
    d = df.withColumn("_resets", F.coalesce(resets, F.lit(False)))
    d = d.select("*", F.count(F.when(F.col("_resets"), 1)).over(now).alias("_part"), F.count(t).over(now).alias("n"))
    since = Window.partitionBy(*group_cols, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    used = F.when(~F.col("_resets"), F.col(t))
    unset = F.lit(0).cast("bigint")
    return d.select(
        *df.columns, F.coalesce(F.min(used).over(since), unset).alias("first"), F.greatest(F.max(used).over(since), unset).alias("last"), "n"
    )


def texts(entries: Column) -> Column:
    return F.transform(entries, lambda e: e["text"])


def ordered_collect(
    df: DataFrame,
    group_cols: list[str],
    item: Column,
    chunk: Column,
    name: str = "items",
) -> DataFrame:
    """Collect ``item`` per group in the order of its leading struct fields.

    ``chunk`` splits a group into runs that are contiguous in that order (for
    example the partition and an offset block).  Runs are collected and sorted
    in parallel; the final step per group only orders the runs and
    concatenates them, so a very large group is never sorted by one task.
    """
    runs = df.groupBy(*group_cols, chunk.alias("_chunk")).agg(F.array_sort(F.collect_list(item)).alias("_run"))
    whole = runs.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_chunk"), F.col("_run")))).alias("_runs")
    )
    return whole.select(*group_cols, F.flatten(F.transform("_runs", lambda r: r["_run"])).alias(name))
