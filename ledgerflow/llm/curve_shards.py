"""Shards along a Hilbert curve over several metadata columns.

Each column is quantised into cells of about equal row counts, and a row's cells are
turned into its place on a Hilbert curve, which keeps rows that are near in all columns near
in the order.  The ordered rows are cut into runs of equal length.  Files written
from these runs have narrow value ranges in every column, so filters on any of them skip files.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import work_dir

BITS = 5


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each column of ``axes`` (one row per dimension, values below ``2**bits``)."""
    x = axes.astype(np.int64).copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of each finer cube
        for i in range(n):
            set_ = (x[i] & q) > 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(set_, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where((x[n - 1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):  # interleave, most significant bits first
        for i in range(n):
            out = (out << 1) | ((x[i] >> b) & 1)
    return out


def _text_bounds(docs: DataFrame, column: str, cells: int) -> list[str]:
    """The last value of each cell when the rows, sorted by a text column, are cut into ``cells`` of about equal counts."""
    spark = docs.sparkSession
    folder = work_dir(spark, "text-values")
    values = docs.select(F.col(column).alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
    parts = spark.sparkContext.defaultParallelism
    values.repartitionByRange(parts, "value").withColumn("part", F.spark_partition_id()).write.parquet(folder)
    values = spark.read.parquet(folder)
    sums = values.groupBy("part").agg(F.sum("n").alias("rows"))  # one row per task
    sums = sums.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ends = values.join(F.broadcast(sums), "part").withColumn("upto", upto).where(
        f"(upto - n) * {cells} div total < upto * {cells} div total"
    )
    return [r["value"] for r in ends.select("value").collect()]  # at most one for each cell


def place_on_curve(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """``docs`` with ``curve``, the Hilbert index over quantised ``dimensions``; null values lie in the first cell."""
    cells = 1 << bits
    texts = [c for c, kind in docs.dtypes if kind == "string" and c in dimensions]
    values = {c: F.col(c) if c in texts else F.col(c).cast("double") for c in dimensions}
    marks = [i / cells for i in range(1, cells)]
    bounds = docs.agg(F.lit(0), *(F.percentile_approx(v, marks, 10_000).alias(c) for c, v in values.items() if c not in texts)).first().asDict()
    bounds |= {c: _text_bounds(docs, c, cells) for c in texts}

    @F.pandas_udf("bigint")
    def curve(*cell: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([c.to_numpy() for c in cell]), bits))

    def cell(c: str) -> Column:
        # a value's cell: how many different bounds lie below it
        below = [F.coalesce(values[c] > F.lit(b), F.lit(False)).cast("int") for b in sorted(set(bounds[c] or []))]
        return reduce(Column.__add__, below, F.lit(0))

    return docs.withColumn("curve", curve(*map(cell, dimensions)))


def shard_by_curve(docs: DataFrame, dimensions: list[str], shards: int = 8, carry: list[str] | None = None) -> DataFrame:
    """Deal rows to ``shards`` runs of the curve order whose row counts differ by at most one.

    ``docs`` needs ``doc_id`` and the ``dimensions``.  Returns ``doc_id``, the columns in
    ``carry``, ``curve``, ``shard`` and ``slot``, the row's place in its shard from 0.  Rows on one
    place of the curve are ordered by the carried columns and ``doc_id``; nulls come first, and repeated rows take
    neighbouring slots.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "curve-shards")
    carry = carry or []
    order = ["curve", *carry, "doc_id"]
    placed = place_on_curve(docs, dimensions).select(*order)
    # The place in the total order is the place in a sorted part plus the rows of all earlier parts.
    parts = spark.sparkContext.defaultParallelism * 2
    row = F.monotonically_increasing_id()
    placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), row.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")
    ).write.parquet(f"{folder}/sorted")
    placed = spark.read.parquet(f"{folder}/sorted")
    counts = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}  # one number per task
    total, before, starts = sum(counts.values()), 0, []
    for part in range(max(counts, default=0) + 1):
        starts.append(before)
        before += counts.get(part, 0)
    rank = F.element_at(F.array(*(F.lit(s).cast("bigint") for s in starts)), F.col("part") + 1) + F.col("place")
    shard = F.expr(f"(rank * {shards} + {shards - 1}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total}) div {shards}")
    return (
        placed.withColumn("rank", rank).withColumn("shard", shard)
        .withColumn("slot", F.col("rank") - first)
        .select("doc_id", *carry, "curve", F.col("shard").cast("int").alias("shard"), "slot")
    )


def write_shards(docs: DataFrame, dimensions: list[str], path: str, shards: int = 8) -> None:
    """Write all rows of ``docs`` in curve order to one folder per shard below ``path``, which must not exist.

    Rows are told apart by a number of their own, so null and repeated ids lose or double nothing.  A column named ``shard`` is replaced.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "shard-rows")
    docs.drop("shard").withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    placed = shard_by_curve(stored.select(F.col("_row").alias("doc_id"), *dimensions), dimensions, shards)
    where = placed.select(F.col("doc_id").alias("_row"), F.col("curve").alias("_curve"), "shard")
    (
        stored.join(where, "_row").repartitionByRange("shard", "_curve").sortWithinPartitions("shard", "_curve")
        .drop("_row", "_curve").write.partitionBy("shard").parquet(path)
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents, ordered by language, source and length together."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs = docs.select(
        "doc_id", "lang", "source", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    ).withColumn("size", F.col("bytes") + 1)
    placed = shard_by_curve(docs, ["lang", "source", "bytes"], 8, carry=["size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
