"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: every vertex starts labelled by
itself; each round it takes the smallest label among itself and its
neighbours, then jumps to its label's label.  Rounds are joins and partial
aggregates on vertex IDs (hub vertices are handled by map-side combining and
adaptive skew-join splitting).  The edge list is checkpointed once, so whatever
produced it runs a single time, and the label table is checkpointed each round
so lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import shared_root


def connected_components(vertices: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``vertices`` has column ``v``; without it, only vertices that have an edge
    are returned.  ``edges`` has ``a`` and ``b`` (direction ignored; rows with
    a null end or both ends equal link nothing).  Returns ``v, component``.
    The loop ends when no label changes.
    """
    spark = edges.sparkSession
    shared_root(spark)  # makes sure a checkpoint folder is registered
    e = edges.where(F.col("a") != F.col("b")).select("a", "b")
    both = e.union(e.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("v")).agg(F.least(F.col("v"), F.min("b")).alias("label")).checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("v", "b"), "b").groupBy(F.col("a").alias("v")).agg(F.min("label").alias("near"))
        )
        step = labels.join(near, "v").select("v", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        target = labels.select(F.col("v").alias("label"), F.col("label").alias("jump"))
        new = step.join(target, "label", "left").select("v", "old", F.least("label", "jump").alias("label")).checkpoint()
        labels = new.select("v", "label")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            break
    found = labels.withColumnRenamed("label", "component")
    if vertices is None:
        return found
    return (
        vertices.select("v").distinct().join(found, "v", "left").select("v", F.coalesce("component", "v").alias("component"))
    )
