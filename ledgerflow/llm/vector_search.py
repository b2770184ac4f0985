"""Exact nearest vectors by inner product, with best-first search over an M-tree.

The tree needs a metric, so every vector gets one more component that lifts all of
them to the same length; the Euclidean distance to a query then falls as the inner
product rises.  Four levels of the tree are kept: routing vectors, rings of their rows by distance from
them, nodes of a bounded number of rows, and pages within a node.  Each entry stores
its distance to its parent.  By the triangle inequality these bounds rule out nodes, pages
and entries without computing their distance.

A first round visits one promising node per query; its k-th best score then decides which other
nodes can hold anything better.  A node is read once for every block of queries that visit it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import small_batches
from ledgerflow.session import work_dir

NODE_ROWS = 512
PAGE_ROWS = 128
#: Routing vectors at most, so that every task can hold them.
MOST_ROUTES = 1024
#: Rings of one routing vector at most; every task holds the bounds of all.
MOST_RINGS = 32
#: Queries that visit a node together.
QUERY_ROWS = 4096
_SLACK = 1e-6  # distances are rounded; scores are exact


def _matrix(lists) -> np.ndarray:
    return np.array([np.asarray(x, np.float64) for x in lists])


def _lift(vectors: np.ndarray, top: float) -> np.ndarray:
    """Vectors with the component that gives them the squared length ``top``."""
    rest = np.maximum(top - (vectors * vectors).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=-1)[..., None] + (b * b).sum(axis=-1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class Node:
    """One node's entries, split into pages around vectors of the node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, to_route: np.ndarray, top: float):
        lifted = _lift(vectors, top)
        pivots = np.arange(0, len(ids), PAGE_ROWS)
        near = _distances(lifted, lifted[pivots])
        page = near.argmin(axis=1)
        self.pages = []
        for p, pivot in enumerate(pivots):
            rows = np.flatnonzero(page == p)
            if len(rows):
                parent = near[rows, p]
                self.pages.append((ids[rows], vectors[rows], parent, lifted[pivot], parent.max(), to_route[pivot]))

    def search(self, query: np.ndarray, own: int, to_route: float, k: int, top: float, least: float) -> list[tuple[int, int]]:
        """The ``k`` best ``(-score, id)`` in order, without scores below ``least``."""
        length = float(query @ query) + top
        far = lambda score: np.sqrt(max(length - 2 * score, 0)) + _SLACK  # distance at which a score lies
        best: list[tuple[int, int]] = []
        limit = far(least) if np.isfinite(least) else np.inf
        queue = [(abs(to_route - page[5]) - page[4], i, -1.0) for i, page in enumerate(self.pages)]
        heapq.heapify(queue)
        while queue and queue[0][0] <= limit:
            _, i, reach = heapq.heappop(queue)
            ids, vectors, parent, pivot, radius, _ = self.pages[i]
            if reach < 0:  # so far only a bound from stored distances
                reach = float(np.sqrt(max(length - 2 * float(query @ pivot[:-1]), 0)))
                heapq.heappush(queue, (reach - radius, i, reach))
                continue
            rows = np.flatnonzero((np.abs(reach - parent) <= limit) & (ids != own))
            found = zip((-(vectors[rows] @ query)).astype(np.int64).tolist(), ids[rows].tolist(), strict=True)
            best = heapq.nsmallest(k, [*best, *found])
            if len(best) == k:
                limit = min(limit, far(-best[-1][0]))
        return best


def top_k(items: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` items with the highest inner product.

    ``items`` has ``id bigint`` and ``vector array<bigint>``, ``queries`` has ``query_id`` and
    ``vector``; other columns are ignored.  Items with the query's own id are left out, ties go to the smaller id, and
    repeated rows count each.  Rows with a null id or vector, a null component or another length than most
    items take no part.  Returns ``query_id, rank, id, score``; a query with fewer items gets all of them.
    """
    spark = items.sparkSession
    small_batches(spark)
    folder = work_dir(spark, "vector-search")
    usable = "{0} IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    items = items.select(F.col("id").cast("bigint"), F.col("vector").cast("array<bigint>")).where(usable.format("id"))
    queries = queries.select(F.col("query_id").cast("bigint"), F.col("vector").cast("array<bigint>")).where(usable.format("query_id"))
    square = F.aggregate("vector", F.lit(0).cast("bigint"), lambda a, x: a + x * x)
    width = items.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(square).alias("top")).orderBy(
        F.desc("n"), "width"
    ).first()
    result = "query_id bigint, id bigint, score bigint"
    if width is None:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    items, queries = (df.where(F.size("vector") == width["width"]) for df in (items, queries))
    top = float(width["top"])
    n_routes = min(MOST_ROUTES, -(-width["n"] // NODE_ROWS))
    routes = _lift(_matrix(r["vector"] for r in items.orderBy(F.xxhash64("id"), "id").limit(n_routes).collect()), top)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = _distances(_lift(_matrix(batch["vector"].to_pylist()), top), routes)
                at = near.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vector"], pa.array(at), pa.array(near[np.arange(len(at)), at])],
                    names=["id", "vector", "route", "to_route"],
                )

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    items = saved(items.mapInArrow(route, "id bigint, vector array<bigint>, route bigint, to_route double"), "items")
    # A ring holds the rows of a route between two distances from it; a route has no more rings than nodes.
    marks = F.percentile_approx("to_route", [i / MOST_RINGS for i in range(1, MOST_RINGS)], 1000).alias("marks")
    bounds = saved(items.groupBy("route").agg(marks, F.least(F.lit(MOST_RINGS), F.ceil(F.count("*") / NODE_ROWS)).alias("rings")), "bounds")
    ring = F.expr(f"route * {MOST_RINGS} + size(filter(marks, m -> m < to_route)) * rings div {MOST_RINGS}")
    items = items.join(F.broadcast(bounds), "route").select("id", "vector", "to_route", ring.alias("ring"))
    rings = items.groupBy("ring").agg(
        F.min("to_route").alias("low"), F.max("to_route").alias("high"), F.ceil(F.count("*") / NODE_ROWS).alias("parts")
    )
    rings = saved(rings, "rings")  # at most MOST_ROUTES * MOST_RINGS rows
    low, high, parts = np.full(len(routes) * MOST_RINGS, np.inf), np.full(len(routes) * MOST_RINGS, -np.inf), np.zeros(len(routes) * MOST_RINGS, int)
    for r in rings.collect():
        low[r["ring"]], high[r["ring"]], parts[r["ring"]] = r["low"], r["high"], r["parts"]
    inner = np.where(parts.reshape(-1, MOST_RINGS).any(axis=1), (parts.reshape(-1, MOST_RINGS) > 0).argmax(axis=1), -1)
    # A node is one part of a ring's rows; equal vectors spread over the parts.
    items = items.join(F.broadcast(rings.select("ring", "parts")), "ring").select(
        "id", "vector", "to_route", (F.col("ring") * (1 << 32) + F.pmod(F.xxhash64("id"), F.col("parts"))).alias("node")
    )

    def choose(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                vectors = _matrix(batch["vector"].to_pylist())
                near = _distances(np.column_stack([vectors, np.zeros(len(vectors))]), routes)
                home = (near + np.where(inner >= 0, 0, np.inf)).argmin(axis=1)
                home = home * MOST_RINGS + inner[home]  # the ring next to the nearest routing vector
                length = (vectors * vectors).sum(axis=1) + top
                out = []
                for i, least in enumerate(batch["least"].to_pylist()):
                    if first:
                        out.append([int(home[i]) << 32])
                        continue
                    limit = np.inf if least is None else np.sqrt(max(length[i] - 2 * least, 0)) + _SLACK
                    reach = np.repeat(near[i], MOST_RINGS)
                    open_ = np.flatnonzero((parts > 0) & (np.maximum(reach - high, low - reach) <= limit))
                    out.append([(int(r) << 32) + p for r in open_ for p in range(parts[r]) if r != home[i] or p])
                yield pa.RecordBatch.from_arrays(
                    [batch["query_id"], batch["vector"], batch["least"], pa.array(out, pa.list_(pa.int64()))],
                    names=["query_id", "vector", "least", "nodes"],
                )

        return run

    def visit(key, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            node = Node(rows["id"].to_numpy(), _matrix(rows["vector"]), rows["to_route"].to_numpy(), top)
            at = routes[(key[0] >> 32) // MOST_RINGS]
            vectors = _matrix(asked["vector"])
            reach = _distances(np.column_stack([vectors, np.zeros(len(vectors))]), at[None])[:, 0]
            for q, v, d, least in zip(asked["query_id"], vectors, reach, asked["least"], strict=True):
                least = -np.inf if pd.isna(least) else float(least)
                found += [(q, i, -s) for s, i in node.search(v, q, d, k, top, least)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    def visited(asked: DataFrame, first: bool, name: str) -> DataFrame:
        chosen = saved(
            asked.mapInArrow(choose(first), "query_id bigint, vector array<bigint>, least bigint, nodes array<bigint>"), f"{name}-nodes"
        )
        # Only visited nodes are sent, once for each block of their queries.
        blocks = chosen.select(F.explode("nodes").alias("node")).groupBy("node").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks"))
        blocks = saved(blocks, f"{name}-blocks")
        pairs = chosen.withColumn("node", F.explode("nodes")).drop("nodes").join(blocks, "node").withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.col("blocks"))
        ).drop("blocks")
        spread = items.join(blocks, "node").withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).drop("blocks")
        return saved(spread.groupBy("node", "block").cogroup(pairs.groupBy("node", "block")).applyInPandas(visit, result), name)

    asked = queries.dropDuplicates(["query_id"]).withColumn("least", F.lit(None).cast("bigint"))
    home = visited(asked, True, "home")
    least = home.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(f"n = {k}").drop("n")
    rest = visited(asked.drop("least").join(least, "query_id", "left").select("query_id", "vector", "least"), False, "rest")
    ranked = home.union(rest).withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)"))
    return ranked.where(f"rank <= {k}").select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product, in steps of 1/1024."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    # NaN counts as larger than infinity, so this leaves out both.
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    whole = F.expr(f"CASE WHEN {finite} THEN transform(embedding, x -> floor(1024 * double(x))) END")
    items = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_k(items, items.where("id % 100 = 0").withColumnRenamed("id", "query_id"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
