"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Every distinct shingle set is posted under each ``(coordinate, value)`` pair of
its signature.  Two sets that agree in at least ``matches`` of ``coordinates``
must share one of their ``coordinates - matches + 1`` rarest postings, so only
that prefix is joined; postings with a single member, or whose members are
already connected, are skipped.  These pairs are compared on their full shingle
sets, and confirmed links are closed to components.  A pair whose signatures agree in fewer
coordinates can be missed: at most 0.035 % of pairs with a similarity of exactly 0.80,
and 0.0002 % at 0.85.

Large groups of near copies do not produce all their pairs: the first pass links
the members of a posting to one leader, and the second tests only pairs that
are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import shingles, slices, small_batches, with_defaults, word_hashes
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import work_dir

COORDINATES = 64
MATCHES = 40
_rng = np.random.default_rng(20)
_SCALE = _rng.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's permutation over a set of shingle hashes."""
    low = np.full(COORDINATES, np.uint64(2**64 - 1))
    for i in range(0, len(hashes), 4096):
        low = np.minimum(low, (hashes[None, i : i + 4096] * _SCALE[:, None] + _SHIFT[:, None]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    at = np.concatenate(([0], np.cumsum([len(x) for x in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(at, pa.array(np.concatenate(values), kind))


def shingle_sets(docs: DataFrame, words: int, full: bool = False) -> DataFrame:
    """Per document ``doc_id``, set size ``n`` and either the set's key and signature or, with ``full``, the set itself.

    The key is a pair of sums over the set, equal for equal sets.
    """
    columns = "shingles array<bigint>" if full else "key_a bigint, key_b bigint, signature array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                hashes, first = word_hashes(batch["text"][low:high])
                sets = [np.unique(shingles(hashes[a:b], words)) for a, b in zip(first[:-1], first[1:], strict=True)]
                out = [batch["doc_id"][low:high], pa.array([len(s) for s in sets], pa.int64())]
                if full:
                    out.append(_lists([s.view(np.int64) for s in sets], pa.int64()))
                else:
                    out += [pa.array(np.array([s.sum(dtype=np.uint64) for s in sets]).view(np.int64))]
                    out += [pa.array(np.array([(s * s * _SCALE[0]).sum(dtype=np.uint64) for s in sets]).view(np.int64))]
                    out += [_lists([signature(s) for s in sets], pa.int32())]
                yield pa.RecordBatch.from_arrays(out, names=["doc_id", "n", *(c.split()[0] for c in columns.split(", "))])

    small_batches(docs.sparkSession)
    return with_defaults(docs, doc_id="bigint", text="string").mapInArrow(run, f"doc_id bigint, n bigint, {columns}")


def _saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _mixed(placed: DataFrame, folder: str, name: str) -> DataFrame:
    """Postings whose members lie in several components, each with its ``main`` one."""
    main = (
        placed.groupBy("posting", "part").agg(F.count("*").alias("members"))
        .groupBy("posting").agg(F.max(F.struct("members", "part"))["part"].alias("main"), F.count("*").alias("parts"))
        .where("parts > 1").drop("parts")
    )
    return _saved(main, folder, name)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar."""
    one = sets.select(F.col("rep").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("rep").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    sizes = F.size("set_a") + F.size("set_b")
    return (
        pairs.join(one, "a").join(two, "b")
        .where(100 * F.least(F.size("set_a"), F.size("set_b")) >= percent * F.greatest(F.size("set_a"), F.size("set_b")))
        .where(100 * both >= percent * (sizes - both))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are compared with A-Z lower-cased.  Returns one row per input row:
    ``doc_id, n_shingles, component_id, kept``, where ``component_id`` is the
    smallest ``doc_id`` reachable over links and ``kept`` marks that document.
    A text without words has no shingles and is linked with nothing.  Rows with a
    null ``doc_id`` come back alone: null ``component_id``, kept.  Rows that
    repeat a ``doc_id`` share its component.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    rows = _saved(shingle_sets(docs, words), folder, "signatures")
    key = ["key_a", "key_b", "n"]
    sets = rows.where("n > 0 AND doc_id IS NOT NULL").groupBy(*key).agg(
        F.min("doc_id").alias("rep"), F.first("signature").alias("signature")
    )
    sets = _saved(sets, folder, "sets")

    # Postings with one member cannot collide; they still take the front places of a prefix.
    posting = F.xxhash64("coordinate", "value").alias("posting")
    posted = sets.select("rep", F.posexplode("signature").alias("coordinate", "value")).select("rep", posting)
    shared = posted.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    shared = _saved(shared, folder, "shared")  # stored sides let Spark split a posting with very many members
    rarest = F.sort_array(F.collect_list(F.struct("members", "posting")))
    prefix = (
        posted.join(shared, "posting").groupBy("rep").agg(rarest.alias("places"))
        .select("rep", F.expr(f"slice(places, 1, greatest(0, size(places) - {MATCHES - 1}))").alias("places"))
        .select("rep", F.explode("places.posting").alias("posting"))
    )
    prefix = _saved(prefix, folder, "prefix")

    # First pass: every member of a posting against the posting's leader.
    leaders = prefix.groupBy("posting").agg(F.min("rep").alias("a"), F.count("*").alias("members")).where("members > 1")
    leaders = _saved(leaders, folder, "leaders")
    stars = prefix.withColumnRenamed("rep", "b").join(leaders, "posting").where("a < b").select("a", "b").distinct()
    stars = _saved(stars, folder, "stars")
    texts = with_defaults(docs, doc_id="bigint", text="string").join(
        prefix.join(leaders, "posting").select(F.col("rep").alias("doc_id")).distinct(), "doc_id"
    )
    full = shingle_sets(texts, words, full=True).select(F.col("doc_id").alias("rep"), "shingles").dropDuplicates(["rep"])
    full = _saved(full.join(sets.select("rep"), "rep"), folder, "candidates")
    links = _saved(_links(stars, full, percent), folder, "links")
    parts = _saved(connected_components(None, links), folder, "parts")

    # Second pass: sets with a posting that holds several components.  Here a posting is a shingle itself, so
    # sets that differ in more shingles than a link allows share none of their rarest ones.
    placed = prefix.join(leaders.select("posting"), "posting").join(parts.withColumnRenamed("v", "rep"), "rep", "left").select(
        "posting", "rep", F.coalesce("component", "rep").alias("part")
    )
    open_ = placed.join(_mixed(placed, folder, "mixed-postings"), "posting").select("rep", "part").distinct()
    posted = _saved(full.join(open_, "rep").select("rep", "part", F.explode("shingles").alias("posting")), folder, "shingles")
    shared = posted.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    sizes = posted.groupBy("rep").agg(F.count("*").alias("n"))
    least = F.ceil(F.col("n") * percent / 100)  # shingles that a link must share
    placed = (
        posted.join(_saved(shared, folder, "shared-shingles"), "posting").groupBy("rep", "part").agg(rarest.alias("places")).join(sizes, "rep")
        .withColumn("taken", F.greatest(F.lit(0), F.size("places") - least + 1).cast("int"))
        .select("rep", "part", "n", F.size("places").alias("shared"), F.posexplode(F.slice("places", F.lit(1), F.col("taken"))["posting"]).alias("at", "posting"))
        .select("rep", "part", "n", "posting", (F.col("shared") - F.col("at")).alias("left"))
    )
    placed = _saved(placed, folder, "shingle-prefix")
    open_ = _saved(placed.join(_mixed(placed, folder, "mixed-shingles"), "posting"), folder, "open")
    # Members of a posting's largest component need no test among themselves.
    # From the first posting that two linked sets share, both must have enough of them left for the link.
    rest = open_.where("part <> main").select(
        "posting", F.col("rep").alias("x"), F.col("part").alias("x_part"), F.col("n").alias("x_n"), F.col("left").alias("x_left")
    )
    enough = (100 + percent) * F.least("left", "x_left") >= percent * (F.col("n") + F.col("x_n"))
    pairs = (
        rest.join(open_, "posting").where("x_part <> part").where(enough)
        .select(F.least("x", "rep").alias("a"), F.greatest("x", "rep").alias("b")).distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    more = _saved(_links(pairs, full, percent), folder, "more-links")
    component = connected_components(None, links.union(more)).select(F.col("v").alias("rep"), "component")
    named = sets.join(component, "rep", "left").select(*key, F.coalesce("component", "rep").alias("component"))
    found = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        rows.select("doc_id", *key).join(named, key, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), found))
        .select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=85)
