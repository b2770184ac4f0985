"""Mixing sources to target weights by dependent rounding of copy numbers.

A source's target divided by its size is the number of copies every one of its
documents should get, mostly a fraction.  Rounding each fraction alone would miss
the target by chance.  Instead fractions are paired: mass moves from one document
to the other, in a random direction, until one of them is whole.  Mass is
counted in words, so a pair's words stay constant, and the odds keep every
document's expected copies at its fraction.  Each block of a source is folded this
way to at most one fractional document; these residuals meet in blocks of the next level,
a reduction tree that ends with one document per source.  So a source misses its
target by at most half a document.

Everything runs on Spark's own operators; no row passes through Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import word_count
from ledgerflow.session import work_dir

#: Documents folded in one block of the reduction tree.
BLOCK = 200
KINDS = {"doc_id": "bigint", "text": "string", "source": "string"}


def targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words each source should give: ``source, source_size, n_docs, target``.

    ``sizes`` has one row per source.  Weights are dealt in turn to the sources in code
    point order, null last.  They split ``share`` of all words, but no source gives more
    than ``most`` times its size; what exceeds that is split again among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sizes = sizes.withColumn("weight", weight.cast("double")).checkpoint()
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    # A source is full if the level of words per weight reaches its limit.
    limit = F.lit(most) * F.col("source_size")
    level, full = 0.0, -1
    while True:
        is_full = limit <= F.lit(level) * F.col("weight")
        now = sizes.agg(
            F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0.0)), F.sum(F.when(~is_full, F.col("weight"))), F.count_if(is_full)
        ).first()
        if now[2] == full or not now[1]:
            break
        full, level = now[2], (share * total - now[0]) / now[1]
    return sizes.withColumn("target", F.least(limit, F.lit(level) * F.col("weight"))).drop("weight")


def _chance(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends only on the keys."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _fold(group: DataFrame) -> DataFrame:
    """Fold each row's ``units`` until at most one is fractional: adds ``done`` and ``left``."""
    unit = "struct<size:bigint,chance:double,row:bigint,part:double>"

    def step(state: Column, b: Column) -> Column:
        a = state["left"]
        up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])  # words that can move from b to a
        down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
        moved = F.when(b["chance"] * (up + down) < down, up).otherwise(-down)
        part_a, part_b = a["part"] + moved / a["size"], b["part"] - moved / b["size"]
        whole = lambda p: (p < 1e-9) | (p > 1 - 1e-9)
        new = lambda u, p: F.struct(u["size"].alias("size"), u["chance"].alias("chance"), u["row"].alias("row"), p.alias("part"))
        both = F.struct(new(a, part_a).alias("a"), new(b, part_b).alias("b"))
        settle = lambda x: F.when(whole(x["a"]["part"]) & whole(x["b"]["part"]), F.struct(F.array(x["a"], x["b"]).alias("out"), F.lit(None).cast(unit).alias("left"))).when(
            whole(x["a"]["part"]), F.struct(F.array(x["a"]).alias("out"), x["b"].alias("left"))
        ).otherwise(F.struct(F.array(x["b"]).alias("out"), x["a"].alias("left")))
        # transform over one element names a value once, so that its expression is not repeated
        paired = F.transform(F.transform(F.array(both), settle), lambda s: F.struct(F.concat(state["done"], s["out"]).alias("done"), s["left"].alias("left")))[0]
        return F.when(a.isNull(), F.struct(state["done"].alias("done"), b.alias("left"))).otherwise(paired)

    start = F.struct(F.array().cast(f"array<{unit}>").alias("done"), F.lit(None).cast(unit).alias("left"))
    return group.withColumn("folded", F.aggregate("units", start, step)).select("source_no", "folded.done", "folded.left")


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, seed: int = 1, block: int = BLOCK, carry: bool = False
) -> DataFrame:
    """How often each document enters a mix in which the sources have the given weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Size is the
    number of words.  Returns per row ``doc_id, size, source_size, target, copies, taken``:
    ``taken`` is ``copies * size``, and ``copies`` is the whole number below or above
    ``target / source_size``, so never above ``most`` rounded up.  Null sources form one source.  A document
    without words gets one copy, as it takes nothing.  The choice depends on ``seed``, ``doc_id`` and size only,
    so reruns agree; rows that repeat a ``doc_id`` are rounded separately but in no fixed order.  With ``carry``,
    a struct ``doc`` holds all columns of the row in ``docs``, also where ``doc_id`` is null or repeated.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "mixing")
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)) if carry else F.lit(None).cast("int")
    named = ((F.col(f"`{c}`") if c in docs.columns else F.lit(None)).cast(t).alias(c) for c, t in KINDS.items())
    stored = docs.select(*named, whole.alias("doc")).select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row"), "doc"
    )
    stored.write.parquet(f"{folder}/sizes")
    stored = spark.read.parquet(f"{folder}/sizes")
    sized = stored.drop("doc")
    wanted = targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")), weights, share, most
    ).withColumn("source_no", F.xxhash64("source", F.col("source").isNull()))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.withColumn("source_no", F.xxhash64("source", F.col("source").isNull()))
        .join(wanted.drop("source"), "source_no")
        .withColumn("rate", rate).withColumn("base", F.floor(F.col("rate") + 1e-9))
        .withColumn("part", F.greatest(F.lit(0.0), F.col("rate") - F.col("base")))
    )
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    open_ = rows.where("size > 0 AND part > 1e-9").select(
        "source_no", F.struct("size", _chance(seed, F.col("doc_id"), F.col("size")).alias("chance"), "row", "part").alias("unit"),
        F.ceil(F.col("n_docs") / block).alias("blocks"), F.xxhash64(F.lit(seed), "doc_id").alias("place"),
    )
    most_blocks = wanted.agg(F.max(F.ceil(F.col("n_docs") / block))).first()[0] or 0
    decided, level = [], 0
    while most_blocks:
        # The largest documents come first, so that small ones are left to close the remaining gap.
        largest_first = F.sort_array(F.collect_list("unit"), asc=False)
        blocks = open_.groupBy("source_no", "blocks", F.pmod("place", "blocks").alias("block")).agg(largest_first.alias("units"))
        folded = _fold(blocks.select("source_no", "units", "blocks", "block"))
        folded.write.parquet(f"{folder}/level-{level}")
        folded = spark.read.parquet(f"{folder}/level-{level}")
        decided.append(folded.select(F.explode("done").alias("u")).select("u.row", F.round("u.part").cast("int").alias("extra")))
        last = most_blocks == 1
        if last:
            rest = folded.where("left IS NOT NULL").select(
                "left.row", F.round("left.part").cast("int").alias("extra")  # the side that misses the target by less
            )
            decided.append(rest)
            break
        level += 1
        most_blocks = -(-most_blocks // block)
        open_ = folded.where("left IS NOT NULL").select(
            "source_no", F.col("left").alias("unit"), F.lit(most_blocks).cast("bigint").alias("blocks"),
            F.xxhash64(F.lit(seed + level), "left.size", "left.chance").alias("place"),
        )
    extra = reduce(DataFrame.unionByName, decided) if decided else spark.createDataFrame([], "row bigint, extra int")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("base") + F.coalesce("extra", F.lit(0)))
    found = rows.join(extra, "row", "left").withColumn("copies", copies.cast("bigint"))
    if carry:
        found = found.join(stored.select("row", "doc"), "row")
    return found.select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *["doc"] * carry
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mix of one and a half times all words, with sources weighted 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), [5.0, 2.0, 1.0], share=1.5)
