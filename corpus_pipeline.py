"""From raw documents to sampled token sequences for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; its result is stored as Parquet before
the next stage reads it.  All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.exact_duplicates import exact_duplicates
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.quality import score_quality
from ledgerflow.llm.tokenizing import sample_pieces
from ledgerflow.session import work_dir


def _keep(spark: SparkSession, docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` but for those that ``judge`` names.

    ``judge`` takes a table and the column that tells its rows apart, and returns the rejected values of this column.  That is ``doc_id``,
    or a number of each row's own if any ``doc_id`` is null or repeats, so that each row is judged by its own text.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.join(judge(docs, "doc_id"), "doc_id", "left_anti").select(*docs.columns)
    folder = work_dir(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    return rows.join(judge(rows.select("doc.doc_id", "doc.text", "row"), "row"), "row", "left_anti").select("doc.*")


def _copies(find: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, str], DataFrame]:
    """A judge that rejects what ``find`` does not keep."""
    return lambda docs, row: find(docs.select(F.col(row).alias("doc_id"), "text")).where("NOT kept").select(F.col("doc_id").alias(row))


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.3 with the classifier learned from ``labels``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")

    def poor(texts: DataFrame, row: str) -> DataFrame:
        scores = score_quality(texts.withColumn("_row", F.col(row)), labels, row="_row")
        return scores.where("score < 0.3").select(F.col("_row").alias(row))

    return _keep(spark, docs, poor)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest original of texts that are equal without white space."""
    return _keep(spark, docs, _copies(exact_duplicates))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return _keep(spark, docs, _copies(near_duplicates))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their weights 5, 2 and 1, in turn."""
    mixed = mix_sources(docs, [5.0, 2.0, 1.0], share=1.5, carry=True).where("copies > 0")
    return mixed.select("doc", F.explode(F.expr("sequence(1L, copies)"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document of the mix."""
    return sample_pieces(docs)


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("sampled pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
