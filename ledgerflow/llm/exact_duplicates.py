"""Exact duplicates by a streaming job with disk-backed keyed state.

Every call delivers documents as narrow fingerprints.  A stream with RocksDB state
folds them into one entry per text: the identifier of the document that
stays, where its content lies, and how many documents have the text.  State
never expires, and a later call with the same ``state`` folder only processes
its new documents against everything seen before.

A digest alone does not decide.  The first text of each digest is stored, and every later document with this digest,
also one of a later call, is compared with it in full.  A text that differs enters the state under the digest
and the text itself, so the two never mix.

Everything runs on Spark's own operators; no row passes through Python.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import work_dir
from ledgerflow.sources.commits import Attempts

# State lies on disk; without preallocation a small partition takes kilobytes, not megabytes.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Size of the filter for texts whose digest repeats: 8 MB, enough for millions of such digests.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 1 << 15  # of one value of bitmap_construct_agg
FINGERPRINT = "digest string, other string, n_chars bigint, doc_id bigint, locator string, text_sha256 string"


def normalised(text) -> Column:
    """The text without space and the control characters 9 to 13; null counts as empty."""
    spaces = [" ", "\t", "\n", "\x0b", "\x0c", "\r"]
    return reduce(lambda t, c: F.replace(t, F.lit(c)), spaces, F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def likely_hits(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """The ``texts`` whose ``digest`` is among ``digests``, and a few others.

    Only a bitmap of fixed size is sent to all tasks, however many digests there are, so the remaining texts are never shuffled.
    """
    bit = F.pmod(F.xxhash64("digest"), F.lit(FILTER_BITS))
    bucket, place = F.floor(bit / _BITMAP_BITS).alias("bucket"), F.pmod(bit, F.lit(_BITMAP_BITS))
    bitmaps = digests.groupBy(bucket).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = texts.withColumn("bucket", bucket).join(F.broadcast(bitmaps), "bucket")
    return marked.where(F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1).select(*texts.columns)


def _deliver(docs: DataFrame, state: str, digest, lasting: bool) -> str:
    """Store the fingerprints of ``docs`` in the state folder, once, and return where they lie.

    ``other`` is null for a text that equals the first one of its digest, and else the text.  Unless the state is ``lasting``,
    only texts whose digest repeats are compared and stored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "exact-duplicates")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), normalised(F.col("text").cast("string")).alias("body"),
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"), F.input_file_name().alias("locator"),
    ).withColumn("digest", digest(F.col("body")))
    prints = saved(texts.withColumn("text_sha256", F.sha2("body", 256)).drop("body"), "prints")
    sums = (F.sum(F.xxhash64(F.lit(s), "doc_id", "n_chars", "text_sha256").cast("decimal(38,0)")) for s in (1, 2))
    content = prints.agg(F.count("*"), *sums).first()
    name = "delivery=" + hashlib.sha256(str(tuple(content)).encode()).hexdigest()[:32]
    feed, firsts = Attempts(spark, f"{state}/feed"), Attempts(spark, f"{state}/texts")
    if feed.committed(name):  # a repeated call
        return feed.committed(name)

    digests = prints.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    # Stored sides let Spark split a digest with very many documents.
    digests = saved(digests if lasting else digests.where("n > 1"), "digests")
    hits = saved((texts if lasting else likely_hits(texts, digests)).join(digests, "digest"), "hits")
    new = hits.where("doc_id <=> first_id").groupBy("digest").agg(F.min("body").alias("first_body"))
    earlier = firsts.read_all(without=name)
    if earlier is not None:
        seen = saved(earlier.select("digest", "delivery").join(digests.select("digest"), "digest"), "seen")
        new = new.join(seen, "digest", "left_anti")
        places = [r["delivery"] for r in seen.select("delivery").distinct().collect()]  # at most one per earlier call
        earlier = earlier.where(F.col("delivery").isin(places)).select("digest", "first_body")
    first = spark.read.parquet(firsts.write(name, new))
    compared = hits.join(first if earlier is None else first.unionByName(earlier), "digest")
    # Not made distinct here, as that would keep Spark from splitting a digest with very many hits.
    differ = saved(compared.where("body <> first_body").select("digest"), "differ")
    rows = prints.withColumn("other", F.lit(None).cast("string"))
    if not differ.isEmpty():
        apart = compared.join(differ, "digest", "left_semi").withColumn("other", F.when(F.col("body") != F.col("first_body"), F.col("body")))
        apart = apart.withColumn("text_sha256", F.sha2("body", 256)).select(*rows.columns)
        rows = rows.join(differ, "digest", "left_anti").select(*rows.columns).unionByName(apart)
    return feed.write(name, rows)


def _fold(spark: SparkSession, feed: str, state: str) -> DataFrame:
    """Run the stream over one delivery, if it has not seen it yet, and return the whole state."""
    before = {name: spark.conf.get(name, None) for name in _STATE_CONF}
    for name, value in _STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"), "locator")).alias("keep")
        query = (
            # A delivery may be repeated long after it failed, so files have no greatest age.
            spark.readStream.schema(FINGERPRINT).option("maxFileAge", "36500d").parquet(f"{feed}/*.parquet")
            .groupBy("digest", "other").agg(best, F.count("*").alias("group_size"))
            .writeStream.format("noop").outputMode("update").trigger(availableNow=True)
            .option("checkpointLocation", f"{state}/stream").start()
        )
        query.awaitTermination()
        entries = spark.read.format("statestore").load(f"{state}/stream")
        keep, size = entries.schema["value"].dataType.names
        entries = entries.select("key.digest", "key.other", F.col("value")[keep].alias("keep"), F.col("value")[size].alias("group_size"))
        version = f"{state}/entries-{uuid.uuid4().hex}"
        entries.write.parquet(version)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.parquet(version)


def ingest(docs: DataFrame, state: str, digest=sha256) -> DataFrame:
    """Add documents to the state folder and return the whole state: one row per text.

    Columns: ``digest``, ``other`` (null, or the text if it differs from the first one with this digest), ``keep``
    (struct of ``n_chars``, ``minus_id`` and ``locator`` of the document that stays) and ``group_size``.
    """
    return _fold(docs.sparkSession, _deliver(docs, state, digest, lasting=True), state)


def exact_duplicates(docs: DataFrame, state: str | None = None, digest=sha256) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Of equal
    texts the one with the most characters stays, then the smallest ``doc_id``.
    Returns per row ``doc_id, keep_id, group_size, kept, text_sha256, keep_locator``; the
    last is the file that holds the document that stays, or empty.  Null texts
    count as empty.  A null ``doc_id`` loses every tie.  Repeated rows count in ``group_size`` and are all ``kept`` if
    theirs is the ``doc_id`` that stays.

    With a ``state`` folder, documents also meet those of earlier calls with it.  A call with exactly the rows of an
    earlier one is taken as its repetition, for instance after a failure, and counts once.
    """
    spark = docs.sparkSession
    lasting = state is not None
    state = state or work_dir(spark, "exact-duplicates-state")
    feed = _deliver(docs, state, digest, lasting)
    entries = _fold(spark, feed, state).withColumnRenamed("digest", "of_digest").withColumnRenamed("other", "of_other")
    same = (F.col("digest") == F.col("of_digest")) & F.col("other").eqNullSafe(F.col("of_other"))
    keep_id = -F.col("keep.minus_id")
    return spark.read.parquet(feed).join(entries, same).select(
        "doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
        F.col("keep.locator").alias("keep_locator"),
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
