"""Structured Streaming forms of the jobs.

Each job reads landed topic files as a stream in the envelope schema, keeps
its progress in a durable checkpoint and can be stopped and restarted.  A
broker source works the same way through :func:`ledgerflow.sources.topics.read_broker`.

* extract: each micro-batch writes extracted rows, quarantined records and the
  offsets processed so far in one commit, so nothing is written twice;
* status summary: each micro-batch is merged into a versioned table of 5-minute
  windows, with the grace period measured per topic partition.

The joins of transactions and card details are in :mod:`ledgerflow.streaming.reconcile`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow.operators.offset_ranges import offset_ranges, outside_ranges
from ledgerflow.plans import documents, tables
from ledgerflow.sources.commits import VersionedTable
from ledgerflow.sources.records import document_records
from ledgerflow.sources.topics import ENVELOPE_DDL, as_envelope, topic_path

#: Landed files that one micro-batch takes at most.
FILES = 100


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_topic_stream(spark: SparkSession, tables_dir: str, topic: str, max_files_per_trigger: int = FILES) -> DataFrame:
    """Stream a landed topic: its folder of files, or a single landed file."""
    path = topic_path(tables_dir, topic)
    reader = spark.readStream.schema(ENVELOPE_DDL).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return as_envelope(reader.parquet(path))
    return as_envelope(reader.option("pathGlobFilter", f"{topic}.parquet").parquet(tables_dir.rstrip("/")))


def triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query.

    A query with processing-time state timeouts keeps scheduling empty
    batches, so it is stopped explicitly rather than awaited.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Extract


def start_customer_extract(
    spark: SparkSession, tables_dir: str, dest: str, checkpoint: str, available_now: bool = True, files: int = FILES
) -> StreamingQuery:
    """Start the extract stream, with at most ``files`` topic files per micro-batch.

    A copy of a record (same partition and offset) is dropped however late it comes: the offset ranges of all earlier
    batches are kept, so a batch never reads their output.
    """
    recs = document_records(read_topic_stream(spark, tables_dir, "doc_msgs", files))
    recs = recs.select("key", "partition", "offset", "timestamp", *documents.DOCUMENT_FIELDS, "problem")
    table = extract_table(spark, dest)

    def write(batch: DataFrame, batch_id: int) -> None:
        source = F.col("partition").cast("string").alias("source")
        batch = batch.dropDuplicates(["partition", "offset"]).select("*", source).persist()
        seen = table.part("offsets")
        fresh = outside_ranges(batch, seen).drop("source")
        table.commit(
            extract=documents.extract_records(fresh), quarantine=documents.quarantine_records(fresh), offsets=offset_ranges(batch, seen)
        )
        batch.unpersist()

    w = recs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return triggered(w, available_now).start()


def extract_table(spark: SparkSession, dest: str) -> VersionedTable:
    """Output of the extract stream: parts ``extract`` and ``quarantine``."""
    return VersionedTable(spark, f"{dest}/extract")


def read_extract_output(spark: SparkSession, dest: str) -> DataFrame:
    return extract_table(spark, dest).all_parts("extract").select(*documents.EXTRACT_COLUMNS)


# ---------------------------------------------------------------------------
# Status summary


def start_status_summary(
    spark: SparkSession, tables_dir: str, dest: str, checkpoint: str, available_now: bool = True, files: int = FILES
) -> StreamingQuery:
    """Start the summary stream: each micro-batch is merged into the window summary table.

    The grace period drops the same records as in batch, in whatever order files and partitions are read, and a batch
    rewrites open windows only (see :func:`ledgerflow.plans.tables.apply_status_increment`).
    """
    table = summary_stream_table(spark, dest)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.apply_status_increment(table, batch)

    w = read_topic_stream(spark, tables_dir, "status_msgs", files).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return triggered(w, available_now).start()


def summary_stream_table(spark: SparkSession, dest: str) -> VersionedTable:
    return VersionedTable(spark, f"{dest}/summary")


def read_status_summary(spark: SparkSession, dest: str) -> DataFrame:
    """Latest state of every window, single-event windows left out."""
    return tables.summary_table(summary_stream_table(spark, dest))
