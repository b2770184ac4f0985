"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC file opens with a version block that names the fields of its header lines: five in
version 1, ten in version 2.  Each record is such a line, whose last field is the length of what follows, and
then the HTTP response.  The converter gives every record an identifier, an ISO timestamp, a type and digests.
Of records with equal payloads of some size, one is written as ``response`` and the rest as ``revisit``: they keep
their HTTP header and name the response instead of repeating the payload.

Archives are read file by file and record by record; a task holds one compressed archive and one record at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Header fields by ARC version, as its version blocks list them.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename",
        "Archive-length"],
}
#: Smallest payload in bytes for which a repeated one becomes a revisit.
REVISIT_BYTES = 1000
_ROWS = 200
_BLANK_LINE = re.compile(rb"\n\r?\n")


def _open(content: bytes) -> BinaryIO:
    plain = io.BytesIO(content)
    return gzip.GzipFile(fileobj=plain) if content[:2] == b"\x1f\x8b" else plain


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and payload; a block without a header is all payload.

    Some old servers end header lines with a newline alone.
    """
    if block[:5] != b"HTTP/":
        return b"", block
    gap = _BLANK_LINE.search(block)
    return (block[: gap.end()], block[gap.end() :]) if gap else (block, b"")


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Records of one ARC file in order, without its version block.  A broken header or length is an error."""
    version, name, at = None, "", 0
    while line := stream.readline():
        begin, at = at, at + len(line)
        if not line.strip():
            continue
        values = line.decode("utf-8", "surrogateescape").rstrip("\r\n").split(" ")
        if version is None and not line.startswith(b"filedesc://"):
            raise ValueError("an ARC file must begin with its version block")
        fields = ARC_FIELDS[version or (2 if len(values) == len(ARC_FIELDS[2]) else 1)]
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"broken ARC header at byte {begin}: {line[:200]!r}")
        record = dict(zip(fields, values, strict=True))
        block = stream.read(int(record["Archive-length"]))
        if len(block) < int(record["Archive-length"]):
            raise ValueError(f"the ARC record at byte {begin} ends early")
        at += len(block)
        if version is None:
            version, name = int(block.split(maxsplit=1)[0]), record["URL"].removeprefix("filedesc://")
            continue
        yield record | {"block": block, "archive": name, "offset": begin}


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files below ``path``, plain or gzipped.

    Columns: ``record_id`` (from archive name and offset, so a rerun agrees), ``url, ip, date, content_type, http,
    payload`` and ``payload_digest``, the SHA-1 in lower-case hex.
    """
    schema = pa.schema([(c, pa.string()) for c in ("record_id", "url", "ip", "date", "content_type")] + [
        ("http", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string())])

    def convert(r: dict) -> dict:
        http, payload = split_http(r["block"])
        d = r["Archive-date"].ljust(14, "0")
        return {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, r['archive'] + '#' + str(r['offset']))}", "url": r["URL"],
            "ip": r["IP-address"], "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
            "content_type": r["Content-type"], "http": http, "payload": payload, "payload_digest": hashlib.sha1(payload).hexdigest(),
        }

    return _records(spark, path, parse_arc, convert, schema)


def _records(spark: SparkSession, path: str, parse, convert, schema: pa.Schema) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for r in parse(_open(content.as_py())):
                    rows.append(convert(r))
                    if len(rows) == _ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "bigint"}
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))


def choose_responses(records: DataFrame, rank: Column) -> DataFrame:
    """``records`` with ``refers_to``: null for responses, else the record that holds the payload.

    Of equal payloads of ``REVISIT_BYTES`` or more, the record with the largest ``rank`` is the response.
    """
    size = F.length("payload")
    best = (
        records.where(size >= REVISIT_BYTES).groupBy("payload_digest", size.alias("size"))
        .agg(F.max(F.struct(rank.alias("rank"), "record_id"))["record_id"].alias("best"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    return records.withColumn("size", size).join(best, ["payload_digest", "size"], "left").withColumn(
        "refers_to", F.when(F.col("best") != F.col("record_id"), F.col("best"))
    ).drop("best", "size")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records with ``refers_to`` as gzipped WARC files to the new folder ``path``."""

    def text(r: dict) -> bytes:
        revisit = r["refers_to"] is not None
        block = r["http"] if revisit else r["http"] + r["payload"]
        digest = base64.b32encode(bytes.fromhex(r["payload_digest"])).decode()
        lines = [
            "WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{r['record_id']}>",
            f"WARC-Target-URI: {r['url']}", f"WARC-IP-Address: {r['ip']}", f"WARC-Date: {r['date']}", f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
            "Content-Type: application/http; msgtype=response" if r["http"] else f"Content-Type: {r['content_type']}",
        ]
        if revisit:
            lines += [f"WARC-Refers-To: <{r['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
        head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
        return head.encode("utf-8", "surrogateescape") + block + b"\r\n"  # the writer ends the record with the second line end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(text, batch.to_pylist()), pa.binary())], names=["record"])

    columns = ["record_id", "url", "ip", "date", "content_type", "http", "payload", "payload_digest", "refers_to"]
    lines = records.select(*columns).mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Header fields of each record of one WARC file, with its ``block``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            fields[name.lower()] = value.strip()
        fields["block"] = stream.read(int(fields["content-length"]))
        yield fields


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files below ``path``: ``record_id, record_type, url, date, http, payload, payload_digest, refers_to``."""
    schema = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "url", "date")] + [
        ("http", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("refers_to", pa.string())])

    def convert(r: dict) -> dict:
        http, payload = split_http(r["block"])
        digest = r.get("warc-payload-digest", "").removeprefix("sha1:")
        return {
            "record_id": r["warc-record-id"].strip("<>"), "record_type": r["warc-type"], "url": r.get("warc-target-uri"), "date": r["warc-date"],
            "http": http, "payload": payload, "payload_digest": base64.b32decode(digest).hex() if digest else None,
            "refers_to": r["warc-refers-to"].strip("<>") if "warc-refers-to" in r else None,
        }

    return _records(spark, path, parse_warc, convert, schema)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, rank: Column | None = None) -> DataFrame:
    """Convert all ARC files below ``arc_path`` to WARC files in the new folder ``warc_path``, and read these back.

    ``rank`` is computed from the columns of :func:`read_arc` and picks the response among equal payloads; by default the latest
    date.  Returns the columns of :func:`read_warc`.  Archives without records give an empty result.
    """
    records = read_arc(spark, arc_path)
    write_warc(choose_responses(records, F.col("date") if rank is None else rank), warc_path)
    return read_warc(spark, warc_path)


def full_payloads(read: DataFrame, path: str, label: Column) -> DataFrame:
    """One row per record of :func:`read_warc`, a revisit with the payload size of the response it names.

    Columns: ``label`` (computed from the record), ``payload_bytes, payload_digest, record_type`` and ``refers_to``, the response's label.
    The records are first stored without their payloads in the new folder ``path``.
    """
    narrow = ["record_id", label.alias("label"), F.length("payload").cast("bigint").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"]
    read.select(*narrow).write.parquet(path)
    read = read.sparkSession.read.parquet(path)
    full = read.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("label").alias("response"), F.col("payload_bytes").alias("full_bytes")
    )
    return read.join(full, "refers_to", "left").select(
        "label", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("response").alias("refers_to")
    )
