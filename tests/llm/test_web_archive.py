"""ARC conversion on archives written by hand for these tests."""

import gzip
import hashlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.web_archive import ARC_FIELDS, convert_archives, full_payloads, parse_arc

BIG = "é\r\n\r\nWARC/1.0\r\n".encode() * 100  # looks like headers, to check that lengths decide
ODD = b"\xff\xfe\x00 not UTF-8"


def _arc(version, name, records):
    about = f"{version} 0 test\n{' '.join(ARC_FIELDS[version])}\n".encode()
    out = b""
    for url, date, http, payload in [(f"filedesc://{name}", "2001", b"", about), *records]:
        extra = " 200 - - 0 " + name if version == 2 else ""
        block = http + payload
        out += f"{url} 192.0.2.7 {date} text/html{extra} {len(block)}\n".encode() + block + b"\n"
    return out


def test_both_versions_convert_and_read_back(spark):
    http = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    one = [("http://a/1", "20010203040506", http, BIG), ("http://a/2", "20010203040507", http, b"small"), ("http://a/3", "20010203040508", b"", ODD)]
    two = [("http://b/1", "20020203040506", http, BIG), ("http://b/2", "20000203040507", http, BIG), ("http://b/3", "20010203040507", http, b"small"),
           ("http://b/4", "20010203040507", http, b"")]
    folder = tempfile.mkdtemp()
    os.mkdir(f"{folder}/arc")
    with open(f"{folder}/arc/one.arc", "wb") as f:
        f.write(_arc(1, "one.arc", one))
    with open(f"{folder}/arc/two.arc.gz", "wb") as f:
        f.write(gzip.compress(_arc(2, "two.arc", two)))
    with open(f"{folder}/arc/none.arc", "wb") as f:
        f.write(_arc(1, "none.arc", []))
    got = {r["url"]: r for r in convert_archives(spark, f"{folder}/arc", f"{folder}/warc").collect()}
    assert len(got) == 7 and len({r["record_id"] for r in got.values()}) == 7
    for url, date, head, payload in one + two:
        r = got[url]
        assert r["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert r["date"] == f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z"
        revisit = url in ("http://a/1", "http://b/2")
        assert r["record_type"] == ("revisit" if revisit else "response")
        assert bytes(r["http"]) == head and bytes(r["payload"]) == (b"" if revisit else payload)
        assert r["refers_to"] == (got["http://b/1"]["record_id"] if revisit else None)


def test_rank_picks_the_response(spark):
    folder = tempfile.mkdtemp()
    os.mkdir(f"{folder}/arc")
    with open(f"{folder}/arc/one.arc", "wb") as f:
        f.write(_arc(1, "one.arc", [(f"http://a/{i}", "20010203040506", b"", BIG) for i in range(5)]))
    read = convert_archives(spark, f"{folder}/arc", f"{folder}/warc", rank=-F.ascii(F.substring("url", 10, 1)))
    assert [r["url"] for r in read.where("record_type = 'response'").collect()] == ["http://a/0"]


def test_bare_newlines_end_a_header_and_revisits_know_their_payload(spark):
    folder = tempfile.mkdtemp()
    os.mkdir(f"{folder}/arc")
    records = [
        ("http://a/1", "20010203040506", b"HTTP/1.0 200 OK\nX-No: 1\n\n", BIG), ("http://a/2", "20010203040507", b"HTTP/1.0 200 OK\r\nX-No: 2\r\n\r\n", BIG),
        ("http://a/3", "20010203040507", b"HTTP/1.0 200 OK\nX-No: \n\n", b"a\n\nb"), ("http://a/4", "20010203040507", b"HTTP/1.0 204 None\n", b""),
    ]
    with open(f"{folder}/arc/one.arc", "wb") as f:
        f.write(_arc(1, "one.arc", records))
    read = convert_archives(spark, f"{folder}/arc", f"{folder}/warc")
    number = F.regexp_extract(F.col("http").cast("string"), r"X-No: (\d+)", 1).try_cast("bigint")
    got = [tuple(r) for r in full_payloads(read, f"{folder}/read", number).collect()]
    sha = lambda b: hashlib.sha1(b).hexdigest()
    assert sorted(got, key=str) == sorted([
        (1, len(BIG), sha(BIG), "revisit", 2), (2, len(BIG), sha(BIG), "response", None),
        (None, 4, sha(b"a\n\nb"), "response", None), (None, 0, sha(b""), "response", None),
    ], key=str)


@pytest.mark.parametrize("text", [b"http://a 1 2 3 4\n", _arc(1, "x", [])[:-9], _arc(1, "x", []) + b"http://a 1 2 text/html x\n"])
def test_broken_archives_are_errors(text):
    with pytest.raises(ValueError):
        list(parse_arc(io.BytesIO(text)))
