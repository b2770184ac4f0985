"""Secrets in texts: known patterns, and strings whose characters look random.

Patterns find assignments to password-like names, access key ids and long hex
strings.  Beyond these, every long string without white space is a candidate:
a window slides over it, and the Shannon entropy of the window is kept up to date by
counting one character in and one out.  Windows above the threshold of the string's
character class are joined to a span.  An allow-list suppresses strings that are
no secret, such as UUIDs, words and identifiers.  It takes about 3 % of random strings
of 20 letters in one case for words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import small_batches, with_defaults

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "entropy"]
_NAMES = ("passw", "secret", "token", "apikey", "api_key")

WINDOW = 20
SIGNS = "+/_=-"
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Bits per character from which a window of a character class counts as random.  Of random windows over the
#: class's alphabet (base32 for one case with digits), about one in a hundred lies below.
THRESHOLDS = {
    "hex": 2.9, "letters of one case": 3.2, "one case and digits": 3.3, "letters": 3.55, "letters and digits": 3.6, "base64": 3.6,
}
#: Letter pairs and consonant runs that words, also joined ones, hardly ever have; most random strings of 20 letters have one.
_ODD = (
    r"(?i:q[a-tv-z]|j[b-df-hj-np-tv-z]|v[b-df-hj-np-qs-tv-xz]|[b-df-hj-mp-tv-z]x|[bfghjkmpqvwxy]q|[bfghjkmpqvwx]z"
    r"|x[bdgjkrvxz]|z[bcdfgjnpqrstvx]|[b-df-hj-np-tv-xz]{7})"
)
_PART = r"(?:[A-Z]+[a-z]{2,}|As|At|By|Do|Id|If|In|Is|It|My|No|Of|On|Or|To|Up)"
#: Letters written like words: in one case, capitalised or in camel case, and if longer than 11 letters without odd pairs.
_WORD = rf"(?!(?=[A-Za-z]{{12}})[A-Za-z]*{_ODD})(?:[a-z]+{_PART}*[A-Z]*|{_PART}+[A-Z]*|[A-Z]+)"
#: Strings that are no secret: UUIDs, and words joined by signs without any digit group longer than four.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    rf"[-_/=+]*({_WORD}|[0-9]{{1,4}})([-_/=+]+({_WORD}|[0-9]{{1,4}}))*[-_/=+]*",
)
_PLAIN = [x * log2(x) if x else 0.0 for x in range(WINDOW + 1)]


def character_class(text: str) -> str | None:
    """The narrowest class that holds the string without signs at its ends; None for digits or signs alone."""
    text = text.strip(SIGNS)
    if not text or text.isdigit():
        return None
    digits = re.search(r"[0-9]", text)
    if digits and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    if not text.isalnum():
        return "base64"
    if text.islower() or text.isupper():
        return "one case and digits" if digits else "letters of one case"
    return "letters and digits" if digits else "letters"


def random_runs(text: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Joined spans of all windows whose entropy is at least ``threshold`` bits per character."""
    plain = _PLAIN if window == WINDOW else [x * log2(x) if x else 0.0 for x in range(window + 1)]
    counts: dict[str, int] = {}
    total, spans = 0.0, []  # total: sum of n * log2(n) over the counts n in the window
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += plain[n + 1] - plain[n] if n < window else 0.0
        if i < window - 1:
            continue
        if log2(window) - total / window >= threshold - 1e-9:
            low = i - window + 1
            if spans and low <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((low, i + 1))
        gone = text[i - window + 1]
        n = counts[gone]
        counts[gone] = n - 1
        total += plain[n - 1] - plain[n]
    return spans


def _outside(text: str, start: int, end: int, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the sorted ``spans`` leave of a string, without the sign that joins it to a span, where a window fits."""
    for a, b in [*((a, b) for a, b in spans if a < end and start < b), (end, end)]:
        high = a - 1 if start < a < end and text[a - 1] in SIGNS else a
        if high - start >= WINDOW:
            yield start, high
        start = max(start, b + 1 if b < end and text[b] in SIGNS else b)


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all findings in order; a kind is its place in ``KINDS``."""
    found = []
    lower = text.lower()
    if any(n in lower for n in _NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base = sorted((a, b) for a, _, b in found)
    for m in CANDIDATE.finditer(text):
        for start, end in _outside(text, *m.span(), base):
            part = text[start:end]
            kind = character_class(part)
            if kind is None or allowed.fullmatch(part):
                continue
            found += [(low + start, 3, high + start) for low, high in random_runs(part, THRESHOLDS[kind])]
    return sorted(found)


def scan_secrets(docs: DataFrame, allow: Iterable[str] = ALLOWED) -> DataFrame:
    """All findings per document: ``doc_id, findings array<struct<kind, start, end>>``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are
    scanned each.  Positions count characters, the end is exclusive.  ``allow`` lists patterns of whole
    strings that are no secret; they suppress entropy findings only.  Null and empty
    texts have no findings.
    """
    pattern = "|".join(f"(?:{p})" for p in allow) or r"(?!)"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = re.compile(pattern)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py() or "", allowed)]
                for t in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "findings"])

    small_batches(docs.sparkSession)
    return with_defaults(docs, doc_id="bigint", text="string").mapInArrow(
        run, "doc_id bigint, findings array<struct<kind:string,start:bigint,end:bigint>>"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def text(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("findings", lambda x: x["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *map(count, KINDS), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("findings")).alias("spans"))
