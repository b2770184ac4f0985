"""Word tokenising and hashing of Arrow text columns with numpy.

A word is a run of bytes other than space and the controls 9 to 13, so the
same words come out as from the pattern ``[^\\x20\\x09-\\x0D]+``.  All functions
work on whole texts; :func:`slices` only bounds how many bytes of a batch are
expanded at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of one Arrow batch: long texts make default batches of 10,000 rows too large for a worker.
ROWS_PER_BATCH = 1000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] = _LOWER[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def small_batches(spark: SparkSession) -> None:
    """Make the session send texts to Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def word_count(text) -> F.Column:
    """Number of words of a text column; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text, or one longer text each."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(ends):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield low, high
        low = high


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text begins (plus the end)."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return data, at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of each word, and the first word of each text (plus the number of words)."""
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], word[:-1]))[: len(word)]
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    after = np.concatenate((word[1:], [False]))[: len(word)]
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word with A-Z lower-cased, and the first word of each text (plus the number of words)."""
    data, at = text_bytes(texts)
    starts, ends, first = word_spans(data, at)
    if not len(starts):
        return np.empty(0, np.uint64), first
    length = ends - starts
    powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
    begin = np.concatenate(([0], np.cumsum(length)[:-1]))
    place = np.arange(int(length.sum())) - np.repeat(begin, length)
    value = _LOWER[data[np.repeat(starts, length) + place]] * powers[place]
    return mix(np.add.reduceat(value, begin)), first


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; with fewer words, of the whole sequence as one."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = out * _BASE + words[k : len(words) - size + 1 + k]
    return mix(out + np.uint64(size))


def with_defaults(df: DataFrame, **types: str) -> DataFrame:
    """Only the named columns, cast to the given types; columns that ``df`` lacks are null."""
    return df.select(
        *((F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items())
    )
