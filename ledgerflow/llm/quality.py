"""Text quality by a generalised additive model with pairwise interactions.

A text is described by shares and counts of its characters, words and lines.  Each
feature is cut into bins, and the model holds one table of score contributions per
feature and per chosen pair of features.  Training cycles over the tables, adding a small
shallow tree to one at a time, so that no feature takes the credit of another.  A score is
the sum of one table entry per feature and pair, which numpy adds for whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import slices, small_batches, text_bytes, word_hashes, word_spans
from ledgerflow.session import work_dir

FEATURES = [
    "log_words", "mean_word", "upper_share", "digit_share", "stop_share", "symbol_share", "other_share", "symbol_pairs",
    "letterless_words", "stopped_words", "words_per_line", "distinct_words", "longest_word",
]
#: Labelled documents used for training at most.
TRAINING_ROWS = 20_000

# Character classes by byte: 0 lower case, 1 upper case, 2 digit, 3 sentence mark, 4 other ASCII sign, 5 non-ASCII, 6 space, 7 line end.
_CLASS = np.full(256, 4, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 5
_CLASS[[ord(c) for c in ".,;:'?-"]] = 3
_CLASS[[32, 9, 11, 12, 13]], _CLASS[10] = 6, 7


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null counts as empty."""
    data, at = text_bytes(texts)
    n, kind = len(texts), _CLASS[data]
    doc = np.repeat(np.arange(n), np.diff(at))
    counts = np.bincount(doc * 8 + kind, minlength=8 * n).reshape(n, 8).astype(float)
    starts, ends, first = word_spans(data, at)
    words = np.diff(first)
    of = np.repeat(np.arange(n), words)
    inked = np.maximum(counts[:, :6].sum(axis=1), 1)
    pairs = (kind[1:] == 4) & (kind[:-1] == 4) & (doc[1:] == doc[:-1]) if len(data) else np.empty(0, bool)
    letters = np.isin(kind, (0, 1, 5))
    # reduceat runs on to the next word; the space between holds no letters
    none = ~np.logical_or.reduceat(letters, starts) if len(starts) else np.empty(0, bool)
    longest = np.zeros(n)
    np.maximum.at(longest, of, ends - starts)
    hashes, _ = word_hashes(texts)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)], float)
    some = np.maximum(words, 1)
    return np.column_stack([
        np.log1p(words), inked / some, counts[:, 1] / np.maximum(counts[:, [0, 1]].sum(axis=1), 1), counts[:, 2] / inked,
        counts[:, 3] / inked, counts[:, 4] / inked, counts[:, 5] / inked, np.bincount(doc[1:][pairs], minlength=n) / inked,
        np.bincount(of[none], minlength=n) / some, np.bincount(of[kind[ends - 1] == 3], minlength=n) / some,
        some / (counts[:, 7] + 1), distinct / some, np.log1p(longest),
    ]) if n else np.empty((0, len(FEATURES)))


@dataclass
class AdditiveModel:
    """Bin bounds per feature, one table per feature, and one table per pair of features."""

    bounds: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(b, x[:, i]) for i, b in enumerate(self.bounds)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[b[:, i]]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value per bin of a tree of ``depth`` splits that follows gradient ``g`` and curvature ``h``."""
    if depth and len(g) > 1:
        gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = gl * _leaf(gl, hl) + (g.sum() - gl) * _leaf(g.sum() - gl, h.sum() - hl)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g.sum() * _leaf(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one cut on each axis of a two-dimensional table, and its gain."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def parts(c):
        a, top, left = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return a, top - a, left - a, c[-1, -1] - top - left + a

    pg, ph = parts(cg), parts(ch)
    gain = sum(a * _leaf(a, b) for a, b in zip(pg, ph, strict=True))
    if not gain.size:
        return np.zeros_like(g), 0.0
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    out = np.empty_like(g)
    for rows, cols, k in ((slice(0, i + 1), slice(0, j + 1), 0), (slice(0, i + 1), slice(j + 1, None), 1),
                          (slice(i + 1, None), slice(0, j + 1), 2), (slice(i + 1, None), slice(j + 1, None), 3)):
        out[rows, cols] = _leaf(pg[k][i, j], ph[k][i, j])
    return out, float(gain[i, j])


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 120, rate: float = 0.15, pairs: int = 6) -> AdditiveModel:
    """Learn the tables from features and 0/1 labels.  Without rows every score is 0.5."""
    marks = np.linspace(0, 1, bins + 1)[1:-1]
    bounds = [np.unique(np.quantile(x[:, i], marks)) if len(x) else np.empty(0) for i in range(x.shape[1])]
    model = AdditiveModel(bounds, tables=[np.zeros(len(b) + 1) for b in bounds])
    if not len(x):
        return model
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.base = float(np.log(share / (1 - share)))
    b, total = model.bins(x), np.full(len(x), model.base)

    def slope():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = slope()
            step = rate * _tree(np.bincount(b[:, i], g, len(table)), np.bincount(b[:, i], h, len(table)), depth=2)
            table += step
            total += step[b[:, i]]

    def grid(i, j):
        g, h = slope()
        shape = len(model.tables[i]), len(model.tables[j])
        at = b[:, i] * shape[1] + b[:, j]
        return tuple(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, h))

    gains = {p: _quadrants(*grid(*p))[1] for p in combinations(range(x.shape[1]), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(rounds // 2):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            step = rate * _quadrants(*grid(i, j))[0]
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def text_features(docs: DataFrame, row: str = "doc_id") -> DataFrame:
    """``doc_id``, ``row`` (a whole number from the column of this name) and ``features array<double>`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                x = features(batch["text"][low:high])
                at = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][low:high], batch["row"][low:high], pa.ListArray.from_arrays(at, pa.array(x.ravel()))],
                    names=["doc_id", "row", "features"],
                )

    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col(row).cast("bigint").alias("row"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, row bigint, features array<double>")


def held_out(doc_id) -> F.Column:
    """Every fifth document by checksum is never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, row: str | None = None) -> DataFrame:
    """Probability that each text is good, learned from labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others
    are ignored); more columns are ignored.  The model learns from at most ``training_rows`` labelled documents, chosen by hash, and never
    from held-out ones.  Returns per row ``doc_id, held_out, score``.  Null texts score as empty ones, and without labels
    every score is 0.5.  A null ``doc_id`` is not held out.  ``row`` names a column of whole numbers to return as well, which tells
    rows apart whose ``doc_id`` is null or repeats.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "quality")
    text_features(docs, row or "doc_id").write.parquet(f"{folder}/features")
    described = spark.read.parquet(f"{folder}/features")
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    labelled = described.join(known, "doc_id")
    place = F.xxhash64("doc_id")
    # Without this, every task would send its own ``training_rows`` to be sorted.
    share = (training_rows + 10 * training_rows**0.5 + 100) / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(place < int((share - 0.5) * 2**64))
    sample = labelled.orderBy(place, "doc_id", "features").limit(training_rows).select("features", "quality").toPandas()
    x = np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES))
    model = fit(x, sample["quality"].to_numpy(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(model.score(x))], names=["doc_id", "row", "score"]
            )

    return described.mapInArrow(run, "doc_id bigint, row bigint, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", *([F.col("row").alias(row)] if row else [])
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough for training."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, labels).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
