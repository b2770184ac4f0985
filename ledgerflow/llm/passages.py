"""Passages that documents share, also with small changes, by collinear chaining of seeds.

A seed is a run of ``SEED`` words whose middle word does not count, so it survives a change of every fifth word.  All seeds of all
texts are compared.  Each links its documents to the first place that has it, not to each other.  The seeds that two
documents share are chained in the order of both texts, with a cost for gaps; a Fenwick tree finds the best predecessor.
Chains are then aligned word by word and extended at both ends.

Where earlier texts hold only parts of a passage, its seeds lead to these parts, which may each be too short to count.  Such a
text changes from one part to the next within the passage.  There, longer keys made of several seeds link it to the first
text with the same change.  One of these keys stands for ``min_words`` equal words, so no unchanged passage is lost.

A changed passage is missed if no seed of it is left: if its changes leave no eight equal words in a row and no four on both
sides of a change.  A changed passage in parts also needs two seeds left, 8, 16, 24 or 32 words apart, on both sides of such a change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import mix, slices, small_batches, with_defaults, word_hashes
from ledgerflow.session import work_dir

SEED = 9
#: Cost per word of distance between two seeds of a chain.
GAP = 0.1
MISMATCH = 2
#: Bytes of text whose seeds are compared in one group.
GROUP_BYTES = 8 << 20
#: Distances of the two seeds that make a longer key.
STEPS = (8, 16, 24, 32)
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PACKED = "part int, seeds binary, ids binary, places binary"
_LINK = np.dtype([("at", "<i4"), ("source_at", "<i4"), ("source_id", "<i8")])


def all_seeds(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of every seed; ``first`` tells where each text's words begin (plus the end)."""
    n = max(0, len(words) - SEED + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(SEED):
        if k != SEED // 2:
            grams = grams * _BASE + words[k : k + n]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    inside = np.flatnonzero(np.arange(n) + SEED <= first[text + 1])
    return mix(grams[inside]), text[inside], inside - first[text[inside]]


def _planes(x: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on: small numbers compress well this way."""
    return x.view(np.uint8).reshape(len(x), -1).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack(seeds: np.ndarray, ids: np.ndarray, places: np.ndarray, parts: int) -> pa.RecordBatch:
    """Seeds with their documents and places as one row for each of ``parts`` groups of hashes."""
    part = (seeds % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
    part, ids, places = part[order], ids[order].astype(np.int64), places[order].astype(np.int32)
    seeds = seeds[order] >> np.uint64(24)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, np.int64)
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(part[cuts[:-1]] if spans else [], pa.int32()),
            pa.array([_planes(seeds[a:b]) for a, b in spans], pa.binary()),
            pa.array([_planes(np.diff(ids[a:b], prepend=0)) for a, b in spans], pa.binary()),
            pa.array([_planes(places[a:b]) for a, b in spans], pa.binary()),
        ],
        names=["part", "seeds", "ids", "places"],
    )


def link(group: pa.Table) -> pa.Table:
    """Link every place of a seed to the seed's first place; one row per document, its links as bytes of ``_LINK``."""
    seeds = np.concatenate([_numbers(x.as_py(), np.uint64) for x in group["seeds"]])
    ids = np.concatenate([np.cumsum(_numbers(x.as_py(), np.int64)) for x in group["ids"]])
    places = np.concatenate([_numbers(x.as_py(), np.int32) for x in group["places"]])
    order = np.argsort(seeds)
    same = np.diff(seeds[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]  # seeds that occur once link nothing
    order = order[np.lexsort((places[order], ids[order], seeds[order]))]
    seeds, ids, places = seeds[order], ids[order], places[order]
    first = np.maximum.accumulate(np.where(np.diff(seeds, prepend=~seeds[:1]) != 0, np.arange(len(seeds)), 0))
    later = np.flatnonzero((ids != ids[first]) | (places != places[first]))
    later = later[np.argsort(ids[later], kind="stable")]
    links = np.empty(len(later), _LINK)
    links["at"], links["source_at"], links["source_id"] = places[later], places[first[later]], ids[first[later]]
    cuts = np.flatnonzero(np.diff(ids[later], prepend=~ids[later][:1])) if len(later) else np.zeros(0, np.int64)
    ends = (np.append(cuts, len(later)) * _LINK.itemsize).astype(np.int32)
    rows = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(links)])
    return pa.table({"doc_id": pa.array(ids[later][cuts], pa.int64()), "links": rows})


def read_links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct links of a batch of documents by place, and each one's row in the batch."""
    found = [np.frombuffer(b"".join(x), _LINK) for x in batch["links"].to_pylist()]
    row = np.repeat(np.arange(len(found)), [len(x) for x in found])
    links = np.concatenate([np.empty(0, _LINK), *found])
    order = np.lexsort((links["source_at"], links["source_id"], links["at"], row))
    row, links = row[order], links[order]
    new = np.append(True, (links[1:] != links[:-1]) | (row[1:] != row[:-1]))[: len(row)]
    return links[new], row[new]


def long_keys(links: np.ndarray, row: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of several seeds wherever a text changes from one earlier text, or place of it, to another; and the link each begins at."""
    if not len(links):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    name = mix(mix(links["source_id"].astype(np.uint64)) + links["source_at"].astype(np.uint64))
    place = row * (1 << 32) + links["at"]
    shift = links["at"].astype(np.int64) - links["source_at"]
    turn = np.cumsum(np.append(False, (np.diff(links["source_id"]) != 0) | (np.diff(shift) != 0)))
    keys, begin = [], []
    run = max(1, min_words - SEED + 1)  # as many seeds as equal words have
    i = np.arange(max(0, len(links) - run + 1))
    i = i[(place[i + run - 1] - place[i] == run - 1) & (turn[i + run - 1] != turn[i])]
    whole = np.zeros(len(i), np.uint64)
    for k in range(run):
        whole = whole * _BASE + name[i + k]
    keys.append(mix(whole))
    begin.append(i)
    for step in STEPS:
        j = np.minimum(np.searchsorted(place, place + step), len(place) - 1)
        i = np.flatnonzero((place[j] == place + step) & (turn[j] != turn))
        keys.append(mix(name[i] * _BASE + name[j[i]] + np.uint64(step)))
        begin.append(i)
    return np.concatenate(keys), np.concatenate(begin)


class Fenwick:
    """Best ``(value, item)`` over all keys below a given one."""

    def __init__(self, size: int):
        self.best = [(-np.inf, -1)] * (size + 1)

    def add(self, key: int, value: float, item: int) -> None:
        key += 1
        while key < len(self.best):
            if self.best[key][0] < value:
                self.best[key] = (value, item)
            key += key & -key

    def below(self, key: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while key > 0:
            if self.best[key][0] > found[0]:
                found = self.best[key]
            key -= key & -key
        return found


def chains(a: list[int], b: list[int]) -> list[list[int]]:
    """Split matches ``(a[i], b[i])``, sorted by ``a`` then ``b``, into chains that rise in both; the best chain comes first."""
    rank = {q: r for r, q in enumerate(sorted(set(b)))}
    tree, score, before = Fenwick(len(rank)), [0.0] * len(a), [-1] * len(a)
    wait = 0
    for i in range(len(a)):
        while a[wait] < a[i]:  # a predecessor must come earlier in both texts
            tree.add(rank[b[wait]], score[wait] + GAP * (a[wait] + b[wait]), wait)
            wait += 1
        value, j = tree.below(rank[b[i]])
        value -= GAP * (a[i] + b[i])
        score[i] = SEED + max(0.0, value)
        before[i] = j if value > 0 else -1
    used, out = [False] * len(a), []
    for i in sorted(range(len(a)), key=score.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """Length of the longest common subsequence of two short runs of words."""
    row = np.zeros(len(y) + 1, np.int64)
    for w in x:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (y == w)))
    return int(row[-1])


def _reach(x: np.ndarray, y: np.ndarray) -> tuple[int, int]:
    """How far two texts go on alike, and how many words match until there."""
    n = min(len(x), len(y))
    same = x[:n] == y[:n]
    if not n:
        return 0, 0
    total = np.cumsum(np.where(same, 1, -MISMATCH))
    end = int(total.argmax()) + 1
    return (end, int(same[:end].sum())) if total[end - 1] > 0 else (0, 0)


def align(x: np.ndarray, y: np.ndarray, a: list[int], b: list[int]) -> tuple[int, int, int, int, int]:
    """Extent of a chain in both texts and its number of matching words: ``start, end, other start, other end, matched``."""
    back, matched = _reach(x[: a[0]][::-1], y[: b[0]][::-1])
    start, other = a[0] - back, b[0] - back
    p, q = a[0], b[0]
    for i, j in zip(a, b, strict=True):
        if i > p or j > q:  # the gap since the last seed
            if i - p == j - q:
                matched += int((x[p:i] == y[q:j]).sum())
            else:
                matched += _common(x[p:i], y[q:j])
        new = max(0, min(i + SEED - max(i, p), j + SEED - max(j, q)))  # seeds may overlap
        matched += int((x[i + SEED - new : i + SEED] == y[j + SEED - new : j + SEED]).sum())
        p, q = max(p, i + SEED), max(q, j + SEED)
    more, same = _reach(x[p:], y[q:])
    return start, p + more, other, q + more, matched + same


def matches_nearby(x: np.ndarray, y: np.ndarray, a: list[int], b: list[int], reach: int) -> np.ndarray:
    """For each seed ``(a[i], b[i])``, how many words within ``reach`` of it are equal at its shift."""
    near = np.arange(-reach, SEED + reach)
    p, q = np.array(a)[:, None] + near, np.array(b)[:, None] + near
    inside = (np.minimum(p, q) >= 0) & (p < len(x)) & (q < len(y))
    return ((x.take(p, mode="clip") == y.take(q, mode="clip")) & inside).sum(axis=1)


def shared_passages(docs: DataFrame, min_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``percent`` of the longer side's words must
    match in order.  Returns ``doc_id, start_word, end_word, source_id, source_start, source_end, matched``
    with places in words from 0, ends exclusive; ``source_id`` is the smallest ``doc_id`` that has one of the passage's seeds or longer
    keys.  Documents are linked to such sources only, so groups are stars, not all pairs; the module says which changed passages are missed.  Null and short texts, rows with a null
    ``doc_id`` and repeats within one text give nothing; nor do further matches of words that other passages of the same two documents cover; rows that repeat a ``doc_id`` count once.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = work_dir(spark, "passages")
    docs = with_defaults(docs, doc_id="bigint", text="string").where("doc_id IS NOT NULL")

    def saved(df: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(CLEANUP, None)
        spark.conf.set(CLEANUP, "true")  # what the write shuffled is not needed again
        try:
            df.write.parquet(f"{folder}/{name}")
        finally:
            spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
        return spark.read.parquet(f"{folder}/{name}")

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 16 + size // GROUP_BYTES

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch["doc_id"].to_numpy(), []
            for low, high in slices(batch["text"]):
                seeds, text, at = all_seeds(*word_hashes(batch["text"][low:high]))
                found.append((seeds, ids[low + text], at))
            if found:
                yield pack(*(np.concatenate(x) for x in zip(*found, strict=True)), parts)

    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, row = read_links(batch)
            keys, begin = long_keys(links, row, min_words)
            yield pack(keys, batch["doc_id"].to_numpy()[row[begin]], links["at"][begin], parts)

    def linked(packed: DataFrame) -> DataFrame:
        links = packed.groupBy("part").applyInArrow(link, "doc_id bigint, links binary")
        return links.groupBy("doc_id").agg(F.collect_list("links").alias("links"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, row = read_links(batch)
            ids = batch["doc_id"].to_numpy()
            other = links["source_id"] != ids[row]
            links, row = links[other], row[other]
            # Of seeds that overlap with the same shift, one is enough: the alignment compares every word.
            shift = links["at"].astype(np.int64) - links["source_at"]
            order = np.lexsort((links["at"], shift, links["source_id"], row))
            marks = np.stack([row, links["source_id"], shift, links["at"] // SEED])[:, order]
            kept = np.sort(order[np.append(True, (marks[:, 1:] != marks[:, :-1]).any(axis=0))[: len(order)]])
            kept = kept[np.lexsort((links["source_id"][kept], row[kept]))]
            links, row = links[kept], row[kept]
            cuts = np.flatnonzero(np.append(True, (np.diff(links["source_id"]) != 0) | (np.diff(row) != 0))[: len(row)])
            rows = []
            for low, high in zip(cuts, np.append(cuts[1:], len(row)), strict=True):
                a, b = links["at"][low:high].tolist(), links["source_at"][low:high].tolist()
                split = chains(a, b)
                rows.append((ids[row[low]], links["source_id"][low], [[a[i] for i in c] for c in split], [[b[i] for i in c] for c in split]))
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32())), pa.list_(pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "source_id", "a", "b"]
            )

    links = saved(linked(docs.mapInArrow(seed, _PACKED)), "links")
    links = links.union(linked(links.mapInArrow(lengthen, _PACKED)))
    chained = saved(links.mapInArrow(chain, "doc_id bigint, source_id bigint, a array<array<int>>, b array<array<int>>"), "chains")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                words, first = word_hashes(batch["text"][low:high])
                short = (words >> np.uint64(32)).astype(np.uint32).view(np.int32)
                lists = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(short))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], lists], names=["doc_id", "words"])

    named = chained.select("doc_id").union(chained.select("source_id")).distinct()
    words = docs.join(named, "doc_id", "left_semi").mapInArrow(hashed, "doc_id bigint, words array<int>")
    words = saved(words.dropDuplicates(["doc_id"]), "words")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch["words"], batch["source_words"]
            spans, of = [], []
            for i, found in enumerate(zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True)):
                own, other, new = x[i].values.to_numpy(), y[i].values.to_numpy(), []
                covered = np.zeros(len(own), bool)
                near = matches_nearby(own, other, [a[0] for a in found[0]], [b[0] for b in found[1]], min_words)
                for a, b, n in zip(*found, near.tolist(), strict=True):
                    # A short chain without inserted words grows along its shift only.  With half of the matches missing nearby it
                    # is no passage; equal text further on has seeds of its own.
                    if n * 200 < min_words * percent and a[-1] - a[0] == b[-1] - b[0] < min_words // 2:
                        continue
                    # Lines that a passage repeats also match each other.  They add nothing where all words around are covered.
                    if covered[max(0, a[0] - min_words) : a[-1] + SEED + min_words].all():
                        continue
                    span = align(own, other, a, b)
                    longer = max(span[1] - span[0], span[3] - span[2])
                    if longer >= min_words and span[4] * 100 >= longer * percent and not covered[span[0] : span[1]].all():
                        new.append(span)
                        covered[span[0] : span[1]] = True
                spans += new
                of += [i] * len(new)
            columns, of = np.array(spans, np.int64).reshape(-1, 5).T, pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(of), batch["source_id"].take(of), *map(pa.array, columns)],
                names=["doc_id", "source_id", "start_word", "end_word", "source_start", "source_end", "matched"],
            )

    both = chained.join(words, "doc_id").join(
        words.select(F.col("doc_id").alias("source_id"), F.col("words").alias("source_words")), "source_id"
    ).select("doc_id", "source_id", "a", "b", "words", "source_words")
    found = both.mapInArrow(
        extend,
        "doc_id bigint, source_id bigint, start_word bigint, end_word bigint, source_start bigint, source_end bigint, matched bigint",
    )
    # Two chains of one passage extend to the same span.
    return found.groupBy(
        "doc_id", "start_word", "end_word", "source_id", "source_start", "source_end"
    ).agg(F.max("matched").alias("matched"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 or more words that occur in several documents."""
    return shared_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
