"""SentencePiece encoding by sampling distinct segmentations, and decoding.

All ways to split a text into vocabulary pieces form a lattice.  No piece joins the end of a
word with the space before the next, so the lattice is a chain of small ones, one per word with
the spaces before it, and equal words share theirs.  A backward pass gives the probability of every
edge given its start.

Segmentations are drawn without replacement by the Gumbel top-k method: each would
get its log-probability plus Gumbel noise, and the ``k`` highest win.  A best-first search finds
them without listing the rest.  It keeps sets of segmentations that share a prefix, each with the
perturbed maximum of the set; the best set gives the next sample and is split at every place where others
may leave it.  The next-best value left over yields the chance of each sample to be included.
Noise depends only on the row's key, so reruns agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.llm.text import mix, slices, small_batches, with_defaults

MODEL = "piece_bpe_32k.model"
SPACE = 0x2581  # the vocabulary's sign for a space
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PRIME = np.uint64(0x100000001B3)


def _stride(n: int, by: np.uint64 = _STEP) -> np.uint64:
    """``n * by`` in 64 bits."""
    return np.uint64(n * int(by) & (2**64 - 1))


def _uniform(key: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend only on the keys."""
    return ((mix(key) >> np.uint64(12)).astype(np.float64) + 0.5) / float(1 << 52)


class Vocabulary:
    """Pieces with log-probabilities, and an index of all their prefixes.

    A piece that merging learned at rank r gets a probability in proportion to 1 / (r + 2), as word
    frequencies fall with their rank.
    """

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = pieces.get_piece_size()
        self.text = [pieces.id_to_piece(i) for i in range(n)]
        self.first_byte = self.text.index("<0x00>")
        whole = {self.text[i]: i for i in range(n) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))}
        share = -np.log(np.array([2.0 - min(0.0, pieces.get_score(i)) for i in range(n)]))
        total = np.log(np.exp(share[list(whole.values())]).sum())
        self.score = share - total
        self.unknown = float(self.score[list(whole.values())].min()) - 2
        hashes: dict[int, int] = {}
        for piece, i in whole.items():
            h = 0
            for k, c in enumerate(piece):
                h = (h * int(_PRIME) + ord(c) + 1) & (2**64 - 1)
                hashes[h] = i if k == len(piece) - 1 else hashes.get(h, -1)
        self.prefixes = pd.Index(np.fromiter(hashes, np.uint64, len(hashes)))
        self.piece_of = np.fromiter(hashes.values(), np.int64, len(hashes))
        self.bytes = [bytes([i - self.first_byte]) if pieces.is_byte(i) else self.text[i].replace("▁", " ").encode() for i in range(n)]


class Lattice:
    """Edges of the lattices of several words: ``first`` edge of each place, and per edge its target, piece and odds."""

    def __init__(self, words: np.ndarray, begin: np.ndarray, length: np.ndarray, vocabulary: Vocabulary):
        """``words`` holds code points; word i is ``words[begin[i]:begin[i] + length[i]]``."""
        n = len(words)
        end = np.repeat(begin + length, length)
        at, h, found = np.arange(n), np.zeros(n, np.uint64), []
        for size in range(1, n + 1):
            h = h * _PRIME + words[at + size - 1].astype(np.uint64) + np.uint64(1)
            known = vocabulary.prefixes.get_indexer(h)
            piece = np.where(known >= 0, vocabulary.piece_of[known], -1)
            if size == 1:  # a character without a piece of its own is spelled in bytes
                piece = np.where(piece < 0, -1 - words.astype(np.int64), piece)
                found.append((at, size, piece))
            else:
                found.append((at[piece >= 0], size, piece[piece >= 0]))
            on = (known >= 0) & (at + size < end[at])
            at, h = at[on], h[on]
            if not len(at):
                break
        count = np.bincount(np.concatenate([a for a, _, _ in found]), minlength=n)
        self.first = np.concatenate(([0], np.cumsum(count)))
        self.target = np.empty(self.first[-1], np.int64)
        self.piece = np.empty(self.first[-1], np.int64)
        used = np.zeros(n, np.int64)
        for a, size, piece in found:
            e = self.first[a] + used[a]
            self.target[e], self.piece[e] = a + size, piece
            used[a] += 1
        score = np.where(self.piece < 0, vocabulary.unknown, vocabulary.score[np.maximum(self.piece, 0)])
        onward = np.where(self.target == np.repeat(end, count), n, self.target)  # place n stands for the end of every word
        # Backward pass: for the last character of every word, then the one before, and so on.
        rest = np.zeros(n + 1)
        order = np.argsort(-length, kind="stable")
        stop, falling = (begin + length)[order], -length[order]
        for back in range(1, int(length.max()) + 1):
            place = stop[: np.searchsorted(falling, -back, side="right")] - back
            each = count[place]
            at = np.concatenate(([0], np.cumsum(each)))
            e = np.repeat(self.first[place] - at[:-1], each) + np.arange(at[-1])
            value = score[e] + rest[onward[e]]
            most = np.maximum.reduceat(value, at[:-1])
            rest[place] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, each)), at[:-1]))
        self.odds = score + rest[onward] - np.repeat(rest[:-1], count)
        share = np.cumsum(np.exp(self.odds))
        self.upto = share - np.repeat(np.concatenate(([0.0], share))[self.first[:-1]], count)
        self.upto[self.first[1:] - 1] = 1.0

    def walk(self, start: np.ndarray, end: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each start to its end: the edges taken, and where each path's edges begin."""
        on = np.flatnonzero(start < end)
        at, steps, taken = start[on], [], np.zeros(len(start), np.int64)
        while len(on):
            draw = _uniform(key[on] + _stride(len(steps)))
            e = self.first[at]
            more = np.flatnonzero(self.upto[e] <= draw)
            while len(more):
                e[more] += 1
                more = more[self.upto[e[more]] <= draw[more]]
            steps.append((on, e))
            taken[on] += 1
            at = self.target[e]
            left = at < end[on]
            on, at = on[left], at[left]
        begin = np.concatenate(([0], np.cumsum(taken)))
        edges = np.empty(begin[-1], np.int64)
        for k, (who, e) in enumerate(steps):
            edges[begin[who] + k] = e
        return edges, begin


def _gumbel_below(log_mass: np.ndarray, bound: float, key: np.ndarray) -> np.ndarray:
    """Maxima of sets with the given mass, given that they lie below ``bound``."""
    return -np.logaddexp(-bound, np.log(-np.log(_uniform(key))) - log_mass)


def sample_texts(texts: list[str], keys: np.ndarray, k: int, vocabulary: Vocabulary) -> list[list[tuple[np.ndarray, float, float]]]:
    """Per text up to ``k`` distinct segmentations: piece ids, log-probability and chance of inclusion."""
    codes = np.frombuffer("".join(" " + t if t else "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(t) + 1 if t else 0 for t in texts])
    if not len(codes):
        return [[(np.empty(0, np.int64), 0.0, 1.0)] for _ in texts]
    codes = np.where(codes == 32, SPACE, np.where(codes == SPACE, SPACE | 1 << 24, codes)).astype(np.int64)
    text_at = np.concatenate(([0], np.cumsum(size)))
    opens = codes == SPACE
    opens[1:] &= ~(codes[:-1] == SPACE)
    opens[text_at[:-1][size > 0]] = True
    word_at = np.flatnonzero(opens)
    length = np.diff(np.append(word_at, len(codes)))
    first_word = np.searchsorted(word_at, text_at)
    # Equal words share a lattice.
    powers = np.cumprod(np.full(int(length.max()), _stride(int(_PRIME)), np.uint64))
    place = np.arange(len(codes)) - np.repeat(word_at, length)
    names = mix(np.add.reduceat((codes.astype(np.uint64) + np.uint64(1)) * powers[place], word_at)) + length.astype(np.uint64)
    _, example, word = np.unique(names, return_index=True, return_inverse=True)
    own = length[example]
    begin = np.concatenate(([0], np.cumsum(own)[:-1]))
    lattice = Lattice(codes[np.repeat(word_at[example] - begin, own) + np.arange(own.sum())], begin, own, vocabulary)
    start, end = begin[word], (begin + own)[word]

    seeds = mix(keys.astype(np.uint64) * _STEP + np.uint64(1))
    number = np.arange(len(word)) - np.repeat(first_word[:-1], np.diff(first_word))
    key = np.repeat(seeds, np.diff(first_word)) + number.astype(np.uint64) * _PRIME
    values = -np.log(-np.log(_uniform(seeds)))
    searches = [_Search(lattice, seed, value) for seed, value in zip(seeds, values, strict=True)]
    begin, open_ = start, range(len(texts))
    for sample in range(1, k + 1):
        edges, edge_at = lattice.walk(begin, end, mix(key + _stride(sample)))
        owner = np.repeat(np.arange(len(word)), np.diff(edge_at))
        begin, left = end.copy(), []
        for t in open_:
            a, b = edge_at[first_word[t]], edge_at[first_word[t + 1]]
            step = searches[t].add(edges[a:b], owner[a:b])
            if step is not None and sample < k:
                at, place = step
                begin[at : first_word[t + 1]] = start[at : first_word[t + 1]]
                begin[at] = place
                left.append(t)
        open_ = left
    return [
        [(_spell(lattice.piece[path], vocabulary), log_p, chance) for path, log_p, chance in search.results()] for search in searches
    ]


class _Search:
    """Best-first search over sets of segmentations of one text that share a prefix."""

    def __init__(self, lattice: Lattice, seed: np.uint64, value: float):
        self.lattice, self.seed, self.value = lattice, seed, value  # value: perturbed score of the next sample
        self.samples: list[tuple[np.ndarray, float, float]] = []
        self.sets: list[tuple] = []  # perturbed maxima by place, path, words, first open place, edges ruled out there
        self.path = self.of = np.empty(0, np.int64)
        self.first, self.out = 0, []

    def add(self, edges: np.ndarray, of: np.ndarray) -> tuple[int, int] | None:
        """Take the sample that ends in ``edges``; return the word and place from which to draw the next, if there is one."""
        lattice, first, out = self.lattice, self.first, self.out
        path, of = np.concatenate((self.path, edges)), np.concatenate((self.of, of))
        odds = lattice.odds[path]
        self.samples.append((path, float(odds.sum()), self.value))
        if len(path):
            before = np.concatenate(([0.0], np.cumsum(odds[:-1])))[first:]
            # Past a fall of 60, all but 1e-26 of the probability has already left the path.
            open_ = int(np.searchsorted(-before, 60 - before[0], side="right"))
            odds, before = odds[first : first + open_], before[:open_]
            leave = np.full(open_, -np.inf)  # log-probability to take another edge at each open place
            free = odds < -1e-12
            leave[free] = np.log(-np.expm1(odds[free]))
            out = [*out, int(path[first])]
            if len(out) > 1:
                others = self._others(path[first], out)
                leave[0] = np.log(np.exp(lattice.odds[others]).sum()) if len(others) else -np.inf
            noise = self.seed + _stride(len(self.samples), _PRIME) + np.arange(first, first + open_).astype(np.uint64) * _STEP
            self.sets.append((_gumbel_below(before + leave, self.value, noise), path, of, first, out))
        best = max(self.sets, key=lambda s: s[0].max(), default=None)
        self.value = float(best[0].max()) if best else -np.inf
        if self.value == -np.inf:
            return None
        maxima, path, of, first, out = best
        j = int(maxima.argmax())
        maxima[j] = -np.inf
        self.first, self.out = first + j, out if j == 0 else [int(path[first + j])]
        others = self._others(path[self.first], self.out)
        odds = np.exp(lattice.odds[others]).cumsum()
        draw = _uniform(self.seed + np.full(1, len(self.samples), np.uint64))[0] * odds[-1]
        edge = others[min(np.searchsorted(odds, draw), len(others) - 1)]
        word = of[self.first]
        self.path, self.of = np.append(path[: self.first], edge), np.append(of[: self.first], word)
        return int(word), int(lattice.target[edge])

    def _others(self, edge: int, out: list[int]) -> np.ndarray:
        """The edges that start where ``edge`` does, without those ruled out."""
        first = self.lattice.first
        place = int(np.searchsorted(first, edge, side="right")) - 1
        return np.array([e for e in range(first[place], first[place + 1]) if e not in out], np.int64)

    def results(self) -> Iterator[tuple[np.ndarray, float, float]]:
        """Paths with log-probability and the chance of being among the samples, given the best value not taken."""
        for path, log_p, _ in self.samples:
            yield path, log_p, 1.0 if self.value == -np.inf else float(-np.expm1(-np.exp(min(log_p - self.value, 50.0))))


def _spell(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Piece ids, with characters outside the vocabulary (negative) spelled in UTF-8 bytes."""
    unknown = np.flatnonzero(pieces < 0)
    if not len(unknown):
        return pieces
    code = (-1 - pieces[unknown]) & ((1 << 24) - 1)
    if (code < 128).all():
        pieces = pieces.copy()
        pieces[unknown] = code + vocabulary.first_byte
        return pieces
    parts, done = [], 0
    for i, c in zip(unknown, code, strict=True):
        parts += [pieces[done:i], np.frombuffer(chr(c).encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64) + vocabulary.first_byte]
        done = i + 1
    return np.concatenate([*parts, pieces[done:]])


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(model) -> Vocabulary:
    """The vocabulary of a broadcast model, built once per worker process."""
    if model.id not in _loaded:
        _loaded.clear()
        _loaded[model.id] = Vocabulary(model.value)
    return _loaded[model.id]


class _Model:
    """A model file's content, sent once to every executor; it is as large as the file."""

    def __init__(self, spark: SparkSession, path: str | None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
            content = f.read()
        self.id = hash(content)
        self._sent = spark.sparkContext.broadcast(content)

    @property
    def value(self) -> bytes:
        return self._sent.value


def sample_pieces(docs: DataFrame, k: int = 2, model: str | None = None) -> DataFrame:
    """Encode each text as ``k`` distinct sampled segmentations.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``model`` is the path of a SentencePiece
    model with byte pieces, by default that in the folder ``TOKENIZER_DIR``.  Returns ``doc_id, sample`` (from 1, best perturbed score first),
    ``pieces array<int>, log_probability, inclusion``.  A text with fewer segmentations gives fewer rows; a null or empty
    one gives a single row without pieces.  Rows that repeat a ``doc_id`` and text repeat their samples.
    """
    spark = docs.sparkSession
    sent = _Model(spark, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent)
        for batch in batches:
            for low, high in slices(batch["text"]):
                ids = batch["doc_id"][low:high]
                texts = [t or "" for t in batch["text"][low:high].to_pylist()]
                found = sample_texts(texts, ids.fill_null(-1).to_numpy(zero_copy_only=False), k, vocabulary)
                flat = [(i, n + 1, *s) for i, samples in enumerate(found) for n, s in enumerate(samples)]
                at = np.concatenate(([0], np.cumsum([len(x[2]) for x in flat]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array([x[0] for x in flat])), pa.array([x[1] for x in flat], pa.int32()),
                        pa.ListArray.from_arrays(at, pa.array(np.concatenate([x[2] for x in flat]).astype(np.int32))),
                        pa.array([x[3] for x in flat], pa.float64()), pa.array([x[4] for x in flat], pa.float64()),
                    ],
                    names=["doc_id", "sample", "pieces", "log_probability", "inclusion"],
                )

    small_batches(spark)
    return with_defaults(docs, doc_id="bigint", text="string").mapInArrow(
        run, "doc_id bigint, sample int, pieces array<int>, log_probability double, inclusion double"
    )


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with ``text``, spelled from ``pieces``; null pieces give a null text."""
    spark = encoded.sparkSession
    sent = _Model(spark, model)
    columns = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = _vocabulary(sent).bytes
        for batch in batches:
            texts = [None if p is None else b"".join(map(spelled.__getitem__, p))[1:].decode() for p in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(texts, pa.string())], names=[*columns, "text"])

    small_batches(spark)
    rest = encoded.select(*columns)
    return rest.mapInArrow(run, StructType([*rest.schema, StructField("text", StringType())]))


def sampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, for subword regularisation."""
    return sample_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
