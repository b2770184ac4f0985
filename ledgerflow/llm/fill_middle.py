"""Fill-in-the-middle texts: prefix, middle and suffix of a text in a new order, with markers between them.

A whole Arrow batch is rearranged at once.  Every text is cut twice, at the ends of units such as lines.
A difference array over the bytes of the batch notes at each cut how far the next part moves; its cumulative
sum is every byte's shift, and one numpy scatter writes all outputs.  Restoring finds the markers, builds the
shifts of the way back and gathers the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import slices, small_batches, text_bytes, with_defaults

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
#: Order of the parts in an output; 0 is the prefix, 1 the middle, 2 the suffix.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARKER_OF = (0, 2, 1)  # the place in MARKERS of each part's marker


def _checked(markers: tuple[str, str, str]) -> list[np.ndarray]:
    """The bytes of the markers, if an output can always be cut at them again."""
    if len(markers) != 3 or not all(markers) or any(m[0] in n[1:] for m in markers for n in markers):
        raise ValueError("three markers are needed, and no marker's first character may occur inside a marker")
    if any(a.startswith(b) for a, b in permutations(markers, 2)):
        raise ValueError("no marker may begin with another one")
    return [np.frombuffer(m.encode(), np.uint8) for m in markers]


def _find(data: np.ndarray, marker: np.ndarray) -> np.ndarray:
    """Where ``marker`` begins in the joined bytes, also across two texts."""
    at = np.flatnonzero(data[: max(0, len(data) - len(marker) + 1)] == marker[0])
    for k in range(1, len(marker)):
        at = at[data[at + k] == marker[k]]
    return at


def _holds_marker(data: np.ndarray, at: np.ndarray, markers: list[np.ndarray]) -> np.ndarray:
    """Which texts hold a marker."""
    found = np.zeros(len(at) - 1, bool)
    for marker in markers:
        start = _find(data, marker)
        text = np.searchsorted(at, start, side="right") - 1
        found[text[start + len(marker) <= at[text + 1]]] = True
    return found


def unit_ends(data: np.ndarray, at: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """The byte after each unit, and the first unit of each text (plus the number of units).

    A ``line`` ends with its newline or with the text; a ``character`` is a code point.
    """
    ends = np.zeros(len(data) + 1, bool)
    if unit == "line":
        ends[1:] = data == 10
    elif unit == "character":
        ends[:-1] = (data & 0xC0) != 0x80
        ends[0] = False
    else:
        raise ValueError(f"unknown unit {unit!r}")
    ends[at[1:][np.diff(at) > 0]] = True  # a text that is not empty ends with a unit
    ends = np.flatnonzero(ends)
    return ends, np.searchsorted(ends, at, side="right")


def _shifts(length: int, cuts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Shift of every byte; ``moves[i]`` holds from ``cuts[i]`` to the next cut, and parts may be empty."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, cuts, np.diff(moves, prepend=0))
    return np.cumsum(change)[:length]


def rearrange(
    data: np.ndarray, at: np.ndarray, cuts: np.ndarray, forms: np.ndarray, markers: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Output bytes of all texts together, and where each output begins (plus the end).

    ``cuts`` has two byte positions per text, and ``forms`` the place of its form in ``FORMS``, or -1 to copy it.
    """
    changed = forms >= 0
    marks = np.array([len(m) for m in markers])
    begin = np.concatenate(([0], np.cumsum(np.diff(at) + changed * marks.sum())))
    edges = np.column_stack([at[:-1], cuts, at[1:]])
    sizes = np.diff(edges, axis=1)
    moves = np.repeat((begin[:-1] - at[:-1])[:, None], 3, axis=1)
    out = np.empty(begin[-1], np.uint8)
    for form, order in enumerate(FORMS.values()):
        rows = np.flatnonzero(forms == form)
        place = begin[rows]
        for part in order:
            marker = markers[_MARKER_OF[part]]
            out[place[:, None] + np.arange(len(marker))] = marker
            place = place + len(marker)
            moves[rows, part] = place - edges[rows, part]
            place = place + sizes[rows, part]
    out[np.arange(len(data)) + _shifts(len(data), edges[:, :3].ravel(), moves.ravel())] = data
    return out, begin


def put_back(data: np.ndarray, at: np.ndarray, forms: np.ndarray, markers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`rearrange`: text bytes, and where each text begins (plus the end)."""
    changed = np.flatnonzero(forms >= 0)
    starts = np.empty((3, len(changed)), np.int64)  # of each part's marker
    for part in range(3):
        found = _find(data, markers[_MARKER_OF[part]])
        place = np.searchsorted(found, at[changed])  # an output has each marker once
        if len(changed) and (place.max() >= len(found) or (found[place] >= at[changed + 1]).any()):
            raise ValueError("an output lacks one of its markers")
        starts[part] = found[place]
    marks = np.array([len(m) for m in markers])
    begin = np.concatenate(([0], np.cumsum(np.diff(at) - (forms >= 0) * marks.sum())))
    source = np.repeat(at[:-1][:, None], 3, axis=1)  # where each part lies in the outputs
    sizes = np.zeros((len(forms), 3), np.int64)
    sizes[:, 0] = np.diff(at)
    for form, order in enumerate(FORMS.values()):
        own = forms[changed] == form
        rows = changed[own]
        for i, part in enumerate(order):
            source[rows, part] = starts[part][own] + marks[_MARKER_OF[part]]
            end = starts[order[i + 1]][own] if i < 2 else at[rows + 1]
            sizes[rows, part] = end - source[rows, part]
    target = begin[:-1][:, None] + np.cumsum(sizes, axis=1) - sizes
    n = int(begin[-1])
    return data[np.arange(n) + _shifts(n, target.ravel(), (source - target).ravel())], begin


def _strings(data: np.ndarray, begin: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(begin) - 1, pa.py_buffer(begin), pa.py_buffer(data)).cast(pa.string())


def _draws(seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the document's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)))


def fill_in_middle(
    docs: DataFrame, seed: int, percent: int = 100, spm_percent: int = 50, unit: str = "line", markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """Texts with their middle moved to the end: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Of the texts, ``percent`` in a hundred are
    rearranged, and of these ``spm_percent`` in a hundred begin with the suffix (form ``spm``), the others with the prefix
    (``psm``).  Both cuts are drawn among the ``n + 1`` ends of a text's ``n`` units.  Empty texts and texts that
    hold a marker stay as they are (``plain``, without part lengths); null counts as empty.  Draws depend on ``seed`` and
    ``doc_id`` only, so reruns agree and repeated rows of equal text come out equal; a null ``doc_id`` draws like an empty id.
    """
    marks = _checked(markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                data, at = text_bytes(batch["text"][low:high])
                draws = batch["draws"][low:high].flatten().to_numpy().reshape(-1, 4)
                ends, first = unit_ends(data, at, unit)
                n = np.diff(first)
                two = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
                ends = np.append(ends, 0)  # texts without units use none of the ends
                cuts = np.where(two == 0, at[:-1][:, None], ends[np.maximum(first[:-1][:, None] + two - 1, 0)])
                plain = (np.diff(at) == 0) | _holds_marker(data, at, marks) | (draws[:, 2] % 100 >= percent)
                spm = draws[:, 3] % 100 < spm_percent
                forms = np.where(plain, -1, np.where(spm, list(FORMS).index("spm"), list(FORMS).index("psm")))
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                names = np.array([*FORMS, "plain"], object)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][low:high], pa.array(n), pa.array(names[forms], pa.string()),
                        pa.array(chars[cuts[:, 0]] - chars[at[:-1]], mask=plain), pa.array(chars[cuts[:, 1]] - chars[cuts[:, 0]], mask=plain),
                        _strings(*rearrange(data, at, cuts, forms, marks)),
                    ],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    small_batches(docs.sparkSession)
    rows = with_defaults(docs, doc_id="bigint", text="string").withColumn("draws", _draws(seed))
    return rows.mapInArrow(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore_texts(filled: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``filled`` with ``restored``, the original text rebuilt from ``output`` and ``form`` alone.

    Null and empty outputs give empty texts, and a null form counts as ``plain``.  An output without its markers is an error.
    """
    marks = _checked(markers)
    kept = [c for c in filled.columns if c != "restored"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["output"]):
                part = batch.slice(low, high - low)
                forms = np.array([list(FORMS).index(f) if f in FORMS else -1 for f in part["form"].to_pylist()], np.int64)
                texts = _strings(*put_back(*text_bytes(part["output"]), forms, marks))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "restored"])

    small_batches(filled.sparkSession)
    rows = filled.select(*(F.col(f"`{c}`") for c in kept))
    return rows.mapInArrow(run, rows.withColumn("restored", F.lit("")).schema)


def middle_last_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle lines last, and digests that show that the text can be rebuilt."""
    filled = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"), seed=7)
    digest = lambda c: F.sha2(F.col(c), 256).alias(f"{c}_sha256")
    return restore_texts(filled).select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output"), digest("restored"))
