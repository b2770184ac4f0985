"""Fill-in-the-middle texts against a brute-force version on made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.fill_middle import fill_in_middle, restore_texts

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one\ntwo\nthree\n", "é\n漢字🙂\n\nß", "a <P> b\nc", "<S>", "x<\nP>\ny<", "<P\n>S>\nM>",
    "line of words\n" * 30_000, "no newline " * 50_000,
]


def _expected(doc_id, text, seed=7, percent=100, spm=50, unit=r"[^\n]*\n|[^\n]+", marks=("<P>", "<S>", "<M>")):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(unit, text, re.DOTALL)
    n = len(units)
    if not text or any(m in text for m in marks) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    p, s, m = marks
    if h[3] % 100 < spm:
        return n, "spm", len(prefix), len(middle), s + suffix + p + prefix + m + middle
    return n, "psm", len(prefix), len(middle), p + prefix + s + suffix + m + middle


def _docs(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no\nid", "", 2), (5, texts[5], "", 3), (5, texts[5], "", 3)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, output string, n int").repartition(3)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, {}),
        ({"percent": 40, "spm_percent": 10}, {"percent": 40, "spm": 10}),
        ({"unit": "character", "markers": ("<|pre|>", "<|suf|>", "<|mid|>")}, {"unit": ".", "marks": ("<|pre|>", "<|suf|>", "<|mid|>")}),
    ],
)
def test_equals_brute_force_and_restores(spark, options, expected):
    rnd = random.Random(3)
    texts = TEXTS + ["".join(rnd.choices("ab é\n<PSM>", k=rnd.randrange(60))) for _ in range(200)]
    rows, docs = _docs(spark, texts)
    marks = {"markers": options["markers"]} if "markers" in options else {}
    got = restore_texts(fill_in_middle(docs, seed=7, **options), **marks).collect()
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
    order = lambda r: (r[0] is None, r[0] or 0)
    want = sorted(((i, *_expected(i, t, **expected), t or "") for i, t, _, _ in rows), key=order)
    assert sorted((tuple(r[c] for c in columns) for r in got), key=order) == want
    assert len({r["form"] for r in got}) == 3


def test_empty_table_and_bad_arguments(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert restore_texts(fill_in_middle(docs, seed=7)).count() == 0
    for markers in (("<P>", "<P>", "<M>"), ("<P>", "<P>x", "<M>"), ("<P<", "<S>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError, match="marker"):
            fill_in_middle(docs, seed=7, markers=markers)


def test_output_without_its_markers_is_an_error(spark):
    filled = spark.createDataFrame([(1, "psm", "<P>a<S>b"), (2, "plain", "<M>")], "doc_id bigint, form string, output string").coalesce(1)
    with pytest.raises(Exception, match="lacks one of its markers"):
        restore_texts(filled).select(F.length("restored")).collect()
