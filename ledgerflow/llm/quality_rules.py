"""Text quality from many weak rules, by how reliable each rule turns out to be.

Dropping a text as soon as one rule objects loses good texts to every rule's mistakes.  Here each rule only votes:
for a text, against it, or not at all.  Good and poor texts are not known, so expectation-maximisation
finds both at once: from how the rules agree it estimates how often each one votes each way on good and on
poor texts, and from these shares the probability that a text is good.  That posterior decides, together with a few hard
limits for texts that are too short or repeat themselves.

Only the counts of distinct vote patterns enter the estimate, never the texts, so a step costs the same
at any corpus size.  Everything runs on Spark's own functions; no row passes through Python.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import with_defaults
from ledgerflow.session import work_dir

_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish; prose has some, lists and noise have few.
FUNCTION_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for",
    "der", "die", "das", "und", "ist", "nicht", "mit", "von",
    "le", "la", "les", "de", "et", "que", "est", "pour",
    "el", "los", "y", "en", "con", "por", "una", "se",
]
#: Each rule's measure, and the ranges in which it votes against a text (-1) or for it (1); elsewhere it abstains.
RULES = {
    "length": ("n_words", "x < 50", "x >= 100"),
    "word length": ("word_chars / n_words", "x < 2.5 OR x > 12", "x BETWEEN 3.5 AND 9"),
    "symbols": ("n_symbols / n_words", "x > 0.1", "x < 0.02"),
    "capitals": ("n_capitals / word_chars", "x > 0.3", "x < 0.15"),
    "other signs": ("n_signs / word_chars", "x > 0.1", "x < 0.06"),
    "sentences": ("n_sentence_ends / n_words", "x < 0.01 OR x > 0.4", "x BETWEEN 0.02 AND 0.25"),
    "repeated words": ("n_repeat_words / n_words", "x > 0.3", "x < 0.1"),
    "repeated lines": ("n_dup_lines / n_lines", "x > 0.3", "x < 0.1"),
    "function words": ("n_function_words", "x = 0", "x >= 3"),
}
#: Votes counted in advance, as (against, abstaining, for): on good texts a rule seldom objects, on poor ones often.
PRIOR = {True: (1, 4, 15), False: (8, 4, 8)}
#: Least share of each vote on good and on poor texts, so that no rule decides alone, however sure it looks.
DOUBT = 0.01
MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_capitals", "n_signs", "n_sentence_ends", "n_lines", "n_dup_lines", "n_function_words", "n_repeat_words"
]


def repeated_words(windows: str) -> Column:
    """Number of words that lie in a window found twice or more; the array column ``windows`` has a hash for each start of three words.

    Sorting brings equal hashes together.  Texts without a repeat skip the sort.
    """
    n = F.size(windows)
    placed = F.sort_array(F.arrays_zip(F.col(windows).alias("h"), F.sequence(F.lit(0), n - 1).alias("at")))

    def twice(s: Column) -> Column:
        return F.filter(s, lambda w, i: (w["h"] == F.get(s, i + 1)["h"]) | (w["h"] == F.get(s, i - 1)["h"]))

    found = F.transform(F.array(placed), twice)[0]  # a lambda names the sorted array once, so that it is sorted once
    covered = F.flatten(F.transform(found, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return F.when(F.size(F.array_distinct(windows)) < n, F.size(F.array_distinct(covered))).otherwise(0)


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts in ``MEASURES`` of every whole text; null counts as empty.

    Words are what white space leaves.  Lines count if they hold a word, and as repeated if equal to an earlier one.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(_SPACE))
    d = with_defaults(docs, doc_id="bigint", text="string").select(
        "doc_id", text.alias("text"),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "").alias("lines"),
    )
    # Windows that begin at the last two words are incomplete.
    window = "transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"
    d = d.withColumn("windows", F.expr(f"slice({window}, 1, greatest(size(words) - 2, 0))"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length("text") - count(r"[\x20\x09-\x0D]"),
        "n_symbols": count(SYMBOLS),
        "n_capitals": count(r"\p{Lu}"),
        "n_signs": count(r"[^\p{L}\x20\x09-\x0D]"),  # neither letters nor white space
        "n_sentence_ends": count(r"[.!?](?![^\x20\x09-\x0D])"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_function_words": F.size(F.array_intersect(F.array(*map(F.lit, FUNCTION_WORDS)), "words")),
        "n_repeat_words": repeated_words("windows"),
    }
    return d.select("doc_id", *(measures[m].cast("bigint").alias(m) for m in MEASURES))


def rule_votes(measured: DataFrame, rules: dict[str, tuple[str, str, str]] = RULES) -> DataFrame:
    """``measured`` with ``votes``, one of -1, 0 and 1 per rule; a rule whose measure divides by zero abstains."""
    def vote(measure: str, against: str, good: str) -> Column:
        parts = measure.split(" / ")
        value = f"({parts[0]} / nullif({parts[1]}, 0))" if len(parts) == 2 else measure
        test = lambda condition: F.expr(f"exists(array({value}), x -> {condition})")
        return F.when(test(against), -1).when(test(good), 1).otherwise(0)

    return measured.withColumn("votes", F.array(*(vote(*r) for r in rules.values())))


class RuleModel:
    """Share of good texts, and how often each rule votes -1, 0 and 1 on good and on poor texts."""

    def __init__(self, good: float, shares: dict[bool, list[tuple[float, float, float]]]):
        self.good, self.shares = good, shares

    def posterior(self, votes: str = "votes") -> Column:
        """Probability that a text with these votes is good."""
        odds, before = F.lit(0.0), log(self.good / (1 - self.good))
        for i, (a, b) in enumerate(zip(self.shares[True], self.shares[False], strict=True)):
            # All numbers lie in arrays: these are no part of the generated code, which is thus compiled once for all steps.
            weights = F.array(*(F.lit(log(x / y) + (0 if i else before)) for x, y in zip(a, b, strict=True)))
            odds += F.get(weights, F.col(votes)[i] + 1)
        return 1 / (1 + F.exp(-odds))

    def accuracies(self) -> list[tuple[float, float]]:
        """Per rule, how often its votes are right, and how often it votes at all."""
        out = []
        for a, b in zip(self.shares[True], self.shares[False], strict=True):
            votes = self.good * (a[0] + a[2]) + (1 - self.good) * (b[0] + b[2])
            out.append(((self.good * a[2] + (1 - self.good) * b[0]) / votes, votes))
        return out


def learn_rules(voted: DataFrame, n_rules: int, steps: int = 40, close: float = 1e-3) -> RuleModel:
    """Estimate a :class:`RuleModel` from the ``votes`` of all texts; without texts it holds the counts set in advance.

    Ends after ``steps`` steps, or once no share moves by more than ``close``.
    """
    spark = voted.sparkSession
    folder = f"{work_dir(spark, 'rule-patterns')}/counts"
    # At most three to the power of the rules
    voted.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1).write.parquet(folder)
    patterns = spark.read.schema("votes array<int>, n bigint").parquet(folder)

    def shares(counts: list[float], good: bool) -> list[tuple[float, float, float]]:
        rows = [[c + p for c, p in zip(counts[3 * i : 3 * i + 3], PRIOR[good], strict=True)] for i in range(n_rules)]
        return [tuple((1 - 3 * DOUBT) * c / sum(r) + DOUBT for c in r) for r in rows]

    model = RuleModel(0.8, {good: shares([0.0] * 3 * n_rules, good) for good in (True, False)})
    for _ in range(steps):
        weighted = patterns.select("n", (F.col("n") * model.posterior()).alias("good"), F.posexplode("votes").alias("rule", "vote"))
        every, good = [0.0] * 3 * n_rules, [0.0] * 3 * n_rules
        for r in weighted.groupBy("rule", "vote").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).collect():
            at = 3 * r["rule"] + r["vote"] + 1
            every[at], good[at] = r["n"], r["good"]
        new = RuleModel(
            (sum(good[:3]) + 4) / (sum(every[:3]) + 5),
            {True: shares(good, True), False: shares([a - g for a, g in zip(every, good, strict=True)], False)},
        )
        flat = lambda m: [m.good, *(x for side in m.shares.values() for rule in side for x in rule)]
        moved = max(abs(a - b) for a, b in zip(flat(model), flat(new), strict=True))
        model = new
        if moved < close:
            break
    return model


def judge_texts(docs: DataFrame, rules: dict[str, tuple[str, str, str]] = RULES, least: float = 0.5) -> DataFrame:
    """Which texts to keep: ``doc_id``, the counts in ``MEASURES``, ``votes``, ``base_failed``, ``quality`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``quality`` is the probability that the text is good.
    A text is kept if that is at least ``least`` and it does not fail the hard limits (``base_failed``): fewer than 50
    words, or more than half of its words in repeated windows.  Every row is judged, also with a null or repeated ``doc_id``;
    equal texts get equal results.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark, 'quality-rules')}/measures"
    measure_texts(docs).write.parquet(folder)  # small numbers, read again after the estimate
    voted = rule_votes(spark.read.parquet(folder), rules)
    model = learn_rules(voted, len(rules))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    judged = voted.select("*", failed.alias("base_failed"), model.posterior().alias("quality"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, hard limits and the rules' joint verdict for each document."""
    judged = judge_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
