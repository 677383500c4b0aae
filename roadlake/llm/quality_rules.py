"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps one bit per failed
rule and the measurements behind it.  Policies are masks over those bits, so a
new policy version, or the question which documents one rule alone rejects,
needs no second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.expressions import bind

SPACE = r"[\x20\x09-\x0D]+"

# Failing condition of each rule over the measurements, in bit order.  Bits are never reused for another rule.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
}


@dataclass(frozen=True)
class Policy:
    """A named set of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_words"))
DEFAULT_POLICY = Policy("2", tuple(RULES))


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs at least twice.

    Windows are compared by hash.  Only texts with a repeated window are
    sorted, so the cost stays n log n even for one phrase repeated throughout.
    """
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(placed, lambda p: F.filter(
            p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return bind(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))


def _measure(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))
    of_lines = bind(lines, lambda ls: F.struct(
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")))
    counts = F.struct(
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    parts = {"words": of_words, "lines": of_lines, "signs": counts}
    return bind(F.struct(*[part.alias(name) for name, part in parts.items()]), lambda m: F.struct(
        *[m[part][name].alias(name) for name, part in MEASUREMENTS.items()]))


# Measurements and the part of the text that they count.
MEASUREMENTS = {"n_words": "words", "word_chars": "words", "n_repeat_words": "words", "n_lines": "lines",
                "n_dup_lines": "lines", "n_symbols": "signs", "n_capitals": "signs"}


def _entry(text: Column) -> Column:
    """A text's measurements and failure bits."""
    def judged(m: Column) -> Column:
        bits = [F.when(fails(m), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
                for bit, fails in enumerate(RULES.values())]
        return F.struct(*[m[name].alias(name) for name in MEASUREMENTS], sum(bits[1:], bits[0]).alias("failed"))

    return bind(_measure(F.coalesce(text, F.lit(""))), judged)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Evaluate every rule once: doc_id, the measurements and ``failed`` (bit i: rule i of RULES failed).

    ``docs`` has doc_id and text; other columns are ignored.  Words are runs of
    anything but ASCII white space.  A null or empty text has no words and
    fails ``few_words``.  A repeated row gives a repeated entry.
    """
    return docs.select("doc_id", F.explode(F.array(_entry(F.col("text")))).alias("entry")).select("doc_id", "entry.*")


def good_documents(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text passes every rule of the policy."""
    return docs.where(_entry(F.col("text"))["failed"].bitwiseAND(F.lit(policy.mask)) == 0)


def apply_policy(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ledger with ``kept``: true where none of the policy's rules failed."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0)


def ablation(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each rule of a policy contributes: rule, failed, only_this (rejected by no other rule), rejected by all.

    One aggregation over the distinct bit patterns, of which there are at most 2 ** len(RULES).
    """
    patterns = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits"))
                .agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
                      for rule in policy.rules])
    each = patterns.select("bits", "n", F.explode(rules).alias("r"))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this"),
        F.sum(F.when(F.col("bits") != 0, F.col("n")).otherwise(0)).alias("rejected"))
