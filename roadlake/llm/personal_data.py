"""Finding and masking personal data.

Patterns propose spans, validators (value ranges, digit counts, the Luhn and
mod-97 checksums) confirm them, and words nearby raise the score.  Spans that
score below THRESHOLD are dropped.  Everything is a column expression.

Patterns use possessive repeats and start only where a longer match cannot have
started, so that long runs of letters or digits take linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.expressions import FOLD_BLOCK, bind, fold_list

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

SPAN = "struct<start:int,kind_no:int,end:int,kind:string,score:double>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _sum(items: Column, value: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0), lambda total, x: total + value(x))


def _luhn(match: Column) -> Column:
    """14 to 19 digits whose Luhn sum is a multiple of ten."""
    def valid(digits: Column) -> Column:
        def value(i: Column) -> Column:
            digit = F.substring(digits, -i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

        return (F.when(F.length(digits).between(14, 19), _sum(F.sequence(F.lit(1), F.length(digits)), value) % 10 == 0)
                .otherwise(False))
    return bind(_digits(match), valid)


def _mod_97(match: Column) -> Column:
    """An account number whose digits, with letters as 10 to 35 and the first four signs last, leave 1."""
    def valid(plain: Column) -> Column:
        turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
        rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
            c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))
        return F.length(plain).between(15, 34) & (rest == 1)
    return bind(F.regexp_replace(match, " ", ""), valid)


def _address_parts(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: bind(
        F.ltrim(part, F.lit("0")), lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))


# Account numbers have a fixed length in each country, so a capital word or number behind one is no part of it.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four: those of known countries at their length, others at any."""
    known = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    forms = [rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"]
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}"
                     + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})\b"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes and confirms it, its score, and words that raise the score."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, r"mail|contact"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts, 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.6, r"card|visa|payment|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15), 0.6,
         r"phone|tel|call|mobile|fax"),
    Kind("iban", _account_pattern(), _mod_97, 0.7, r"iban|account|bank"),
    Kind("secret", r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![A-Za-z0-9])",
         lambda m: F.lit(True), 0.3, r"token|secret|passw|key|auth"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3,
         r"\bssn\b|social security|\bid\b"),
]
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: Column, number: int, kind: Kind) -> Column:
    """Confirmed spans of one kind.  A match starts after all text between and inside the matches before it."""
    def place(matches: Column) -> Column:
        def step(done: Column, x: Column) -> tuple[Column, Column]:
            start = done["at"] + F.length(x["gap"])
            before = F.right(F.concat(done["before"], x["gap"]), F.lit(CONTEXT_CHARS))
            score = F.lit(kind.score) + F.when(F.lower(before).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
            span = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind_no"), (start + F.length(x["match"])).alias("end"),
                                    F.lit(kind.name).alias("kind"), score.alias("score")))
            following = F.struct((start + F.length(x["match"])).alias("at"),
                                 F.right(F.concat(before, x["match"]), F.lit(CONTEXT_CHARS)).alias("before"))
            return following, F.when(kind.valid(x["match"]), F.filter(span, lambda s: s["score"] >= THRESHOLD)).otherwise(
                F.array()).cast(f"array<{SPAN}>")

        between = F.split(text, kind.pattern, -1)
        pieces = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"))
        return bind(pieces, lambda p: fold_list(p, F.struct(F.lit(0).alias("at"), F.lit("").alias("before")), step, f"array<{SPAN}>"))

    return bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda m: F.when(
        F.size(m) > 0, place(m)).otherwise(F.array().cast(f"array<{SPAN}>")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: all personal data of ``text`` by start, then kind (start, kind_no, end, kind, score).

    Positions count code points from 0, the end is exclusive.  Spans of one kind
    never overlap, those of different kinds may.  A null or empty text has no
    spans.  All other columns stay; a column named spans is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.sort_array(F.concat(*[_spans(text, i, kind) for i, kind in enumerate(KINDS)]))
    # The one-row generator keeps Spark from repeating the search for every use of the column.
    columns = [c for c in docs.columns if c.lower() != "spans"]
    return docs.select(*[docs[c] for c in columns], F.explode(F.array(found)).alias("spans"))


def mask_personal_data(found: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind in brackets, such as [EMAIL].

    Takes the result of ``find_personal_data`` and drops its ``spans``.  Of
    overlapping spans the first names the kind, and all their text goes.  A null
    text stays null.
    """
    text = F.col("text")

    def merge(at: Column, s: Column) -> tuple[Column, Column]:
        # What an earlier span covers up to ``at`` goes with that span; a longer end goes too, without a name.
        part = F.struct(F.greatest(at, s["start"]).alias("start"), s["end"].alias("end"),
                        F.when(s["start"] >= at, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("").alias("name"))
        return F.greatest(at, s["end"]), F.when(s["end"] > at, F.array(part)).otherwise(F.array())

    def mask(parts: Column) -> Column:
        def end(i: Column) -> Column:
            return F.when(i > 0, F.get(parts, i - 1)["end"]).otherwise(0)

        def block(i: Column) -> Column:
            # Counting signs from the start of the text for every span would take too long.
            first, last = i * FOLD_BLOCK, F.least((i + 1) * FOLD_BLOCK, F.size(parts))
            own = F.substring(text, end(first) + 1, end(last) - end(first))
            return bind(own, lambda near: F.array_join(F.transform(F.sequence(first, last - 1), lambda j: F.concat(
                F.substring(near, end(j) - end(first) + 1, F.get(parts, j)["start"] - end(j)), F.get(parts, j)["name"])), ""))

        blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / FOLD_BLOCK).cast("int"))
        return F.concat(F.array_join(F.transform(blocks, block), ""), F.substring(text, end(F.size(parts)) + 1, F.length(text)))

    merged = fold_list(F.col("spans"), F.lit(0), merge, "array<struct<start:int,end:int,name:string>>")
    return found.withColumn("text", F.when(F.size("spans") > 0, bind(merged, mask)).otherwise(text)).drop("spans")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of emails, addresses, cards and phones, a digest of those spans, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
