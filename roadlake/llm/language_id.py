"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams, most frequent
first.  A document gets the language whose profile disagrees least with the
document's own list: the sum, over its n-grams, of how many places each is out
of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.hashing import text_slices

PROFILE = 400
LONGEST = 3
UNDETERMINED = "und"


def _letters(known: list[np.ndarray] = []) -> np.ndarray:
    """The lower-case letter of every code point, 0 for anything but letters."""
    if not known:
        lower = np.zeros(0x110000, np.uint64)
        for code in range(0x110000):
            if chr(code).isalpha():
                lower[code] = ord(chr(code).lower()[0])
        known.append(lower)
    return known[0]


def letter_ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The n-grams of one to LONGEST letters of every text of a slice, as numbers.

    A word's border counts as a sign, so " the" and "the" differ; no n-gram spans two words.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = _letters()[codes]
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        text = np.zeros(b - a + 2, np.uint64)
        text[1:-1] = letters[a:b]
        keep = text > 0
        keep[1:] |= text[:-1] > 0
        keep[0] = True
        text = text[keep]
        found = [text[text > 0]]
        gram = text
        for n in range(2, LONGEST + 1):
            gram = (gram[:-1] << np.uint64(21)) | text[n - 1:]
            inside = np.ones(len(gram), bool)
            for i in range(1, n - 1):
                inside &= text[i:i + len(gram)] > 0
            if n == 2:
                inside = (text[:-1] > 0) | (text[1:] > 0)
            # The length tells "a" after a border from "a" alone.
            found.append(gram[inside] | (np.uint64(n - 1) << np.uint64(62)) if n < LONGEST else gram[inside])
        yield np.concatenate(found)


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> DataFrame:
    """The ``size`` most frequent n-grams of every language: lang, gram, place (from 0).

    ``labelled`` has text and lang.  All rows count; those where either is null do not.
    """
    def count(batches):
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                by_lang: dict[str, list[np.ndarray]] = {}
                for i, grams in enumerate(letter_ngrams(data, offsets)):
                    by_lang.setdefault(langs[first + i], []).append(grams)
                for lang, grams in by_lang.items():
                    gram, times = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(times)],
                        ["lang", "gram", "times"])

    counts = (labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
              .mapInArrow(count, "lang string, gram long, times long")
              .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    # Compared as it is, the row number lets Spark drop most n-grams before the shuffle.
    return (counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
            .select("lang", "gram", (F.col("place") - 1).alias("place")))


def identify_language(docs: DataFrame, profiles: DataFrame, size: int = PROFILE) -> DataFrame:
    """Predict every document's language: doc_id, lang_pred, score (0 to 1, higher is closer).

    ``docs`` has doc_id and text; other columns are ignored.  Equal distances
    give the language first in order.  A text that is null or has no letter is
    "und" with score 0, as are all texts if there are no profiles.  The profiles
    (``size`` rows per language) are sent to every task.
    """
    learned = profiles.toArrow()
    langs = np.unique(learned["lang"].to_numpy(zero_copy_only=False).astype(str))
    grams = np.unique(learned["gram"].to_numpy().view(np.uint64))
    places = np.full((len(grams) + 1, len(langs)), size, np.int32)
    places[np.searchsorted(grams, learned["gram"].to_numpy().view(np.uint64)),
           np.searchsorted(langs, learned["lang"].to_numpy(zero_copy_only=False).astype(str))] = learned["place"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((langs, np.append(grams, np.uint64(2**64 - 1)), places))

    def closest(own: np.ndarray) -> tuple[str, float]:
        langs, grams, places = shared.value
        if not len(own) or not len(langs):
            return UNDETERMINED, 0.0
        gram, times = np.unique(own, return_counts=True)
        gram = gram[np.lexsort((gram, -times))[:size]]
        at = np.searchsorted(grams, gram)
        at[grams[at] != gram] = len(grams) - 1
        known = places[at]
        away = np.where(known < size, np.abs(known - np.arange(len(gram))[:, None]), size).sum(axis=0)
        best = int(np.argmin(away))
        return str(langs[best]), 1.0 - float(away[best]) / (size * len(gram))

    def identify(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                lang, score = zip(*map(closest, letter_ngrams(data, offsets)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(lang)), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of all documents that is kept for testing, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
