"""Removing passages that repeat across documents, by runs of consecutive sentences.

The shortest run of at least MIN_SENTENCES sentences and MIN_WORDS words, or of
LONG_RUN words in fewer sentences, is hashed from every sentence on and up to
every sentence, so a shared passage is covered to both its ends.  Where
several documents share a run, it stays in the one with the smallest id; in all
others every sentence that such a run covers goes.  Long sentences are cut into
pieces where the words themselves say so, and a piece counts like a sentence, so
a shared passage falls into step soon after its start, whatever surrounds it.

Scripts without spaces between words are read sign by sign, two signs as a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.hashing import mix, run_hashes, text_column, text_slices, word_hashes, word_starts
from roadlake.llm.repeats import KeyFilter, cut_texts, shared_keys
from roadlake.sources.tables import stored

MIN_SENTENCES = 3
MIN_WORDS = 20
LONG_RUN = 25
# Words this far from both ends of their sentence may end a piece: one in four does, chosen by its hash.
CUT_MARGIN = 6
# Where no word does, as in one word said over and over, a piece ends after so many.
LONGEST_PIECE = 32

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
# By the last three bytes of a word; the Arabic, Urdu and Armenian signs have only two.
_LONG_ENDS = [int.from_bytes(c.encode(), "big") for c in "。！？．｡।॥။។።…"]
_SHORT_ENDS = [int.from_bytes(c.encode(), "big") for c in "؟۔։"]


def _spaceless(lead: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Which UTF-8 signs, by their first two bytes, are Chinese, Japanese, Thai, Lao, Tibetan, Burmese or Khmer."""
    return ((lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xE0) & (second >= 0xB8)
            | (lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))
            | (lead == 0xF0) & (second >= 0xA0) & (second <= 0xB3))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and their lengths in half words: 2, or 1 for a sign of a script without spaces."""
    starts = word_starts(data, offsets)
    lead = np.flatnonzero(data >= 0xE0)
    signs = lead[_spaceless(data[lead], data[lead + 1])] if len(lead) else lead
    if not len(signs):
        return starts, np.full(len(starts), 2)
    after = signs + np.where(data[signs] == 0xF0, 4, 3)
    after = after[after < len(data)]
    starts = np.union1d(starts, np.concatenate([signs, after[~_IS_SPACE[data[after]]]]))
    return starts, 2 - np.isin(starts, signs)


def _end_sentences(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the words with these last bytes end a sentence."""
    found = _ENDS_SENTENCE[data[ends]]
    other = np.flatnonzero((data[ends] >= 0x80) & (ends >= 2))
    if len(other):
        last = ends[other]
        short = data[last - 1].astype(np.int64) << 8 | data[last]
        found[other] = np.isin(data[last - 2].astype(np.int64) << 16 | short, _LONG_ENDS) | np.isin(short, _SHORT_ENDS)
    return found


def _shortest_runs(size: np.ndarray, ended: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end sentence of the shortest run that starts at each sentence and of the shortest that ends with it."""
    until = np.minimum(np.maximum(np.searchsorted(size, size[:-1] + 2 * MIN_WORDS),
                                  np.searchsorted(ended, ended[:-1] + MIN_SENTENCES)),
                       np.searchsorted(size, size[:-1] + 2 * LONG_RUN))
    since = np.maximum(np.minimum(np.searchsorted(size, size[1:] - 2 * MIN_WORDS, "right"),
                                  np.searchsorted(ended, ended[1:] - MIN_SENTENCES, "right")),
                       np.searchsorted(size, size[1:] - 2 * LONG_RUN, "right")) - 1
    forth = np.flatnonzero(until <= np.searchsorted(row, row, "right"))
    back = np.flatnonzero(since >= np.searchsorted(row, row))
    # Both kinds often meet in the same run, which counts once.
    return np.divmod(np.unique(np.concatenate([forth * len(size) + until[forth], since[back] * len(size) + back + 1])), len(size))


def sentence_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sentences of a slice of texts (row, first byte) and runs of them (hash, first sentence, end sentence).

    A sentence ends after its end mark at the end of a word or at a line break.
    The pieces of a long one are listed like sentences.  Runs ascend by their first sentence.
    """
    starts, sizes = _words(data, offsets)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), none, none
    row = np.searchsorted(offsets, starts, "right") - 1
    space = _IS_SPACE[data]
    last = np.ones(len(data), bool)
    last[:-1] = space[1:]
    last[starts[1:] - 1] = True
    ends = np.flatnonzero(last & ~space)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    begins = np.ones(len(starts), bool)
    begins[1:] = _end_sentences(data, ends[:-1]) | (line[1:] != line[:-1]) | (row[1:] != row[:-1])

    words, place = word_hashes(data, starts), np.arange(len(starts))
    whole = np.append(np.flatnonzero(begins), len(starts))
    number = np.cumsum(begins) - 1
    inner = (place - whole[number] >= CUT_MARGIN) & (whole[number + 1] - place >= CUT_MARGIN)
    pieces = begins.copy()
    pieces[1:] |= inner[1:] & (words[:-1] >> np.uint64(62) == 0)
    pieces |= (place - np.maximum.accumulate(np.where(pieces, place, 0))) % LONGEST_PIECE == 0
    first = np.flatnonzero(pieces)
    sentences, row = run_hashes(words, first), row[first]

    # Half words and whole sentences before each piece, and in all.
    size = np.append(0, np.cumsum(sizes))[np.append(first, len(starts))]
    ended = np.append(number[first], number[-1] + 1)
    start, stop = _shortest_runs(size, ended, row)
    runs = np.zeros(len(start), np.uint64)
    inside, i = np.arange(len(start)), 0
    while len(inside):
        runs[inside] = mix(runs[inside] + sentences[start[inside] + i])
        i += 1
        inside = inside[start[inside] + i < stop[inside]]
    return row, starts[first], runs, start, stop


def remove_repeated_passages(docs: DataFrame, removed_column: str = "n_removed_sentences") -> DataFrame:
    """Remove sentences that repeated runs cover from ``text``; all columns and rows stay.

    Adds ``removed_column``, the number of sentences removed, in place of any column of that name.  A null text stays
    null, and a text may end up empty.  Runs repeated within one document keep
    their first place.  Rows without doc_id are only compared with themselves,
    and rows that share a doc_id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")

    def keys_of(maybe=None):
        def keys(batches):
            for batch in batches:
                for first, data, offsets in text_slices(batch.column(1)):
                    row, _, runs, start, _ = sentence_runs(data, offsets)
                    hit = np.flatnonzero(maybe.passes(runs)) if maybe else np.arange(len(runs))
                    ids = batch.column(0).take(pa.array(row[start[hit]] + first))
                    yield pa.RecordBatch.from_arrays([pa.array(runs[hit].view(np.int64)), ids], ["key", "doc_id"])
        return texts.mapInArrow(keys, "key long, doc_id long")

    shared = stored(shared_keys(keys_of()), "sentence-runs")
    repeated = keys_of(KeyFilter(shared)).join(shared, "key").where("doc_id > first_id")
    return cut_texts(docs, repeated, _cut, removed_column)


def _cut(column: pa.Array, repeated: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The texts without sentences in listed runs or in later copies of a run within the same text."""
    texts, counts = [], np.zeros(len(column), np.int64)
    for first, data, offsets in text_slices(column):
        row, begins, runs, start, stop = sentence_runs(data, offsets)
        bounds = np.searchsorted(row, np.arange(len(offsets)))
        run_bounds = np.searchsorted(start, bounds)
        for i in range(len(offsets) - 1):
            a, b = bounds[i], bounds[i + 1]
            mine = slice(run_bounds[i], run_bounds[i + 1])
            own = runs[mine]
            gone = np.ones(len(own), bool)
            gone[np.unique(own, return_index=True)[1]] = False
            if repeated[first + i].is_valid:
                gone |= np.isin(own, np.array(repeated[first + i].as_py(), np.int64).view(np.uint64))
            text = data[offsets[i]:offsets[i + 1]]
            if gone.any():
                covered = np.zeros(b - a + 1, np.int64)
                np.add.at(covered, start[mine][gone] - a, 1)
                np.add.at(covered, stop[mine][gone] - a, -1)
                covered = np.cumsum(covered[:-1]) > 0
                counts[first + i] = covered.sum()
                begin = np.append(begins[a:b], offsets[i + 1]) - offsets[i]
                begin[0] = 0
                text = text[np.repeat(~covered, np.diff(begin))]
            texts.append(text.tobytes())
    return text_column(texts, column), pa.array(counts)
