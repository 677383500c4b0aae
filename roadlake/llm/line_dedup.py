"""Removing multi-line passages that repeat across documents.

Every pair of neighbouring lines is compared, wherever it stands, so a shared
passage of two or more lines is found whole, whatever surrounds it.  Where
several documents contain a pair, it stays in the document with the smallest id,
and its lines go from all others; repeated within one document, its first copy
stays.  Blank lines make no pair of their own: they belong to the line before them.

Lines that go together must hold MIN_SIGNS bytes of text.  So program code keeps
its closing brackets and other short lines that are the same everywhere.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.hashing import byte_hashes, mix, text_column, text_slices
from roadlake.llm.repeats import KeyFilter, cut_texts, shared_keys
from roadlake.sources.tables import stored

MIN_SIGNS = 64

_LINE_VALUE = (np.arange(256) + 1).astype(np.uint64)
_LINE_VALUE[10] = 0
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def line_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The filled lines of a slice of texts, each with the blank lines after it, and the pairs they start.

    Row, first byte, number of lines, hash of the pair, and the byte where its
    second line ends; 0 if no other filled line follows in the text.
    """
    if not len(data):
        return (*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    breaks = np.flatnonzero(data == 10) + 1
    begins = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks[breaks < len(data)])
    lines = byte_hashes(data, begins, _LINE_VALUE)
    row = np.searchsorted(offsets, begins, "right") - 1
    filled = np.flatnonzero(np.logical_or.reduceat(~_IS_SPACE[data], begins))
    following = np.append(filled[1:], len(lines))[:len(filled)]
    until = np.minimum(following, np.searchsorted(row, row[filled], "right"))
    paired = np.flatnonzero((until == following) & (following < len(lines)))
    paired = paired[row[filled[paired]] == row[following[paired]]]
    keys, stop = np.zeros(len(filled), np.uint64), np.zeros(len(filled), np.int64)
    first, second = filled[paired], following[paired]
    keys[paired] = mix(lines[first] * np.uint64(0x9E3779B97F4A7C15) + lines[second] + (second - first).astype(np.uint64))
    stop[paired] = np.append(begins, len(data))[second + 1]
    return row[filled], begins[filled], until - filled, keys, stop


def _digest(pair: np.ndarray) -> bytes:
    return blake2b(pair.tobytes().rstrip(b"\n"), digest_size=16).digest()


def remove_repeated_lines(docs: DataFrame, removed_column: str = "n_removed_lines") -> DataFrame:
    """Remove repeated passages of two or more lines from ``text``; all columns and rows stay.

    Adds ``removed_column``, the number of lines removed, in place of any column of that name.  A null text stays
    null, and a text may end up empty.  Rows without doc_id keep their lines
    unless they repeat within the row.  Rows that share a doc_id count as one
    document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")

    def keys(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                row, _, _, key, stop = line_pairs(data, offsets)
                ids = batch.column(0).take(pa.array(row[stop > 0] + first))
                yield pa.RecordBatch.from_arrays([pa.array(key[stop > 0].view(np.int64)), ids], ["key", "doc_id"])

    shared = stored(shared_keys(texts.mapInArrow(keys, "key long, doc_id long")), "line-pairs")
    maybe = KeyFilter(shared)

    def candidates(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                row, start, _, key, stop = line_pairs(data, offsets)
                hit = np.flatnonzero((stop > 0) & maybe.passes(key))
                digests = [_digest(data[a:b]) for a, b in zip(start[hit].tolist(), stop[hit].tolist())]
                ids = batch.column(0).take(pa.array(row[hit] + first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[hit].view(np.int64)), ids, pa.array(digests, pa.binary())], ["key", "doc_id", "digest"])

    found = stored(texts.mapInArrow(candidates, "key long, doc_id long, digest binary"), "line-candidates")
    # Grouping and joining by a cryptographic digest too makes equal hashes of different lines harmless.
    firsts = found.groupBy("key", "digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = found.join(firsts.where("first_id < last_id"), ["key", "digest"]).where("doc_id > first_id")
    return cut_texts(docs, repeated, _cut, removed_column)


def _cut(column: pa.Array, repeated: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The texts without the lines of listed pairs and of later copies of a pair within the same text."""
    texts, counts = [], np.zeros(len(column), np.int64)
    for first, data, offsets in text_slices(column):
        row, begins, lines, keys, stop = line_pairs(data, offsets)
        bounds = np.searchsorted(row, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            a, b, gone = bounds[i], bounds[i + 1], repeated[first + i].as_py()
            text = data[offsets[i]:offsets[i + 1]]
            own = keys[a:b - 1].view(np.int64).tolist() if b > a else []
            if gone or len(own) > len(set(own)):
                signs = np.add.reduceat(~_IS_SPACE[text], begins[a:b] - offsets[i])
                gone, firsts, covered = set(gone or ()), {}, np.zeros(b - a, bool)
                for j, key in enumerate(own, a):
                    k = firsts.setdefault(key, j)
                    # A copy that overlaps the first one would take lines from it.
                    if (key in gone or j > k + 1) and (j == k or _same(data, begins, stop, j, k)):
                        covered[j - a:j - a + 2] = True
                edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                for start, end in edges.reshape(-1, 2):
                    covered[start:end] = signs[start:end].sum() >= MIN_SIGNS
                counts[first + i] = lines[a:b][covered].sum()
                ends = np.append(begins[a:b], offsets[i + 1])
                text = text[np.repeat(np.append(True, ~covered), np.diff(ends, prepend=offsets[i]))]
            texts.append(text.tobytes())
    return text_column(texts, column), pa.array(counts)


def _same(data: np.ndarray, begins: np.ndarray, stop: np.ndarray, j: int, k: int) -> bool:
    """Whether two pairs hold the same bytes but for a line break at the end."""
    return data[begins[j]:stop[j]].tobytes().rstrip(b"\n") == data[begins[k]:stop[k]].tobytes().rstrip(b"\n")
