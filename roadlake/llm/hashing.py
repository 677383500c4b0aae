"""Hashing the words and lines of whole Arrow batches at once.

Texts arrive as Arrow columns.  All functions work on the UTF-8 bytes of many
rows together, so the cost per word is a few numpy operations instead of
Python objects.  Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # of all polynomial hashes

_BYTES = np.arange(256, dtype=np.uint64)
_IS_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_VALUE = np.where(_IS_SPACE, 0, _BYTES + 1).astype(np.uint64)
_LOWER_VALUE = _VALUE.copy()
_LOWER_VALUE[65:91] = _VALUE[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _weights(n: int, known: list[np.ndarray] = []) -> np.ndarray:
    """``n`` or more fixed pseudo-random odd multipliers, one per position; only a table of bounded size is kept."""
    if not known or n > len(known[0]):
        steps = np.arange(1, max(n, SLICE_BYTES // 8) + 1, dtype=np.uint64)
        found = mix(steps * np.uint64(_BASE)) | np.uint64(1)
        if known:
            return found
        known.append(found[:SLICE_BYTES // 8])
        return found
    return known[0]


def row_slices(batch: pa.RecordBatch, at: int, slice_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts (column ``at``) have about ``slice_bytes``, so that less is copied at once."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy())
    row = 0
    while row < len(sizes):
        stop = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + slice_bytes, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``slice_bytes``: (first row, bytes, row offsets).

    A null counts as an empty text.  A single longer text is a run of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per run of ``values``; run i reaches from ``starts[i]`` to the next start.  Zeros do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = values[starts[0]:]
    begins = starts - starts[0]
    position = np.arange(len(values)) - np.repeat(begins, np.diff(begins, append=len(values)))
    weights = _weights(int(position.max()) + 1)
    return mix(np.add.reduceat(values * weights[position], begins))


def _powers(base: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """The first powers of an odd number modulo 2 ** 64, enough for one slice."""
    if base not in known:
        powers = np.full(SLICE_BYTES + 1, base, np.uint64)
        powers[0] = 1
        known[base] = np.cumprod(powers)
    return known[base]


def byte_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash per run of bytes, as ``run_hashes`` but faster; ``values`` has the number that each byte stands for.

    The hash is a polynomial in a fixed base.  Its powers count from the start of
    a slice, so the sum of a run is divided by the power at which it starts.  A
    text longer than a slice is summed in several, which takes no more memory.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(starts), np.uint64)
    for at in range(int(starts[0]), len(data), SLICE_BYTES):
        part = values[data[at:at + SLICE_BYTES]]
        first, last = np.searchsorted(starts, [at, at + len(part)])
        begins = starts[first:last] - at
        if not len(begins) or begins[0]:
            # The run before goes on in this slice.
            begins, first = np.append(0, begins), first - 1
        found = np.add.reduceat(part * _powers(_BASE)[:len(part)], begins) * _powers(pow(_BASE, -1, 1 << 64))[begins]
        found[:1] *= np.uint64(pow(_BASE, at - int(starts[first]), 1 << 64))
        sums[first:last] += found
    return mix(sums)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of a slice start; a word is a run of bytes other than ASCII white space."""
    if not len(data):
        return np.zeros(0, np.int64)
    space = _IS_SPACE[data]
    begins = np.ones(len(data), bool)
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins & ~space)


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> np.ndarray:
    """One hash per word, optionally with A-Z read as a-z."""
    return byte_hashes(data, starts, _LOWER_VALUE if lower else _VALUE)


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Each row's distinct hashes of ``n`` consecutive lower-cased words, ascending.

    A row with fewer words has one hash of its whole sequence; without words it has none.
    """
    starts = word_starts(data, offsets)
    words = word_hashes(data, starts, lower=True)
    first = np.searchsorted(starts, offsets)
    weights = _weights(2 * n)
    size = max(0, len(words) - n + 1)
    grams = mix(sum((words[i:i + size] * weights[i] for i in range(n)), np.zeros(size, np.uint64)))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n:
            sets.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            sets.append(mix(np.sum(words[a:b] * weights[n:n + b - a], keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def lists_column(values: list[np.ndarray], dtype=np.int64) -> pa.ListArray:
    """An Arrow list column of the given arrays."""
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, dtype)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(dtype) if flat.dtype.itemsize == np.dtype(dtype).itemsize else flat.astype(dtype)))


def text_column(texts: list[bytes], like: pa.Array) -> pa.Array:
    """An Arrow text column of UTF-8 bytes, null where ``like`` is null."""
    column = pa.array(texts, pa.binary()).cast(pa.string())
    return pc.if_else(like.is_null(), pa.scalar(None, pa.string()), column) if like.null_count else column
