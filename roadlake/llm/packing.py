"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Documents are cut into full windows; what is left of each is placed online.
``levels[h]`` counts the open windows filled up to h tokens.  A remainder goes
to the level that keeps the sum of squared counts smallest, which keeps open
windows spread over all levels, so that later remainders find an exact fit.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.tokenizer_files import open_encoder, read_file

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


class SumOfSquares:
    """Open windows of one task, found by fill level.  Levels 0 and ``size`` stand for no window and a full one."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.windows = defaultdict(list)
        # At most as many windows stay open as there are levels, so memory is bounded.
        self.most = size
        self.open = 0

    def place(self, length: int) -> int:
        """The fill level at which a remainder of ``length`` < size tokens goes: 0 opens a window."""
        n, top = self.levels, self.size - length
        # Change of the sum of squares when a window moves from level h to level h + length.
        change = 2 * (n[length:self.size + 1] - n[:top + 1]) + 2
        change[0] = 2 * n[length] + 1
        change[top] = 1 - 2 * n[top]
        change[1:][n[1:top + 1] == 0] = np.iinfo(np.int64).max
        if self.open >= self.most and (n[1:top + 1] > 0).any():
            change[0] = np.iinfo(np.int64).max
        return int(np.argmin(change))

    def add(self, piece: tuple, length: int) -> list[tuple] | None:
        """Place a piece; returns the window's pieces if that filled it."""
        level = self.place(length)
        window = []
        if level:
            window = self.windows[level].pop()
            self.levels[level] -= 1
            self.open -= 1
        window.append(piece)
        if level + length == self.size:
            return window
        self.windows[level + length].append(window)
        self.levels[level + length] += 1
        self.open += 1
        return None

    def rest(self) -> list[tuple]:
        """The pieces of all windows still open, fullest window first."""
        return [piece for level in sorted(self.windows, reverse=True) for window in self.windows[level] for piece in window]


def _final_lengths(total: int, size: int) -> list[int]:
    """Lengths of the last sequences: full ones, then powers of two, which need no padding."""
    lengths = [size] * (total // size)
    return lengths + [1 << bit for bit in reversed(range(size.bit_length())) if (total % size) >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens (a power of two) without padding.

    ``docs`` has doc_id and text; other columns are ignored.  A document's ids
    are those of the tokenizer file at path ``tokenizer``, then ``end_id``; a
    null text counts as empty and gives that one id.  Returns a row per piece:
    doc_id, start (ids of the document before it), length, ids_crc32 (over
    little-endian 32-bit ids), doc_tokens, sequence_id, offset and the ids.
    Rows that are repeated are packed again each time; an empty table gives no
    rows.

    Every task packs its own rows, so there is no shuffle.  When a task's rows
    end, the windows still open are poured together and cut into full
    sequences, and the last one into sequences whose lengths are powers of two.
    """
    content = read_file(tokenizer)
    digest, shared = hashlib.sha256(content).hexdigest(), docs.sparkSession.sparkContext.broadcast(content)

    def pack(batches):
        encoder, open_windows = open_encoder(tokenizer, digest, shared), SumOfSquares(size)
        sequence = TaskContext.get().partitionId() << 40
        rows = []

        def close(window):
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, tokens in window:
                rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, sequence, offset, ids))
                offset += len(ids) // 4
            sequence += 1

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + np.array([end_id], "<u4").tobytes()
                tokens = len(ids) // 4
                full = tokens - tokens % size
                for start in range(0, full, size):
                    close([(doc_id, start, ids[4 * start:4 * (start + size)], tokens)])
                if tokens > full:
                    window = open_windows.add((doc_id, full, ids[4 * full:], tokens), tokens - full)
                    if window:
                        close(window)
                if len(rows) >= 2000:
                    yield _batch(rows)
                    rows.clear()
        encoder.forget()
        rest = open_windows.rest()
        lengths = _final_lengths(sum(len(p[2]) for p in rest) // 4, size)
        pieces = iter(rest)
        piece = next(pieces, None)
        for length in lengths:
            window = []
            while length:
                doc_id, start, ids, tokens = piece
                taken = min(length, len(ids) // 4)
                window.append((doc_id, start, ids[:4 * taken], tokens))
                length -= taken
                piece = (doc_id, start + taken, ids[4 * taken:], tokens) if len(ids) > 4 * taken else next(pieces, None)
            close(window)
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(columns[7], pa.binary())],
                                      names)
