"""Byte-level BPE encoding without merging, and decoding.

A token sequence is what BPE merging gives exactly when every two adjacent
tokens are compatible: merging their bytes would leave the border between them
alone.  So a word is encoded from left to right with the longest token that
fits its predecessor, going back to shorter ones where the word cannot be
completed.  Tokens are found by an Aho-Corasick automaton over bytes mapped to
Latin-1 characters, and compatible pairs are remembered, which makes the time
linear in the text.
"""

from __future__ import annotations

import base64
import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.tokenizer_files import read_file

# The split pattern that belongs to the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Most words, and most pairs of tokens, that a worker remembers: about 60 MB each.
REMEMBERED = 300_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file (lines of base64 token and rank) with their ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class ByteBPE(dict):
    """Encoder for one rank file.

    As a dict it remembers the ids of every word met, as little-endian bytes.
    """

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(content)
        self.find = regex.compile(pattern).findall
        self.halves = {rank: self._halves(token) for token, rank in self.ranks.items() if len(token) > 1}
        self.merged = {pair: rank for rank, pair in self.halves.items() if pair}
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()

    def _halves(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``: merge its bytes by rank until two parts are left."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def compatible(self, left: int, right: int) -> bool:
        """Would merging the bytes of both tokens keep the border between them?

        Undo the merges on both sides of the border, latest first.  If at some
        point the two tokens at the border could have merged before the merge
        just undone took place, BPE would have crossed the border.
        """
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            known = self.fits[left, right] = self._compatible(left, right)
        return known

    def _compatible(self, left: int, right: int) -> bool:
        # A merge on the left of equal rank comes first, one on the right comes later.
        bound = 1 << 62
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < bound:
                return False
            inner_left, inner_right = self.halves.get(left), self.halves.get(right)
            if inner_left is None and inner_right is None:
                return True
            if inner_right is None or inner_left is not None and left > right:
                bound, left = left, inner_left[1]
            else:
                bound, right = right + 1, inner_right[0]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = np.array(self.encode_word(word.encode()), "<u4").tobytes()
        return ids

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if word in self.ranks:
            return [self.ranks[word]]
        starting: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, (length, rank) in self.automaton.iter(word.decode("latin-1")):
            starting[end - length + 1].append((length, rank))
        # The automaton reports matches by their end, so the tokens of one start come shortest first.
        # untried[i]: tokens still to try at the place where the i-th chosen token starts.
        ids, at, dead = [], 0, bytearray(len(word) + 1)
        untried = [starting[0].copy()]
        places = [0]
        while at < len(word):
            options = untried[-1]
            while options:
                length, rank = options.pop()
                if not dead[at + length] and (not ids or self.compatible(ids[-1], rank)):
                    ids.append(rank)
                    at += length
                    places.append(at)
                    untried.append(starting[at].copy() if at < len(word) else [])
                    break
            else:
                # Any prefix has one valid encoding, so a place that led nowhere stays closed.
                dead[at] = 1
                untried.pop()
                places.pop()
                ids.pop()
                at = places[-1]
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.__getitem__, self.find(text)))


_OPEN: dict[str, ByteBPE] = {}


def _coder(digest: str, content, pattern: str) -> ByteBPE:
    key = digest + pattern
    if key not in _OPEN:
        _OPEN.clear()
        _OPEN[key] = ByteBPE(content.value, pattern)
    return _OPEN[key]


def encode_documents(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every document: doc_id, ids (binary, little-endian unsigned 32-bit).

    ``docs`` has doc_id and text; other columns are ignored.  A null text counts
    as empty and gives no ids.  ``ranks`` is the path of the rank file.
    """
    content = read_file(ranks)
    digest, shared = hashlib.sha256(content).hexdigest(), docs.sparkSession.sparkContext.broadcast(content)

    def encode(batches):
        coder = _coder(digest, shared, pattern)
        for batch in batches:
            ids = [coder.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])
        # Idle workers share the memory with those at work.
        coder.clear()
        coder.fits.clear()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Decode the ids of every document and keep them: doc_id, ids, decoded (binary).  Null ids decode to nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_file(ranks))

    def decode(batches):
        token = {rank: token for token, rank in read_ranks(shared.value).items()}.__getitem__
        for batch in batches:
            decoded = [b"".join(map(token, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
