"""Fast, exact use of tokenizer files inside Spark tasks.

Most words of a corpus occur again and again, so texts are cut where no token
can cross and the ids of every part are remembered.  Parts, not texts, go
through the tokenizer library.  Files are read once by the driver and sent to
the tasks (a few megabytes, whatever the corpus size).
"""

from __future__ import annotations

import os
import re
from itertools import islice

import numpy as np

# Some 200 bytes each.
CACHED_PARTS = 600_000
KEPT_PARTS = 150_000
# Words whose pieces are remembered too are cheap to put together again.
CACHED_WORDS = 250_000

# Control characters that Python counts as white space but tokenizer patterns do not.
_UNSAFE = re.compile("[\x1c-\x1f]")
_WITH_SPACE = re.compile(r"\s*\S+|\s+")
# Words of plain signs and western European letters: one code point each, also in lower case.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+\Z")
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the non-ASCII plain letters: a visible character per byte."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    visible = {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}
    return {code: "".join(visible[b] for b in chr(code).encode()) for code in range(0xC0, 0x100)}


_BYTE_LETTERS = _byte_letters()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class _Remembered(dict):
    """Ids (as little-endian unsigned 32-bit bytes) of every part seen, by part."""

    def __init__(self, encode, most: int = CACHED_PARTS):
        self.encode, self.most = encode, most

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[part] = self.encode(part)
        return ids


class LibraryEncoder:
    """Encodes texts as the ``tokenizers`` library would, without added begin and end tokens."""

    def __init__(self, content: bytes):
        import json

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(content)
        self.special = [t["content"] for t in described.get("added_tokens") or []]
        plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) and not re.search(r"\s", t["content"])
                    for t in described.get("added_tokens") or [])
        self.cut = self._cutter(described) if plain else None
        self.parts = _Remembered(self._part, CACHED_WORDS if self.cut is str.split else CACHED_PARTS)
        self.pieces = _Remembered(self._piece)

    def _cutter(self, described: dict):
        """How to cut a text so that no token crosses a cut, or None if that is not known."""
        before, normal = described.get("pre_tokenizer") or {}, described.get("normalizer")
        if before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space"):
            self.lower_words = False
            return _WITH_SPACE.findall if normal is None else None
        steps = [s.get("type") for s in (normal or {}).get("normalizers", [])]
        first = (before.get("pretokenizers") or [{}])[0]
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        if (steps == ["NFC", "Replace", "Lowercase"] and first.get("pattern") == {"Regex": pattern}
                and first.get("invert")):
            self.lower_words = True
            return str.split
        return None

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(piece.translate(_BYTE_LETTERS))], "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        """A word: plain signs go to the merge table piece by piece, all else through the library."""
        if self.lower_words and _PLAIN.match(part) and not any(s in part for s in self.special):
            return b"".join(map(self.pieces.__getitem__, _PLAIN_PIECES.findall(part.lower())))
        return self._library(part)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if self.cut is None or _UNSAFE.search(text):
            return self._library(text)
        return b"".join(map(self.parts.__getitem__, self.cut(text)))

    def forget(self) -> None:
        """Keep only the parts met first, mostly common words, after a task: idle workers share the memory with those at work."""
        for remembered in (self.parts, self.pieces):
            common = dict(islice(remembered.items(), KEPT_PARTS))
            remembered.clear()
            remembered.update(common)


class SentencePieceEncoder:
    """Encodes texts as the ``sentencepiece`` library would."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=content)

    def encode(self, text: str) -> bytes:
        return np.array(self.processor.encode(text), "<u4").tobytes()

    def forget(self) -> None:
        """Nothing is remembered."""


_OPEN: dict = {}


def open_encoder(name: str, digest: str, content):
    """This process's encoder for a broadcast file; a worker builds it once for all of its tasks."""
    if digest not in _OPEN:
        _OPEN.clear()
        _OPEN[digest] = (SentencePieceEncoder if name.endswith(".model") else LibraryEncoder)(content.value)
    return _OPEN[digest]
