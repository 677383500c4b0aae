"""Byte-level BPE, token counts and packing against the tokenizer libraries.  The odd texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from roadlake.llm import packing, token_counts
from roadlake.llm.byte_bpe import SPLIT_PATTERN, ByteBPE, decode_documents, encode_documents
from roadlake.llm.tokenizer_files import LibraryEncoder, read_file

RNG = random.Random(5)
SIGNS = list("abeE'stdl  \n\t.,!19éÀßÿ×́ 　\x1c中😀<|>") + ["<|endoftext|>", "'ll", " the", " of"]
TEXTS = ["".join(RNG.choices(SIGNS, k=RNG.randint(0, 60))) for _ in range(1500)] + ["a" * 3000, " " * 999, "ab" * 999]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_parts_give_the_librarys_ids(tokenizers_dir, name):
    encoder = LibraryEncoder(read_file(os.path.join(tokenizers_dir, name)))
    assert encoder.cut
    for text in TEXTS:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_byte_bpe_equals_merging_and_decodes_back(spark, table, tokenizers_dir):
    ranks = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    coder = ByteBPE(read_file(ranks))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    rows = list(enumerate(TEXTS)) + [(9999, None)]
    found = {r.doc_id: r for r in decode_documents(encode_documents(table(rows), ranks), ranks).collect()}
    for i, text in rows:
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()


def test_known_texts_are_not_encoded_again(spark, table, tokenizers_dir, tmp_path):
    path, cache = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), str(tmp_path / "cache")
    tokenizer = LibraryEncoder(read_file(path)).tokenizer
    rows = [(1, "One text."), (2, "One text."), (3, None), (4, "word " * 2000)]
    for more in ([], [(5, "A new text."), (6, "One text.")]):
        found = {r.doc_id: r for r in token_counts.count_tokens(table(rows + more), path, cache).collect()}
        for i, text in rows + more:
            n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
            assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len(text or ""), n, n > 1024)
    assert token_counts.read_cache(spark, cache).count() == 4


def test_texts_that_share_an_id_are_all_counted(table, tokenizers_dir, tmp_path):
    rows = [(1, "One text."), (2, "One text."), (2, "Another, longer text.")]
    counts = token_counts.count_tokens(table(rows), os.path.join(tokenizers_dir, "byte_bpe_50k.json"), str(tmp_path / "cache"))
    assert sorted((r.doc_id, r.n_bytes) for r in counts.collect()) == [(1, 9), (2, 9), (2, 21)]


def test_packed_pieces_hold_every_id_once_without_padding(table, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    encoder = LibraryEncoder(read_file(path))
    rows = [(i, " ".join(RNG.choices(["road", "weather", "Été", "x1"], k=RNG.randint(0, 900)))) for i in range(200)]
    rows += [(500, None), (501, "lane " * 9000)]
    pieces = packing.pack_documents(table(rows), path).collect()
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        assert (len(p.ids), zlib.crc32(p.ids)) == (4 * p.length, p.ids_crc32)
        documents[p.doc_id][p.start] = p
        sequences[p.sequence_id][p.offset] = p.length
    for i, text in rows:
        ids = b"".join(bytes(p.ids) for _, p in sorted(documents[i].items()))
        assert ids == encoder.encode(text or "") + np.array([1], "<u4").tobytes()
    for pieces_at in sequences.values():
        total = 0
        for offset, length in sorted(pieces_at.items()):
            assert offset == total
            total += length
        assert total <= 2048 and total & (total - 1) == 0
