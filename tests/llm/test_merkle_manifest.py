"""The Merkle manifest against a plain tree over lists; all rows are made up for the tests."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from roadlake.llm import merkle_manifest
from roadlake.llm.merkle_manifest import dataset_manifest, folded_root, leaf_digest, proof_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root, and per leaf the siblings before and after it on every level."""
    nodes, proofs, places = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for proof, p in zip(proofs, places):
            run = nodes[p // 3 * 3:p // 3 * 3 + 3]
            proof.append(("".join(run[:p % 3]), "".join(run[p % 3 + 1:])))
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        places = [p // 3 for p in places]
    return nodes[0], proofs


def expected(rows):
    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    sources = [[leaf(r) for r in group] for _, group in groupby(rows, lambda r: r[1])]
    trees = [tree(leaves) for leaves in sources]
    root, upper = tree([t[0] for t in trees])
    proofs = [(t[0], proof + up) for t, up in zip(trees, upper) for proof in t[1]]
    return sorted((leaf(r), subroot, root, tuple(proof)) for r, (subroot, proof) in zip(rows, proofs))


ROWS = [(i, ["a", "b", "é", "", None][min(i % 9, 4)], "en" if i % 4 else None, i, f"Text {i}\n") for i in range(157)]
ODD = [(3, "b", None, None, None), (3, "b", None, None, None), (3, "b", "en", 1, ""), (None, "b", "en", 1, "x"), (7, "alone", "en", 1, "long " * 9000)]


def table(spark, rows):
    columns = "doc_id long, source string, lang string, n_chars long, text string, leaf int, tree string, place string"
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], columns).repartition(5)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    found = dataset_manifest(table(spark, ROWS + ODD)).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in found) == expected(ROWS + ODD)
    assert sorted(map(repr, ((r.doc_id, r.source) for r in found))) == sorted(map(repr, (r[:2] for r in ROWS + ODD)))


def test_changed_documents_lead_to_another_root(spark):
    text = F.when(F.col("doc_id") % 3 == 0, F.lit("changed")).otherwise(F.col("text"))
    manifest = dataset_manifest(table(spark, ROWS), received=leaf_digest(text=text))
    found = manifest.select("doc_id", "proof", proof_digest(F.col("proof")).alias("digest"), "root",
                            folded_root(F.col("received"), F.col("proof")).alias("folded")).collect()
    for r in found:
        assert (r.folded == r.root) == (r.doc_id % 3 > 0)
        assert r.digest == digest("".join(s.before + s.after for s in r.proof))


def test_one_document_is_its_own_root(spark):
    row, = dataset_manifest(table(spark, ROWS[:1])).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []


def test_an_empty_table_has_no_root(spark):
    assert dataset_manifest(table(spark, [])).count() == 0
