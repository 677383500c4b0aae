"""A Merkle manifest of a table of documents: one digest for all, and a short proof for every row.

The rows of every source form a tree of their own, and the roots of these trees
one more.  A tree is cut into aligned blocks, each hashed by one task.  The
blocks then exchange their roots like a butterfly: in every round the blocks in
the same place of neighbouring subtrees meet, and each of them hashes the common
parent itself.  After the last round every block holds the root and its own path
to it, so nothing has to be handed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.operators.sequence import running_sums
from roadlake.sources.tables import stored

FANOUT = 3
BLOCK_LEVELS = 7  # a block holds up to FANOUT ** BLOCK_LEVELS leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's FIELDS; ``changed`` gives other values for some of them."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[field(changed.get(name, F.col(name))) for name in FIELDS]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _siblings(nodes: Column, place: Column) -> Column:
    """The digests before and after node ``place`` (from 0) in its run of FANOUT nodes."""
    inside = place % FANOUT
    return F.struct(_joined(F.slice(nodes, place - inside + 1, inside)).alias("before"),
                    _joined(F.slice(nodes, place + 2, FANOUT - 1 - inside)).alias("after"))


def _levels(leaves: Column, block: Column) -> Column:
    """All levels of a block, leaves first.  A lone block ends at its root, others at the height of a full block."""
    def parents(nodes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT)),
                           lambda i: F.sha2(_joined(F.slice(nodes, i, FANOUT)), 256))

    def grow(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when((F.size(top) > 1) | (block > 0), F.concat(levels, F.array(parents(top)))).otherwise(levels)

    return F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(leaves), grow)


def _blocks(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Cut the leaves of every tree, in ``order``, into blocks: tree, block, rows."""
    dealt = stored(leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "merkle-leaves")
    placed = running_sums(dealt, "tree", [F.col(c) for c in order], F.col("part"), {"place": F.lit(1)})
    block = F.floor((F.col("place") - 1) / FANOUT ** BLOCK_LEVELS)
    row = F.struct("place", *[c for c in leaves.columns if c != "tree"])
    return stored(placed.groupBy("tree", block.alias("block")).agg(F.sort_array(F.collect_list(row)).alias("rows")),
                  "merkle-blocks")


def _exchange(nodes: DataFrame, width: int) -> DataFrame:
    """One round: blocks learn the roots beside their subtree of ``width`` blocks and hash the parent.

    The last subtree of a tree may hold fewer blocks.  Each then takes several
    places, so that every block of its neighbours has a partner.
    """
    subtree, inside = F.floor(F.col("block") / width), F.col("block") % width
    members = F.least(F.lit(width).cast("long"), F.col("blocks") - subtree * width)
    seats = nodes.withColumn("seat", F.explode(F.sequence(inside, F.lit(width - 1).cast("long"), members)))
    # At most FANOUT rows meet in a group.
    groups = seats.groupBy("tree", F.floor(subtree / FANOUT).alias("parent"), "seat").agg(
        F.sort_array(F.collect_list(F.struct(subtree.alias("subtree"), "root"))).alias("run"),
        F.collect_list(F.when(F.col("seat") == inside, F.struct(*nodes.columns))).alias("own"))
    met = groups.select(F.col("run.root").alias("run"), F.inline("own"))
    grows = F.col("blocks") > width
    return met.select(
        "tree", "block", "blocks", F.when(grows, F.sha2(_joined(F.col("run")), 256)).otherwise(F.col("root")).alias("root"),
        F.when(grows, F.concat("above", F.array(_siblings(F.col("run"), (subtree % FANOUT).cast("int")))))
        .otherwise(F.col("above")).alias("above"))


def _tops(blocks: DataFrame) -> DataFrame:
    """For every block the root of its tree and the siblings above the block: tree, block, root, above."""
    root = F.element_at(_levels(F.col("rows.leaf"), F.col("block")), -1)[0]
    roots = stored(blocks.select("tree", "block", root.alias("root"),
                                 F.array().cast("array<struct<before:string,after:string>>").alias("above")), "merkle-roots")
    counts = roots.groupBy("tree").agg((F.max("block") + 1).alias("blocks"))
    nodes, width, most = roots.join(counts, "tree"), 1, counts.agg(F.max("blocks")).first()[0] or 0
    while width < most:
        nodes, width = _exchange(nodes, width), width * FANOUT
    return stored(nodes.drop("blocks"), "merkle-tops")


def _proven(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """The rows of all blocks with ``proof``, their siblings up to the top, and the other columns of ``tops``."""
    found = [c for c in tops.columns if c not in ("tree", "block", "above")]
    levels = blocks.withColumn("levels", _levels(F.col("rows.leaf"), F.col("block")))

    def proof(place: Column) -> Column:
        inside = F.slice("levels", 1, F.size("levels") - 1)
        return F.concat(F.transform(inside, lambda nodes, level: _siblings(
            nodes, F.floor(place / F.pow(F.lit(FANOUT), level)).cast("int"))), F.col("above"))

    rows = F.transform("rows", lambda row, place: F.struct(row.alias("row"), proof(place).alias("proof")))
    return (levels.join(tops, ["tree", "block"]).select("tree", *found, F.inline(rows))
            .select("tree", "row.*", "proof", *found).drop("place"))


def dataset_manifest(docs: DataFrame, **keep: Column) -> DataFrame:
    """Every document's leaf digest and its proof against one root for the whole table.

    ``docs`` has the columns FIELDS; others are ignored.  Returns doc_id, source,
    leaf, proof (one struct of the digests before and after per level, from the
    leaf up), subroot (of the source), root, and the columns of ``docs`` given as
    ``keep``.  Leaves ascend by doc_id, null first; rows that share one follow
    their digests, so repeated rows each have a leaf and the root does not depend
    on the order of the table.  A null source is a source of its own and comes
    first.  An empty table has no rows and no root.
    """
    # Trees are named by text that is never null and sorts like the source.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    blocks = _blocks(docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("leaf"),
                                 *[c.alias(name) for name, c in keep.items()]), ["doc_id", "leaf"])
    tops = _tops(blocks)
    sources = _blocks(tops.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                                     F.col("root").alias("leaf")), ["name"])
    upper = _proven(sources, _tops(sources)).select(F.col("name").alias("tree"), "root", F.col("proof").alias("upper"))
    tops = tops.withColumnRenamed("root", "subroot").join(upper, "tree").select(
        "tree", "block", "subroot", "root", F.concat("above", "upper").alias("above"))
    name = F.when(F.col("tree") != "", F.substring("tree", 2, 2 ** 31 - 1))
    return _proven(blocks, tops).select("doc_id", name.alias("source"), "leaf", "proof", "subroot", "root", *keep)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; a changed document gives another one than the manifest's."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(_joined(F.transform(proof, lambda level: F.concat(level.before, level.after))), 256)
