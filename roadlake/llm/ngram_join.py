"""Joining near-duplicate documents by the Jaccard similarity of their word n-grams.

1.  Every set gets band keys: each joins the least of several hash orders of its
    n-grams.  Sets as similar as asked for share a key with a probability of all
    but 1e-9, the same order as that of a hash collision; sets that only have a
    passage in common hardly ever do.
2.  Documents that share a key, directly or through others, form a block; most
    documents are in none and are done.
3.  The sets of each block go into a prefix tree that finds all similar ones.
    A large block is split into parts that meet pairwise, so no task holds more
    than a fixed number of n-grams.

Documents with equal sets count once throughout, and similarities are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.hashing import lists_column, mix, ngram_sets, text_slices
from roadlake.llm.prefix_tree import similar_groups
from roadlake.llm.repeats import shared_keys, split_by_id
from roadlake.operators.components import connected_components
from roadlake.sources.tables import stored

BAND_ORDERS = 5
MISSED = 1e-9
TASK_NGRAMS = 1 << 22


def band_keys(grams: np.ndarray, bands: int) -> np.ndarray:
    """Keys of a set of n-gram hashes: each combines the least n-grams of BAND_ORDERS random orders."""
    orders = mix(np.arange(1, 2 * bands * BAND_ORDERS + 1, dtype=np.uint64))
    flip, spread = orders[::2], orders[1::2] | np.uint64(1)
    least = np.full(len(flip), 0xFFFFFFFFFFFFFFFF, np.uint64)
    for i in range(0, len(grams), 1024):
        np.minimum(least, ((grams[i:i + 1024, None] ^ flip) * spread).min(axis=0), out=least)
    weights = mix(np.arange(bands * BAND_ORDERS, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
    return mix((mix(least) * weights).reshape(bands, BAND_ORDERS).sum(axis=1, dtype=np.uint64))


def _signatures(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document the set's size, digest (two numbers) and band keys."""
    bands = int(np.ceil(np.log(MISSED) / np.log(1 - (percent / 100) ** BAND_ORDERS))) if percent < 100 else 1

    def sign(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                sets = ngram_sets(data, offsets, n)
                digests = [np.array([np.sum(mix(s ^ np.uint64(k))) for s in sets], np.uint64).view(np.int64) for k in (1, 2)]
                keys = [band_keys(s, bands) if len(s) else s for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     *map(pa.array, digests), lists_column(keys)], ["doc_id", "size", "d1", "d2", "keys"])

    return texts.mapInArrow(sign, "doc_id long, size long, d1 long, d2 long, keys array<long>")


def _similar_in_blocks(texts: DataFrame, blocks: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each block (doc_id, block, size)."""
    sizes = blocks.groupBy("block").agg(F.ceil(F.sum("size") / TASK_NGRAMS * 2).alias("parts"))
    sizes = sizes.withColumn("parts", F.when(F.col("parts") > 2, F.col("parts")).otherwise(1))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("own")
    # A document meets its own part of the block in every pair of parts, and each other part in one.
    parts = (blocks.join(sizes, "block").select("doc_id", "block", "parts", own)
             .select("doc_id", "block", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "parts")
             .where("own <> other or parts = 1")
             .select("doc_id", "block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    meetings = parts.groupBy("doc_id").agg(F.collect_list(F.struct("block", "low", "high")).alias("meetings"))

    def sets(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                found = ngram_sets(data, offsets, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)), batch.column(2).slice(first, len(found)), lists_column(found)],
                    ["doc_id", "meetings", "grams"])

    met, _ = split_by_id(texts, blocks)
    members = (met.join(meetings.hint("merge"), "doc_id").select("doc_id", "text", "meetings")
               .mapInArrow(sets, "doc_id long, meetings array<struct<block:long,low:long,high:long>>, grams array<long>")
               .select("doc_id", "grams", F.explode("meetings").alias("m")).select("doc_id", "grams", "m.*"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        grams = table["grams"].combine_chunks()
        sets = np.split(grams.flatten().to_numpy(), np.cumsum(grams.value_lengths().to_numpy())[:-1])
        first = ids[similar_groups(sets, percent)]
        return pa.table({"a": ids[first != ids], "b": first[first != ids]})

    return members.groupBy("block", "low", "high").applyInArrow(link, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of at least ``percent``, transitively.

    ``docs`` has doc_id (unique) and text; other columns are ignored.  Words are
    runs of anything but ASCII white space, with A-Z read as a-z.  A text with
    fewer than ``words`` words has its whole sequence as one n-gram; a null text
    or one without words is linked with nothing.  Rows without doc_id are left
    out.  Returns doc_id, n_shingles (set size) and component_id (the smallest
    doc_id of the group).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    signed = stored(_signatures(texts, words, percent), "ngram-signatures")
    equal = signed.where("size > 0").groupBy("d1", "d2").agg(F.min("doc_id").alias("same_id"))
    classes = stored(signed.select("doc_id", "size", "d1", "d2").join(equal, ["d1", "d2"], "left")
                     .select("doc_id", "size", F.coalesce("same_id", "doc_id").alias("same_id")), "ngram-classes")
    copies = classes.where("doc_id <> same_id").select("doc_id")

    postings = signed.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("keys").alias("key"))
    edges = postings.join(stored(shared_keys(postings), "ngram-keys"), "key").where("doc_id > first_id")
    blocks = connected_components(edges.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")), "ngram-blocks")
    blocks = stored(blocks.select(F.col("vertex").alias("doc_id"), F.col("component").alias("block"))
                    .join(classes.select("doc_id", "size"), "doc_id"), "ngram-blocks")

    groups = connected_components(_similar_in_blocks(texts, blocks, words, percent), "ngram-groups")
    return (classes.join(groups.withColumnRenamed("vertex", "same_id"), "same_id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "same_id").alias("component_id")))
