"""Finding keys that several documents share, without moving the keys of all others twice."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.hashing import row_slices
from roadlake.sources.tables import stored

FILTER_BITS = 1 << 25


def shared_keys(keys: DataFrame) -> DataFrame:
    """Keys (key, doc_id: long) met in more than one document, with the smallest doc_id that has each: key, first_id.

    Counts are combined before the shuffle, so a key that a third of all rows
    have costs no more than any other.
    """
    groups = keys.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return groups.where("first_id < last_id").select("key", "first_id")


class KeyFilter:
    """A fixed-size bit table over keys: never misses a member, and lets few others pass.

    It only saves shuffling.  If there are so many members that it fills up,
    more rows pass and the join behind it still gives the same result.
    """

    def __init__(self, members: DataFrame, bits: int = FILTER_BITS):
        place = F.col("key").bitwiseAND(F.lit(bits - 1))
        words = (members.groupBy(F.shiftright(place, 6).alias("word"))
                 .agg(F.bit_or(F.expr(f"shiftleft(1L, cast((key & {bits - 1}) & 63 as int))")).alias("bits")).toArrow())
        table = np.zeros(bits // 64, np.int64)
        table[words["word"].to_numpy()] = words["bits"].to_numpy()
        self.bits = bits
        self.table = members.sparkSession.sparkContext.broadcast(table)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys (unsigned 64-bit) may be members."""
        place = (keys & np.uint64(self.bits - 1)).astype(np.int64)
        return (self.table.value[place >> 6] >> (place & 63)) & 1 == 1


def split_by_id(docs: DataFrame, ids: DataFrame, change: Callable | None = None, schema=None) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two: rows whose doc_id may be among ``ids`` (doc_id), and rows whose doc_id is not.

    Only the first part needs a join, so the texts of all others stay where they are.
    ``change`` (batches to batches of ``schema``) is applied to these others in the same pass.
    """
    member = KeyFilter(ids.select(F.col("doc_id").alias("key")))
    at = docs.columns.index("doc_id")

    def part(wanted: bool) -> DataFrame:
        def rows(batches):
            for batch in batches:
                key = pc.fill_null(batch.column(at).cast(pa.int64()), 0).to_numpy().view(np.uint64)
                inside = member.passes(key) & pc.is_valid(batch.column(at)).to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array(inside == wanted))
        if change and not wanted:
            return docs.mapInArrow(lambda batches: change(rows(batches)), schema)
        return docs.mapInArrow(rows, docs.schema)

    return part(True), part(False)


def cut_texts(docs: DataFrame, keys: DataFrame, cut: Callable, removed_column: str) -> DataFrame:
    """``docs`` with every text cut by ``cut``, and ``removed_column``, in place of any column of that name.

    ``cut`` takes texts and, for each, the document's own ``keys`` (key, doc_id) as
    a list or null, and returns the new texts and the number of parts removed.
    The lists are as short as the documents themselves, however common a key is.
    """
    docs = docs.drop(removed_column)
    lists = stored(keys.groupBy("doc_id").agg(F.collect_set("key").alias("__keys")), "key-lists")
    names = [*docs.columns, removed_column]
    at, n = names.index("text"), len(docs.columns)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"`{removed_column}` long"])

    def change(batches):
        for batch in batches:
            for rows in row_slices(batch, at):
                listed = rows.column(n) if rows.num_columns > n else pa.nulls(len(rows), pa.list_(pa.int64()))
                texts, counts = cut(rows.column(at), listed)
                yield pa.RecordBatch.from_arrays([*rows.columns[:at], texts, *rows.columns[at + 1:n], counts], names)

    listed, others = split_by_id(docs, lists, change, schema)
    lists = lists.withColumnRenamed("doc_id", "__listed_id").hint("merge")
    joined = listed.join(lists, F.col("doc_id").cast("long") == F.col("__listed_id"), "left").select(*docs.columns, "__keys")
    return joined.mapInArrow(change, schema).union(others)
