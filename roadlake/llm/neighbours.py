"""Exact nearest neighbours by inner product.

Index and queries meet in blocks.  One matrix product gives the scores of a
block, and what may be among the best is scored again row by row, so that equal
vectors get exactly equal scores.  No vector is skipped, so dense groups and
copies cannot hide a neighbour.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDEX_BLOCK = 16_000
QUERY_BLOCK = 2_000
SCORED_AT_ONCE = 128  # queries in one matrix product, which bounds its memory


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector of doubles) without null, zero and non-finite vectors and those with such components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0)))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as one row each."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def first_copies(ids: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """The rows that have one of the ``n`` smallest ids of their vector; all other copies lose every tie."""
    whole = np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
    copies = np.unique(whole, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, copies))
    new_vector = np.diff(copies[order], prepend=-1) != 0
    nth_id = np.cumsum(new_vector | (np.diff(ids[order], prepend=ids[order[0]]) != 0))
    return np.sort(order[nth_id - np.maximum.accumulate(np.where(new_vector, nth_id, 0)) < n])


def search_block(ids, vectors, query_ids, queries, k) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest vectors of one block for each query: query id, vector id, inner product."""
    # One more than asked for, as a query's own id does not count.
    kept = first_copies(ids, vectors, k + 1)
    ids, vectors = ids[kept], vectors[kept]
    longest = np.linalg.norm(vectors, axis=1).max()
    found = []
    for at in range(0, len(queries), SCORED_AT_ONCE):
        some, some_ids = queries[at:at + SCORED_AT_ONCE], query_ids[at:at + SCORED_AT_ONCE]
        scores = some @ vectors.T
        others = ids != some_ids[:, None]
        scores[~others] = -np.inf
        least = np.full(len(some), -np.inf)
        if len(ids) > k:
            # The matrix product may round otherwise than the sum below.
            rounding = 4 * vectors.shape[1] * np.finfo(float).eps * longest * np.linalg.norm(some, axis=1)
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k] - rounding
        for query_id, query, near in zip(some_ids, some, others & ~(scores < least[:, None])):
            near = np.flatnonzero(near)
            score = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), query_id), ids[near][best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` by inner product: query_id, rank, vec_id, score.

    Both have vec_id and embedding; other columns are ignored.  A vector is no
    neighbour of a query with its own id.  Null and zero vectors, those with
    null or non-finite components and those of another length than most take
    no part.  Ranks count from 1, ties go to the smaller vec_id, and a query
    with fewer candidates gets them all.

    Every vector of the index is compared, so use it to measure what a faster index finds.
    """
    return search_in_blocks(*comparable_vectors(vectors, queries), k, lambda index, asked: search_block(
        index["vec_id"].to_numpy(), matrix(index["vector"]), asked["vec_id"].to_numpy(), matrix(asked["vector"]), k))


def comparable_vectors(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable rows of both whose vectors are as long as most of ``vectors``."""
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n = F.lit(length["n"] if length else 0)
    return vectors.where(F.size("vector") == n), queries.where(F.size("vector") == n)


def search_in_blocks(vectors: DataFrame, queries: DataFrame, k: int, search: Callable) -> DataFrame:
    """The best ``k`` of what ``search`` finds in every block: query_id, rank, vec_id, score.

    Index and queries are cut into blocks of bounded size, and every block of
    queries visits every block of the index.  ``search`` takes both blocks as
    Arrow tables and returns query ids, vector ids and scores.
    """
    blocks, query_blocks = vectors.count() // INDEX_BLOCK + 1, queries.count() // QUERY_BLOCK + 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(n_own)),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))}).groupBy("block", "query_block")

    def find(index: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(index) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return pa.table(dict(zip(["query_id", "vec_id", "score"], search(index, asked))))

    found = (dealt(vectors, "block", blocks, "query_block", query_blocks)
             .cogroup(dealt(queries, "query_block", query_blocks, "block", blocks))
             .applyInArrow(find, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
