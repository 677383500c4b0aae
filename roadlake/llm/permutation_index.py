"""Approximate nearest neighbours by the order in which vectors see common pivots.

Vectors of like direction see the same pivots in nearly the same order.  The
index keeps for each vector the place of every pivot in its order.  The rank
correlation of two orders then tells the cosine of their vectors, up to an error
that depends on the data: random vectors of many dimensions differ far more than
clustered ones.  So a few queries of each block are compared with all its vectors
to learn that error, and every query compares as many vectors as its nearest may
hide among.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.neighbours import SCORED_AT_ONCE, comparable_vectors, first_copies, matrix, search_in_blocks
from roadlake.sources.tables import stored

PIVOTS = 256  # at most 256, as places are stored as bytes
SAMPLE = 4096  # vectors from which pivots are chosen
PROBES = 32  # queries of a block that are compared with all its vectors
CAUGHT = 0.95  # share of the probes' nearest vectors that the learned bound must let through
COMPARED_FIRST = 10  # times k: the most promising vectors, whose scores the others must be able to reach


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` rows of ``sample``, each as far as possible from those before, so that a dense group gets no more than its part."""
    chosen = [0] if len(sample) else []
    nearest = sample @ sample[0] if chosen else np.zeros(0)
    while 0 < len(chosen) < min(n, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of every pivot in each vector's order, 0 for the nearest, as bytes."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.uint8)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.uint8)[None], axis=1)
    return places


def centred(places: np.ndarray) -> np.ndarray:
    """Places scaled so that the product of two rows is their rank correlation."""
    n = places.shape[1]
    return (places - np.float32((n - 1) / 2)) / np.float32(max(n * (n * n - 1) / 12, 1) ** 0.5)


def learn_bound(alike: np.ndarray, cosines: np.ndarray, scores: np.ndarray, k: int) -> tuple[float, float]:
    """Slope and height of a line over rank correlations that the cosines of most nearest vectors stay below.

    All three have a row per probe and a column per vector; a probe's own vector has the score -inf.
    """
    spread = alike.var(dtype=float)
    slope = float(((alike - alike.mean(dtype=float)) * cosines).mean() / spread) if spread > 0 else 0.0
    nearest = np.argpartition(scores, -k, axis=1)[:, -k:]
    above = np.take_along_axis(cosines, nearest, 1) - slope * np.take_along_axis(alike, nearest, 1)
    return slope, float(np.quantile(above, CAUGHT))


def search_places(ids, vectors, places, query_ids, queries, query_places, k) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest vectors found in one block for each query: query id, vector id, inner product."""
    kept = first_copies(ids, vectors, k + 1)
    ids, vectors, places, query_places = ids[kept], vectors[kept], centred(places[kept]), centred(query_places)
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    first, slope, height = COMPARED_FIRST * k, 0.0, 1.0
    if len(ids) > first + 1:
        probes = np.unique(np.linspace(0, len(queries) - 1, PROBES).astype(int))
        scores = queries[probes] @ vectors.T
        cosines = scores / lengths / query_lengths[probes, None]
        scores[ids == query_ids[probes, None]] = -np.inf
        slope, height = learn_bound(query_places[probes] @ places.T, cosines, scores, k)
    found = []
    for at in range(0, len(queries), SCORED_AT_ONCE):
        bounds = (slope * (query_places[at:at + SCORED_AT_ONCE] @ places.T) + height) * lengths
        for query_id, query, length, bound in zip(query_ids[at:], queries[at:], query_lengths[at:], bounds):
            near = np.flatnonzero(ids != query_id)
            if len(near) > first:
                likely = near[np.argpartition(-bound[near], first)[:first]]
                least = np.partition(vectors[likely] @ query, -k)[-k]
                bound[likely] = np.inf
                near = near[bound[near] * length >= least]
            score = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), query_id), ids[near][best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` nearest of ``vectors`` for each of ``queries`` by inner product: query_id, rank, vec_id, score.

    Takes and returns what ``neighbours.exact_neighbours`` does, with the same
    rules for rows left out, own ids and ties; scores are exact.  All vectors are
    indexed; only the pivots come from a sample of SAMPLE vectors.
    """
    vectors, queries = comparable_vectors(vectors, queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"]
    pivots = choose_pivots(directions(np.unique(matrix(sample), axis=0))) if len(sample) else np.zeros((0, 1))

    def indexed(rows: DataFrame) -> DataFrame:
        def add_places(batches):
            for batch in batches:
                if len(batch):
                    places = [row.tobytes() for row in pivot_places(matrix(pa.chunked_array([batch.column(1)])), pivots)]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.binary())], ["vec_id", "vector", "places"])
        return stored(rows.mapInArrow(add_places, "vec_id long, vector array<double>, places binary"), "pivot-places")

    def search(index: pa.Table, asked: pa.Table) -> tuple[np.ndarray, ...]:
        sides = [(side["vec_id"].to_numpy(), matrix(side["vector"]),
                  np.frombuffer(b"".join(side["places"].to_pylist()), np.uint8).reshape(len(side), -1)) for side in (index, asked)]
        return search_places(*sides[0], *sides[1], k)

    return search_in_blocks(indexed(vectors), indexed(queries), k, search)
