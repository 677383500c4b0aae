"""Whitening embeddings: uncorrelated components of unit variance.

Entries are first put on a grid of whole numbers.  Sums over any number of
vectors are then exact, whatever the order in which tasks deliver them.  Only
sums leave the tasks: the driver gets one number per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.contour_eigen import largest_eigenpairs

GRID = 64
SHIFT = 1_000_000
LARGEST = 2.0 ** 44  # entries beyond do not fit the grid


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, x: list of whole numbers) of the vectors that are not null and hold only finite numbers."""
    entries = F.col("embedding").cast("array<double>")
    fits = F.forall("entries", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return (vectors.select(F.col("vec_id").cast("long"), entries.alias("entries")).where(fits)
            .select("vec_id", F.transform("entries", lambda c: F.floor(c * GRID) + SHIFT).alias("x")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` (an array of one shape) over all vectors, a batch of them at a time."""
    def parts(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + measure(_matrix(batch.column(0)))
        values = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values).cast(kind)], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(parts, f"cell long, value {'long' if kind == 'int64' else 'double'}")
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return sums["value"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors that it was fitted to."""

    n: int
    sums: np.ndarray        # per dimension, of the grid vectors
    components: np.ndarray  # unit eigenvectors of the covariance, as columns
    variances: np.ndarray   # along the components, falling
    explained: np.ndarray   # shares of the whole variance

    @property
    def centre(self) -> np.ndarray:
        """The mean, rounded to the grid."""
        return (2 * self.sums + self.n) // (2 * max(self.n, 1))

    @property
    def rest(self) -> np.ndarray:
        """The mean minus the centre."""
        return (self.sums - self.n * self.centre) / max(self.n, 1)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Rows of grid vectors, centred, projected on the components and scaled to unit variance."""
        return (x - self.centre - self.rest) @ (self.components / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int]:
        """Per row the squared distance to the mean, times n squared; exact, however large."""
        far = float(np.abs(x - self.centre).max(initial=0) + 1) * self.n
        apart = self.n * x.astype(np.int64 if far ** 2 * x.shape[1] < 2 ** 62 else object) - self.sums
        return (apart * apart).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, k: int = 32) -> Whitening:
    """Learn the ``k`` components with the largest variance from all ``vectors`` (as grid_vectors gives them).

    All must have one length.  There are fewer components if the vectors vary in fewer directions.
    """
    first = _total(vectors, lambda x: np.append(len(x), x.sum(axis=0)), "int64")
    if not len(first):
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, sums = int(first[0]), first[1:]
    mean = Whitening(n, sums, None, None, None)

    def products(x: np.ndarray) -> np.ndarray:
        apart = (x - mean.centre).astype(float)
        return apart.T @ apart

    covariance = _total(vectors, products, "float64").reshape(len(sums), -1) / n - np.outer(mean.rest, mean.rest)
    variances, components = largest_eigenpairs(covariance, k)
    return Whitening(n, sums, components, variances, variances / max(np.trace(covariance), np.finfo(float).tiny))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at its worst entry."""
    k = len(whitening.variances)
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = whitening.whiten(x)
        return white.T @ white

    return float(np.abs(_total(vectors, products, "float64").reshape(k, k) / whitening.n - np.eye(k)).max())


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Whitened ``vectors`` (as grid_vectors gives them): vec_id, deviation, whitened (one number per component)."""
    def rows(batches):
        for batch in batches:
            x = _matrix(batch.column(1)) if len(batch) else np.zeros((0, len(whitening.sums)), np.int64)
            white = whitening.whiten(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(whitening.deviations(x), pa.decimal128(38)), lists],
                                             ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(rows, "vec_id long, deviation decimal(38,0), whitened array<double>")


def whitened_components(embeddings: DataFrame, k: int = 32) -> DataFrame:
    """All usable ``embeddings``, whitened by a fit to all of them, one row per vector and component.

    ``embeddings`` has vec_id and embedding; other columns are ignored.  Vectors
    that are null, hold null or non-finite entries or have another length than
    most take no part; zero vectors and repeated rows do.  Returns vec_id,
    component (from 1, by falling variance), n (vectors fitted), deviation (see
    Whitening.deviations; null if it exceeds a long), whitened, explained and
    identity_error.  Where the vectors vary in fewer than ``k`` directions, the
    other components have a null ``whitened`` and explain nothing.
    """
    vectors = grid_vectors(embeddings)
    length = vectors.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    d = length["d"] if length else 0
    vectors = vectors.where(F.size("x") == d)
    fit = fit_whitening(vectors, k)
    shares = F.array(*[F.lit(float(x)) for x in fit.explained], *[F.lit(0.0)] * (min(k, d) - len(fit.explained)))
    return (whiten(vectors, fit)
            .select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", F.posexplode(shares).alias("i", "explained"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    F.get("whitened", F.col("i")).alias("whitened"), "explained",
                    F.lit(identity_error(vectors, fit)).alias("identity_error")))
