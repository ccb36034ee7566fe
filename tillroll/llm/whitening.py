"""Whitening of embeddings: principal components of unit variance that don't vary together.

Entries are taken in steps of 1/64 as whole numbers, so sums over the whole table are
exact. Every task adds up its own rows; Spark adds the tasks' sums per dimension and
per pair of dimensions, and only those reach the driver, which finds the components.
They are sent back to the tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.eigen import leading_eigen

STEPS, SHIFT = 64, 1_000_000
#: Larger entries count as this many steps, so that sums fit into a long.
MOST_STEPS = 1 << 30


class Whitening(NamedTuple):
    """What was fitted: number of vectors, their sums per dimension, and the components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.values / self.trace

    @property
    def projection(self) -> np.ndarray:
        """Components as columns, scaled to unit variance."""
        return self.components / np.sqrt(self.values)


def _stepped(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of a batch's complete, finite vectors and their entries as whole numbers, for each length of vectors."""
    column = batch.column(batch.num_columns - 1)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().fill_null(0).to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        entries = flat[starts[at][:, None] + np.arange(size)]
        complete = np.isfinite(entries).all(axis=1)
        steps = np.floor(np.clip(STEPS * entries[complete], -MOST_STEPS, MOST_STEPS))
        yield at[complete], steps.astype(np.int64) + SHIFT


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sums of the vectors of each length."""
    held: dict[int, list] = {}
    for batch in batches:
        for at, steps in _stepped(batch):
            n, sums = held.get(steps.shape[1], (0, 0))
            held[steps.shape[1]] = (n + len(at), sums + steps.sum(axis=0))
    columns = [[*held], [n for n, _ in held.values()], [sums.tolist() for _, sums in held.values()]]
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64())]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["size", "n", "sums"])


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' projections on the columns of `basis`, over the whole table."""
    width = basis.shape[1]
    upper = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for _, steps in _stepped(batch):
                if steps.shape[1] == len(mean):
                    centred = (steps - mean) @ basis
                    total += centred.T @ centred
        cells = pa.array(np.arange(len(upper[0])), pa.int32())
        yield pa.RecordBatch.from_arrays([cells, pa.array(total[upper])], ["cell", "total"])

    cells = vectors.mapInArrow(run, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    covariance = np.zeros((width, width))
    found = cells["cell"].to_numpy()
    covariance[upper[0][found], upper[1][found]] = cells["total"].to_numpy() / n
    return np.triu(covariance) + np.triu(covariance, 1).T


def fit_whitening(vectors: DataFrame, most: int = 32, vector_column: str = "embedding") -> Whitening:
    """Fit at most `most` components on all vectors that have only finite entries.

    Vectors of another length than most have are left out. There are fewer components
    where the vectors vary in fewer directions, and none for an empty table, a single
    vector or equal ones.
    """
    vectors = vectors.select(F.col(vector_column).alias("vector"))
    found = vectors.mapInArrow(_sums, "size int, n long, sums array<long>").select("size", "n", F.posexplode("sums"))
    sums = found.groupBy("size", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum")).toPandas()
    if sums.empty:
        return Whitening(0, np.zeros(0, np.int64), np.empty(0), np.empty((0, 0)), 0.0)
    size = sums.sort_values(["n", "size"])["size"].iloc[-1]
    chosen = sums[sums["size"] == size].sort_values("pos")
    n, totals = int(chosen["n"].iloc[0]), chosen["sum"].to_numpy(np.int64)
    covariance = _covariance(vectors, n, totals / n, np.eye(size))
    return Whitening(n, totals, *leading_eigen(covariance, most), np.trace(covariance))


def identity_error(vectors: DataFrame, model: Whitening, vector_column: str = "embedding") -> float:
    """How far the covariance of all whitened vectors is from the identity, at its worst entry."""
    if not len(model.values):
        return 0.0
    vectors = vectors.select(F.col(vector_column).alias("vector"))
    covariance = _covariance(vectors, model.n, model.sums / model.n, model.projection)
    return float(np.abs(covariance - np.eye(len(model.values))).max())


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project every complete vector: (id, deviation, whitened array<double>).

    `deviation` is the exact sum over dimensions of (n x entry - sum of all entries)^2,
    null where it doesn't fit into a long. Vectors that the fit leaves out have no row.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((model.n, model.sums, model.projection))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, projection = shared.value
        for batch in batches:
            for at, steps in _stepped(batch):
                if steps.shape[1] != len(sums):
                    continue
                away = n * steps - sums
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((away**2).sum(axis=1), mask=~fits)
                whitened = (steps - sums / n) @ projection
                ends = pa.array(np.arange(len(at) + 1) * whitened.shape[1], pa.int32())
                rows = pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), deviation, rows], ["id", "deviation", "whitened"])

    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    return chosen.mapInArrow(run, "id long, deviation long, whitened array<double>")
