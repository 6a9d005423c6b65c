"""Whitening of embeddings: components without correlation, each with variance 1.

The principal components come from shifted CholeskyQR.  Every pass over the
vectors adds up the Gram matrix of the centred rows, solved by the triangular
factors found so far; its Cholesky factor joins them.  A small shift keeps the
first factors defined for vectors that nearly depend on each other; after a few
passes the rows are orthogonal.  The singular value decomposition of the
composed factor then gives the components to full precision, which the
covariance matrix itself, with its squared values, would not.

The driver holds matrices of one vector's length squared, and no vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Passes after which even the directions that hardly vary are settled.
PASSES = 6
# Vectors worked on at a time.
SLICE_ROWS = 2_048
# A component with a smaller share of the largest variance is rounding noise.
NOISE = 1e-20


class Whitening(NamedTuple):
    """What whitens a vector x: (x - sums / count) @ components.

    ``explained`` is each component's share of all variance.  ``identity_error``
    is the largest difference between the covariance of the whitened vectors and
    the identity matrix.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    explained: list[float]
    identity_error: float


def complete(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is there, has only finite numbers and is as long as most
    others; of equally frequent lengths the larger one counts."""
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(usable)
    sizes = kept.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size = sizes.first()
    return kept.where(F.size(vector) == (size["size"] if size else 0))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            values = part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False)
            yield part, values.reshape(part.num_rows, width)


def _centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """x minus the mean; the subtraction is done in whole numbers, so nothing cancels."""
    return (x * count - sums) / count


def _gram(vectors: DataFrame, count: int, sums: np.ndarray, solve: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of all centred vectors after ``solve``, added up over the tasks."""
    width = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches, width):
            q = solve(_centred(x, count, sums))
            total = q.T @ q if total is None else total + q.T @ q
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "value"])

    parts = vectors.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    rows = parts.toPandas()
    size = int(rows.i.max()) + 1
    gram = np.zeros((size, size))
    gram[rows.i, rows.j] = gram[rows.j, rows.i] = rows.value
    return gram


def fit(vectors: DataFrame, vector: str, most: int) -> Whitening | None:
    """The ``most`` strongest components of ``vectors``, or None without vectors that vary.

    ``vector`` holds equally long arrays of whole numbers (longs).  Components
    along which the vectors do not vary are left out.
    """
    only = vectors.select(vector)
    sums = only.select(F.posexplode(vector).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("x").alias("n"))
    sums = sorted(sums.collect())
    if not sums:
        return None
    count, total = sums[0].n, np.array([r["sum"] for r in sums], dtype=np.int64)
    width = len(total)
    factor = np.eye(width)
    for _ in range(PASSES):
        gram = _gram(only, count, total, lambda rows, by=factor.T: np.linalg.solve(by, rows.T).T)
        size = np.trace(gram)
        if size == 0:
            return None
        # Done when every direction is close to length 1 or, along dependent entries, has hardly
        # any; further passes would only enlarge the rounding errors in the latter.
        lengths, turned = np.linalg.eigh(gram)
        if np.all((np.abs(lengths - 1) < 0.01) | (lengths < 1e-7)):
            break
        shift = 11 * (count * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
        upper = np.linalg.cholesky(gram + shift * np.eye(width)).T
        factor = upper @ factor
    # The root of the last Gram matrix makes up for what the rows still lack to be orthogonal.
    root = turned * np.sqrt(np.maximum(lengths, 0)) @ turned.T
    _, singular, directions = np.linalg.svd(root @ factor)
    variance = singular**2 / count
    kept = int(np.sum(variance[:most] > NOISE * variance[0]))
    components = directions[:kept].T / np.sqrt(variance[:kept])
    after = _gram(only, count, total, lambda rows: rows @ components) / count
    return Whitening(
        count, [int(s) for s in total], components, [float(v) for v in variance[:kept] / variance.sum()], float(np.abs(after - np.eye(kept)).max())
    )


def whitened(vectors: DataFrame, key: str, vector: str, by: Whitening) -> DataFrame:
    """Every vector's whitened values, one for each component: (key, values)."""
    sums = np.array(by.sums)
    kept = vectors.select(key, vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, len(sums)):
            values = _centred(x, by.count, sums) @ by.components
            offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], names=[key, "values"])

    return kept.mapInArrow(run, f"`{key}` {kept.schema[key].dataType.simpleString()}, values array<double>")
