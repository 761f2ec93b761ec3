"""Whitening of embeddings: uncorrelated leading components of unit variance.

The covariance is summed over all vectors, centred first. Its leading
eigenvectors come from `spectral`, and the small matrix they make is sent to
every task to transform the vectors where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recorte.llm.moments import finite, matrix, summed
from recorte.llm.spectral import leading_eigenvectors

#: Variance below this share of the largest is rounding error, not a component.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: how many vectors it saw, their sums, and the components by falling variance."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def apply(self, vectors: DataFrame, column: str, into: str = "whitened") -> DataFrame:
        """`vectors` with the whitened components as a further column."""
        mean, scaled = self.sums / self.rows, self.components / np.sqrt(self.variances)
        dims = len(mean)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                white = (matrix(batch.column(column), dims) - mean) @ scaled
                lists = pa.ListArray.from_arrays(np.arange(0, white.size + 1, scaled.shape[1], dtype=np.int32), white.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, into])

        return vectors.mapInArrow(project, T.StructType([*vectors.schema.fields, T.StructField(into, T.ArrayType(T.DoubleType()))]))


def usable_vectors(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector can take part, and the number of components these have.

    Null vectors and vectors with null, infinite or undefined components are left
    out. So are vectors that don't have the most common number of components.
    """
    sound = vectors.filter(finite(F.col(column)) & (F.size(column) > 0))
    common = sound.groupBy(F.size(column).alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = common.dims if common else 0
    return sound.filter(F.size(column) == dims), dims


def covariance(vectors: DataFrame, column: str, dims: int, rows: int, sums: np.ndarray) -> np.ndarray:
    """Covariance with divisor `rows`; the mean is taken off before anything is multiplied."""
    mean = sums / rows

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return centred.T @ centred

    as_double = vectors.select(F.col(column).cast("array<double>").alias(column))
    return summed(as_double, column, dims, products).reshape(dims, dims) / rows


def fit(vectors: DataFrame, column: str, dims: int, count: int = 8) -> Whitening | None:
    """Learn the `count` leading components, or all that have any variance.

    Every vector needs `dims` components (see `usable_vectors`), and is read twice.
    Returns None if there is no vector or no variance.
    """
    rows = vectors.count()
    if not rows:
        return None
    sums = summed(vectors, column, dims, lambda block: block.sum(axis=0))
    spread = covariance(vectors, column, dims, rows, sums)
    variances, components = leading_eigenvectors(spread, min(count, dims))
    real = variances > max(variances[0], 0) * LEAST_SHARE
    if not real.any():
        return None
    return Whitening(rows, sums, variances[real], components[:, real], float(np.trace(spread)))


def identity_error(whitened: DataFrame, count: int, column: str = "whitened") -> float:
    """The largest absolute entry of the covariance of whitened vectors minus the identity."""
    rows = whitened.count()
    sums = summed(whitened, column, count, lambda block: block.sum(axis=0))
    return float(np.abs(covariance(whitened, column, count, rows, sums) - np.eye(count)).max())
