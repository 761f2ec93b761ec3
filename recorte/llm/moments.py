"""Sums over vectors held in a table: a few numbers a task leave it, however many rows it has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tasks that add up what the scanning tasks send.
SUMMING_TASKS = 8


def finite(vector: Column) -> Column:
    """Whether a vector is there and none of its components is null, infinite or not a number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(sound, F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """The vectors of a column as rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def summed(frame: DataFrame, column: str, dims: int, summary: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `summary` over blocks of rows of the vector column, which has `dims` components.

    `summary` returns an array of one shape and of the vectors' own number type;
    whole numbers are added exactly.
    """
    kind = frame.schema[column].dataType.elementType
    out = T.StructType([T.StructField("total", T.ArrayType(kind))])

    def add(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in blocks:
            total = block if total is None else total + block
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["total"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(summary(matrix(b.column(0), dims)) for b in batches if b.num_rows)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.asarray(row.as_py()) for b in batches for row in b.column(0))

    parts = frame.select(column).mapInArrow(scan, out).repartition(SUMMING_TASKS).mapInArrow(gather, out).collect()
    return np.sum([np.asarray(r.total) for r in parts], axis=0)
