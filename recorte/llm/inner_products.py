"""Exact search for the largest inner products.

Vectors are dealt into stripes by falling length. The stripe of the longest ones
gives every query a score to beat. By the Cauchy-Schwarz inequality a shorter
stripe is left out if even its longest vector, in the query's own direction, would
stay below. Within a stripe, vectors are turned so that their first coordinates
hold most of their length (right singular vectors of the whole table). The product
over these plus the lengths of what remains bounds the score; only pairs that may
still enter the best are summed up, and scored in whole numbers if they do.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recorte.llm.moments import matrix, summed
from recorte.llm.work import written

#: Vectors in a stripe, and queries compared with it at once, on average.
STRIPE, BLOCK = 8192, 1024
#: Vectors taken from a stripe before the scores to beat are raised.
STEP = 512
PAIRS = "query_id long, vec_id long, score long"


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Which pairs are among their query's `k` best, ordered by query, falling score and id."""
    order = np.lexsort((vec, -score, query))
    first = np.flatnonzero(np.concatenate([[True], np.diff(query[order]) != 0]))[:len(order)]
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < k]


def _leading(products: np.ndarray) -> tuple[np.ndarray, int]:
    """Directions of falling length in a table, from its sum of squares, and how many hold three quarters of it."""
    held, turn = np.linalg.eigh(products)
    share = np.cumsum(held[::-1]) / max(held.sum(), 1e-300)
    return turn[:, ::-1], int(np.searchsorted(share, 0.75)) + 1


def _search(dims: int, k: int, turn: np.ndarray, head: int):
    def lengths(vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))

    def search(queries: pa.Table, stripe: pa.Table) -> pa.Table:
        if not queries.num_rows or not stripe.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        ids, q = queries.column("id").to_numpy(), matrix(queries.column("vector"), dims)
        # A further vector must score more than this, or as much under a smaller id.
        beat, beat_id = queries.column("to_beat").to_numpy().astype(float), queries.column("to_beat_id").to_numpy().copy()
        others, v = stripe.column("id").to_numpy(), matrix(stripe.column("vector"), dims)
        falling = np.argsort(-stripe.column("length").to_numpy(), kind="stable")
        others, v = others[falling], v[falling]
        turned_q, turned_v = q @ turn, v @ turn
        rest_q, rest_v = lengths(turned_q[:, head:]), lengths(turned_v[:, head:])
        # Sums of turned vectors are rounded; true scores lie no further from them than this.
        slack = 1e-9 * lengths(turned_q) * lengths(turned_v).max() + 1e-6

        row, vec, score = (np.zeros(0, np.int64) for _ in range(3))
        for at in range(0, len(others), STEP):
            least = beat - slack
            partial = turned_q[:, :head] @ turned_v[at:at + STEP, :head].T
            i, j = np.nonzero(partial + np.outer(rest_q, rest_v[at:at + STEP]) >= least[:, None])
            whole = partial[i, j] + np.einsum("ij,ij->i", turned_q[i, head:], turned_v[j + at, head:])
            near = (whole >= least[i]) & (ids[i] != others[j + at])
            i, j = i[near], j[near] + at
            exact, other = np.einsum("ij,ij->i", q[i], v[j]), others[j]
            better = (exact > beat[i]) | (exact == beat[i]) & (other < beat_id[i])
            row, vec, score = (np.concatenate(pair) for pair in ((row, i[better]), (vec, other[better]), (score, exact[better])))
            keep = _best(row, vec, score, k)
            row, vec, score = row[keep], vec[keep], score[keep]
            full = np.bincount(row, minlength=len(ids)) == k
            last = np.flatnonzero(np.append(np.diff(row) != 0, True))[:len(row)]
            last = last[full[row[last]]]
            beat[row[last]], beat_id[row[last]] = score[last], vec[last]
        return pa.table({"query_id": ids[row], "vec_id": vec, "score": score})
    return search


def _k_best(found: DataFrame, k: int) -> DataFrame:
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)


def largest_products(vectors: DataFrame, is_query, dims: int, k: int = 20) -> DataFrame:
    """`query_id, rank, vec_id, score`: the `k` vectors with the largest inner product with each query.

    `vectors` has `id` and `vector`, an array of `dims` whole numbers (long); ids are
    unique. Rows for which the column `is_query` holds are the queries; each is
    compared with all rows but itself. Ties go to the smaller id. A query with
    fewer than `k` others gets them all. An empty table gives no rows.

    Every block of queries meets every stripe it needs in a task of its own, so
    the work of a task is bounded and equal vectors can't pile up in one.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    measured = written(vectors.select("id", "vector", length.alias("length"), is_query.alias("is_query")), "measured-vectors")
    rows, queries = measured.agg(F.count("*"), F.count_if("is_query")).first()
    if not queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    as_double = measured.select(F.col("vector").cast("array<double>").alias("vector"))
    products = summed(as_double, "vector", dims, lambda block: block.T @ block).reshape(dims, dims)
    turn, head = _leading(products)

    stripes = written(
        measured.repartitionByRange(ceil(rows / STRIPE), F.desc("length"), "id")
        .select("id", "vector", "length", F.spark_partition_id().alias("stripe")), "stripes")
    longest = stripes.groupBy("stripe").agg(F.max("length").alias("longest"))
    first = stripes.agg(F.min("stripe")).first()[0]
    asked = measured.filter("is_query").select(
        "id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(ceil(queries / BLOCK))).alias("block"))

    def compared(queries: DataFrame, pairs: DataFrame) -> DataFrame:
        """The best of each pair of a block and a stripe."""
        left = queries.join(pairs.toDF("block", "stripe"), "block")
        right = stripes.join(pairs.toDF("block", "stripe"), "stripe")
        return left.groupBy("block", "stripe").cogroup(right.groupBy("block", "stripe")).applyInArrow(_search(dims, k, turn, head), PAIRS)

    blocks = asked.select("block").distinct()
    anything = F.lit(float("-inf")), F.lit(0).cast("long")
    start = written(compared(asked.select("*", anything[0].alias("to_beat"), anything[1].alias("to_beat_id")),
                             blocks.withColumn("stripe", F.lit(first))), "first-products")
    reached = start.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min(F.struct("score", (-F.col("vec_id")).alias("id")))).alias("last"))
    asked = written(asked.join(reached, F.col("id") == F.col("query_id"), "left").select(
        "id", "vector", "length", "block", F.coalesce(F.col("last.score").cast("double"), anything[0]).alias("to_beat"),
        F.coalesce(-F.col("last.id"), anything[1]).alias("to_beat_id")), "queries")
    # The length from which on a vector may enter the best of some query in the block.
    needed = F.when(F.col("to_beat") <= 0, 0.0).otherwise(F.col("to_beat") / F.col("length") * (1 - 1e-9))
    reach = asked.groupBy("block").agg(F.min(F.coalesce(needed, F.lit(0.0))).alias("needed"))
    last = longest.agg(F.max("stripe")).first()[0]
    later = reach.select("block", "needed", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("stripe")).filter(
        F.col("stripe") > first)
    pairs = written(later.join(longest, "stripe").filter(F.col("longest") >= F.col("needed")).select("block", "stripe"), "block-pairs")
    found = start.unionByName(compared(asked, pairs))
    return _k_best(found, k).select("query_id", "rank", "vec_id", "score")
