"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recorte.llm.work import written


def _state(links: DataFrame) -> tuple:
    total = F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))
    return tuple(links.agg(F.count("*"), total).first())


def components(links: DataFrame) -> DataFrame:
    """`node` and its `component`, the smallest node it can reach, for every node with a link.

    Links (a, b) are undirected; self-links and repeats do no harm. In each
    round every node hands its larger neighbours, then its smaller ones, to the
    smallest neighbour it knows, until nothing changes: the number of rounds
    grows with the logarithm of the graph. Neighbours are never gathered in one
    place, only their minimum is.
    """
    current = written(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, after = None, _state(current)
    while before != after:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        handed = larger.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = written(handed.union(least).distinct(), "links")
        before, after = after, _state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
