"""Sums over all subtrees of a tree given as a table, however deep it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recorte.llm.work import written


def _heads(number: int, node: Column) -> Column:
    """A coin that depends on the round and the node."""
    return F.xxhash64(F.lit(number), node).bitwiseAND(1) == 1


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """`node` and, for each value column, its sum over the node and all below it.

    `tree` has `node`, `parent` (null at a root) and whole numbers in `values`. Each
    round first rakes the leaves: their sums are final and are added to their
    parents. Then it compresses chains: a node with one child left is cut out if
    its coin shows heads and its parent's tails, so no two neighbours go at once;
    the child takes its place and carries its value. Both shrink the tree by a
    constant share, so rounds grow with the logarithm of its size. At last nodes
    that were cut out get the sum of the child they left to, plus their own.
    """
    above = {v: f"{v}_above" for v in values}  # carried by a node for those cut out between it and its parent
    active = written(tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(a) for a in above.values()]), "tree")
    settled: list[DataFrame] = []
    number = 0
    while True:
        counted = active.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("children"))
        leaves = active.toDF(*active.columns).join(counted.toDF("of", "children"), F.col("node") == F.col("of"), "left_anti")
        raked = leaves.groupBy(F.col("parent").alias("to")).agg(
            F.count("*").alias("raked"), *[F.sum(F.col(v) + F.col(a)).alias(f"{v}_raked") for v, a in above.items()])
        marked = active.join(counted, F.col("node") == F.col("of"), "left").join(raked, F.col("node") == F.col("to"), "left")
        marked = written(marked.select(
            "node", "parent", (F.col("children") - F.coalesce("raked", F.lit(0))).alias("children"), *above.values(),
            *[(F.col(v) + F.coalesce(f"{v}_raked", F.lit(0))).alias(v) for v in values]), "raked-tree")
        settled.append(marked.filter("children IS NULL").select("node", F.lit(None).cast(tree.schema["node"].dataType).alias("next"), *values))
        rest = marked.filter("children IS NOT NULL")
        if rest.isEmpty():
            break

        goes = F.coalesce((F.col("children") == 1) & _heads(number, F.col("node")) & ~_heads(number, F.col("parent"))
                          & F.col("parent").isNotNull(), F.lit(False))
        gone = rest.filter(goes).select(
            F.col("node").alias("gone"), F.col("parent").alias("over"),
            *[F.col(c).alias(f"{c}_gone") for pair in above.items() for c in pair])
        moved = written(rest.withColumn("goes", goes).join(gone, F.col("parent") == F.col("gone"), "left"), "compressed-tree")
        settled.append(moved.filter("gone IS NOT NULL").select(
            F.col("gone").alias("node"), F.col("node").alias("next"), *[(F.col(f"{v}_gone") + F.col(a)).alias(v) for v, a in above.items()]))
        active = moved.filter("NOT goes").select(
            "node", F.coalesce("over", "parent").alias("parent"), *values,
            *[(F.col(a) + F.coalesce(F.col(f"{v}_gone") + F.col(f"{a}_gone"), F.lit(0))).alias(a) for v, a in above.items()])
        number += 1

    sums = written(reduce(DataFrame.unionByName, settled), "tree-sums")
    while not sums.filter("next IS NOT NULL").isEmpty():
        known = sums.select(F.col("node").alias("at"), F.col("next").alias("then"), *[F.col(v).alias(f"{v}_next") for v in values])
        sums = written(sums.join(known, F.col("next") == F.col("at"), "left").select(
            "node", F.col("then").alias("next"), *[(F.col(v) + F.coalesce(f"{v}_next", F.lit(0))).alias(v) for v in values]), "tree-sums")
    return sums.select("node", *values)
