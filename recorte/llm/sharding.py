"""A reproducible shuffle into shards, computed from row numbers.

Rows get global numbers 0 to N-1. A Feistel network, which permutes the
numbers of a rectangle just large enough for N, sends each number to its place
in the shuffled order; numbers that leave the range walk on along their cycle
until they come back. Place p lies in shard p mod S at slot p div S, so shard
sizes differ by one row at most and slots have no gaps.

Numbering needs no total sort: a row's bucket is a hash of its keys, one small
aggregate gives each bucket its first number, and a window numbers the rows
inside each bucket. The number of buckets grows with the root of the number of
rows, and so do their size and the list of first numbers that every task gets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recorte.llm.work import written

ROUNDS = 6
WALKS = 64


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of `number` (0 to n-1) in a fixed random order of 0 to n-1."""
    rows = max(1, math.isqrt(max(n - 1, 0)) + 1)
    cols = max(1, -(-n // rows))

    def half_round(at: Column, i: Column) -> Column:
        left, right = at["l"], at["r"]
        moved_left = (left + F.pmod(F.xxhash64(F.lit(seed), i, right), F.lit(rows))) % rows
        moved_right = (right + F.pmod(F.xxhash64(F.lit(seed), i, left), F.lit(cols))) % cols
        odd = i % 2 == 1
        return F.struct(F.when(odd, moved_left).otherwise(left).alias("l"),
                        F.when(odd, right).otherwise(moved_right).alias("r"))

    def network(x: Column) -> Column:
        start = F.struct(F.floor(x / cols).cast("long").alias("l"), (x % cols).cast("long").alias("r"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, half_round,
                           lambda at: at["l"] * cols + at["r"])

    # At most one number in sqrt(n) is outside after a pass, so 64 passes suffice for any n;
    # should one ever not, the job fails instead of misplacing a row.
    walked = F.aggregate(F.sequence(F.lit(2), F.lit(WALKS)), network(number.cast("long")),
                         lambda at, _: F.when(at < n, at).otherwise(network(at)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))


def shard_rows(rows: DataFrame, keys: list[str], shards: int = 8, seed: int = 17,
               buckets: int | None = None) -> DataFrame:
    """Each input row as struct `record` with its `shard` (int) and `slot` (long).

    `keys` identify a row; rows that agree on all of them are interchangeable.
    Null keys are keys like others. An empty table gives an empty result.
    Other columns, whatever their names, stay inside `record`. The numbering is
    split into `buckets`, by default eight times the root of the number of rows.
    """
    buckets = buckets or 8 * (math.isqrt(rows.count()) + 1)
    key = F.xxhash64(*[F.col(k) for k in keys])
    packed = rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("record"), key.alias("key"))
    packed = packed.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("long"))
    sizes = written(packed.groupBy("bucket").agg(F.count("*").alias("n")), "bucket-sizes")
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    firsts = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("first"))
    order = Window.partitionBy("bucket").orderBy("key", *[F.col("record")[k] for k in keys])
    numbered = packed.withColumn("in_bucket", F.row_number().over(order) - 1).join(F.broadcast(firsts), "bucket")
    placed = numbered.withColumn("place", permuted(F.col("first") + F.col("in_bucket"), total, seed))
    return placed.select("record", (F.col("place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).cast("long").alias("slot"))
