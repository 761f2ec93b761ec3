"""Mix sources to target weights by repeating or thinning their documents.

Tokens are summed per source; a source's repetition rate is its target over
that sum. Every document is emitted floor(rate) times, plus once more with the
remaining fraction as probability. The chance is seeded by hashes, so a rerun
takes the same copies, and it is spread evenly over the documents of a group in
order of size: long documents would otherwise throw small sources off target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recorte.llm.work import uniform, written


#: Documents in one group of a source, on average; large sources have many groups.
GROUP_DOCS = 2000


def source_targets(sized: DataFrame, source: str = "source", size: str = "size",
                   weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """Per source: `source`, `source_size`, `docs`, `target` and repetition `rate`.

    Sources in code-point order, null last, take the weights in turn and share
    the total size. No target exceeds `max_repeats` times its source's size:
    what is cut off goes to the others by weight. The shared level is found in
    one pass over the sources in the order in which they reach their limit: it
    is the highest level that any of them sees with all before it at the limit.
    The windows run over one row per source.
    """
    totals = sized.groupBy(F.col(source).alias("source")).agg(
        F.sum(size).alias("source_size"), F.count("*").alias("docs"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1)
    limited = ranked.select("source", "source_size", "docs", weight.alias("weight"),
                            (F.col("source_size") * float(max_repeats)).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least("limit", F.col("weight") * F.max("level").over(everyone))
    return levels.select("source", "source_size", "docs", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def copies(rate: Column, rank: Column, start: Column) -> Column:
    """How often a document is emitted: floor(rate), plus one with the fraction as probability.

    `start` is uniform in [0, 1) and `rank` counts the documents of a group: each
    has the same chance, and any run of n of them gets n times the fraction, give
    or take one.
    """
    whole = F.floor(rate)
    fraction = rate - whole
    extra = F.floor(start + rank * fraction) - F.floor(start + (rank - 1) * fraction)
    return (whole + extra).cast("long")


def repeat_counts(docs: DataFrame, size: Column, keys: list[str], source: str = "source", seed: int = 29,
                  **targets) -> DataFrame:
    """Each row as struct `record` with `size`, `source_size`, `target`, `copies`.

    Null sources form one source. Documents of size 0 follow their source's
    rate; a source whose sizes sum to 0 is left out (no copies). Rows that agree
    on all keys are interchangeable. An empty table gives an empty result.
    """
    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("record"), size.alias("size"))
    sized = packed.select(F.col("record")[source].alias("source"), "size")
    plan = written(source_targets(sized, **targets), "source-targets")
    joined = packed.join(plan, F.col("record")[source].eqNullSafe(plan["source"]))
    key = F.xxhash64(F.lit(seed), *[F.col("record")[k] for k in keys])
    grouped = joined.withColumn("key", key).withColumn(
        "group", F.pmod("key", F.ceil(F.col("docs") / GROUP_DOCS)))
    rank = F.row_number().over(Window.partitionBy("source", "group").orderBy(F.desc("size"), "key"))
    taken = copies(F.col("rate"), rank, uniform(seed, F.col("source"), F.col("group")))
    return grouped.select("record", "size", "source_size", "target", taken.alias("copies"))


def mix(docs: DataFrame, size: Column, keys: list[str], **options) -> DataFrame:
    """The mixed corpus: the input's columns, each document as often as its rate says."""
    counted = repeat_counts(docs, size, keys, **options).filter("copies > 0")
    return counted.select("record", F.explode(F.sequence(F.lit(1), "copies"))).select("record.*")
