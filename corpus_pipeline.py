"""From raw documents to shuffled training shards.

Five stages, each of which works on all that the one before it kept: documents
of poor quality go, one of each group of near duplicates stays, documents with
benchmark passages go, sources are mixed to their target weights, and the rows
are dealt into shards in a reproducible random order.

A stage takes (spark, docs, folder) and returns a DataFrame with the columns of
`docs`; the last one adds `shard` and `slot`. `folder` holds the tables
`labels` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recorte.llm import decontamination, jaccard, mixing, quality, sharding
from recorte.llm.work import word_count, written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the labelled ones, holds for poor."""
    return quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return jaccard.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that the sources reach their target weights in words."""
    return mixing.mix(docs, word_count(F.col("text")), keys=["doc_id", "text"])


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row its shard and slot."""
    placed = sharding.shard_rows(docs, keys=["doc_id", "text"])
    clean = [c for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*[F.col("record")[c].alias(c) for c in clean], "shard", "slot")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents`; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
