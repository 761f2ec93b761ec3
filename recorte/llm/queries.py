"""The operators applied to whole tables of a source folder.

Every function takes a Spark session and a folder of Parquet tables, reads all
rows and whole texts, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recorte.functions.literals import array_literal
from recorte.llm import (
    decontamination, inner_products, jaccard, line_rules, mixing, quality, repeats, secrets, sharding, token_counts, whitening,
)
from recorte.llm.work import word_count, written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, repeats counted."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("words"), F.xxhash64("text").alias("text_hash"))
    counted = mixing.repeat_counts(docs, F.col("words"), keys=["doc_id", "text_hash"])
    return counted.select(F.col("record.doc_id").alias("doc_id"), "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"),
                          F.col("record.source").alias("source"), "copies")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether line cleaning keeps it."""
    judged = line_rules.clean_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(F.col("record.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols",
                         "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_chars")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle over eight shards."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_rows(docs, keys=["doc_id", "text_crc32", "size"])
    return placed.select("record.*", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document. A source owns its documents, one repository per language."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    scanned = secrets.scan(docs, owner=F.col("source"), repository=F.concat_ws("/", "source", "lang"))

    def of_kind(kind: str):
        return F.filter("spans", lambda s: s["kind"] == kind)

    def number(spans):
        return F.size(spans).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return scanned.select(
        F.col("record.doc_id").alias("doc_id"),
        *[number(of_kind(k)).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans"),
        number(F.filter("spans", lambda s: s["live"])).alias("n_live"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a benchmark item in a document, with a few edits allowed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    leaks = decontamination.with_leaks(docs, _table(spark, folder, "benchmark"))
    return leaks.select(F.col("record.doc_id").alias("doc_id"), F.explode_outer("leaks").alias("leak")).filter("leak IS NOT NULL").select(
        "doc_id", F.col("leak.item_id").cast("long").alias("item_id"), "leak.start", "leak.end", "leak.edits")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by rules learnt from the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_documents(docs, _table(spark, folder, "labels"))
    return scored.select(F.col("record.doc_id").alias("doc_id"), "held_out", "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document under the 32,000-piece vocabulary in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = token_counts.token_counter(spark, token_counts.model_scores(model))
    return _table(spark, folder, "documents").select(
        "doc_id", word_count(F.col("text")).alias("n_words"), tokens(F.col("text")).alias("n_tokens"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    found = jaccard.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(F.col("record.doc_id").alias("doc_id"), "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    docs = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.octet_length("kept").cast("long")
    return docs.select(F.col("record.doc_id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))


def _fixed_point(spark: SparkSession, folder: str, scale: int, shift: int = 0) -> tuple[DataFrame, int]:
    """The usable embeddings as whole numbers (`id`, `vector`), and their number of components."""
    usable, dims = whitening.usable_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + shift)
    return usable.select(F.col("vec_id").alias("id"), numbers.cast("array<bigint>").alias("vector")), dims


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with every twentieth one, in steps of 1/64."""
    vectors, dims = _fixed_point(spark, folder, 64)
    return inner_products.largest_products(vectors, F.col("id") % 20 == 0, dims)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to eight whitened components of every embedding, in steps of 1/1024."""
    vectors, dims = _fixed_point(spark, folder, 1024, shift=100_000)
    vectors = written(vectors, "fixed-point")
    model = whitening.fit(vectors, "vector", dims)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    white = written(model.apply(vectors, "vector"), "whitened")
    n, sums = F.lit(model.rows).cast("long"), array_literal(int(s) for s in model.sums).cast("array<bigint>")
    off = F.zip_with("vector", sums, lambda x, total: n * x - total)
    shares = array_literal(float(v) for v in model.variances / model.total_variance).cast("array<double>")
    return white.select(
        "id", F.aggregate(off, F.lit(0).cast("long"), lambda total, x: total + x * x).alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(white, len(model.variances))).alias("identity_error"))
