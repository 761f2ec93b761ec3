"""Index and validate an output tree as it lies in storage.

Spark lists and reads the files; footers and checksums are computed in its
tasks. The facts about each file are written to a work folder once and serve
all checks.

An empty or unreadable partition file fails the tree before any report is
written. Otherwise the index and the off-pattern list are written (replacing
earlier ones); then batches outside 1..L fail the tree, then off-pattern files.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recorte.operators import audit as A
from recorte.plans.store import OutputStore
from recorte.session import new_work_dir


def _uri(path: str) -> str:
    """Spark's spelling of a path: `file:/x` for local files."""
    if path.startswith("file://"):
        return "file:" + path[len("file://"):]
    if "://" in path or path.startswith("file:"):
        return path
    return "file:" + path


def list_output_tree(spark: SparkSession, root: str) -> DataFrame:
    """`raiz, caminho, tamanho, conteudo` of every file under the tree's data folders.

    A binary-file scan leaves out zero-byte files; they are found by the names
    that `inputFiles()` gives for it.
    """
    raiz = _uri(root.rstrip("/"))
    empty = spark.createDataFrame([], "raiz string, caminho string, tamanho bigint, conteudo binary")
    try:
        scan = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(f"{root.rstrip('/')}/dados/processado")
        )
    except AnalysisException:
        return empty
    paths = [_uri(unquote(p)) for p in scan.inputFiles()]
    if not paths:
        return empty
    held = scan.select(
        F.regexp_replace("path", r"\Afile:///", "file:/").alias("caminho"), F.col("length").alias("tamanho"),
        F.col("content").alias("conteudo"))
    listing = spark.createDataFrame([(p,) for p in paths], "caminho string")
    empty_files = listing.join(held.select("caminho"), "caminho", "left_anti").select(
        "caminho", F.lit(0).cast("long").alias("tamanho"), F.lit(None).cast("binary").alias("conteudo"))
    return held.union(empty_files).select(F.lit(raiz).alias("raiz"), "*")


def validate_tree(spark: SparkSession, root: str, n_lotes: int, write_reports: bool = True) -> DataFrame:
    """Index of the tree's partition files, in cell folders or named flat; raises when a check fails."""
    stats = A.inspected(A.parsed_names(A.listed_files(list_output_tree(spark, root), A.ANY_DEPTH)))
    checked = new_work_dir(spark, "inspected-files")
    stats.write.parquet(checked)
    stats = spark.read.schema(stats.schema).parquet(checked)
    bad = A.empty_or_unreadable(stats)
    n_bad = bad.count()
    if n_bad:
        shown = [f"{r['arquivo']} ({r['motivo']})" for r in bad.orderBy("arquivo").limit(20).collect()]
        raise RuntimeError(f"{n_bad} partition files hold no rows or cannot be read, among them {', '.join(shown)}")
    index = A.partition_index(stats)
    off = A.off_pattern(stats)
    if write_reports:
        store = OutputStore(spark, root)
        rank = F.create_map(*[x for k, v in A.DATASET_ORDER.items() for x in (F.lit(k), F.lit(v))])
        ordered = index.orderBy(rank[F.concat_ws("/", "base", "tipo")], "arquivo").drop("raiz")
        ordered.coalesce(1).write.mode("overwrite").option("header", True).csv(store.control("indice_particoes"))
        off.select("arquivo_fora_padrao").orderBy("arquivo_fora_padrao").coalesce(1).write.mode("overwrite") \
            .option("header", True).csv(store.control("indice_particoes_fora_padrao"))
    wrong = A.batches_out_of_range(index, n_lotes).agg(F.min("lote"), F.max("lote")).first()
    if wrong[0] is not None:
        raise RuntimeError(f"the tree has batches from {wrong[0]} to {wrong[1]} that a run of {n_lotes} batches does not write")
    n_off = off.count()
    if n_off:
        raise RuntimeError(f"{n_off} Parquet files lie where no partition of this tree belongs, or are misnamed")
    return index
