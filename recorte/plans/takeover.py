"""Taking over the partition files of earlier runs into stores of this library.

Earlier runs kept one named file per cell. Each of their project roots becomes a
store: the rows of a file are written as they are, with the file's own columns,
into the cell that its name gives, and logged. Cells that a store already has are
left alone, so a takeover that stopped goes on where it was, and a second one
changes nothing.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recorte.functions.labels import base_name
from recorte.functions.parquet_files import decoded_rows, footer_bytes, spark_schema
from recorte.operators import audit as A
from recorte.operators.selection import Selection
from recorte.plans.store import MANIFEST_SCHEMA, OutputStore, batch_fingerprint, cell_fingerprints, digest_of_files
from recorte.session import kept, new_work_dir
from recorte.sources.datasets import ALL_DATASETS, DatasetSpec

#: Stores that cells are moved into at the same time.
ROOTS_AT_ONCE = 8
#: Cells that one task writes, on average. Most are small, so that creating their files takes the time.
CELLS_PER_TASK = 40
CELL = ["raiz", "base", "tipo", "periodo", "lote"]


def store_root(destination: str, raiz: str) -> str:
    """Where the store of an earlier project root lies below `destination`."""
    name = raiz.rstrip("/").rsplit("/", 1)[-1]
    return f"{destination.rstrip('/')}/{name}-{hashlib.sha256(raiz.encode()).hexdigest()[:8]}"


def _period_label() -> Column:
    month = F.format_string("%04d-%02d", "ano", "mes")
    return F.when(F.col("snapshot").isNotNull(), F.col("snapshot")).when(F.col("mes").isNotNull(), month).otherwise(
        F.format_string("%04d", "ano"))


def _with_schemas(files: DataFrame, footer: str) -> DataFrame:
    """`files` with the schema that each footer tells, as JSON, in its place."""
    fields = [f for f in files.schema.fields if f.name != footer]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = pa.array([spark_schema(f.as_py()).json() for f in batch.column(footer)], pa.string())
            rest = batch.drop_columns([footer])
            yield pa.RecordBatch.from_arrays([*rest.columns, told], names=[*rest.schema.names, "esquema"])

    return files.mapInArrow(read, T.StructType([*fields, T.StructField("esquema", T.StringType())]))


def judged_files(files: DataFrame) -> DataFrame:
    """Every file's `raiz, caminho`, dataset and cell, and the reason (`motivo`) why it can't be taken over, if any.

    `files` lists `raiz, caminho, tamanho, conteudo`. Reasons are 'outra_pasta' (in no
    data folder), 'fora_do_padrao' (misnamed), 'outro_tipo' (named for the other
    annual table), 'ilegivel' and 'sem_linhas'.
    """
    stats = A.inspected(A.parsed_names(A.listed_files(files)), digest=False)
    other_table = (F.col("base") == "RAIS") & ~F.col("nome_arquivo").startswith(F.concat(F.lit("rais_"), "tipo", F.lit("_")))
    reason = (F.when(~F.col("padrao"), "fora_do_padrao").when(other_table, "outro_tipo").when(~F.col("legivel"), "ilegivel")
              .when(F.col("linhas") <= 0, "sem_linhas"))
    judged = stats.select("raiz", F.concat_ws("/", F.rtrim("raiz", F.lit("/")), "arquivo").alias("caminho"), "base", "tipo",
                          _period_label().alias("periodo"), "lote", reason.alias("motivo"), F.lit(True).alias("considerado"))
    return files.select("raiz", "caminho").join(judged, ["raiz", "caminho"], "left").withColumn(
        "motivo", F.when(F.col("considerado").isNull(), "outra_pasta").otherwise(F.col("motivo"))).drop("considerado")


def _logged_cells(stores: dict[str, OutputStore]) -> DataFrame | None:
    """The cells that the manifests of `stores` (by project root) hold already, or None without any manifest."""
    old = {raiz: store for raiz, store in stores.items() if store.exists(store.manifest_path)}
    if not old:
        return None
    spark = next(iter(old.values())).spark
    names = spark.createDataFrame([(raiz, store.root.rsplit("/", 1)[-1]) for raiz, store in old.items()], "raiz string, loja string")
    entries = spark.read.schema(MANIFEST_SCHEMA).parquet(*[store.manifest_path for store in old.values()])
    owner = F.regexp_extract("_metadata.file_path", r"([^/]+)/dados/controle/manifesto_execucoes/[^/]+$", 1)
    return entries.select(owner.alias("loja"), "base", "tipo", "periodo", "lote").join(F.broadcast(names), "loja").select(*CELL)


def _log_of(cells: DataFrame, folders: DataFrame, staged: str, codes: dict[int, str]) -> DataFrame:
    """Manifest rows, with the store's number `loja`, of the cells that lie in `staged`.

    `cells` has their fingerprints, `folders` what each `conjunto` is.
    """
    files = cells.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").load(staged)
    parts = [F.regexp_extract("path", r"/conjunto=([0-9]+)/periodo=([^/]+)/lote=([0-9]+)/[^/]+$", i) for i in (1, 2, 3)]
    digests = files.select(parts[0].cast("int").alias("conjunto"), parts[1].alias("periodo"), parts[2].cast("int").alias("lote"),
                           base_name(F.col("path")).alias("nome"), F.sha2("content", 256).alias("sha256")).groupBy(
        "conjunto", "periodo", "lote").agg(digest_of_files("nome", "sha256").alias("sha256"))
    known = cells.sparkSession.createDataFrame(list(codes.items()), "lote int, codigos_lote string")
    return cells.join(digests, ["conjunto", "periodo", "lote"]).join(F.broadcast(folders), "conjunto").join(
        F.broadcast(known), "lote", "left").withColumns({
            "timestamp_utc": F.current_timestamp(),
            "arquivo": F.concat("pasta", F.lit("/periodo="), "periodo", F.lit("/lote="), F.col("lote").cast("string")),
            "linhas": F.col("n"),
            "municipios_faltantes": F.lit(""),
            "municipios_faltantes_snapshot": F.lit(None).cast("string"),
            "run_id": F.lit("importacao"),
            "hash_linhas": F.col("h").cast("string"),
        }).select(*MANIFEST_SCHEMA.names, "loja")


def take_over(files: DataFrame, destination: str, selection: Selection | None = None) -> DataFrame:
    """Write and log the cells of earlier output files; returns the files' cells (`raiz, base, tipo, periodo, lote`).

    Give the `selection` that the earlier runs used, and later extractions with it
    skip what was taken over. The files left out are listed with their reasons in
    `<destination>/arquivos_nao_importados`.

    The cells of all roots are written together, in one job for each set of columns,
    and then moved into their stores, so that many small roots take few jobs.
    """
    spark, destination = files.sparkSession, destination.rstrip("/")
    judged = kept(judged_files(files), "judged-files")
    judged.filter("motivo IS NOT NULL").select("raiz", "caminho", "motivo").coalesce(1).write.mode("overwrite").option(
        "header", True).csv(f"{destination}/arquivos_nao_importados")
    taken = judged.filter("motivo IS NULL").drop("motivo")

    found = sorted(tuple(r) for r in taken.select("raiz", "base", "tipo").distinct().collect())
    stores = {raiz: OutputStore(spark, store_root(destination, raiz)) for raiz in sorted({raiz for raiz, _, _ in found})}
    logged = _logged_cells(stores)
    missing = taken if logged is None else taken.join(logged, CELL, "left_anti")

    number = {raiz: i for i, raiz in enumerate(stores)}
    folders = spark.createDataFrame(
        [(i, number[raiz], raiz, base, tipo, f"dados/processado/{_spec(base, tipo).folder}") for i, (raiz, base, tipo) in enumerate(found)],
        "conjunto int, loja int, raiz string, base string, tipo string, pasta string")
    described = _with_schemas(files.join(missing, ["raiz", "caminho"]).join(F.broadcast(folders), ["raiz", "base", "tipo"]).select(
        "conjunto", "periodo", "lote", "conteudo", footer_bytes(F.col("conteudo")).alias("rodape")), "rodape")
    work = new_work_dir(spark, "earlier-files")
    described.withColumn("grupo", F.xxhash64("esquema")).write.partitionBy("grupo").parquet(work)
    held = spark.read.schema(T.StructType([*described.schema.fields, T.StructField("grupo", T.LongType())])).parquet(work)
    groups = held.groupBy("grupo", "esquema").agg(F.count("*").alias("arquivos")).collect()
    if not groups:
        return taken.select(*CELL)

    # Below the destination, as folders can be moved within one file system only.
    staged = f"{destination}/importacao-{uuid.uuid4().hex[:12]}"
    cells = []
    for group in groups:
        mine = held.filter(F.col("grupo") == group.grupo).select("conjunto", "periodo", "lote", "conteudo")
        mine = mine.repartition(group.arquivos // CELLS_PER_TASK + 1, "conjunto", "periodo", "lote")
        rows = decoded_rows(mine, "conteudo", T.StructType.fromJson(json.loads(group.esquema)))
        rows.write.mode("append").partitionBy("conjunto", "periodo", "lote").parquet(f"{staged}/celulas")
        cells.append(cell_fingerprints(rows, "conjunto"))
    codes = {n: batch_fingerprint(c) for n, c in selection.batch_codes().items()} if selection else {}
    log = _log_of(reduce(DataFrame.union, cells), folders, f"{staged}/celulas", codes)
    log.repartition("loja").write.partitionBy("loja").parquet(f"{staged}/manifestos")

    sets: dict[str, list[tuple[int, str, str]]] = {}
    for i, (raiz, base, tipo) in enumerate(found):
        sets.setdefault(raiz, []).append((i, base, tipo))

    def settle(raiz: str) -> None:
        """Move the cells of one root into its store, then their log, which commits them."""
        for i, base, tipo in sets[raiz]:
            stores[raiz].take_in_cells(_spec(base, tipo), f"{staged}/celulas/conjunto={i}")
        stores[raiz].take_in_log(f"{staged}/manifestos/loja={number[raiz]}")

    with ThreadPoolExecutor(ROOTS_AT_ONCE) as pool:
        list(pool.map(settle, stores))
    return taken.select(*CELL)


def _spec(base: str, tipo: str) -> DatasetSpec:
    return next(s for s in ALL_DATASETS if (s.base, s.tipo) == (base, tipo))


def stored_cells(taken: DataFrame, destination: str) -> DataFrame:
    """Rows (`linhas`) and distinct codes (`municipios`) that the stores hold in the cells taken over."""
    spark = taken.sparkSession
    stores = [(r.raiz, r.base, r.tipo, OutputStore(spark, store_root(destination, r.raiz)), _spec(r.base, r.tipo))
              for r in taken.select("raiz", "base", "tipo").distinct().collect()]
    if not stores:
        return taken.select(*CELL, F.lit(0).cast("long").alias("linhas"), F.lit(0).cast("long").alias("municipios"))
    folder_of = spark.createDataFrame([(*r[:3], r[3].processed(r[4])[len(destination.rstrip("/")):]) for r in stores],
                                      "raiz string, base string, tipo string, pasta string")
    rows = spark.read.schema("id_municipio string").option("recursiveFileLookup", "true").parquet(*[r[3].processed(r[4]) for r in stores])
    parts = [F.regexp_extract("_metadata.file_path", r"(/[^/]+/dados/processado/.+)/periodo=([^/]+)/lote=([0-9]+)/", i) for i in (1, 2, 3)]
    counted = rows.groupBy(parts[0].alias("pasta"), parts[1].alias("periodo"), parts[2].cast("int").alias("lote")).agg(
        F.count("*").alias("linhas"), F.count_distinct("id_municipio").alias("municipios"))
    return taken.join(counted.join(folder_of, "pasta"), CELL).select(*CELL, "linhas", "municipios")
