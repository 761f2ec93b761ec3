"""Mending the output trees of earlier runs.

The trees are given as a listing of their files with the bytes, and the log of
their runs. A cell is sound if its latest log entry says that it has no rows, or
if its file is there and has the logged checksum. Every other cell is extracted
again, for the municipality codes that its batch had then, which the log holds.

The mended trees are written to a new folder in the same form, as the tables
`arquivos_saida` and `manifesto_execucoes`, so that they can be repaired again.
Cells extracted again lie in folders (`periodo=/lote=`), with one or more files for
each municipality. Trees of the same sources often want the same municipality and
period: it is extracted once, and all of them get the same files. The table keeps
such bytes once in each part of it, by Parquet's dictionary encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recorte.functions.labels import base_name
from recorte.functions.literals import column_in
from recorte.functions.names import DATA_FOLDERS, PROCESSED_PREFIX
from recorte.functions.parquet_files import encoded_files
from recorte.operators.audit import latest_entries
from recorte.operators.coverage import Periods, periods_of_all
from recorte.plans.extraction import enriched_slice
from recorte.plans.store import digest_of_files
from recorte.session import kept
from recorte.sources.datasets import ALL_DATASETS, CNPJ, LOGGED_RUNS_TABLE, OUTPUT_FILES_TABLE, DatasetSpec
from recorte.sources.tables import SourceTables

CELL = ["raiz", "base", "tipo", "periodo", "lote"]
#: Dictionaries large enough for whole files, and small row groups, as a dictionary lasts for one row group.
SHARED_CONTENTS = {"parquet.dictionary.page.size": str(64 * 2**20), "parquet.block.size": str(16 * 2**20)}
KEPT, REWRITTEN, NO_CODES = "mantida", "reescrita", "sem_codigos"


def _logged_path(path: str) -> Column:
    """What a log calls a file: its own path, or its cell's folder."""
    return F.regexp_replace(path, r"(/periodo=[^/]+/lote=[0-9]+)/[^/]+$", "$1")


def _cell_folder() -> Column:
    """Where a cell extracted again lies below its root; fails for an unknown dataset."""
    folder = F.raise_error(F.concat(F.lit("no such dataset: "), F.concat_ws("/", "base", "tipo"))).cast("string")
    for path, base, tipo in DATA_FOLDERS:
        folder = F.when((F.col("base") == base) & (F.col("tipo") == tipo), F.lit(path)).otherwise(folder)
    return F.concat(F.lit(PROCESSED_PREFIX), folder, F.lit("/periodo="), "periodo", F.lit("/lote="), F.col("lote").cast("string"))


def judged_cells(log: DataFrame, files: DataFrame) -> DataFrame:
    """The latest log entry of every cell, with the path it names (`caminho`) and what to do about it (`acao`).

    'mantida': the cell is sound. 'reescrita': it has to be extracted again.
    'sem_codigos': it would have to be, but the codes of its batch were not logged.
    """
    digests = files.select(_logged_path("caminho").alias("caminho"), base_name(F.col("caminho")).alias("nome"),
                           F.sha2("conteudo", 256).alias("atual"))
    found = digests.groupBy("caminho").agg(digest_of_files("nome", "atual").alias("atual"))
    entries = latest_entries(log, *CELL).withColumn("caminho", F.concat("raiz", F.lit("/"), "arquivo"))
    sound = ((F.col("linhas") == 0) & F.col("arquivo").isNull()) | ((F.col("linhas") > 0) & (F.col("atual") == F.col("sha256")))
    action = F.when(sound, KEPT).when(F.col("municipios_lote").isNull(), NO_CODES).otherwise(REWRITTEN)
    return entries.join(found, "caminho", "left").withColumn("acao", action).drop("atual")


def _rows_wanted(tables: SourceTables, periods: Periods, wanted: DataFrame, codes: list[str]) -> DataFrame:
    """The rows that the dataset's extraction gives for the `wanted` periods and municipalities, each a batch (`lote`) of its own.

    However many cells want the same municipality and period, its rows come once.
    """
    spec = periods.spec
    source = tables.table(spec.table)
    rows = source.filter(periods.source_filter() & column_in("id_municipio", codes)).withColumn("periodo", spec.period_label())
    mine = wanted.filter((F.col("base") == spec.base) & (F.col("tipo") == spec.tipo)).select("periodo", "id_municipio").distinct()
    found = spec.tag(rows.join(mine, ["periodo", "id_municipio"], "left_semi")).withColumn("lote", F.col("id_municipio"))
    if spec.key == CNPJ.key:
        found = enriched_slice(tables, kept(found, "registry-slice"), periods)
    keys = ["periodo", "lote"]
    return found.select(*source.columns, *[c for c in found.columns if c not in (*source.columns, *keys)], *keys)


def _extract_again(tables: SourceTables, wanted: DataFrame) -> DataFrame:
    """Files (`nome, linhas, conteudo, sha256`) with the rows of each `base, tipo, periodo, id_municipio` in `wanted`.

    The driver gets the periods and municipality codes wanted of each dataset, for the scans' filters.
    """
    needs = {(r.base, r.tipo): r for r in wanted.groupBy("base", "tipo").agg(
        F.collect_set("periodo").alias("periodos"), F.collect_set("id_municipio").alias("codigos")).collect()}
    specs: list[DatasetSpec] = [s for s in ALL_DATASETS if (s.base, s.tipo) in needs]
    periods = periods_of_all(tables, specs, require=False) if specs else {}
    files = tables.spark.createDataFrame(
        [], "base string, tipo string, periodo string, id_municipio string, nome string, linhas long, conteudo binary")
    for spec in specs:
        need = needs[spec.base, spec.tipo]
        rows = _rows_wanted(tables, periods[spec.key].restrict(need.periodos), wanted, need.codigos)
        files = files.union(encoded_files(rows, ["periodo", "lote"]).select(F.lit(spec.base), F.lit(spec.tipo), "*"))
    return kept(files.withColumn("sha256", F.sha2("conteudo", 256)), "extracted-files")


def _new_entries(log: DataFrame, mended: DataFrame) -> DataFrame:
    """Log entries of the cells extracted again, newer than all others of their cells.

    The codes missing in a whole snapshot stay as logged: the log doesn't hold the whole selection.
    """
    last = log.groupBy("raiz").agg(F.max("linha").alias("ultima"))
    place = F.row_number().over(Window.partitionBy("raiz").orderBy("base", "tipo", "periodo", "lote"))
    missing = F.array_except(F.array_compact("municipios_lote"), F.coalesce("achados", F.array().cast("array<string>")))
    return mended.join(last, "raiz").withColumns({
        "linha": F.col("ultima") + place,
        "timestamp_utc": F.greatest(F.current_timestamp(), "timestamp_utc"),
        "arquivo": F.when(F.col("n") > 0, F.col("pasta")),
        "linhas": F.coalesce("n", F.lit(0)).cast("long"),
        "sha256": F.col("sha256_novo"),
        "municipios_faltantes": F.array_join(F.array_sort(missing), "|"),
    }).select(*log.columns)


def repair_trees(tables: SourceTables, destination: str) -> DataFrame:
    """Write the mended trees below `destination`, a new folder; returns what was done about each cell.

    `raiz, base, tipo, periodo, lote, acao, linhas`; see `judged_cells` for `acao`.
    Sound files and files that no log names are copied byte for byte. The file of a
    cell extracted again is left out, unless another cell's entry names it too. A
    cell without any row in the sources is logged as empty. Repairing the result
    again extracts nothing.
    """
    spark, files, log = tables.spark, tables.table(OUTPUT_FILES_TABLE), tables.table(LOGGED_RUNS_TABLE)
    cells = kept(judged_cells(log, files).withColumn("celula", F.sha2(F.to_json(F.struct(*CELL)), 256)), "judged-cells")
    again = cells.filter(F.col("acao") == REWRITTEN).withColumn("pasta", _cell_folder())
    wanted = kept(again.select("celula", "base", "tipo", "periodo", F.explode_outer(
        F.array_distinct(F.array_compact("municipios_lote"))).alias("id_municipio")), "wanted-codes")
    new_files = _extract_again(tables, wanted)
    contents = ["base", "tipo", "periodo", "id_municipio"]
    found = wanted.join(new_files.drop("conteudo"), contents).groupBy("celula").agg(
        F.sum(new_files["linhas"]).alias("n"), F.collect_set("id_municipio").alias("achados"),
        digest_of_files("nome", "sha256").alias("sha256_novo"))
    mended = kept(again.join(found, "celula", "left"), "mended-cells")

    # Read from storage, these have a known size, so that few of them are broadcast and the files' bytes stay where they are.
    folder = F.concat("raiz", F.lit("/"), "pasta")
    named = mended.select(F.explode(F.array("caminho", folder)).alias("nome_no_registro"))
    others = cells.filter(F.col("acao") != REWRITTEN).select(F.col("caminho").alias("nome_no_registro"))
    replaced = kept(named.join(others, "nome_no_registro", "left_anti").distinct(), "replaced-files")
    old = files.join(replaced, _logged_path("caminho") == F.col("nome_no_registro"), "left_anti")
    places = kept(wanted.join(mended.select("celula", "raiz", folder.alias("pasta")), "celula").select(
        *contents, "raiz", "pasta"), "places-of-files")
    new = new_files.join(places, contents).select(
        "raiz", F.concat_ws("/", "pasta", "nome").alias("caminho"), F.octet_length("conteudo").cast("long").alias("tamanho"),
        F.current_timestamp().alias("modificado"), "conteudo")
    target = SourceTables(spark, destination)
    old.unionByName(new, allowMissingColumns=True).write.options(**SHARED_CONTENTS).parquet(target.path(OUTPUT_FILES_TABLE))
    log.unionByName(_new_entries(log, mended)).write.parquet(target.path(LOGGED_RUNS_TABLE))

    rows = F.when(F.col("acao") == KEPT, F.col("linhas")).when(F.col("acao") == REWRITTEN, F.coalesce("n", F.lit(0)))
    return cells.join(mended.select("celula", "n"), "celula", "left").select(*CELL, "acao", rows.cast("long").alias("linhas"))
