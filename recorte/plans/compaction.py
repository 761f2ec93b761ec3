"""Packing the files of cells that many small writes have split up.

Replacing a cell's files is not atomic: Spark takes the old ones away before it
puts the new ones in place. So the packed rows are first written beside the store
and noted in `dados/controle/compactacoes`. If a run stops while it replaces
cells, the next one finds the note and puts back what is missing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recorte.plans.store import Cell, OutputStore, StoredCell
from recorte.session import new_work_dir
from recorte.sources.datasets import DatasetSpec

TARGET_BYTES = 128 * 1024 * 1024
NOTE = "momento timestamp, tipo string, copia string, concluida boolean"
CELL = ["periodo", "lote"]


def cell_files(store: OutputStore, spec: DatasetSpec) -> DataFrame:
    """`periodo, lote, arquivos, bytes`: number and total size of each cell's data files."""
    return store.stored_files(spec).groupBy(*CELL).agg(F.count("*").alias("arquivos"), F.sum("length").alias("bytes"))


def compact(store: OutputStore, spec: DatasetSpec, target_bytes: int = TARGET_BYTES) -> list[Cell]:
    """Pack the files of split cells into one, or into files of about the target size; returns those rewritten.

    Rows stay as they are. A cell larger than the target is left alone unless it has
    more than twice the files it needs, so compacting again rewrites nothing.
    """
    finish_interrupted(store, spec)
    full_files = F.greatest(F.floor(F.col("bytes") / target_bytes), F.lit(1))
    most = F.when(F.col("bytes") <= target_bytes, 1).otherwise(2 * full_files)
    split = cell_files(store, spec).filter(F.col("arquivos") > most).select(*CELL, full_files.cast("int").alias("partes")).collect()
    if not split:
        return []
    cells = [(r.periodo, r.lote) for r in split]
    rows = store.cells_as_stored(spec, cells)
    parts = store.spark.createDataFrame([tuple(r) for r in split], "periodo string, lote int, partes int")
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in CELL]), F.col("partes"))
    copy = new_work_dir(store.spark, "compacted")
    rows.join(F.broadcast(parts), CELL).withColumn("_parte", part).drop("partes").write.partitionBy(*CELL).parquet(copy)
    _note(store, spec, copy, done=False)
    _replace(store, spec, copy, cells)
    return sorted(cells)


def finish_interrupted(store: OutputStore, spec: DatasetSpec) -> None:
    """Put back cells that an interrupted compaction took away."""
    for note in _open_notes(store, spec):
        held = {(r.periodo, r.lote): r.n for r in _copied(store, note.copia).groupBy(*CELL).agg(F.count("*").alias("n")).collect()}
        stored = store.row_counts(spec, list(held))
        _replace(store, spec, note.copia, [cell for cell, n in held.items() if stored.get(cell, 0) < n])


def _copied(store: OutputStore, copy: str) -> DataFrame:
    fields = [f for f in store.spark.read.parquet(copy).schema.fields if f.name not in CELL]
    return store.spark.read.schema(T.StructType([*fields, *CELL_FIELDS])).parquet(copy)


CELL_FIELDS = [T.StructField("periodo", T.StringType()), T.StructField("lote", T.IntegerType())]


def _replace(store: OutputStore, spec: DatasetSpec, copy: str, cells: list[Cell]) -> None:
    """Write the copied rows over the cells, log the new files under the same row digests, and close the note."""
    if cells:
        wanted = F.broadcast(store.spark.createDataFrame(cells, "periodo string, lote int"))
        packed = _copied(store, copy).join(wanted, CELL, "left_semi").repartition(*CELL, "_parte").drop("_parte")
        packed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*CELL).parquet(store.processed(spec))
        logged = {(r.periodo, r.lote): r for r in store.latest_entries(spec).collect()}
        now = store.describe_cells(spec, cells, packed.schema)
        codes = {(p, n): logged[p, n].codigos_lote if (p, n) in logged else None for p, n in cells}
        digests = {c: logged[c].hash_linhas if c in logged else held.hash_linhas for c, held in now.items()}
        for code in set(codes.values()):
            same = {c: StoredCell(now[c].linhas, now[c].sha256, digests[c]) for c in cells if codes[c] == code}
            store.log_cells(spec, same, "compactacao", {n: code for _, n in same})
    _note(store, spec, copy, done=True)


def _note(store: OutputStore, spec: DatasetSpec, copy: str, done: bool) -> None:
    row = [(datetime.now(timezone.utc), f"{spec.base}/{spec.tipo}", copy, done)]
    store.spark.createDataFrame(row, NOTE).coalesce(1).write.mode("append").parquet(store.control("compactacoes"))


def _open_notes(store: OutputStore, spec: DatasetSpec) -> list:
    if not store.exists(store.control("compactacoes")):
        return []
    notes = store.spark.read.schema(NOTE).parquet(store.control("compactacoes")).filter(F.col("tipo") == f"{spec.base}/{spec.tipo}")
    return notes.groupBy("copia").agg(F.bool_or("concluida").alias("concluida"), F.min("momento").alias("momento")).filter(
        "NOT concluida").orderBy("momento").collect()
