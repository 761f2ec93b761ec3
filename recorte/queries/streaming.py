"""Continuous movements extraction over the source table, run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recorte.operators.selection import resolve_selection
from recorte.plans.store import OutputStore
from recorte.queries.extraction import EXTRACT_MONTHLY_MOVEMENTS_SQL
from recorte.session import new_work_dir
from recorte.sources.datasets import CAGED, SELECTION_TABLE
from recorte.sources.tables import SourceTables
from recorte.streaming.movements import labelled_movements, start_movement_stream, stream_source


def stream_monthly_movements(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv") -> DataFrame:
    """Stream the movements table into the month and batch cells of a new store; the rows it then holds."""
    tables = SourceTables(spark, source_dir)
    selection = resolve_selection(spark, tables.table(SELECTION_TABLE), arquivo)
    source = tables.table(CAGED.table)
    work = new_work_dir(spark, "stream")
    store = OutputStore(spark, work)
    folder, pattern = stream_source(tables.path(CAGED.table), source)
    start_movement_stream(folder, source.schema, selection, store, f"{work}/checkpoint", pattern).awaitTermination()
    return store.read_cells(CAGED, labelled_movements(source, selection).schema)


# The stream's final result equals the batch extraction without bounds.
STREAM_MONTHLY_MOVEMENTS_SQL = EXTRACT_MONTHLY_MOVEMENTS_SQL
