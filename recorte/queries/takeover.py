"""Taking over what earlier runs extracted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recorte.plans.takeover import stored_cells, take_over
from recorte.session import new_work_dir
from recorte.sources.datasets import OUTPUT_FILES_TABLE
from recorte.sources.tables import SourceTables


def import_earlier_outputs(spark: SparkSession, source_dir: str, destino: str | None = None) -> DataFrame:
    """Turn each earlier output tree into a store below `destino`; rows and municipalities of every cell taken over."""
    destino = destino or new_work_dir(spark, "takeover")
    taken = take_over(SourceTables(spark, source_dir).table(OUTPUT_FILES_TABLE), destino)
    return stored_cells(taken, destino)
