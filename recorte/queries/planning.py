"""Planning reports: the dry-run plan and the scan-size estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recorte.operators.coverage import PeriodBounds, periods_of_all
from recorte.operators.planning import scan_estimates
from recorte.plans.dry_run import plan_run
from recorte.plans.extraction import ExtractionConfig
from recorte.plans.store import OutputStore
from recorte.session import new_work_dir
from recorte.sources.datasets import ALL_DATASETS
from recorte.sources.tables import SourceTables


def plan_dry_run(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv",
                 bounds: PeriodBounds = PeriodBounds()) -> DataFrame:
    """Per dataset: periods, batches, reads, partitions and estimated bytes; plans written."""
    tables = SourceTables(spark, source_dir)
    store = OutputStore(spark, new_work_dir(spark, "plan"))
    return plan_run(spark, tables, store, ExtractionConfig(arquivo=arquivo, bounds=bounds))


def scan_size_estimate(spark: SparkSession, source_dir: str, bounds: PeriodBounds = PeriodBounds()) -> DataFrame:
    """Bytes each source table would be read for, per selected period and in total."""
    tables = SourceTables(spark, source_dir)
    return scan_estimates(spark, tables, periods_of_all(tables, bounds=bounds), ALL_DATASETS)
