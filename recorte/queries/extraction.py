"""Extraction jobs run into a project folder, returning what they stored.

`saida` names the project folder; partitions finished there earlier are not
written again unless `sobrescrever` is set. Without it, each call gets a new
folder under the session's shared checkpoint folder (`spark.checkpoint.dir`).
The result is read back from the written partitions (or the manifest).
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recorte.operators.completeness import IncompleteExtract
from recorte.operators.coverage import PeriodBounds, Periods, selected_periods
from recorte.operators.grid import work_grid
from recorte.operators.selection import Selection, resolve_selection
from recorte.plans.extraction import (
    ExtractionConfig, extract_all, extract_dataset, run_manifest, stored_extract,
)
from recorte.plans.store import OutputStore
from recorte.queries.sql_fragments import COVERAGE_CTE, GRID_CTE, PRESENT_CTE, REGISTRY_CTE, selection_cte, with_ctes
from recorte.session import new_work_dir
from recorte.sources.datasets import (
    CAGED, CNPJ, RAIS_ESTABELECIMENTOS, RAIS_VINCULOS, SELECTION_TABLE, DatasetSpec,
)
from recorte.sources.tables import SourceTables


def run_dataset(spark: SparkSession, source_dir: str, spec: DatasetSpec, cfg: ExtractionConfig,
                root: str | None = None):
    """Run one dataset's extraction; returns (tables, store, selection, periods)."""
    tables = SourceTables(spark, source_dir)
    store = OutputStore(spark, root or new_work_dir(spark, spec.key))
    selection = resolve_selection(spark, tables.table(SELECTION_TABLE), cfg.arquivo, cfg.lote_tamanho, cfg.inline)
    periods = selected_periods(tables, spec, cfg.bounds)
    extract_dataset(spark, tables, store, spec, selection, cfg, periods)
    return tables, store, selection, periods


def _extract(spark, source_dir, spec, arquivo, bounds, modo, sobrescrever, saida) -> DataFrame:
    cfg = ExtractionConfig(arquivo=arquivo, bounds=bounds, validacao_municipios=modo, sobrescrever=sobrescrever)
    tables, store, selection, periods = run_dataset(spark, source_dir, spec, cfg, saida)
    return stored_extract(tables, store, spec, selection, periods)


def extract_annual_links(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv",
                         ano_inicial: int | None = None, ano_final: int | None = None,
                         modo: str = "warning", sobrescrever: bool = False, saida: str | None = None) -> DataFrame:
    """Employment links of the selection per year and batch, written and logged."""
    bounds = PeriodBounds(ano_inicial=ano_inicial, ano_final=ano_final)
    return _extract(spark, source_dir, RAIS_VINCULOS, arquivo, bounds, modo, sobrescrever, saida)


def extract_annual_establishments(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv",
                                  ano_inicial: int | None = None, ano_final: int | None = None,
                                  modo: str = "warning", sobrescrever: bool = False, saida: str | None = None) -> DataFrame:
    """Annual establishment records of the selection per year and batch."""
    bounds = PeriodBounds(ano_inicial=ano_inicial, ano_final=ano_final)
    return _extract(spark, source_dir, RAIS_ESTABELECIMENTOS, arquivo, bounds, modo, sobrescrever, saida)


def extract_monthly_movements(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv",
                              competencia_inicial: str | None = None, competencia_final: str | None = None,
                              modo: str = "warning", sobrescrever: bool = False, saida: str | None = None) -> DataFrame:
    """Hires and separations of the selection per month and batch, regime-tagged."""
    bounds = PeriodBounds(competencia_inicial=competencia_inicial, competencia_final=competencia_final)
    return _extract(spark, source_dir, CAGED, arquivo, bounds, modo, sobrescrever, saida)


def extract_registry_snapshots(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv",
                               snapshot_inicial: str | None = None, snapshot_final: str | None = None,
                               modo: str = "warning", sobrescrever: bool = False, saida: str | None = None) -> DataFrame:
    """Registry establishments with company and tax attributes per snapshot and batch."""
    bounds = PeriodBounds(snapshot_inicial=snapshot_inicial, snapshot_final=snapshot_final)
    return _extract(spark, source_dir, CNPJ, arquivo, bounds, modo, sobrescrever, saida)


def extract_all_datasets(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv",
                         modo: str = "warning", saida: str | None = None) -> DataFrame:
    """All four extractions in order for one selection; the run's manifest."""
    tables = SourceTables(spark, source_dir)
    store = OutputStore(spark, saida or new_work_dir(spark, "all"))
    result = extract_all(spark, tables, store, ExtractionConfig(arquivo=arquivo, validacao_municipios=modo))
    return run_manifest(store, result.run_id)


def cell_history(spark: SparkSession, tables: SourceTables, store: OutputStore, spec: DatasetSpec,
                 selection: Selection, periods: Periods) -> DataFrame:
    """Per grid cell: rows stored now (`linhas`) and manifest rows ever written (`escritas`)."""
    grid = work_grid(spark, spec, periods.labels, selection.n_lotes).select("periodo", "lote")
    stored = stored_extract(tables, store, spec, selection, periods).groupBy("periodo", "lote").agg(
        F.count(F.lit(1)).alias("linhas")
    )
    logged = run_manifest(store).filter((F.col("base") == spec.base) & (F.col("tipo") == spec.tipo)) \
        .groupBy("periodo", "lote").agg(F.count(F.lit(1)).alias("escritas"))
    return grid.join(stored, ["periodo", "lote"], "left").join(logged, ["periodo", "lote"], "left").select(
        "periodo", "lote",
        F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas"),
        F.coalesce("escritas", F.lit(0)).cast("int").alias("escritas"),
    )


def rerun_without_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the links extraction twice with the same inputs; the second writes nothing."""
    cfg = ExtractionConfig()
    tables, store, selection, periods = run_dataset(spark, source_dir, RAIS_VINCULOS, cfg)
    run_dataset(spark, source_dir, RAIS_VINCULOS, cfg, store.root)
    return cell_history(spark, tables, store, RAIS_VINCULOS, selection, periods)


def overwrite_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the establishments extraction, then again with overwrite on."""
    tables, store, selection, periods = run_dataset(spark, source_dir, RAIS_ESTABELECIMENTOS, ExtractionConfig())
    run_dataset(spark, source_dir, RAIS_ESTABELECIMENTOS, ExtractionConfig(sobrescrever=True), store.root)
    return cell_history(spark, tables, store, RAIS_ESTABELECIMENTOS, selection, periods)


def strict_mode_partial_run(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv") -> DataFrame:
    """Movements in strict mode: cells written, in run order, before the first incomplete one.

    The incomplete cell that stopped the run, and its missing codes, are named in a warning.
    """
    root = new_work_dir(spark, "strict")
    try:
        run_dataset(spark, source_dir, CAGED, ExtractionConfig(arquivo=arquivo, validacao_municipios="strict"), root)
    except IncompleteExtract as stop:
        warnings.warn(f"strict run stopped: {stop}", RuntimeWarning, stacklevel=2)
    store = OutputStore(spark, root)
    return run_manifest(store).select("periodo", "lote", "linhas")


# Expected results as DuckDB SQL: municipios.csv, batches of 5, no bounds.
_SEL = with_ctes(selection_cte())
EXTRACT_ANNUAL_LINKS_SQL = _SEL + """
SELECT v.*, printf('%04d', v.ano) AS periodo, s.lote
FROM rais_vinculos AS v JOIN sel AS s ON v.id_municipio = s.id_municipio
WHERE v.ano IS NOT NULL
"""
EXTRACT_ANNUAL_ESTABLISHMENTS_SQL = _SEL + """
SELECT v.*, printf('%04d', v.ano) AS periodo, s.lote
FROM rais_estabelecimentos AS v JOIN sel AS s ON v.id_municipio = s.id_municipio
WHERE v.ano IS NOT NULL
"""
EXTRACT_MONTHLY_MOVEMENTS_SQL = _SEL + """
SELECT v.*, 'novo_caged' AS regime_caged, printf('%04d-%02d', v.ano, v.mes) AS periodo, s.lote
FROM caged_movimentacao AS v JOIN sel AS s ON v.id_municipio = s.id_municipio
WHERE v.ano IS NOT NULL AND v.mes IS NOT NULL
"""
EXTRACT_REGISTRY_SNAPSHOTS_SQL = with_ctes(selection_cte(), REGISTRY_CTE) + \
    "SELECT * EXCLUDE (com_empresa, com_simples) FROM enriched"

_CELLS = """
SELECT g.periodo, g.lote, CAST(count(v.id_municipio) AS BIGINT) AS linhas, CAST({escritas} AS INTEGER) AS escritas
FROM grid AS g
LEFT JOIN (SELECT x.*, s.lote FROM {table} AS x JOIN sel AS s ON x.id_municipio = s.id_municipio) AS v
  ON printf('%04d', v.ano) = g.periodo AND v.lote = g.lote
WHERE g.tipo = '{tipo}'
GROUP BY g.periodo, g.lote
"""
RERUN_WITHOUT_CHANGES_SQL = with_ctes(selection_cte(), COVERAGE_CTE, GRID_CTE) + \
    _CELLS.format(escritas=1, table="rais_vinculos", tipo="vinculos")
OVERWRITE_RERUN_SQL = with_ctes(selection_cte(), COVERAGE_CTE, GRID_CTE) + \
    _CELLS.format(escritas=2, table="rais_estabelecimentos", tipo="estabelecimentos")
STRICT_MODE_PARTIAL_RUN_SQL = with_ctes(selection_cte(), COVERAGE_CTE, PRESENT_CTE, GRID_CTE) + """
, cells AS (
  SELECT g.periodo, g.lote,
         (SELECT count(*) FROM sel AS s WHERE s.lote = g.lote AND NOT EXISTS (
            SELECT 1 FROM present AS p WHERE p.base = 'Novo CAGED' AND p.periodo = g.periodo
            AND p.id_municipio = s.id_municipio)) AS faltam,
         (SELECT count(*) FROM caged_movimentacao AS v JOIN sel AS s ON v.id_municipio = s.id_municipio
          WHERE s.lote = g.lote AND printf('%04d-%02d', v.ano, v.mes) = g.periodo) AS linhas,
         row_number() OVER (ORDER BY g.lote, g.periodo) AS k
  FROM grid AS g WHERE g.base = 'Novo CAGED'
),
stop AS (SELECT coalesce(min(k), 1000000000) AS k FROM cells WHERE faltam > 0)
SELECT periodo, lote, CAST(linhas AS BIGINT) AS linhas FROM cells WHERE k < (SELECT k FROM stop)
"""
