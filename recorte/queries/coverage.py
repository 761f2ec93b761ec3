"""Period coverage of each source and the periods a run selects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recorte.operators.coverage import PeriodBounds, coverage, coverage_all, within_bounds
from recorte.sources.datasets import CAGED, CNPJ, RAIS_ESTABELECIMENTOS, RAIS_VINCULOS
from recorte.sources.tables import SourceTables
from recorte.queries.sql_fragments import COVERAGE_CTE, with_ctes


def coverage_years_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years of the employment-link table (`ano, periodo`)."""
    return coverage(SourceTables(spark, source_dir).table(RAIS_VINCULOS.table), RAIS_VINCULOS)


def coverage_years_establishments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years of the annual establishment table (`ano, periodo`)."""
    return coverage(SourceTables(spark, source_dir).table(RAIS_ESTABELECIMENTOS.table), RAIS_ESTABELECIMENTOS)


def coverage_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of the movements table (`ano, mes, periodo`)."""
    return coverage(SourceTables(spark, source_dir).table(CAGED.table), CAGED)


def coverage_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry snapshot dates, from establishments only (`data, periodo`)."""
    return coverage(SourceTables(spark, source_dir).table(CNPJ.table), CNPJ)


def coverage_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four datasets' periods in one table."""
    return coverage_all(SourceTables(spark, source_dir))


def _selected_or_fail(cov: DataFrame, what: str) -> DataFrame:
    rows = cov.collect()
    if not rows:
        raise RuntimeError(f"no period selected for {what}")
    return cov.sparkSession.createDataFrame(rows, cov.schema)


def select_years(spark: SparkSession, source_dir: str, ano_inicial: int | None = None,
                 ano_final: int | None = None) -> DataFrame:
    """`tipo, ano` of each annual table within the year bounds; either empty fails."""
    tables = SourceTables(spark, source_dir)
    bounds = PeriodBounds(ano_inicial=ano_inicial, ano_final=ano_final)
    parts = []
    for spec in (RAIS_VINCULOS, RAIS_ESTABELECIMENTOS):
        cov = within_bounds(coverage(tables.table(spec.table), spec), spec, bounds)
        parts.append(_selected_or_fail(cov.select(F.lit(spec.tipo).alias("tipo"), "ano"), spec.plan_label))
    return parts[0].unionByName(parts[1])


def select_months(spark: SparkSession, source_dir: str, competencia_inicial: str | None = None,
                  competencia_final: str | None = None) -> DataFrame:
    """Month labels within the text bounds; none left fails."""
    bounds = PeriodBounds(competencia_inicial=competencia_inicial, competencia_final=competencia_final)
    cov = within_bounds(coverage_months(spark, source_dir), CAGED, bounds)
    return _selected_or_fail(cov.select("periodo"), CAGED.plan_label)


def select_snapshots(spark: SparkSession, source_dir: str, snapshot_inicial: str | None = None,
                     snapshot_final: str | None = None) -> DataFrame:
    """Snapshot labels within the text bounds; none left fails."""
    bounds = PeriodBounds(snapshot_inicial=snapshot_inicial, snapshot_final=snapshot_final)
    cov = within_bounds(coverage_snapshots(spark, source_dir), CNPJ, bounds)
    return _selected_or_fail(cov.select("periodo"), CNPJ.plan_label)


# Expected results as DuckDB SQL for the reports above, with no bounds.
COVERAGE_ALL_SOURCES_SQL = with_ctes(COVERAGE_CTE) + "SELECT base, tipo, periodo, ano, mes, snapshot FROM cov"
COVERAGE_YEARS_LINKS_SQL = with_ctes(COVERAGE_CTE) + "SELECT ano, periodo FROM cov WHERE tipo = 'vinculos'"
COVERAGE_YEARS_ESTABLISHMENTS_SQL = with_ctes(COVERAGE_CTE) + "SELECT ano, periodo FROM cov WHERE tipo = 'estabelecimentos'"
COVERAGE_MONTHS_SQL = with_ctes(COVERAGE_CTE) + "SELECT ano, mes, periodo FROM cov WHERE tipo = 'movimentacao'"
COVERAGE_SNAPSHOTS_SQL = with_ctes(COVERAGE_CTE) + "SELECT snapshot AS data, periodo FROM cov WHERE base = 'CNPJ'"
SELECT_YEARS_SQL = with_ctes(COVERAGE_CTE) + "SELECT tipo, ano FROM cov WHERE base = 'RAIS'"
SELECT_MONTHS_SQL = with_ctes(COVERAGE_CTE) + "SELECT periodo FROM cov WHERE base = 'Novo CAGED'"
SELECT_SNAPSHOTS_SQL = with_ctes(COVERAGE_CTE) + "SELECT periodo FROM cov WHERE base = 'CNPJ'"
