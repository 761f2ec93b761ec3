"""Registry snapshot reports: the slice, its roots, reduced lookups, enrichment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recorte.operators.coverage import PeriodBounds, Periods, selected_periods
from recorte.operators.enrich import (
    COMPANY_FLAG, TAX_FLAG, company_roots as roots_of, enrich, reduce_companies, reduce_tax, tax_by_snapshot,
)
from recorte.operators.extract import slice_with_batches
from recorte.operators.selection import DEFAULT_BATCH_SIZE, Selection, resolve_selection
from recorte.sources.datasets import CNPJ, COMPANY_TABLE, SELECTION_TABLE, TAX_TABLE
from recorte.sources.tables import SourceTables
from recorte.queries.sql_fragments import REGISTRY_CTE, selection_cte, with_ctes


@dataclass(frozen=True)
class RegistryInputs:
    tables: SourceTables
    selection: Selection
    periods: Periods

    def slice(self) -> DataFrame:
        return slice_with_batches(self.tables.table(CNPJ.table), CNPJ, self.periods, self.selection)

    def roots(self) -> DataFrame:
        return roots_of(self.slice())

    def companies(self) -> DataFrame:
        return reduce_companies(self.tables.table(COMPANY_TABLE), self.roots(), self.periods)

    def tax(self) -> DataFrame:
        return reduce_tax(self.tables.table(TAX_TABLE), self.roots())


def registry_inputs(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv",
                    tamanho: int = DEFAULT_BATCH_SIZE, bounds: PeriodBounds = PeriodBounds()) -> RegistryInputs:
    tables = SourceTables(spark, source_dir)
    selection = resolve_selection(spark, tables.table(SELECTION_TABLE), arquivo, tamanho)
    return RegistryInputs(tables, selection, selected_periods(tables, CNPJ, bounds))


def registry_snapshot_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Establishment rows of the snapshots and selected codes, with `periodo, lote`."""
    return registry_inputs(spark, source_dir).slice()


def company_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct `data, cnpj_basico` of the selected establishments."""
    return registry_inputs(spark, source_dir).roots()


def company_reduction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company rows of the same snapshot whose root is a selected establishment's."""
    return registry_inputs(spark, source_dir).companies()


def tax_regime_reduction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax-regime rows per snapshot whose root is among that snapshot's roots."""
    inputs = registry_inputs(spark, source_dir)
    return tax_by_snapshot(inputs.tables.table(TAX_TABLE), inputs.roots())


def enriched_registry(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv") -> DataFrame:
    """Every selected establishment of every snapshot with company and tax attributes."""
    inputs = registry_inputs(spark, source_dir, arquivo)
    return enrich(inputs.slice(), inputs.companies(), inputs.tax())


def enrichment_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot: establishments, output rows, rows without company or tax data, extras."""
    inputs = registry_inputs(spark, source_dir)
    sl = inputs.slice()
    per_slice = sl.groupBy("periodo").agg(
        F.count(F.lit(1)).alias("estabelecimentos"),
        F.count(F.when(F.col("cnpj_basico").isNull(), 1)).alias("raiz_nula"),
    )
    out = enrich(sl, inputs.companies(), inputs.tax(), flags=True).groupBy("periodo").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(F.when(~F.col(COMPANY_FLAG), 1)).alias("sem_empresa"),
        F.count(F.when(~F.col(TAX_FLAG), 1)).alias("sem_simples"),
    )
    snapshots = spark.createDataFrame([(p,) for p in inputs.periods.labels], "periodo string")
    return (
        snapshots.join(per_slice, "periodo", "left").join(out, "periodo", "left")
        .fillna(0, ["estabelecimentos", "raiz_nula", "linhas", "sem_empresa", "sem_simples"])
        .select(
            "periodo",
            F.col("estabelecimentos").cast("long"),
            F.col("linhas").cast("long"),
            F.col("sem_empresa").cast("long"),
            F.col("sem_simples").cast("long"),
            F.col("raiz_nula").cast("long"),
            (F.col("linhas") - F.col("estabelecimentos")).cast("long").alias("extras"),
        )
    )


# Expected results as DuckDB SQL for the reports above: municipios.csv, batches of 5, every snapshot.
_SELECTION = with_ctes(selection_cte())
_REGISTRY = with_ctes(selection_cte(), REGISTRY_CTE)

REGISTRY_SNAPSHOT_SLICE_SQL = _SELECTION + """
SELECT estab.*, strftime(data, '%Y-%m-%d') AS periodo, lote
FROM cnpj_estabelecimentos AS estab JOIN sel ON estab.id_municipio = sel.id_municipio
WHERE data IS NOT NULL
"""
COMPANY_ROOTS_SQL = _SELECTION + """
SELECT data, cnpj_basico FROM cnpj_estabelecimentos
WHERE id_municipio IN (SELECT id_municipio FROM sel)
GROUP BY data, cnpj_basico HAVING data IS NOT NULL AND cnpj_basico IS NOT NULL
"""
COMPANY_REDUCTION_SQL = _SELECTION + """
SELECT * FROM cnpj_empresas AS empresa
WHERE EXISTS (FROM cnpj_estabelecimentos AS estab
              WHERE estab.data = empresa.data AND estab.cnpj_basico = empresa.cnpj_basico
                AND estab.id_municipio IN (SELECT id_municipio FROM sel))
"""
TAX_REGIME_REDUCTION_SQL = _SELECTION + """
SELECT strftime(unnest(seen.dates), '%Y-%m-%d') AS periodo, regime.*
FROM cnpj_simples AS regime
JOIN (SELECT cnpj_basico, list(DISTINCT data) AS dates FROM cnpj_estabelecimentos
      WHERE id_municipio IN (SELECT id_municipio FROM sel) AND data IS NOT NULL
      GROUP BY cnpj_basico) AS seen ON seen.cnpj_basico = regime.cnpj_basico
"""
ENRICHED_REGISTRY_SQL = _REGISTRY + "SELECT * EXCLUDE (com_empresa, com_simples) FROM enriched"
ENRICHMENT_MATCH_REPORT_SQL = _REGISTRY + """
, before AS (
  SELECT strftime(data, '%Y-%m-%d') AS periodo,
         count_if(id_municipio IN (SELECT id_municipio FROM sel)) AS estabelecimentos,
         count_if(cnpj_basico IS NULL AND id_municipio IN (SELECT id_municipio FROM sel)) AS raiz_nula
  FROM cnpj_estabelecimentos WHERE data IS NOT NULL GROUP BY periodo
), joined AS (
  SELECT periodo, count(*) AS linhas, count_if(NOT com_empresa) AS sem_empresa, count_if(NOT com_simples) AS sem_simples
  FROM enriched GROUP BY periodo
)
SELECT periodo, estabelecimentos::BIGINT AS estabelecimentos, coalesce(linhas, 0)::BIGINT AS linhas,
       coalesce(sem_empresa, 0)::BIGINT AS sem_empresa, coalesce(sem_simples, 0)::BIGINT AS sem_simples,
       raiz_nula::BIGINT AS raiz_nula, (coalesce(linhas, 0) - estabelecimentos)::BIGINT AS extras
FROM before LEFT JOIN joined USING (periodo)
"""
