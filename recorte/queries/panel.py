"""Figures per selected municipality that set the sources side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from recorte.functions.literals import column_in
from recorte.operators.coverage import coverage, coverage_all
from recorte.operators.selection import resolve_selection
from recorte.queries.sql_fragments import selection_cte, with_ctes
from recorte.sources.datasets import CAGED, CNPJ, RAIS_ESTABELECIMENTOS, RAIS_VINCULOS, SELECTION_TABLE
from recorte.sources.tables import SourceTables

ACTIVE = 2
ESTABLISHMENT = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")


def _selected_codes(tables: SourceTables, arquivo: str) -> tuple[list[str], DataFrame]:
    selection = resolve_selection(tables.spark, tables.table(SELECTION_TABLE), arquivo)
    return list(selection.codes), selection.batches.select("id_municipio")


def registry_active_turnover(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv") -> DataFrame:
    """Active registry establishments per snapshot and selected municipality, with those that came and went.

    An establishment that moves leaves the old municipality and enters the new
    one. Nothing is known to have come or gone at the first snapshot.
    """
    tables = SourceTables(spark, source_dir)
    codes, selected = _selected_codes(tables, arquivo)
    registry = tables.table(CNPJ.table)
    snapshots = coverage(registry, CNPJ).select("data", "periodo").withColumn(
        "k", F.row_number().over(Window.orderBy("data")))
    # Each establishment counts where it is active (+1), and is looked for once more a snapshot later.
    active = registry.filter(
        (F.col("situacao_cadastral") == ACTIVE) & column_in("id_municipio", codes)
    ).dropna(subset=["data", *ESTABLISHMENT]).join(F.broadcast(snapshots), "data")
    seen = active.select("k", "id_municipio", *ESTABLISHMENT, F.lit(True).alias("now"), F.lit(False).alias("before")).union(
        active.select(F.col("k") + 1, "id_municipio", *ESTABLISHMENT, F.lit(False), F.lit(True)))
    states = seen.groupBy("k", "id_municipio", *ESTABLISHMENT).agg(F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))
    counts = states.groupBy("k", "id_municipio").agg(
        F.count_if("now").alias("ativos"), F.count_if(F.col("now") & ~F.col("before")).alias("entradas"),
        F.count_if(~F.col("now")).alias("saidas"))
    grid = snapshots.join(F.broadcast(selected), how="cross")
    later = F.col("k") > 1
    return grid.join(counts, ["k", "id_municipio"], "left").select(
        "periodo", "id_municipio", F.coalesce("ativos", F.lit(0)).alias("ativos"),
        F.when(later, F.coalesce("entradas", F.lit(0))).alias("entradas"),
        F.when(later, F.coalesce("saidas", F.lit(0))).alias("saidas"))


def municipal_year_panel(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv") -> DataFrame:
    """Employment stock, establishments, hires, separations and active registry entries per municipality and year.

    A figure is null in years its source does not cover and 0 where the source
    covers the year but has no such row. The registry counts at a year's last snapshot.
    """
    tables = SourceTables(spark, source_dir)
    codes, selected = _selected_codes(tables, arquivo)

    def counted(table: str, **figures) -> DataFrame:
        rows = tables.table(table).filter(column_in("id_municipio", codes) & F.col("ano").isNotNull())
        return rows.groupBy("id_municipio", "ano").agg(*[F.count_if(c).alias(name) for name, c in figures.items()])

    hired = F.col("mes").isNotNull() & (F.col("saldo_movimentacao") == 1)
    left = F.col("mes").isNotNull() & (F.col("saldo_movimentacao") == -1)
    turnover = registry_active_turnover(spark, source_dir, arquivo)
    year = F.substring("periodo", 1, 4).cast("int")
    registry = turnover.groupBy("id_municipio", year.alias("ano")).agg(F.max_by("ativos", "periodo").alias("cnpj_ativos"))
    sources = [
        (RAIS_VINCULOS, counted(RAIS_VINCULOS.table, vinculos_ativos=F.col("vinculo_ativo_3112") == 1), ["vinculos_ativos"]),
        (RAIS_ESTABELECIMENTOS, counted(RAIS_ESTABELECIMENTOS.table, estabelecimentos=F.lit(True)), ["estabelecimentos"]),
        (CAGED, counted(CAGED.table, admissoes=hired, desligamentos=left), ["admissoes", "desligamentos"]),
        (CNPJ, registry, ["cnpj_ativos"]),
    ]
    covered = coverage_all(tables).groupBy(year.alias("ano")).agg(
        F.collect_set(F.concat_ws("/", "base", "tipo")).alias("sources"))
    panel = covered.join(F.broadcast(selected), how="cross")
    figures = []
    for spec, counts, names in sources:
        panel = panel.join(counts, ["id_municipio", "ano"], "left")
        figures += [F.when(F.array_contains("sources", f"{spec.base}/{spec.tipo}"), F.coalesce(n, F.lit(0))).alias(n) for n in names]
    return panel.select("id_municipio", "ano", *figures)


REGISTRY_ACTIVE_TURNOVER_SQL = with_ctes(selection_cte()) + """
, snap AS (
  SELECT data, lag(data) OVER (ORDER BY data) AS previous
  FROM (SELECT DISTINCT data FROM cnpj_estabelecimentos WHERE data IS NOT NULL)
),
active AS (
  SELECT DISTINCT data, id_municipio, cnpj_basico, cnpj_ordem, cnpj_dv FROM cnpj_estabelecimentos
  WHERE situacao_cadastral = 2 AND cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL
),
came AS (
  SELECT a.data, a.id_municipio, count(*) AS ativos, count(*) FILTER (b.data IS NULL) AS entradas
  FROM active AS a JOIN snap AS t ON a.data = t.data LEFT JOIN active AS b ON b.data = t.previous AND b.id_municipio = a.id_municipio
    AND b.cnpj_basico = a.cnpj_basico AND b.cnpj_ordem = a.cnpj_ordem AND b.cnpj_dv = a.cnpj_dv
  GROUP BY ALL
)
SELECT strftime(t.data, '%Y-%m-%d') AS periodo, s.id_municipio, coalesce(c.ativos, 0) AS ativos,
  CASE WHEN t.previous IS NOT NULL THEN coalesce(c.entradas, 0) END AS entradas,
  CASE WHEN t.previous IS NOT NULL THEN coalesce(p.ativos, 0) + coalesce(c.entradas, 0) - coalesce(c.ativos, 0) END AS saidas
FROM snap AS t CROSS JOIN sel AS s
LEFT JOIN came AS c ON c.data = t.data AND c.id_municipio = s.id_municipio
LEFT JOIN came AS p ON p.data = t.previous AND p.id_municipio = s.id_municipio
"""
MUNICIPAL_YEAR_PANEL_SQL = REGISTRY_ACTIVE_TURNOVER_SQL.replace("SELECT strftime(t.data", ", turnover AS (SELECT strftime(t.data") + """)
, years AS (
  SELECT ano, 'v' AS src FROM rais_vinculos UNION SELECT ano, 'e' FROM rais_estabelecimentos
  UNION SELECT ano, 'm' FROM caged_movimentacao WHERE mes IS NOT NULL UNION SELECT year(data), 'r' FROM cnpj_estabelecimentos
)
SELECT s.id_municipio, CAST(y.ano AS INTEGER) AS ano,
  CASE WHEN 'v' IN (SELECT src FROM years AS c WHERE c.ano = y.ano) THEN (SELECT count(*) FROM rais_vinculos AS x
    WHERE x.ano = y.ano AND x.id_municipio = s.id_municipio AND vinculo_ativo_3112 = 1) END AS vinculos_ativos,
  CASE WHEN 'e' IN (SELECT src FROM years AS c WHERE c.ano = y.ano) THEN (SELECT count(*) FROM rais_estabelecimentos AS x
    WHERE x.ano = y.ano AND x.id_municipio = s.id_municipio) END AS estabelecimentos,
  CASE WHEN 'm' IN (SELECT src FROM years AS c WHERE c.ano = y.ano) THEN (SELECT count(*) FROM caged_movimentacao AS x
    WHERE x.ano = y.ano AND x.id_municipio = s.id_municipio AND mes IS NOT NULL AND saldo_movimentacao = 1) END AS admissoes,
  CASE WHEN 'm' IN (SELECT src FROM years AS c WHERE c.ano = y.ano) THEN (SELECT count(*) FROM caged_movimentacao AS x
    WHERE x.ano = y.ano AND x.id_municipio = s.id_municipio AND mes IS NOT NULL AND saldo_movimentacao = -1) END AS desligamentos,
  (SELECT arg_max(ativos, periodo) FROM turnover AS t WHERE t.id_municipio = s.id_municipio AND t.periodo[1:4] = CAST(y.ano AS VARCHAR)) AS cnpj_ativos
FROM (SELECT DISTINCT ano FROM years WHERE ano IS NOT NULL) AS y CROSS JOIN sel AS s
"""
