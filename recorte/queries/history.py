"""How the sources change over time: spans of the registry, and revisions of the movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recorte.functions.literals import array_literal
from recorte.operators.coverage import coverage, selected_periods
from recorte.operators.selection import resolve_selection
from recorte.queries.sql_fragments import selection_cte, with_ctes
from recorte.sources.datasets import CAGED, CNPJ, SELECTION_TABLE
from recorte.sources.tables import SourceTables

ESTABLISHMENT = ["cnpj_basico", "cnpj_ordem", "cnpj_dv"]
STATE = ["situacao_cadastral", "id_municipio", "cnae_fiscal_principal"]


def registry_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of snapshots in which an establishment's status, municipality and main activity stayed the same.

    The registry's full copies come down to one row per span. A snapshot without
    the establishment ends the span. If rows of one snapshot disagree, the smallest
    state counts, nulls last.
    """
    registry = SourceTables(spark, source_dir).table(CNPJ.table)
    dates = coverage(registry, CNPJ).select("data", F.row_number().over(Window.orderBy("data")).alias("n"),
                                            F.max("data").over(Window.partitionBy()).alias("ultimo"))
    nulls_last = F.struct(*[part for c in STATE for part in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))])
    states = registry.dropna(subset=[*ESTABLISHMENT, "data"]).groupBy(*ESTABLISHMENT, "data").agg(F.min(nulls_last).alias("estado"))
    # Within one state, places in the row of snapshots and ranks grow alike as long as no snapshot is missing.
    rank = F.row_number().over(Window.partitionBy(*ESTABLISHMENT, "estado").orderBy("n"))
    spans = states.join(F.broadcast(dates), "data").withColumn("trecho", F.col("n") - rank).groupBy(*ESTABLISHMENT, "estado", "trecho").agg(
        F.min("data").alias("inicio"), F.max("data").alias("fim"), F.count("*").cast("int").alias("snapshots"),
        (F.max("data") == F.max("ultimo")).alias("atual"))
    return spans.select(*ESTABLISHMENT, "inicio", "fim", "snapshots", *[F.col(f"estado.{c}").alias(c) for c in STATE], "atual")


def movement_revisions(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv") -> DataFrame:
    """Hires and separations of every selected municipality and month, as known after each declaration month.

    A row counts from the month it was declared in, but not before its own month.
    `revisao` is how much the balance changed since the declaration month before.
    """
    tables = SourceTables(spark, source_dir)
    selection = resolve_selection(spark, tables.table(SELECTION_TABLE), arquivo)
    months = selected_periods(tables, CAGED)
    own = F.col("ano") * 100 + F.col("mes")
    known = tables.table(CAGED.table).filter(CAGED.has_period()).select(
        "id_municipio", CAGED.period_label().alias("periodo"), F.greatest(own, "competencia_declaracao").alias("safra"), "saldo_movimentacao")
    vintages = sorted(r.safra for r in known.select("safra").distinct().collect())

    in_month = Window.partitionBy("id_municipio", "periodo").orderBy("safra")
    sums = [(name, F.count_if(F.col("saldo_movimentacao") == sign)) for name, sign in (("admissoes", 1), ("desligamentos", -1))]
    counted = known.filter(F.col("id_municipio").isin(list(selection.codes))).groupBy("id_municipio", "periodo", "safra").agg(
        *[count.alias(name) for name, count in sums])
    grid = selection.batches.select("id_municipio", F.explode(array_literal(months.labels)).alias("periodo")).select(
        "*", F.explode(array_literal(vintages)).alias("safra")).filter(
        F.col("safra") >= F.regexp_replace("periodo", "-", "").cast("int"))
    so_far = grid.join(counted, ["id_municipio", "periodo", "safra"], "left").select(
        "id_municipio", "periodo", "safra", *[F.coalesce(F.sum(name).over(in_month), F.lit(0)).alias(name) for name, _ in sums])
    balance = F.col("admissoes") - F.col("desligamentos")
    return so_far.withColumn("revisao", balance - F.lag(balance).over(in_month))


REGISTRY_HISTORY_SQL = """
WITH dates AS (SELECT data, row_number() OVER (ORDER BY data) AS n FROM (
  SELECT DISTINCT data FROM cnpj_estabelecimentos WHERE data IS NOT NULL) AS d),
picked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv, data
    ORDER BY situacao_cadastral NULLS LAST, id_municipio NULLS LAST, cnae_fiscal_principal NULLS LAST) AS k
  FROM cnpj_estabelecimentos
  WHERE cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL AND data IS NOT NULL
),
marked AS (
  SELECT p.*, d.n, CASE WHEN d.n = lag(d.n) OVER w + 1
    AND situacao_cadastral IS NOT DISTINCT FROM lag(situacao_cadastral) OVER w
    AND id_municipio IS NOT DISTINCT FROM lag(id_municipio) OVER w
    AND cnae_fiscal_principal IS NOT DISTINCT FROM lag(cnae_fiscal_principal) OVER w THEN 0 ELSE 1 END AS starts
  FROM picked AS p JOIN dates AS d ON p.data = d.data WHERE k = 1
  WINDOW w AS (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY d.n)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY n) AS span FROM marked
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, min(data) AS inicio, max(data) AS fim, CAST(count(*) AS INTEGER) AS snapshots,
       situacao_cadastral, id_municipio, cnae_fiscal_principal, max(data) = (SELECT max(data) FROM dates) AS atual
FROM numbered GROUP BY cnpj_basico, cnpj_ordem, cnpj_dv, span, situacao_cadastral, id_municipio, cnae_fiscal_principal
"""

MOVEMENT_REVISIONS_SQL = with_ctes(selection_cte()) + """
, known AS (
  SELECT id_municipio, printf('%04d-%02d', ano, mes) AS periodo, ano * 100 + mes AS proprio, saldo_movimentacao AS s,
         greatest(ano * 100 + mes, coalesce(competencia_declaracao, 0)) AS desde
  FROM caged_movimentacao WHERE ano IS NOT NULL AND mes IS NOT NULL
),
cells AS (
  SELECT sel.id_municipio, m.periodo, CAST(v.desde AS INTEGER) AS safra
  FROM sel CROSS JOIN (SELECT DISTINCT periodo, proprio FROM known) AS m
  JOIN (SELECT DISTINCT desde FROM known) AS v ON v.desde >= m.proprio
),
n AS (
  SELECT c.*, count(*) FILTER (k.s = 1) AS admissoes, count(*) FILTER (k.s = -1) AS desligamentos
  FROM cells AS c LEFT JOIN known AS k
    ON k.id_municipio = c.id_municipio AND k.periodo = c.periodo AND k.desde <= c.safra
  GROUP BY ALL
)
SELECT *, admissoes - desligamentos
          - lag(admissoes - desligamentos) OVER (PARTITION BY id_municipio, periodo ORDER BY safra) AS revisao
FROM n
"""
