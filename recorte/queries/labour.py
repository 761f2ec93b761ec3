"""Reports on the jobs of the selected municipalities: pay by sex, growth, and similar places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recorte.functions.literals import column_in
from recorte.operators.coverage import coverage
from recorte.operators.selection import resolve_selection
from recorte.queries.sql_fragments import selection_cte, with_ctes
from recorte.session import kept
from recorte.sources.datasets import RAIS_VINCULOS, SELECTION_TABLE
from recorte.sources.tables import SourceTables

MEN, WOMEN = 1, 2
UNKNOWN_PLACE = "9999999"
PEERS = 10
#: Tasks that compare municipalities; there are a few thousand of them, whatever the number of jobs.
COMPARING_TASKS = 32


def _active_jobs(tables: SourceTables) -> DataFrame:
    return tables.table(RAIS_VINCULOS.table).filter(F.col("vinculo_ativo_3112") == 1)


def _activity() -> Column:
    """The division of economic activity, marked so that a missing one is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.substring("cnae_2_subclasse", 1, 2)), F.lit(""))


def adjusted_pay_gap(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv") -> DataFrame:
    """Women's pay over men's per municipality and year: `razao` of all jobs, `razao_ajustada` of jobs alike.

    Jobs are alike if occupation group, schooling, age in tens and contracted
    hours agree. Each kind of job is summed up before kinds are compared, so one
    large municipality is no large group.
    """
    tables = SourceTables(spark, source_dir)
    codes = resolve_selection(spark, tables.table(SELECTION_TABLE), arquivo).codes
    pay = F.col("valor_remuneracao_media")
    jobs = _active_jobs(tables).filter(
        column_in("id_municipio", list(codes)) & F.col("ano").isNotNull() & F.col("sexo").isin(MEN, WOMEN)
        & (pay > 0) & ~F.isnan(pay))
    of_men = F.col("sexo") == MEN
    kinds = jobs.groupBy(
        "id_municipio", "ano", F.substring("cbo_2002", 1, 1).alias("ocupacao"), "grau_instrucao_apos_2005",
        F.floor(F.col("idade") / 10).alias("dezena"), "quantidade_horas_contratadas",
    ).agg(F.count_if(of_men).alias("m"), F.sum(F.when(of_men, pay)).alias("m_pay"),
          F.count_if(~of_men).alias("w"), F.sum(F.when(~of_men, pay)).alias("w_pay"))
    both = (F.col("m") > 0) & (F.col("w") > 0)
    summed = kinds.groupBy("id_municipio", "ano").agg(
        F.sum("m").alias("homens"), F.sum("w").alias("mulheres"), F.sum("m_pay").alias("m_pay"), F.sum("w_pay").alias("w_pay"),
        F.sum(F.when(both, F.col("w")).otherwise(0)).alias("comparaveis"), F.sum(F.when(both, F.col("w_pay"))).alias("own"),
        F.sum(F.when(both, F.col("w") * F.col("m_pay") / F.col("m"))).alias("alike"))
    return summed.filter("homens > 0 AND mulheres > 0").select(
        "id_municipio", F.col("ano").cast("int").alias("ano"), "homens", "mulheres",
        ((F.col("w_pay") / F.col("mulheres")) / (F.col("m_pay") / F.col("homens"))).alias("razao"),
        "comparaveis", (F.col("own") / F.col("alike")).alias("razao_ajustada"))


def employment_shift_share(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv") -> DataFrame:
    """The yearly change of jobs per municipality, split into national trend, mix of activities and the rest.

    The source is read once and reduced to jobs per year, activity and selected
    municipality, all others together.
    """
    tables = SourceTables(spark, source_dir)
    selection = resolve_selection(spark, tables.table(SELECTION_TABLE), arquivo)
    years = coverage(tables.table(RAIS_VINCULOS.table), RAIS_VINCULOS).select(
        "ano", F.lead("ano").over(Window.orderBy("ano")).alias("seguinte"))
    years = kept(years, "covered-years")
    place = F.when(column_in("id_municipio", list(selection.codes)), F.col("id_municipio"))
    counts = _active_jobs(tables).groupBy("ano", _activity().alias("atividade"), place.alias("id_municipio")).agg(F.count("*").alias("n"))

    # Jobs of a year count as present ones there and as earlier ones in the covered year that follows.
    none = F.lit(0).cast("long")
    uses = F.array(F.struct(F.col("ano").alias("em"), none.alias("antes"), F.col("n").alias("depois")),
                   F.struct(F.col("seguinte").alias("em"), F.col("n").alias("antes"), none.alias("depois")))
    change = counts.join(F.broadcast(years), "ano").select("atividade", "id_municipio", F.inline(uses)).filter(
        "em IS NOT NULL").groupBy("em", "atividade", "id_municipio").agg(F.sum("antes").alias("antes"), F.sum("depois").alias("depois"))

    def growth(*group: str) -> Column:
        everywhere = Window.partitionBy(*group)
        return F.try_divide(F.sum("depois").over(everywhere), F.sum("antes").over(everywhere))

    effects = change.select("*", growth("em", "atividade").alias("ga"), growth("em").alias("g")).filter(
        "id_municipio IS NOT NULL").groupBy("em", "id_municipio").agg(
        F.sum("antes").alias("antes"), F.sum("depois").alias("depois"),
        F.sum(F.when(F.col("antes") > 0, F.col("antes") * (F.col("g") - 1))).alias("nacional"),
        F.sum(F.when(F.col("antes") > 0, F.col("antes") * (F.col("ga") - F.col("g")))).alias("setorial"))
    later = years.filter("seguinte IS NOT NULL").select(F.col("seguinte").alias("em"))
    grid = later.join(F.broadcast(selection.batches.select("id_municipio")), how="cross")
    filled = grid.join(effects, ["em", "id_municipio"], "left").fillna(0, ["antes", "depois", "nacional", "setorial"])
    rest = F.col("depois") - F.col("antes") - F.col("nacional") - F.col("setorial")
    return filled.select(
        "id_municipio", F.col("em").cast("int").alias("ano"), F.col("antes").alias("vinculos_antes"), F.col("depois").alias("vinculos"),
        F.round("nacional", 6).alias("efeito_nacional"), F.round("setorial", 6).alias("efeito_setorial"),
        F.round(rest, 6).alias("efeito_local"))


def peer_municipalities(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv", ano: int | None = None) -> DataFrame:
    """For each selected municipality the ten whose jobs are spread most similarly over activities.

    `distancia` is the share of jobs that would have to change activity for the
    two to be spread alike. Municipalities are compared as short lists of shares,
    which don't grow with the number of jobs. `ano` is the last covered year if
    not given.
    """
    tables = SourceTables(spark, source_dir)
    codes = resolve_selection(spark, tables.table(SELECTION_TABLE), arquivo).codes
    if ano is None:
        ano = coverage(tables.table(RAIS_VINCULOS.table), RAIS_VINCULOS).agg(F.max("ano")).first()[0]
    counts = _active_jobs(tables).filter((F.col("ano") == F.lit(ano)) & F.col("id_municipio").isNotNull()).groupBy(
        "id_municipio", _activity().alias("atividade")).agg(F.count("*").alias("n"))
    spread = counts.groupBy("id_municipio").agg(
        F.sum("n").alias("vinculos"), F.map_from_entries(F.collect_list(F.struct("atividade", "n"))).alias("n"))
    shares = F.transform_values("n", lambda _, n: n / F.col("vinculos"))
    profiles = kept(spread.select("id_municipio", "vinculos", shares.alias("partes")), "activity-shares")

    others = profiles.filter(F.col("id_municipio") != UNKNOWN_PLACE).select(
        F.col("id_municipio").alias("id_semelhante"), "vinculos", F.col("partes").alias("outras")).repartition(COMPARING_TASKS, "id_semelhante")
    selected = profiles.filter(column_in("id_municipio", list(codes))).select("id_municipio", "partes")
    apart = F.map_zip_with("partes", "outras", lambda _, a, b: F.abs(F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0))))
    distance = F.round(F.aggregate(F.map_values(apart), F.lit(0.0), lambda total, x: total + x) / 2, 9)
    compared = others.join(F.broadcast(selected), F.col("id_municipio") != F.col("id_semelhante")).select(
        "id_municipio", "id_semelhante", distance.alias("distancia"), "vinculos")
    nearest = Window.partitionBy("id_municipio").orderBy("distancia", "id_semelhante")
    return compared.withColumn("posicao", F.row_number().over(nearest)).filter(F.col("posicao") <= PEERS).select(
        "id_municipio", "posicao", "id_semelhante", "distancia", "vinculos")


# Expected results as DuckDB SQL, stated job by job and pair by pair.
ADJUSTED_PAY_GAP_SQL = with_ctes(selection_cte()) + """
, jobs AS (
  SELECT id_municipio, ano, sexo, valor_remuneracao_media AS pay, {'o': cbo_2002[1:1], 'g': grau_instrucao_apos_2005,
    'i': floor(idade / 10.0), 'h': quantidade_horas_contratadas} AS kind
  FROM rais_vinculos JOIN sel USING (id_municipio)
  WHERE ano IS NOT NULL AND vinculo_ativo_3112 = 1 AND sexo IN (1, 2) AND valor_remuneracao_media > 0 AND NOT isnan(valor_remuneracao_media)
),
men AS (SELECT id_municipio, ano, kind, avg(pay) AS pay FROM jobs WHERE sexo = 1 GROUP BY ALL),
alike AS (
  SELECT w.id_municipio, w.ano, count(*) AS n, avg(w.pay) / avg(m.pay) AS ratio FROM jobs AS w JOIN men AS m
    ON w.id_municipio = m.id_municipio AND w.ano = m.ano AND w.kind IS NOT DISTINCT FROM m.kind
  WHERE w.sexo = 2 GROUP BY ALL
)
SELECT j.id_municipio, CAST(j.ano AS INTEGER) AS ano, count(*) FILTER (sexo = 1) AS homens, count(*) FILTER (sexo = 2) AS mulheres,
  avg(pay) FILTER (sexo = 2) / avg(pay) FILTER (sexo = 1) AS razao, coalesce(any_value(a.n), 0) AS comparaveis, any_value(a.ratio) AS razao_ajustada
FROM jobs AS j LEFT JOIN alike AS a ON a.id_municipio = j.id_municipio AND a.ano = j.ano
GROUP BY j.id_municipio, j.ano HAVING count(DISTINCT sexo) = 2
"""
EMPLOYMENT_SHIFT_SHARE_SQL = with_ctes(selection_cte()) + """
, years AS (
  SELECT ano, lag(ano) OVER (ORDER BY ano) AS previous FROM (SELECT DISTINCT ano FROM rais_vinculos WHERE ano IS NOT NULL)
),
jobs AS (
  SELECT ano, id_municipio, coalesce('a' || cnae_2_subclasse[1:2], 'none') AS activity FROM rais_vinculos WHERE vinculo_ativo_3112 = 1
),
national AS (SELECT ano, activity, count(*) AS n FROM jobs GROUP BY ALL),
total AS (SELECT ano, sum(n) AS n FROM national GROUP BY ano),
growth AS (
  SELECT y.ano, b.activity, coalesce(a.n, 0) / b.n - 1 AS ga, coalesce((SELECT n FROM total AS t WHERE t.ano = y.ano), 0) / t0.n - 1 AS g
  FROM years AS y JOIN national AS b ON b.ano = y.previous JOIN total AS t0 ON t0.ano = y.previous
  LEFT JOIN national AS a ON a.ano = y.ano AND a.activity = b.activity
),
own AS (SELECT ano, id_municipio, activity, count(*) AS n FROM jobs JOIN sel USING (id_municipio) GROUP BY ALL),
effects AS (
  SELECT y.ano, s.id_municipio,
    CAST(coalesce((SELECT sum(n) FROM own AS o WHERE o.ano = y.previous AND o.id_municipio = s.id_municipio), 0) AS BIGINT) AS v0,
    CAST(coalesce((SELECT sum(n) FROM own AS o WHERE o.ano = y.ano AND o.id_municipio = s.id_municipio), 0) AS BIGINT) AS v1,
    coalesce((SELECT sum(o.n * g.g) FROM own AS o JOIN growth AS g ON g.activity = o.activity
      WHERE g.ano = y.ano AND o.ano = y.previous AND o.id_municipio = s.id_municipio), 0) AS trend,
    coalesce((SELECT sum(o.n * (g.ga - g.g)) FROM own AS o JOIN growth AS g ON g.activity = o.activity
      WHERE g.ano = y.ano AND o.ano = y.previous AND o.id_municipio = s.id_municipio), 0) AS mix
  FROM years AS y CROSS JOIN sel AS s WHERE y.previous IS NOT NULL
)
SELECT id_municipio, CAST(ano AS INTEGER) AS ano, v0 AS vinculos_antes, v1 AS vinculos, round(trend, 6) AS efeito_nacional,
  round(mix, 6) AS efeito_setorial, round(v1 - v0 - trend - mix, 6) AS efeito_local
FROM effects
"""
PEER_MUNICIPALITIES_SQL = with_ctes(selection_cte()) + """
, jobs AS (
  SELECT id_municipio, coalesce('a' || cnae_2_subclasse[1:2], 'none') AS activity FROM rais_vinculos
  WHERE vinculo_ativo_3112 = 1 AND id_municipio IS NOT NULL AND ano = (SELECT max(ano) FROM rais_vinculos)
),
places AS (SELECT id_municipio, count(*) AS n FROM jobs GROUP BY ALL),
part AS (SELECT j.id_municipio, activity, count(*) / any_value(p.n) AS share FROM jobs AS j JOIN places AS p USING (id_municipio) GROUP BY ALL),
common AS (
  SELECT a.id_municipio, b.id_municipio AS other, sum(least(a.share, b.share)) AS share
  FROM part AS a JOIN sel USING (id_municipio) JOIN part AS b ON a.activity = b.activity GROUP BY ALL
),
pairs AS (
  SELECT s.id_municipio, o.id_municipio AS other, o.n, abs(round(1 - coalesce(c.share, 0), 9)) AS distance
  FROM sel AS s JOIN places AS p USING (id_municipio) JOIN places AS o ON o.id_municipio NOT IN (s.id_municipio, '9999999')
  LEFT JOIN common AS c ON c.id_municipio = s.id_municipio AND c.other = o.id_municipio
)
SELECT id_municipio, CAST(row_number() OVER (PARTITION BY id_municipio ORDER BY distance, other) AS INTEGER) AS posicao,
  other AS id_semelhante, distance AS distancia, n AS vinculos
FROM pairs QUALIFY posicao <= 10
"""
