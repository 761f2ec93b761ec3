"""Mending what earlier runs left incomplete or damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recorte.plans.repair import repair_trees
from recorte.session import new_work_dir
from recorte.sources.tables import SourceTables


def repair_output_tree(spark: SparkSession, source_dir: str, destino: str | None = None) -> DataFrame:
    """Write mended copies of the earlier output trees below `destino`; what was done about each logged cell."""
    return repair_trees(SourceTables(spark, source_dir), destino or new_work_dir(spark, "mended-trees"))


REPAIR_OUTPUT_TREE_SQL = """
WITH latest AS (
  SELECT * FROM manifesto_execucoes
  QUALIFY row_number() OVER (PARTITION BY raiz, base, tipo, periodo, lote ORDER BY timestamp_utc DESC, linha DESC) = 1
),
judged AS (
  SELECT raiz, base, tipo, periodo, lote, linhas, municipios_lote,
    CASE WHEN linhas = 0 AND arquivo IS NULL THEN 'mantida'
         WHEN linhas > 0 AND EXISTS (SELECT 1 FROM arquivos_saida AS a
           WHERE a.caminho = latest.raiz || '/' || latest.arquivo AND sha256(a.conteudo) = latest.sha256) THEN 'mantida'
         WHEN municipios_lote IS NULL THEN 'sem_codigos' ELSE 'reescrita' END AS acao
  FROM latest
),
wanted AS (
  SELECT DISTINCT raiz, base, tipo, periodo, lote, unnest(municipios_lote) AS id_municipio FROM judged WHERE acao = 'reescrita'
),
available AS (
  SELECT 'vinculos' AS tipo, printf('%04d', ano) AS periodo, id_municipio FROM rais_vinculos
  UNION ALL SELECT 'estabelecimentos', printf('%04d', ano), id_municipio FROM rais_estabelecimentos
  UNION ALL SELECT 'movimentacao', printf('%04d-%02d', ano, mes), id_municipio FROM caged_movimentacao
  UNION ALL SELECT 'snapshot', strftime(e.data, '%Y-%m-%d'), e.id_municipio FROM cnpj_estabelecimentos AS e
    LEFT JOIN cnpj_empresas AS p ON p.data = e.data AND p.cnpj_basico = e.cnpj_basico
    LEFT JOIN cnpj_simples AS s ON s.cnpj_basico = e.cnpj_basico
),
extracted AS (
  SELECT raiz, base, tipo, periodo, lote, count(*) AS n FROM wanted JOIN available USING (tipo, periodo, id_municipio) GROUP BY ALL
)
SELECT j.raiz, j.base, j.tipo, j.periodo, j.lote, j.acao,
  CASE j.acao WHEN 'mantida' THEN j.linhas WHEN 'reescrita' THEN coalesce(x.n, 0) END AS linhas
FROM judged AS j LEFT JOIN extracted AS x USING (raiz, base, tipo, periodo, lote)
"""
