"""Shared CTEs for the DuckDB SQL that states what the reports return.

The SQL is DuckDB's dialect over the source tables registered as views
under their own names. Tests run it beside the Spark implementation and
compare the rows. The fragments restate the rules in plain SQL; they are
not used by the Spark jobs.
"""

from __future__ import annotations

from recorte.functions.codes import CSV_NULL_MARKS
from recorte.sources.datasets import COMPANY_COLUMNS, TAX_COLUMNS

NULL_MARKS_SQL = ", ".join("'" + m.replace("'", "''") + "'" for m in CSV_NULL_MARKS)

# Python's str.isspace() characters as an RE2 class.
WS_RE2 = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

CLEAN_CTE = f"""
clean AS (
  SELECT arquivo, id_municipio, CAST(linha AS BIGINT) AS linha,
         CAST(row_number() OVER (PARTITION BY arquivo ORDER BY linha) AS BIGINT) AS pos
  FROM (
    SELECT arquivo, id_municipio, min(linha) AS linha
    FROM (
      SELECT arquivo, linha,
             regexp_replace(id_municipio, '^{WS_RE2}+|{WS_RE2}+$', '', 'g') AS id_municipio
      FROM municipios_selecao
      WHERE id_municipio IS NOT NULL AND id_municipio NOT IN ({NULL_MARKS_SQL})
    ) AS t
    WHERE id_municipio <> ''
    GROUP BY arquivo, id_municipio
  ) AS f
),
rejects AS (
  SELECT arquivo, id_municipio, 'formato' AS motivo
  FROM clean WHERE NOT regexp_full_match(id_municipio, '\\p{{Nd}}{{7}}')
  UNION ALL
  SELECT DISTINCT arquivo, CAST(NULL AS VARCHAR) AS id_municipio, 'vazio' AS motivo
  FROM municipios_selecao WHERE arquivo NOT IN (SELECT arquivo FROM clean)
)"""


def selection_cte(arquivo: str = "municipios.csv", tamanho: int = 5) -> str:
    """`clean`, `rejects` and `sel(id_municipio, pos, lote)` for one file."""
    return CLEAN_CTE + f""",
sel AS (
  SELECT id_municipio, pos, CAST((pos - 1) // {int(tamanho)} + 1 AS INTEGER) AS lote
  FROM clean WHERE arquivo = '{arquivo}'
)"""


COVERAGE_CTE = """
cov AS (
  SELECT 'RAIS' AS base, 'vinculos' AS tipo, printf('%04d', ano) AS periodo,
         CAST(ano AS INTEGER) AS ano, CAST(NULL AS INTEGER) AS mes, CAST(NULL AS DATE) AS snapshot
  FROM (SELECT DISTINCT ano FROM rais_vinculos WHERE ano IS NOT NULL) AS a
  UNION ALL
  SELECT 'RAIS', 'estabelecimentos', printf('%04d', ano), CAST(ano AS INTEGER), NULL, NULL
  FROM (SELECT DISTINCT ano FROM rais_estabelecimentos WHERE ano IS NOT NULL) AS b
  UNION ALL
  SELECT 'Novo CAGED', 'movimentacao', printf('%04d-%02d', ano, mes), CAST(ano AS INTEGER), CAST(mes AS INTEGER), NULL
  FROM (SELECT DISTINCT ano, mes FROM caged_movimentacao WHERE ano IS NOT NULL AND mes IS NOT NULL) AS c
  UNION ALL
  SELECT 'CNPJ', 'snapshot', strftime(data, '%Y-%m-%d'), NULL, NULL, data
  FROM (SELECT DISTINCT data FROM cnpj_estabelecimentos WHERE data IS NOT NULL) AS d
)"""

# Rows of every dataset reduced to (base, tipo, periodo, id_municipio).
PRESENT_CTE = """
present AS (
  SELECT DISTINCT 'RAIS' AS base, 'vinculos' AS tipo, printf('%04d', ano) AS periodo, id_municipio
  FROM rais_vinculos WHERE ano IS NOT NULL AND id_municipio IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'RAIS', 'estabelecimentos', printf('%04d', ano), id_municipio
  FROM rais_estabelecimentos WHERE ano IS NOT NULL AND id_municipio IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'Novo CAGED', 'movimentacao', printf('%04d-%02d', ano, mes), id_municipio
  FROM caged_movimentacao WHERE ano IS NOT NULL AND mes IS NOT NULL AND id_municipio IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'CNPJ', 'snapshot', strftime(data, '%Y-%m-%d'), id_municipio
  FROM cnpj_estabelecimentos WHERE data IS NOT NULL AND id_municipio IS NOT NULL
)"""

GRID_CTE = """
nl AS (SELECT CAST(max(lote) AS INTEGER) AS n FROM sel),
grid AS (
  SELECT c.base, c.tipo, c.periodo, CAST(l.lote AS INTEGER) AS lote,
         CASE c.tipo WHEN 'vinculos' THEN 'rais/vinculos' WHEN 'estabelecimentos' THEN 'rais/estabelecimentos'
                     WHEN 'movimentacao' THEN 'caged' ELSE 'cnpj' END AS pasta,
         CASE c.tipo WHEN 'vinculos' THEN printf('rais_vinculos_lote%02d_%s.parquet', l.lote, c.periodo)
                     WHEN 'estabelecimentos' THEN printf('rais_estabelecimentos_lote%02d_%s.parquet', l.lote, c.periodo)
                     WHEN 'movimentacao' THEN printf('novo_caged_lote%02d_%s.parquet', l.lote, replace(c.periodo, '-', '_'))
                     ELSE printf('cnpj_lote%02d_%s.parquet', l.lote, c.periodo) END AS nome_arquivo
  FROM cov AS c, (SELECT DISTINCT lote FROM sel) AS l
)"""

_ATTRIBUTES = ", ".join([f"empresa.{c}" for c in COMPANY_COLUMNS] + [f"regime.{c}" for c in TAX_COLUMNS])

# The full lookup tables are joined directly; that no row depends on reducing them first is what the tests check.
REGISTRY_CTE = f"""
enriched AS (
  SELECT estab.*, {_ATTRIBUTES}, strftime(estab.data, '%Y-%m-%d') AS periodo, sel.lote,
         empresa.data IS NOT NULL AS com_empresa, regime.cnpj_basico IS NOT NULL AS com_simples
  FROM sel
  JOIN cnpj_estabelecimentos AS estab ON estab.id_municipio = sel.id_municipio AND estab.data IS NOT NULL
  LEFT JOIN cnpj_empresas AS empresa ON (empresa.data, empresa.cnpj_basico) = (estab.data, estab.cnpj_basico)
  LEFT JOIN cnpj_simples AS regime ON regime.cnpj_basico = estab.cnpj_basico
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"
