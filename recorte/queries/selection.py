"""Reports on selection files: loading, cleaning, rejects, batches, summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recorte.operators.selection import (
    DEFAULT_BATCH_SIZE, assign_batches, clean_codes, reject_codes, summarize_files,
)
from recorte.sources.datasets import SELECTION_TABLE
from recorte.sources.selection import all_selection_rows, load_selection
from recorte.sources.tables import SourceTables
from recorte.queries.sql_fragments import CLEAN_CTE, NULL_MARKS_SQL, WS_RE2, with_ctes


def selection_load(spark: SparkSession, source_dir: str, arquivo: str = "municipios.csv",
                   inline: Sequence[str] = ()) -> DataFrame:
    """Raw code cells of one selection file in line order (`linha, id_municipio`)."""
    table = SourceTables(spark, source_dir).table(SELECTION_TABLE)
    return load_selection(spark, table, arquivo, tuple(inline))


def _clean_all(spark: SparkSession, source_dir: str):
    table = SourceTables(spark, source_dir).table(SELECTION_TABLE)
    clean = clean_codes(all_selection_rows(table))
    return table, clean, reject_codes(clean, table)


def selection_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed, non-blank, first-occurrence codes of every file with their position."""
    _, clean, _ = _clean_all(spark, source_dir)
    return clean.select("arquivo", "id_municipio", "linha", "pos")


def selection_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes that are not seven decimal digits ('formato') and files with no code ('vazio')."""
    _, _, rejects = _clean_all(spark, source_dir)
    return rejects


def selection_batches(spark: SparkSession, source_dir: str, tamanho: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Batch of each code of every valid file, fixed size in first-occurrence order."""
    _, clean, rejects = _clean_all(spark, source_dir)
    return assign_batches(clean, rejects, tamanho)


def selection_summary(spark: SparkSession, source_dir: str, tamanho: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per file: lines, codes, repeats, invalid codes, validity and batch count."""
    table, clean, rejects = _clean_all(spark, source_dir)
    return summarize_files(table.select("arquivo", F.col("id_municipio").cast("string")), clean, rejects, tamanho)


# Expected results as DuckDB SQL for the reports above, with default parameters.
SELECTION_LOAD_SQL = f"""
SELECT CAST(linha AS BIGINT) AS linha, id_municipio
FROM municipios_selecao
WHERE arquivo = 'municipios.csv' AND id_municipio IS NOT NULL AND id_municipio NOT IN ({NULL_MARKS_SQL})
"""

SELECTION_CLEAN_SQL = with_ctes(CLEAN_CTE) + "SELECT arquivo, id_municipio, linha, pos FROM clean"

SELECTION_REJECTS_SQL = with_ctes(CLEAN_CTE) + "SELECT arquivo, id_municipio, motivo FROM rejects"

SELECTION_BATCHES_SQL = with_ctes(CLEAN_CTE) + """
SELECT arquivo, id_municipio, pos, CAST((pos - 1) // 5 + 1 AS INTEGER) AS lote
FROM clean WHERE arquivo NOT IN (SELECT arquivo FROM rejects)
"""

SELECTION_SUMMARY_SQL = with_ctes(CLEAN_CTE) + f"""
, f AS (
  SELECT arquivo, CAST(count(*) AS BIGINT) AS linhas,
         count(*) FILTER (WHERE id_municipio IS NOT NULL AND id_municipio NOT IN ({NULL_MARKS_SQL})
                          AND regexp_replace(id_municipio, '^{WS_RE2}+|{WS_RE2}+$', '', 'g') <> '') AS valores
  FROM municipios_selecao GROUP BY arquivo
),
c AS (SELECT arquivo, count(*) AS codigos FROM clean GROUP BY arquivo),
b AS (SELECT arquivo, count(*) AS invalidos FROM rejects WHERE motivo = 'formato' GROUP BY arquivo),
j AS (
  SELECT f.arquivo, f.linhas, f.valores, coalesce(c.codigos, 0) AS codigos, coalesce(b.invalidos, 0) AS invalidos
  FROM f LEFT JOIN c ON f.arquivo = c.arquivo LEFT JOIN b ON f.arquivo = b.arquivo
)
SELECT arquivo, linhas, CAST(codigos AS BIGINT) AS codigos, CAST(valores - codigos AS BIGINT) AS repetidos,
       CAST(invalidos AS BIGINT) AS invalidos, (codigos > 0 AND invalidos = 0) AS valida,
       CAST(CASE WHEN codigos > 0 AND invalidos = 0 THEN ceil(codigos / 5) ELSE 0 END AS BIGINT) AS lotes
FROM j
"""
