"""Small hand-built source tables for edge-case tests.

All codes, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recorte.sources.tables import SourceTables

SELECTION_SCHEMA = "arquivo string, linha bigint, id_municipio string, nome string"
LINKS_SCHEMA = "ano int, id_municipio string, salario double"
MOVES_SCHEMA = "ano int, mes int, id_municipio string, saldo_movimentacao int, competencia_declaracao int"
EST_SCHEMA = "data date, cnpj_basico string, cnpj_ordem string, id_municipio string"
COMPANY_SCHEMA = (
    "data date, cnpj_basico string, razao_social string, natureza_juridica string, "
    "qualificacao_responsavel string, ente_federativo string, capital_social double, porte string"
)
TAX_SCHEMA = (
    "cnpj_basico string, opcao_simples int, data_opcao_simples date, data_exclusao_simples date, "
    "opcao_mei int, data_opcao_mei date, data_exclusao_mei date"
)

D1, D2 = dt.date(2023, 2, 11), dt.date(2023, 5, 13)


def selection(spark: SparkSession, codes, arquivo: str = "municipios.csv") -> DataFrame:
    rows = [(arquivo, i + 2, c, None) for i, c in enumerate(codes)]
    return spark.createDataFrame(rows, SELECTION_SCHEMA)


def tables(spark: SparkSession, **frames: DataFrame) -> SourceTables:
    """Source tables backed by in-memory frames only."""
    return SourceTables(spark, "unused", dict(frames))
