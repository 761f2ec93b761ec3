"""The four extractable datasets and how each one is partitioned in time.

The annual census is a yearly stock, the movements record a monthly flow and
the company registry a sequence of snapshots. They are kept apart on
purpose: each dataset has its own period column(s), period label and
partition file name, and the extraction jobs are driven by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recorte.functions.labels import month_label, snapshot_label, year_label
from recorte.functions.names import flat_partition_name

YEAR, MONTH, SNAPSHOT = "year", "month", "snapshot"


@dataclass(frozen=True)
class DatasetSpec:
    """What distinguishes one dataset's extraction from another's."""

    key: str
    base: str
    tipo: str
    plan_label: str
    table: str
    folder: str
    file_prefix: str
    period_kind: str

    @property
    def period_columns(self) -> tuple[str, ...]:
        return {YEAR: ("ano",), MONTH: ("ano", "mes"), SNAPSHOT: ("data",)}[self.period_kind]

    def period_label(self) -> Column:
        """`periodo` text of a source row, null when a period column is null."""
        if self.period_kind == YEAR:
            return year_label("ano")
        if self.period_kind == MONTH:
            return month_label("ano", "mes")
        return snapshot_label("data")

    def has_period(self) -> Column:
        cond = F.lit(True)
        for c in self.period_columns:
            cond = cond & F.col(c).isNotNull()
        return cond

    def period_in_name(self, periodo: Column) -> Column:
        """The period as it appears in a flat partition file name."""
        if self.period_kind == MONTH:
            return F.regexp_replace(periodo, "-", "_")
        return periodo

    def partition_name(self, lote: Column | str = "lote", periodo: Column | str = "periodo") -> Column:
        p = F.col(periodo) if isinstance(periodo, str) else periodo
        return flat_partition_name(self.file_prefix, lote, self.period_in_name(p))

    def tag(self, df: DataFrame) -> DataFrame:
        """Dataset-specific columns added to every extracted row."""
        if self.key == CAGED.key:
            return df.withColumn("regime_caged", F.lit("novo_caged"))
        return df


RAIS_VINCULOS = DatasetSpec(
    "rais_vinculos", "RAIS", "vinculos", "RAIS vinculos", "rais_vinculos",
    "rais/vinculos", "rais_vinculos", YEAR,
)
RAIS_ESTABELECIMENTOS = DatasetSpec(
    "rais_estabelecimentos", "RAIS", "estabelecimentos", "RAIS estabelecimentos",
    "rais_estabelecimentos", "rais/estabelecimentos", "rais_estabelecimentos", YEAR,
)
CAGED = DatasetSpec(
    "caged", "Novo CAGED", "movimentacao", "Novo CAGED", "caged_movimentacao",
    "caged", "novo_caged", MONTH,
)
CNPJ = DatasetSpec(
    "cnpj", "CNPJ", "snapshot", "CNPJ", "cnpj_estabelecimentos", "cnpj", "cnpj", SNAPSHOT,
)

# Run order of a full extraction.
ALL_DATASETS = (RAIS_VINCULOS, RAIS_ESTABELECIMENTOS, CAGED, CNPJ)

COMPANY_TABLE = "cnpj_empresas"
TAX_TABLE = "cnpj_simples"
SELECTION_TABLE = "municipios_selecao"
OUTPUT_FILES_TABLE = "arquivos_saida"
LOGGED_RUNS_TABLE = "manifesto_execucoes"

# Attributes attached to each registry establishment, in output order.
COMPANY_COLUMNS = (
    "razao_social", "natureza_juridica", "qualificacao_responsavel",
    "ente_federativo", "capital_social", "porte",
)
TAX_COLUMNS = (
    "opcao_simples", "data_opcao_simples", "data_exclusao_simples",
    "opcao_mei", "data_opcao_mei", "data_exclusao_mei",
)
