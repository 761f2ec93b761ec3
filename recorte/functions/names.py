"""Partition file names of an output tree: building them and parsing them.

An extraction writes one partition per (dataset, batch, period). Trees of
earlier runs name each partition as a flat file inside the dataset folder,
for example `rais_vinculos_lote01_2019.parquet`. The audit recognises a file
only when its whole name fits its folder's pattern, with exactly two batch
digits and ASCII digits only; values are not range-checked (month 13 parses).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recorte.functions.labels import batch_tag

# Whole-name patterns per dataset folder. Groups: RAIS (tipo, batch, year);
# Novo CAGED (batch, year, month); CNPJ (batch, snapshot date).
RAIS_NAME = r"^rais_(vinculos|estabelecimentos)_lote([0-9]{2})_([0-9]{4})\.parquet$"
CAGED_NAME = r"^novo_caged_lote([0-9]{2})_([0-9]{4})_([0-9]{2})\.parquet$"
CNPJ_NAME = r"^cnpj_lote([0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.parquet$"

# Data folders under `dados/processado/`, with the dataset each one holds.
DATA_FOLDERS = (
    ("rais/vinculos", "RAIS", "vinculos"),
    ("rais/estabelecimentos", "RAIS", "estabelecimentos"),
    ("caged", "Novo CAGED", "movimentacao"),
    ("cnpj", "CNPJ", "snapshot"),
)
PROCESSED_PREFIX = "dados/processado/"


def flat_partition_name(file_prefix: str, lote: Column | str, periodo_in_name: Column) -> Column:
    """`<prefix>_loteNN_<period>.parquet`, NN padded to at least two digits."""
    lote_col = F.col(lote) if isinstance(lote, str) else lote
    return F.concat(
        F.lit(f"{file_prefix}_lote"), batch_tag(lote_col), F.lit("_"), periodo_in_name, F.lit(".parquet")
    )


def parse_partition_name(base: Column, nome: Column) -> dict[str, Column]:
    """Columns `padrao, lote, ano, mes, snapshot` parsed from a listed file name.

    `base` selects the pattern ('RAIS', 'Novo CAGED' or 'CNPJ'). When the name
    does not match, `padrao` is false and every parsed field is null.
    """
    is_rais, is_caged, is_cnpj = base == "RAIS", base == "Novo CAGED", base == "CNPJ"
    m_rais, m_caged, m_cnpj = nome.rlike(RAIS_NAME), nome.rlike(CAGED_NAME), nome.rlike(CNPJ_NAME)
    padrao = (is_rais & m_rais) | (is_caged & m_caged) | (is_cnpj & m_cnpj)

    def grp(pattern: str, idx: int) -> Column:
        return F.regexp_extract(nome, pattern, idx)

    lote = (
        F.when(is_rais & m_rais, grp(RAIS_NAME, 2))
        .when(is_caged & m_caged, grp(CAGED_NAME, 1))
        .when(is_cnpj & m_cnpj, grp(CNPJ_NAME, 1))
    )
    ano = F.when(is_rais & m_rais, grp(RAIS_NAME, 3)).when(is_caged & m_caged, grp(CAGED_NAME, 2))
    mes = F.when(is_caged & m_caged, grp(CAGED_NAME, 3))
    snapshot = F.when(is_cnpj & m_cnpj, grp(CNPJ_NAME, 2))
    return {
        "padrao": padrao,
        "lote": lote.try_cast("int"),
        "ano": ano.try_cast("int"),
        "mes": mes.try_cast("int"),
        "snapshot": snapshot,
    }


# Cell folders written by this library: `<folder>/periodo=<label>/lote=<n>/<file>`.
CELL_FILE = (
    r"\A" + PROCESSED_PREFIX
    + r"(rais/vinculos|rais/estabelecimentos|caged|cnpj)/periodo=([^/]+)/lote=([0-9]+)/[^/]+\.parquet\z"
)
YEAR_LABEL = r"\A([0-9]{4})\z"
MONTH_LABEL = r"\A([0-9]{4})-([0-9]{2})\z"
SNAPSHOT_LABEL = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_cell_path(base: Column, rel: Column) -> dict[str, Column]:
    """`padrao, lote, ano, mes, snapshot` of a file inside a cell folder.

    The batch comes from `lote=<n>` and the period from `periodo=<label>`,
    which must have its dataset's label shape.
    """
    periodo = F.regexp_extract(rel, CELL_FILE, 2)
    lote = F.regexp_extract(rel, CELL_FILE, 3)
    is_rais, is_caged, is_cnpj = base == "RAIS", base == "Novo CAGED", base == "CNPJ"
    ok = (
        (is_rais & periodo.rlike(YEAR_LABEL))
        | (is_caged & periodo.rlike(MONTH_LABEL))
        | (is_cnpj & periodo.rlike(SNAPSHOT_LABEL))
    ) & rel.rlike(CELL_FILE)
    return {
        "padrao": ok,
        "lote": F.when(ok, lote).try_cast("int"),
        "ano": F.when(ok & is_rais, F.regexp_extract(periodo, YEAR_LABEL, 1))
        .when(ok & is_caged, F.regexp_extract(periodo, MONTH_LABEL, 1)).try_cast("int"),
        "mes": F.when(ok & is_caged, F.regexp_extract(periodo, MONTH_LABEL, 2)).try_cast("int"),
        "snapshot": F.when(ok & is_cnpj, periodo),
    }
