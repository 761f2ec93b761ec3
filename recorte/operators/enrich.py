"""Registry enrichment: establishments with company and tax-regime attributes.

Each establishment row of a snapshot is joined to the company rows of the
same snapshot and root, and to the tax-regime rows of the same root whatever
their dates (an option dated after the snapshot still attaches). Both are
left joins: a missing company, tax row or root gives nulls, and repeated
lookup rows multiply the output. Nothing is de-duplicated.

Both lookups are first reduced to the roots of the selected establishments
(semi joins). The reduced sides are what the left joins shuffle or, when
adaptive execution measures them small, broadcast; the full registry tables
are only scanned and filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recorte.operators.coverage import Periods
from recorte.sources.datasets import COMPANY_COLUMNS, TAX_COLUMNS

COMPANY_FLAG = "_com_empresa"
TAX_FLAG = "_com_simples"


def company_roots(registry_slice: DataFrame) -> DataFrame:
    """Distinct `data, cnpj_basico` of the selected establishments (null roots dropped)."""
    return registry_slice.filter(F.col("cnpj_basico").isNotNull()).select("data", "cnpj_basico").distinct()


def reduce_companies(companies: DataFrame, roots: DataFrame, periods: Periods | None = None) -> DataFrame:
    """Company rows whose (snapshot, root) belongs to a selected establishment."""
    if periods is not None:
        companies = companies.filter(periods.source_filter())
    return companies.join(roots, ["data", "cnpj_basico"], "left_semi")


def reduce_tax(tax: DataFrame, roots: DataFrame) -> DataFrame:
    """Tax-regime rows whose root belongs to a selected establishment of any snapshot.

    The semi join uses the same roots aggregate as the company reduction, so
    Spark computes it once and reuses its exchange for both lookups.
    """
    return tax.join(roots, "cnpj_basico", "left_semi")


def tax_by_snapshot(tax: DataFrame, roots: DataFrame) -> DataFrame:
    """`periodo` plus every tax column, once per snapshot whose roots include the row's."""
    per_snapshot = roots.select(F.date_format("data", "yyyy-MM-dd").alias("periodo"), "cnpj_basico")
    return tax.join(per_snapshot, "cnpj_basico").select("periodo", *tax.columns)


def enrich(registry_slice: DataFrame, companies: DataFrame, tax: DataFrame, flags: bool = False) -> DataFrame:
    """Establishment columns, company columns, tax columns, then `periodo, lote`.

    `companies` and `tax` may be the full tables or their reductions; the
    result is the same. With `flags`, two boolean columns tell whether a
    company row and a tax row matched.
    """
    est_cols = [c for c in registry_slice.columns if c not in ("periodo", "lote")]
    comp = companies.select("data", "cnpj_basico", *COMPANY_COLUMNS, F.lit(True).alias(COMPANY_FLAG))
    tx = tax.select("cnpj_basico", *TAX_COLUMNS, F.lit(True).alias(TAX_FLAG))
    e = registry_slice.alias("e")
    joined = (
        e.join(comp.alias("p"), (F.col("e.cnpj_basico") == F.col("p.cnpj_basico")) & (F.col("e.data") == F.col("p.data")), "left")
        .join(tx.alias("s"), F.col("e.cnpj_basico") == F.col("s.cnpj_basico"), "left")
    )
    cols = [F.col(f"e.{c}") for c in est_cols]
    cols += [F.col(f"p.{c}") for c in COMPANY_COLUMNS]
    cols += [F.col(f"s.{c}") for c in TAX_COLUMNS]
    cols += [F.col("e.periodo"), F.col("e.lote")]
    if flags:
        cols += [
            F.coalesce(F.col(f"p.{COMPANY_FLAG}"), F.lit(False)).alias(COMPANY_FLAG),
            F.coalesce(F.col(f"s.{TAX_FLAG}"), F.lit(False)).alias(TAX_FLAG),
        ]
    return joined.select(*cols)


def enriched_counts(registry_slice: DataFrame, companies: DataFrame, tax: DataFrame) -> DataFrame:
    """`periodo, lote, linhas` of the enriched output without building its rows.

    Each establishment contributes (company matches or 1) x (tax matches or
    1) rows; counting the lookups per key first keeps repeated lookup rows
    from multiplying data just to be counted.
    """
    nc = companies.groupBy("data", "cnpj_basico").agg(F.count(F.lit(1)).alias("nc"))
    nt = tax.groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("nt"))
    per_root = registry_slice.groupBy("periodo", "lote", "data", "cnpj_basico").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_root.join(nc, ["data", "cnpj_basico"], "left").join(nt, "cnpj_basico", "left")
        .groupBy("periodo", "lote")
        .agg(F.sum(F.col("n") * F.coalesce("nc", F.lit(1)) * F.coalesce("nt", F.lit(1))).cast("long").alias("linhas"))
    )
