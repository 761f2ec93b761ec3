"""Period bounds and registry enrichment on hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from recorte.operators.coverage import PeriodBounds, coverage, selected_periods
from recorte.operators.enrich import enrich, enriched_counts, reduce_companies, reduce_tax
from recorte.operators.extract import slice_with_batches
from recorte.operators.selection import resolve_selection
from recorte.sources.datasets import CAGED, CNPJ, RAIS_VINCULOS
from tests import builders as B


def test_null_periods_add_nothing(spark):
    moves = spark.createDataFrame(
        [(2020, 1, "3500105", 1, None), (None, 2, "3500105", 1, None), (2020, None, "3500105", 1, None)],
        B.MOVES_SCHEMA,
    )
    assert [r["periodo"] for r in coverage(moves, CAGED).collect()] == ["2020-01"]


def test_month_bounds_compare_as_text(spark):
    moves = spark.createDataFrame(
        [(2019, 12, "3500105", 1, None), (2020, 1, "3500105", 1, None)], B.MOVES_SCHEMA
    )
    t = B.tables(spark, caged_movimentacao=moves)
    got = selected_periods(t, CAGED, PeriodBounds(competencia_final="2020")).labels
    assert got == ("2019-12",)
    got = selected_periods(t, CAGED, PeriodBounds(competencia_inicial="2020")).labels
    assert got == ("2020-01",)


def test_lower_year_bound_above_upper_fails(spark):
    links = spark.createDataFrame([(2019, "3500105", 1.0)], B.LINKS_SCHEMA)
    t = B.tables(spark, rais_vinculos=links)
    with pytest.raises(RuntimeError):
        selected_periods(t, RAIS_VINCULOS, PeriodBounds(ano_inicial=2021, ano_final=2020))


def _registry(spark, est_rows, company_rows, tax_rows):
    t = B.tables(
        spark,
        municipios_selecao=B.selection(spark, ["3500105"]),
        cnpj_estabelecimentos=spark.createDataFrame(est_rows, B.EST_SCHEMA),
        cnpj_empresas=spark.createDataFrame(company_rows, B.COMPANY_SCHEMA),
        cnpj_simples=spark.createDataFrame(tax_rows, B.TAX_SCHEMA),
    )
    sel = resolve_selection(spark, t.table("municipios_selecao"))
    periods = selected_periods(t, CNPJ)
    sl = slice_with_batches(t.table("cnpj_estabelecimentos"), CNPJ, periods, sel)
    roots = sl.select("data", "cnpj_basico").dropna().distinct()
    comp = reduce_companies(t.table("cnpj_empresas"), roots, periods)
    tax = reduce_tax(t.table("cnpj_simples"), roots)
    return sl, comp, tax


def test_company_of_another_snapshot_and_null_root_give_nulls(spark):
    est = [(B.D2, "00000001", "0001", "3500105"), (B.D2, None, "0001", "3500105"), (B.D1, "00000002", "0001", "3500105")]
    comp = [(B.D1, "00000001", "Empresa A", "2062", "49", None, 10.0, "01")]
    sl, c, t = _registry(spark, est, comp, [])
    rows = enrich(sl, c, t).filter("data = DATE'2023-05-13'").collect()
    assert len(rows) == 2
    assert all(r["razao_social"] is None and r["opcao_simples"] is None for r in rows)


def test_repeated_lookups_multiply_and_late_options_still_attach(spark):
    est = [(B.D1, "00000001", "0001", "3500105")]
    comp = [
        (B.D1, "00000001", "Empresa A", "2062", "49", None, 10.0, "01"),
        (B.D1, "00000001", "Empresa A", "2062", "49", None, 12.0, "01"),
    ]
    late = dt.date(2030, 1, 1)
    tax = [
        ("00000001", 1, dt.date(2010, 1, 1), None, 0, None, None),
        ("00000001", 1, late, None, 0, None, None),
    ]
    sl, c, t = _registry(spark, est, comp, tax)
    out = enrich(sl, c, t)
    assert out.count() == 4
    assert {r["data_opcao_simples"] for r in out.collect()} == {dt.date(2010, 1, 1), late}
    counted = enriched_counts(sl, c, t).collect()
    assert [(r["periodo"], r["lote"], r["linhas"]) for r in counted] == [("2023-02-11", 1, 4)]
    assert out.columns[-2:] == ["periodo", "lote"]
    assert out.columns.index("razao_social") == len(sl.columns) - 2
