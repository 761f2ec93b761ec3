"""Plan counts, size labels and the byte estimate."""

from __future__ import annotations

import os

import pytest

from recorte.functions.labels import gb_label
from recorte.plans.dry_run import plan_run
from recorte.plans.extraction import ExtractionConfig
from recorte.plans.store import OutputStore
from recorte.queries.planning import plan_dry_run, scan_size_estimate
from recorte.sources.tables import SourceTables


def test_size_labels(spark):
    df = spark.createDataFrame([(1,), (None,), (67108864,), (3 * 1024 ** 3,)], "b bigint")
    got = [r[0] for r in df.select(gb_label("b")).collect()]
    assert got == ["0.000 GB", "indisponível", "0.062 GB", "3.000 GB"]


def test_plan_counts_and_estimate(spark, sf001, workdir):
    plan = {r["base"]: r for r in plan_run(spark, SourceTables(spark, sf001), OutputStore(spark, workdir)).collect()}
    assert set(plan) == {"RAIS vinculos", "RAIS estabelecimentos", "Novo CAGED", "CNPJ"}
    caged = plan["Novo CAGED"]
    assert caged["particoes_previstas"] == caged["itens_temporais"] * caged["lotes"]
    assert caged["consultas_bigquery"] == caged["particoes_previstas"]
    cnpj = plan["CNPJ"]
    assert cnpj["consultas_bigquery"] == cnpj["itens_temporais"]

    def size(name):
        return os.path.getsize(os.path.join(sf001, f"{name}.parquet"))

    assert plan["RAIS vinculos"]["bytes_estimados"] == size("rais_vinculos")
    assert cnpj["bytes_estimados"] == size("cnpj_estabelecimentos") + size("cnpj_empresas") + size("cnpj_simples")
    assert sorted(os.listdir(os.path.join(workdir, "dados/controle"))) == ["plano_cnpj", "plano_novo_caged", "plano_rais"]


def test_no_period_fails_even_when_planning(spark, sf001):
    from recorte.operators.coverage import PeriodBounds

    with pytest.raises(RuntimeError):
        plan_run(spark, SourceTables(spark, sf001), None,
                 ExtractionConfig(bounds=PeriodBounds(competencia_inicial="2999-01")))


def test_unknown_source_gives_unknown_estimate(spark, sf001):
    tables = SourceTables(spark, sf001)
    in_memory = tables.with_table("cnpj_simples", spark.createDataFrame(tables.table("cnpj_simples").collect(),
                                                                        tables.table("cnpj_simples").schema))
    plan = {r["base"]: r for r in plan_run(spark, in_memory, None).collect()}
    assert plan["CNPJ"]["bytes_estimados"] is None and plan["CNPJ"]["gb_estimados"] == "indisponível"
    assert plan["Novo CAGED"]["bytes_estimados"] is not None


def test_estimate_rows_have_a_total_per_table(spark, sf001):
    est = scan_size_estimate(spark, sf001)
    totals = est.filter("periodo IS NULL").collect()
    assert {r["fonte"] for r in totals} == {
        "rais_vinculos", "rais_estabelecimentos", "caged_movimentacao",
        "cnpj_estabelecimentos", "cnpj_empresas", "cnpj_simples",
    }
    assert plan_dry_run(spark, sf001).count() == 4
