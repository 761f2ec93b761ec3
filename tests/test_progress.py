"""What a run keeps when it stops, and how it goes on afterwards."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recorte.operators.completeness import EmptySnapshot, IncompleteExtract
from recorte.operators.coverage import selected_periods
from recorte.operators.selection import resolve_selection
from recorte.plans.extraction import ExtractionConfig, compare_with_store, extract_dataset, run_manifest
from recorte.plans.store import OutputStore
from recorte.queries.extraction import strict_mode_partial_run
from recorte.sources.datasets import CAGED, CNPJ, RAIS_VINCULOS
from tests import builders as B

# Made-up codes: batch 1 = A, AB; batch 2 = C.
A, AB, C = "3500105", "3500204", "3500303"
YEARS = ("2019", "2020", "2021", "2022")


def _setup(spark, workdir):
    rows = [(int(y), code, float(i)) for i, y in enumerate(YEARS) for code in (A, AB, C)]
    t = B.tables(spark, municipios_selecao=B.selection(spark, [A, AB, C]),
                 rais_vinculos=spark.createDataFrame(rows, B.LINKS_SCHEMA))
    return t, resolve_selection(spark, t.table("municipios_selecao"), tamanho=2), OutputStore(spark, workdir)


def _failing_when(tables, condition):
    """The links, but reading the pay of some rows is an error."""
    pay = F.when(condition, F.raise_error(F.lit("unreadable"))).otherwise(F.col("salario"))
    return tables.with_table("rais_vinculos", tables.table("rais_vinculos").withColumn("salario", pay))


def test_a_run_that_fails_in_its_third_group_keeps_the_first_two(spark, workdir):
    tables, selection, store = _setup(spark, workdir)
    cfg = ExtractionConfig(linhas_por_grupo=3)  # one year
    with pytest.raises(PySparkException, match="unreadable"):
        extract_dataset(spark, _failing_when(tables, F.col("ano") == 2021), store, RAIS_VINCULOS, selection, cfg)
    kept = {(r.periodo, r.lote): r.timestamp_utc for r in run_manifest(store).collect()}
    assert set(kept) == {(y, n) for y in YEARS[:2] for n in (1, 2)}

    again = extract_dataset(spark, tables, store, RAIS_VINCULOS, selection, cfg)
    assert set(again.written) == {(y, n) for y in YEARS[2:] for n in (1, 2)}
    logged = run_manifest(store).collect()
    assert len(logged) == 8 and all(r.timestamp_utc == kept.get((r.periodo, r.lote), r.timestamp_utc) for r in logged)
    assert spark.read.parquet(store.processed(RAIS_VINCULOS)).count() == 12


def test_batches_in_turn_keep_whole_batches(spark, workdir):
    tables, selection, store = _setup(spark, workdir)
    with pytest.raises(PySparkException, match="unreadable"):
        extract_dataset(spark, _failing_when(tables, F.col("id_municipio") == C), store, RAIS_VINCULOS, selection,
                        ExtractionConfig(por_lote=True))
    assert {(r.periodo, r.lote) for r in run_manifest(store).collect()} == {(y, 1) for y in YEARS}


def test_periods_are_grouped_by_their_rows(spark, workdir):
    tables, _, _ = _setup(spark, workdir)
    periods = selected_periods(tables, RAIS_VINCULOS)
    assert [g.labels for g in periods.groups(7)] == [YEARS[:2], YEARS[2:]]
    assert [g.labels for g in periods.groups(1)] == [(y,) for y in YEARS]
    assert periods.restrict([]).groups(7) == []


def test_an_empty_snapshot_keeps_the_snapshots_before_it(spark, workdir):
    rows = [(B.D1, "00000001", "0001", A), (B.D2, "00000001", "0001", "9999999")]
    t = B.tables(spark, municipios_selecao=B.selection(spark, [A]), cnpj_estabelecimentos=spark.createDataFrame(rows, B.EST_SCHEMA),
                 cnpj_empresas=spark.createDataFrame([], B.COMPANY_SCHEMA), cnpj_simples=spark.createDataFrame([], B.TAX_SCHEMA))
    store = OutputStore(spark, workdir)
    selection = resolve_selection(spark, t.table("municipios_selecao"))
    with pytest.raises(EmptySnapshot, match="2023-05-13"):
        extract_dataset(spark, t, store, CNPJ, selection, ExtractionConfig(validacao_municipios="off"))
    assert [(r.periodo, r.linhas) for r in run_manifest(store).collect()] == [("2023-02-11", 1)]


def test_comparison_finds_changed_values_without_the_stored_files(spark, workdir):
    tables, selection, store = _setup(spark, workdir)
    extract_dataset(spark, tables, store, RAIS_VINCULOS, selection)
    links = tables.table("rais_vinculos")
    changed = links.withColumn("salario", F.when((F.col("ano") == 2020) & (F.col("id_municipio") == C), -1.0).otherwise(F.col("salario")))
    # A store of its own that holds the manifest alone.
    other = OutputStore(spark, f"{workdir}-manifest")
    store.manifest().write.parquet(other.manifest_path)
    compared = compare_with_store(spark, tables.with_table("rais_vinculos", changed), other, RAIS_VINCULOS, selection,
                                  selected_periods(tables, RAIS_VINCULOS))
    assert [(r.periodo, r.lote) for r in compared.filter("reescrever").collect()] == [("2020", 2)]


def test_strict_report_stops_at_the_first_gap_and_names_it(spark, tmp_path):
    moves = [(2020, m, code, 1, 202001) for m in (1, 2, 3) for code in (A, AB) if (m, code) != (3, AB)]
    B.selection(spark, [A, AB]).write.parquet(str(tmp_path / "municipios_selecao.parquet"))
    spark.createDataFrame(moves, B.MOVES_SCHEMA).write.parquet(str(tmp_path / "caged_movimentacao.parquet"))
    with pytest.warns(RuntimeWarning, match=f"2020-03.*{AB}"):
        rows = strict_mode_partial_run(spark, str(tmp_path)).collect()
    assert sorted((r.periodo, r.lote, r.linhas) for r in rows) == [("2020-01", 1, 2), ("2020-02", 1, 2)]


def test_strict_report_does_not_hide_other_failures(spark, tmp_path):
    B.selection(spark, [A]).write.parquet(str(tmp_path / "municipios_selecao.parquet"))
    spark.createDataFrame([], B.MOVES_SCHEMA).write.parquet(str(tmp_path / "caged_movimentacao.parquet"))
    with pytest.raises(RuntimeError, match="no period selected") as stop:
        strict_mode_partial_run(spark, str(tmp_path))
    assert not isinstance(stop.value, IncompleteExtract)


def test_movements_keep_their_tag(spark, workdir):
    t = B.tables(spark, municipios_selecao=B.selection(spark, [A]),
                 caged_movimentacao=spark.createDataFrame([(2020, 1, A, 1, 202001)], B.MOVES_SCHEMA))
    store = OutputStore(spark, workdir)
    extract_dataset(spark, t, store, CAGED, resolve_selection(spark, t.table("municipios_selecao")))
    assert spark.read.parquet(store.processed(CAGED)).first().regime_caged == "novo_caged"
