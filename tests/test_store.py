"""Partition store behaviour: skip, overwrite, strict order, manifest contents."""

from __future__ import annotations

import hashlib
import os
import warnings

import pytest
from pyspark.sql import functions as F

from recorte.operators.selection import resolve_selection
from recorte.plans.extraction import ExtractionConfig, extract_dataset, refresh_dataset, run_manifest
from recorte.plans.store import OutputStore, cell_fingerprints
from recorte.plans.validation import validate_tree
from recorte.queries.extraction import extract_annual_links
from recorte.sources.datasets import CAGED, RAIS_VINCULOS
from tests import builders as B

# Made-up codes: batch 1 = A, B; batch 2 = C.
A, BB, C = "3500105", "3500204", "3500303"


def _links(spark):
    rows = [
        (2019, A, 1.0), (2019, A, 1.0), (2019, BB, 2.0), (2019, C, 3.0),
        (2020, A, 4.0), (2020, C, 5.0), (2021, "9999999", 6.0), (None, A, 7.0),
    ]
    return spark.createDataFrame(rows, B.LINKS_SCHEMA)


def _setup(spark, workdir, links=None):
    t = B.tables(spark, municipios_selecao=B.selection(spark, [A, BB, C]), rais_vinculos=links or _links(spark))
    sel = resolve_selection(spark, t.table("municipios_selecao"), tamanho=2)
    return t, sel, OutputStore(spark, workdir)


def _stored(store):
    df = store.spark.read.parquet(store.processed(RAIS_VINCULOS))
    return sorted((r["periodo"], r["lote"], r["salario"]) for r in df.select(
        F.col("periodo").cast("string"), F.col("lote").cast("int"), "salario").collect())


def test_first_run_writes_cells_and_logs_every_cell(spark, workdir):
    t, sel, store = _setup(spark, workdir)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        extract_dataset(spark, t, store, RAIS_VINCULOS, sel)
    assert _stored(store) == [("2019", 1, 1.0), ("2019", 1, 1.0), ("2019", 1, 2.0), ("2019", 2, 3.0),
                              ("2020", 1, 4.0), ("2020", 2, 5.0)]
    m = {(r["periodo"], r["lote"]): r for r in run_manifest(store).collect()}
    assert set(m) == {(p, lt) for p in ("2019", "2020", "2021") for lt in (1, 2)}
    assert m[("2019", 1)]["linhas"] == 3 and m[("2019", 1)]["municipios_faltantes"] == ""
    assert m[("2020", 1)]["municipios_faltantes"] == BB
    assert m[("2021", 1)]["linhas"] == 0 and m[("2021", 1)]["arquivo"] is None
    assert m[("2021", 1)]["municipios_faltantes"] == f"{A}|{BB}"
    files = [f for f in os.listdir(os.path.join(workdir, m[("2019", 1)]["arquivo"])) if f.endswith(".parquet")]
    assert len(files) == 1
    with open(os.path.join(workdir, m[("2019", 1)]["arquivo"], files[0]), "rb") as fh:
        assert hashlib.sha256(fh.read()).hexdigest() == m[("2019", 1)]["sha256"]
    assert any("2020" in str(w.message) for w in caught)


def test_rerun_writes_nothing_and_deleted_cell_is_rebuilt(spark, workdir):
    t, sel, store = _setup(spark, workdir)
    extract_dataset(spark, t, store, RAIS_VINCULOS, sel)
    again = extract_dataset(spark, t, store, RAIS_VINCULOS, sel)
    assert again.pending == []
    import shutil
    shutil.rmtree(os.path.join(workdir, "dados/processado/rais/vinculos/periodo=2020/lote=2"))
    third = extract_dataset(spark, t, store, RAIS_VINCULOS, sel)
    assert third.written == [("2020", 2)]
    assert ("2020", 2, 5.0) in _stored(store)


def test_changed_batch_codes_make_only_that_batch_pending(spark, workdir):
    t, sel, store = _setup(spark, workdir)
    extract_dataset(spark, t, store, RAIS_VINCULOS, sel)
    other = resolve_selection(spark, B.selection(spark, [A, BB, "3500402"]), tamanho=2)
    run = extract_dataset(spark, t, store, RAIS_VINCULOS, other)
    assert sorted(run.pending) == [("2019", 2), ("2020", 2), ("2021", 2)]


def test_overwrite_replaces_cells_in_place(spark, workdir):
    t, sel, store = _setup(spark, workdir)
    extract_dataset(spark, t, store, RAIS_VINCULOS, sel)
    before = _stored(store)
    extract_dataset(spark, t, store, RAIS_VINCULOS, sel, ExtractionConfig(sobrescrever=True))
    assert _stored(store) == before
    assert run_manifest(store).count() == 12


def test_strict_mode_writes_cells_in_order_until_the_first_incomplete(spark, workdir):
    t, sel, store = _setup(spark, workdir)
    with pytest.raises(RuntimeError) as err:
        extract_dataset(spark, t, store, RAIS_VINCULOS, sel, ExtractionConfig(validacao_municipios="strict"))
    assert "2020" in str(err.value) and BB in str(err.value)
    written = sorted((r["periodo"], r["lote"]) for r in run_manifest(store).collect())
    assert written == [("2019", 1)]


def test_refresh_rewrites_only_changed_cells(spark, workdir):
    moves = [(2020, 1, A, 1, 202001), (2020, 2, A, 1, 202002), (2020, 2, C, -1, 202003)]
    late = [(2020, 1, A, -1, 202501)]
    t = B.tables(spark, municipios_selecao=B.selection(spark, [A, BB, C]),
                 caged_movimentacao=spark.createDataFrame(moves, B.MOVES_SCHEMA))
    sel = resolve_selection(spark, t.table("municipios_selecao"), tamanho=2)
    store = OutputStore(spark, workdir)
    extract_dataset(spark, t, store, CAGED, sel)
    full = t.with_table("caged_movimentacao", spark.createDataFrame(moves + late, B.MOVES_SCHEMA))
    run = refresh_dataset(spark, full, store, CAGED, sel)
    assert run.written == [("2020-01", 1)]
    stored = spark.read.parquet(store.processed(CAGED)).filter("saldo_movimentacao = -1").count()
    assert stored == 2


def test_live_tree_validation_indexes_written_cells(spark, workdir):
    t, sel, store = _setup(spark, workdir)
    extract_dataset(spark, t, store, RAIS_VINCULOS, sel)
    index = validate_tree(spark, workdir, sel.n_lotes)
    got = sorted((r["ano"], r["lote"], r["linhas"]) for r in index.collect())
    assert got == [(2019, 1, 3), (2019, 2, 1), (2020, 1, 1), (2020, 2, 1)]
    with pytest.raises(RuntimeError):
        validate_tree(spark, workdir, 1, write_reports=False)


def test_hot_cell_is_split_over_files_and_logged_once(spark, workdir):
    # Made-up table where one municipality holds almost every row.
    rows = [(2019, A, float(i)) for i in range(20000)] + [(2019, BB, 1.0), (2019, C, 2.0)]
    links = spark.createDataFrame(rows, B.LINKS_SCHEMA).repartition(8)
    t, sel, store = _setup(spark, workdir, links)
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        extract_dataset(spark, t, store, RAIS_VINCULOS, sel)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    m = {(r["periodo"], r["lote"]): r for r in run_manifest(store).collect()}
    hot = m[("2019", 1)]
    folder = os.path.join(workdir, hot["arquivo"])
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert len(files) > 1
    assert hot["linhas"] == 20001
    lines = []
    for name in files:
        with open(os.path.join(folder, name), "rb") as fh:
            lines.append(f"{name} {hashlib.sha256(fh.read()).hexdigest()}")
    assert hot["sha256"] == hashlib.sha256("\n".join(sorted(lines)).encode()).hexdigest()
    assert spark.read.parquet(store.processed(RAIS_VINCULOS)).count() == 20002


def test_unchecked_run_logs_filled_cells_beside_an_empty_one(spark, workdir):
    t, sel, store = _setup(spark, workdir)
    extract_dataset(spark, t, store, RAIS_VINCULOS, sel, ExtractionConfig(validacao_municipios="off"))
    logged = {(r["periodo"], r["lote"]): (r["linhas"], r["sha256"] is None) for r in run_manifest(store).collect()}
    assert logged == {("2019", 1): (3, False), ("2019", 2): (1, False), ("2020", 1): (1, False), ("2020", 2): (1, False),
                      ("2021", 1): (0, True), ("2021", 2): (0, True)}


@pytest.mark.parametrize("mode", ["warning", "off"])
def test_overwriting_removes_the_rows_of_a_cell_that_became_empty(spark, workdir, mode):
    t, sel, store = _setup(spark, workdir)
    extract_dataset(spark, t, store, RAIS_VINCULOS, sel)
    left = _links(spark).filter((F.col("id_municipio") != C) | (F.col("ano") != 2020))
    t, sel, store = _setup(spark, workdir, left)
    extract_dataset(spark, t, store, RAIS_VINCULOS, sel, ExtractionConfig(sobrescrever=True, validacao_municipios=mode))
    assert ("2020", 2, 5.0) not in _stored(store) and len(_stored(store)) == 5
    assert validate_tree(spark, workdir, sel.n_lotes).count() == 3
    assert refresh_dataset(spark, t, store, RAIS_VINCULOS, sel).written == []


def test_value_moved_between_null_columns_changes_the_fingerprint(spark):
    rows = [spark.createDataFrame([("2020", 1, *v)], "periodo string, lote int, a int, b int") for v in ((None, 5), (5, None))]
    one, other = (cell_fingerprints(r).first()["h"] for r in rows)
    assert one != other


def test_registered_extraction_keeps_to_its_folder_periods_and_overwrite(spark, sf0001, workdir):
    first = extract_annual_links(spark, sf0001, ano_inicial=2019, saida=workdir).count()
    logged = run_manifest(OutputStore(spark, workdir)).count()
    assert extract_annual_links(spark, sf0001, ano_inicial=2019, saida=workdir).count() == first
    assert run_manifest(OutputStore(spark, workdir)).count() == logged
    years = extract_annual_links(spark, sf0001, ano_inicial=2021, ano_final=2021, sobrescrever=True, saida=workdir)
    assert {r.periodo for r in years.select("periodo").distinct().collect()} == {"2021"}
    again = run_manifest(OutputStore(spark, workdir)).groupBy("periodo", "lote").count().filter("count = 2")
    assert {r.periodo for r in again.collect()} == {"2021"}
