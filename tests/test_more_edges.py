"""Smaller edge cases: empty snapshots, footer counts, an empty output tree."""

from __future__ import annotations

import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from recorte.operators.selection import resolve_selection
from recorte.plans.extraction import ExtractionConfig, extract_dataset, run_manifest
from recorte.plans.store import OutputStore
from recorte.plans.validation import validate_tree
from recorte.sources.datasets import CNPJ
from tests import builders as B


def test_snapshot_without_selected_rows_fails_in_every_mode(spark, workdir):
    # Made-up registry: the selected code has rows only in the first snapshot.
    est = [(B.D1, "00000001", "0001", "3500105"), (B.D2, "00000002", "0001", "3599999")]
    t = B.tables(
        spark,
        municipios_selecao=B.selection(spark, ["3500105"]),
        cnpj_estabelecimentos=spark.createDataFrame(est, B.EST_SCHEMA),
        cnpj_empresas=spark.createDataFrame([], B.COMPANY_SCHEMA),
        cnpj_simples=spark.createDataFrame([], B.TAX_SCHEMA),
    )
    sel = resolve_selection(spark, t.table("municipios_selecao"))
    store = OutputStore(spark, workdir)
    with pytest.raises(RuntimeError):
        extract_dataset(spark, t, store, CNPJ, sel, ExtractionConfig(validacao_municipios="off"))
    written = [(r["periodo"], r["lote"], r["linhas"]) for r in run_manifest(store).collect()]
    assert written == [("2023-02-11", 1, 1)]


@pytest.mark.parametrize("stray", ["notas.parquet", "periodo=2019/lote=x/part-0.parquet", "periodo=2019/part 1.parquet"])
def test_stray_files_fail_a_stored_tree_after_its_reports(spark, workdir, stray):
    rows = spark.createDataFrame([(1,), (2,)], "x int").coalesce(1)
    data = f"{workdir}/dados/processado/rais/vinculos"
    rows.write.parquet(f"{data}/periodo=2019/lote=1")
    pq.write_table(pa.table({"x": [1, 2, 3]}), f"{data}/rais_vinculos_lote02_2019.parquet")
    index = validate_tree(spark, workdir, 2)
    assert sorted((r.lote, r.ano, r.linhas) for r in index.collect()) == [(1, 2019, 2), (2, 2019, 3)]
    os.makedirs(os.path.dirname(f"{data}/{stray}"), exist_ok=True)
    pq.write_table(pa.table({"x": [1]}), f"{data}/{stray}")
    with pytest.raises(RuntimeError, match="1 Parquet file"):
        validate_tree(spark, workdir, 2)
    listed = spark.read.option("header", True).csv(f"{workdir}/dados/controle/indice_particoes_fora_padrao").collect()
    assert [r.arquivo_fora_padrao for r in listed] == [f"dados/processado/rais/vinculos/{stray}"]


def test_an_empty_file_fails_a_stored_tree_before_any_report(spark, workdir):
    folder = f"{workdir}/dados/processado/caged"
    os.makedirs(folder)
    open(f"{folder}/novo_caged_lote01_2020_01.parquet", "w").close()
    pq.write_table(pa.table({"x": [1]}), f"{folder}/novo_caged_lote02_2020_01.parquet")
    with pytest.raises(RuntimeError, match="lote01"):
        validate_tree(spark, workdir, 2)
    assert not os.path.exists(f"{workdir}/dados/controle")


def test_tree_without_output_folders_passes_with_an_empty_index(spark, workdir):
    assert validate_tree(spark, workdir, 4, write_reports=False).count() == 0
