"""Earlier output files become stores. All files, codes and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq

from recorte.operators.selection import resolve_selection
from recorte.plans.extraction import extract_dataset, run_manifest
from recorte.plans.store import OutputStore
from recorte.plans.takeover import store_root, take_over
from recorte.queries.takeover import import_earlier_outputs
from recorte.sources.datasets import CAGED, RAIS_VINCULOS
from tests import builders as B

ROOT = "file:/old/run"
A, C = "3500105", "3500303"


def _file(path, table=None):
    held = io.BytesIO()
    if table is not None:
        pq.write_table(table, held)
    return ROOT, f"{ROOT}/dados/processado/{path}", len(held.getvalue()), held.getvalue()


def _listing(spark, files):
    return spark.createDataFrame([tuple(f) for f in files], "raiz string, caminho string, tamanho long, conteudo binary")


def _files():
    links = pa.table({"ano": pa.array([2019, 2019, 2019], pa.int32()), "id_municipio": [A, A, None], "salario": [1.5, 1.5, None]})
    return [
        _file("rais/vinculos/rais_vinculos_lote01_2019.parquet", links),
        _file("rais/vinculos/rais_vinculos_lote02_2019.parquet", pa.table({"outra": pa.array([None, None], pa.null()), "n": [1, 2]})),
        _file("rais/vinculos/rais_estabelecimentos_lote01_2019.parquet", links),
        _file("caged/novo_caged_lote01_2020_13.parquet", pa.table({
            "id_municipio": pa.array(["a", "b"]).dictionary_encode(), "quando": [dt.datetime(2020, 1, 2, 3), None]})),
        _file("caged/novo_caged_lote02_2020_01.parquet", links.slice(0, 0)),
        _file("caged/novo_caged_lote03_2020_01.parquet"),
        _file("caged/caged_1.parquet", links),
        _file("leia-me.txt"),
    ]


def test_files_keep_their_rows_and_columns(spark, workdir):
    taken = {(r.tipo, r.periodo, r.lote) for r in take_over(_listing(spark, _files()), workdir).collect()}
    assert taken == {("vinculos", "2019", 1), ("vinculos", "2019", 2), ("movimentacao", "2020-13", 1)}
    store = OutputStore(spark, store_root(workdir, ROOT))
    cell = spark.read.parquet(f"{store.processed(RAIS_VINCULOS)}/periodo=2019/lote=1")
    assert cell.columns == ["ano", "id_municipio", "salario"]
    assert sorted(map(str, map(tuple, cell.collect()))) == ["(2019, '3500105', 1.5)", "(2019, '3500105', 1.5)", "(2019, None, None)"]
    other = spark.read.parquet(f"{store.processed(RAIS_VINCULOS)}/periodo=2019/lote=2")
    assert sorted(map(tuple, other.collect())) == [(None, 1), (None, 2)]
    assert spark.read.parquet(f"{store.processed(CAGED)}/periodo=2020-13").count() == 2
    left = spark.read.option("header", True).csv(f"{workdir}/arquivos_nao_importados").collect()
    assert sorted((os.path.basename(r.caminho), r.motivo) for r in left) == [
        ("caged_1.parquet", "fora_do_padrao"), ("leia-me.txt", "outra_pasta"), ("novo_caged_lote02_2020_01.parquet", "sem_linhas"),
        ("novo_caged_lote03_2020_01.parquet", "ilegivel"), ("rais_estabelecimentos_lote01_2019.parquet", "outro_tipo")]


def test_many_roots_take_no_more_jobs_than_one(spark, workdir):
    def last_job():
        spark.sparkContext.setJobGroup("marca", "marca")
        spark.range(1).count()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup("marca"))

    jobs = []
    for n in (1, 6):
        files = [(f"{ROOT}{i}", path.replace(ROOT, f"{ROOT}{i}"), *rest) for i in range(n) for _, path, *rest in _files()]
        before = last_job()
        assert take_over(_listing(spark, files), f"{workdir}/{n}").count() == 3 * n
        jobs.append(last_job() - before)
        for i in range(n):
            assert run_manifest(OutputStore(spark, store_root(f"{workdir}/{n}", f"{ROOT}{i}"))).count() == 3
    assert jobs[1] <= jobs[0] + 2


def test_a_stopped_takeover_is_completed(spark, workdir):
    store = OutputStore(spark, store_root(workdir, ROOT))
    take_over(_listing(spark, _files()[1:2]), workdir)
    left_over = f"{store.processed(RAIS_VINCULOS)}/periodo=2019/lote=1"
    spark.range(5).write.parquet(left_over)
    take_over(_listing(spark, _files()), workdir)
    assert spark.read.parquet(left_over).columns == ["ano", "id_municipio", "salario"] and spark.read.parquet(left_over).count() == 3
    assert sorted((r.tipo, r.periodo, r.lote, r.linhas) for r in run_manifest(store).collect()) == [
        ("movimentacao", "2020-13", 1, 2), ("vinculos", "2019", 1, 3), ("vinculos", "2019", 2, 2)]


def test_later_extractions_skip_what_was_taken_over(spark, workdir):
    tables = B.tables(spark, municipios_selecao=B.selection(spark, [A, C]), rais_vinculos=spark.createDataFrame(
        [(2019, A, 9.0), (2019, C, 9.0), (2020, A, 9.0)], B.LINKS_SCHEMA))
    selection = resolve_selection(spark, tables.table("municipios_selecao"), tamanho=1)
    take_over(_listing(spark, _files()[:1]), workdir, selection)
    store = OutputStore(spark, store_root(workdir, ROOT))
    run = extract_dataset(spark, tables, store, RAIS_VINCULOS, selection)
    assert ("2019", 1) not in run.written and len(run.written) == 3
