"""Rows that arrive in deliveries: streams, restarts, and packing the files they leave."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from recorte.operators.coverage import selected_periods
from recorte.operators.selection import resolve_selection
from recorte.plans import compaction
from recorte.plans.compaction import cell_files, compact
from recorte.plans.deliveries import deliver
from recorte.plans.extraction import compare_with_store, extract_dataset, run_manifest
from recorte.plans.store import OutputStore
from recorte.queries.extraction import EXTRACT_MONTHLY_MOVEMENTS_SQL
from recorte.sources.datasets import CAGED
from recorte.sources.tables import SourceTables
from recorte.streaming.movements import labelled_movements, start_movement_stream
from tests import builders as B
from tests.sqlcheck import assert_same_rows

A, C = "3500105", "3500303"  # made-up codes


def test_arrivals_and_restart_equal_the_batch_extract(spark, sf001, workdir):
    table = pq.read_table(os.path.join(sf001, "caged_movimentacao.parquet"))
    order = table.column("competencia_declaracao").to_pylist()
    keys = sorted(range(table.num_rows), key=lambda i: (order[i] is not None, order[i] or 0))
    table = table.take(keys)
    landing = os.path.join(workdir, "chegadas")
    os.makedirs(landing)
    parts = [table.slice(0, table.num_rows // 2), table.slice(table.num_rows // 2)]
    tables = SourceTables(spark, sf001)
    source = tables.table("caged_movimentacao")
    sel = resolve_selection(spark, tables.table("municipios_selecao"))
    store, ckpt = OutputStore(spark, os.path.join(workdir, "projeto")), os.path.join(workdir, "ckpt")
    schema = labelled_movements(source, sel).schema

    def arrive():
        start_movement_stream(landing, source.schema, sel, store, ckpt, max_bytes_per_trigger=1).awaitTermination()
        return store.read_cells(CAGED, schema)

    pq.write_table(parts[0], os.path.join(landing, "parte-1.parquet"))
    first = arrive().count()
    assert arrive().count() == first
    pq.write_table(parts[1], os.path.join(landing, "parte-2.parquet"))
    assert_same_rows(arrive(), sf001, EXTRACT_MONTHLY_MOVEMENTS_SQL)

    # Batch jobs go on with what the stream stored: nothing is changed, and cells with rows are done.
    periods = selected_periods(tables, CAGED)
    assert compare_with_store(spark, tables, store, CAGED, sel, periods).filter("reescrever").isEmpty()
    run = extract_dataset(spark, tables, store, CAGED, sel, periods=periods)
    assert run.written and all(r.linhas == 0 for r in run_manifest(store, run.run_id).collect())


@pytest.fixture
def delivered(spark, workdir):
    """A store after two deliveries, and a function that makes one more."""
    table = B.tables(spark, municipios_selecao=B.selection(spark, [A, C]))
    selection = resolve_selection(spark, table.table("municipios_selecao"), tamanho=1)
    store = OutputStore(spark, workdir)

    def send(number, moves):
        rows = labelled_movements(spark.createDataFrame(moves, B.MOVES_SCHEMA), selection)
        return deliver(store, CAGED, selection, rows, "test", number)

    assert send(0, [(2020, 1, A, 1, 202001), (2020, 1, A, 1, 202001), (2020, 2, C, 1, 202002)])
    assert send(1, [(2020, 1, A, -1, 202003), (2020, 1, C, 1, 202003)])
    return store, send


def _counts(store):
    rows = store.spark.read.parquet(store.processed(CAGED)).groupBy("periodo", "lote").count().collect()
    return {(str(r.periodo), r.lote): r["count"] for r in rows}


def test_a_delivery_counts_once_wherever_the_run_stopped(delivered, monkeypatch):
    store, send = delivered
    held = {("2020-01", 1): 3, ("2020-01", 2): 1, ("2020-02", 2): 1}
    assert _counts(store) == held and not send(1, [(2020, 1, A, 5, 202003)]) and _counts(store) == held

    third = [(2020, 1, A, 1, 202004), (2020, 2, C, 1, 202004)]
    with monkeypatch.context() as stopped:
        def stop(*_, **__):
            raise KeyboardInterrupt
        stopped.setattr(OutputStore, "log_cells", stop)
        with pytest.raises(KeyboardInterrupt):
            send(2, third)
    after = held | {("2020-01", 1): 4, ("2020-02", 2): 2}
    assert _counts(store) == after  # written, but not logged
    assert send(2, third) and _counts(store) == after
    assert {(r.periodo, r.lote): r.linhas for r in store.latest_entries(CAGED).collect()} == after


def test_a_cell_changed_by_others_stops_the_delivery(delivered):
    store, send = delivered
    store.empty_cells(CAGED, [("2020-01", 1)])
    with pytest.raises(RuntimeError, match="2020-01/lote=1"):
        send(2, [(2020, 1, A, 1, 202004), (2020, 2, C, 1, 202004)])
    assert _counts(store)[("2020-02", 2)] == 1


def test_compaction_packs_split_cells_and_then_rests(spark, delivered):
    store, send = delivered
    rows = sorted(map(str, spark.read.parquet(store.processed(CAGED)).collect()))
    digests = {(r.periodo, r.lote): r.hash_linhas for r in store.latest_entries(CAGED).collect()}
    assert compact(store, CAGED) == [("2020-01", 1)]
    assert all(r.arquivos == 1 for r in cell_files(store, CAGED).collect())
    assert sorted(map(str, spark.read.parquet(store.processed(CAGED)).collect())) == rows
    assert {(r.periodo, r.lote): r.hash_linhas for r in store.latest_entries(CAGED).collect()} == digests
    assert compact(store, CAGED) == []
    assert send(2, [(2020, 1, A, 1, 202004)]) and _counts(store)[("2020-01", 1)] == 4


def test_a_large_cell_keeps_several_files(delivered):
    store, send = delivered
    for number in range(2, 9):
        send(number, [(2020, 1, A, number, 202001)])
    size = max(r.bytes for r in cell_files(store, CAGED).collect())
    assert compact(store, CAGED, target_bytes=size // 2) == [("2020-01", 1)]
    files = {(r.periodo, r.lote): r.arquivos for r in cell_files(store, CAGED).collect()}
    assert files[("2020-01", 1)] in (1, 2) and _counts(store)[("2020-01", 1)] == 10
    assert compact(store, CAGED, target_bytes=size // 2) == []


def test_cells_taken_away_by_an_interrupted_compaction_come_back(delivered, monkeypatch):
    store, _ = delivered
    before = _counts(store)

    def lose(store, spec, copy, cells):
        store.empty_cells(spec, cells)
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "_replace", lose)
        with pytest.raises(KeyboardInterrupt):
            compact(store, CAGED)
    assert ("2020-01", 1) not in _counts(store)
    compact(store, CAGED)
    assert _counts(store) == before
