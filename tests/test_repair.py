"""Damaged output trees are mended. All files, codes and log entries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from recorte.plans.repair import repair_trees
from recorte.queries.repair import REPAIR_OUTPUT_TREE_SQL, repair_output_tree
from recorte.sources.tables import SourceTables
from tests import builders as B
from tests.sqlcheck import assert_same_rows

ROOT, OTHER = "file:/old/run", "file:/old/other"
A, C = "3500105", "3500303"
NOW = dt.datetime(2024, 5, 1, 12)
LOG = ("raiz string, linha long, timestamp_utc timestamp, base string, tipo string, lote int, periodo string, arquivo string, "
       "linhas long, sha256 string, municipios_faltantes string, municipios_faltantes_snapshot string, municipios_lote array<string>")
FOLDERS = {"vinculos": ("RAIS", "rais/vinculos"), "movimentacao": ("Novo CAGED", "caged"), "snapshot": ("CNPJ", "cnpj")}


def _content(n):
    held = io.BytesIO()
    pq.write_table(pa.table({"id_municipio": [A] * n}), held)
    return held.getvalue()


def _file(root, path, content):
    return root, f"{root}/dados/processado/{path}", len(content), NOW, content


def _entry(linha, tipo, periodo, lote, nome, linhas, content, codes, root=ROOT, when=NOW):
    base, folder = FOLDERS[tipo]
    sha = hashlib.sha256(content).hexdigest() if content is not None else None
    return (root, linha, when, base, tipo, lote, periodo, nome and f"dados/processado/{folder}/{nome}", linhas, sha, "", None, codes)


def _tables(spark, files, log):
    return B.tables(
        spark,
        arquivos_saida=spark.createDataFrame(files, "raiz string, caminho string, tamanho long, modificado timestamp, conteudo binary"),
        manifesto_execucoes=spark.createDataFrame(log, LOG),
        rais_vinculos=spark.createDataFrame([(2019, A, 1.0), (2019, A, 1.0), (2019, C, None), (2020, A, 3.0), (None, A, 4.0)], B.LINKS_SCHEMA),
        caged_movimentacao=spark.createDataFrame([(2020, 1, A, 1, 202001), (2020, 2, C, -1, 202002)], B.MOVES_SCHEMA),
        cnpj_estabelecimentos=spark.createDataFrame([(B.D1, "1", "0001", A), (B.D1, None, "0002", A), (B.D2, "1", "0001", A)], B.EST_SCHEMA),
        cnpj_empresas=spark.createDataFrame([(B.D1, "1", n, None, None, None, None, None) for n in ("um", "dois")], B.COMPANY_SCHEMA),
        cnpj_simples=spark.createDataFrame([("1", 1, None, None, None, None, None)], B.TAX_SCHEMA))


def _cells(df):
    return {(r.raiz, r.tipo, r.periodo, r.lote): (r.acao, r.linhas) for r in df.collect()}


def _mended(spark, tables, folder):
    """The sources, with the mended trees in place of the old ones."""
    new = SourceTables(spark, folder)
    for name in ("arquivos_saida", "manifesto_execucoes"):
        tables = tables.with_table(name, new.table(name))
    return tables


def test_only_unsound_cells_are_extracted_again(spark, workdir):
    good, changed = _content(3), _content(2)
    later = NOW + dt.timedelta(days=36500)
    files = [_file(ROOT, "rais/vinculos/a.parquet", good), _file(ROOT, "rais/vinculos/b.parquet", changed),
             _file(ROOT, "rais/vinculos/sem_registro.parquet", b"x"), _file(ROOT, "caged/velho.parquet", changed),
             _file(OTHER, "rais/vinculos/b.parquet", b"")]
    log = [
        _entry(1, "vinculos", "2019", 1, "a.parquet", 3, good, None),
        _entry(2, "vinculos", "2019", 2, "b.parquet", 9, good, [A, C, A, None, " " + A], when=later),
        _entry(9, "vinculos", "2019", 2, "b.parquet", 2, changed, [A]),
        _entry(3, "vinculos", "2020", 1, None, 0, None, None),
        _entry(4, "vinculos", "2021", 1, "fora.parquet", 5, good, [A]),
        _entry(5, "movimentacao", "2020-01", 1, "velho.parquet", 5, good, None),
        _entry(6, "movimentacao", "2020-02", 1, "fora.parquet", 5, good, []),
        _entry(7, "snapshot", "2023-02-11", 1, "fora.parquet", 5, good, [A]),
        _entry(1, "vinculos", "2019", 1, "b.parquet", 1, good, [A], root=OTHER),
    ]
    tables = _tables(spark, files, log)
    first = _cells(repair_trees(tables, f"{workdir}/um"))
    assert first == {
        (ROOT, "vinculos", "2019", 1): ("mantida", 3), (ROOT, "vinculos", "2019", 2): ("reescrita", 3),
        (ROOT, "vinculos", "2020", 1): ("mantida", 0), (ROOT, "vinculos", "2021", 1): ("reescrita", 0),
        (ROOT, "movimentacao", "2020-01", 1): ("sem_codigos", None), (ROOT, "movimentacao", "2020-02", 1): ("reescrita", 0),
        (ROOT, "snapshot", "2023-02-11", 1): ("reescrita", 3), (OTHER, "vinculos", "2019", 1): ("reescrita", 2)}

    mended = _mended(spark, tables, f"{workdir}/um")
    held = {r.caminho: bytes(r.conteudo) for r in mended.table("arquivos_saida").collect()}
    assert {p: c for p, c in held.items() if "periodo=" not in p} == {f[1]: f[4] for f in files if not f[1].endswith("/b.parquet")}
    cell = [pq.read_table(io.BytesIO(c)) for p, c in held.items() if p.startswith(f"{ROOT}/dados/processado/rais/vinculos/periodo=2019/lote=2/")]
    rows = pa.concat_tables(cell).to_pylist()
    assert sorted(map(str, rows)) == sorted(str({"ano": 2019, "id_municipio": m, "salario": s}) for m, s in [(A, 1.0), (A, 1.0), (C, None)])
    registry = pa.concat_tables(pq.read_table(io.BytesIO(c)) for p, c in held.items() if "/cnpj/periodo=2023-02-11/" in p)
    assert sorted(map(str, registry.column("razao_social").to_pylist())) == ["None", "dois", "um"]

    added = mended.table("manifesto_execucoes").exceptAll(tables.table("manifesto_execucoes")).collect()
    assert len(added) == 5 and {r.municipios_faltantes for r in added if r.periodo == "2021"} == {A}
    again = _cells(repair_trees(mended, f"{workdir}/dois"))
    assert again == {k: (a if a == "sem_codigos" else "mantida", n) for k, (a, n) in first.items()}


def test_a_cell_in_several_files_is_sound_only_as_a_whole(spark, workdir):
    parts = {"p1.parquet": _content(1), "p2.parquet": _content(2)}
    lines = "\n".join(f"{n} {hashlib.sha256(c).hexdigest()}" for n, c in parts.items())
    files = [_file(ROOT, f"rais/vinculos/periodo=2019/lote=1/{n}", c) for n, c in parts.items()]
    log = [_entry(1, "vinculos", "2019", 1, "periodo=2019/lote=1", 3, lines.encode(), [C])]
    assert list(_cells(repair_trees(_tables(spark, files, log), f"{workdir}/um")).values()) == [("mantida", 3)]
    tables = _tables(spark, files[1:], log)
    assert list(_cells(repair_trees(tables, f"{workdir}/dois")).values()) == [("reescrita", 1)]
    left = _mended(spark, tables, f"{workdir}/dois").table("arquivos_saida").collect()
    assert len(left) == 1 and not left[0].caminho.endswith("p2.parquet")


def test_trees_that_want_the_same_rows_share_their_bytes(spark, workdir):
    def stored(n):
        """Bytes written when `n` trees lack the same cell."""
        log = [_entry(1, "vinculos", "2019", 1, "fora.parquet", 5, b"", [A], root=f"{ROOT}{i}") for i in range(n)]
        links = spark.range(20000).select(F.lit(2019).alias("ano"), F.lit(A).alias("id_municipio"), F.rand(1).alias("salario"))
        tables = _tables(spark, [_file(OTHER, "caged/x.parquet", b"x")], log).with_table("rais_vinculos", links)
        folder = f"{workdir}/{n}"
        assert set(_cells(repair_trees(tables, folder)).values()) == {("reescrita", 20000)}
        held = _mended(spark, tables, folder).table("arquivos_saida").filter(F.col("raiz") != OTHER)
        assert held.select("raiz").distinct().count() == n
        return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/arquivos_saida.parquet/*.parquet"))

    assert stored(20) < 1.5 * stored(1)


def test_nothing_logged_and_unknown_datasets(spark, workdir):
    file = _file(ROOT, "caged/x.parquet", b"x")
    assert repair_trees(_tables(spark, [file], []), f"{workdir}/um").count() == 0
    assert SourceTables(spark, f"{workdir}/um").table("arquivos_saida").count() == 1
    entry = list(_entry(1, "vinculos", "2019", 1, "a.parquet", 1, b"", [A]))
    entry[4] = "outro"
    with pytest.raises(Exception, match="no such dataset: RAIS/outro"):
        repair_trees(_tables(spark, [file], [tuple(entry)]), f"{workdir}/dois")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repair_of_recorded_trees(spark, request, folder, workdir):
    source = request.getfixturevalue(folder)
    first = repair_output_tree(spark, source, f"{workdir}/um")
    assert_same_rows(first, source, REPAIR_OUTPUT_TREE_SQL)
    again = repair_trees(_mended(spark, SourceTables(spark, source), f"{workdir}/um"), f"{workdir}/dois")
    assert _cells(again) == {k: ("mantida" if a == "reescrita" else a, n) for k, (a, n) in _cells(first).items()}
