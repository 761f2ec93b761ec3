"""Selection cleaning, validation and batching on hand-built files."""

from __future__ import annotations

import pytest

from recorte.plans.extraction import ExtractionConfig
from recorte.operators.selection import (
    assign_batches, check_batch_size, clean_codes, reject_codes, resolve_selection,
)
from recorte.sources.selection import all_selection_rows, load_selection
from tests import builders as B


def _resolve(spark, codes, tamanho=5, inline=()):
    return resolve_selection(spark, B.selection(spark, codes), "municipios.csv", tamanho, inline)


def test_a_repeat_keeps_the_place_of_its_first_line_in_the_batches(spark):
    sel = _resolve(spark, ["2111300", "1501402", " 2111300", "5300108", "1501402 ", "1100205"], tamanho=3)
    assert sel.batch_codes() == {1: ["2111300", "1501402", "5300108"], 2: ["1100205"]}


@pytest.mark.parametrize("bad", ["530010", "53001080", "53O0108", "5300-108", "+530010"])
def test_one_malformed_code_among_good_ones_is_named(spark, bad):
    with pytest.raises(ValueError) as err:
        _resolve(spark, ["5300108", bad, "1100205"])
    assert bad in str(err.value) and "1100205" not in str(err.value)


@pytest.mark.parametrize("count, size", [(6, 3), (7, 3), (2, 9)])
def test_batches_follow_the_order_of_the_file(spark, count, size):
    codes = [str(9_000_000 - 37 * i) for i in range(count)]
    clean = clean_codes(all_selection_rows(B.selection(spark, codes)))
    found = {r["id_municipio"]: r["lote"] for r in assign_batches(clean, clean.limit(0).select("arquivo"), size).collect()}
    assert found == {code: 1 + i // size for i, code in enumerate(codes)}


def test_padding_and_blanks_with_batch_size_one(spark):
    sel = _resolve(spark, ["3525904", "\t3516408", "", "3525904"], tamanho=1)
    assert sel.batch_codes() == {1: ["3525904"], 2: ["3516408"]}


def test_unicode_white_space_is_trimmed_but_inner_space_kept(spark):
    rows = B.selection(spark, [" 3560878 ", "  3500105", "35 00007"])
    clean = {r["id_municipio"] for r in clean_codes(all_selection_rows(rows)).collect()}
    assert clean == {"3560878", "3500105", "35 00007"}


def test_leading_zeros_kept_and_decimal_digits_of_any_script_pass(spark):
    arabic = "٣٥٠٠٠٠٧"
    sel = _resolve(spark, ["0012345", arabic])
    assert sel.codes == ("0012345", arabic)


def test_null_marks_are_missing_cells_but_padded_marks_are_codes(spark):
    rows = B.selection(spark, ["NA", "3500105", "null", " NA"])
    loaded = load_selection(spark, rows, "municipios.csv")
    assert sorted(r["id_municipio"] for r in loaded.collect()) == [" NA", "3500105"]
    clean = clean_codes(all_selection_rows(rows))
    bad = [r["id_municipio"] for r in reject_codes(clean, rows).collect()]
    assert bad == ["NA"]


def test_file_with_no_usable_code(spark):
    rows = B.selection(spark, ["", "   ", None], arquivo="vazio.csv")
    clean = clean_codes(all_selection_rows(rows))
    rej = reject_codes(clean, rows).collect()
    assert [(r["arquivo"], r["id_municipio"], r["motivo"]) for r in rej] == [("vazio.csv", None, "vazio")]
    with pytest.raises(ValueError):
        resolve_selection(spark, rows, "vazio.csv")


def test_inline_list_only_when_the_file_is_absent(spark):
    table = B.selection(spark, ["3500105"])
    from_inline = resolve_selection(spark, table, "outro.csv", 5, ("3525904", "3516408"))
    assert from_inline.codes == ("3525904", "3516408")
    from_file = resolve_selection(spark, table, "municipios.csv", 5, ("3525904",))
    assert from_file.codes == ("3500105",)


def test_modes_and_batch_size_are_checked():
    modes = [ExtractionConfig(validacao_municipios=m).validacao_municipios for m in (" STRICT ", "Off", "warning\n")]
    assert modes == ["strict", "off", "warning"]
    for unknown in ("stric", "on", ""):
        with pytest.raises(ValueError):
            ExtractionConfig(validacao_municipios=unknown)
    with pytest.raises(ValueError):
        check_batch_size(0)


def test_selection_csv_keeps_text_and_line_numbers(spark, tmp_path):
    from recorte.sources.selection import selection_from_csv

    path = tmp_path / "municipios.csv"
    path.write_text("id_municipio,nome\n0012345,A\n 3500105,B\n,C\n", encoding="utf-8")
    rows = selection_from_csv(spark, str(path))
    got = [(r["linha"], r["id_municipio"]) for r in rows.orderBy("linha").collect()]
    assert got[:2] == [(2, "0012345"), (3, " 3500105")]
    assert got[2][0] == 4 and got[2][1] in (None, "")
    sel = resolve_selection(spark, rows, "municipios.csv")
    assert sel.codes == ("0012345", "3500105")

    bad = tmp_path / "sem_coluna.csv"
    bad.write_text("codigo\n3500105\n", encoding="utf-8")
    with pytest.raises(ValueError):
        selection_from_csv(spark, str(bad))
