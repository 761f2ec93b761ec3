"""Completeness of an extract: selected municipalities with no row.

Expected cells are the selected codes crossed with the selected periods, a
control-sized set built by exploding the (literal) period list onto the
selection. Found cells come from `found_codes`, an aggregate that sends at
most one row per (period, code) and task through the shuffle. Missing is an
anti join of the two. Per-cell lists hold at most one batch of codes.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recorte.functions.labels import pipe_joined
from recorte.functions.literals import array_literal
from recorte.operators.selection import Selection

#: What a run does about selected municipalities that have no rows: stop before the
#: first cell that lacks one, warn about every such cell, or not look.
MODES = ("strict", "warning", "off")


class IncompleteExtract(RuntimeError):
    """A cell or snapshot lacks selected municipalities, and the run is strict about it."""


class EmptySnapshot(RuntimeError):
    """A registry snapshot has no row for the whole selection."""


def policy(mode: str) -> str:
    """One of `MODES`, however it is written: case and outer spaces don't matter."""
    plain = mode.strip().lower()
    if plain not in MODES:
        raise ValueError(f"unknown completeness mode {mode!r}; known are {', '.join(MODES)}")
    return plain


def expected_cells(selection: Selection, labels: Sequence[str]) -> DataFrame:
    """`periodo, lote, id_municipio` for every selected code and period."""
    return selection.batches.select(F.explode(array_literal(labels)).alias("periodo"), "lote", "id_municipio")


def missing_codes(selection: Selection, labels: Sequence[str], found: DataFrame) -> DataFrame:
    """`periodo, lote, id_municipio` of expected cells with no row."""
    return expected_cells(selection, labels).join(found, ["periodo", "id_municipio"], "left_anti")


def missing_per_cell(cells: DataFrame, missing: DataFrame) -> DataFrame:
    """`cells` (with `periodo, lote`) plus `faltantes`, the sorted missing codes."""
    lists = missing.groupBy("periodo", "lote").agg(F.array_sort(F.collect_list("id_municipio")).alias("faltantes"))
    return cells.join(lists, ["periodo", "lote"], "left").withColumn(
        "faltantes", F.coalesce("faltantes", F.array().cast("array<string>"))
    )


def missing_text(col: str = "faltantes"):
    return pipe_joined(col)


def gap_report(context: str, codes: Sequence[str]) -> str:
    return f"{context} has no data for {len(codes)} selected municipalities: {', '.join(codes)}"


def warn_incomplete(cells: Sequence[tuple[str, list[str]]]) -> None:
    """One RuntimeWarning for each cell that lacks municipalities."""
    for report in (gap_report(context, codes) for context, codes in cells if codes):
        warnings.warn(report, RuntimeWarning, stacklevel=3)


def fail_incomplete(context: str, codes: Sequence[str]) -> IncompleteExtract:
    return IncompleteExtract(gap_report(context, codes))
