"""The extract itself: source rows of the selected periods and municipalities.

One scan serves every period and batch. Periods and codes arrive as
literals, so the Parquet scan receives them as pushed filters; the batch
number comes from a broadcast join with the selection, whose size is the
number of selected codes (known on the driver). Rows pass through
unchanged: repeated rows stay repeated and codes compare as stored, so a
padded or otherwise different text never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recorte.functions.literals import column_in
from recorte.operators.coverage import Periods
from recorte.operators.selection import Selection
from recorte.sources.datasets import DatasetSpec


def selected_rows(source: DataFrame, spec: DatasetSpec, periods: Periods, selection: Selection) -> DataFrame:
    """Source rows of the selected periods with a selected code (no labels yet)."""
    return source.filter(periods.source_filter() & column_in("id_municipio", selection.codes))


def slice_with_batches(source: DataFrame, spec: DatasetSpec, periods: Periods, selection: Selection) -> DataFrame:
    """All source columns, the dataset's tag columns, then `periodo` and `lote`."""
    cols = source.columns
    rows = selected_rows(source, spec, periods, selection).withColumn("periodo", spec.period_label())
    labelled = rows.join(
        F.broadcast(selection.batches.select("id_municipio", "lote")), "id_municipio"
    ).select(*cols, "periodo", "lote")
    tagged = spec.tag(labelled)
    extra = [c for c in tagged.columns if c not in cols and c not in ("periodo", "lote")]
    return tagged.select(*cols, *extra, "periodo", "lote")


def found_codes(source: DataFrame, spec: DatasetSpec, periods: Periods, selection: Selection) -> DataFrame:
    """Distinct `periodo, id_municipio` present for the selected codes.

    Only the period columns and the code are read, and the distinct is
    partially aggregated before the shuffle, so a municipality holding a
    large share of the rows sends at most one row per period per task.
    """
    return (
        selected_rows(source.select(*spec.period_columns, "id_municipio"), spec, periods, selection)
        .select(spec.period_label().alias("periodo"), "id_municipio")
        .distinct()
    )


def present_codes(source: DataFrame, spec: DatasetSpec, periods: Periods, selection: Selection) -> DataFrame:
    """`periodo, lote, codigos`: the selected codes with rows in each cell.

    One aggregation over the code and period columns only. `collect_set` is
    combined map-side, so each task sends at most one set per cell (at most
    one batch of codes) however many rows a municipality has.
    """
    rows = selected_rows(source.select(*spec.period_columns, "id_municipio"), spec, periods, selection)
    labelled = rows.select(spec.period_label().alias("periodo"), "id_municipio").join(
        F.broadcast(selection.batches.select("id_municipio", "lote")), "id_municipio"
    )
    return labelled.groupBy("periodo", "lote").agg(F.collect_set("id_municipio").alias("codigos"))
