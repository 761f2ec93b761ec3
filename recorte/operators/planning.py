"""Planning a run before extracting: work counts and bytes a scan would read.

Spark splits the files of a source into blocks. One aggregate over the period
columns gives each block's rows and its smallest and largest period, through the
hidden `_metadata` column, so any path that Spark can read will do. A block counts
for a selected period when this range holds the period, as the Parquet reader
skips what lies outside it; its bytes are its share of the file's rows.
Per period, bytes are those of the blocks that may hold it; the total counts each
block once. A source that is not file-based has an unknown (null) estimate, and
one unknown part makes a total unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recorte.functions.labels import gb_label
from recorte.functions.literals import sql_literal, struct_array_sql
from recorte.operators.coverage import Periods
from recorte.sources.datasets import CNPJ, COMPANY_TABLE, MONTH, SNAPSHOT, TAX_TABLE, YEAR, DatasetSpec
from recorte.sources.tables import SourceTables

PERIOD_PARTS = {"ano": "bigint", "mes": "bigint", "data": "date"}


def scanned_tables(spec: DatasetSpec) -> tuple[tuple[str, bool], ...]:
    """The tables that a dataset's extraction reads, and whether they have its period columns."""
    if spec.key == CNPJ.key:
        return (spec.table, True), (COMPANY_TABLE, True), (TAX_TABLE, False)
    return ((spec.table, True),)


def file_blocks(source: DataFrame, fonte: str) -> DataFrame | None:
    """`fonte, bytes` and the ranges of `ano, mes, data` in every block; null if the source has no files."""
    parts = [F.col(c).cast(kind) if c in source.columns else F.lit(None).cast(kind) for c, kind in PERIOD_PARTS.items()]
    place = "_metadata.file_path", "_metadata.file_block_start", "_metadata.file_size"
    try:
        rows = source.select(*[F.col(c) for c in place], *[p.alias(c) for p, c in zip(parts, PERIOD_PARTS)])
    except AnalysisException:
        return None
    ends = [end(c).alias(f"{c}_{name}") for c in PERIOD_PARTS for end, name in ((F.min, "min"), (F.max, "max"))]
    blocks = rows.groupBy("file_path", "file_block_start", "file_size").agg(F.count(F.lit(1)).alias("n"), *ends)
    share = F.col("n") / F.sum("n").over(Window.partitionBy("file_path"))
    return blocks.withColumn("bytes", F.col("file_size") * share).withColumn("fonte", F.lit(fonte)).drop(
        "file_path", "file_block_start", "file_size", "n")


def _between(x: Column, lo: str, hi: str) -> Column:
    """True unless the block's range rules `x` out (null x or range: kept)."""
    return x.isNull() | ((F.col(lo).isNull() | (x >= F.col(lo))) & (F.col(hi).isNull() | (x <= F.col(hi))))


def _candidates_sql(periods: Periods, dated: bool) -> str:
    """SQL of the selected periods as structs `periodo, ano, mes, data` (no dates when undated)."""
    kind = periods.spec.period_kind
    return struct_array_sql(
        {
            "periodo": (lb, "STRING"),
            "ano": (v[0] if dated and kind in (YEAR, MONTH) else None, "BIGINT"),
            "mes": (v[1] if dated and kind == MONTH else None, "BIGINT"),
            "data": (v[0] if dated and kind == SNAPSHOT else None, "DATE"),
        }
        for lb, v in zip(periods.labels, periods.values)
    )


@dataclass(frozen=True)
class ScannedSource:
    """One table an extraction reads, with the periods it is read for."""

    base: str
    tipo: str
    fonte: str
    frame: DataFrame
    periods: Periods
    dated: bool


def scan_estimates_of(spark: SparkSession, sources: list[ScannedSource]) -> DataFrame:
    """`base, tipo, fonte, periodo, bytes_estimados`; a null `periodo` is the table's total.

    Each block is matched against its table's period list (a literal array
    chosen by a CASE on the table), so no join is needed. A table with no files
    gets a null total.
    """
    blocks = {s.fonte: file_blocks(s.frame, s.fonte) for s in sources}
    unknown = [s for s in sources if blocks[s.fonte] is None]
    known = [b for b in blocks.values() if b is not None]
    parts = []
    if known:
        groups = known[0]
        for more in known[1:]:
            groups = groups.unionByName(more)
        cands = F.expr("CASE " + " ".join(
            f"WHEN fonte = {sql_literal(s.fonte)} THEN {_candidates_sql(s.periods, s.dated)}" for s in sources
        ) + " END")

        def keep(c: Column) -> Column:
            return _between(c["ano"], "ano_min", "ano_max") & _between(c["mes"], "mes_min", "mes_max") \
                & _between(c["data"], "data_min", "data_max")

        hits = groups.select(
            "fonte", "bytes", F.transform(F.filter(cands, keep), lambda c: c["periodo"]).alias("periodos")
        ).filter(F.size("periodos") > 0)
        per_period = hits.select("fonte", "bytes", F.explode("periodos").alias("periodo")) \
            .groupBy("fonte", "periodo").agg(F.round(F.sum("bytes")).alias("bytes_estimados"))
        totals = hits.groupBy("fonte").agg(F.round(F.sum("bytes")).alias("bytes_estimados")) \
            .select("fonte", F.lit(None).cast("string").alias("periodo"), "bytes_estimados")
        parts = [per_period.unionByName(totals)]
    labels = spark.createDataFrame(
        [(s.base, s.tipo, s.fonte) for s in sources], "base string, tipo string, fonte string"
    )
    if unknown:
        parts.append(spark.createDataFrame(
            [(s.fonte, None, None) for s in unknown], "fonte string, periodo string, bytes_estimados bigint"
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return labels.join(rows, "fonte").select(
        "base", "tipo", "fonte", "periodo", F.col("bytes_estimados").cast("long")
    )


def scan_estimates(spark: SparkSession, tables: SourceTables, periods: dict[str, Periods],
                   specs: tuple[DatasetSpec, ...]) -> DataFrame:
    """`base, tipo, fonte, periodo, bytes_estimados, gb_estimados` per source table.

    A null `periodo` row is the table's total. A table that is not file-based
    gets a single total row with a null estimate.
    """
    sources = [
        ScannedSource(spec.base, spec.tipo, table, tables.table(table), periods[spec.key], dated)
        for spec in specs
        for table, dated in scanned_tables(spec)
    ]
    return scan_estimates_of(spark, sources).withColumn("gb_estimados", gb_label("bytes_estimados"))


def dataset_totals(estimates: DataFrame) -> dict[tuple[str, str], int | None]:
    """Total bytes per dataset; null when any of its tables is unknown."""
    rows = estimates.filter(F.col("periodo").isNull()).groupBy("base", "tipo").agg(
        F.when(F.count("bytes_estimados") == F.count(F.lit(1)), F.sum("bytes_estimados")).alias("total")
    ).collect()
    return {(r["base"], r["tipo"]): r["total"] for r in rows}


def estimated_total(tables: SourceTables, spec: DatasetSpec, periods: Periods) -> int | None:
    """Bytes that one dataset's scans would read for the periods; null if unknown."""
    return dataset_totals(scan_estimates(tables.spark, tables, {spec.key: periods}, (spec,))).get((spec.base, spec.tipo))


def plan_frame(spark: SparkSession, datasets: list[tuple[str, list[str], bool, int | None]], n_lotes: int) -> DataFrame:
    """One plan row per dataset, from its label, its periods and its byte estimate.

    A dataset is read once per period, or once per period and batch if its third
    field says so; either way each period and batch becomes a partition.
    """
    given = spark.createDataFrame(datasets, "base string, periodos array<string>, por_lote boolean, bytes_estimados bigint")
    periods = F.size("periodos").cast("long")
    return given.select(
        "base", periods.alias("itens_temporais"), F.lit(n_lotes).cast("long").alias("lotes"),
        (periods * F.when(F.col("por_lote"), n_lotes).otherwise(1)).alias("consultas_bigquery"),
        (periods * n_lotes).alias("particoes_previstas"), "bytes_estimados", gb_label("bytes_estimados").alias("gb_estimados"))
