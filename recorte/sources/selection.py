"""Selection files: the municipality codes a run extracts, in file order.

A selection is read as text, never as numbers, so codes keep their leading
zeros. Rows carry `arquivo` (file name), `linha` (line number; the header is
line 1) and the raw `id_municipio` cell. Cells that a CSV reader treats as
missing (null marks, compared before trimming) are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recorte.functions.codes import is_null_mark

RAW_SCHEMA = T.StructType([
    T.StructField("arquivo", T.StringType()),
    T.StructField("linha", T.LongType()),
    T.StructField("id_municipio", T.StringType()),
])


def selection_from_csv(spark: SparkSession, path: str, arquivo: str | None = None) -> DataFrame:
    """Rows of a selection CSV; only `id_municipio` is required.

    The file is read without type inference and without null conversion, so
    every cell keeps its text. Line numbers follow the file order; a
    selection is a short list, so numbering it in one task is cheap.
    """
    df = (
        spark.read.option("header", True).option("inferSchema", False)
        .option("nullValue", None).option("emptyValue", "")
        .csv(path)
    )
    if "id_municipio" not in df.columns:
        raise ValueError(f"{path} must have an id_municipio column")
    order = Window.orderBy("_seq")
    return (
        df.select("id_municipio", F.monotonically_increasing_id().alias("_seq"))
        .withColumn("linha", (F.row_number().over(order) + 1).cast("long"))
        .select(F.lit(arquivo or path.rsplit("/", 1)[-1]).alias("arquivo"), "linha", "id_municipio")
    )


def inline_selection(spark: SparkSession, codes: Sequence[str], arquivo: str = "") -> DataFrame:
    """An in-code list of codes as selection rows numbered 1, 2, ..."""
    rows = [(arquivo, i, str(c)) for i, c in enumerate(codes, 1)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def load_selection(
    spark: SparkSession,
    table: DataFrame,
    arquivo: str = "municipios.csv",
    inline: Sequence[str] = (),
) -> DataFrame:
    """`linha, id_municipio` of one selection file, null marks dropped.

    The inline list is used only when the table has no row for `arquivo`;
    the choice is made lazily by an anti join, not by a driver-side check.
    """
    file_rows = table.filter(F.col("arquivo") == F.lit(arquivo)).select(
        F.col("linha").cast("long").alias("linha"), F.col("id_municipio").cast("string")
    )
    kept = file_rows.filter(~is_null_mark("id_municipio"))
    if not inline:
        return kept
    present = file_rows.select(F.lit(1).alias("_k")).limit(1)
    fallback = (
        inline_selection(spark, inline, arquivo)
        .select("linha", "id_municipio", F.lit(1).alias("_k"))
        .join(present, "_k", "left_anti")
        .filter(~is_null_mark("id_municipio"))
        .drop("_k")
    )
    return kept.unionByName(fallback)


def all_selection_rows(table: DataFrame) -> DataFrame:
    """`arquivo, linha, id_municipio` of every file, null marks dropped."""
    return table.select(
        "arquivo", F.col("linha").cast("long").alias("linha"), F.col("id_municipio").cast("string")
    ).filter(~is_null_mark("id_municipio"))
