"""Cleaning, validation and batching of selection files.

Every function works on all files at once (`arquivo` is a grouping key), so
one pass serves a single run's selection and a report over many files.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recorte.functions.codes import is_municipality_code, is_null_mark, strip_unicode_space
from recorte.sources.selection import load_selection

DEFAULT_BATCH_SIZE = 5


def clean_codes(rows: DataFrame) -> DataFrame:
    """`arquivo, id_municipio, linha, pos`: trimmed, non-blank, first occurrences.

    `rows` holds `arquivo, linha, id_municipio` with null marks already
    dropped. `pos` is the rank of a code's first line within its file; a
    selection file is a short list, so ranking a file in one task is cheap.
    """
    trimmed = rows.select(
        "arquivo", "linha", strip_unicode_space("id_municipio").alias("id_municipio")
    ).filter(F.col("id_municipio").isNotNull() & (F.col("id_municipio") != ""))
    first = trimmed.groupBy("arquivo", "id_municipio").agg(F.min("linha").alias("linha"))
    by_line = Window.partitionBy("arquivo").orderBy("linha")
    return first.withColumn("pos", F.row_number().over(by_line).cast("long"))


def reject_codes(clean: DataFrame, files: DataFrame) -> DataFrame:
    """`arquivo, id_municipio, motivo`: bad codes ('formato') and files with none ('vazio')."""
    bad = clean.filter(~is_municipality_code("id_municipio")).select(
        "arquivo", "id_municipio", F.lit("formato").alias("motivo")
    )
    empty = files.select("arquivo").distinct().join(
        clean.select("arquivo").distinct(), "arquivo", "left_anti"
    ).select("arquivo", F.lit(None).cast("string").alias("id_municipio"), F.lit("vazio").alias("motivo"))
    return bad.unionByName(empty)


def check_batch_size(tamanho: int) -> int:
    if int(tamanho) < 1:
        raise ValueError("lote_tamanho must be at least 1")
    return int(tamanho)


def batch_number(pos: str = "pos", tamanho: int = DEFAULT_BATCH_SIZE):
    """Fixed-size batches in first-occurrence order, numbered from 1."""
    return (F.floor((F.col(pos) - 1) / F.lit(tamanho)) + 1).cast("int")


def assign_batches(clean: DataFrame, rejects: DataFrame, tamanho: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """`arquivo, id_municipio, pos, lote` for files without any reject."""
    size = check_batch_size(tamanho)
    valid = clean.join(rejects.select("arquivo").distinct(), "arquivo", "left_anti")
    return valid.select("arquivo", "id_municipio", "pos", batch_number("pos", size).alias("lote"))


def summarize_files(table: DataFrame, clean: DataFrame, rejects: DataFrame,
                    tamanho: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One row per file: lines, usable codes, repeats, invalid codes, validity, batches."""
    size = check_batch_size(tamanho)
    per_file = table.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(
            F.when(~is_null_mark("id_municipio") & (strip_unicode_space("id_municipio") != ""), 1)
        ).alias("valores"),
    )
    codes = clean.groupBy("arquivo").agg(F.count(F.lit(1)).alias("codigos"))
    bad = rejects.filter(F.col("motivo") == "formato").groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("invalidos")
    )
    out = (
        per_file.join(codes, "arquivo", "left").join(bad, "arquivo", "left")
        .fillna(0, ["codigos", "invalidos"])
        .withColumn("valida", (F.col("codigos") > 0) & (F.col("invalidos") == 0))
    )
    return out.select(
        "arquivo",
        F.col("linhas").cast("long"),
        F.col("codigos").cast("long"),
        (F.col("valores") - F.col("codigos")).cast("long").alias("repetidos"),
        F.col("invalidos").cast("long"),
        "valida",
        F.when(F.col("valida"), F.ceil(F.col("codigos") / F.lit(size))).otherwise(0).cast("long").alias("lotes"),
    )


@dataclass(frozen=True)
class Selection:
    """A validated selection, ready to drive a run.

    `batches` is a local relation of `id_municipio, pos, lote`; its size is
    the number of selected codes, which is known on the driver, so joins may
    broadcast it. `codes` feeds literal `IN` filters that reach the scan;
    `lotes` holds the batch of each.
    """

    batches: DataFrame
    codes: tuple[str, ...]
    lotes: tuple[int, ...]

    @property
    def n_lotes(self) -> int:
        """The highest batch number."""
        return max(self.lotes)

    def batch_codes(self) -> dict[int, list[str]]:
        out: dict[int, list[str]] = {}
        for code, lote in zip(self.codes, self.lotes):
            out.setdefault(lote, []).append(code)
        return out

    def only(self, lotes: Iterable[int]) -> Selection:
        """The codes of some batches, under the same batch numbers."""
        keep = set(lotes)
        if keep >= set(self.lotes):
            return self
        left = [(c, lote) for c, lote in zip(self.codes, self.lotes) if lote in keep]
        return Selection(self.batches.filter(F.col("lote").isin(sorted(keep))), tuple(c for c, _ in left),
                         tuple(lote for _, lote in left))


SELECTION_SCHEMA = T.StructType([
    T.StructField("id_municipio", T.StringType(), False),
    T.StructField("pos", T.LongType(), False),
    T.StructField("lote", T.IntegerType(), False),
])


def resolve_selection(
    spark: SparkSession,
    table: DataFrame,
    arquivo: str = "municipios.csv",
    tamanho: int = DEFAULT_BATCH_SIZE,
    inline: tuple[str, ...] = (),
) -> Selection:
    """Load, clean, validate and batch one selection file.

    Raises ValueError when the file has no usable code or any code is not
    seven decimal digits (all bad codes are listed).
    """
    size = check_batch_size(tamanho)
    rows = load_selection(spark, table, arquivo, inline).withColumn("arquivo", F.lit(arquivo))
    clean = clean_codes(rows)
    found = [
        (r["id_municipio"], r["pos"])
        for r in clean.select("id_municipio", "pos").collect()
    ]
    if not found:
        raise ValueError(f"no municipality code in {arquivo}")
    found.sort(key=lambda x: x[1])
    bad = [c for c, _ in found if not _is_code(c)]
    if bad:
        raise ValueError(f"invalid municipality codes in {arquivo}: {bad}")
    codes = tuple(c for c, _ in found)
    rows_out = [(c, i + 1, i // size + 1) for i, c in enumerate(codes)]
    batches = spark.createDataFrame(rows_out, SELECTION_SCHEMA)
    return Selection(batches, codes, tuple(lote for _, _, lote in rows_out))


def _is_code(text: str) -> bool:
    """Seven Unicode decimal digits, as `is_municipality_code` checks in Spark."""
    return len(text) == 7 and all(ch.isdecimal() for ch in text)
