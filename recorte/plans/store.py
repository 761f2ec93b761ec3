"""The output store of a project: partitioned extracts and the run manifest.

Layout under the project root:

    dados/processado/<dataset folder>/periodo=<p>/lote=<n>/part-*.parquet
    dados/controle/manifesto_execucoes/          (Parquet, appended)
    dados/controle/plano_<name>/                 (CSV, replaced)
    dados/controle/indice_particoes/             (CSV, replaced)

Each (period, batch) cell is a Hive-style partition written by Spark with
dynamic partition overwrite, so writing a set of cells replaces exactly
those cells and leaves every other one in place. A large cell (a big city,
a long month) is split across several files by adaptive rebalancing rather
than forced through one writer task. The manifest is the commit record: a
cell counts as done when its latest manifest row was written for the same
batch codes and its files exist; a cell without rows has none.

A manifest row also holds a digest of the cell's rows (`hash_linhas`), so that
later runs can tell whether a cell is up to date without reading it. Digests of
disjoint sets of rows add up to the digest of their union.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recorte.functions.literals import quoted
from recorte.sources.datasets import DatasetSpec

Cell = tuple[str, int]

MANIFEST_SCHEMA = T.StructType([
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("base", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("lote", T.IntegerType()),
    T.StructField("periodo", T.StringType()),
    T.StructField("arquivo", T.StringType()),
    T.StructField("linhas", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("municipios_faltantes", T.StringType()),
    T.StructField("municipios_faltantes_snapshot", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("codigos_lote", T.StringType()),
    T.StructField("hash_linhas", T.StringType()),
])
MANIFEST_COLUMNS = tuple(f.name for f in MANIFEST_SCHEMA.fields[:10])

_CELL_PATH = r"/periodo=([^/]+)/lote=([0-9]+)/[^/]+$"


def batch_fingerprint(codes: Iterable[str]) -> str:
    """SHA-256 of a batch's sorted codes: a cell written for other codes is stale."""
    return hashlib.sha256("|".join(sorted(codes)).encode("utf-8")).hexdigest()


def cell_fingerprints(rows: DataFrame, *others: str) -> DataFrame:
    """`periodo, lote, n, h`: row count and an order-independent hash of the rows.

    `others` are columns that tell cells apart too; they are not hashed.

    The hash is the sum of a 64-bit hash of every row's columns, so equal
    multisets of rows give equal results whatever their order or files. Hashing
    skips nulls, so which columns are null is hashed as well.
    """
    keys = [*others, "periodo", "lote"]
    data_cols = [F.col(quoted(c)) for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*data_cols, *[c.isNull() for c in data_cols]).cast("decimal(38,0)")).alias("h"),
    )


def digest_of_files(name: str, sha256: str) -> Column:
    """Aggregate: the checksum of a cell, from the names and checksums of its files.

    A cell kept in one file carries that file's SHA-256; a cell split over
    several files carries the SHA-256 of its sorted `<file name> <digest>` lines.
    """
    lines = F.array_sort(F.collect_list(F.concat_ws(" ", name, sha256)))
    return F.when(F.count("*") == 1, F.first(sha256)).otherwise(F.sha2(F.array_join(lines, "\n"), 256))


def codes_by_cell(seen: Observation) -> dict[Cell, set[str]]:
    """What `with_codes_observed` saw: each cell with rows, and the municipality codes in it."""
    found: dict[Cell, set[str]] = {}
    for r in seen.get.get("celulas") or []:
        found.setdefault((r["periodo"], r["lote"]), set()).add(r["codigo"])
    return {cell: codes - {None} for cell, codes in found.items()}


def with_codes_observed(rows: DataFrame, seen: Observation) -> DataFrame:
    """`rows`, noting in `seen` the municipality codes of each cell while they pass.

    The sets that tasks send hold one entry per cell and code at most. A set
    stays right if a task runs twice.
    """
    code = F.col("id_municipio").cast("string") if "id_municipio" in rows.columns else F.lit(None).cast("string")
    return rows.observe(seen, F.collect_set(F.struct("periodo", "lote", code.alias("codigo"))).alias("celulas"))


@dataclass(frozen=True)
class StoredCell:
    """What the manifest says about a cell's stored rows."""

    linhas: int = 0
    sha256: str | None = None
    hash_linhas: str | None = None


class OutputStore:
    """Paths and reads/writes of one project's output tree."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self, path: str) -> bool:
        """Whether there is a file or folder at `path`."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(hadoop_path)

    def _moved(self, source: str, target: str) -> list[str]:
        """Move a folder or file, if there is one at `source` and none at `target`; else returns the names in `source`."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        old, new = path(source), path(target)
        fs = old.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(old):
            return []
        if fs.exists(new):
            return [held.getPath().getName() for held in fs.listStatus(old)]
        fs.mkdirs(new.getParent())
        if not fs.rename(old, new):
            raise OSError(f"could not move {source} to {target}")
        return []

    def processed(self, spec: DatasetSpec) -> str:
        return f"{self.root}/dados/processado/{spec.folder}"

    def control(self, name: str) -> str:
        return f"{self.root}/dados/controle/{name}"

    @property
    def manifest_path(self) -> str:
        return self.control("manifesto_execucoes")

    def cell_dir(self, spec: DatasetSpec, periodo: str, lote: int) -> str:
        """Cell folder relative to the root, as logged in the manifest."""
        return f"dados/processado/{spec.folder}/periodo={periodo}/lote={int(lote)}"

    # -- data ---------------------------------------------------------------
    def write_cells(self, df: DataFrame, spec: DatasetSpec) -> dict[Cell, set[str]]:
        """Replace the cells present in `df`; other cells are untouched.

        Returns the cells written, with the municipality codes found in each.
        """
        seen = Observation()
        (
            with_codes_observed(df.hint("rebalance", "periodo", "lote"), seen)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("periodo", "lote")
            .parquet(self.processed(spec))
        )
        return codes_by_cell(seen)

    def take_in_cells(self, spec: DatasetSpec, staged: str) -> None:
        """Move cells written elsewhere on the same file system (`<staged>/periodo=/lote=`) into the store, replacing theirs.

        Folders that the store doesn't have yet are moved as a whole.
        """
        root = self.processed(spec)
        for period in self._moved(staged, root):
            for batch in self._moved(f"{staged}/{period}", f"{root}/{period}"):
                cell = f"{period}/{batch}"
                files = self._moved(f"{staged}/{cell}", f"{root}/{cell}")
                if files:
                    self.empty_cells(spec, [(period.partition("=")[2], int(batch.partition("=")[2]))])
                for name in files:
                    self._moved(f"{staged}/{cell}/{name}", f"{root}/{cell}/{name}")

    def take_in_log(self, staged: str) -> None:
        """Move manifest files written elsewhere on the same file system into the store; this commits their cells."""
        for name in self._moved(staged, self.manifest_path):
            self._moved(f"{staged}/{name}", f"{self.manifest_path}/{name}")

    def empty_cells(self, spec: DatasetSpec, cells: Iterable[tuple[str, int]]) -> None:
        """Remove the rows that cells now written without any held before.

        A dynamic overwrite leaves cells without new rows alone. Overwriting a
        cell's folder as a partitioned table without partitions leaves no data file.
        """
        cells = sorted(cells)
        if not cells:
            return
        nothing = self.spark.createDataFrame([], "valor int, parte int")
        for r in self.stored_files(spec, cells).select("periodo", "lote").distinct().collect():
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("parte").parquet(
                f"{self.root}/{self.cell_dir(spec, r['periodo'], r['lote'])}")

    def read_cells(self, spec: DatasetSpec, schema: T.StructType) -> DataFrame:
        """Stored rows with `periodo` as text and `lote` as int, in schema order."""
        if not self.exists(self.processed(spec)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.processed(spec))

    def stored_files(self, spec: DatasetSpec, cells: list[tuple[str, int]] | None = None) -> DataFrame:
        """`periodo, lote, path, length` of stored data files (no bytes read).

        With `cells`, only the files of those cells are returned; cells without
        a folder have none.
        """
        if not self.exists(self.processed(spec)):
            return self.spark.createDataFrame([], "periodo string, lote int, path string, length long")
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(self.processed(spec))
            .select("path", "length")
        )
        files = listing.select(
            F.regexp_extract("path", _CELL_PATH, 1).alias("periodo"),
            F.regexp_extract("path", _CELL_PATH, 2).try_cast("int").alias("lote"),
            "path", "length",
        ).filter(F.col("periodo") != "")
        if cells is None:
            return files
        wanted = self.spark.createDataFrame(cells, "periodo string, lote int")
        return files.join(F.broadcast(wanted), ["periodo", "lote"], "left_semi")

    def cells_as_stored(self, spec: DatasetSpec, cells: Iterable[Cell], columns: T.StructType | None = None) -> DataFrame:
        """The rows of stored cells with every column that their files have, or just `columns`, then `periodo, lote`."""
        cells, root = sorted(cells), self.processed(spec)
        folders = [folder for folder in (f"{root}/periodo={p}" for p in sorted({p for p, _ in cells})) if self.exists(folder)]
        keys = [T.StructField("periodo", T.StringType()), T.StructField("lote", T.IntegerType())]
        if not folders:
            return self.spark.createDataFrame([], T.StructType([*(columns or []), *keys]))
        reader = self.spark.read.option("basePath", root)
        if columns is None:
            columns = reader.option("mergeSchema", "true").parquet(*folders).drop("periodo", "lote").schema
        rows = reader.schema(T.StructType([*columns, *keys])).parquet(*folders)
        wanted = self.spark.createDataFrame(cells, "periodo string, lote int")
        return rows.filter(F.col("lote").isin(sorted({n for _, n in cells}))).join(
            F.broadcast(wanted), ["periodo", "lote"], "left_semi").select(*[f.name for f in [*columns, *keys]])

    def row_counts(self, spec: DatasetSpec, cells: Iterable[Cell]) -> dict[Cell, int]:
        """Rows stored in each of the cells that has any; only file footers are read."""
        counts = self.cells_as_stored(spec, cells, T.StructType([])).groupBy("periodo", "lote").count().collect()
        return {(r["periodo"], r["lote"]): r["count"] for r in counts}

    def describe_cells(self, spec: DatasetSpec, cells: Iterable[Cell], schema: T.StructType) -> dict[Cell, StoredCell]:
        """Row count, checksum (see `digest_of_files`) and digest of stored cells, all of which must have files."""
        cells = sorted(cells)
        if not cells:
            return {}
        root = self.processed(spec)
        folders = [f"{root}/periodo={p}" for p in sorted({p for p, _ in cells})]
        wanted = F.col("lote").isin(sorted({lote for _, lote in cells}))
        rows = self.spark.read.schema(schema).option("basePath", root).parquet(*folders).filter(wanted)
        files = (
            self.spark.read.format("binaryFile").option("basePath", root).option("pathGlobFilter", "*.parquet")
            .load(folders).filter(wanted)
            .select(F.regexp_extract("path", _CELL_PATH, 1).alias("periodo"), F.col("lote").cast("int").alias("lote"),
                    F.regexp_extract("path", r"[^/]+$", 0).alias("nome"), F.sha2("content", 256).alias("sha256"))
        )
        digests = files.groupBy("periodo", "lote").agg(digest_of_files("nome", "sha256").alias("sha256"))
        described = cell_fingerprints(rows).join(digests, ["periodo", "lote"]).collect()
        found = {(r["periodo"], r["lote"]): StoredCell(r["n"], r["sha256"], str(r["h"])) for r in described}
        return {cell: found[cell] for cell in cells}

    # -- manifest -------------------------------------------------------------
    def manifest(self) -> DataFrame:
        """Every row logged so far; none in a new store."""
        if not self.exists(self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def log_cells(self, spec: DatasetSpec, cells: dict[Cell, StoredCell], run_id: str, codes: dict[int, str | None],
                  missing: dict[Cell, str] | None = None, missing_in_period: dict[str, str] | None = None) -> None:
        """Append a manifest row for each cell; this commits it.

        `codes` has each batch's `batch_fingerprint`, `missing` the codes without
        rows as text.
        """
        now = datetime.now(timezone.utc)
        rows = [
            (now, spec.base, spec.tipo, lote, periodo, self.cell_dir(spec, periodo, lote) if held.linhas else None,
             held.linhas, held.sha256, (missing or {}).get((periodo, lote), ""),
             None if missing_in_period is None else missing_in_period.get(periodo, ""),
             run_id, codes.get(lote), held.hash_linhas)
            for (periodo, lote), held in cells.items()
        ]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def latest_entries(self, spec: DatasetSpec) -> DataFrame:
        """`periodo, lote, linhas, codigos_lote, hash_linhas` of each cell's latest manifest row."""
        facts = ("linhas", "codigos_lote", "hash_linhas")
        return (
            self.manifest().filter((F.col("base") == spec.base) & (F.col("tipo") == spec.tipo))
            .groupBy("periodo", "lote").agg(F.max_by(F.struct(*facts), "timestamp_utc").alias("ultimo"))
            .select("periodo", "lote", *[F.col(f"ultimo.{c}").alias(c) for c in facts])
        )

    def done_cells(self, spec: DatasetSpec, fingerprints: dict[int, str]) -> set[tuple[str, int]]:
        """Cells whose latest manifest row matches the batch codes and whose data exists.

        Both inputs are control-sized (one row per cell), so they are
        gathered on the driver.
        """
        latest = self.latest_entries(spec).collect()
        if not latest:
            return set()
        current = [r for r in latest if fingerprints.get(r["lote"]) == r["codigos_lote"]]
        present = {(r["periodo"], r["lote"]) for r in self.stored_files(spec).select("periodo", "lote").distinct().collect()}
        return {
            (r["periodo"], r["lote"]) for r in current
            if r["linhas"] == 0 or (r["periodo"], r["lote"]) in present
        }
