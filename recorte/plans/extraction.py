"""Extraction jobs: one spec-driven job for the four datasets.

For one dataset the job

1. takes the validated selection and the selected periods (both small and
   held on the driver);
2. finds the cells (period x batch) still to write: the whole grid when
   overwriting, otherwise the cells without a valid manifest entry;
3. goes through the periods in groups of bounded size. The cells of a group
   are written with one partitioned write (one scan of the source, periods and
   codes pushed to Parquet) and logged before the next group starts, so a run
   that stops keeps every group it finished, and a restart writes the rest;
4. learns which municipalities have rows while it writes, and warns about
   those that have none.

In `strict` mode the codes are looked up before the first write instead: only
cells before the first incomplete one, in run order, are written, and then the
run fails. Run order is batch then period for the annual and monthly datasets
and snapshot then batch for the registry.

The registry's rows are cut out of the establishments once per group. That slice
tells which codes have rows, gives the roots by which companies and tax regimes
are reduced, and is what they are joined to. A snapshot without any row for the
selection stops the run in every mode; the snapshots before it are kept.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recorte.functions.labels import gb_label
from recorte.operators.completeness import EmptySnapshot, fail_incomplete, policy, warn_incomplete
from recorte.operators.coverage import PeriodBounds, Periods, periods_of_all, selected_periods
from recorte.operators.enrich import company_roots, enrich, reduce_companies, reduce_tax
from recorte.operators.extract import present_codes, slice_with_batches
from recorte.operators.grid import work_grid
from recorte.operators.planning import estimated_total
from recorte.operators.selection import DEFAULT_BATCH_SIZE, Selection, resolve_selection
from recorte.plans.store import (
    MANIFEST_COLUMNS, Cell, OutputStore, StoredCell, batch_fingerprint, cell_fingerprints, codes_by_cell,
    with_codes_observed,
)
from recorte.session import new_work_dir
from recorte.sources.datasets import ALL_DATASETS, CNPJ, COMPANY_TABLE, SELECTION_TABLE, TAX_TABLE, DatasetSpec
from recorte.sources.tables import SourceTables

LOG = logging.getLogger("recorte.extraction")


@dataclass(frozen=True)
class ExtractionConfig:
    """Job parameters (the selection file, batch size, bounds and policies).

    `linhas_por_grupo` bounds the source rows of the periods that are written
    together; a period with more stands alone. With `por_lote`, batches are taken
    one after the other as well, for sources that are laid out by municipality.
    """

    arquivo: str = "municipios.csv"
    inline: tuple[str, ...] = ()
    lote_tamanho: int = DEFAULT_BATCH_SIZE
    bounds: PeriodBounds = field(default_factory=PeriodBounds)
    validacao_municipios: str = "warning"
    sobrescrever: bool = False
    estimar_custo: bool = True
    linhas_por_grupo: int = 500_000_000
    por_lote: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "validacao_municipios", policy(self.validacao_municipios))


@dataclass
class DatasetRun:
    """What one dataset's run did; `written` is in run order."""

    spec: DatasetSpec
    run_id: str
    pending: list[Cell]
    written: list[Cell]
    failure: Exception | None = None


def extracted_rows(tables: SourceTables, spec: DatasetSpec, periods: Periods, selection: Selection) -> DataFrame:
    """The rows a dataset's extraction writes, labelled with `periodo, lote`."""
    sl = slice_with_batches(tables.table(spec.table), spec, periods, selection)
    return enriched_slice(tables, sl, periods) if spec.key == CNPJ.key else sl


def enriched_slice(tables: SourceTables, registry_slice: DataFrame, periods: Periods) -> DataFrame:
    """Registry rows with the attributes of their companies and tax regimes."""
    roots = company_roots(registry_slice)
    companies = reduce_companies(tables.table(COMPANY_TABLE), roots, periods)
    return enrich(registry_slice, companies, reduce_tax(tables.table(TAX_TABLE), roots))


def _run_order(spec: DatasetSpec, cell: Cell) -> tuple:
    periodo, lote = cell
    return (periodo, lote) if spec.key == CNPJ.key else (lote, periodo)


def _context(spec: DatasetSpec, periodo: str, lote: int | None = None) -> str:
    head = f"{spec.plan_label} {periodo}"
    return head if lote is None else f"{head} lote {lote:02d}"


class _Gaps:
    """Selected codes without rows, from the codes found in each cell."""

    def __init__(self, spec: DatasetSpec, selection: Selection, mode: str, found: dict[Cell, set[str]]):
        self.spec, self.selection, self.mode, self.found = spec, selection, mode, found
        self.batches = selection.batch_codes()

    def of_cell(self, cell: Cell) -> list[str]:
        return sorted(set(self.batches[cell[1]]) - self.found.get(cell, set()))

    def of_period(self, periodo: str) -> list[str]:
        return sorted(set(self.selection.codes).difference(*(c for (p, _), c in self.found.items() if p == periodo)))

    def as_text(self, codes: list[str]) -> str:
        """Codes joined by '|'; always '' when checks are off."""
        return "" if self.mode == "off" else "|".join(codes)

    def before_failure(self, cells: list[Cell]) -> tuple[list[Cell], Exception | None]:
        """The cells, in run order, up to the first that the run may not write, and why it may not."""
        for i, (periodo, lote) in enumerate(cells):
            if self.spec.key == CNPJ.key and (i == 0 or cells[i - 1][0] != periodo):
                missing = self.of_period(periodo)
                if len(missing) == len(self.selection.codes):
                    return cells[:i], EmptySnapshot(f"snapshot {periodo} has no rows for the selection")
                if missing and self.mode == "strict":
                    return cells[:i], fail_incomplete(_context(self.spec, periodo), missing)
            missing = self.of_cell((periodo, lote))
            if missing and self.mode == "strict":
                return cells[:i], fail_incomplete(_context(self.spec, periodo, lote), missing)
        return cells, None

    def warn(self, cells: list[Cell]) -> None:
        if self.mode != "warning":
            return
        periods = sorted({p for p, _ in cells}) if self.spec.key == CNPJ.key else []
        warn_incomplete([(_context(self.spec, p), self.of_period(p)) for p in periods])
        warn_incomplete([(_context(self.spec, *cell), self.of_cell(cell)) for cell in cells])


def extract_dataset(
    spark: SparkSession,
    tables: SourceTables,
    store: OutputStore,
    spec: DatasetSpec,
    selection: Selection,
    cfg: ExtractionConfig = ExtractionConfig(),
    periods: Periods | None = None,
    run_id: str | None = None,
    cells: set[Cell] | None = None,
) -> DatasetRun:
    """Extract one dataset into the store; see the module docstring for the steps.

    `cells`, when given, names the (period, batch) cells to (re)write,
    whatever the manifest says; other cells are left alone.
    """
    periods = periods or selected_periods(tables, spec, cfg.bounds)
    codes = {lote: batch_fingerprint(batch) for lote, batch in selection.batch_codes().items()}
    grid = {(p, lote) for p in periods.labels for lote in codes}
    if cells is not None:
        grid &= cells
    elif not cfg.sobrescrever:
        grid -= store.done_cells(spec, codes)
    run = DatasetRun(spec, run_id or uuid.uuid4().hex, sorted(grid, key=lambda c: _run_order(spec, c)), [])
    if not run.pending:
        return run

    todo = periods.restrict({p for p, _ in run.pending})
    if cfg.estimar_custo:
        LOG.info("%s: %d pending periods, estimate %s", spec.plan_label, len(todo.labels),
                 spark.range(1).select(gb_label(F.lit(estimated_total(tables, spec, todo)).cast("long"))).first()[0])
    allowed = run.pending
    if cfg.validacao_municipios == "strict":
        found = {(r["periodo"], r["lote"]): set(r["codigos"])
                 for r in present_codes(tables.table(spec.table), spec, todo, selection).collect()}
        allowed, run.failure = _Gaps(spec, selection, "strict", found).before_failure(allowed)

    for group, cells_of_group in _groups(todo, allowed, cfg):
        done, failure = _extract_group(tables, store, spec, selection, cfg.validacao_municipios, group, cells_of_group,
                                       run.run_id, codes)
        run.written += done
        run.failure = failure or run.failure
        if failure:
            break
    run.written.sort(key=lambda c: _run_order(spec, c))
    if run.failure is not None:
        raise run.failure
    return run


def _groups(periods: Periods, cells: list[Cell], cfg: ExtractionConfig) -> Iterator[tuple[Periods, list[Cell]]]:
    """The cells written together, with their periods."""
    parts = [[c for c in cells if c[1] == lote] for lote in sorted({lote for _, lote in cells})] if cfg.por_lote else [cells]
    for part in parts:
        for group in periods.restrict({p for p, _ in part}).groups(cfg.linhas_por_grupo):
            yield group, [c for c in part if c[0] in group.labels]


def _only_cells(rows: DataFrame, cells: list[Cell]) -> DataFrame:
    keep = rows.sparkSession.createDataFrame(sorted(cells), "periodo string, lote int")
    return rows.join(F.broadcast(keep), ["periodo", "lote"], "left_semi")


def _extract_group(tables: SourceTables, store: OutputStore, spec: DatasetSpec, selection: Selection, mode: str,
                   periods: Periods, cells: list[Cell], run_id: str,
                   codes: dict[int, str]) -> tuple[list[Cell], Exception | None]:
    """Write and log the cells of one group; returns those written and what stopped the run, if anything."""
    failure = None
    if spec.key == CNPJ.key:
        rows, found = _observed_slice(tables, periods, selection)
        gaps = _Gaps(spec, selection, mode, found)
        cells, failure = gaps.before_failure(cells)
        rows = enriched_slice(tables, _only_cells(rows, cells), periods)
        written = store.write_cells(rows, spec) if cells else {}
    else:
        batches = selection.only({lote for _, lote in cells})
        rows = extracted_rows(tables, spec, periods, batches)
        if len(cells) < len(periods.labels) * len(set(batches.lotes)):
            rows = _only_cells(rows, cells)
        written = store.write_cells(rows, spec)
        gaps = _Gaps(spec, selection, mode, written)
    gaps.warn(cells)
    held = store.describe_cells(spec, written, rows.schema)
    store.empty_cells(spec, [c for c in cells if c not in held])
    in_period = {p: gaps.as_text(gaps.of_period(p)) for p, _ in cells} if spec.key == CNPJ.key else None
    if cells:
        store.log_cells(spec, {c: held.get(c, StoredCell()) for c in cells}, run_id, codes,
                        {c: gaps.as_text(gaps.of_cell(c)) for c in cells}, in_period)
    return cells, failure


def _observed_slice(tables: SourceTables, periods: Periods, selection: Selection) -> tuple[DataFrame, dict[Cell, set[str]]]:
    """The selection's registry rows, written once for all that follows, and the codes found in each cell."""
    seen = Observation()
    rows = slice_with_batches(tables.table(CNPJ.table), CNPJ, periods, selection)
    path = new_work_dir(tables.spark, "registry-slice")
    with_codes_observed(rows, seen).write.parquet(path)
    return tables.spark.read.schema(rows.schema).parquet(path), codes_by_cell(seen)


def compare_with_store(
    spark: SparkSession, tables: SourceTables, store: OutputStore, spec: DatasetSpec,
    selection: Selection, periods: Periods,
) -> DataFrame:
    """Whether each cell's rows differ from a fresh extraction, without reading what is stored.

    `periodo, lote, linhas_gravadas, linhas_atuais, reescrever` for every cell of
    the grid. The source's rows are reduced to one fingerprint per cell and meet
    the fingerprints in the manifest. A cell logged without one counts as changed.
    """
    fresh = cell_fingerprints(extracted_rows(tables, spec, periods, selection))
    grid = work_grid(spark, spec, periods.labels, selection.n_lotes).select("periodo", "lote")
    both = grid.join(fresh, ["periodo", "lote"], "left").join(store.latest_entries(spec), ["periodo", "lote"], "left")
    stored, now = F.coalesce("linhas", F.lit(0)), F.coalesce("n", F.lit(0))
    return both.select("periodo", "lote", stored.cast("long").alias("linhas_gravadas"), now.cast("long").alias("linhas_atuais"),
                       ((stored != now) | ~F.col("h").cast("string").eqNullSafe(F.col("hash_linhas"))).alias("reescrever"))


def refresh_dataset(
    spark: SparkSession, tables: SourceTables, store: OutputStore, spec: DatasetSpec,
    selection: Selection, cfg: ExtractionConfig = ExtractionConfig(), periods: Periods | None = None,
) -> DatasetRun:
    """Rewrite only the cells whose rows changed since they were stored.

    New rows (late declarations, corrections) change a cell's fingerprint;
    those cells are overwritten and logged again, every other cell keeps its
    files and manifest entry. Afterwards the store equals a fresh extraction.
    """
    periods = periods or selected_periods(tables, spec, cfg.bounds)
    compared = compare_with_store(spark, tables, store, spec, selection, periods)
    changed = {(r["periodo"], r["lote"]) for r in compared.filter("reescrever").collect()}
    batches = selection.batch_codes()
    done = store.done_cells(spec, {lote: batch_fingerprint(codes) for lote, codes in batches.items()})
    unlogged = {(p, lote) for p in periods.labels for lote in batches} - done
    return extract_dataset(spark, tables, store, spec, selection, cfg, periods, cells=changed | unlogged)


@dataclass
class RunResult:
    run_id: str
    datasets: list[DatasetRun]


def extract_all(
    spark: SparkSession,
    tables: SourceTables,
    store: OutputStore,
    cfg: ExtractionConfig = ExtractionConfig(),
    specs=ALL_DATASETS,
) -> RunResult:
    """Run the datasets in order (links, establishments, movements, registry),
    stopping at the first failure."""
    selection = resolve_selection(spark, tables.table(SELECTION_TABLE), cfg.arquivo, cfg.lote_tamanho, cfg.inline)
    run_id = uuid.uuid4().hex
    periods = periods_of_all(tables, specs, cfg.bounds, require=False)
    result = RunResult(run_id, [])
    for spec in specs:
        if not periods[spec.key].labels:
            raise RuntimeError(f"no period selected for {spec.plan_label}")
        result.datasets.append(extract_dataset(spark, tables, store, spec, selection, cfg, periods[spec.key], run_id))
    return result


def run_manifest(store: OutputStore, run_id: str | None = None) -> DataFrame:
    """Manifest rows (all, or one run's) with the public columns."""
    m = store.manifest()
    if run_id is not None:
        m = m.filter(F.col("run_id") == run_id)
    return m.select(*MANIFEST_COLUMNS)


def stored_extract(tables: SourceTables, store: OutputStore, spec: DatasetSpec, selection: Selection,
                   periods: Periods) -> DataFrame:
    """The stored rows of the given periods and batches, typed like the extraction's output."""
    schema = extracted_rows(tables, spec, periods, selection).schema
    return store.read_cells(spec, schema).filter(
        F.col("periodo").isin(list(periods.labels)) & F.col("lote").between(1, selection.n_lotes))
