"""Which periods a source offers, and which of them a run selects.

Coverage is taken over the whole source table, not only the selected
municipalities: a period exists for every batch once any row has it. The
scan reads only the period columns, and the distinct is aggregated
map-side, so only a handful of rows per task reach the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recorte.functions.literals import array_literal, column_in
from recorte.sources.datasets import ALL_DATASETS, MONTH, SNAPSHOT, YEAR, DatasetSpec
from recorte.sources.tables import SourceTables


def coverage(source: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Distinct periods with no null part: period columns plus `periodo`."""
    return sized_coverage(source, spec).drop("linhas_fonte")


def sized_coverage(source: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The periods of `coverage`, each with the number of source rows it has (`linhas_fonte`)."""
    cols = spec.period_columns
    out = source.select(*cols).filter(spec.has_period()).groupBy(*cols).agg(F.count(F.lit(1)).alias("linhas_fonte"))
    return out.select(*cols, spec.period_label().alias("periodo"), "linhas_fonte")


def coverage_all(tables: SourceTables, specs=ALL_DATASETS) -> DataFrame:
    """`base, tipo, periodo, ano, mes, snapshot` for every dataset."""
    return sized_coverage_all(tables, specs).drop("linhas_fonte")


def sized_coverage_all(tables: SourceTables, specs=ALL_DATASETS) -> DataFrame:
    """`coverage_all` with the source rows of each period (`linhas_fonte`)."""
    parts = []
    for spec in specs:
        cov = sized_coverage(tables.table(spec.table), spec)
        parts.append(cov.select(
            F.lit(spec.base).alias("base"), F.lit(spec.tipo).alias("tipo"), "periodo",
            (F.col("ano") if spec.period_kind in (YEAR, MONTH) else F.lit(None)).cast("int").alias("ano"),
            (F.col("mes") if spec.period_kind == MONTH else F.lit(None)).cast("int").alias("mes"),
            (F.col("data") if spec.period_kind == SNAPSHOT else F.lit(None)).cast("date").alias("snapshot"),
            "linhas_fonte",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class PeriodBounds:
    """Inclusive bounds. Years compare as numbers; months and snapshots as
    text, so a bound must be written in full (`2020` as an upper month bound
    excludes `2020-01`). None or '' leaves a side open."""

    ano_inicial: int | None = None
    ano_final: int | None = None
    competencia_inicial: str | None = None
    competencia_final: str | None = None
    snapshot_inicial: str | None = None
    snapshot_final: str | None = None


def within_bounds(cov: DataFrame, spec: DatasetSpec, bounds: PeriodBounds) -> DataFrame:
    """Coverage rows inside the bounds that apply to the dataset."""
    if spec.period_kind == YEAR:
        if bounds.ano_inicial is not None:
            cov = cov.filter(F.col("ano") >= F.lit(int(bounds.ano_inicial)))
        if bounds.ano_final is not None:
            cov = cov.filter(F.col("ano") <= F.lit(int(bounds.ano_final)))
        return cov
    lo, hi = (
        (bounds.competencia_inicial, bounds.competencia_final)
        if spec.period_kind == MONTH
        else (bounds.snapshot_inicial, bounds.snapshot_final)
    )
    if lo:
        cov = cov.filter(F.col("periodo") >= F.lit(str(lo)))
    if hi:
        cov = cov.filter(F.col("periodo") <= F.lit(str(hi)))
    return cov


@dataclass(frozen=True)
class Periods:
    """Selected periods of one dataset, ascending, held on the driver.

    A period list is bounded by the calendar (years, months or snapshot
    dates), not by data volume; keeping it local lets every scan receive
    the periods as literals, which reach Parquet pushdown and partition
    pruning. `source_rows` holds each period's number of rows in the source.
    """

    spec: DatasetSpec
    labels: tuple[str, ...]
    values: tuple[tuple, ...]
    source_rows: tuple[int, ...]

    def restrict(self, labels) -> "Periods":
        """The same periods limited to `labels`."""
        keep = set(labels)
        return self._at([i for i, label in enumerate(self.labels) if label in keep])

    def _at(self, places: list[int]) -> "Periods":
        return Periods(self.spec, *(tuple(part[i] for i in places)
                                    for part in (self.labels, self.values, self.source_rows)))

    def groups(self, most_rows: int) -> list["Periods"]:
        """Consecutive periods with at most `most_rows` source rows together; a larger period stands alone."""
        groups: list[list[int]] = []
        held = 0
        for i, rows in enumerate(self.source_rows):
            if not groups or held + rows > most_rows:
                groups.append([])
                held = 0
            groups[-1].append(i)
            held += rows
        return [self._at(places) for places in groups]

    def source_filter(self):
        """Predicate on the source's own period columns."""
        kind = self.spec.period_kind
        if kind == YEAR:
            return column_in("ano", sorted({v[0] for v in self.values}))
        if kind == MONTH:
            years = sorted({v[0] for v in self.values})
            months = sorted({v[1] for v in self.values})
            return column_in("ano", years) & column_in("mes", months) & \
                F.array_contains(array_literal(self.labels), self.spec.period_label())
        return column_in("data", [v[0] for v in self.values])


def selected_periods(tables: SourceTables, spec: DatasetSpec, bounds: PeriodBounds = PeriodBounds()) -> Periods:
    """Collect the bounded coverage; an empty result stops the run."""
    cov = within_bounds(sized_coverage(tables.table(spec.table), spec), spec, bounds)
    rows = sorted(cov.collect(), key=lambda r: r["periodo"])
    if not rows:
        raise RuntimeError(f"no period selected for {spec.plan_label}")
    cols = spec.period_columns
    return Periods(
        spec,
        tuple(r["periodo"] for r in rows),
        tuple(tuple(r[c] for c in cols) for r in rows),
        tuple(r["linhas_fonte"] for r in rows),
    )


def periods_of_all(tables: SourceTables, specs=ALL_DATASETS, bounds: PeriodBounds = PeriodBounds(),
                   require: bool = True) -> dict[str, Periods]:
    """Every dataset's selected periods, gathered in a single Spark job."""
    cov = sized_coverage_all(tables, specs)
    parts = None
    for spec in specs:
        part = within_bounds(cov.filter((cov.base == spec.base) & (cov.tipo == spec.tipo)), spec, bounds)
        parts = part if parts is None else parts.unionByName(part)
    rows = sorted(parts.collect(), key=lambda r: (r["base"], r["tipo"], r["periodo"]))
    out: dict[str, Periods] = {}
    for spec in specs:
        mine = [r for r in rows if r["base"] == spec.base and r["tipo"] == spec.tipo]
        if not mine and require:
            raise RuntimeError(f"no period selected for {spec.plan_label}")
        native = {YEAR: ("ano",), MONTH: ("ano", "mes"), SNAPSHOT: ("snapshot",)}[spec.period_kind]
        out[spec.key] = Periods(
            spec, tuple(r["periodo"] for r in mine), tuple(tuple(r[c] for c in native) for r in mine),
            tuple(r["linhas_fonte"] for r in mine),
        )
    return out
