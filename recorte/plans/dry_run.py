"""Dry-run planning: what a run would do, without extracting anything.

Per dataset the plan counts the selected periods P and batches L, the reads
the upstream layout would need (P x L, or P for the registry, which reads
each snapshot once for all batches), the partitions the run produces (P x
L, whether or not they already exist) and the bytes its scans would read.
Plans are written as small CSV tables under the project's control folder,
replacing earlier ones; no microdata is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recorte.operators.coverage import periods_of_all
from recorte.operators.planning import dataset_totals, plan_frame, scan_estimates
from recorte.operators.selection import resolve_selection
from recorte.plans.extraction import ExtractionConfig
from recorte.plans.store import OutputStore
from recorte.sources.datasets import ALL_DATASETS, CAGED, CNPJ, RAIS_ESTABELECIMENTOS, RAIS_VINCULOS, SELECTION_TABLE
from recorte.sources.tables import SourceTables

# Plan tables and the datasets each one holds.
PLAN_TABLES = (
    ("rais", (RAIS_VINCULOS, RAIS_ESTABELECIMENTOS)),
    ("novo_caged", (CAGED,)),
    ("cnpj", (CNPJ,)),
)


def plan_run(spark: SparkSession, tables: SourceTables, store: OutputStore | None,
             cfg: ExtractionConfig = ExtractionConfig(), specs=ALL_DATASETS) -> DataFrame:
    """The plan rows of every dataset; written under the store when one is given."""
    selection = resolve_selection(spark, tables.table(SELECTION_TABLE), cfg.arquivo, cfg.lote_tamanho, cfg.inline)
    periods = periods_of_all(tables, specs, cfg.bounds, require=True)
    totals = dataset_totals(scan_estimates(spark, tables, periods, specs))
    plan = plan_frame(spark, [
        (spec.plan_label, list(periods[spec.key].labels), spec.key != CNPJ.key, totals.get((spec.base, spec.tipo)))
        for spec in specs
    ], selection.n_lotes)
    if store is not None:
        for name, members in PLAN_TABLES:
            labels = [s.plan_label for s in members if s in specs]
            if labels:
                plan.filter(F.col("base").isin(labels)).coalesce(1).write.mode("overwrite") \
                    .option("header", True).csv(store.control(f"plano_{name}"))
    return plan
