"""Adding rows to stored cells, each delivery exactly once.

A delivery is a numbered batch of rows, such as a stream's micro-batch, and may be
handed over again after a stop. Its manifest rows commit it. If a run stopped
between writing and logging, the rows are there already: a delivery puts a single
file into each of its cells, so a cell has either all of them or none, and its
number of rows tells which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recorte.operators.selection import Selection
from recorte.plans.store import OutputStore, StoredCell, batch_fingerprint, cell_fingerprints
from recorte.session import kept
from recorte.sources.datasets import DatasetSpec


def deliver(store: OutputStore, spec: DatasetSpec, selection: Selection, rows: DataFrame, sender: str, number: int) -> bool:
    """Add `rows` (with `periodo, lote`) to their cells; False if this delivery of the sender was logged before.

    A cell's row count and digest grow by those of the new rows. Its files are not
    hashed, so its manifest rows have no SHA-256. Raises RuntimeError, and writes
    nothing, if a cell was stored for other codes or holds other rows than logged.
    """
    delivery = f"{sender}/{number}"
    if not store.manifest().filter(F.col("run_id") == delivery).isEmpty():
        return False
    rows = kept(rows, "delivery")
    before = store.latest_entries(spec).select("periodo", "lote", F.col("linhas").alias("antes"), "codigos_lote", "hash_linhas")
    new = cell_fingerprints(rows).join(before, ["periodo", "lote"], "left").collect()
    if not new:
        return True
    codes = {lote: batch_fingerprint(batch) for lote, batch in selection.batch_codes().items()}
    stored = store.row_counts(spec, [(r.periodo, r.lote) for r in new])
    missing, after = [], {}
    for r in new:
        cell, logged = (r.periodo, r.lote), r.antes or 0
        if logged and r.codigos_lote != codes[r.lote]:
            raise RuntimeError(f"{store.cell_dir(spec, *cell)} holds other municipalities than batch {r.lote} of the selection")
        if stored.get(cell, 0) == logged:
            missing.append(cell)
        elif stored.get(cell, 0) != logged + r.n:
            raise RuntimeError(f"{store.cell_dir(spec, *cell)} has {stored.get(cell, 0)} rows, not the {logged} that were logged")
        after[cell] = StoredCell(logged + r.n, None, str(int(r.hash_linhas or 0) + int(r.h)))
    if missing:
        wanted = store.spark.createDataFrame(missing, "periodo string, lote int")
        rows.join(F.broadcast(wanted), ["periodo", "lote"], "left_semi").repartition("periodo", "lote").write.mode(
            "append").partitionBy("periodo", "lote").parquet(store.processed(spec))
    store.log_cells(spec, after, delivery, codes)
    return True
