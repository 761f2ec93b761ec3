"""Continuous extraction of hires and separations as their rows arrive.

Rows are read with Structured Streaming from a table's folder of Parquet files,
in any order. Each micro-batch keeps rows with a selected code and both period
parts, labels them with `periodo` (their own month, however late they were
declared) and `lote` through a broadcast join with the selection, and adds them to
the cells of an output store. Its number is logged in the store's manifest, so a
restarted query neither loses nor doubles rows, and batch jobs read, refresh and
compact the same cells.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recorte.functions.literals import column_in
from recorte.operators.selection import Selection
from recorte.plans.deliveries import deliver
from recorte.plans.store import OutputStore
from recorte.sources.datasets import CAGED


def labelled_movements(stream: DataFrame, selection: Selection) -> DataFrame:
    """Source columns, `regime_caged`, `periodo`, `lote` for selected rows."""
    cols = stream.columns
    kept = stream.filter(
        CAGED.has_period() & column_in("id_municipio", selection.codes)
    ).withColumn("periodo", CAGED.period_label())
    joined = kept.join(F.broadcast(selection.batches.select("id_municipio", "lote")), "id_municipio")
    return CAGED.tag(joined.select(*cols, "periodo", "lote")).select(*cols, "regime_caged", "periodo", "lote")


def start_movement_stream(
    folder: str,
    schema: T.StructType,
    selection: Selection,
    store: OutputStore,
    checkpoint: str,
    file_pattern: str | None = None,
    max_bytes_per_trigger: int = 4 * 1024**3,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over `folder`, or over its files whose names fit `file_pattern`.

    A micro-batch takes about `max_bytes_per_trigger` of new files; each of its
    cells is written by one task. With `available_now` the query stops once the
    files present are processed.
    """
    reader = store.spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    rows = labelled_movements(reader.parquet(folder), selection)
    sender = f"stream {hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}"

    def commit(batch: DataFrame, number: int) -> None:
        deliver(store, CAGED, selection, batch, sender, number)

    writer = rows.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_source(path: str, table: DataFrame) -> tuple[str, str | None]:
    """Folder and file pattern by which to stream a `table` that was read from `path`, a folder or one file."""
    folder, _, name = path.rstrip("/").rpartition("/")
    files = [f.rsplit("/", 2)[1:] for f in table.inputFiles()]
    return (folder, name) if len(files) == 1 and files[0][1] == name and files[0][0] != name else (path, None)
