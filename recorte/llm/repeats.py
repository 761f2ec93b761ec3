"""Remove passages that occur more than once in a corpus, to the byte.

A byte goes if some string of `length` bytes covers it that also starts
elsewhere. Equal strings choose equal anchors, so strings are compared within
the group of one anchor. A run of neighbouring strings with one anchor is kept
as one piece of text. Equal pieces are merged, however many documents hold
them; different pieces of one anchor are compared by a Burrows-Wheeler
transform.

An anchor inside a common phrase gathers ever more different pieces. Their strings
then choose anchors anew among longer grams, which reach out of the phrase, so that
no transform has to hold more than a bounded number of pieces.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recorte.llm.anchors import GRAM, anchored_runs
from recorte.llm.suffixes import repeated_starts
from recorte.llm.work import written

LENGTH = 400
#: Bytes of text in one transform, on average.
CELL_BYTES = 400_000
#: Different pieces of one anchor that go into a transform; with more, longer grams part them.
MOST_VARIANTS = 500

RUNS = "row long, start int, count int, anchor long, piece long"


def _grams(length: int) -> list[int]:
    """Sizes of the anchors to try. The last takes whole strings, so that different ones can't meet."""
    return [g for g in (GRAM, 2 * GRAM, 3 * GRAM) if g < length] + [length]


def _runs_of(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("bytes")):
                data = text.as_py() or b""
                for run in anchored_runs(np.frombuffer(data, np.uint8), length, gram) if len(data) >= length else []:
                    piece = xxhash.xxh3_64_intdigest(data[run.start:run.start + run.count + length - 1])
                    found.append((row, run.start, run.count, run.anchor, piece - 2**63))
            columns = zip(*found) if found else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["row", "start", "count", "anchor", "piece"])
    return find


def _compare(length: int):
    """Ranges of starts in each piece whose string is in another place of the cell as well."""
    def compare(cell: pa.Table) -> pa.Table:
        texts = cell.column("bytes").to_pylist()
        marks = repeated_starts(texts, length)
        edges = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        owner = np.searchsorted(firsts, begin, "right") - 1
        return pa.table({"anchor": cell.column("anchor").take(owner), "piece": cell.column("piece").take(owner),
                         "low": pa.array(begin - firsts[owner], pa.int32()), "high": pa.array(end - firsts[owner], pa.int32())})
    return compare


def _repeated_starts(texts: DataFrame, length: int, most_variants: int, grams: list[int]) -> DataFrame:
    """(row, low, high): strings of a row of `texts` (`row`, `bytes`) that start at low to high - 1 are repeated."""
    runs = written(texts.mapInArrow(_runs_of(length, grams[0]), RUNS), "anchored-runs")
    pieces = runs.groupBy("anchor", "piece").agg(
        F.count("*").alias("holders"), F.min(F.struct("row", "start", "count")).alias("holder"))
    shared = runs.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    pieces = pieces.join(shared, "anchor")
    variants = pieces.groupBy("anchor").agg(F.count("*").alias("variants"))
    pieces = written(pieces.join(variants, "anchor"), "shared-pieces")

    merged = pieces.filter("holders > 1").select("anchor", "piece", F.lit(0).alias("low"), F.col("holder.count").alias("high"))
    varied = pieces.filter("variants > 1").groupBy("holder.row").agg(F.collect_list(
        F.struct("anchor", "piece", "variants", "holder.start", "holder.count")).alias("cuts"))
    cut = texts.join(varied, "row").select("bytes", F.explode("cuts").alias("c")).select(
        "c.*", F.substring("bytes", F.col("c.start") + 1, F.col("c.count") + length - 1).alias("bytes"))
    cut = written(cut, "pieces")

    few, many = cut.filter(F.col("variants") <= most_variants), cut.filter(F.col("variants") > most_variants)
    size = few.agg(F.coalesce(F.sum(F.octet_length("bytes")), F.lit(0))).first()[0]
    cells = int(size) // CELL_BYTES + 1
    found = merged.union(few.withColumn("cell", F.pmod(F.xxhash64("anchor"), F.lit(cells))).groupBy("cell").applyInArrow(
        _compare(length), "anchor long, piece long, low int, high int"))
    if len(grams) > 1 and not many.isEmpty():
        deeper = _repeated_starts(many.select(F.col("piece").alias("row"), "bytes"), length, most_variants, grams[1:])
        found = found.union(many.select("anchor", "piece").join(deeper.withColumnRenamed("row", "piece"), "piece").select(
            "anchor", "piece", "low", "high"))
    return runs.join(written(found, "repeated-ranges"), ["anchor", "piece"]).select(
        "row", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, most_variants: int = MOST_VARIANTS) -> DataFrame:
    """For each `row` with repeats, its `spans` (start, end) of bytes to remove, in order and apart.

    `texts` has `row` and `bytes`. Rows that share a number share their spans.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    covered = _repeated_starts(texts, length, most_variants, _grams(length)).select(
        "row", F.col("low").alias("start"), (F.col("high") + length - 1).alias("end"))
    in_order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") <= reached, 0).otherwise(1)
    spans = covered.withColumn("apart", apart).withColumn("span", F.sum("apart").over(in_order)).groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def without_spans(data: Column, spans: Column) -> Column:
    """The bytes outside the spans."""
    begin = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))
    end = F.struct(F.octet_length(data).alias("start"), F.octet_length(data).alias("end"))
    return F.aggregate(
        F.concat(spans, F.array(end)), begin,
        lambda done, s: F.struct(F.concat(done["kept"], F.substring(data, done["at"] + 1, s["start"] - done["at"])).alias("kept"),
                                 s["end"].alias("at")),
        lambda done: done["kept"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   most_variants: int = MOST_VARIANTS) -> DataFrame:
    """Each row's columns but the text, as struct `record`, with `n_bytes`, `spans` and the `kept` bytes.

    Strings are judged on the input, first occurrences included, and never
    cross documents. Null texts are empty. Repeated rows count as separate
    documents, so their texts are removed if long enough. The input is read
    several times and must not change meanwhile.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("record"),
                         F.xxhash64(F.col(doc_id), F.col(text)).alias("row"), whole.alias("bytes"))
    spans = written(repeated_spans(packed.select("row", "bytes"), length, most_variants), "repeated-spans")
    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = packed.join(spans, "row", "left").select(
        "record", "bytes", F.coalesce(F.col("spans").cast("array<struct<start:int,end:int>>"), none).alias("spans"))
    return joined.select("record", F.octet_length("bytes").cast("long").alias("n_bytes"), "spans",
                         without_spans(F.col("bytes"), F.col("spans")).alias("kept"))
