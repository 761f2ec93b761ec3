"""The trie of conversation openings: what conversations share before they part.

A node stands for a sequence of first turns. It is named by the combined hashes of
its turns and their places (128 bits), so the names along a conversation are a
running sum that can be taken in pieces, and no task needs a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recorte.llm.tree_sums import subtree_sums
from recorte.llm.work import written

#: Turns of one conversation whose hashes are combined in one task.
PIECE = 4096
_BEFORE = (Window.unboundedPreceding, -1)


def placed_turns(turns: DataFrame) -> DataFrame:
    """`conv_id, place, role, text`: the turns numbered from 1 within each conversation.

    They are ordered by `turn`, null first; turns with the same number by role, then
    text. Null roles and texts become empty. Repeated rows are turns of their own.
    Ranges of the sorted table are counted apart, so one conversation may fill many.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ranges = written(filled.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "role", "text", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "ordered-turns")
    counts = ranges.groupBy("conv_id", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("conv_id").orderBy("range").rowsBetween(*_BEFORE)), F.lit(0))
    return ranges.join(counts.withColumn("earlier", earlier), ["conv_id", "range"]).select(
        "conv_id", (F.col("earlier") + F.col("at") - F.col("first") + 1).alias("place"), "role", "text")


def _xor(name: str, other: str):
    return F.struct(*[F.col(f"{name}.{k}").bitwiseXOR(F.coalesce(f"{other}.{k}", F.lit(0))).alias(k) for k in ("a", "b")])


def _paths(turns: DataFrame) -> DataFrame:
    """`conv_id, depth, node, parent, size` for every turn; `size` is its text's length in bytes."""
    said = turns.select(
        "conv_id", F.col("place").cast("long").alias("depth"), F.octet_length("text").cast("long").alias("size"),
        F.expr(f"(place - 1) div {PIECE}").alias("piece"),
        *[F.xxhash64(F.lit(i), F.col("place").cast("long"), "role", "text").alias(k) for i, k in enumerate("ab")])
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth")
    within = said.select("*", F.struct(*[F.bit_xor(k).over(so_far).alias(k) for k in "ab"]).alias("within"))
    in_order = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(*_BEFORE)
    pieces = said.groupBy("conv_id", "piece").agg(*[F.bit_xor(k).alias(k) for k in "ab"]).select(
        "conv_id", "piece", F.struct(*[F.bit_xor(k).over(in_order).alias(k) for k in "ab"]).alias("before"))
    return within.join(pieces, ["conv_id", "piece"]).withColumn("node", _xor("within", "before")).withColumn(
        "own", F.struct("a", "b")).select("conv_id", "depth", "node", _xor("node", "own").alias("parent"), "size")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    `turns` has `conv_id`, `place` (1, 2, ...), `role` and `text`, none of them null;
    `conversations` lists every `conv_id` once, also those without turns, which end
    at the root. Nodes have

    - `node`, `parent` (null at the root) and `depth`;
    - `conv_id`, the smallest of the conversations that begin so, and `parent_conv_id`;
    - `n_convs`, their number, and `n_children`;
    - over the node's subtree, `n_leaves` and `saved_bytes`: text that need not be
      read again if each node's last turn is processed once for all.

    Ends have `node` and `conv_id`. Without conversations there are no nodes.
    """
    paths = written(_paths(turns), "conversation-paths")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    count = F.count("*").alias("n_convs")
    inner = paths.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), count, F.max("size").alias("size"))
    top = conversations.agg(F.min("conv_id").alias("conv_id"), count).filter("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast(inner.schema["node"].dataType).alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("size"))
    nodes = written(inner.unionByName(top), "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, F.col("node") == F.col("of"), "left").drop("of").fillna(0, "n_children"), "trie-nodes")
    sums = subtree_sums(nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes")), ["n_leaves", "saved_bytes"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = conversations.select("conv_id").join(ends, "conv_id", "left").select(F.coalesce("node", root).alias("node"), "conv_id")
    return nodes.drop("size").join(sums, "node").join(parents, "parent", "left"), ends


def list_digests(ends: DataFrame) -> DataFrame:
    """`node, digest`: SHA-256 of the node's conversation ids, ascending and joined by commas.

    Ids are joined in pieces first. The pieces of a node pass through one task in
    order, which holds one of them at a time.
    """
    pieces = ends.groupBy("node", F.shiftright("conv_id", 12).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    in_order = pieces.select("node.a", "node.b", "piece", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "piece")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == open_node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((*open_node, state.hexdigest()))
                open_node, state = (a, b), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(*open_node, state.hexdigest())])

    return in_order.mapInArrow(digest, "a long, b long, digest string").select(F.struct("a", "b").alias("node"), "digest")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.int64(), pa.int64(), pa.string()
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["a", "b", "digest"])
