"""All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from recorte.llm import prefix_trie
from recorte.llm.prefix_trie import conversation_trie, list_digests, placed_turns
from recorte.llm.tree_sums import subtree_sums

TURNS = "conv_id long, turn long, role string, text string"


def _sums(parents, values):
    """Subtree sums of a tree in which every parent has a smaller number than its children."""
    totals = dict(enumerate(values))
    for node in range(len(parents) - 1, 0, -1):
        totals[parents[node]] += totals[node]
    return totals


def test_subtree_sums_of_chains_stars_and_random_trees(spark):
    rng = random.Random(4)
    shapes = [[None, *range(60)], [None] + [0] * 30, [None] + [rng.randrange(max(0, i - 4), i) for i in range(1, 150)], [None]]
    for parents in shapes:
        rows = [(i, p, i + 1, 1) for i, p in enumerate(parents)]
        tree = spark.createDataFrame(rows, "node long, parent long, v long, one long")
        got = {r.node: (r.v, r.one) for r in subtree_sums(tree, ["v", "one"]).collect()}
        v, one = _sums(parents, [i + 1 for i in range(len(parents))]), _sums(parents, [1] * len(parents))
        assert got == {n: (v[n], one[n]) for n in v}


def test_turns_are_placed_by_number_role_and_text(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "first"), (1, 2, "user", "a"), (1, 2, None, "z"), (1, 2, "user", "a"), (2, 0, "user", None)]
    placed = placed_turns(spark.createDataFrame(rows, TURNS).withColumn("place", F.lit("other")))
    assert [tuple(r) for r in placed.orderBy("conv_id", "place").collect()] == [
        (1, 1, "user", "first"), (1, 2, "", "z"), (1, 3, "user", "a"), (1, 4, "user", "a"), (1, 5, "user", "b"), (2, 1, "user", "")]


def test_trie_matches_brute_force_also_with_conversations_cut_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 3)
    rng = random.Random(7)
    said = {c: [("user", rng.choice(["yes", "no", "né"])) for _ in range(rng.randrange(9))] for c in range(40)}
    said[40] = [("user", "yes")] * 30
    turns = spark.createDataFrame([(c, i + 1, *t) for c, ts in said.items() for i, t in enumerate(ts)],
                                  "conv_id long, place long, role string, text string")
    nodes, ends = conversation_trie(turns, spark.createDataFrame([(c,) for c in said], "conv_id long"))

    members = defaultdict(list)
    for c, ts in said.items():
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].append(c)
    expected = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ending = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(path))
        expected.append((len(path), min(convs), min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves),
                         saved, hashlib.sha256(ending.encode()).hexdigest() if ending else None))
    got = nodes.join(list_digests(ends), "node", "left").select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "digest").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_no_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, place long, role string, text string")
    nodes, ends = conversation_trie(turns, spark.createDataFrame([(5,), (3,)], "conv_id long"))
    assert [(r.conv_id, r.n_convs, r.n_leaves, r.parent_conv_id) for r in nodes.collect()] == [(3, 2, 1, None)]
    assert list_digests(ends).first().digest == hashlib.sha256(b"3,5").hexdigest()
    nodes, _ = conversation_trie(turns, spark.createDataFrame([], "conv_id long"))
    assert nodes.count() == 0


def test_long_lists_of_ids_are_digested_in_order(spark):
    ends = spark.range(30000).select((F.col("id") * 3 - 40000).alias("conv_id")).repartition(7).withColumn(
        "node", F.struct(F.lit(1).cast("long").alias("a"), F.pmod("conv_id", F.lit(2)).alias("b")))
    got = {r.node.b: r.digest for r in list_digests(ends).collect()}
    ids = range(-40000, 50000, 3)
    assert got == {b: hashlib.sha256(",".join(str(i) for i in ids if i % 2 == b).encode()).hexdigest() for b in (0, 1)}
