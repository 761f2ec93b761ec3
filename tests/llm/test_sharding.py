from collections import Counter

import pytest
from pyspark.sql import functions as F

from recorte.llm.sharding import permuted, shard_rows
from tests.llm.builders import documents


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 1023])
def test_every_number_gets_a_place_of_its_own(spark, n):
    places = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, seed=3)).collect()]
    assert sorted(places) == list(range(n))


def test_order_is_shuffled_and_follows_the_seed(spark):
    ids = spark.range(1000)
    one, two = ([r[0] for r in ids.select(permuted(F.col("id"), 1000, s)).collect()] for s in (1, 2))
    assert one != two and one != sorted(one)
    assert sum(abs(p - i) for i, p in enumerate(one)) > 200_000  # 333,000 on average for a random order


def test_shards_differ_by_one_row_and_slots_have_no_gap(spark):
    docs = documents(spark, ["same text", "", None] * 7, ids=[None, None, *range(19)])
    placed = shard_rows(docs, ["doc_id", "text"], shards=4, buckets=8).collect()
    by_shard = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(4)}
    assert sorted(len(v) for v in by_shard.values()) == [5, 5, 5, 6]
    assert all(v == list(range(len(v))) for v in by_shard.values())
    again = shard_rows(docs.repartition(5), ["doc_id", "text"], shards=4, buckets=8).collect()
    assert Counter(map(str, placed)) == Counter(map(str, again))


def test_default_buckets_number_every_row_once(spark):
    docs = documents(spark, [f"text {i}" for i in range(3000)])
    places = sorted(r.slot * 8 + r.shard for r in shard_rows(docs, ["doc_id"]).collect())
    assert places == list(range(3000))


def test_repeated_rows_clashing_names_and_empty_tables(spark):
    docs = documents(spark, ["a", "a", "b"], ids=[1, 1, 2]).withColumn("shard", F.lit("x")).withColumn("key", F.lit(0))
    placed = shard_rows(docs, ["doc_id", "text"], shards=2).collect()
    assert sorted(r.record.doc_id for r in placed) == [1, 1, 2] and placed[0].record.shard == "x"
    assert shard_rows(docs.limit(0), ["doc_id"]).count() == 0
