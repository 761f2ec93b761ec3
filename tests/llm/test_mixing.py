import pytest
from pyspark.sql import functions as F

from recorte.llm.mixing import mix, repeat_counts, source_targets
from recorte.llm.work import word_count
from tests.llm.builders import documents


def level_by_bisection(sizes, weights, most):
    """The targets by another way: search the level at which all limited shares add up."""
    low, high = 0.0, most * max(sizes) + sum(sizes)
    for _ in range(200):
        mid = (low + high) / 2
        if sum(min(most * s, w * mid) for s, w in zip(sizes, weights)) < sum(sizes):
            low = mid
        else:
            high = mid
    return [min(most * s, w * high) for s, w in zip(sizes, weights)]


@pytest.mark.parametrize("sizes", [[10, 10, 10, 10], [1, 2000, 30, 4, 500], [7], [3, 0, 900], [5, 5, 5000, 1, 1, 1]])
def test_targets_share_everything_up_to_their_limit(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    want = level_by_bisection(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 3)
    assert [got[n] for n in names] == pytest.approx(want, rel=1e-9, abs=1e-6)
    assert sum(got.values()) == pytest.approx(sum(sizes))


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    docs = documents(spark, ["one two three"] * 3000, sources=["a"] * 1000 + ["b"] * 1500 + [None] * 500)
    size = word_count(F.col("text"))
    counted = repeat_counts(docs, size, ["doc_id"])
    taken = counted.groupBy("record.source").agg(F.sum(F.col("size") * F.col("copies")).alias("t"), F.first("target").alias("want"))
    for r in taken.collect():
        assert r.t == pytest.approx(r.want, rel=0.01)
    assert {r[0] for r in counted.filter("record.source = 'a'").select("copies").distinct().collect()} == {1, 2}
    mixed = mix(docs, size, ["doc_id"])
    assert mixed.columns == docs.columns
    assert mixed.count() == counted.agg(F.sum("copies")).first()[0]
    assert sorted(mixed.collect()) == sorted(mix(docs.repartition(7), size, ["doc_id"]).collect())


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "a b", "a b"], sources=[None, "x", "x", "x"], ids=[None, 2, 3, 3]).withColumn("size", F.lit("own"))
    got = {(r.record.doc_id, r.record.text): r.copies for r in repeat_counts(docs, word_count(F.col("text")), ["doc_id", "text"]).collect()}
    assert got[(None, None)] == 0 and got[(3, "a b")] == 1
    assert mix(docs.limit(0), word_count(F.col("text")), ["doc_id"]).count() == 0
