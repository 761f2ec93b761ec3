import numpy as np
import pytest
from pyspark.sql import functions as F

from recorte.llm import inner_products
from recorte.llm.inner_products import largest_products


def _brute(ids, vectors, queries, k):
    rows = []
    for i in queries:
        scores = [(-int(np.dot(vectors[i], vectors[j])), ids[j]) for j in range(len(ids)) if j != i]
        rows += [(ids[i], rank + 1, other, -score) for rank, (score, other) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("kind", ["lengths", "alike", "negative"])
def test_search_is_exact_over_many_stripes(spark, monkeypatch, kind):
    monkeypatch.setattr(inner_products, "STRIPE", 40)
    monkeypatch.setattr(inner_products, "BLOCK", 10)
    monkeypatch.setattr(inner_products, "STEP", 7)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-30, 30, (300, 6)) * rng.integers(1, 9, (300, 1))
    if kind == "alike":
        vectors[50:220] = vectors[50]  # one vector that is very common
        vectors[5] = 0
    if kind == "negative":
        vectors = abs(vectors)
        vectors[::20] *= -1  # every product of a query and another vector is negative
    ids = [int(i) for i in rng.permutation(300)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "id long, vector array<long>")
    got = largest_products(frame, F.col("id") % 20 == 0, 6, k=5).collect()
    assert sorted(map(tuple, got)) == _brute(ids, vectors, [j for j in range(300) if ids[j] % 20 == 0], 5)


def test_few_vectors_and_no_queries(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [3, 0]), (2, [0, 1])], "id long, vector array<long>")
    assert sorted(map(tuple, largest_products(frame, F.col("id") == 0, 2).collect())) == [(0, 1, 1, 3), (0, 2, 2, 2)]
    assert largest_products(frame.limit(1), F.lit(True), 2).count() == 0
    assert largest_products(frame.limit(0), F.lit(True), 2).count() == 0
    assert largest_products(frame, F.lit(False), 2).count() == 0
