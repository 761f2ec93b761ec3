import math
import os
import zlib

from pyspark.sql import functions as F

from recorte.llm.quality import RuleModel, learn, paths, score_documents, statistics
from recorte.llm.queries import quality_scores
from tests.conftest import data_root
from tests.llm.builders import documents


def test_statistics(spark):
    s = documents(spark, ["Ab ab ab $5.\n\nno end"]).select(statistics(F.col("text")).alias("s")).first().s
    assert (s.words, s.stutter, s.ended_lines) == (6, 1 / 6, 0.5)
    assert (s.symbols, s.marks, s.capitals, s.digits) == (1 / 14, 1 / 14, 1 / 14, 1 / 14) and s.distinct == 5 / 6
    for text in (None, ""):
        assert set(documents(spark, [text]).select(statistics(F.col("text")).alias("s")).first().s) == {0.0}


def test_paths_of_a_printed_tree():
    tree = """ If (feature 0 <= 2.5)
  If (feature 1 > 0.1)
   Predict: 0.0
  Else (feature 1 <= 0.1)
   Predict: 1.0
 Else (feature 0 > 2.5)
  Predict: 1.0"""
    a, b = ("x", "<=", 2.5), ("y", ">", 0.1)
    assert paths(tree, ("x", "y")) == [(a,), (a, b), (a, ("y", "<=", 0.1)), (("x", ">", 2.5),)]


def test_compiled_score_equals_a_plain_evaluation(spark):
    folder = os.path.join(data_root(), "odd")
    measured = spark.read.parquet(f"{folder}/documents.parquet").select(
        F.col("doc_id").alias("id"), statistics(F.col("text")).alias("stats"))
    model = learn(measured, F.col("stats"), spark.read.parquet(f"{folder}/labels.parquet"))
    assert len(model.rules) > 2

    def plain(stats, m: RuleModel):
        met = [w for rule, w in m.rules if all((stats[s] <= x) == (sign == "<=") for s, sign, x in rule)]
        return 1 / (1 + math.exp(-(m.intercept + sum(met))))

    for r in measured.select("stats", model.score(F.col("stats")).alias("score")).collect():
        assert abs(r.score - plain(r.stats, model)) < 1e-9


def test_few_examples_are_enough_and_storage_does_not_matter(spark):
    rows = [(i, (f"word{i} and more words. " if i % 2 else "$$ ## ") * (3 + i % 5)) for i in range(400)]
    docs = spark.createDataFrame(rows, "id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] * 2, "doc_id long, quality int")
    stats = statistics(F.col("text"))
    one, other = (learn(d, stats, labels, max_examples=100) for d in (docs, docs.repartition(7)))
    assert one == other and one.rules


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scored = quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    held = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert all(r.held_out for r in held) and sum(r.held_out for r in scored) == len(held)
    good = [r.predicted for r in held if r.quality == 1]
    bad = [r.predicted for r in held if r.quality == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.05 * len(bad)


def test_odd_rows_and_one_sided_labels(spark):
    docs = documents(spark, [None, "", "some text", "some text"], ids=[None, 1, 2, 2]).withColumnRenamed("lang", "score")
    for rows in ([], [(1, 1), (2, 1), (None, 0)], [(1, 0), (2, None)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        got = score_documents(docs, labels).collect()
        assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert score_documents(docs.limit(0), labels).count() == 0
