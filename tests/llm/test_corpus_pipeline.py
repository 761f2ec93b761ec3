import os

import corpus_pipeline
from pyspark.sql import functions as F

from recorte.llm.work import written
from tests.conftest import data_root
from tests.llm.builders import documents


def test_stages_follow_each_other_over_odd_rows(spark):
    folder = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.limit(3)).withColumn("shard", F.lit("own")).withColumn("record", F.lit(1)).withColumn("leaks", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = written(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns and 0 < kept.count()
        docs = kept
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    counts = [r[1] for r in last.groupBy("shard").agg(F.count("*")).collect()]
    assert max(counts) - min(counts) <= 1 and sum(counts) == docs.count()


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, os.path.join(data_root(), "odd")).count() == 0


def test_one_of_repeated_rows_is_left(spark):
    texts = ["some text of five words", "some text of five words", "other words under one id", None, None, "", ""]
    docs = documents(spark, texts, ids=[1, 1, 1, None, None, 7, 7])
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(map(str, kept)) == sorted(map(str, {(1, texts[0]), (1, texts[2]), (None, None), (7, "")}))


def test_near_duplicates_leave_one(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [text, text + " more", "another text of its own", None, None, ""], ids=[4, 2, 9, 5, None, None])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "5", "9", "None", "None"]
