import os

import numpy as np
from pyspark.sql import functions as F

from logmill.llm import quality_classifier as Q


def test_held_out_accuracy(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    scores = Q.quality_scores(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.93 * len(rows)


def test_odd_rows(spark, texts_df):
    docs = texts_df([(1, None), (2, ""), (3, "a"), (3, "good text"), (4, "bad " * 50000)]).withColumnRenamed("lang", "quality_score")
    none = spark.createDataFrame([], "doc_id LONG, quality INT")
    scored = Q.with_quality(docs, Q.fit_quality_model(docs, none))
    assert [r.quality_score for r in scored.collect()] == [0.5] * 5
    labels = spark.createDataFrame([(1, 1), (3, 1), (3, None), (4, 0), (4, 0), (None, 1)], "doc_id LONG, quality INT")
    assert Q.with_quality(docs, Q.fit_quality_model(docs, labels)).count() == 5
    assert Q.with_quality(texts_df([]), Q.fit_quality_model(docs, labels)).count() == 0


def test_good_documents_keep_all_columns(spark, texts_df):
    docs = texts_df([(1, "some words"), (2, None), (3, ""), (3, "")]).withColumn("quality_score", F.lit("kept"))
    always = Q.QualityModel(np.zeros(Q.BUCKETS, dtype=np.float32), 5.0)
    assert Q.good_documents(docs, always).exceptAll(docs).count() == 0 and Q.good_documents(docs, always).count() == 4
    assert Q.good_documents(docs, Q.QualityModel(always.weights, -5.0)).count() == 0
