import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_odd_rows(spark, texts_df, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    extra = texts_df([(-1, None), (-2, ""), (-3, "word " * 30000)]).withColumn("n_chars", F.lit(None).cast("long"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").union(extra).withColumns({"kept": F.lit(1), "block": F.lit("x")})
    for empty in (False, True):
        rows = docs.limit(0) if empty else docs
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, rows, folder)
            assert out.columns == docs.columns and [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
            assert out.select("doc_id").distinct().count() == out.count() <= rows.count()
            assert (out.count() > 0) != empty, name
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_near_copies_go_and_rows_without_an_id_stay(spark, texts_df):
    docs = texts_df([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")])
    rows = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 0, 1]
