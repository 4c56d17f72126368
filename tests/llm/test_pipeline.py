from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, {"documents": docs}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns
        kept[name] = docs
    size = {name: df.count() for name, df in kept.items()}
    lettered = kept["documents"].where(F.col("text").rlike(r"\p{L}")).count()
    assert size["language"] == lettered
    assert 0.8 * lettered < size["near copies"] < lettered
    assert size["repeats"] > 0.98 * size["near copies"]
    copies = Counter(r.doc_id for r in kept["mixing"].select("doc_id").collect())
    assert len(copies) == size["repeats"]
    assert set(copies.values()) <= {1, 2}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert Counter(r.doc_id for r in packed.where("start = 0").collect()) == copies


def test_texts_are_read_once_where_a_filter_follows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for stage in (corpus_pipeline.with_language, corpus_pipeline.without_repeats):
        plan = stage(spark, docs, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_documents_stay_if_none_has_a_language(spark):
    rows = [(1, "Some words here.", None), (2, "слова", None), (3, "12 $%", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.with_language(spark, docs, "").collect())) == rows[:2]


def test_one_row_of_every_group_of_near_copies(spark):
    first, second, third = ("the cat sat on the mat all day", "a ship left port in heavy rain", "prices of grain rose again in spring")
    rows = [(1, first, "a"), (1, first, "a"), (1, first, "b"), (2, second, "a"), (5, first.upper(), "a"), (5, third, "a"), (7, third, "a"), (8, second, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, first), (2, second), (5, third)]


def test_run_on_odd_rows(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "Some words here.", "en", None, 16), (4, "some words HERE.", None, "a", 16), (5, "123", "en", "b", 3), (6, "Other plain words. " * 3000, "en", "b", 57_000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {3, 6}
    assert all(len(r.ids) == 4 * r.length for r in found)
