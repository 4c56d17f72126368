import numpy as np
from pyspark.sql import functions as F

from llm import quality, queries


def test_isotonic_pools_never_fall():
    places, rates = quality.isotonic([0, 1, 2, 3, 4], [1, 2, 1, 1, 5], [0, 2, 0, 1, 5])
    assert np.allclose(places, [0, 4 / 3, (3 + 20) / 6])
    assert np.allclose(rates, [0, 2 / 3, 1])


def test_scores_rank_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    rows = queries.document_quality(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert len(bad) > 5
    auc = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    assert auc > 0.95


def test_odd_texts_and_labels(spark):
    texts = [None, "", "é" * 9, "a b\n" * 20_000, "Plain words. More of them.", "$$$ %%% &&&"]
    docs = spark.createDataFrame([*enumerate(texts), (4, texts[4])], "doc_id long, text string").withColumn("x", F.lit("y"))
    labels = spark.createDataFrame([(4, 1), (5, 0), (0, None), (99, 1)], "doc_id long, y int")
    found = quality.score_quality(docs, labels).collect()
    assert len(found) == 7
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    scores = {r.doc_id: r.score for r in found}
    assert scores[4] > scores[5]
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), labels).count() == 0
