import random

import pytest
from pyspark.sql import functions as F

from llm import language, queries

# made-up words of three made-up languages
WORDS = {"aa": ["kato", "mira", "toka"], "bb": ["străn", "ülch", "ächte"], "cc": ["whing", "thorp", "shelf"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(i, lang, " ".join(rng.choices(WORDS[lang], k=rng.randrange(1, 30)))) for i, lang in enumerate(rng.choices([*WORDS], k=400))]
    return spark.createDataFrame([*rows, (900, None, "kato"), (901, "dd", ""), (902, "dd", None)], "key long, lang string, text string")


def test_learns_languages_and_leaves_texts_without_letters(spark, labelled):
    model = language.train(labelled, sample=300, per_language=5)
    assert model.languages == ["aa", "bb", "cc"]
    texts = {1: "KATO toka", 2: "Ülch, ächte!", 3: "whing " * 5000, 4: "12 $% \n", 5: "", 6: None, 7: "é", 8: "a"}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string").withColumn("score", F.lit("x"))
    found = language.identify(docs, model).collect()
    assert len(found) == 9
    named = {r.doc_id: r.lang_pred for r in found}
    assert [named[i] for i in range(1, 7)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert named[7] in WORDS and named[8] in WORDS
    assert all(0 <= r.score <= 1 for r in found)
    assert language.identify(docs.limit(0), model).count() == 0


def test_learns_a_rare_language_of_a_large_table(spark):
    rng = random.Random(2)
    langs = ["aa"] * 10_000 + ["bb"] * 10_000 + ["cc"] * 10
    rows = [(i, lang, " ".join(rng.choices(WORDS[lang], k=9))) for i, lang in enumerate(langs)]
    model = language.train(spark.createDataFrame(rows, "key long, lang string, text string"), sample=200, per_language=5, least=50)
    docs = spark.createDataFrame([(1, "whing thorp shelf"), (2, "kato mira"), (3, "ülch ächte")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()} == {1: "cc", 2: "aa", 3: "bb"}


def test_without_labels_all_is_unknown(spark, labelled):
    model = language.train(labelled.where("lang is null"))
    assert model is None
    docs = labelled.select(F.col("key").alias("doc_id"), "text")
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"und"}


def test_held_out_accuracy(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    found = queries.document_languages(spark, sf01).where("held_out and lang_pred != 'und'").join(truth, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 250
    assert right > 0.97


def test_copies_of_one_document(spark):
    rows = [(1, "en", "the cat sat on the mat", "x")] * 1000 + [(2, "de", "der Hund lag auf dem Sofa", "x")] * 3
    table = spark.createDataFrame(rows, "key long, lang string, text string, h string")
    model = language.train(table)
    found = language.identify(spark.createDataFrame([("the mat",), ("dem Hund",)], "text string"), model).collect()
    assert [r.lang_pred for r in found] == ["en", "de"]
