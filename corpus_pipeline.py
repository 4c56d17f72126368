"""From raw documents to packed training sequences.

Documents without a recognisable language go, one of each group of near copies stays, text
that repeats across documents is cut, sources are evened out, and the rest is packed. Every
stage takes (spark, docs, source_dir); all but the last return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import language, mixing, packing, passages, queries, simhash
from llm.graphs import shared_folder


def with_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in some language; where `lang` is missing, the one identified.

    If no document has a `lang` to learn from, all that have a letter stay, without one.
    """
    model = language.train(docs.select(F.col("doc_id").alias("key"), "lang", "text"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies."""
    return simhash.drop_near_duplicates(docs, words=3, distance=3)


def without_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without text that another has before them; those with nothing else go."""
    cut = passages.drop_repeated_passages(docs, line_words=5, sentence_words=8)
    return cut.where("text != ''").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, in an order that mixes the sources."""
    passes = mixing.mix_sources(docs, mixing.word_count(F.col("text")), repeats=2.0)
    return passes.repartitionByRange("place").sortWithinPartitions("place").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens: every piece of every document with its token ids and place."""
    return packing.pack(docs, queries.vocabulary(), window=4096, end_id=2)


STAGES = [
    ("language", with_language),
    ("near copies", without_near_copies),
    ("repeats", without_repeats),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder.

    Each stage's result is written to the shared folder and read again by the next one, after
    which it is removed; the last one stays.
    """
    docs, before = spark.read.parquet(f"{source_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = f"{shared_folder(spark)}/{name.replace(' ', '_')}-{uuid.uuid4()}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            folder = spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        before = path
    return docs
