"""Ready-made runs of the operators over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import chat, embeddings, language, lines, metrictree, mixing, packing, passages, quality, simhash, tokens


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def vocabulary() -> str:
    """The vocabulary file that token counts and packed ids refer to."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """Documents from whose labels nothing is learned: a third, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out()).select(F.col("doc_id").alias("key"), "lang", "text"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    labels = read(spark, source_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("y"))
    found = quality.score_quality(read(spark, source_dir, "documents"), labels)
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 2048 tokens."""
    return tokens.count_tokens(read(spark, source_dir, "documents"), vocabulary(), limit=2048)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    pieces = packing.pack(read(spark, source_dir, "documents"), vocabulary(), window=4096, end_id=2)
    return piece_digests(pieces)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    groups = simhash.near_duplicates(read(spark, source_dir, "documents"), words=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier document or place has."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs, line_words=5, sentence_words=8)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in passes that even out their sources, none used over four times."""
    return mixing.mix_sources(read(spark, source_dir, "documents"), mixing.word_count(F.col("text")), repeats=4.0)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links of every embedding vector at a cosine of 0.95, and the group that they form."""
    return embeddings.near_duplicates(read(spark, source_dir, "embeddings"), cosine=0.95)


def top_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by whole-number inner products."""
    vectors = read(spark, source_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"), "embedding"
    )
    vectors = vectors.where(embeddings.finite(F.col("embedding"))).drop("embedding")
    found = metrictree.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.withColumn("score", F.col("score").cast("long"))


def complete_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged conversation that no other one continues, rendered as training text."""
    return chat.render(read(spark, source_dir, "conversations"))


def documents_without_shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document less the long lines that five or more have, as a checksum of what stays.

    `shared_lines.sql` states the same result.
    """
    found = lines.drop_shared_lines(read(spark, source_dir, "documents"), least_length=40, least_documents=5)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
