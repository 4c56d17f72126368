"""Repeated lines and sentences of a corpus, kept once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.graphs import durable
from llm.memory import give_back


SENTENCE_END = re.compile(r"(?<=[.!?]) ")
#: Also the place behind a full-width mark and the quote that it may close.
UNSPACED_END = re.compile(r"(?<=[.!?]) |(?:(?<=[。！？｡])(?![。！？｡」』”’）])|(?<=[。！？｡][」』”’）])) ?(?!$)")
#: What counts as a word where none are spaced: two Chinese or Japanese letters, four of Thai, Lao, Burmese or Khmer.
UNSPACED = re.compile("[\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]{1,2}|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{1,4}")


def count_words(words: list[str], spaced: bool) -> int:
    """Number of words, of which those without spaces between them count by their length."""
    return len(words) if spaced else sum(len(UNSPACED.findall(w)) or 1 for w in words)


def sentences(line: str, spaced: bool) -> Iterator[tuple[int, str]]:
    """Start and text of each sentence of a line."""
    at = 0
    for end in (SENTENCE_END if spaced else UNSPACED_END).finditer(line):
        yield at, line[at : end.start()]
        at = end.end()
    yield at, line[at:]


def units(text: str, line_words: int, sentence_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, length and digest of the lines of a text and of the sentences within longer lines.

    Digests ignore letter case and spacing; units with fewer words are left out. In scripts
    written without spaces, words are counted by the number of letters.
    """
    at = 0
    for line in text.split("\n"):
        words = line.lower().split()
        spaced = line.isascii() or not UNSPACED.search(line)
        n = count_words(words, spaced)
        if n >= line_words:
            yield at, len(line), xxhash.xxh3_128_digest(" ".join(words))
        parts = list(sentences(line, spaced)) if n > sentence_words else []
        for begin, sentence in parts if len(parts) > 1 else []:
            words = sentence.lower().split()
            if count_words(words, spaced) >= sentence_words:
                yield at + begin, len(sentence), xxhash.xxh3_128_digest(" ".join(words))
        at += len(line) + 1


def digests(docs: DataFrame, line_words: int, sentence_words: int) -> DataFrame:
    """The units of all texts: doc_id, version (a hash of the text), start, length, digest."""
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("version", T.LongType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("digest", T.BinaryType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            found = [(row, *unit) for row, text in enumerate(batch.column(2).to_pylist()) for unit in units(text, line_words, sentence_words)]
            rows, starts, lengths, names = zip(*found, strict=True) if found else ((), (), (), ())
            owner = pa.array(rows, pa.int64())
            columns = [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(names, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        give_back()

    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    return texts.mapInArrow(run, schema)


@F.pandas_udf(T.StringType())
def without(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
    """Texts without the given spans; each takes the space or line end behind it along, if there is one."""
    found = []
    for text, begins, sizes in zip(texts, starts, lengths, strict=True):
        if text is None:
            found.append(None)
            continue
        kept, at = "", 0
        for begin, size in zip(begins, sizes, strict=True):
            if begin >= at:  # else it lies within the line before
                end = begin + size
                kept += text[at:begin]
                behind = text[end : end + 1]
                closes = behind in ("", "\n")
                alone = behind == " " or closes and (begin == 0 or text[begin - 1] == "\n")
                kept = kept.removesuffix(" ") if closes and not alone else kept
                at = end + alone
        if at >= len(text):
            kept = kept.removesuffix("\n")
        found.append(kept + text[at:])
    return pd.Series(found, dtype=object)


def drop_repeated_passages(docs: DataFrame, line_words: int = 5, sentence_words: int = 8, removed: str = "removed") -> DataFrame:
    """Keep the first occurrence of every line over all documents and cut out the others.

    Lines are equal if they agree in all but letter case and spacing; those under `line_words`
    words stay. Where words are not spaced, as in Chinese, Japanese or Thai, a few letters
    count as one. A line that holds several sentences is a paragraph into which a passage may be
    worked, so its sentences of `sentence_words` or more are treated likewise. The first is
    the one in the smallest doc_id, then the one nearest the start.

    Returns the rows and columns of `docs` with `text` shortened and a column named by
    `removed` with the place of each unit cut out, in characters of the original text (null
    where none was; an existing column of that name is replaced). A null text stays null, a
    text that only repeats others becomes empty, and repeated rows keep or lose lines alike.
    """
    found = digests(docs, line_words, sentence_words)
    repeated = durable(
        found.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "version", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    spans = (
        found.join(repeated, "digest")
        .where(F.struct("doc_id", "version", "start") != F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_set(F.struct("start", (-F.col("length")).alias("back")))).alias("spans"))
        .withColumn("spans", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["back"]).alias("length"))))
    )
    spans = spans.select(F.struct(F.col("doc_id").alias("d"), F.col("version").alias("v")).alias("key"), "spans")
    kept = docs.drop(removed)
    key = F.struct(kept.doc_id.alias("d"), F.xxhash64(kept.text).alias("v"))
    joined = kept.join(spans, key.eqNullSafe(spans.key), "left")
    # so marked, it runs once a text even where filters and columns made from the result follow
    once = without.asNondeterministic()
    cut = once(F.when(spans.spans.isNotNull(), kept.text), spans.spans["start"], spans.spans["length"])
    columns = [F.coalesce(cut, kept.text).alias(c) if c == "text" else kept[c] for c in kept.columns]
    return joined.select(*columns, spans.spans.alias(removed))
