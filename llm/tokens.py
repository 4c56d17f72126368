"""Token counts of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.memory import give_back
from llm.transducer import transducer


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text in the vocabulary file `tokenizer`, which every executor can read.

    No begin, end or added special tokens; a special token's own string in a text counts as
    that token. A null or empty text has none.
    """

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = transducer(tokenizer)
        for batch in texts:
            yield pd.Series(machine.counts(batch.fillna("").tolist()))
        give_back(kept=False)

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Size of every document: bytes, tokens, and whether it has more than `limit` tokens.

    One output row per input row, repeated rows included; columns other than doc_id and text
    are not used. A null text counts as empty.
    """
    sized = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
