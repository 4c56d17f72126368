import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import packing, tokens
from llm.transducer import transducer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# made-up texts: contractions, digits, special strings, other scripts, very long words
TEXTS = [
    "It's 'sam ''s I'LL'd x're 12 ½ ²３ Σας ΑΣ İstanbul ﬁ",
    "",
    None,
    "<|endoftext|>a <|startoftext|>b",
    "a" * 3000 + " b",
    "é é ñ 日本語テキスト。😀😀 🇩🇪",
    "\x1c\x85\xa0a​b\x00",
    "'",
    "don'T!!!'s\r\n\t end.  ",
    "xy" * 900 + "zq" * 700,
    "word " * 5000,
    "One sentence. Another one! " * 400,
]


def library_ids(text):
    return transducer(VOCABULARY).library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(3)


def test_counts_equal_the_library(docs):
    found = {r.doc_id: r for r in tokens.count_tokens(docs, VOCABULARY).collect()}
    assert len(found) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS * 2):
        assert found[i].n_tokens == len(library_ids(text))
        assert found[i].n_bytes == len((text or "").encode())
        assert found[i].over_limit == (found[i].n_tokens > 2048)


def test_counts_after_the_machine_forgets_its_states():
    machine = transducer(VOCABULARY)
    machine.reset()
    assert machine.counts(["lower newest widest"]).tolist() == [len(library_ids("lower newest widest"))]


def test_packing_is_a_round_trip(docs):
    rows = packing.pack(docs, VOCABULARY, window=256, end_id=2).collect()
    texts, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        texts.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.doc_tokens == len(library_ids((TEXTS * 2)[r.doc_id])) + 1
    assert len(texts) == 2 * len(TEXTS)
    for i, pieces in texts.items():
        assert sum((ids for _, ids in sorted(pieces)), []) == [*library_ids((TEXTS * 2)[i]), 2]
    padding = total = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
        total += end
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.05 * total


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(30):
        places = np.cumsum(rng.integers(1, 5, 14))
        costs = rng.integers(0, 4, 14)
        cuts = packing.choose_cuts(places, costs, 8)
        cost = dict(zip(places.tolist(), costs.tolist(), strict=True))
        best = {0: 0}
        for place in places.tolist():
            best[place] = min(best[p] + 8 - place + p for p in best if place - p <= 8) + cost[place]
        assert sum(8 - (b - a) + cost[b] for a, b in zip([0, *cuts], cuts, strict=False)) == best[cuts[-1]]
        assert best[cuts[-1]] == min(v for p, v in best.items() if p and places[-1] - p < 8)


def test_empty_table(docs):
    none = docs.where(F.lit(False))
    assert tokens.count_tokens(none, VOCABULARY).count() == 0
    assert packing.pack(none, VOCABULARY).count() == 0
