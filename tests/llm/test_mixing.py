import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"big": 4000, "mid": 900, "small": 300, None: 120}
    rows = [(s, i) for s, n in sizes.items() for i in range(n)]
    rows = [(k, s, "word " * (1 + k % 7), "x") for k, (s, _) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, place string").repartition(5)


def totals(rows):
    found = Counter()
    for r in rows:
        found[r.source] += len(r.text.split())
    return found


def test_repetition_limit_keeps_every_document(docs):
    once = totals(docs.collect())
    rows = mixing.mix_sources(docs, mixing.word_count(F.col("text")), repeats=3.0, block_tokens=100).collect()
    mixed = totals(rows)
    copies = Counter(r.doc_id for r in rows)
    assert len(copies) == docs.count()
    assert max(copies.values()) == 3
    assert mixed["big"] == once["big"]
    assert mixed[None] == pytest.approx(3 * once[None], abs=8)
    # between the extremes, weights follow a power of the shares
    power = 1 - math.log(3) / math.log(once["big"] / once[None])
    for s in ("mid", "small"):
        assert mixed[s] == pytest.approx(once["big"] * (once[s] / once["big"]) ** power, abs=8)
    assert all(0 <= r.place < 1 for r in rows)
    assert len({(r.doc_id, r["pass"]) for r in rows}) == len(rows)


@pytest.mark.parametrize("target", [0.3, 1.2, 2.0])
def test_entropy_within_a_budget(docs, target):
    rows = mixing.mix_sources(docs, mixing.word_count(F.col("text")), entropy=target, budget=9000, block_tokens=100).collect()
    mixed = totals(rows)
    total = sum(mixed.values())
    assert total == pytest.approx(9000, abs=30)
    entropy = -sum(n / total * math.log(n / total) for n in mixed.values())
    assert entropy == pytest.approx(min(target, math.log(4)), abs=0.02)


def test_odd_tables(spark, docs):
    count = mixing.word_count(F.col("text"))
    assert mixing.mix_sources(docs.limit(0), count, repeats=2.0).count() == 0
    odd = spark.createDataFrame([(1, None, None), (1, None, None), (2, None, "")], "doc_id long, source string, text string")
    assert mixing.mix_sources(odd, count, repeats=2.0).count() == 3


def test_no_python_in_the_plan(docs):
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")), repeats=2.0)
    plan = mixed._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_rows_are_those_of_a_plain_simulation(spark, docs):
    """Every pass but a source's last has all its documents; weights and passes follow from the shares."""
    rows = mixing.mix_sources(docs, mixing.word_count(F.col("text")), repeats=2.5, block_tokens=50).collect()
    words = {r.doc_id: len(r.text.split()) for r in docs.collect()}
    members = {s: {r.doc_id for r in docs.collect() if r.source == s} for s in ("big", "mid", "small", None)}
    for source, ids in members.items():
        passes = Counter()
        for r in rows:
            passes[r["pass"]] += r.source == source
        taken = {p: {r.doc_id for r in rows if r.source == source and r["pass"] == p} for p in passes if passes[p]}
        assert all(taken[p] == ids for p in sorted(taken)[:-1])
        assert sorted(taken) == list(range(1, len(taken) + 1))
        size = sum(words[i] for i in ids)
        part = sum(words[r.doc_id] for r in rows if r.source == source)
        assert len(taken) == max(1, math.ceil(part / size - 1e-9))
    assert {r.doc_id: r.text for r in rows} == {r.doc_id: r.text for r in docs.collect()}
