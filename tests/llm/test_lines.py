import os
from pathlib import Path

import duckdb
import numpy as np

from llm import lines, queries
from llm.perfecthash import PerfectHash


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(1)
    low, high = rng.integers(0, 2**63, (2, 20_000)).astype(np.uint64)
    low[:100] = low[0]  # one half alone does not tell these apart
    assert sorted(PerfectHash(low, high).numbers(low, high)) == list(range(20_000))
    assert (PerfectHash(low[:0], high[:0]).numbers(low, high) == -1).all()


def test_lines_and_odd_rows(spark):
    shared = "The same long line stands in many of these documents."
    wide = "é" * 39
    rows = [(i, f"own {i}\n  {shared.upper() if i % 2 else shared}\t\nshort\n{wide}\n{wide}x") for i in range(6)]
    rows += [(6, f"{shared}\n{shared}"), (6, f"{shared}\n{shared}"), (None, shared), (8, None), (9, ""), (10, "a\n"), (11, "\n".join(["x" * 50] * 9))]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id int, text string, doc int, low int").repartition(3)
    found = sorted((r.doc_id if r.doc_id is not None else -1, r.text, r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(table).collect())
    short = [(i, f"own {i}\nshort\n{wide}", 5, 2) for i in range(5)] + [(5, f"own 5\nshort\n{wide}\n{wide}x", 5, 1)]
    assert found == [(-1, "", 1, 1), *short, *[(6, f"{shared}\n{shared}", 2, 0)] * 2, (8, "", 1, 0), (9, "", 1, 0), (10, "a\n", 2, 0), (11, "\n".join(["x" * 50] * 9), 9, 0)]
    assert lines.drop_shared_lines(table.limit(0)).count() == 0


def test_equals_sql(spark, sf01, monkeypatch):
    monkeypatch.setattr(lines, "COMMON", 0.01)  # both ways of looking lines up
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(sf01, 'documents.parquet')}')")
    expected = con.execute((Path(lines.__file__).parent / "shared_lines.sql").read_text()).fetchall()
    found = [tuple(r) for r in queries.documents_without_shared_lines(spark, sf01).collect()]
    assert sorted(found) == sorted(expected)
    assert sum(r[2] for r in found) > 100
