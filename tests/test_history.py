"""Type 2 history: hand-built cases and a comparison with a plain-Python model."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carestar.operators.history import HistorySpec, apply_batch, expire_changed, insert_unmatched, upsert
from carestar.plans import silver
from carestar.sources.warehouse import Warehouse

SPEC = HistorySpec(
    key="k",
    columns=("k", "a", "b", "mod"),
    tracked=("a", "b", "mod"),
    order_by=("mod",),
)
TABLE_DDL = "k string, a string, b string, mod int, inserted_date timestamp, modified_date timestamp, is_current boolean"
BATCH_DDL = "k string, a string, b string, mod int"


def ts(day: int):
    return F.timestamp_seconds(F.lit(day * 86400))


def run(spark, batches, spec=SPEC):
    table = spark.createDataFrame([], TABLE_DDL)
    for day, rows in batches:
        table = apply_batch(table, spark.createDataFrame(rows, BATCH_DDL), spec, ts(day))
        # small test tables: materialise each step so the next one starts from plain rows
        table = spark.createDataFrame(table.collect(), TABLE_DDL)
    return sorted(
        (
            (r.k, r.a, r.b, r.mod, int(r.inserted_date.timestamp()) // 86400, int(r.modified_date.timestamp()) // 86400, r.is_current)
            for r in table.collect()
        ),
        key=repr,
    )


def test_new_key_is_inserted_current(spark):
    assert run(spark, [(1, [("x", "1", None, 1)])]) == [("x", "1", None, 1, 1, 1, True)]


def test_equal_row_leaves_stamps(spark):
    out = run(spark, [(1, [("x", "1", "b", 1)]), (2, [("x", "1", "b", 1)])])
    assert out == [("x", "1", "b", 1, 1, 1, True)]


def test_change_closes_and_inserts(spark):
    out = run(spark, [(1, [("x", "1", "b", 1)]), (2, [("x", "2", "b", 2)])])
    assert out == [("x", "1", "b", 1, 1, 2, False), ("x", "2", "b", 2, 2, 2, True)]


def test_change_and_revert_makes_three_versions(spark):
    out = run(spark, [(1, [("x", "1", "b", 1)]), (2, [("x", "2", "b", 1)]), (3, [("x", "1", "b", 1)])])
    assert [r[6] for r in out].count(True) == 1 and len(out) == 3
    assert ("x", "1", "b", 1, 3, 3, True) in out


def test_absent_key_stays_current(spark):
    out = run(spark, [(1, [("x", "1", "b", 1), ("y", "1", "b", 1)]), (2, [("y", "2", "b", 1)])])
    assert ("x", "1", "b", 1, 1, 1, True) in out


def test_null_only_change_is_a_change_only_when_null_safe(spark):
    batches = [(1, [("x", "1", None, 1)]), (2, [("x", "1", "X", 1)])]
    assert len(run(spark, batches)) == 2
    loose = HistorySpec(key="k", columns=SPEC.columns, tracked=SPEC.tracked, order_by=("mod",), null_safe=False)
    assert len(run(spark, batches, loose)) == 1


def test_null_key_row_inserted_once(spark):
    out = run(spark, [(1, [(None, "1", "b", 1), (None, "1", "b", 1)]), (2, [(None, "1", "b", 1)])])
    assert out == [(None, "1", "b", 1, 1, 1, True)]


def test_duplicates_latest_modified_then_greatest_text_win(spark):
    out = run(spark, [(1, [("x", "9", "b", 1), ("x", "1", "b", 2), ("x", "2", "b", 2)])])
    assert out == [("x", "2", "b", 2, 1, 1, True)]


def test_replay_changes_nothing(spark):
    batches = [(1, [("x", "1", "b", 1), (None, "n", None, 1)]), (2, [("x", "2", "b", 2)])]
    once = run(spark, batches)
    twice = run(spark, batches + [(2, [("x", "2", "b", 2)])])
    assert once == twice


def test_expire_then_insert_equals_single_pass(spark):
    table = spark.createDataFrame([], TABLE_DDL)
    b1 = spark.createDataFrame([("x", "1", "b", 1), ("y", "1", "b", 1)], BATCH_DDL)
    b2 = spark.createDataFrame([("x", "2", "b", 2), ("z", "1", "b", 1)], BATCH_DDL)
    t1 = apply_batch(table, b1, SPEC, ts(1))
    t1 = spark.createDataFrame(t1.collect(), TABLE_DDL)
    two_step = insert_unmatched(spark.createDataFrame(expire_changed(t1, b2, SPEC, ts(2)).collect(), TABLE_DDL), b2, SPEC, ts(2))
    one_step = apply_batch(t1, b2, SPEC, ts(2))
    assert sorted(map(tuple, two_step.collect())) == sorted(map(tuple, one_step.collect()))


def model(batches):
    """Plain-Python expire-then-insert history over the same batches."""
    rows = []
    for day, batch in batches:
        winners = {}
        for r in batch:
            if r[0] is None:
                continue
            key = (r[3] is not None, r[3], tuple("" if v is None else str(v) for v in r))
            if r[0] not in winners or key > winners[r[0]][0]:
                winners[r[0]] = (key, r)
        for k, (_, r) in winners.items():
            cur = [x for x in rows if x[0] == k and x[6]]
            if cur and tuple(cur[0][1:4]) == tuple(r[1:4]):
                continue
            for x in cur:
                rows.remove(x)
                rows.append(x[:5] + (day, False))
            rows.append(tuple(r) + (day, day, True))
        for r in set(tuple(x) for x in batch if x[0] is None):
            if not any(x[6] and x[0] is None and tuple(x[1:4]) == r[1:4] for x in rows):
                rows.append(r + (day, day, True))
    return sorted(rows, key=repr)


def test_matches_python_model_on_random_batches(spark):
    rnd = random.Random(7)
    values = ["p", "q", None]
    batches = []
    for day in range(1, 5):
        batch = []
        for _ in range(25):
            k = rnd.choice(["k1", "k2", "k3", "k4", "k5", None])
            batch.append((k, rnd.choice(values), rnd.choice(values), rnd.choice([1, 2, None])))
        batches.append((day, batch))
    assert sorted(run(spark, batches), key=repr) == model(batches)


def test_upsert_updates_in_place_and_can_retire(spark):
    ddl = "icd_code string, icd_code_type string, code_description string, inserted_date date, updated_date date, is_current_flag boolean"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    target = spark.createDataFrame([("A1", "ICD-10", "old", d1, d1, True), ("B2", "ICD-10", "same", d1, d1, True)], ddl)
    source = spark.createDataFrame([("A1", "ICD-10", "new", d2, d2, True), ("C3", "ICD-10", "c", d2, d2, True)], ddl)
    upd = {"code_description": F.col("s.code_description"), "updated_date": F.lit(d2)}
    rows = {r.icd_code: r for r in upsert(target, source, "icd_code", "code_description", upd).collect()}
    assert rows["A1"].code_description == "new" and rows["A1"].updated_date == d2 and rows["A1"].inserted_date == d1
    assert rows["A1"].is_current_flag and rows["B2"].updated_date == d1 and rows["C3"].inserted_date == d2
    retired = {r.icd_code: r for r in upsert(target, source, "icd_code", "code_description", upd, retire_on_change=True).collect()}
    assert retired["A1"].is_current_flag is False


def test_load_resumes_after_interrupted_write(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/emr_transactions.parquet")
    dates = silver.extract_dates(tx)
    full = Warehouse.fresh(spark, "test-full")
    expected = sorted(map(tuple, silver.silver_transactions(full, tx).collect()), key=repr)
    wh = Warehouse.fresh(spark, "test-resume")
    part = silver.silver_transactions(wh, tx, until=dates[-2])
    part.limit(10).write.parquet(wh.path("silver", "transactions", "v-half-written"))
    resumed = silver.silver_transactions(wh, tx)
    assert sorted(map(tuple, resumed.collect()), key=repr) == expected
    again = silver.silver_transactions(wh, tx)
    assert sorted(map(tuple, again.collect()), key=repr) == expected


def test_cpt_reset_starts_history_over(spark, sf001):
    from carestar.plans import bronze

    feed = bronze.cpt_bronze(spark.read.parquet(f"{sf001}/cpt_feed.parquet"))
    wh = Warehouse.fresh(spark, "test-cpt-reset")
    kept = silver.silver_cpt_codes(wh, feed).count()
    again = silver.silver_cpt_codes(wh, feed).count()
    assert kept == again
    reset = silver.silver_cpt_codes(wh, feed, reset=True)
    assert reset.count() == kept
