"""Physical plans: filters reach the scans, no cartesian or nested-loop joins, no Python rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from carestar.functions.columns import utc_midnight
from carestar.operators.history import apply_batch
from carestar.plans import gold, silver, specs
from carestar.sources.warehouse import Warehouse

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_filters_are_pushed_to_the_silver_scan(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/emr_transactions.parquet")
    table = silver.silver_transactions(Warehouse.fresh(spark, "test-plan-fact"), tx)
    text = plan_text(gold.fact_transactions(table, F.current_timestamp()))
    # whether a row is current picks the folders to read, the rest is pushed to their scan
    folders = next(line for line in text.splitlines() if line.startswith("PartitionFilters"))
    assert "is_current" in folders
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "IsNotNull(is_quarantined)" in pushed and "Not(EqualTo(is_quarantined,true))" in pushed
    assert not any(b in text for b in BAD)


def test_transaction_values_are_parsed_once(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/emr_transactions.parquet")
    rows = specs.conform_transactions(tx).select("Amount", "is_quarantined")
    # one pattern each for the two amounts and the procedure code, none for dates
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 3


def test_extract_apply_never_shuffles_the_history_table(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/emr_transactions.parquet")
    wh = Warehouse.fresh(spark, "test-plan-apply")
    dates = silver.extract_dates(tx)
    current = silver.silver_transactions(wh, tx, until=dates[0])
    batch = specs.conform_transactions(tx).where(F.col("extract_date") == F.lit(dates[1])).drop("extract_date")
    nxt = apply_batch(current, batch, specs.TRANSACTIONS_HISTORY, utc_midnight(F.lit(dt.date(2024, 2, 1))))
    text = plan_text(nxt)
    assert not any(b in text for b in BAD)
    # walk up from each scan of the history table to the operator that combines it with
    # other input: no shuffle may sit in between (the table is read bucketed by key)
    tree = text.split("\n\n")[0].splitlines()

    def depth(line: str) -> int:
        return next(i for i, ch in enumerate(line) if ch.isalpha())

    scans = [i for i, line in enumerate(tree) if "Scan parquet spark_catalog" in line]
    assert scans
    for i in scans:
        d = depth(tree[i])
        for line in reversed(tree[:i]):
            if depth(line) < d:
                d = depth(line)
                if "Join" in line or "Union" in line:
                    break
                assert not ("Exchange" in line and "Broadcast" not in line), line
