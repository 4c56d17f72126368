"""Extracts that arrive in parts or after newer ones end up as if they had come whole and on time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.operators.hierarchy import leaf_paths, tree_leaves
from carestar.plans import bronze, silver
from carestar.plans.reports import encounter_billing_gaps, payer_denial_trend, payer_mix, possible_duplicate_charges
from carestar.functions.columns import parse_date, parse_int
from carestar.sources.warehouse import Warehouse
from carestar.streaming import feeds


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def transactions(spark, sf001):
    return spark.read.parquet(f"{sf001}/emr_transactions.parquet")


@pytest.fixture(scope="module")
def whole(spark, transactions):
    return rows(silver.silver_transactions(Warehouse.fresh(spark, "test-whole"), transactions))


def test_late_hospital_and_part_of_an_extract(spark, transactions, whole):
    wh = Warehouse.fresh(spark, "test-late")
    dates = silver.extract_dates(transactions)
    late = (F.col("datasource") == "hos-b") & (F.col("extract_date") == F.lit(dates[1]))
    part = late & F.coalesce(F.col("TransactionID").endswith("3"), F.lit(False))
    silver.silver_transactions(wh, transactions.where(~late))
    silver.silver_transactions(wh, transactions.where(~late | part))
    assert rows(silver.silver_transactions(wh, transactions)) == whole
    assert rows(silver.silver_transactions(wh, transactions)) == whole
    with pytest.raises(ValueError, match="missing"):
        silver.silver_transactions(wh, transactions.where(part))


def test_late_extract_writes_only_itself_and_those_after_it(spark, transactions, whole):
    dates = silver.extract_dates(transactions)
    for late, writes in ((dates[1], 2), (dates[0], 3)):
        wh = Warehouse.fresh(spark, "test-late-writes")
        silver.silver_transactions(wh, transactions.where(F.col("extract_date") != F.lit(late)))
        assert rows(silver.silver_transactions(wh, transactions)) == whole
        assert wh.read("silver", "transactions__parts").select("part").distinct().count() == 2 + writes


def test_stream_of_extracts_with_several_files(spark, transactions, whole, tmp_path):
    wh = Warehouse.fresh(spark, "test-stream-parts")
    dates = silver.extract_dates(transactions)
    for day in (dates[0], dates[2], dates[1]):  # the second extract lands last
        transactions.where(F.col("extract_date") == F.lit(day)).repartition(3).write.parquet(f"{tmp_path}/landing/{day}")
        table = feeds.stream_transactions_history(spark, f"{tmp_path}/landing/*", transactions.schema, wh, f"{tmp_path}/progress")
    assert rows(table) == whole


def test_late_release_of_the_code_tree(spark, sf001):
    leaves = bronze.icd_leaf_rows(spark.read.parquet(f"{sf001}/icd_nodes.parquet"))
    expected = rows(silver.silver_icd_codes(Warehouse.fresh(spark, "test-icd"), leaves))
    wh = Warehouse.fresh(spark, "test-icd-late")
    first = silver.extract_dates(leaves)[0]
    silver.silver_icd_codes(wh, leaves.where(F.col("extract_date") != F.lit(first)))
    assert rows(silver.silver_icd_codes(wh, leaves)) == expected


def test_deep_tree_with_a_node_stored_twice(spark):
    day = dt.date(2024, 1, 1)
    chain = [(f"n{i}", "root" if i == 0 else "block", f"C{i}", ("en", "t"), [f"n{i + 1}"], day) for i in range(70)]
    leaf = [("n70", "leaf", "L1", ("en", title), None, day) for title in ("old title", "other title")]
    ddl = "url string, class_kind string, code string, title struct<`@language`: string, `@value`: string>, child array<string>, extract_date date"
    nodes = spark.createDataFrame(chain + leaf, ddl)
    assert [(r.code, r.title["@value"]) for r in tree_leaves(nodes).collect()] == [("L1", "other title")]
    (path,) = leaf_paths(nodes).collect()
    assert path.path == [f"C{i}" for i in range(1, 70)]


def test_only_dates_of_the_exact_shape_parse(spark):
    # the odd shapes are made up for the test
    odd = ["2024-1-011", "2024-01-1 ", "2024-01-1T", " 2024-1-01", "02024-1-01", "+2024-1-01", "2024-01- 5", "2024-01-T5", "2024--1-01", "2024-1--x1", "2024-02-30", "2024-1-1", "2024-01-01T", "2024", "２024-01-1"]
    df = spark.createDataFrame([(d,) for d in [*odd, "2024-02-29", "0001-01-01"]], "d string")
    assert [r.d for r in df.where(parse_date("d").isNotNull()).collect()] == ["2024-02-29", "0001-01-01"]


def test_values_with_a_line_end_do_not_parse(spark):
    df = spark.createDataFrame([("2024-01-01\n", "5\n"), ("2024-01-01", "5")], "d string, i string")
    assert [tuple(r) for r in df.select(parse_date("d"), parse_int("i")).collect()] == [(None, None), (dt.date(2024, 1, 1), 5)]


def test_payer_mix_of_charges_that_cancel_out(spark):
    lines = spark.createDataFrame([("hos-a", "x", 5.0), ("hos-a", "y", -5.0)], "datasource string, LineOfBusiness string, Amount double")
    assert {r.share for r in payer_mix(lines).collect()} == {None}


def test_denial_trend_never_bridges_a_gap(spark):
    claims = [("p", "2024-01-03", "Denied"), ("p", "2024-01-09", "Paid"), ("p", "2024-02-01", "Denied"), ("p", "2024-04-01", "Paid"), ("p", "soon", "Paid"), (None, "2024-02-01", None)]
    found = payer_denial_trend(spark.createDataFrame(claims, "PayorID string, ClaimDate string, ClaimStatus string"))
    assert {(r.PayorID, r.month and r.month.month): (r.claims, r.denied, r.denial_rate, r.rate_change) for r in found.collect()} == {
        ("p", 1): (2, 1, 0.5, None),
        ("p", 2): (1, 1, 1.0, 0.5),
        ("p", 4): (1, 0, 0.0, None),
        ("p", None): (1, 0, 0.0, None),
        (None, 2): (1, 0, 0.0, None),
    }


def test_duplicate_charges_need_equal_known_keys(spark):
    day = dt.date(2024, 1, 1)
    lines = [("t2", "a", "q", day, 1, "Charge", 10.0), ("t1", "a", "q", day, 1, "Charge", 30.0), ("t3", "a", "q", day, 1, "Charge", -5.0), ("t4", "a", "q", day, None, "Charge", 9.0), ("t5", "a", "q", day, None, "Charge", 9.0), ("t6", "b", "q", day, 1, "Charge", 10.0)]
    ddl = "TransactionID string, FK_PatientID string, FK_ProviderID string, ServiceDate date, ProcedureCode int, AmountType string, Amount double"
    (found,) = possible_duplicate_charges(spark.createDataFrame(lines, ddl)).collect()
    assert (found.lines, found.transaction_ids, found.charged, found.at_risk) == (2, ["t1", "t2"], 40.0, 10.0)


def test_billing_gaps_count_within_the_hospital(spark):
    visits = [(f"hos-a-{i}", str(i), "hos-a", None, True, i == 5) for i in range(1, 6)]
    encounters = spark.createDataFrame(visits, "EncounterID string, SRC_EncounterID string, datasource string, EncounterDate date, is_current boolean, is_quarantined boolean")
    lines = [("1", "hos-a", True, False), ("2", "hos-a", True, True), ("3", "hos-b", True, False), ("4", "hos-a", True, False)]
    claims = [("1", "hosa", "c1"), ("2", "hosa", "c2"), ("3", None, "c3"), ("4", "hosa", None)]
    found = encounter_billing_gaps(
        encounters,
        spark.createDataFrame(lines, "EncounterID string, datasource string, is_current boolean, is_quarantined boolean"),
        spark.createDataFrame(claims, "EncounterID string, datasource string, ClaimID string"),
    )
    assert {r.EncounterID: (r.clean_lines, r.held_lines, r.claims, r.gap) for r in found.collect()} == {
        "hos-a-2": (0, 1, 1, "no_lines"),
        "hos-a-3": (0, 0, 0, "neither"),
        "hos-a-4": (1, 0, 0, "no_claim"),
    }
