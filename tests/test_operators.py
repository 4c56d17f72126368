"""Operators on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.functions.columns import namespaced_key, parse_date, parse_decimal, parse_int, parse_long, prefixed_key
from carestar.operators.audit import log_rows, read_incremental
from carestar.operators.conform import normalize_columns, tag_by_path
from carestar.operators.hierarchy import leaf_paths, tree_leaves
from carestar.operators.quality import ColumnRule, check_contract, exact_duplicates
from carestar.operators.registry import flatten_registry, search_hits
from carestar.plans import bronze, specs
from carestar.sources.warehouse import Warehouse


def test_parsers_are_strict(spark):
    df = spark.createDataFrame(
        [("2024-02-29", "12", "1.5"), ("2023-02-30", "1234F", "1,204.50"), ("02/11/1939", " 7", "$88.00"), (None, None, "N/A")],
        "d string, i string, x string",
    )
    rows = df.select(parse_date("d").alias("d"), parse_int("i").alias("i"), parse_decimal("x").alias("x")).collect()
    assert rows[0] == (dt.date(2024, 2, 29), 12, 1.5)
    assert rows[1] == (None, None, None)
    assert rows[2] == (None, None, None)
    assert rows[3] == (None, None, None)


def test_large_registry_number_kept_as_long(spark):
    df = spark.createDataFrame([("9876543210",), ("N/A",)], "n string")
    assert [r[0] for r in df.select(parse_long("n")).collect()] == [9876543210, None]


def test_keys(spark):
    df = spark.createDataFrame([("P1", "hos-a"), ("P1", "hos-b"), (None, "hos-a")], "id string, ds string")
    rows = df.select(namespaced_key("id", "ds"), prefixed_key("id", "ds", {"hos-a": "H1-"}, "H2-")).collect()
    assert [tuple(r) for r in rows] == [("P1-hos-a", "H1-P1"), ("P1-hos-b", "H2-P1"), (None, None)]


def test_claim_path_tags(spark):
    # file paths made up for the test
    df = spark.createDataFrame([("x/hospital1_a.csv",), ("x/hospital10_a.csv",), ("x/hospital3_a.csv",), ("x/Hospital2.csv",)], "p string")
    tags = [r[0] for r in df.select(tag_by_path(F.col("p"), bronze.CLAIM_PATH_TAGS)).collect()]
    assert tags == ["hosa", "hosa", None, None]


def test_header_normalisation_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`CPT Codes` int, `Code Status` int")
    assert normalize_columns(df, lower=True).columns == ["cpt_codes", "code_status"]
    clash = spark.createDataFrame([(1, 2)], "`Code` int, `code` int")
    with pytest.raises(ValueError):
        normalize_columns(clash, lower=True)


def _nodes(spark, rows):
    ddl = "url string, class_kind string, code string, title struct<`@language`:string,`@value`:string>, child array<string>, extract_date date"
    return spark.createDataFrame(rows, ddl)


def test_tree_walk_edge_cases(spark):
    d = dt.date(2024, 1, 1)

    def t(v):
        return ("en", v)

    nodes = _nodes(
        spark,
        [
            ("r", "root", None, None, ["c1", "c2", "gone"], d),
            ("c1", "category", "C1", t("one"), ["l1", "shared", "c2"], d),
            ("c2", "category", "C2", t("two"), ["shared", "c1", "empty"], d),  # cycle back to c1
            ("empty", "category", "E", t("e"), [], d),
            ("l1", "leaf", "L1", t("leaf one"), None, d),
            ("shared", "leaf", "S", ("en", None), None, d),
            ("shared", "leaf", "S", ("en", None), None, d),  # stored twice
            ("notitle", "leaf", "N", None, None, d),
            ("orphan", "leaf", "O", t("off the tree"), None, d),
        ],
    )
    leaves = sorted((r.url, r.code) for r in tree_leaves(nodes).collect())
    assert leaves == [("l1", "L1"), ("shared", "S")]
    paths = sorted((r.url, tuple(r.path)) for r in leaf_paths(nodes).collect())
    assert ("l1", ("C1",)) in paths and ("shared", ("C1",)) in paths and ("shared", ("C2",)) in paths
    assert ("shared", ("C1", "C2")) in paths and ("l1", ("C2", "C1")) in paths


def test_registry_flattening(spark):
    basic = "struct<first_name:string,last_name:string,middle_name:string,credential:string,authorized_official_first_name:string,authorized_official_last_name:string,authorized_official_title_or_position:string,organization_name:string,last_updated:string,status:string>"
    ddl = f"number bigint, extract_date date, status_code int, result_count int, results array<struct<number:bigint,enumeration_type:string,basic:{basic}>>"
    d = dt.date(2024, 1, 1)
    # registry documents made up for the test
    person = (1, "NPI-1", ("Ann", "Lee", None, None, "x", "y", None, None, "2020-01-01", "A"))
    org = (2, "NPI-2", (None, None, None, None, "Bo", "Ng", "CMO", "Clinic", None, "A"))
    docs = spark.createDataFrame([(1, d, 200, 1, [person]), (2, d, 200, 1, [org]), (3, d, 200, 0, []), (4, d, 503, None, None), (5, d, 200, 1, [(5, "NPI-2", None)])], ddl)
    rows = sorted(tuple(r)[:6] for r in flatten_registry(docs, F.lit(d)).collect())
    assert rows == [("1", "Ann", "Lee", "", "", "2020-01-01"), ("2", "Bo", "Ng", "CMO", "Clinic", ""), ("5", "", "", "", "", "")]


def test_search_hits_limit_and_city_match(spark):
    d = dt.date(2024, 1, 1)
    rows = [(n, "NPI-1", "NV", " eldale " if n % 2 else "ELDALE", "1", d) for n in range(30, 0, -1)]
    rows.append((99, "NPI-1", "CA", "Eldale", "1", d))
    search = spark.createDataFrame(rows, "number bigint, enumeration_type string, state string, city string, postal_code string, extract_date date")
    assert [r[0] for r in search_hits(search, "NV", "Eldale", d).collect()] == list(range(1, 21))


def test_incremental_cutoff_is_inclusive_and_keeps_unreadable(spark):
    log = spark.createDataFrame(
        [(1, "hos-a", "dbo.transactions", 5, "ModifiedDate", dt.datetime(2024, 2, 1, 2, 0, tzinfo=dt.timezone.utc))],
        "id bigint, data_source string, tablename string, numberofrowscopied int, watermarkcolumnname string, loaddate timestamp",
    )
    ex = spark.createDataFrame(
        [("2024-02-01", "hos-a"), ("2024-01-31", "hos-a"), ("bad", "hos-a"), (None, "hos-a"), ("2024-03-01", "hos-b")],
        "ModifiedDate string, datasource string",
    )
    kept = sorted(str(r[0]) for r in read_incremental(ex, log, "hos-a", "dbo.transactions", "ModifiedDate").collect())
    assert kept == ["2024-02-01", "None", "bad"]
    none = read_incremental(ex, log.limit(0), "hos-b", "dbo.transactions", "ModifiedDate").count()
    assert none == 1


def test_log_rows_number_after_highest_id(spark):
    log = spark.createDataFrame([(7, "hos-a", "dbo.x", 1, None, None)], specs.LOAD_LOG_DDL)
    loads = spark.createDataFrame([("hos-b", "dbo.b", 3, "ModifiedDate"), ("hos-a", "dbo.z", 2, None)], "data_source string, tablename string, rows_copied bigint, watermarkcolumnname string")
    rows = sorted((r.id, r.data_source, r.tablename) for r in log_rows(log, loads, F.current_timestamp()).collect())
    assert rows == [(8, "hos-a", "dbo.z"), (9, "hos-b", "dbo.b")]


def test_contract_counts_each_rule(spark):
    df = spark.createDataFrame(
        [("1", "x" * 51, "2024-01-01", "hos-a"), ("1", None, "2024-13-01", "hos-a"), ("2", "ok", " 2024-01-02 ", "hos-a")],
        "Id string, Name string, Day string, datasource string",
    )
    rules = [ColumnRule("Id"), ColumnRule("Name"), ColumnRule("Day", "date")]
    got = {(r.rule, r.column_name): r.violations for r in check_contract(df, "t", rules, ["datasource"], ["datasource"]).collect()}
    assert got[("not_null", "Name")] == 1 and got[("max_length", "Name")] == 1
    assert got[("type", "Day")] == 1 and got[("primary_key", "Id")] == 2 and got[("not_null", "Id")] == 0


def test_exact_duplicates_with_nested_and_nulls(spark):
    df = spark.createDataFrame([(1, None, [1, 2]), (1, None, [1, 2]), (1, "a", None)], "a int, b string, c array<int>")
    r = exact_duplicates(df).collect()[0]
    assert (r.total_rows, r.distinct_rows, r.surplus_rows) == (3, 2, 1)


def test_publish_swaps_versions_atomically(spark):
    wh = Warehouse.fresh(spark, "test-publish")
    first = wh.publish("gold", "t", spark.range(3))
    assert first.count() == 3
    second = wh.publish("gold", "t", wh.read("gold", "t").union(spark.range(3, 5)))
    assert second.count() == 5
    kept = wh.publish_unless_empty("gold", "t", spark.range(0))
    assert kept.count() == 5


def test_evolving_schema_adds_and_keeps_columns(spark):
    wh = Warehouse.fresh(spark, "test-evolve")
    wh.publish_evolving("bronze", "claims", spark.createDataFrame([("1", "a")], "ClaimID string, Old string"))
    out = wh.publish_evolving("bronze", "claims", spark.createDataFrame([("2", "n")], "ClaimID string, New string"))
    assert set(out.columns) == {"ClaimID", "Old", "New"}
    assert out.collect()[0].Old is None


def test_csv_glob_with_reordered_headers_raises(spark, tmp_path):
    from carestar.sources.io import read_csv

    # two small CSV files made up for the test, same columns in different order
    (tmp_path / "a.csv").write_text("ClaimID,PatientID\nC1,P1\n")
    (tmp_path / "b.csv").write_text("PatientID,ClaimID\nP2,C2\n")
    good = read_csv(spark, str(tmp_path / "a.csv"))
    assert good.columns == ["ClaimID", "PatientID"] and good.count() == 1
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "*.csv")).collect()


def test_view_helper_exposes_frame_to_sql(spark):
    from carestar.sources.io import as_view

    as_view(spark.range(4), "carestar_test_view")
    assert spark.sql("SELECT COUNT(*) AS n FROM carestar_test_view").collect()[0].n == 4
