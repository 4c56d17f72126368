"""A daily run on a standing warehouse, corrected extracts, and claims from CSV files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from carestar.plans import bronze, silver, warehouse
from carestar.sources import parts
from carestar.sources.io import read_source
from carestar.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder.removeprefix("file:")) for f in names if f.endswith(".parquet")}


def test_update_equals_whole_load_and_leaves_closed_versions(spark, sf001):
    feeds = {name: read_source(spark, sf001, name) for name in (*bronze.HOSPITAL_FEEDS, "cpt_feed", "load_logs")}
    days = silver.extract_dates(feeds["emr_transactions"])
    wh = Warehouse.fresh(spark, "test-daily")
    warehouse.prepare(wh, feeds["load_logs"])
    for day in days[:-1]:
        warehouse.update(wh, feeds, day)
    stored = files(wh.path("silver", "transactions__parts"))
    counts = {r.table_name: r for r in warehouse.update(wh, feeds, days[-1]).collect()}
    assert stored.items() <= files(wh.path("silver", "transactions__parts")).items()
    assert all(r.rows_before + r.inserted == r.rows_after for r in counts.values())
    assert counts["transactions"].inserted > 0 and counts["transactions"].closed > 0
    whole = silver.silver_transactions(Warehouse.fresh(spark, "test-daily-whole"), feeds["emr_transactions"])
    assert rows(wh.read("silver", "transactions")) == rows(whole)


def test_an_extract_stores_only_what_it_changes(spark, monkeypatch):
    monkeypatch.setattr(parts, "PARTS_PER_WHOLE", 3)
    # made-up procedure codes: all come every day, and one more has its new text each day
    days = [dt.date(2024, 1, 1 + n) for n in range(5)]
    codes = spark.createDataFrame(
        [(f"c{i}" if i else None, "x", "new" if 0 < i <= n else "old", "s", day) for n, day in enumerate(days) for i in range(10)],
        "cpt_codes string, procedure_code_category string, procedure_code_descriptions string, code_status string, extract_date date",
    )
    wh = Warehouse.fresh(spark, "test-changes")
    table = silver.silver_cpt_codes(wh, codes)
    stored = {r.part: r["count"] for r in wh.read("silver", "cptcodes__parts").groupBy("part").count().collect()}
    names = silver.history_table(wh, "cptcodes", silver.specs.CPT_DDL, silver.specs.CPT_HISTORY).parts()
    assert [stored[name] for name in names] == [10, 2, 2, 11, 2]
    versions = {(r.cpt_codes, r.procedure_code_descriptions, r.audit_insertdate.day, r.audit_modifieddate.day, r.is_current) for r in table.collect()}
    assert table.count() == 14 and versions == {
        *((f"c{i}", "old", 1, i + 1, False) for i in range(1, 5)),
        *((f"c{i}", "new", i + 1, i + 1, True) for i in range(1, 5)),
        *((f"c{i}" if i else None, "old", 1, 1, True) for i in (0, *range(5, 10))),
    }
    late = Warehouse.fresh(spark, "test-changes-late")
    silver.silver_cpt_codes(late, codes.where(F.col("extract_date") != F.lit(days[3])))
    assert rows(silver.silver_cpt_codes(late, codes)) == rows(table)


def test_corrected_extract_of_the_same_size_is_applied(spark, sf001):
    codes = bronze.cpt_bronze(read_source(spark, sf001, "cpt_feed"))
    day = silver.extract_dates(codes)[1]
    wrong = codes.withColumn("code_status", F.when(F.col("extract_date") == F.lit(day), "wrong").otherwise(F.col("code_status")))
    wh = Warehouse.fresh(spark, "test-corrected")
    silver.silver_cpt_codes(wh, wrong)
    assert rows(silver.silver_cpt_codes(wh, codes)) == rows(silver.silver_cpt_codes(Warehouse.fresh(spark, "test-right"), codes))


def test_claims_from_csv_files_with_other_columns(spark, tmp_path):
    # made-up claims with values that are hard to write as CSV
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "hospital1 a+b.csv").write_text('Claim ID,Payor\n"1,""x""\\","two\nlines"\n  2 ,NULL\n')
    (tmp_path / "hospital2%20.csv").write_text('Payor,Claim ID,New\n"",é,n\n')
    found = bronze.land_claims_csv(Warehouse.fresh(spark, "test-csv"), str(tmp_path))
    assert {(r.source_file, r.Claim_ID, r.Payor, r.New, r.datasource) for r in found.collect()} == {
        ("in/hospital1 a+b.csv", '1,"x"\\', "two\nlines", None, "hosa"),
        ("in/hospital1 a+b.csv", "  2 ", "NULL", None, "hosa"),
        ("hospital2%20.csv", "é", None, "n", "hosb"),
    }
