"""The whole warehouse run: per-extract runs in order, and a rerun changes nothing."""

from __future__ import annotations

from collections import Counter

from carestar.plans import warehouse
from carestar.sources.io import read_source
from carestar.sources.warehouse import Warehouse

FEEDS = (
    "emr_patients_a", "emr_patients_b", "emr_encounters", "emr_transactions", "emr_providers",
    "emr_departments", "cpt_feed", "icd_nodes", "npi_search", "npi_details", "claim_files", "load_logs",
)
SILVER = ("patients", "encounters", "transactions", "providers", "departments", "cptcodes", "icd_codes", "npi_extract")


def snapshot(wh: Warehouse) -> dict:
    out = {}
    for t in SILVER:
        out[("silver", t)] = Counter(map(tuple, wh.read("silver", t).collect()))
    for t in warehouse.GOLD_TABLES:
        df = wh.read("gold", t)
        cols = [c for c in df.columns if c != "refreshed_at"]
        out[("gold", t)] = Counter(map(tuple, df.select(*cols).collect()))
    out[("audit", "load_logs")] = Counter(map(tuple, wh.read("audit", "load_logs").collect()))
    return out


def test_rerun_leaves_tables_unchanged(spark, sf001):
    feeds = {name: read_source(spark, sf001, name) for name in FEEDS}
    wh = Warehouse.fresh(spark, "test-warehouse")
    counts = {r.table_name: r.row_count for r in warehouse.build(wh, feeds, "NV", "Eldale").collect()}
    first = snapshot(wh)
    assert counts["fact_transactions"] == sum(first[("gold", "fact_transactions")].values()) > 0
    log_before = sum(feeds["load_logs"].groupBy().count().collect()[0])
    assert sum(first[("audit", "load_logs")].values()) > log_before
    warehouse.build(wh, feeds, "NV", "Eldale")
    assert snapshot(wh) == first
