"""Runs of the warehouse: one extract applied to what earlier runs stored, or all in order.

A run lands its own extract only, builds silver from the bronze copies and replaces the gold
tables that these feed. Silver entities do not depend on each other, so their loads are submitted
concurrently (as are the gold tables); Spark runs the jobs side by side on the cluster. Every
step is restartable (extracts already applied are skipped, loads already logged are not logged
again), so running the same extract twice leaves every table as it was, apart from refresh stamps.
"""

from __future__ import annotations

import datetime as dt
import functools
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import utc_midnight
from carestar.operators.audit import log_rows
from carestar.plans import bronze, gold, silver, specs
from carestar.sources.warehouse import Warehouse

GOLD_TABLES = (
    "dim_patient", "dim_provider", "dim_department", "dim_cpt_code", "dim_icd", "dim_npi", "fact_transactions",
)


HISTORIES = {"patients": "patients", "encounters": "encounters", "transactions": "transactions", "cptcodes": "cpt_codes"}


def _log_new_loads(wh: Warehouse, loads: DataFrame, as_of) -> None:
    """Append one log row per hospital load of the run, unless the run logged it already."""
    log = wh.read("audit", "load_logs")
    seen = log.where(F.col("loaddate") == as_of).select("data_source", "tablename")
    fresh = loads.join(seen, ["data_source", "tablename"], "left_anti")
    if not fresh.isEmpty():
        wh.append("audit", "load_logs", log_rows(log, fresh, as_of))


def prepare(wh: Warehouse, log: DataFrame) -> None:
    """Create what is absent: namespaces, empty silver tables and the load log with its first rows."""
    wh.ensure_all_schemas()
    for ddl, spec, name in (
        (specs.PATIENTS_DDL, specs.PATIENTS_HISTORY, "patients"),
        (specs.ENCOUNTERS_DDL, specs.ENCOUNTERS_HISTORY, "encounters"),
        (specs.TRANSACTIONS_DDL, specs.TRANSACTIONS_HISTORY, "transactions"),
        (specs.CPT_DDL, specs.CPT_HISTORY, "cptcodes"),
        (specs.NPI_DDL, specs.NPI_HISTORY, "npi_extract"),
    ):
        silver.history_table(wh, name, ddl, spec)
    if not wh.exists("audit", "load_logs"):
        wh.publish("audit", "load_logs", log)


def _stored(wh: Warehouse) -> DataFrame:
    """Rows and closed rows of the history tables."""
    counts = [
        wh.read("silver", table).agg(F.count("*").alias("rows"), F.count_if(~F.col("is_current")).alias("closed")).select(F.lit(name).alias("table_name"), "rows", "closed")
        for table, name in HISTORIES.items()
    ]
    return reduce(DataFrame.union, counts)


def update(wh: Warehouse, feeds: dict[str, DataFrame], day: dt.date) -> DataFrame:
    """Apply one extract of the hospitals and of the procedure codes to a standing warehouse.

    Only its rows are read. Older closed versions are not written again, and an extract applied
    before changes nothing. Returns, per history table, rows_before, inserted, closed (versions
    that were current) and rows_after. An extract older than the newest applied one needs those
    that followed it as well: see :func:`carestar.plans.silver.load_history`.
    """
    stamp = utc_midnight(F.lit(day).cast("date"))
    before = {r.table_name: r for r in _stored(wh).collect()}
    copies, loads = bronze.land_extract(wh, feeds, day)
    _log_new_loads(wh, loads, stamp)
    codes = bronze.land_cpt_codes(wh, feeds["cpt_feed"].where(F.col("extract_date") == F.lit(day)))
    t = concurrently(
        {
            "patients": lambda: silver.silver_patients(wh, copies["emr_patients_a"], copies["emr_patients_b"]),
            "encounters": lambda: silver.silver_encounters(wh, copies["emr_encounters"]),
            "transactions": lambda: silver.silver_transactions(wh, copies["emr_transactions"]),
            "providers": lambda: silver.silver_providers(wh, copies["emr_providers"]),
            "departments": lambda: silver.silver_departments(wh, copies["emr_departments"]),
            "cpt": lambda: silver.silver_cpt_codes(wh, codes),
        }
    )
    publish = functools.partial(gold.publish_gold, wh)
    concurrently(
        {
            "dim_patient": lambda: publish("dim_patient", gold.dim_patient(t["patients"])),
            "dim_provider": lambda: publish("dim_provider", gold.dim_provider(t["providers"])),
            "dim_department": lambda: publish("dim_department", gold.dim_department(t["departments"])),
            "dim_cpt_code": lambda: publish("dim_cpt_code", gold.dim_cpt_code(t["cpt"], stamp)),
            "fact_transactions": lambda: publish("fact_transactions", gold.fact_transactions(t["transactions"], stamp)),
        }
    )
    changes = [(name, r.rows, r.closed) for name, r in before.items()]
    earlier = wh.spark.createDataFrame(changes, "table_name string, rows_before long, closed_before long")
    return _stored(wh).join(earlier, "table_name").select(
        "table_name", "rows_before", (F.col("rows") - F.col("rows_before")).alias("inserted"),
        (F.col("closed") - F.col("closed_before")).alias("closed"), F.col("rows").alias("rows_after"),
    )


def update_code_sets(wh: Warehouse, feeds: dict[str, DataFrame], day: dt.date, state: str, city: str) -> None:
    """Apply one release of the diagnosis codes and one registry extract, where there are any."""
    stamp = utc_midnight(F.lit(day).cast("date"))
    nodes, hits = (feeds[name].where(F.col("extract_date") == F.lit(day)) for name in ("icd_nodes", "npi_search"))
    codes = wh.read("silver", "icd_codes") if wh.exists("silver", "icd_codes") else None
    if codes is None or not nodes.isEmpty():
        codes = silver.silver_icd_codes(wh, bronze.land_icd_codes(wh, nodes))
    records = wh.read("silver", "npi_extract")
    if not hits.isEmpty():
        found = bronze.land_npi_extract(wh, hits, feeds["npi_details"], state, city, day, day)
        found = found.where(F.col("refreshed_at") == F.lit(day)).withColumn("extract_date", F.lit(day))
        records = silver.silver_npi_extract(wh, found)
    gold.publish_gold(wh, "dim_icd", gold.dim_icd(codes, stamp))
    gold.publish_gold(wh, "dim_npi", gold.dim_npi(records, stamp))


def concurrently(steps: dict, workers: int = 4) -> dict:
    """Run independent steps (each submits its own Spark jobs) from a few threads."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def build(wh: Warehouse, feeds: dict[str, DataFrame], state: str, city: str) -> DataFrame:
    """Run every extract in ascending order; return the gold row counts after the last one."""
    prepare(wh, feeds["load_logs"])
    dated = [name for name, feed in feeds.items() if "extract_date" in feed.columns]
    days = sorted({day for name in dated for day in silver.extract_dates(feeds[name])})
    for day in days:
        bronze.land_claims(wh, feeds["claim_files"])
        update(wh, feeds, day)
        update_code_sets(wh, feeds, day, state, city)
    return gold_counts(wh)


def gold_counts(wh: Warehouse) -> DataFrame:
    """Row count of every gold table."""
    parts = [
        wh.read("gold", t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
