"""Runnable jobs: each takes a Spark session and the folder of landed source tables.

Every job reads the landed tables it needs (``<source_dir>/<table>.parquet``), runs the
warehouse steps in a fresh warehouse under the session's shared work folder, and returns
its result as a DataFrame. Jobs that publish tables return the rows read back from the
published table. Run-time stamps default to midnight UTC of the newest extract in the
input, so that a rerun over the same input gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.columns import utc_midnight
from carestar.operators import audit, hierarchy, quality
from carestar.plans import bronze, contracts, gold, matching, payments, reports, research, silver, specs, totals
from carestar.sources.io import read_source
from carestar.sources.warehouse import Warehouse

# Registry search used by the registry landing job (a state and a city).
REGISTRY_STATE = "NV"
REGISTRY_CITY = "Eldale"


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def _latest(df: DataFrame, column: str = "extract_date") -> dt.date:
    dates = silver.extract_dates(df, column)
    return dates[-1] if dates else dt.date(1970, 1, 1)


def _run_stamp(day: dt.date) -> Column:
    return utc_midnight(F.lit(day).cast("date"))


# ------------------------------------------------------------------ silver building blocks


def build_silver_patients(spark, source_dir, wh) -> DataFrame:
    """Silver patient history from both hospitals' extracts, in ``wh``."""
    return silver.silver_patients(
        wh, _src(spark, source_dir, "emr_patients_a"), _src(spark, source_dir, "emr_patients_b")
    )


def build_silver_encounters(spark, source_dir, wh) -> DataFrame:
    """Silver encounter history, in ``wh``."""
    return silver.silver_encounters(wh, _src(spark, source_dir, "emr_encounters"))


def build_silver_transactions(spark, source_dir, wh) -> DataFrame:
    """Silver transaction history, in ``wh``."""
    return silver.silver_transactions(wh, _src(spark, source_dir, "emr_transactions"))


def build_silver_providers(spark, source_dir, wh) -> DataFrame:
    """Silver providers (full refresh), in ``wh``."""
    return silver.silver_providers(wh, _src(spark, source_dir, "emr_providers"))


def build_silver_departments(spark, source_dir, wh) -> DataFrame:
    """Silver departments (full refresh), in ``wh``."""
    return silver.silver_departments(wh, _src(spark, source_dir, "emr_departments"))


def build_silver_cpt(spark, source_dir, wh) -> DataFrame:
    """Silver procedure code history, in ``wh``."""
    return silver.silver_cpt_codes(wh, bronze.cpt_bronze(_src(spark, source_dir, "cpt_feed")))


def build_silver_icd(spark, source_dir, wh) -> DataFrame:
    """Silver diagnosis codes (in-place upserts per release), in ``wh``."""
    leaves = bronze.icd_leaf_rows(_src(spark, source_dir, "icd_nodes"))
    return silver.silver_icd_codes(wh, leaves)


def build_silver_npi(spark, source_dir, wh, state=REGISTRY_STATE, city=REGISTRY_CITY) -> DataFrame:
    """Silver registry record history for one state and city, in ``wh``."""
    rows = bronze.npi_rows_all_extracts(
        _src(spark, source_dir, "npi_search"), _src(spark, source_dir, "npi_details"), state, city
    )
    return silver.silver_npi_extract(wh, rows)


# ------------------------------------------------------------------ gold building blocks


def build_fact(spark, source_dir, wh) -> DataFrame:
    """Gold transaction fact, stamped with the newest extract's midnight, in ``wh``."""
    tx = _src(spark, source_dir, "emr_transactions")
    stamp = _run_stamp(_latest(tx))
    table = silver.silver_transactions(wh, tx)
    return gold.publish_gold(wh, "fact_transactions", gold.fact_transactions(table, stamp))


def build_dim_patient(spark, source_dir, wh) -> DataFrame:
    """Gold patient dimension, in ``wh``."""
    return gold.publish_gold(wh, "dim_patient", gold.dim_patient(build_silver_patients(spark, source_dir, wh)))


def build_dim_provider(spark, source_dir, wh) -> DataFrame:
    """Gold provider dimension, in ``wh``."""
    return gold.publish_gold(wh, "dim_provider", gold.dim_provider(build_silver_providers(spark, source_dir, wh)))


def build_dim_department(spark, source_dir, wh) -> DataFrame:
    """Gold department dimension, in ``wh``."""
    return gold.publish_gold(
        wh, "dim_department", gold.dim_department(build_silver_departments(spark, source_dir, wh))
    )


def build_dim_cpt_code(spark, source_dir, wh) -> DataFrame:
    """Gold procedure code dimension, in ``wh``."""
    feed = _src(spark, source_dir, "cpt_feed")
    stamp = _run_stamp(_latest(feed))
    return gold.publish_gold(wh, "dim_cpt_code", gold.dim_cpt_code(build_silver_cpt(spark, source_dir, wh), stamp))


def build_dim_icd(spark, source_dir, wh) -> DataFrame:
    """Gold diagnosis code dimension, in ``wh``."""
    nodes = _src(spark, source_dir, "icd_nodes")
    stamp = _run_stamp(_latest(nodes))
    return gold.publish_gold(wh, "dim_icd", gold.dim_icd(build_silver_icd(spark, source_dir, wh), stamp))


def build_dim_npi(spark, source_dir, wh) -> DataFrame:
    """Gold registry dimension, in ``wh``."""
    search = _src(spark, source_dir, "npi_search")
    stamp = _run_stamp(_latest(search))
    return gold.publish_gold(wh, "dim_npi", gold.dim_npi(build_silver_npi(spark, source_dir, wh), stamp))


# ------------------------------------------------------------------ jobs: landing


def land_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim file rows as bronze, tagged by sending hospital, headers normalised."""
    wh = Warehouse.fresh(spark, "land-claims")
    return bronze.land_claims(wh, _src(spark, source_dir, "claim_files"))


def land_cpt_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedure code feed as bronze with lower-case, underscored headers."""
    wh = Warehouse.fresh(spark, "land-cpt")
    return bronze.land_cpt_codes(wh, _src(spark, source_dir, "cpt_feed"))


def land_icd_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf codes of every release of the diagnosis code tree."""
    wh = Warehouse.fresh(spark, "land-icd")
    return bronze.land_icd_codes(wh, _src(spark, source_dir, "icd_nodes"))


def land_npi_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows of the newest extract for the configured state and city."""
    wh = Warehouse.fresh(spark, "land-npi")
    search = _src(spark, source_dir, "npi_search")
    details = _src(spark, source_dir, "npi_details")
    day = _latest(search)
    return bronze.land_npi_extract(wh, search, details, REGISTRY_STATE, REGISTRY_CITY, day, day)


def land_hospital_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze copies of every hospital extract, one load log row per group."""
    wh = Warehouse.fresh(spark, "land-hospital")
    tx = _src(spark, source_dir, "emr_transactions")
    return bronze.land_hospital_extracts(
        wh,
        _src(spark, source_dir, "emr_patients_a"),
        _src(spark, source_dir, "emr_patients_b"),
        _src(spark, source_dir, "emr_encounters"),
        tx,
        _src(spark, source_dir, "emr_providers"),
        _src(spark, source_dir, "emr_departments"),
        _run_stamp(_latest(tx)),
        _src(spark, source_dir, "load_logs"),
    )


# ------------------------------------------------------------------ jobs: silver


def silver_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient history of both hospitals: conformed, flagged, type 2."""
    return build_silver_patients(spark, source_dir, Warehouse.fresh(spark, "silver-patients"))


def silver_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter history of both hospitals: conformed, flagged, type 2."""
    return build_silver_encounters(spark, source_dir, Warehouse.fresh(spark, "silver-encounters"))


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing line history of both hospitals: conformed, flagged, type 2."""
    return build_silver_transactions(spark, source_dir, Warehouse.fresh(spark, "silver-transactions"))


def silver_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider table refreshed whole, 64-bit registry numbers, flagged."""
    return build_silver_providers(spark, source_dir, Warehouse.fresh(spark, "silver-providers"))


def silver_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department table refreshed whole, hospital-scoped keys, flagged."""
    return build_silver_departments(spark, source_dir, Warehouse.fresh(spark, "silver-departments"))


def silver_cpt_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedure code history across monthly extracts."""
    return build_silver_cpt(spark, source_dir, Warehouse.fresh(spark, "silver-cpt"))


def silver_icd_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per diagnosis code, descriptions updated in place per release."""
    return build_silver_icd(spark, source_dir, Warehouse.fresh(spark, "silver-icd"))


def silver_npi_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry record history with date stamps."""
    return build_silver_npi(spark, source_dir, Warehouse.fresh(spark, "silver-npi"))


def unified_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both hospitals' patient rows on the common model, without history."""
    return specs.conform_patients(
        _src(spark, source_dir, "emr_patients_a"), _src(spark, source_dir, "emr_patients_b")
    )


# ------------------------------------------------------------------ jobs: gold


def gold_dim_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current, clean patients of both hospitals."""
    return build_dim_patient(spark, source_dir, Warehouse.fresh(spark, "gold-patient"))


def gold_dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean providers with hospital-scoped department keys."""
    return build_dim_provider(spark, source_dir, Warehouse.fresh(spark, "gold-provider"))


def gold_dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clean departments."""
    return build_dim_department(spark, source_dir, Warehouse.fresh(spark, "gold-department"))


def gold_dim_cpt_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current, clean procedure codes with a refresh stamp."""
    return build_dim_cpt_code(spark, source_dir, Warehouse.fresh(spark, "gold-cpt"))


def gold_dim_icd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct current diagnosis codes with a refresh stamp."""
    return build_dim_icd(spark, source_dir, Warehouse.fresh(spark, "gold-icd"))


def gold_dim_npi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current registry records with a refresh stamp."""
    return build_dim_npi(spark, source_dir, Warehouse.fresh(spark, "gold-npi"))


def gold_fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current, clean billing lines with computed patient, provider and department keys."""
    return build_fact(spark, source_dir, Warehouse.fresh(spark, "gold-fact"))


# ------------------------------------------------------------------ jobs: history reports


def patient_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored versions per patient key, most first."""
    table = build_silver_patients(spark, source_dir, Warehouse.fresh(spark, "patient-versions"))
    return reports.patient_version_counts(table)


def encounter_patient_id_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL patient ids per source encounter id and hospital, most first."""
    table = build_silver_encounters(spark, source_dir, Warehouse.fresh(spark, "encounter-ids"))
    return reports.encounter_patient_id_counts(table)


# ------------------------------------------------------------------ jobs: load log


def log_loads(spark: SparkSession, source_dir: str, extract: dt.date | None = None) -> DataFrame:
    """The load log after landing an extract (default: the newest), with a row per hospital load."""
    wh = Warehouse.fresh(spark, "log-loads")
    feeds = {name: _src(spark, source_dir, name) for name in bronze.HOSPITAL_FEEDS}
    day = extract or _latest(feeds["emr_transactions"])
    log = wh.publish("audit", "load_logs", _src(spark, source_dir, "load_logs"))
    _, loads = bronze.land_extract(wh, feeds, day)
    return wh.append("audit", "load_logs", audit.log_rows(log, loads, _run_stamp(day)))


def last_load_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last successful load time and load count per source and table."""
    return audit.last_watermarks(_src(spark, source_dir, "load_logs"))


def incremental_extract(spark: SparkSession, source_dir: str, hospital: str = "hos-a") -> DataFrame:
    """Transaction extract rows of one hospital that are new since its last logged load."""
    return audit.read_incremental(
        _src(spark, source_dir, "emr_transactions"),
        _src(spark, source_dir, "load_logs"),
        hospital,
        "dbo.transactions",
        "ModifiedDate",
    )


# ------------------------------------------------------------------ jobs: source quality


def check_source_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the hospitals' declared source tables, per table, hospital, rule and column."""
    return contracts.check_all(
        {
            "patients": [
                (_src(spark, source_dir, "emr_patients_a").withColumn("datasource", F.lit("hos-a")), "a"),
                (_src(spark, source_dir, "emr_patients_b").withColumn("datasource", F.lit("hos-b")), "b"),
            ],
            "encounters": [(_src(spark, source_dir, "emr_encounters"), None)],
            "transactions": [(_src(spark, source_dir, "emr_transactions"), None)],
            "providers": [(_src(spark, source_dir, "emr_providers"), None)],
            "departments": [(_src(spark, source_dir, "emr_departments"), None)],
        }
    )


LANDED_TABLES = (
    "emr_patients_a", "emr_patients_b", "emr_encounters", "emr_transactions", "emr_providers",
    "emr_departments", "cpt_feed", "icd_nodes", "npi_search", "npi_details", "claim_files",
    "load_logs",
)


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, distinct and surplus rows of every landed table."""
    parts = [
        quality.exact_duplicates(_src(spark, source_dir, t)).select(F.lit(t).alias("table_name"), "*")
        for t in LANDED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source ids delivered twice in one extract with differing values."""
    return reports.conflicting_duplicate_keys(
        {
            "emr_patients_a": (_src(spark, source_dir, "emr_patients_a"), "PatientID", F.lit("hos-a")),
            "emr_patients_b": (_src(spark, source_dir, "emr_patients_b"), "ID", F.lit("hos-b")),
            "emr_encounters": (_src(spark, source_dir, "emr_encounters"), "EncounterID", F.col("datasource")),
            "emr_transactions": (_src(spark, source_dir, "emr_transactions"), "TransactionID", F.col("datasource")),
        }
    )


def late_arriving_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions first delivered in a later extract than their insert date calls for."""
    tx = _src(spark, source_dir, "emr_transactions")
    return reports.late_arriving(tx, silver.extract_dates(tx))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current and quarantined rows per silver entity and hospital after a full load."""
    from carestar.plans.warehouse import concurrently

    wh = Warehouse.fresh(spark, "quarantine-summary")
    wh.ensure_all_schemas()
    tables = concurrently(
        {
            "patients": lambda: build_silver_patients(spark, source_dir, wh),
            "encounters": lambda: build_silver_encounters(spark, source_dir, wh),
            "transactions": lambda: build_silver_transactions(spark, source_dir, wh),
            "providers": lambda: build_silver_providers(spark, source_dir, wh),
            "departments": lambda: build_silver_departments(spark, source_dir, wh),
            "cpt_codes": lambda: build_silver_cpt(spark, source_dir, wh),
        }
    )
    return reports.quarantine_summary(tables)


def transaction_quarantine_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current quarantined transaction with every rule it breaks."""
    wh = Warehouse.fresh(spark, "quarantine-reasons")
    tx = _src(spark, source_dir, "emr_transactions")
    table = silver.silver_transactions(wh, tx)
    rules = specs.conform_transactions_with_rules(tx)
    return reports.transaction_quarantine_reasons(table, rules, utc_midnight(F.col("extract_date")))


# ------------------------------------------------------------------ jobs: history views


def _before_newest(df: DataFrame) -> Column:
    """The instant just before the newest extract was applied (midnight UTC minus 1 second)."""
    newest = _latest(df)
    return F.timestamp_seconds(F.lit((newest - dt.date(1970, 1, 1)).days * 86400 - 1))


def patient_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns changed by each new patient version."""
    table = build_silver_patients(spark, source_dir, Warehouse.fresh(spark, "patient-changes"))
    return reports.patient_change_history(table)


def patients_as_of(spark: SparkSession, source_dir: str, instant: Column | None = None) -> DataFrame:
    """Patient rows in force at ``instant`` (default: just before the newest extract)."""
    a = _src(spark, source_dir, "emr_patients_a")
    table = build_silver_patients(spark, source_dir, Warehouse.fresh(spark, "patients-as-of"))
    t = instant if instant is not None else _before_newest(a.select("extract_date").unionByName(
        _src(spark, source_dir, "emr_patients_b").select("extract_date")))
    rows = reports.in_force(table, t, "inserted_date", "modified_date", "is_current")
    return rows.drop("inserted_date", "modified_date", "is_current")


def transactions_as_of(spark: SparkSession, source_dir: str, instant: Column | None = None) -> DataFrame:
    """Clean billing lines in force at ``instant`` (default: just before the newest extract)."""
    tx = _src(spark, source_dir, "emr_transactions")
    table = build_silver_transactions(spark, source_dir, Warehouse.fresh(spark, "transactions-as-of"))
    t = instant if instant is not None else _before_newest(tx)
    rows = reports.in_force(table, t, "audit_insertdate", "audit_modifieddate", "is_current")
    return rows.where(~F.col("is_quarantined")).select(
        "TransactionID", "datasource", "ServiceDate", "PaidDate", "Amount", "PaidAmount"
    )


def receivables_aging(spark: SparkSession, source_dir: str, day: dt.date | None = None) -> DataFrame:
    """Open balances by age bucket as of a day (default: the day before the newest extract)."""
    tx = _src(spark, source_dir, "emr_transactions")
    d = day or (_latest(tx) - dt.timedelta(days=1))
    table = build_silver_transactions(spark, source_dir, Warehouse.fresh(spark, "aging"))
    end = F.timestamp_seconds(F.lit((d - dt.date(1970, 1, 1)).days * 86400 + 86399) ) + F.expr("INTERVAL '0.999999' SECOND")
    rows = reports.in_force(table, end, "audit_insertdate", "audit_modifieddate", "is_current")
    return reports.receivables_aging(rows.where(~F.col("is_quarantined")), d)


# ------------------------------------------------------------------ jobs: code sets


def cpt_code_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes added, removed or revised between consecutive procedure code extracts."""
    feed = bronze.cpt_bronze(_src(spark, source_dir, "cpt_feed"))
    per = (
        feed.where(F.col("cpt_codes").isNotNull())
        .groupBy("extract_date", F.trim(F.col("cpt_codes")).alias("cpt_code"))
        .agg(F.max("procedure_code_descriptions").alias("description"))
    )
    return reports.code_changes(per, silver.extract_dates(feed), "cpt_code", "description", "revised")


def icd_release_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf codes added, removed or retitled between consecutive diagnosis tree releases."""
    nodes = _src(spark, source_dir, "icd_nodes")
    leaves = bronze.icd_leaf_rows(nodes)
    per = leaves.groupBy("extract_date", "icd_code").agg(F.max("code_description").alias("description"))
    return reports.code_changes(per, silver.extract_dates(nodes), "icd_code", "description", "retitled")


def icd_code_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every diagnosis leaf with its chain of ancestor codes below the root."""
    return hierarchy.leaf_paths(_src(spark, source_dir, "icd_nodes")).select(
        "extract_date", "url", "icd_code", "path", F.col("depth").cast("int").alias("depth"), "chapter_code"
    )


def charges_by_icd_chapter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed charges rolled up to diagnosis chapters of the newest release."""
    nodes = _src(spark, source_dir, "icd_nodes")
    newest = _latest(nodes)
    paths = hierarchy.leaf_paths(nodes.where(F.col("extract_date") == F.lit(newest)))
    chapters = paths.select("icd_code", "chapter_code").distinct()
    fact = build_fact(spark, source_dir, Warehouse.fresh(spark, "icd-chapters"))
    matched = fact.join(chapters, fact["ICDCode"] == chapters["icd_code"], "left")
    return matched.groupBy("chapter_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Amount").alias("charges")
    )


# ------------------------------------------------------------------ jobs: claims


def _tagged_claims(spark, source_dir) -> DataFrame:
    return bronze.tag_claims(_src(spark, source_dir, "claim_files"))


def claim_resubmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims submitted more than once and whether their status changed."""
    return reports.claim_resubmissions(_tagged_claims(spark, source_dir))


def claim_denial_rate_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denial rate per hospital and payer over the latest row of each claim."""
    latest = reports.latest_claims(_tagged_claims(spark, source_dir), [F.col("source_file")])
    return reports.claim_denial_rate(latest)


def payer_denial_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly denial rate per payer and its change, over the latest row of each claim."""
    latest = reports.latest_claims(_tagged_claims(spark, source_dir), [F.col("source_file")])
    return reports.payer_denial_trend(latest)


def encounter_billing_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits that were never billed or never claimed."""
    wh = Warehouse.fresh(spark, "billing-gaps")
    encounters = build_silver_encounters(spark, source_dir, wh)
    lines = build_silver_transactions(spark, source_dir, wh)
    return reports.encounter_billing_gaps(encounters, lines, _tagged_claims(spark, source_dir))


def possible_duplicate_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services that seem to be billed twice under different transaction ids."""
    return reports.possible_duplicate_charges(build_fact(spark, source_dir, Warehouse.fresh(spark, "duplicate-charges")))


def claims_transactions_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each claim's amount against the charges of its current clean lines."""
    from carestar.functions.columns import parse_decimal

    latest = reports.latest_claims(_tagged_claims(spark, source_dir), [parse_decimal("ClaimAmount")])
    fact = build_fact(spark, source_dir, Warehouse.fresh(spark, "claims-reconciliation"))
    return reports.claims_reconciliation(latest, fact)


# ------------------------------------------------------------------ jobs: reports over the star


def _current_clean(table: DataFrame) -> DataFrame:
    return table.where(F.col("is_current") & ~F.col("is_quarantined"))


def _fact_and(spark, source_dir, purpose, dim_builder) -> tuple[DataFrame, DataFrame]:
    """The fact and one dimension, built side by side as concurrent Spark jobs."""
    from carestar.plans.warehouse import concurrently

    wh = Warehouse.fresh(spark, purpose)
    wh.ensure_all_schemas()
    built = concurrently(
        {"fact": lambda: build_fact(spark, source_dir, wh), "dim": lambda: dim_builder(spark, source_dir, wh)}
    )
    return built["fact"], built["dim"]


def revenue_by_department_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges and payments per department and service month."""
    return reports.revenue_by_department_month(*_fact_and(spark, source_dir, "revenue", build_dim_department))


def payer_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of charges by line of business and hospital."""
    table = build_silver_transactions(spark, source_dir, Warehouse.fresh(spark, "payer-mix"))
    return reports.payer_mix(_current_clean(table))


def collection_rate_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid versus charged per payer."""
    table = build_silver_transactions(spark, source_dir, Warehouse.fresh(spark, "collection-rate"))
    return reports.collection_rate_by_payor(_current_clean(table))


def top_procedures_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten procedures with the highest charges per department."""
    return reports.top_procedures_per_department(*_fact_and(spark, source_dir, "top-procedures", build_dim_cpt_code))


def diagnosis_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing lines and patients per diagnosis code."""
    return reports.diagnosis_frequency(*_fact_and(spark, source_dir, "diagnosis-frequency", build_dim_icd))


def provider_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, encounters and charges per provider and month."""
    return reports.provider_productivity(*_fact_and(spark, source_dir, "provider-productivity", build_dim_provider))


def patient_visit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per patient of the fact."""
    return reports.patient_visit_summary(*_fact_and(spark, source_dir, "visit-summary", build_dim_patient))


def readmissions_30_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient stays followed by another within 30 days."""
    table = build_silver_encounters(spark, source_dir, Warehouse.fresh(spark, "readmissions"))
    return reports.readmissions(_current_clean(table))


def monthly_encounter_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters and patients per hospital, month and encounter type."""
    table = build_silver_encounters(spark, source_dir, Warehouse.fresh(spark, "encounter-volume"))
    return reports.monthly_encounter_volume(_current_clean(table))


def _star(spark, source_dir, purpose) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The fact and five dimensions, built side by side as concurrent Spark jobs."""
    from carestar.plans.warehouse import concurrently

    wh = Warehouse.fresh(spark, purpose)
    wh.ensure_all_schemas()
    built = concurrently(
        {
            "dim_patient": lambda: build_dim_patient(spark, source_dir, wh),
            "dim_provider": lambda: build_dim_provider(spark, source_dir, wh),
            "dim_department": lambda: build_dim_department(spark, source_dir, wh),
            "dim_cpt_code": lambda: build_dim_cpt_code(spark, source_dir, wh),
            "dim_icd": lambda: build_dim_icd(spark, source_dir, wh),
            "fact": lambda: build_fact(spark, source_dir, wh),
        }
    )
    fact = built.pop("fact")
    return fact, built


def fact_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with one attribute from each dimension, one row per fact row."""
    fact, dims = _star(spark, source_dir, "fact-wide")
    return reports.fact_wide(fact, dims)


def fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose foreign key finds no dimension row, per link."""
    fact, dims = _star(spark, source_dir, "orphan-keys")
    return reports.fact_orphan_keys(fact, dims)


def approx_distinct_patients_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients per payer and month over the fact's lines.

    The fact keeps no payer, so the lines are taken from the silver rows the fact is built
    from (current and clean), with the fact's patient key.
    """
    from carestar.functions.columns import namespaced_key

    table = build_silver_transactions(spark, source_dir, Warehouse.fresh(spark, "approx-patients"))
    lines = _current_clean(table).select(
        "PayorID", "ServiceDate", namespaced_key("PatientID", "datasource").alias("FK_PatientID")
    )
    return reports.approx_distinct_patients_by_payor(lines)


def approx_charge_quantiles_by_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile charge per procedure (quantile sketch)."""
    fact = build_fact(spark, source_dir, Warehouse.fresh(spark, "charge-quantiles"))
    return reports.approx_charge_quantiles(fact)


def sample_transactions_for_audit(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Seeded, partition-independent random sample of clean billing lines."""
    fact = build_fact(spark, source_dir, Warehouse.fresh(spark, "audit-sample"))
    return reports.sample_rows(fact, fraction, seed, ["TransactionID", "datasource"])


def approx_top_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most frequent diagnosis codes per hospital with exact counts."""
    fact = build_fact(spark, source_dir, Warehouse.fresh(spark, "top-diagnoses"))
    return reports.top_codes_per_source(fact, 20)


# ------------------------------------------------------------------ jobs: patient matching


def cross_hospital_patient_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of hos-a and hos-b patients sharing SSN and birth date."""
    dim = build_dim_patient(spark, source_dir, Warehouse.fresh(spark, "patient-matches"))
    return matching.cross_hospital_pairs(dim)


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient keys grouped into one cluster per person."""
    dim = build_dim_patient(spark, source_dir, Warehouse.fresh(spark, "identity-clusters"))
    return matching.identity_clusters(dim)


def provider_registry_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider's registry number checked against its latest detail response."""
    providers = build_silver_providers(spark, source_dir, Warehouse.fresh(spark, "registry-match"))
    return matching.registry_match(providers, _src(spark, source_dir, "npi_details"))


# ------------------------------------------------------------------ jobs: denial model


def claim_denial_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denial probability for every claim (latest row per claim), from a model trained on labelled claims."""
    from carestar.plans import model

    latest = reports.latest_claims(_tagged_claims(spark, source_dir), [F.col("source_file")])
    features = model.claim_features(latest).checkpoint()
    fitted = model.train(features)
    return model.score(fitted, features)


# ------------------------------------------------------------------ jobs: the whole warehouse


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, silver and gold for every entity, one run per extract; gold row counts."""
    from carestar.plans import warehouse

    feeds = {name: _src(spark, source_dir, name) for name in LANDED_TABLES}
    wh = Warehouse.fresh(spark, "warehouse")
    return warehouse.build(wh, feeds, REGISTRY_STATE, REGISTRY_CITY)


def claims_by_status_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and amounts per hospital, status and claim month, for denial trend monitoring."""
    latest = reports.latest_claims(_tagged_claims(spark, source_dir), [F.col("source_file")])
    return reports.claims_by_status_month(latest)


def encounter_transaction_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean billing lines whose encounter is not a current encounter of the same hospital."""
    wh = Warehouse.fresh(spark, "encounter-orphans")
    tx = build_silver_transactions(spark, source_dir, wh)
    enc = build_silver_encounters(spark, source_dir, wh)
    return reports.encounter_orphans(_current_clean(tx), enc)


def payment_delay_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each payer takes to pay, lines still open included."""
    lines = build_silver_transactions(spark, source_dir, Warehouse.fresh(spark, "payment-delay"))
    return payments.payment_delay_by_payor(_current_clean(lines), _latest(_src(spark, source_dir, "emr_transactions")))


def days_in_receivables_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of charges that stand unpaid at each month end, per hospital."""
    fact = build_fact(spark, source_dir, Warehouse.fresh(spark, "days-in-receivables"))
    return payments.days_in_receivables_by_month(fact, _latest(_src(spark, source_dir, "emr_transactions")))


def deidentified_billing_extract(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Billing lines without anything that identifies a patient.

    Without a secret a new one is made up, so that the codes match no other extract's.
    """
    wh = Warehouse.fresh(spark, "research")
    fact, patients = build_fact(spark, source_dir, wh), build_dim_patient(spark, source_dir, wh)
    return research.deidentified_billing_extract(fact, patients, secret or secrets.token_hex(32))


def load_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every landed row of the patient, encounter and transaction loads."""
    wh = Warehouse.fresh(spark, "control-totals")
    a, b = (_src(spark, source_dir, f"emr_patients_{x}") for x in "ab")
    patients = a.select(F.col("PatientID").alias("id"), F.lit("hos-a").alias("datasource"), "extract_date").union(
        b.select("ID", F.lit("hos-b"), "extract_date")
    )
    encounters, lines = (_src(spark, source_dir, f"emr_{name}") for name in ("encounters", "transactions"))
    parts = {
        "patients": (patients, build_silver_patients(spark, source_dir, wh), specs.PATIENTS_HISTORY, "SRC_PatientID"),
        "encounters": (encounters.withColumnRenamed("EncounterID", "id"), build_silver_encounters(spark, source_dir, wh), specs.ENCOUNTERS_HISTORY, "SRC_EncounterID"),
        "transactions": (lines.withColumnRenamed("TransactionID", "id"), build_silver_transactions(spark, source_dir, wh), specs.TRANSACTIONS_HISTORY, "SRC_TransactionID"),
    }
    found = [totals.load_control_totals(*part).select(F.lit(name).alias("table_name"), "*") for name, part in parts.items()]
    return reduce(DataFrame.union, found)
