"""Gold star schema: six dimensions and the transaction fact, projected from silver.

Each builder is a narrow projection with filters on the current and quarantine flags
(pushed down to the silver scan); only the distinct dimensions shuffle. ``publish_gold``
replaces each gold table whole in one write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import namespaced_key, prefixed_key
from carestar.operators.quality import publishable
from carestar.sources.warehouse import Warehouse

FACT_COLUMNS = (
    "TransactionID", "SRC_TransactionID", "EncounterID", "FK_PatientID", "FK_ProviderID",
    "FK_DeptID", "ICDCode", "ProcedureCode", "VisitType", "ServiceDate", "PaidDate", "Amount",
    "PaidAmount", "AmountType", "ClaimID", "datasource", "refreshed_at",
)
PROVIDER_PREFIXES = {"hos-a": "H1-"}
OTHER_PROVIDER_PREFIX = "H2-"


def dim_patient(silver_patients: DataFrame) -> DataFrame:
    """Current, clean patient versions under lower-case names; SSN kept as stored."""
    rows = publishable(silver_patients, "is_current", "is_quarantined")
    return rows.select(
        F.col("Patient_Key").alias("patient_key"),
        F.col("SRC_PatientID").alias("src_patientid"),
        F.col("FirstName").alias("firstname"),
        F.col("LastName").alias("lastname"),
        F.col("MiddleName").alias("middlename"),
        F.col("SSN").alias("ssn"),
        F.col("PhoneNumber").alias("phonenumber"),
        F.col("Gender").alias("gender"),
        F.col("DOB").alias("dob"),
        F.col("Address").alias("address"),
        F.col("datasource"),
    )


def dim_provider(silver_providers: DataFrame) -> DataFrame:
    """Clean providers with hospital-scoped department keys; specialisation dropped."""
    rows = publishable(silver_providers, None, "is_quarantined")
    return rows.select(
        "ProviderID",
        "FirstName",
        "LastName",
        namespaced_key("DeptID", "datasource").alias("DeptID"),
        "NPI",
        "datasource",
    )


def dim_department(silver_departments: DataFrame) -> DataFrame:
    """Distinct clean departments."""
    rows = publishable(silver_departments, None, "is_quarantined")
    return rows.select("Dept_Id", "SRC_Dept_Id", "Name", "datasource").distinct()


def dim_cpt_code(silver_cpt: DataFrame, as_of: Column) -> DataFrame:
    """Current, clean procedure codes with ``refreshed_at``."""
    rows = publishable(silver_cpt, "is_current", "is_quarantined")
    return rows.select(
        "cpt_codes",
        "procedure_code_category",
        "procedure_code_descriptions",
        "code_status",
        as_of.cast("timestamp").alias("refreshed_at"),
    )


def dim_icd(silver_icd: DataFrame, as_of: Column) -> DataFrame:
    """Distinct current diagnosis codes with ``refreshed_at``."""
    rows = publishable(silver_icd, "is_current_flag", None)
    return (
        rows.select("icd_code", "icd_code_type", "code_description")
        .distinct()
        .withColumn("refreshed_at", as_of.cast("timestamp"))
    )


def dim_npi(silver_npi: DataFrame, as_of: Column) -> DataFrame:
    """Current registry records with ``refreshed_at``."""
    rows = publishable(silver_npi, "is_current_flag", None)
    return rows.select(
        "npi_id",
        "first_name",
        "last_name",
        "position",
        "organisation_name",
        "last_updated",
        as_of.cast("timestamp").alias("refreshed_at"),
    )


def fact_transactions(silver_transactions: DataFrame, as_of: Column) -> DataFrame:
    """Current clean billing lines with computed foreign keys; no dimension is consulted."""
    rows = publishable(silver_transactions, "is_current", "is_quarantined")
    return rows.select(
        "TransactionID",
        "SRC_TransactionID",
        "EncounterID",
        namespaced_key("PatientID", "datasource").alias("FK_PatientID"),
        prefixed_key("ProviderID", "datasource", PROVIDER_PREFIXES, OTHER_PROVIDER_PREFIX).alias(
            "FK_ProviderID"
        ),
        namespaced_key("DeptID", "datasource").alias("FK_DeptID"),
        "ICDCode",
        "ProcedureCode",
        "VisitType",
        "ServiceDate",
        "PaidDate",
        "Amount",
        "PaidAmount",
        "AmountType",
        "ClaimID",
        "datasource",
        as_of.cast("timestamp").alias("refreshed_at"),
    )


def publish_gold(wh: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Replace a gold table whole in one atomic write."""
    return wh.publish("gold", table, df)
