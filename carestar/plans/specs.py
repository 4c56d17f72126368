"""Table schemas, history specs and the source-to-silver conforming rules per entity.

Each hospital entity is described once here: how its extract maps onto the common model,
which values are parsed to which types, which rules quarantine a row, and how its history
is kept. The silver, gold and report jobs build on these definitions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from carestar.functions.columns import (
    failed_parse,
    namespaced_key,
    parse_date,
    parse_decimal,
    parse_int,
    parse_long,
    utc_midnight,
)
from carestar.operators.conform import union_conformed
from carestar.operators.history import HistorySpec
from carestar.operators.quality import any_of

HOSPITAL_A = "hos-a"
HOSPITAL_B = "hos-b"

# ---------------------------------------------------------------------------------------
# Table schemas (DDL strings, in column order)

PATIENTS_DDL = (
    "Patient_Key string, SRC_PatientID string, FirstName string, LastName string, "
    "MiddleName string, SSN string, PhoneNumber string, Gender string, DOB date, "
    "Address string, SRC_ModifiedDate timestamp, datasource string, is_quarantined boolean, "
    "inserted_date timestamp, modified_date timestamp, is_current boolean"
)
ENCOUNTERS_DDL = (
    "EncounterID string, SRC_EncounterID string, PatientID string, EncounterDate date, "
    "EncounterType string, ProviderID string, DepartmentID string, ProcedureCode int, "
    "SRC_InsertedDate date, SRC_ModifiedDate date, datasource string, is_quarantined boolean, "
    "audit_insertdate timestamp, audit_modifieddate timestamp, is_current boolean"
)
TRANSACTIONS_DDL = (
    "TransactionID string, SRC_TransactionID string, EncounterID string, PatientID string, "
    "ProviderID string, DeptID string, VisitDate date, ServiceDate date, PaidDate date, "
    "VisitType string, Amount double, AmountType string, PaidAmount double, ClaimID string, "
    "PayorID string, ProcedureCode int, ICDCode string, LineOfBusiness string, "
    "MedicaidID string, MedicareID string, SRC_InsertDate date, SRC_ModifiedDate date, "
    "datasource string, is_quarantined boolean, audit_insertdate timestamp, "
    "audit_modifieddate timestamp, is_current boolean"
)
PROVIDERS_DDL = (
    "ProviderID string, FirstName string, LastName string, Specialization string, "
    "DeptID string, NPI bigint, datasource string, is_quarantined boolean"
)
DEPARTMENTS_DDL = (
    "Dept_Id string, SRC_Dept_Id string, Name string, datasource string, is_quarantined boolean"
)
CPT_DDL = (
    "cpt_codes string, procedure_code_category string, procedure_code_descriptions string, "
    "code_status string, is_quarantined boolean, audit_insertdate timestamp, "
    "audit_modifieddate timestamp, is_current boolean"
)
ICD_DDL = (
    "icd_code string, icd_code_type string, code_description string, inserted_date date, "
    "updated_date date, is_current_flag boolean"
)
NPI_DDL = (
    "npi_id string, first_name string, last_name string, position string, "
    "organisation_name string, last_updated string, inserted_date date, updated_date date, "
    "is_current_flag boolean"
)
LOAD_LOG_DDL = (
    "id bigint, data_source string, tablename string, numberofrowscopied int, "
    "watermarkcolumnname string, loaddate timestamp"
)


_TYPES = {
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
}


def schema(ddl: str) -> StructType:
    """StructType of a flat ``name type, name type`` column list (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


def columns_of(ddl: str) -> list[str]:
    """Column names of a column list, in order."""
    return [f.name for f in schema(ddl).fields]


def _history(ddl: str, key: str, stamps: tuple[str, str, str], order_by=(), tracked=None) -> HistorySpec:
    cols = tuple(c for c in columns_of(ddl) if c not in stamps)
    return HistorySpec(
        key=key,
        columns=cols,
        tracked=tuple(tracked) if tracked else tuple(c for c in cols if c != key),
        inserted_col=stamps[0],
        modified_col=stamps[1],
        current_col=stamps[2],
        order_by=tuple(order_by),
    )


PATIENTS_HISTORY = _history(
    PATIENTS_DDL, "Patient_Key", ("inserted_date", "modified_date", "is_current"), ("SRC_ModifiedDate",)
)
ENCOUNTERS_HISTORY = _history(
    ENCOUNTERS_DDL,
    "EncounterID",
    ("audit_insertdate", "audit_modifieddate", "is_current"),
    ("SRC_ModifiedDate",),
)
TRANSACTIONS_HISTORY = _history(
    TRANSACTIONS_DDL,
    "TransactionID",
    ("audit_insertdate", "audit_modifieddate", "is_current"),
    ("SRC_ModifiedDate",),
)
CPT_HISTORY = _history(
    CPT_DDL,
    "cpt_codes",
    ("audit_insertdate", "audit_modifieddate", "is_current"),
    tracked=("procedure_code_category", "procedure_code_descriptions", "code_status", "is_quarantined"),
)
NPI_HISTORY = _history(
    NPI_DDL,
    "npi_id",
    ("inserted_date", "updated_date", "is_current_flag"),
    ("last_updated",),
    tracked=("first_name", "last_name", "position", "organisation_name", "last_updated"),
)

# ---------------------------------------------------------------------------------------
# Hospital extracts -> conformed silver source rows (one row per extract row, with
# extract_date kept so that loads can be applied extract by extract)

PATIENT_MAPPINGS = {
    HOSPITAL_A: {
        "PatientID": "SRC_PatientID",
        "FirstName": "FirstName",
        "LastName": "LastName",
        "MiddleName": "MiddleName",
        "SSN": "SSN",
        "PhoneNumber": "PhoneNumber",
        "Gender": "Gender",
        "DOB": "DOB",
        "Address": "Address",
        "ModifiedDate": "SRC_ModifiedDate",
        "extract_date": "extract_date",
    },
    HOSPITAL_B: {
        "ID": "SRC_PatientID",
        "F_Name": "FirstName",
        "L_Name": "LastName",
        "M_Name": "MiddleName",
        "SSN": "SSN",
        "PhoneNumber": "PhoneNumber",
        "Gender": "Gender",
        "DOB": "DOB",
        "Address": "Address",
        "Updated_Date": "SRC_ModifiedDate",
        "extract_date": "extract_date",
    },
}


def conform_patients(patients_a: DataFrame, patients_b: DataFrame) -> DataFrame:
    """Both hospitals' patient extracts on one model, keyed, typed and flagged."""
    raw = union_conformed(
        {HOSPITAL_A: (patients_a, PATIENT_MAPPINGS[HOSPITAL_A]), HOSPITAL_B: (patients_b, PATIENT_MAPPINGS[HOSPITAL_B])}
    )
    dob = parse_date("DOB")
    modified = parse_date("SRC_ModifiedDate")
    rules = [
        F.col("SRC_PatientID").isNull(),
        F.col("DOB").isNull(),
        F.col("FirstName").isNull(),
        F.lower(F.col("FirstName")) == F.lit("null"),
        failed_parse("DOB", dob),
        failed_parse("SRC_ModifiedDate", modified),
    ]
    return raw.select(
        namespaced_key("SRC_PatientID", "datasource").alias("Patient_Key"),
        "SRC_PatientID",
        "FirstName",
        "LastName",
        "MiddleName",
        "SSN",
        "PhoneNumber",
        "Gender",
        dob.alias("DOB"),
        "Address",
        utc_midnight(modified).alias("SRC_ModifiedDate"),
        "datasource",
        any_of(rules).alias("is_quarantined"),
        "extract_date",
    )


def conform_encounters(encounters: DataFrame) -> DataFrame:
    """Encounter extracts of both hospitals (tagged in the feed), keyed, typed and flagged."""
    enc_date = parse_date("EncounterDate")
    ins = parse_date("InsertedDate")
    mod = parse_date("ModifiedDate")
    proc = parse_int("ProcedureCode")
    rules = [
        F.col("EncounterID").isNull(),
        F.col("PatientID").isNull(),
        failed_parse("EncounterDate", enc_date),
        failed_parse("InsertedDate", ins),
        failed_parse("ModifiedDate", mod),
        failed_parse("ProcedureCode", proc),
    ]
    return encounters.select(
        namespaced_key("EncounterID", "datasource").alias("EncounterID"),
        F.col("EncounterID").alias("SRC_EncounterID"),
        "PatientID",
        enc_date.alias("EncounterDate"),
        "EncounterType",
        "ProviderID",
        "DepartmentID",
        proc.alias("ProcedureCode"),
        ins.alias("SRC_InsertedDate"),
        mod.alias("SRC_ModifiedDate"),
        "datasource",
        any_of(rules).alias("is_quarantined"),
        "extract_date",
    )


TRANSACTION_DATES = ("VisitDate", "ServiceDate", "PaidDate", "InsertDate", "ModifiedDate")
TRANSACTION_AMOUNTS = ("Amount", "PaidAmount")


# the raw columns that silver transactions are made from
TRANSACTION_SOURCE = (
    "TransactionID", "EncounterID", "PatientID", "ProviderID", "DeptID", "VisitType", "AmountType", "ClaimID", "PayorID",
    "ICDCode", "LineOfBusiness", "MedicaidID", "MedicareID", "datasource", "extract_date",
    *TRANSACTION_DATES, *TRANSACTION_AMOUNTS, "ProcedureCode",
)


def parsed_transaction_values() -> dict[str, Column]:
    """The typed value of every raw transaction column that is not text."""
    return {
        **{c: parse_date(c) for c in TRANSACTION_DATES},
        **{c: parse_decimal(c) for c in TRANSACTION_AMOUNTS},
        "ProcedureCode": parse_int("ProcedureCode"),
    }


def transaction_rule_columns(tx: DataFrame) -> DataFrame:
    """Raw transaction rows with one boolean column per quarantine rule.

    ``null_transaction_id``, ``null_encounter_id``, ``null_patient_id``, ``null_visit_date``
    and ``bad_value`` (some non-NULL value failed to parse).
    """
    parsed = [failed_parse(c, value) for c, value in parsed_transaction_values().items()]
    return tx.withColumns(
        {
            "null_transaction_id": F.col("TransactionID").isNull(),
            "null_encounter_id": F.col("EncounterID").isNull(),
            "null_patient_id": F.col("PatientID").isNull(),
            "null_visit_date": F.col("VisitDate").isNull(),
            "bad_value": any_of(parsed),
        }
    )


TRANSACTION_RULES = ("null_transaction_id", "null_encounter_id", "null_patient_id", "null_visit_date", "bad_value")


def transaction_quarantined(values: dict[str, Column] | None = None) -> Column:
    """The transaction quarantine flag over raw columns, as one expression (``values``: those parsed already)."""
    parsed = [failed_parse(c, value) for c, value in (values or parsed_transaction_values()).items()]
    return any_of(
        [
            F.col("TransactionID").isNull(),
            F.col("EncounterID").isNull(),
            F.col("PatientID").isNull(),
            F.col("VisitDate").isNull(),
            *parsed,
        ]
    )


def conform_transactions(tx: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Billing lines of both hospitals, keyed, typed and flagged (``carry`` columns kept)."""
    # each value is parsed once, for its column and for the flag
    parsed = parsed_transaction_values()
    return tx.withColumns({f"_{c}": value for c, value in parsed.items()}).select(
        namespaced_key("TransactionID", "datasource").alias("TransactionID"),
        F.col("TransactionID").alias("SRC_TransactionID"),
        "EncounterID",
        "PatientID",
        "ProviderID",
        "DeptID",
        F.col("_VisitDate").alias("VisitDate"),
        F.col("_ServiceDate").alias("ServiceDate"),
        F.col("_PaidDate").alias("PaidDate"),
        "VisitType",
        F.col("_Amount").alias("Amount"),
        "AmountType",
        F.col("_PaidAmount").alias("PaidAmount"),
        "ClaimID",
        "PayorID",
        F.col("_ProcedureCode").alias("ProcedureCode"),
        "ICDCode",
        "LineOfBusiness",
        "MedicaidID",
        "MedicareID",
        F.col("_InsertDate").alias("SRC_InsertDate"),
        F.col("_ModifiedDate").alias("SRC_ModifiedDate"),
        "datasource",
        transaction_quarantined({c: F.col(f"_{c}") for c in parsed}).alias("is_quarantined"),
        "extract_date",
        *carry,
    )


def conform_providers(providers: DataFrame) -> DataFrame:
    """Provider master rows; the registry number is kept as a 64-bit integer."""
    npi = parse_long("NPI")
    rules = [F.col("ProviderID").isNull(), F.col("DeptID").isNull(), failed_parse("NPI", npi)]
    return providers.select(
        "ProviderID",
        "FirstName",
        "LastName",
        "Specialization",
        "DeptID",
        npi.alias("NPI"),
        "datasource",
        any_of(rules).alias("is_quarantined"),
    )


def conform_departments(departments: DataFrame) -> DataFrame:
    """Department rows with hospital-scoped keys."""
    return departments.select(
        namespaced_key("DeptID", "datasource").alias("Dept_Id"),
        F.col("DeptID").alias("SRC_Dept_Id"),
        "Name",
        "datasource",
        any_of([F.col("DeptID").isNull(), F.col("Name").isNull()]).alias("is_quarantined"),
    )


def conform_cpt(cpt_bronze: DataFrame) -> DataFrame:
    """Procedure code rows (bronze, normalised headers) with quarantine flags."""
    return cpt_bronze.select(
        "cpt_codes",
        "procedure_code_category",
        "procedure_code_descriptions",
        "code_status",
        any_of(
            [F.col("cpt_codes").isNull(), F.col("procedure_code_descriptions").isNull()]
        ).alias("is_quarantined"),
        "extract_date",
    )



def conform_transactions_with_rules(tx: DataFrame) -> DataFrame:
    """Conformed transaction rows plus one boolean column per quarantine rule."""
    return conform_transactions(transaction_rule_columns(tx), carry=TRANSACTION_RULES)
