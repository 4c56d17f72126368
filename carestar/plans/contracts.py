"""Declared definitions of the hospitals' source tables and the check against them.

Every source column is declared NOT NULL; text is at most 50 characters (addresses 100);
the first column is the primary key. Hospital B names some patient columns differently,
so each hospital's column list is given. Declared types follow the hospitals' DDL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestar.operators.quality import ColumnRule, check_contract

_DATE = "date"


def _rules(names: list[str], types: dict[str, str]) -> list[ColumnRule]:
    out = []
    for n in names:
        kind = types.get(n, "text")
        out.append(ColumnRule(n, kind, 100 if n == "Address" else 50))
    return out


PATIENTS_A = ["PatientID", "FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber", "Gender", "DOB", "Address", "ModifiedDate"]
PATIENTS_B = ["ID", "F_Name", "L_Name", "M_Name", "SSN", "PhoneNumber", "Gender", "DOB", "Address", "Updated_Date"]
ENCOUNTERS = ["EncounterID", "PatientID", "EncounterDate", "EncounterType", "ProviderID", "DepartmentID", "ProcedureCode", "InsertedDate", "ModifiedDate"]
TRANSACTIONS = [
    "TransactionID", "EncounterID", "PatientID", "ProviderID", "DeptID", "VisitDate", "ServiceDate",
    "PaidDate", "VisitType", "Amount", "AmountType", "PaidAmount", "ClaimID", "PayorID", "ProcedureCode",
    "ICDCode", "LineOfBusiness", "MedicaidID", "MedicareID", "InsertDate", "ModifiedDate",
]
PROVIDERS = ["ProviderID", "FirstName", "LastName", "Specialization", "DeptID", "NPI"]
DEPARTMENTS = ["DeptID", "Name"]

# Declared non-text types: every *Date column and DOB are dates.
TYPES = {
    "DOB": _DATE, "EncounterDate": _DATE, "VisitDate": _DATE, "ServiceDate": _DATE, "PaidDate": _DATE,
    "ModifiedDate": _DATE, "Updated_Date": _DATE, "InsertedDate": _DATE, "InsertDate": _DATE,
    "ProcedureCode": "int", "NPI": "bigint", "Amount": "float", "PaidAmount": "float",
}

COLUMNS = {
    ("patients", "a"): PATIENTS_A,
    ("patients", "b"): PATIENTS_B,
    ("encounters", None): ENCOUNTERS,
    ("transactions", None): TRANSACTIONS,
    ("providers", None): PROVIDERS,
    ("departments", None): DEPARTMENTS,
}


def check_all(tables: dict[str, list[tuple[DataFrame, str | None]]]) -> DataFrame:
    """Violations per table, hospital, rule and column for every given source table.

    ``tables`` maps a table name to its frames (each with a ``datasource`` column) and the
    variant of its column list. Keys are checked within one hospital and extract.
    """
    parts = []
    for table, frames in tables.items():
        for df, variant in frames:
            rules = _rules(COLUMNS[(table, variant)], TYPES)
            scope = ["datasource", "extract_date"] if "extract_date" in df.columns else ["datasource"]
            parts.append(check_contract(df, table, rules, ["datasource"], scope))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
