"""Entity rules on small hand-made rows (names, numbers and ids are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from carestar.plans import matching, specs

A_DDL = (
    "PatientID string, FirstName string, LastName string, MiddleName string, SSN string, PhoneNumber string, "
    "Gender string, DOB string, Address string, ModifiedDate string, extract_date date"
)
B_DDL = (
    "ID string, F_Name string, L_Name string, M_Name string, SSN string, PhoneNumber string, "
    "Gender string, DOB string, Address string, Updated_Date string, extract_date date"
)
D = dt.date(2024, 1, 1)


def row(pid, first, dob="1970-01-01", mod="2023-01-01"):
    return (pid, first, "Doe", None, "900-00-0001", "555", "F", dob, "1 Main St", mod, D)


def test_patient_quarantine_rules(spark):
    a = spark.createDataFrame(
        [
            row("P1", "Ann"),
            row("P2", "Null"),
            row("P3", " null"),
            row("P4", None),
            row(None, "Bo"),
            row("P5", "Cy", dob=None),
            row("P6", "Di", dob="02/11/1939"),
            row("P7", "Ed", dob="2019-02-30"),
            row("P8", "Fa", mod="bad"),
        ],
        A_DDL,
    )
    b = spark.createDataFrame([row("P1", "Gu")], B_DDL)
    flags = {(r.Patient_Key, r.FirstName): r.is_quarantined for r in specs.conform_patients(a, b).collect()}
    assert flags[("P1-hos-a", "Ann")] is False and flags[("P1-hos-b", "Gu")] is False
    assert flags[("P2-hos-a", "Null")] is True and flags[("P3-hos-a", " null")] is False
    assert flags[("P4-hos-a", None)] is True and flags[(None, "Bo")] is True
    assert flags[("P5-hos-a", "Cy")] and flags[("P6-hos-a", "Di")] and flags[("P7-hos-a", "Ed")] and flags[("P8-hos-a", "Fa")]


DIM_DDL = (
    "patient_key string, src_patientid string, firstname string, lastname string, middlename string, ssn string, "
    "phonenumber string, gender string, dob date, address string, datasource string"
)


def dim(key, ssn, dob, source, last="Lee"):
    return (key, key, "X", last, None, ssn, None, None, dob, None, source)


def test_identity_clusters_and_pairs(spark):
    d1, d2 = dt.date(1970, 1, 1), dt.date(1980, 5, 5)
    people = spark.createDataFrame(
        [
            dim("a1-hos-a", "900-00-0001", d1, "hos-a"),
            dim("b1-hos-b", "900 00 0001", d1, "hos-b", last=" lee "),
            dim("a2-hos-a", "900000001", d1, "hos-a"),
            dim("a3-hos-a", "900-00-0001", d2, "hos-a"),
            dim("b2-hos-b", "", d1, "hos-b"),
            dim("b3-hos-b", None, d1, "hos-b"),
        ],
        DIM_DDL,
    )
    clusters = {r.patient_key: (r.cluster_id, r.size) for r in matching.identity_clusters(people).collect()}
    assert clusters["a1-hos-a"] == clusters["b1-hos-b"] == clusters["a2-hos-a"] == ("a1-hos-a", 3)
    assert clusters["a3-hos-a"] == ("a3-hos-a", 1) and clusters["b2-hos-b"] == ("b2-hos-b", 1)
    pairs = sorted(tuple(r) for r in matching.cross_hospital_pairs(people).collect())
    assert pairs == [("a1-hos-a", "b1-hos-b", True), ("a2-hos-a", "b1-hos-b", True)]


def test_registry_match_outcomes(spark):
    providers = spark.createDataFrame(
        [("H1-P1", 1, "hos-a"), ("H1-P2", 2, "hos-a"), ("H1-P3", 3, "hos-a"), ("H1-P4", 4, "hos-a"), ("H1-P5", None, "hos-a"), (None, 1, "hos-b")],
        "ProviderID string, NPI bigint, datasource string",
    )
    basic = "struct<first_name:string>"
    ddl = f"number bigint, extract_date date, status_code int, result_count int, results array<struct<number:bigint,enumeration_type:string,basic:{basic}>>"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    details = spark.createDataFrame(
        [
            (1, d1, 503, None, None),
            (1, d2, 200, 1, [(1, "NPI-2", ("x",))]),
            (2, d2, 404, None, None),
            (3, d2, 200, 0, []),
        ],
        ddl,
    )
    got = {r.ProviderID: (r.match, r.registry_type) for r in matching.registry_match(providers, details).collect()}
    assert got == {
        "H1-P1": ("found", "NPI-2"),
        "H1-P2": ("failed", None),
        "H1-P3": ("not_found", None),
        "H1-P4": ("not_requested", None),
        "H1-P5": ("no_number", None),
    }
