"""Billing lines for research, without anything that identifies a patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.plans.reports import one_per_key

BLOCK = 64


def keyed_code(text: Column, keys: DataFrame) -> Column:
    """HMAC-SHA256 of a text as lower-case hex; ``keys`` comes from :func:`code_keys`."""
    inner = F.unhex(F.sha2(F.concat(keys.select("inner").scalar(), text.cast("binary")), 256))
    return F.sha2(F.concat(keys.select("outer").scalar(), inner), 256)


def code_keys(fact: DataFrame, secret: str) -> DataFrame:
    """The two padded keys that a secret gives, as a row of data, which no plan or log shows."""
    key = secret.encode()
    if len(key) > BLOCK:
        import hashlib

        key = hashlib.sha256(key).digest()
    pads = [bytearray(b ^ pad for b in key.ljust(BLOCK, b"\0")) for pad in (0x36, 0x5C)]
    context = fact.sparkSession.sparkContext
    return fact.sparkSession.createDataFrame(context.parallelize([tuple(pads)], 1), "inner binary, outer binary")


def age(born: Column, day: Column, most: int = 90) -> Column:
    """Completed years on a day, all above ``most`` as that; NULL if negative."""
    before_birthday = F.date_format(day, "MMdd") < F.date_format(born, "MMdd")
    years = F.year(day) - F.year(born) - before_birthday.cast("int")
    return F.when(years >= 0, F.least(years, F.lit(most)))


def deidentified_billing_extract(fact: DataFrame, dim_patient: DataFrame, secret: str) -> DataFrame:
    """One row per billing line: a code for its patient, gender, age and year instead of who and when.

    The same secret gives a patient the same code in every extract. Without it, codes can be
    neither derived from patient keys nor checked against them.
    """
    patients = one_per_key(dim_patient, "patient_key", {"gender": "gender", "dob": "dob"})
    known = fact.join(patients, F.col("FK_PatientID") == F.col("patient_key"), "left")
    return known.select(
        keyed_code(F.col("FK_PatientID"), code_keys(fact, secret)).alias("patient_code"),
        "datasource",
        "gender",
        age(F.col("dob"), F.col("ServiceDate")).alias("age"),
        F.year("ServiceDate").alias("service_year"),
        "VisitType", "ICDCode", "ProcedureCode", "AmountType", "Amount", "PaidAmount",
    )
