"""Patient identity matching and provider registry checks.

Patients match on social security number (spaces and dashes removed) and birth date.
Cross-hospital pairs are an equi-join on that match key. A patient has one current row and so
one match key at most, which makes each match key one identity cluster; no pairs are
materialised for clustering.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _ssn_key(c):
    return F.regexp_replace(c, r"[ -]", "")


def match_keys(dim_patient: DataFrame) -> DataFrame:
    """(patient_key, datasource, lastname, match) for patients with a usable match key."""
    ssn = _ssn_key(F.col("ssn"))
    return dim_patient.where(
        F.col("patient_key").isNotNull() & (ssn != "") & F.col("dob").isNotNull()
    ).select("patient_key", "datasource", "lastname", F.struct(ssn.alias("ssn"), F.col("dob")).alias("match"))


@pandas_udf(StringType())
def nfc(s):
    """Unicode NFC normalisation (composed form); Spark has no built-in for it."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def cross_hospital_pairs(dim_patient: DataFrame) -> DataFrame:
    """Every (hos-a, hos-b) pair of patients sharing a match key, and whether last names agree."""
    # names are made comparable once per patient; only those beyond ASCII need Python
    name = nfc(F.when(F.col("lastname").rlike(r"[^\x00-\x7F]"), F.col("lastname")))
    keys = match_keys(dim_patient).withColumn("lastname", F.lower(F.trim(F.coalesce(name, F.col("lastname")))))
    a = keys.where(F.col("datasource") == "hos-a").select(
        F.col("patient_key").alias("patient_key_a"), F.col("lastname").alias("_la"), "match"
    )
    b = keys.where(F.col("datasource") == "hos-b").select(
        F.col("patient_key").alias("patient_key_b"), F.col("lastname").alias("_lb"), "match"
    )
    pairs = a.join(b, "match")
    same = F.col("_la") == F.col("_lb")
    return pairs.select("patient_key_a", "patient_key_b", F.coalesce(same, F.lit(False)).alias("same_last_name"))


def identity_clusters(dim_patient: DataFrame) -> DataFrame:
    """Patients who share a match key; cluster id = smallest patient key, with the cluster's size."""
    keys = dim_patient.where(F.col("patient_key").isNotNull()).select("patient_key").distinct()
    members = match_keys(dim_patient).select("patient_key", "match").distinct()
    clusters = members.groupBy("match").agg(F.min("patient_key").alias("cluster_id"), F.count(F.lit(1)).alias("size"))
    shared = members.join(clusters, "match").select("patient_key", "cluster_id", "size")
    alone = keys.join(members, "patient_key", "left_anti").select(
        "patient_key", F.col("patient_key").alias("cluster_id"), F.lit(1).cast("long").alias("size")
    )
    return shared.unionByName(alone)


def registry_match(silver_providers: DataFrame, details: DataFrame) -> DataFrame:
    """Each provider's registry number checked against its latest detail response."""
    latest = details.groupBy("number").agg(
        F.max(F.struct("extract_date", "status_code", "results")).alias("_r")
    ).select(
        "number",
        F.col("_r.status_code").alias("status_code"),
        F.col("_r.results").alias("results"),
        F.lit(True).alias("_seen"),
    )
    p = silver_providers.where(F.col("ProviderID").isNotNull())
    j = p.join(latest, p["NPI"] == latest["number"], "left")
    match = (
        F.when(F.col("NPI").isNull(), F.lit("no_number"))
        .when(F.col("_seen").isNull(), F.lit("not_requested"))
        .when(F.col("status_code") != 200, F.lit("failed"))
        .when(F.coalesce(F.size("results"), F.lit(0)) <= 0, F.lit("not_found"))
        .otherwise(F.lit("found"))
    )
    rtype = F.when(match == "found", F.get(F.col("results"), 0).getField("enumeration_type"))
    return j.select("ProviderID", "datasource", "NPI", match.alias("match"), rtype.alias("registry_type"))
