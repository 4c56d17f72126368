"""Reports over silver history and the gold star.

Each report is a declarative DataFrame plan: filters on flags, hash aggregations with
map-side combining, and joins to dimensions. Dimension lookups first reduce the dimension
to one row per key (so a fact row never multiplies), then join by key; Spark broadcasts the
reduced side only when its measured size is under the broadcast threshold and otherwise
shuffles both sides, with adaptive execution splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.operators.quality import order_by_count


def patient_version_counts(silver_patients: DataFrame) -> DataFrame:
    """Stored versions per patient key (all NULL keys form one group), most first."""
    counts = silver_patients.groupBy("Patient_Key").agg(F.count(F.lit(1)).alias("versions"))
    return order_by_count(counts, "versions", ["Patient_Key"])


def encounter_patient_id_counts(silver_encounters: DataFrame) -> DataFrame:
    """Non-NULL patient ids per source encounter id and hospital across all versions."""
    counts = silver_encounters.groupBy("SRC_EncounterID", "datasource").agg(
        F.count("PatientID").alias("patient_ids")
    )
    return order_by_count(counts, "patient_ids", ["SRC_EncounterID", "datasource"])


def lookup(dim: DataFrame, key: str, value: str | Column, alias: str) -> DataFrame:
    """One row per dimension key carrying the greatest ``value`` (a dimension may repeat keys)."""
    v = F.col(value) if isinstance(value, str) else value
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(v).alias(alias))


def one_per_key(dim: DataFrame, key: str, values: dict[str, str | Column]) -> DataFrame:
    """Dimension reduced to one row per non-NULL key, each value the greatest seen."""
    aggs = [F.max(F.col(v) if isinstance(v, str) else v).alias(a) for a, v in values.items()]
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


# ------------------------------------------------------------------ quality reports


def quarantine_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Current and quarantined rows per silver entity and hospital.

    ``tables`` maps entity name to its silver table; tables with an ``is_current`` column
    count current rows only, the others (full-refresh tables) every row. A table without a
    ``datasource`` column reports under NULL.
    """
    parts = []
    for entity, df in tables.items():
        rows = df.where(F.col("is_current")) if "is_current" in df.columns else df
        source = F.col("datasource") if "datasource" in df.columns else F.lit(None).cast("string")
        parts.append(
            rows.groupBy(source.alias("datasource")).agg(
                F.count(F.lit(1)).alias("current_rows"),
                F.count_if(F.col("is_quarantined")).alias("quarantined_rows"),
            ).select(F.lit(entity).alias("entity"), "datasource", "current_rows", "quarantined_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_duplicate_keys(frames: dict[str, tuple[DataFrame, str, Column]]) -> DataFrame:
    """Source ids present in one extract with differing rows.

    ``frames`` maps a table name to (rows, id column, datasource expression). Rows are
    first reduced to distinct rows with their multiplicity (one aggregation on every
    column, combined map-side), then grouped by source, id and extract.
    """
    parts = []
    for name, (df, id_col, source) in frames.items():
        cols = df.columns
        distinct = (
            df.where(F.col(id_col).isNotNull())
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_source", source)
        )
        parts.append(
            distinct.groupBy(
                F.col("_source").alias("datasource"),
                F.col(id_col).alias("source_id"),
                "extract_date",
            )
            .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_n").cast("long").alias("total_rows"))
            .where(F.col("distinct_rows") > 1)
            .select(F.lit(name).alias("table_name"), "datasource", "source_id", "extract_date", "distinct_rows", "total_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arriving(transactions: DataFrame, extracts: list) -> DataFrame:
    """Keys whose first extract is later than the first extract after their insert date.

    ``extracts`` is the (short) list of extract dates in the table; it is applied as a
    literal array, so finding the extract that should have held a key needs no join.
    """
    from carestar.functions.columns import parse_date

    keyed = transactions.where(F.col("TransactionID").isNotNull())
    per_extract = keyed.groupBy("datasource", "TransactionID", "extract_date").agg(
        F.min(parse_date("InsertDate")).alias("ins")
    )
    first = per_extract.groupBy("datasource", "TransactionID").agg(
        F.min(F.struct("extract_date", "ins")).alias("_f")
    ).select("datasource", "TransactionID", F.col("_f.extract_date").alias("first_extract"), F.col("_f.ins").alias("ins"))
    dates = F.array(*[F.lit(d).cast("date") for d in extracts]) if extracts else F.array().cast("array<date>")
    should = F.array_min(F.filter(dates, lambda e: (e > F.col("ins")) & (e < F.col("first_extract"))))
    late = first.withColumn("should", should).where(F.col("should").isNotNull())
    return late.groupBy(F.col("first_extract").alias("extract_date"), "datasource").agg(
        F.count(F.lit(1)).alias("late_keys"),
        F.max(F.datediff("first_extract", "should")).cast("int").alias("max_days_late"),
    )


def transaction_quarantine_reasons(silver_tx: DataFrame, raw_with_rules: DataFrame, as_of_of_extract) -> DataFrame:
    """Every rule each current quarantined transaction breaks.

    The silver row keeps only the combined flag, so the rules are recomputed on the source
    rows that produced it: those of the extract that inserted the version whose conformed
    values equal it (a null-safe equi-join on all columns, which Spark hashes). Repeated
    source rows are collapsed first (a map-side combined distinct), and each rule is then
    a ``bool_or`` per silver row, so no row's matches are ever gathered into a list.
    """
    from carestar.plans.specs import TRANSACTION_RULES, TRANSACTIONS_HISTORY

    cols = list(TRANSACTIONS_HISTORY.columns)
    target = silver_tx.where(F.col("is_current") & F.col("is_quarantined")).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    rules = (
        raw_with_rules.where(F.col("is_quarantined")).select(*cols, *TRANSACTION_RULES, as_of_of_extract.alias("_stamp"))
        .distinct()
    )
    cond = [F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")) for c in cols]
    cond.append(F.col("t.audit_insertdate") == F.col("r._stamp"))
    joined = target.alias("t").join(rules.alias("r"), cond, "left")
    flags = [F.coalesce(F.bool_or(F.col(f"r.{rule}")), F.lit(False)).alias(rule) for rule in TRANSACTION_RULES]
    per_row = joined.groupBy(
        F.col("t._row").alias("_row"),
        F.col("t.TransactionID").alias("TransactionID"),
        F.col("t.SRC_TransactionID").alias("SRC_TransactionID"),
        F.col("t.datasource").alias("datasource"),
    ).agg(*flags)
    # rule names are in ascending order, so the array is already sorted
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in sorted(TRANSACTION_RULES)]))
    return per_row.select("TransactionID", "SRC_TransactionID", "datasource", reasons.alias("reasons"))


# ------------------------------------------------------------------ history views


PATIENT_COMPARED = (
    "FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber", "Gender", "DOB", "Address",
    "SRC_ModifiedDate", "is_quarantined",
)


def patient_change_history(silver_patients: DataFrame) -> DataFrame:
    """For each new version of a patient, the columns that differ from the version before."""
    w = Window.partitionBy("Patient_Key").orderBy("inserted_date")
    prev = silver_patients.where(F.col("Patient_Key").isNotNull()).select(
        "Patient_Key",
        "inserted_date",
        *PATIENT_COMPARED,
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in PATIENT_COMPARED],
        F.row_number().over(w).alias("_n"),
    )
    changed = F.array_sort(
        F.array_compact(
            F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in PATIENT_COMPARED])
        )
    )
    return prev.where(F.col("_n") > 1).select(
        "Patient_Key", F.col("inserted_date").alias("changed_at"), changed.alias("changed_columns")
    )


def in_force(table: DataFrame, instant: Column, inserted: str, modified: str, current: str) -> DataFrame:
    """Rows of a history table in force at ``instant``."""
    return table.where(
        (F.col(inserted) <= instant) & (F.col(current) | (F.col(modified) > instant))
    )


# ------------------------------------------------------------------ code set changes


def code_changes(per_extract: DataFrame, extracts: list, code: str, desc: str, changed_label: str) -> DataFrame:
    """Codes added, removed or re-described between consecutive extracts.

    ``per_extract`` holds one row per (extract_date, code) with its description. The
    previous extract of each date comes from the short, sorted list of extract dates,
    used as a small lookup table (broadcast: one row per extract).
    """
    spark = per_extract.sparkSession
    pairs = [(extracts[i], extracts[i - 1]) for i in range(1, len(extracts))]
    if not pairs:
        return per_extract.limit(0).select(
            F.col("extract_date"), F.col(code).alias(code), F.lit(None).cast("string").alias("change"),
            F.lit(None).cast("string").alias("old_description"), F.lit(None).cast("string").alias("new_description"),
        )
    nxt = spark.createDataFrame(pairs, "extract_date date, prev_extract date")
    cur = per_extract.join(F.broadcast(nxt), "extract_date").select(
        "extract_date", code, F.col(desc).alias("new_description"), F.lit(True).alias("_c")
    )
    prev = per_extract.join(F.broadcast(nxt.withColumnRenamed("extract_date", "_next").withColumnRenamed("prev_extract", "extract_date")), "extract_date").select(
        F.col("_next").alias("extract_date"), code, F.col(desc).alias("old_description"), F.lit(True).alias("_p")
    )
    j = cur.join(prev, ["extract_date", code], "full_outer")
    change = (
        F.when(F.col("_p").isNull(), F.lit("added"))
        .when(F.col("_c").isNull(), F.lit("removed"))
        .when(~F.col("old_description").eqNullSafe(F.col("new_description")), F.lit(changed_label))
    )
    return j.select(
        "extract_date",
        F.col(code),
        change.alias("change"),
        "old_description",
        "new_description",
    ).where(F.col("change").isNotNull())


# ------------------------------------------------------------------ claims


def latest_claims(claims: DataFrame, tiebreak: list[Column]) -> DataFrame:
    """One row per (datasource, ClaimID), non-NULL ClaimID: the latest ModifiedDate, then ``tiebreak``."""
    from carestar.functions.columns import parse_date

    cols = claims.columns
    packed = F.struct(
        parse_date("ModifiedDate").alias("_m"),
        *[t.alias(f"_t{i}") for i, t in enumerate(tiebreak)],
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    best = claims.where(F.col("ClaimID").isNotNull()).groupBy("datasource", "ClaimID").agg(F.max(packed).alias("_b"))
    return best.select(*[F.col(f"_b._row.{c}").alias(c) for c in cols])


def claim_resubmissions(claims: DataFrame) -> DataFrame:
    """Claims with more than one row: submissions, files and distinct statuses."""
    statuses = F.array_sort(F.collect_set("ClaimStatus"))
    return (
        claims.where(F.col("ClaimID").isNotNull())
        .groupBy("datasource", "ClaimID")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_distinct("source_file").alias("files"),
            statuses.alias("statuses"),
        )
        .where(F.col("submissions") > 1)
        .withColumn("status_changed", F.size("statuses") > 1)
    )


def claim_denial_rate(latest: DataFrame) -> DataFrame:
    """Claims, denials and denial rate per hospital tag and payer."""
    return latest.groupBy("datasource", "PayorID").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("ClaimStatus") == "Denied").alias("denied"),
    ).withColumn("denial_rate", F.col("denied") / F.col("claims"))


def encounter_billing_gaps(encounters: DataFrame, silver_tx: DataFrame, claims: DataFrame) -> DataFrame:
    """Visits without a clean billing line, without a claim, or without either.

    ``claims`` are tagged claim rows. Lines and claims are counted per visit first, so that a
    visit with very many of them is one row before the joins.
    """
    visit = ["datasource", "SRC_EncounterID"]
    held = F.col("is_quarantined")
    lines = silver_tx.where(F.col("is_current")).groupBy("datasource", F.col("EncounterID").alias("SRC_EncounterID")).agg(
        F.count_if(~held).alias("clean_lines"), F.count_if(held).alias("held_lines")
    )
    hospital = F.when(F.col("datasource") == "hosa", "hos-a").when(F.col("datasource") == "hosb", "hos-b")
    claimed = claims.groupBy(hospital.alias("datasource"), F.col("EncounterID").alias("SRC_EncounterID")).agg(
        F.count_distinct("ClaimID").alias("claims")
    )
    visits = encounters.where(F.col("is_current") & ~held).select("EncounterID", *visit, "EncounterDate")
    counted = visits.join(lines, visit, "left").join(claimed, visit, "left").fillna(0, ["clean_lines", "held_lines", "claims"])
    gap = (
        F.when((F.col("clean_lines") == 0) & (F.col("claims") == 0), "neither")
        .when(F.col("clean_lines") == 0, "no_lines")
        .when(F.col("claims") == 0, "no_claim")
    )
    return counted.select(
        "EncounterID", "datasource", "EncounterDate", "clean_lines", "held_lines", "claims", gap.alias("gap")
    ).where("gap is not null")


def payer_denial_trend(latest: DataFrame) -> DataFrame:
    """Claims, denials and denial rate per payer and month, with the change from the month before.

    The change is NULL where the payer has no claims in the month before, so that a gap is
    never bridged; claims without a readable date form a month of their own, NULL.
    """
    from carestar.functions.columns import month_start, parse_date

    rates = latest.groupBy("PayorID", month_start(parse_date("ClaimDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col("ClaimStatus") == "Denied").alias("denied")
    ).withColumn("denial_rate", F.col("denied") / F.col("claims"))
    order = Window.partitionBy("PayorID").orderBy("month")
    follows = F.lag("month").over(order) == F.add_months("month", -1)
    return rates.withColumn("rate_change", F.when(follows, F.col("denial_rate") - F.lag("denial_rate").over(order)))


def possible_duplicate_charges(fact: DataFrame) -> DataFrame:
    """Services billed under several transaction ids: same patient, provider, day, procedure and type.

    ``at_risk`` is what would fall away if only the dearest line were due.
    """
    keys = ["FK_PatientID", "FK_ProviderID", "ServiceDate", "ProcedureCode", "AmountType"]
    lines = fact.where("Amount > 0").dropna(subset=keys)
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_list("TransactionID")).alias("transaction_ids"),
        F.sum("Amount").alias("charged"),
        (F.sum("Amount") - F.max("Amount")).alias("at_risk"),
    ).where("lines > 1")


def claims_reconciliation(latest_claims_df: DataFrame, fact: DataFrame) -> DataFrame:
    """Claim amount against summed charges of its current clean lines, per hospital and claim."""
    from carestar.functions.columns import parse_decimal

    tag = F.when(F.col("datasource") == "hosa", F.lit("hos-a")).when(F.col("datasource") == "hosb", F.lit("hos-b"))
    claims = latest_claims_df.select(
        tag.alias("datasource"), "ClaimID", parse_decimal("ClaimAmount").alias("claim_amount"), F.lit(True).alias("_c")
    ).where(F.col("datasource").isNotNull())
    charged = (
        fact.where(F.col("ClaimID").isNotNull())
        .groupBy("datasource", "ClaimID")
        .agg(F.sum("Amount").alias("charged"))
        .withColumn("_t", F.lit(True))
    )
    j = claims.join(charged, ["datasource", "ClaimID"], "full_outer")
    diff = F.when(F.col("_c") & F.col("_t"), F.col("claim_amount") - F.col("charged"))
    status = (
        F.when(F.col("_t").isNull(), F.lit("claim_only"))
        .when(F.col("_c").isNull(), F.lit("transactions_only"))
        .when(F.abs(diff) <= F.lit(0.01 + 1e-9), F.lit("matched"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select("datasource", "ClaimID", "claim_amount", "charged", diff.alias("difference"), status.alias("status"))


# ------------------------------------------------------------------ revenue reports over the fact


def revenue_by_department_month(fact: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Charges, payments and lines per department and service month, with the name."""
    from carestar.functions.columns import month_start

    agg = fact.groupBy("FK_DeptID", month_start("ServiceDate").alias("service_month")).agg(
        F.sum("Amount").alias("charges"), F.sum("PaidAmount").alias("payments"), F.count(F.lit(1)).alias("lines")
    )
    names = one_per_key(dim_department, "Dept_Id", {"department_name": "Name"})
    return agg.join(names, agg["FK_DeptID"] == names["Dept_Id"], "left").select(
        "FK_DeptID", "service_month", "department_name", "charges", "payments", "lines"
    )


def payer_mix(current_clean_tx: DataFrame) -> DataFrame:
    """Charges, share of the hospital's charges and lines per line of business."""
    agg = current_clean_tx.groupBy("datasource", "LineOfBusiness").agg(
        F.sum("Amount").alias("charges"), F.count(F.lit(1)).alias("lines")
    )
    total = F.sum("charges").over(Window.partitionBy("datasource"))
    return agg.select("datasource", "LineOfBusiness", "charges", F.try_divide("charges", total).alias("share"), "lines")


def collection_rate_by_payor(current_clean_tx: DataFrame) -> DataFrame:
    """Charged, paid, collection rate and unpaid lines per payer (adjustments left out)."""
    rows = current_clean_tx.where(~F.col("AmountType").eqNullSafe(F.lit("Adjustment")))
    agg = rows.groupBy("PayorID").agg(
        F.sum("Amount").alias("charged"),
        F.sum("PaidAmount").alias("paid"),
        F.count_if(F.col("PaidDate").isNull()).alias("unpaid_lines"),
    )
    rate = F.when(F.col("charged") != 0, F.col("paid") / F.col("charged"))
    return agg.select("PayorID", "charged", "paid", rate.alias("collection_rate"), "unpaid_lines")


AGING_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91-120", 91, 120))


def receivables_aging(open_lines: DataFrame, day) -> DataFrame:
    """Open unpaid lines as of ``day`` bucketed by days since service."""
    d = F.lit(day).cast("date")
    rows = open_lines.where(
        (F.col("PaidDate").isNull() | (F.col("PaidDate") > d)) & (F.col("Amount") > 0) & (F.col("ServiceDate") <= d)
    ).withColumn("_age", F.datediff(d, F.col("ServiceDate")))
    bucket = None
    for name, lo, hi in AGING_BUCKETS:
        cond = (F.col("_age") >= lo) & (F.col("_age") <= hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    bucket = bucket.otherwise(F.lit("120+"))
    return rows.groupBy("datasource", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("open_lines"), F.sum("Amount").alias("open_amount")
    )


def top_procedures_per_department(fact: DataFrame, dim_cpt: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` procedures with the highest charges per department, with descriptions."""
    sums = fact.where(F.col("ProcedureCode").isNotNull()).groupBy("FK_DeptID", "ProcedureCode").agg(
        F.sum("Amount").alias("charges")
    )
    w = Window.partitionBy("FK_DeptID").orderBy(F.col("charges").desc(), F.col("ProcedureCode").asc())
    top = sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    desc = one_per_key(dim_cpt, "cpt_codes", {"description": "procedure_code_descriptions"})
    return top.join(desc, top["ProcedureCode"].cast("string") == desc["cpt_codes"], "left").select(
        "FK_DeptID", F.col("rank").cast("int").alias("rank"), "ProcedureCode", "charges", "description"
    )


def diagnosis_frequency(fact: DataFrame, dim_icd: DataFrame) -> DataFrame:
    """Lines and distinct patients per normalised diagnosis code, with its description."""
    code = F.upper(F.trim(F.col("ICDCode")))
    agg = fact.groupBy(code.alias("icd_code")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("FK_PatientID").alias("patients")
    )
    desc = one_per_key(dim_icd, "icd_code", {"description": "code_description"}).withColumnRenamed("icd_code", "_code")
    return agg.join(desc, agg["icd_code"] == desc["_code"], "left").select("icd_code", "lines", "patients", "description")


def provider_productivity(fact: DataFrame, dim_provider: DataFrame) -> DataFrame:
    """Lines, distinct encounters and charges per provider and month, with the name."""
    from carestar.functions.columns import month_start

    enc = F.when(F.col("EncounterID").isNotNull(), F.struct("EncounterID", "datasource"))
    agg = fact.groupBy("FK_ProviderID", month_start("ServiceDate").alias("service_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(enc).alias("encounters"),
        F.sum("Amount").alias("charges"),
    )
    names = one_per_key(
        dim_provider, "ProviderID", {"provider_name": F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName"))}
    )
    return agg.join(names, agg["FK_ProviderID"] == names["ProviderID"], "left").select(
        "FK_ProviderID", "service_month", "provider_name", "lines", "encounters", "charges"
    )


def patient_visit_summary(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Per patient: encounters, first and last service, charges, payments, dimension presence."""
    agg = fact.where(F.col("FK_PatientID").isNotNull()).groupBy("FK_PatientID").agg(
        F.count_distinct("EncounterID").alias("encounters"),
        F.min("ServiceDate").alias("first_service"),
        F.max("ServiceDate").alias("last_service"),
        F.sum("Amount").alias("charges"),
        F.sum("PaidAmount").alias("payments"),
    )
    keys = dim_patient.where(F.col("patient_key").isNotNull()).select("patient_key").distinct().withColumn("_in", F.lit(True))
    return agg.join(keys, agg["FK_PatientID"] == keys["patient_key"], "left").select(
        "FK_PatientID", "encounters", "first_service", "last_service", "charges", "payments",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_dimension"),
    )


def readmissions(current_clean_encounters: DataFrame, window_days: int = 30) -> DataFrame:
    """Inpatient stays followed by another stay of the same patient within ``window_days``.

    The next stay date per patient is found on distinct (patient, date) pairs, so a patient
    with very many rows is first reduced to their distinct stay days.
    """
    stays = current_clean_encounters.where(
        (F.lower(F.trim(F.col("EncounterType"))) == "inpatient") & F.col("EncounterDate").isNotNull()
    )
    days = stays.select("PatientID", "datasource", "EncounterDate").distinct()
    w = Window.partitionBy("PatientID", "datasource").orderBy("EncounterDate")
    nxt = days.withColumn("readmit_date", F.lead("EncounterDate").over(w))
    j = stays.join(nxt, ["PatientID", "datasource", "EncounterDate"])
    gap = F.datediff("readmit_date", "EncounterDate")
    return j.where((gap >= 1) & (gap <= window_days)).select(
        "EncounterID", "PatientID", "datasource", F.col("EncounterDate").alias("index_date"), "readmit_date",
        gap.cast("int").alias("days_between"),
    )


def monthly_encounter_volume(current_clean_encounters: DataFrame) -> DataFrame:
    """Encounters and distinct patients per hospital, month and normalised type."""
    from carestar.functions.columns import month_start

    return current_clean_encounters.groupBy(
        "datasource",
        month_start("EncounterDate").alias("month"),
        F.lower(F.trim(F.col("EncounterType"))).alias("encounter_type"),
    ).agg(F.count(F.lit(1)).alias("encounters"), F.count_distinct("PatientID").alias("patients"))


def fact_wide(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact with one attribute from each dimension, found by exact key.

    Each dimension is first reduced to one row per key, so every fact row appears once.
    """
    lookups = [
        ("dim_patient", "patient_key", "gender", "patient_gender", F.col("FK_PatientID")),
        ("dim_provider", "ProviderID", "LastName", "provider_last_name", F.col("FK_ProviderID")),
        ("dim_department", "Dept_Id", "Name", "department_name", F.col("FK_DeptID")),
        ("dim_cpt_code", "cpt_codes", "procedure_code_descriptions", "procedure_description", F.col("ProcedureCode").cast("string")),
        ("dim_icd", "icd_code", "code_description", "diagnosis_description", F.col("ICDCode")),
    ]
    out = fact.select("TransactionID", "datasource", "ServiceDate", "Amount", "PaidAmount", "FK_PatientID", "FK_ProviderID", "FK_DeptID", "ProcedureCode", "ICDCode")
    for i, (dim, key, value, alias, fk) in enumerate(lookups):
        ref = one_per_key(dims[dim], key, {alias: value}).withColumnRenamed(key, f"_k{i}")
        out = out.join(ref, fk == F.col(f"_k{i}"), "left").drop(f"_k{i}")
    return out.select(
        "TransactionID", "datasource", "ServiceDate", "Amount", "PaidAmount", "patient_gender",
        "provider_last_name", "department_name", "procedure_description", "diagnosis_description",
    )


def fact_orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows and distinct values whose foreign key has no dimension row, per link."""
    links = [
        ("FK_PatientID", F.col("FK_PatientID"), "dim_patient", "patient_key"),
        ("FK_ProviderID", F.col("FK_ProviderID"), "dim_provider", "ProviderID"),
        ("FK_DeptID", F.col("FK_DeptID"), "dim_department", "Dept_Id"),
        ("ICDCode", F.col("ICDCode"), "dim_icd", "icd_code"),
        ("ProcedureCode", F.col("ProcedureCode").cast("string"), "dim_cpt_code", "cpt_codes"),
    ]
    parts = []
    for name, fk, dim, key in links:
        keys = dims[dim].select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        # rows per value first, which flattens values that very many rows share
        vals = fact.groupBy(fk.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        orphans = vals.join(keys, vals["_v"] == keys["_k"], "left_anti")
        total = F.coalesce(F.sum("_n"), F.lit(0))
        parts.append(
            orphans.agg(total.alias("orphan_rows"), F.count("_v").alias("orphan_values")).select(
                F.lit(name).alias("fk_name"), "orphan_rows", "orphan_values"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ approximate and sampled reports


def approx_distinct_patients_by_payor(fact: DataFrame) -> DataFrame:
    """Distinct patients and lines per payer and month, in one pass.

    Patients are counted by theta sketches of 2^14 entries, which are exact below that number
    and merge map-side; beyond it the error is about one percent.
    """
    from carestar.functions.columns import month_start

    patients = F.theta_sketch_estimate(F.theta_sketch_agg("FK_PatientID", 14))
    return fact.groupBy("PayorID", month_start("ServiceDate").alias("service_month")).agg(
        F.coalesce(patients, F.lit(0)).cast("long").alias("patients"), F.count(F.lit(1)).alias("lines")
    )


def approx_charge_quantiles(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile charge per procedure from a mergeable quantile sketch."""
    q = F.percentile_approx("Amount", [0.5, 0.9], accuracy)
    return fact.where(F.col("Amount") > 0).groupBy("ProcedureCode").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    ).select("ProcedureCode", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def sample_rows(df: DataFrame, fraction: float, seed: int, identity: list[str]) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a seeded hash.

    The decision depends only on the row's identity columns and the seed, never on how
    the data is partitioned, so reruns and retried tasks draw the same sample.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(fraction))


def top_codes_per_source(fact: DataFrame, k: int = 20, share: float = 0.01) -> DataFrame:
    """Most frequent diagnosis codes per hospital: the first ``k``, and all with over ``share`` of its lines."""
    counts = fact.where(F.col("ICDCode").isNotNull()).groupBy("datasource", "ICDCode").agg(
        F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("datasource").orderBy(F.col("lines").desc(), F.col("ICDCode").asc())
    ranked = counts.withColumns({"_r": F.row_number().over(w), "_n": F.sum("lines").over(Window.partitionBy("datasource"))})
    return ranked.where((F.col("_r") <= k) | (F.col("lines") > share * F.col("_n"))).drop("_r", "_n")


def claims_by_status_month(latest: DataFrame) -> DataFrame:
    """Claims, billed and paid amounts per hospital tag, status and claim month (latest row per claim)."""
    from carestar.functions.columns import month_start, parse_date, parse_decimal

    return latest.groupBy(
        "datasource", "ClaimStatus", month_start(parse_date("ClaimDate")).alias("claim_month")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(parse_decimal("ClaimAmount")).alias("billed"),
        F.sum(parse_decimal("PaidAmount")).alias("paid"),
    )


def encounter_orphans(current_clean_tx: DataFrame, silver_encounters: DataFrame) -> DataFrame:
    """Per hospital: clean billing lines whose encounter has no current encounter row.

    Encounters are matched on the source encounter id and hospital; the encounter side is
    reduced to distinct (id, hospital) pairs before the anti join.
    """
    known = (
        silver_encounters.where(F.col("is_current") & F.col("SRC_EncounterID").isNotNull())
        .select(F.col("SRC_EncounterID").alias("EncounterID"), "datasource")
        .distinct()
    )
    orphans = current_clean_tx.join(known, ["EncounterID", "datasource"], "left_anti")
    return orphans.groupBy("datasource").agg(
        F.count(F.lit(1)).alias("orphan_lines"),
        F.count_distinct("EncounterID").alias("orphan_encounters"),
        F.sum("Amount").alias("charges"),
    )
