"""Bronze landing: raw feeds copied to Parquet with light, lossless clean-up.

Landing keeps every row and every value as delivered; only headers are normalised and
source tags derived. Code sets are flattened from their landed documents here (the
diagnosis tree to leaf codes, registry detail documents to one row per record).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carestar.operators.audit import log_rows
from carestar.operators.conform import normalize_columns, tag_by_path
from carestar.operators.hierarchy import tree_leaves
from carestar.operators.registry import registry_extract
from carestar.plans.silver import extract_dates
from carestar.sources.io import land_parquet, read_csv_files
from carestar.sources.parts import PartedTable
from carestar.sources.warehouse import Warehouse

# Claim file paths name the sending hospital; the first pattern found wins.
CLAIM_PATH_TAGS = [("hospital1", "hosa"), ("hospital2", "hosb")]

# Hospital entities: (entity, watermark column per hospital; None for full-refresh tables).
HOSPITAL_ENTITIES = {
    "patients": {"hos-a": "ModifiedDate", "hos-b": "Updated_Date"},
    "encounters": {"hos-a": "ModifiedDate", "hos-b": "ModifiedDate"},
    "transactions": {"hos-a": "ModifiedDate", "hos-b": "ModifiedDate"},
    "providers": {"hos-a": None, "hos-b": None},
    "departments": {"hos-a": None, "hos-b": None},
}


# Feeds of the hospitals: entity, and the hospital if all rows are from one.
HOSPITAL_FEEDS = {
    "emr_patients_a": ("patients", "hos-a"),
    "emr_patients_b": ("patients", "hos-b"),
    "emr_encounters": ("encounters", None),
    "emr_transactions": ("transactions", None),
    "emr_providers": ("providers", None),
    "emr_departments": ("departments", None),
}


def tag_claims(claims: DataFrame, path_column: str = "source_file") -> DataFrame:
    """Claim rows with ``datasource`` derived from the file path and headers normalised."""
    tagged = claims.withColumn("datasource", tag_by_path(F.col(path_column), CLAIM_PATH_TAGS))
    return normalize_columns(tagged, lower=False)


def claims_table(wh: Warehouse, claims: DataFrame) -> PartedTable:
    """The bronze claims table, with at least the columns of ``claims`` and those of earlier loads."""
    return PartedTable(wh, "bronze", "claims_data", claims.schema)


def land_claims(wh: Warehouse, claims: DataFrame) -> DataFrame:
    """Bronze claims: a raw-header Parquet copy, then the table replaced with merged schema."""
    tagged_raw = claims.withColumn("datasource", tag_by_path(F.col("source_file"), CLAIM_PATH_TAGS))
    copy = wh.path("landing", "bronze", "claims")
    land_parquet(tagged_raw, copy)
    rows = normalize_columns(wh.spark.read.parquet(copy), lower=False)
    table = claims_table(wh, rows)
    return table.publish([table.write(rows)], {})


def land_claims_csv(wh: Warehouse, folder: str) -> DataFrame:
    """Bronze claims from the CSV files below a landing folder, whatever columns each has.

    Columns are matched by name, and one that a file lacks is NULL. ``source_file`` is the
    file's path below the folder.
    """
    claims = read_csv_files(wh.spark, folder, path_column="source_file")
    return land_claims(wh, claims)


def cpt_bronze(cpt_feed: DataFrame) -> DataFrame:
    """Procedure code rows with lower-case, underscored headers; values untouched."""
    return normalize_columns(cpt_feed, lower=True)


def land_cpt_codes(wh: Warehouse, cpt_feed: DataFrame) -> DataFrame:
    """Overwrite the bronze procedure code folder; return its rows."""
    rows = cpt_bronze(cpt_feed)
    path = wh.path("landing", "bronze", "cpt_codes")
    land_parquet(rows, path)
    return wh.spark.read.parquet(path)


def icd_leaf_rows(icd_nodes: DataFrame) -> DataFrame:
    """Leaf codes of each release of the diagnosis tree, as bronze code rows."""
    leaves = tree_leaves(icd_nodes, "extract_date")
    return leaves.select(
        F.col("code").alias("icd_code"),
        F.lit("ICD-10").alias("icd_code_type"),
        F.coalesce(F.col("title").getField("@value"), F.lit("")).alias("code_description"),
        F.col("extract_date").alias("inserted_date"),
        F.col("extract_date").alias("updated_date"),
        F.lit(True).alias("is_current_flag"),
        "extract_date",
    )


def land_icd_codes(wh: Warehouse, icd_nodes: DataFrame) -> DataFrame:
    """Overwrite the bronze diagnosis code folder with every release's leaves; return them."""
    path = wh.path("landing", "bronze", "icd_codes")
    land_parquet(icd_leaf_rows(icd_nodes), path)
    return wh.spark.read.parquet(path)


def npi_rows(
    search: DataFrame,
    details: DataFrame,
    state: str,
    city: str,
    extract: dt.date,
    as_of: Column,
) -> DataFrame:
    """Bronze registry rows of one extract for a state and city, stamped ``as_of``."""
    return registry_extract(search, details, state, city, extract, as_of)


def land_npi_extract(
    wh: Warehouse,
    search: DataFrame,
    details: DataFrame,
    state: str,
    city: str,
    extract: dt.date,
    as_of: dt.date,
) -> DataFrame:
    """Bronze registry rows for one extract; an empty extract keeps the earlier table."""
    rows = npi_rows(search, details, state, city, extract, F.lit(as_of).cast("date"))
    if rows.isEmpty() and wh.exists("bronze", "npi_extract"):
        return wh.read("bronze", "npi_extract")
    land_parquet(rows, wh.path("landing", "bronze", "npi_extract", f"extract={extract.isoformat()}"))
    return wh.publish("bronze", "npi_extract", rows)


def npi_rows_all_extracts(search: DataFrame, details: DataFrame, state: str, city: str) -> DataFrame:
    """Registry rows for every extract present in the search table, tagged by extract date."""
    frames = []
    for day in extract_dates(search):
        frames.append(
            npi_rows(search, details, state, city, day, F.lit(day).cast("date")).withColumn(
                "extract_date", F.lit(day).cast("date")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def hospital_extract_groups(
    patients_a: DataFrame,
    patients_b: DataFrame,
    encounters: DataFrame,
    transactions: DataFrame,
    providers: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """One row per hospital, entity and extract with the number of rows delivered."""
    def counts(df: DataFrame, entity: str, source: Column, has_extract: bool) -> DataFrame:
        ext = F.col("extract_date") if has_extract else F.lit(None).cast("date")
        return (
            df.select(source.alias("data_source"), ext.alias("extract_date"))
            .groupBy("data_source", "extract_date")
            .agg(F.count(F.lit(1)).alias("rows_copied"))
            .withColumn("tablename", F.lit(f"dbo.{entity}"))
        )

    parts = [
        counts(patients_a, "patients", F.lit("hos-a"), True),
        counts(patients_b, "patients", F.lit("hos-b"), True),
        counts(encounters, "encounters", F.col("datasource"), True),
        counts(transactions, "transactions", F.col("datasource"), True),
        counts(providers, "providers", F.col("datasource"), False),
        counts(departments, "departments", F.col("datasource"), False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    wm = F.lit(None).cast("string")
    for entity, per_source in HOSPITAL_ENTITIES.items():
        for source, column in per_source.items():
            if column is not None:
                wm = F.when(
                    (F.col("tablename") == f"dbo.{entity}") & (F.col("data_source") == source), F.lit(column)
                ).otherwise(wm)
    return out.select(
        "data_source", "tablename", "extract_date", F.col("rows_copied").cast("long"),
        wm.alias("watermarkcolumnname"),
    )


def land_extract(wh: Warehouse, feeds: dict[str, DataFrame], day: dt.date) -> tuple[dict[str, DataFrame], DataFrame]:
    """Copy one extract of both hospitals to bronze; return the copies by feed, and its loads.

    Providers and departments come whole with every extract. A load is one hospital's rows of
    one entity; the write itself counts them.
    """
    copies, loads = {}, []
    for feed, (entity, hospital) in HOSPITAL_FEEDS.items():
        rows = feeds[feed]
        if "extract_date" in rows.columns:
            rows = rows.where(F.col("extract_date") == F.lit(day))
        source = F.lit(hospital) if hospital else F.col("datasource")
        sources = HOSPITAL_ENTITIES[entity]
        written = Observation()
        counted = rows.observe(written, *[F.count_if(source == name).alias(name) for name in sources])
        copies[feed] = landed_copy(counted, wh.path("landing", "bronze", "hospital", f"extract={day.isoformat()}", feed))
        loads += [(name, f"dbo.{entity}", written.get[name], column) for name, column in sources.items() if written.get[name]]
    return copies, wh.spark.createDataFrame(loads, "data_source string, tablename string, rows_copied long, watermarkcolumnname string")


def landed_copy(rows: DataFrame, path: str) -> DataFrame:
    """Write a bronze Parquet copy and read it back."""
    land_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def land_hospital_extracts(
    wh: Warehouse,
    patients_a: DataFrame,
    patients_b: DataFrame,
    encounters: DataFrame,
    transactions: DataFrame,
    providers: DataFrame,
    departments: DataFrame,
    as_of: Column,
    log: DataFrame,
) -> DataFrame:
    """Copy each hospital extract to bronze Parquet and log one row per load.

    Copies are written partitioned by hospital and extract date (one folder per hospital,
    entity and extract) in one job per entity, instead of a job per folder.
    """
    base = wh.path("landing", "bronze", "hospital")
    patients_a.write.mode("overwrite").partitionBy("extract_date").parquet(f"{base}/patients/hospital=hos-a")
    patients_b.write.mode("overwrite").partitionBy("extract_date").parquet(f"{base}/patients/hospital=hos-b")
    for entity, df in {"encounters": encounters, "transactions": transactions}.items():
        df.write.mode("overwrite").partitionBy("datasource", "extract_date").parquet(f"{base}/{entity}")
    for entity, df in {"providers": providers, "departments": departments}.items():
        df.write.mode("overwrite").partitionBy("datasource").parquet(f"{base}/{entity}")
    groups = hospital_extract_groups(patients_a, patients_b, encounters, transactions, providers, departments)
    wh.ensure_schema("audit")
    if not wh.exists("audit", "load_logs"):
        wh.publish("audit", "load_logs", log)
    loads = groups.select("data_source", "tablename", "rows_copied", "watermarkcolumnname")
    wh.append("audit", "load_logs", log_rows(wh.read("audit", "load_logs"), loads, as_of))
    return groups.select("data_source", "tablename", "extract_date", "rows_copied")
