"""Helpers that compare a job's rows with its oracle SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from carestar.plans import sql

TABLES = (
    "emr_patients_a", "emr_patients_b", "emr_encounters", "emr_transactions", "emr_providers",
    "emr_departments", "cpt_feed", "icd_nodes", "npi_search", "npi_details", "claim_files",
    "load_logs",
)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def oracle_rows(source_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql.statements()[name])
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_result, oracle_result, limit: int = 5) -> str:
    """Empty string when both hold the same columns and the same bag of rows."""
    scols, srows = spark_result
    rcols, rrows = oracle_result
    if [c.lower() for c in scols] != [c.lower() for c in rcols]:
        return f"columns differ: {scols} vs {rcols}"
    a, b = Counter(srows), Counter(rrows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return (
        f"{sum(a.values())} rows vs {sum(b.values())} oracle rows\n"
        f"only in job: {only_s}\nonly in oracle: {only_r}"
    )
