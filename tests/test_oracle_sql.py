"""Each job with an oracle statement returns the statement's rows (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from carestar import jobs
from carestar.plans import sql
from tests.sql_oracle import diff, oracle_rows, spark_rows

NAMES = sorted(n for n in sql.statements() if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_sql(spark, sf001, name):
    got = spark_rows(getattr(jobs, name)(spark, sf001))
    assert diff(got, oracle_rows(sf001, name)) == ""


ODD = ["silver_patients", "silver_transactions", "silver_cpt_codes", "claim_resubmissions", "land_icd_codes", "quarantine_summary"]
