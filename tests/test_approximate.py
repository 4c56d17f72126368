"""Approximate, sampled and learned jobs checked against exact brute-force computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.functions.columns import month_start, namespaced_key
from carestar.plans import model, reports
from carestar.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def fact(spark, sf01):
    return jobs.build_fact(spark, sf01, Warehouse.fresh(spark, "test-approx")).cache()


def test_distinct_patients_estimate_within_tolerance(spark, sf01):
    est = {(r.PayorID, r.service_month): (r.patients, r.lines) for r in jobs.approx_distinct_patients_by_payor(spark, sf01).collect()}
    table = jobs.build_silver_transactions(spark, sf01, Warehouse.fresh(spark, "test-approx-exact"))
    exact_rows = (
        table.where(F.col("is_current") & ~F.col("is_quarantined"))
        .groupBy("PayorID", month_start("ServiceDate").alias("service_month"))
        .agg(F.count_distinct(namespaced_key("PatientID", "datasource")).alias("n"), F.count(F.lit(1)).alias("lines"))
        .collect()
    )
    assert len(exact_rows) == len(est)
    good = 0
    for r in exact_rows:
        patients, lines = est[(r.PayorID, r.service_month)]
        assert lines == r.lines
        if r.n < 100:
            assert patients == r.n
        good += abs(patients - r.n) <= 0.05 * max(r.n, 1)
    assert good >= 0.95 * len(exact_rows)


def test_charge_quantiles_rank_within_one_percent(spark, fact):
    got = {r.ProcedureCode: r for r in reports.approx_charge_quantiles(fact).collect()}
    amounts = {}
    for r in fact.where(F.col("Amount") > 0).select("ProcedureCode", "Amount").collect():
        amounts.setdefault(r.ProcedureCode, []).append(r.Amount)
    for code, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[code]
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_diagnoses_cover_every_frequent_code(spark, fact):
    top = reports.top_codes_per_source(fact, 20).collect()
    exact = fact.where(F.col("ICDCode").isNotNull()).groupBy("datasource", "ICDCode").count().collect()
    totals = {}
    for r in exact:
        totals[r.datasource] = totals.get(r.datasource, 0) + r["count"]
    listed = {(r.datasource, r.ICDCode): r.lines for r in top}
    counts = {(r.datasource, r.ICDCode): r["count"] for r in exact}
    for ds in totals:
        ranked = sorted((n for (d, _), n in counts.items() if d == ds), reverse=True)
        frequent = [(d, c) for (d, c), n in counts.items() if d == ds and n > 0.01 * totals[ds]]
        assert all(k in listed for k in frequent)
        twentieth = ranked[min(19, len(ranked) - 1)]
        assert all(counts[k] >= min(twentieth, 0.01 * totals[ds]) for k in listed if k[0] == ds)
    for key, est in listed.items():
        assert abs(est - counts[key]) <= 0.001 * totals[key[0]] + 1e-9


def test_audit_sample_is_reproducible_and_sized(spark, fact):
    a = reports.sample_rows(fact, 0.05, 11, ["TransactionID", "datasource"])
    b = reports.sample_rows(fact.repartition(3), 0.05, 11, ["TransactionID", "datasource"])
    ids_a = sorted(r.TransactionID for r in a.collect())
    assert ids_a == sorted(r.TransactionID for r in b.collect())
    for row in fact.groupBy("datasource").count().collect():
        n, f = row["count"], 0.05
        got = a.where(F.col("datasource") == row.datasource).count()
        assert abs(got - f * n) <= 4 * (n * f * (1 - f)) ** 0.5


def test_denial_model_scores_every_claim(spark, sf01):
    scored = jobs.claim_denial_model(spark, sf01)
    rows = scored.collect()
    latest = reports.latest_claims(jobs._tagged_claims(spark, sf01), [F.col("source_file")])
    assert len(rows) == latest.count()
    assert all(0.0 <= r.p_denied <= 1.0 for r in rows)
    features = model.claim_features(latest)
    auc = model.held_out_auc(model.train(features), features)
    # measured on held-out claims; better than chance (see the notes for the level reached)
    assert auc > 0.55
