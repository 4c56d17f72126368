"""Payment delay, days in receivables, research extract and control totals against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
from collections import defaultdict

import pytest

from carestar import jobs
from carestar.plans import payments, research

END = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def lines():
    """Made-up billing lines: ties, open lines, bad dates and negative amounts."""
    rng = random.Random(3)
    rows = []
    for _ in range(900):
        served = END - dt.timedelta(days=rng.randrange(-5, 260)) if rng.random() < 0.97 else None
        paid = served and rng.random() < 0.6 and served + dt.timedelta(days=rng.choice([-3, 0, 7, 30, 31, 45, 90, 120]))
        rows.append((rng.choice(["p", "q", None]), rng.choice(["hos-a", "hos-b"]), rng.choice([10.1, 99.99, -5.0, None]), served, paid or None))
    rows += [("open", "hos-a", 1.0, END, None), ("all", "hos-a", 1.0, END, END), ("all", "hos-a", 1.0, END, END)]
    return rows


DDL = "PayorID string, datasource string, Amount double, ServiceDate date, PaidDate date"


def test_payment_delay_equals_plain_estimate(spark, lines):
    groups = defaultdict(list)
    for payor, _, amount, served, paid in lines:
        if amount and amount > 0 and served and served <= END and (paid is None or paid >= served):
            groups[payor].append((((paid or END) - served).days, paid is not None))
    expected = {}
    for payor, group in groups.items():
        share, shares = 1.0, {}
        for u in sorted({d for d, paid in group if paid}):
            share *= 1 - sum(d == u and paid for d, paid in group) / sum(d >= u for d, _ in group)
            shares[u] = share
        at = [min([s for u, s in shares.items() if u <= t], default=1.0) for t in (30, 60, 90)]
        median = min((u for u, s in shares.items() if s <= 0.5 + 1e-9), default=None)
        expected[payor] = (len(group), sum(not paid for _, paid in group), *map(pytest.approx, at), median)
    found = payments.payment_delay_by_payor(spark.createDataFrame(lines, DDL), END).collect()
    assert {r.PayorID: tuple(r)[1:] for r in found} == expected


def test_days_in_receivables_equal_direct_sums(spark, lines):
    charges = [(source, a, s, p) for _, source, a, s, p in lines if a and a > 0 and s]
    expected = {}
    for source, _, served, _ in charges:
        end = (served.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        if end <= END:
            own = [c for c in charges if c[0] == source]
            due = sum(a for _, a, s, p in own if s <= end and (p is None or p > end))
            recent = sum(a for _, a, s, _ in own if end - dt.timedelta(days=89) <= s <= end)
            expected[source, end] = tuple(map(pytest.approx, (due, recent, due / (recent / 90))))
    found = payments.days_in_receivables_by_month(spark.createDataFrame(lines, DDL), END).collect()
    assert {(r.datasource, r.month_end): tuple(r)[2:] for r in found} == expected
    paid = spark.createDataFrame([("p", "hos-a", 0.1, dt.date(2024, 1, 5), dt.date(2024, 1, 6))] * 3, DDL)
    assert [r.open_amount for r in payments.days_in_receivables_by_month(paid, END).collect()] == [0.0]


def test_codes_are_keyed_hashes_and_hide_the_secret(spark):
    # made-up patients and secrets
    day = dt.date(2023, 2, 28)
    born = {"1-hos-a": dt.date(2004, 2, 29), "2-hos-a": dt.date(1900, 1, 1), "3-hos-a": dt.date(2024, 1, 1), "é-hos-b": None}
    patients = spark.createDataFrame([(k, "F", b) for k, b in born.items()], "patient_key string, gender string, dob date")
    ddl = "FK_PatientID string, datasource string, ServiceDate date, VisitType string, ICDCode string, ProcedureCode int, AmountType string, Amount double, PaidAmount double"
    fact = spark.createDataFrame([(k, "hos", day, "v", "i", 1, "t", 1.0, 0.0) for k in (*born, "4-hos-a", None)], ddl)
    ages = {"1-hos-a": 18, "2-hos-a": 90}
    for secret in ("a long-kept secret", "x" * 100):
        df = research.deidentified_billing_extract(fact, patients, secret)
        code = {k: hmac.new(secret.encode(), k.encode(), hashlib.sha256).hexdigest() for k in (*born, "4-hos-a")}
        expected = {(code[k], "F" if k in born else None, ages.get(k)) for k in code} | {(None, None, None)}
        assert {(r.patient_code, r.gender, r.age) for r in df.collect()} == expected
        plan = df._jdf.queryExecution().toString()
        pads = [bytes(b ^ pad for b in secret.encode()[:8]) for pad in (0x36, 0x5C)]
        assert not any(text.lower() in plan.lower() for text in (secret, *(p.hex() for p in pads), *(p.decode("latin1") for p in pads)))


def test_control_totals_account_for_every_row(spark, sf001):
    found = jobs.load_control_totals(spark, sf001).collect()
    assert {r.table_name for r in found} == {"patients", "encounters", "transactions"}
    for r in found:
        assert r.landed_rows == r.null_key_rows + r["keys"] + r.surplus_rows
        assert r["keys"] == r.new_keys + r.changed_keys + r.unchanged_keys
    assert sum(r.changed_keys for r in found) > 0 and sum(r.unchanged_keys for r in found) > 0
    landed = spark.read.parquet(f"{sf001}/emr_transactions.parquet").count()
    assert sum(r.landed_rows for r in found if r.table_name == "transactions") == landed
