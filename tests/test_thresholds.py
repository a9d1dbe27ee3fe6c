"""Every threshold hit on both sides, on rows built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paylake.functions.bands import risk_band
from paylake.operators import transactions as tx

NOW = dt.datetime(2025, 3, 31, 12, 0, tzinfo=dt.timezone.utc)


def test_risk_bands_lower_bounds_inclusive(spark):
    scores = [None, -0.5, 0.0, 0.2999, 0.3, 0.6999, 0.7, 0.8999, 0.9, 1.0, 1.7]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [r[0] for r in df.select(risk_band("s")).collect()]
    assert got == [None, "LOW", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "CRITICAL", "CRITICAL"]
    prof = [r[0] for r in spark.createDataFrame([(0.2499,), (0.25,), (0.5,), (0.75,)], "s double")
            .select(risk_band("s", "profile")).collect()]
    assert prof == ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def test_high_risk_amount_edge(spark):
    t0 = dt.datetime(2025, 3, 31, 9, 0)
    rows = [("a", "e", "k", None, Decimal("5000.00"), "executed", t0),
            ("b", "e", "k", None, Decimal("5000.01"), "executed", t0),
            ("c", "e", "k", None, Decimal("10.00"), "failed", t0),
            ("d", "e", "k", None, Decimal("10.00"), "pending", t0),
            ("f", "e", "k", None, Decimal("10.00"), "pending", dt.datetime(2025, 3, 31, 10, 30))]
    txns = spark.createDataFrame(rows, "transaction_id string, customer_email string, customer_kyc_id string, "
                                       "counterparty_id string, amount decimal(15,2), status string, "
                                       "transaction_date timestamp")
    cps = spark.createDataFrame([], "counterparty_id string, counterparty_name string, counterparty_type string")
    got = {r["transaction_id"]: r["risk_category"] for r in tx.high_risk_transactions(txns, cps, NOW).collect()}
    assert got == {"b": "HIGH_AMOUNT", "c": "FAILED_TXN"}
    every = {r["transaction_id"]: r["risk_category"]
             for r in tx.high_risk_transactions(txns, cps, NOW, include_all=True).collect()}
    assert every == {"a": "NORMAL", "b": "HIGH_AMOUNT", "c": "FAILED_TXN", "d": "DELAYED", "f": "NORMAL"}


def test_velocity_bands(spark):
    from paylake.operators.accounts import account_velocity

    t0 = dt.datetime(2025, 3, 30)
    changes = spark.createDataFrame(
        [(f"A{n}", "C", "e", "k", "n", "CHECKING", "USD", 1.0, 1.0, "ACTIVE", t0, t0, 1, t0, "I")
         for n in (0, 20, 21, 50, 51)],
        "account_id string, customer_id string, customer_email string, customer_kyc_id string, customer_name string, "
        "account_type string, currency string, balance double, available_balance double, status string, "
        "opened_date timestamp, last_updated timestamp, _batch_id long, _committed_at timestamp, _op string")
    ledger = spark.createDataFrame(
        [(f"T{n}-{i}", f"A{n}", 1.0, t0) for n in (20, 21, 50, 51) for i in range(n)],
        "transaction_id string, account_id string, amount double, booking_timestamp timestamp")
    got = {r["account_id"]: (r["transaction_count_7d"], r["velocity_score"])
           for r in account_velocity(changes, ledger, NOW).collect()}
    assert got == {"A0": (0, "LOW"), "A20": (20, "LOW"), "A21": (21, "MEDIUM"), "A50": (50, "MEDIUM"),
                   "A51": (51, "HIGH")}
