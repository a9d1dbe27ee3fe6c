"""Payments analytics against reference SQL, on the odd and the smallest tables."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from paylake.operators.transactions import fraud_features
from paylake.plans import transactions as p
from tests.oracle import assert_same

CASES = [
    (p.run_fraud_features, p.FRAUD_FEATURES_SQL),
    (p.run_high_risk_transactions, p.HIGH_RISK_TRANSACTIONS_SQL),
    (p.run_hourly_velocity, p.HOURLY_VELOCITY_SQL),
    (p.run_counterparty_risk, p.COUNTERPARTY_RISK_SQL),
    (p.run_customer_profiles, p.CUSTOMER_PROFILES_SQL),
    (p.run_unsettled_transactions, p.UNSETTLED_TRANSACTIONS_SQL),
    (p.run_settlement_breakdown, p.SETTLEMENT_BREAKDOWN_SQL),
    (p.run_pending_over_sla, p.PENDING_OVER_SLA_SQL),
    (p.run_recent_failures, p.RECENT_FAILURES_SQL),
    (p.run_daily_reconciliation, p.DAILY_RECONCILIATION_SQL),
    (p.run_customer_history, p.CUSTOMER_HISTORY_SQL),
    (p.run_customer_summary, p.CUSTOMER_SUMMARY_SQL),
    (p.run_customer_daily, p.CUSTOMER_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("unit", ["minute", "day"])
def test_fraud_features_bucket_size_does_not_change_results(spark, odd_dir, unit):
    from paylake.operators import transactions as tx
    from paylake.sources.tables import Lake
    from tests.oracle import spark_rows

    lake = Lake(spark, odd_dir)
    hourly = sorted(spark_rows(tx.fraud_features(lake.payments, lake.counterparties)), key=repr)
    other = sorted(spark_rows(tx.fraud_features(lake.payments, lake.counterparties, unit)), key=repr)
    assert hourly == other


def test_fraud_features_hot_customer_with_many_undated_rows(spark):
    import datetime as dt
    import random
    from collections import Counter
    from decimal import Decimal

    from paylake.operators import transactions as tx

    rnd = random.Random(3)
    t0 = dt.datetime(2025, 1, 1)
    # Made-up payments: one hot customer with many undated rows, plus others; ids are unique so
    # the order is total.
    rows = []
    for i in range(400):
        cust = ("hot@x", "k0") if i % 4 else (f"c{i % 7}@x", f"k{i % 7}")
        date = None if (cust[0] == "hot@x" and i % 3 == 0) else t0 + dt.timedelta(minutes=rnd.randint(0, 5000))
        tid = f"T{rnd.randint(0, 300):04d}-{i}"
        cp = rnd.choice(["CP1", "CP2", None])
        rows.append((tid, cust[0], cust[1], cp, Decimal(f"{rnd.randint(1, 99999) / 100:.2f}"), "executed", date))
    txns = spark.createDataFrame(rows, "transaction_id string, customer_email string, customer_kyc_id string, "
                                       "counterparty_id string, amount decimal(15,2), status string, "
                                       "transaction_date timestamp")
    cps = spark.createDataFrame([], "counterparty_id string, counterparty_name string, counterparty_type string")
    got = Counter((r["transaction_id"], r["customer_email"], r["transaction_date"],
                   r["customer_transaction_lifetime_count"], r["customer_future_transaction_count"],
                   r["last_transaction_date"], r["counterparty_transaction_total"])
                  for r in tx.fraud_features(txns, cps).collect())

    def key(r):
        return (r[6] is None, r[6] or t0, r[0])

    want = []
    for cust in {(r[1], r[2]) for r in rows}:
        mine = sorted([r for r in rows if (r[1], r[2]) == cust], key=key)
        for pos, r in enumerate(mine, 1):
            same_cp = [x for x in rows if x[3] == r[3]]
            cp_total = len(same_cp) if r[6] is None else sum(1 for x in same_cp if x[6] is not None and x[6] <= r[6])
            want.append((r[0], r[1], r[6], pos, len(mine) - pos + 1, mine[pos - 2][6] if pos > 1 else None, cp_total))
    assert Counter(want) == got


def test_many_undated_payments_get_every_position_once(spark):
    columns = ["transaction_id", "customer_email", "customer_kyc_id", "counterparty_id", "amount", "status", "transaction_date"]
    txns = spark.range(60_000).selectExpr(
        "concat('TXN', lpad(cast(id AS STRING), 13, '0')) AS transaction_id", "concat('c', id % 5) AS customer_email", "'k' AS customer_kyc_id",
        "cast(NULL AS STRING) AS counterparty_id", "cast(1 AS DECIMAL(15,2)) AS amount", "'executed' AS status", "cast(NULL AS TIMESTAMP) AS transaction_date")
    cps = spark.createDataFrame([], "counterparty_id string, counterparty_name string, counterparty_type string")
    got = fraud_features(txns.select(*columns).repartition(7), cps).groupBy("customer_email").agg(
        F.countDistinct("customer_transaction_lifetime_count"), F.max("customer_transaction_lifetime_count")).collect()
    assert [tuple(r)[1:] for r in got] == [(12_000, 12_000)] * 5
