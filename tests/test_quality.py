"""Quality rules and service-level metrics against reference SQL and hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylake.operators import quality as q
from paylake.plans import quality as p
from tests.oracle import assert_same, duck_rows, spark_rows

CASES = [
    (p.run_ledger_rule_checks, p.LEDGER_RULE_CHECKS_SQL),
    (p.run_account_rule_checks, p.ACCOUNT_RULE_CHECKS_SQL),
    (p.run_score_rule_checks, p.SCORE_RULE_CHECKS_SQL),
    (p.run_counterparty_rule_checks, p.COUNTERPARTY_RULE_CHECKS_SQL),
    (p.run_fx_rule_checks, p.FX_RULE_CHECKS_SQL),
    (p.run_kyc_rule_checks, p.KYC_RULE_CHECKS_SQL),
    (p.run_bond_rule_checks, p.BOND_RULE_CHECKS_SQL),
    (p.run_kyc_invalid_transitions, p.KYC_INVALID_TRANSITIONS_SQL),
    (p.run_quality_run, p.QUALITY_RUN_SQL),
    (p.run_check_schema, p.CHECK_SCHEMA_SQL),
    (p.run_invalid_transitions, p.INVALID_TRANSITIONS_SQL),
    (p.run_failure_breakdown, p.FAILURE_BREAKDOWN_SQL),
    (p.run_freshness, p.FRESHNESS_SQL),
    (p.run_availability, p.AVAILABILITY_SQL),
    (p.run_completeness, p.COMPLETENESS_SQL),
    (p.run_metric_rates, p.METRIC_RATES_SQL),
    (p.run_latency_quantiles, p.LATENCY_QUANTILES_SQL),
    (p.run_consumer_lag, p.CONSUMER_LAG_SQL),
    (p.run_reconcile_counts, p.RECONCILE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_failure_breakdown_with_recent_checks(spark, tables_dir):
    last = spark.read.parquet(f"{tables_dir}/ops_log.parquet").filter("kind = 'check'").agg(F.max("event_ts")).first()[0]
    now = last.replace(tzinfo=dt.timezone.utc)
    rows = spark_rows(p.run_failure_breakdown(spark, tables_dir, now=now))
    assert rows and sum(r[1] for r in rows) >= 1


def test_approximate_quantiles_within_one_percent_of_rank(spark, tables_dir):
    approx = {(r[0], r[1]): r for r in spark_rows(p.run_latency_quantiles_approx(spark, tables_dir))}
    _, durations = duck_rows(tables_dir, "SELECT kind, domain, duration_seconds FROM ops_log "
                                         "WHERE kind IN ('query', 'ingest') AND duration_seconds IS NOT NULL")
    groups = {}
    for k, dmn, x in durations:
        groups.setdefault((k, dmn), []).append(x)
    for key, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert approx[key][2] == n
        for pos, pct in ((3, 50), (4, 95), (5, 99)):
            got = approx[key][pos]
            exact_rank = -(-pct * n // 100)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, "reported value must occur in the group"
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_rules_null_passes_and_each_rule_fails_somewhere(spark):
    # Made-up ledger rows: a clean row, one breaking four rules, an all-null row, and one settled late.
    rows = [
        (10.0, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), "a1", "5411"),
        (-1.0, dt.datetime(2025, 1, 9), dt.datetime(2025, 1, 1), None, " 541"),
        (None, None, None, "a3", None),
        (5.0, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 4, 0, 0, 1), "a4", "0000"),
    ]
    df = spark.createDataFrame(rows, "amount double, booking_timestamp timestamp, settlement_timestamp timestamp, "
                                     "account_id string, merchant_category_code string")
    got = {r["rule"]: (r["passed"], r["failed"]) for r in q.rule_counts(df, q.ledger_rules()).collect()}
    assert got == {"amount_positive": (3, 1), "booking_before_settlement": (3, 1), "account_id_not_null": (3, 1),
                   "settled_within_3_days": (3, 1), "mcc_four_digits": (3, 1)}
    failing = {r["amount"]: set(r["failed_rules"]) for r in q.failing_rows(df, q.ledger_rules()).collect()}
    assert failing == {-1.0: {"amount_positive", "booking_before_settlement", "account_id_not_null", "mcc_four_digits"},
                       5.0: {"settled_within_3_days"}}
