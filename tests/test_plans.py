"""Plan shape checks: no Python UDFs, no cartesian products, filters and projections at the scan."""

from __future__ import annotations

import pytest

from paylake.plans import graph as gr
from paylake.plans import lake as lk
from paylake.plans import transactions as tx


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


JOBS = [tx.run_fraud_features, tx.run_counterparty_risk, lk.run_fraud_audit, gr.run_churn_risk,
        gr.run_customer_360, lk.run_net_settlement]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian(spark, small_dir, job, capsys):
    plan = _plan(job(spark, small_dir), capsys)
    assert "Scan parquet" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir, capsys):
    plan = _plan(lk.run_fraud_audit(spark, small_dir), capsys)
    assert "PushedFilters: [IsNotNull(booking_timestamp), GreaterThanOrEqual(booking_timestamp" in plan
    assert "ReadSchema: struct<transaction_id:string,amount:double,booking_timestamp:timestamp>" in plan
