"""Lake, merchant, risk, account-history and market jobs against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from paylake.operators import accounts
from paylake.sources.tables import Lake


def test_commit_history_gaps_across_buckets(spark, small_dir):
    from paylake.operators.accounts import commit_history
    from paylake.plans import defaults as d
    from tests.oracle import spark_rows

    changes = spark.read.parquet(f"{small_dir}/account_updates.parquet")
    whole = sorted(spark_rows(commit_history(changes, d.EARLIER, d.PERIOD_END)))
    tiny_buckets = sorted(spark_rows(commit_history(changes, d.EARLIER, d.PERIOD_END, bucket_size=3)))
    assert whole == tiny_buckets and len(whole) > 3


def test_second_restatement_changes_nothing(spark, small_dir):
    lake = Lake(spark, small_dir)
    restated = accounts.restate_balances(lake.account_updates, lake.ledger_txns)
    assert restated.count()
    # An early commit date, so that bookings after it are in the new balances.
    new = accounts.restated_versions(lake.account_updates, restated, 10**9, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    assert accounts.restate_balances(lake.account_updates.unionByName(new), lake.ledger_txns).count() == 0
