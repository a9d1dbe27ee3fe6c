"""Audit jobs against reference SQL and rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from paylake.operators import audits as au
from paylake.plans import audits as p
from tests.oracle import assert_same

UTC = dt.timezone.utc


@pytest.mark.parametrize("job,sql", [
    (p.run_ungranted_reads, p.UNGRANTED_READS_SQL),
    (p.run_suspicious_activity_report, p.SUSPICIOUS_ACTIVITY_REPORT_SQL),
])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def at(minute: float) -> dt.datetime:
    return dt.datetime(2025, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)


def test_lag_alerts_start_between_log_rows(spark):
    # Minutes of the log row and of its newest message; the limit is one minute.
    rows = [(0, 0), (10, 3), (12, 12), (14, 14), (20, None), (40, 39)]
    log = spark.createDataFrame(
        [("ingest", "transactions", "t", at(e), None if m is None else at(m)) for e, m in rows]
        + [("ingest", "accounts", "a", at(0), at(-60)), ("ingest", "transactions", "late", at(0), at(-5))],
        "kind string, domain string, table_name string, event_ts timestamp, last_message_ts timestamp")
    got = sorted((r.table_name, r.started_at.replace(tzinfo=UTC), r.fired_at.replace(tzinfo=UTC),
                  r.ended_at and r.ended_at.replace(tzinfo=UTC), r.max_lag_seconds)
                 for r in au.consumer_lag_alerts(log, at(44)).collect())
    assert got == [
        ("late", at(0), at(5), None, 49 * 60),
        ("t", at(1), at(6), at(12), 10 * 60),
        ("t", at(15), at(20), at(40), 26 * 60),
    ]
