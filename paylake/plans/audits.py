"""Audit jobs over access requests, fraud scores and the platform event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.functions.timeutil import sql_ts
from paylake.operators import audits as au
from paylake.plans import defaults as d
from paylake.sources.tables import Lake


def run_ungranted_reads(spark: SparkSession, tables_dir: str, start=d.PERIOD_START, end=d.PERIOD_END) -> DataFrame:
    """Users who read a domain's tables while no access grant covered them."""
    lake = Lake(spark, tables_dir)
    return au.ungranted_reads(lake.ops_log, lake.access_requests, start, end)


def run_suspicious_activity_report(spark: SparkSession, tables_dir: str, as_of=d.AS_OF, now=d.NOW) -> DataFrame:
    """Flagged accounts: what was known on a past date, what appeared since, and the amounts moved."""
    lake = Lake(spark, tables_dir)
    return au.suspicious_activity_report(lake.fraud_scores, lake.ledger_txns, as_of, now)


def run_consumer_lag_alerts(spark: SparkSession, tables_dir: str, now=d.NOW) -> DataFrame:
    """Stretches of at least five minutes in which a table's ingest was critically behind."""
    return au.consumer_lag_alerts(Lake(spark, tables_dir).ops_log, now)


# ---------------------------------------------------------------- reference SQL

_PRODUCT = "CASE domain " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in au.DATA_PRODUCTS.items()) + " END"

UNGRANTED_READS_SQL = f"""
SELECT user_id, domain, table_name, count(*) AS uncovered_reads,
  coalesce(sum(rows_returned), 0)::BIGINT AS rows_returned, min(event_ts) AS first_read, max(event_ts) AS last_read
FROM (SELECT *, {_PRODUCT} AS product FROM ops_log) r
WHERE kind = 'query' AND status = 'success' AND user_id IS NOT NULL AND product IS NOT NULL
  AND event_ts >= {sql_ts(d.PERIOD_START)} AND event_ts < {sql_ts(d.PERIOD_END)}
  AND NOT EXISTS (SELECT 1 FROM access_requests g WHERE g.status = 'approved' AND g.user_id = r.user_id
    AND g.data_product_id = r.product AND g.approved_at <= r.event_ts
    AND (g.time_limit_days IS NULL OR epoch_us(r.event_ts) < epoch_us(g.approved_at) + g.time_limit_days::BIGINT * 86400000000))
GROUP BY user_id, domain, table_name
"""

SUSPICIOUS_ACTIVITY_REPORT_SQL = f"""
WITH s AS (SELECT *, coalesce(aml_flag, FALSE) OR coalesce(sanctions_match, FALSE) AS flagged,
    nullif(coalesce(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], risk_level), 0), 0) AS level
  FROM fraud_scores WHERE evaluated_at <= {sql_ts(d.NOW)}),
a AS (SELECT account_id, min(evaluated_at) FILTER (WHERE flagged) AS first_flagged_at,
    max(level) FILTER (WHERE evaluated_at <= {sql_ts(d.AS_OF)}) AS t, max(level) AS n FROM s GROUP BY account_id),
l AS (SELECT transaction_id, amount FROM ledger_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp DESC) = 1),
m AS (SELECT f.account_id, count(f.transaction_id) AS c, coalesce(sum(l.amount), 0) AS amount
  FROM (SELECT DISTINCT account_id, transaction_id FROM s WHERE flagged) f
  LEFT JOIN l ON l.transaction_id = f.transaction_id GROUP BY f.account_id)
SELECT a.account_id, first_flagged_at, first_flagged_at <= {sql_ts(d.AS_OF)} AS known_then,
  ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][t] AS level_then, ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][n] AS level_now,
  coalesce(n > t, FALSE) AS escalated, m.c AS flagged_transactions, m.amount AS flagged_amount
FROM a JOIN m ON m.account_id IS NOT DISTINCT FROM a.account_id
"""
