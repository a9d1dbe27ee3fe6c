"""Jobs over the silver payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.functions.timeutil import sql_ts
from paylake.operators import transactions as tx
from paylake.plans import defaults as d
from paylake.plans.sqltext import pct_of, round_ratio
from paylake.sources.tables import Lake


def run_fraud_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment: running and remaining customer counts, gap to the previous payment, counterparty running count, amount statistics, risk flag."""
    lake = Lake(spark, tables_dir)
    return tx.fraud_features(lake.payments, lake.counterparties)


def run_high_risk_transactions(spark: SparkSession, tables_dir: str, now=d.NOW, threshold: float = 5000,
                               include_all: bool = False) -> DataFrame:
    """Payments over the amount threshold or failed, labelled by their first matching risk category."""
    lake = Lake(spark, tables_dir)
    return tx.high_risk_transactions(lake.payments, lake.counterparties, now, threshold, include_all)


def run_hourly_velocity(spark: SparkSession, tables_dir: str, more_than: int = 3) -> DataFrame:
    """Customer-hours with more than `more_than` payments: count, total, maximum, distinct counterparties."""
    return tx.hourly_velocity(Lake(spark, tables_dir).payments, more_than)


def run_counterparty_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counterparty: outcome counts, failure rate, amount statistics, distinct customer emails."""
    lake = Lake(spark, tables_dir)
    return tx.counterparty_risk(lake.payments, lake.counterparties)


def run_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: activity, spend statistics, first/last payment and failure rate."""
    return tx.customer_profiles(Lake(spark, tables_dir).payments)


def run_unsettled_transactions(spark: SparkSession, tables_dir: str, now=d.NOW, n: int = 100) -> DataFrame:
    """The oldest non-executed payments with their age."""
    lake = Lake(spark, tables_dir)
    return tx.unsettled(lake.payments, lake.counterparties, now, n)


def run_settlement_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counterparty and status: count, total, mean, oldest and newest payment."""
    lake = Lake(spark, tables_dir)
    return tx.settlement_breakdown(lake.payments, lake.counterparties)


def run_pending_over_sla(spark: SparkSession, tables_dir: str, now=d.NOW, hours: float = 1) -> DataFrame:
    """Pending payments older than the settlement SLA."""
    lake = Lake(spark, tables_dir)
    return tx.pending_over_sla(lake.payments, lake.counterparties, now, hours)


def run_recent_failures(spark: SparkSession, tables_dir: str, now=d.NOW, n: int = 50) -> DataFrame:
    """The newest failed payments with days since the failure."""
    lake = Lake(spark, tables_dir)
    return tx.recent_failures(lake.payments, lake.counterparties, now, n)


def run_daily_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: payments and amounts per status."""
    return tx.daily_reconciliation(Lake(spark, tables_dir).payments)


def _customer(lake: Lake, email: str | None, kyc_id: str | None) -> tuple[str, str]:
    if email is not None and kyc_id is not None:
        return email, kyc_id
    row = tx.busiest_customer(lake.payments).first()
    return row["customer_email"], row["customer_kyc_id"]


def run_customer_history(spark: SparkSession, tables_dir: str, email: str | None = None,
                         kyc_id: str | None = None, n: int = 100) -> DataFrame:
    """One customer's newest payments with counterparty details (the busiest customer by default)."""
    lake = Lake(spark, tables_dir)
    email, kyc_id = _customer(lake, email, kyc_id)
    return tx.customer_history(lake.payments, lake.counterparties, email, kyc_id, n)


def run_customer_summary(spark: SparkSession, tables_dir: str, email: str | None = None,
                         kyc_id: str | None = None) -> DataFrame:
    """One customer's payment count, total, per-status counts and date range."""
    lake = Lake(spark, tables_dir)
    email, kyc_id = _customer(lake, email, kyc_id)
    return tx.customer_summary(lake.payments, email, kyc_id)


def run_customer_daily(spark: SparkSession, tables_dir: str, email: str | None = None,
                       kyc_id: str | None = None) -> DataFrame:
    """One customer's payments per calendar day, newest first."""
    lake = Lake(spark, tables_dir)
    email, kyc_id = _customer(lake, email, kyc_id)
    return tx.customer_daily(lake.payments, email, kyc_id)


_NOW = sql_ts(d.NOW)
_CP_JOIN = "LEFT JOIN counterparties c ON p.counterparty_id = c.counterparty_id"
_BUSIEST = """busiest AS (
  SELECT customer_email, customer_kyc_id FROM payments GROUP BY customer_email, customer_kyc_id
  ORDER BY count(*) DESC, customer_email, customer_kyc_id LIMIT 1)"""

FRAUD_FEATURES_SQL = f"""
SELECT p.transaction_id, p.customer_email, p.customer_kyc_id, p.counterparty_id,
  c.counterparty_name, c.counterparty_type, p.amount, p.status AS transaction_status, p.transaction_date,
  row_number() OVER w AS customer_transaction_lifetime_count,
  count(*) OVER (PARTITION BY p.customer_email, p.customer_kyc_id) - row_number() OVER w + 1
    AS customer_future_transaction_count,
  lag(p.transaction_date) OVER w AS last_transaction_date,
  (epoch_us(p.transaction_date) - epoch_us(lag(p.transaction_date) OVER w)) / 3600000000.0
    AS hours_since_last_transaction,
  count(*) OVER (PARTITION BY p.counterparty_id ORDER BY p.transaction_date ASC NULLS LAST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS counterparty_transaction_total,
  (sum(p.amount) OVER (PARTITION BY p.customer_email, p.customer_kyc_id))::DOUBLE / count(p.amount) OVER (PARTITION BY p.customer_email, p.customer_kyc_id) AS customer_avg_amount,
  stddev_samp(p.amount::DOUBLE) OVER (PARTITION BY p.customer_email, p.customer_kyc_id) AS customer_stddev_amount,
  (p.amount > 5000 OR p.status = 'failed') AS risk_flag
FROM payments p {_CP_JOIN}
WINDOW w AS (PARTITION BY p.customer_email, p.customer_kyc_id
             ORDER BY p.transaction_date ASC NULLS LAST, p.transaction_id)
"""

HIGH_RISK_TRANSACTIONS_SQL = f"""
SELECT p.transaction_id, p.customer_email, p.counterparty_id, c.counterparty_name, p.amount, p.status,
  p.transaction_date,
  CASE WHEN p.amount > 5000 THEN 'HIGH_AMOUNT' WHEN p.status = 'failed' THEN 'FAILED_TXN'
       WHEN p.status = 'pending' AND epoch_us({_NOW}) - epoch_us(p.transaction_date) > 7200000000 THEN 'DELAYED'
       ELSE 'NORMAL' END AS risk_category
FROM payments p {_CP_JOIN}
WHERE p.amount > 5000 OR p.status = 'failed'
ORDER BY p.transaction_date DESC NULLS LAST
"""

HOURLY_VELOCITY_SQL = """
SELECT customer_email, customer_kyc_id, date_trunc('hour', transaction_date) AS transaction_hour,
  count(*) AS transactions_per_hour, sum(amount)::DECIMAL(25,2) AS total_amount_per_hour,
  max(amount) AS max_amount, count(DISTINCT counterparty_id) AS unique_counterparties
FROM payments GROUP BY 1, 2, 3 HAVING count(*) > 3
ORDER BY transaction_hour DESC NULLS LAST
"""

COUNTERPARTY_RISK_SQL = f"""
SELECT p.counterparty_id, any_value(c.counterparty_name) AS counterparty_name,
  any_value(c.counterparty_type) AS counterparty_type, count(*) AS total_transactions,
  count(*) FILTER (WHERE p.status = 'executed') AS successful_count,
  count(*) FILTER (WHERE p.status = 'failed') AS failed_count,
  {pct_of("count(*) FILTER (WHERE p.status = 'failed')", "count(*)")}::DECIMAL(5,2) AS failure_rate,
  sum(p.amount)::DECIMAL(25,2) AS total_volume, sum(p.amount)::DOUBLE / count(p.amount) AS avg_amount,
  min(p.amount) AS min_amount, max(p.amount) AS max_amount,
  count(DISTINCT p.customer_email) AS unique_customers
FROM payments p {_CP_JOIN}
GROUP BY p.counterparty_id
ORDER BY failed_count DESC, total_transactions DESC
"""

CUSTOMER_PROFILES_SQL = f"""
SELECT customer_email, customer_kyc_id, count(*) AS total_transactions,
  count(DISTINCT counterparty_id) AS unique_counterparties,
  count(DISTINCT transaction_date::DATE) AS active_days,
  sum(amount)::DECIMAL(25,2) AS total_spend, sum(amount)::DOUBLE / count(amount) AS avg_transaction,
  stddev_samp(amount::DOUBLE) AS amount_volatility, max(amount) AS max_transaction,
  min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
  count(*) FILTER (WHERE status = 'failed') AS failed_transactions,
  {pct_of("count(*) FILTER (WHERE status = 'failed')", "count(*)")}::DECIMAL(5,2) AS failure_rate
FROM payments GROUP BY customer_email, customer_kyc_id
ORDER BY failure_rate DESC, total_spend DESC
"""

UNSETTLED_TRANSACTIONS_SQL = f"""
WITH top AS (
  SELECT * FROM payments WHERE status <> 'executed'
  ORDER BY transaction_date ASC NULLS LAST, transaction_id, created_at LIMIT 100)
SELECT p.transaction_id, p.customer_email, p.counterparty_id, c.counterparty_name, p.amount,
  p.status AS transaction_status, p.transaction_date,
  (epoch_us({_NOW}) - epoch_us(p.transaction_date)) / 1000000.0 AS seconds_since_transaction,
  trunc((epoch_us({_NOW}) - epoch_us(p.transaction_date)) / 86400000000.0)::INTEGER AS days_pending,
  p.created_at AS loaded_at
FROM top p {_CP_JOIN}
"""

SETTLEMENT_BREAKDOWN_SQL = f"""
SELECT p.counterparty_id, any_value(c.counterparty_name) AS counterparty_name, p.status,
  count(*) AS transaction_count, sum(p.amount)::DECIMAL(25,2) AS total_amount,
  sum(p.amount)::DOUBLE / count(p.amount) AS avg_amount, min(p.transaction_date) AS oldest_transaction,
  max(p.transaction_date) AS newest_transaction
FROM payments p {_CP_JOIN}
GROUP BY p.counterparty_id, p.status ORDER BY p.counterparty_id, p.status
"""

PENDING_OVER_SLA_SQL = f"""
SELECT p.transaction_id, p.customer_email, p.counterparty_id, c.counterparty_name, p.amount,
  (epoch_us({_NOW}) - epoch_us(p.transaction_date)) / 1000000.0 AS seconds_pending,
  {round_ratio(f"epoch_us({_NOW}) - epoch_us(p.transaction_date)", "3600000000")}::DECIMAL(12,2) AS hours_pending
FROM payments p {_CP_JOIN}
WHERE p.status = 'pending' AND p.transaction_date IS NOT NULL
  AND (epoch_us({_NOW}) - epoch_us(p.transaction_date)) / 1000000.0 > 3600
ORDER BY seconds_pending DESC
"""

RECENT_FAILURES_SQL = f"""
WITH top AS (
  SELECT * FROM payments WHERE status = 'failed'
  ORDER BY transaction_date DESC NULLS FIRST, transaction_id, created_at LIMIT 50)
SELECT p.transaction_id, p.customer_email, p.customer_kyc_id, p.counterparty_id, c.counterparty_name,
  p.amount, p.transaction_date, p.created_at,
  trunc((epoch_us({_NOW}) - epoch_us(p.transaction_date)) / 86400000000.0)::INTEGER AS days_since_failure
FROM top p {_CP_JOIN}
"""

DAILY_RECONCILIATION_SQL = """
SELECT transaction_date::DATE AS settlement_date, count(*) AS total_transactions,
  count(*) FILTER (WHERE status = 'executed') AS executed,
  count(*) FILTER (WHERE status = 'pending') AS pending,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  coalesce(sum(amount) FILTER (WHERE status = 'executed'), 0)::DECIMAL(25,2) AS executed_amount,
  coalesce(sum(amount) FILTER (WHERE status = 'pending'), 0)::DECIMAL(25,2) AS pending_amount,
  coalesce(sum(amount) FILTER (WHERE status = 'failed'), 0)::DECIMAL(25,2) AS failed_amount
FROM payments GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

CUSTOMER_HISTORY_SQL = f"""
WITH {_BUSIEST},
top AS (
  SELECT p.* FROM payments p JOIN busiest b
    ON p.customer_email = b.customer_email AND p.customer_kyc_id = b.customer_kyc_id
  ORDER BY p.transaction_date DESC NULLS FIRST, p.transaction_id, p.created_at LIMIT 100)
SELECT p.transaction_id, p.customer_email, p.customer_kyc_id, p.counterparty_id, c.counterparty_name,
  c.counterparty_type, p.amount, p.status, p.transaction_date, p.created_at AS loaded_at
FROM top p {_CP_JOIN}
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {_BUSIEST}
SELECT p.customer_email, p.customer_kyc_id, count(*) AS transaction_count,
  sum(p.amount)::DECIMAL(25,2) AS total_amount,
  count(*) FILTER (WHERE p.status = 'executed') AS executed_count,
  count(*) FILTER (WHERE p.status = 'pending') AS pending_count,
  count(*) FILTER (WHERE p.status = 'failed') AS failed_count,
  min(p.transaction_date) AS first_transaction, max(p.transaction_date) AS last_transaction
FROM payments p JOIN busiest b ON p.customer_email = b.customer_email AND p.customer_kyc_id = b.customer_kyc_id
GROUP BY p.customer_email, p.customer_kyc_id
"""

CUSTOMER_DAILY_SQL = f"""
WITH {_BUSIEST}
SELECT p.transaction_date::DATE AS transaction_day, count(*) AS daily_count,
  sum(p.amount)::DECIMAL(25,2) AS daily_total, count(DISTINCT p.counterparty_id) AS unique_counterparties
FROM payments p JOIN busiest b ON p.customer_email = b.customer_email AND p.customer_kyc_id = b.customer_kyc_id
GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""
