"""Governance jobs over the lake tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.text import sql_norm
from paylake.functions.timeutil import sql_ts
from paylake.operators import governance as gov
from paylake.plans import defaults as d
from paylake.plans.sqltext import pct_of
from paylake.session import run_dir
from paylake.sources.sinks import save_parquet
from paylake.sources.tables import Lake, read_table
from paylake.sources.versions import remove_rows

NOW = d.NOW
LAKE_TABLES = {
    "transactions.raw_transactions": "ledger_txns",
    "accounts.accounts": "account_updates",
    "risk_compliance.fraud_scores": "fraud_scores",
    "counterparties.merchants": "counterparties",
    "market_data.fx_rates": "fx_ticks",
}


def run_hash_mask(spark: SparkSession, tables_dir: str, visible: int = 4) -> DataFrame:
    """Customer emails and KYC ids as prefix plus short SHA-256."""
    return gov.mask_customers(Lake(spark, tables_dir).bank_customers, "hash", visible)


def run_partial_mask(spark: SparkSession, tables_dir: str, visible: int = 2) -> DataFrame:
    """Customer names and KYC ids with inner characters starred."""
    return gov.mask_customers(Lake(spark, tables_dir).bank_customers, "partial", visible)


def run_apply_masking(spark: SparkSession, tables_dir: str, table: str = "transactions.raw_transactions") -> DataFrame:
    """Lake transactions masked by the column classification of their table."""
    return gov.apply_masking(Lake(spark, tables_dir).ledger_txns, table)


def run_masked_view(spark: SparkSession, tables_dir: str, role: str = "external-analyst") -> DataFrame:
    """The transaction feed as a role sees it, registered as a temporary view."""
    return gov.masked_view(Lake(spark, tables_dir).ledger_txns, role)


def run_pseudonymize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud evaluations prepared for sharing: hashed accounts, score bands, critical flag."""
    return gov.pseudonymize(Lake(spark, tables_dir).fraud_scores)


def run_decide_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-policy decisions for every access request."""
    return gov.decide_access(Lake(spark, tables_dir).access_requests)


def run_approval_sla(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """Access requests per approval tier and status: timing, SLA share, overdue count."""
    return gov.approval_sla(Lake(spark, tables_dir).access_requests, now)


def run_compliance_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention and unmasked-PII violations of the lake's column inventory."""
    lake = Lake(spark, tables_dir)
    # The stored columns, not the declared ones: a column nobody declared must show up.
    tables = {name: spark.read.parquet(lake.path(t)) for name, t in LAKE_TABLES.items()}
    return gov.compliance_violations(gov.column_inventory(spark, tables))


def run_apply_retention(spark: SparkSession, tables_dir: str, now=NOW,
                        table: str = "transactions.raw_transactions") -> DataFrame:
    """Write the kept rows as a new table version and log the expired count; the source is untouched."""
    lake = Lake(spark, tables_dir)
    out = run_dir(spark, "retention")
    kept, expired = gov.split_retention(lake.ledger_txns, "booking_timestamp", table, now)
    save_parquet(kept, f"{out}/kept")
    expired.agg(F.count(F.lit(1)).alias("expired_rows")).select(
        F.lit(table).alias("table_name"), F.lit(now).alias("run_at"), "expired_rows"
    ).write.mode("append").parquet(f"{out}/retention_log")
    return spark.read.parquet(f"{out}/kept")


def run_retention_with_exceptions(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """Expiry date per account and counterparty under the exception rules."""
    lake = Lake(spark, tables_dir)
    return gov.retention_with_exceptions(lake.account_updates, lake.counterparties, lake.ledger_txns,
                                         lake.payments, now)


def run_transaction_retention(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """Expiry of every lake transaction: fraud-flagged ones kept ten years, others seven."""
    lake = Lake(spark, tables_dir)
    return gov.transaction_expiry(lake.ledger_txns, lake.fraud_scores, now)


ERASED_TABLES = {"payments_deleted": "payments", "risk_profiles_deleted": "risk_profiles", "account_changes_deleted": "account_updates"}


def erase(spark: SparkSession, tables_dir: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Erase the requested people from payments, risk profiles and the account history; returns this run's log.

    Only files that hold rows of theirs are rewritten. The new versions are published
    below ``out_dir``: with ``tables_dir`` itself every later job reads the cleaned tables,
    with another folder those that open ``Lake(spark, tables_dir, out_dir)``. The log
    keeps when each person first asked (``requested_at`` of the requests, if given).
    """
    out = (out_dir or run_dir(spark, "erasure")).rstrip("/")
    lake, run = Lake(spark, tables_dir, out), uuid.uuid4().hex
    person = ("customer_email", "customer_kyc_id")
    log = gov.erasure_log(requests, [(column, getattr(lake, name), *person) for column, name in ERASED_TABLES.items()])
    asked = requests if "requested_at" in requests.columns else requests.withColumn("requested_at", F.lit(None).cast("timestamp"))
    asked = asked.groupBy("email", "kyc_id").agg(F.min("requested_at").alias("requested_at")).alias("a")
    same = F.expr("l.email <=> a.email AND l.kyc_id <=> a.kyc_id")
    # Counted and written before the rows are gone.
    (log.alias("l").join(asked, same).select("l.*", "a.requested_at", F.current_timestamp().alias("erased_at"), F.lit(run).alias("run"))
     .write.mode("append").parquet(f"{out}/erasure_log"))
    for name in ERASED_TABLES.values():
        remove_rows(read_table(spark, tables_dir, name), out, name, gov.erasure_keys(requests), gov.belongs_to_request(*person))
    return spark.read.parquet(f"{out}/erasure_log").filter(F.col("run") == run).select("email", "kyc_id", *ERASED_TABLES)


def run_erase_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase everyone who asked for it in the table of erasure requests."""
    return erase(spark, tables_dir, read_table(spark, tables_dir, "erasure_requests"))


_NORMAL = {c: sql_norm(c) for c in ("email", "kyc_id", "t.customer_email", "t.customer_kyc_id")}


def _deleted(table: str) -> str:
    return (f"(SELECT count(*) FROM {table} t WHERE {_NORMAL['t.customer_email']} = n.ne "
            f"AND {_NORMAL['t.customer_kyc_id']} = n.nk)")


ERASE_SUBJECTS_SQL = f"""
WITH n AS (SELECT DISTINCT email, kyc_id, {_NORMAL['email']} AS ne, {_NORMAL['kyc_id']} AS nk FROM erasure_requests)
SELECT email, kyc_id, {_deleted('payments')} AS payments_deleted,
  {_deleted('risk_profiles')} AS risk_profiles_deleted,
  {_deleted('account_updates')} AS account_changes_deleted
FROM n
"""


def run_audit_report(spark: SparkSession, tables_dir: str, start=d.PERIOD_START, end=d.PERIOD_END) -> DataFrame:
    """Who queried which table in a period, with denials, volumes and PII use."""
    return gov.audit_report(Lake(spark, tables_dir).ops_log, start, end)


def run_masking_audit(spark: SparkSession, tables_dir: str, start=d.PERIOD_START, end=d.PERIOD_END) -> DataFrame:
    """Per table and column: queries that had the column masked in a period, and distinct users."""
    return gov.masking_audit(Lake(spark, tables_dir).ops_log, start, end)


def run_aml_alerts(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """High-score fraud evaluations that no analyst reviewed within two hours."""
    lake = Lake(spark, tables_dir)
    return gov.aml_alerts(lake.fraud_scores, lake.fraud_reviews, now)


# ---------------------------------------------------------------- reference SQL

_NOW = sql_ts(NOW)


def _hash_mask_sql(c: str, visible: int = 4) -> str:
    return (f"CASE WHEN {c} IS NULL OR length({c}) <= {visible} THEN '[MASKED]' "
            f"ELSE left({c}, {visible}) || '...' || left(sha256({c}), 8) END")


def _partial_mask_sql(c: str, visible: int = 2) -> str:
    return (f"CASE WHEN {c} IS NULL OR length({c}) <= {2 * visible} THEN '[MASKED]' "
            f"ELSE left({c}, {visible}) || repeat('*', length({c}) - {2 * visible}) || right({c}, {visible}) END")


_LEDGER_MASKED = ", ".join(
    _hash_mask_sql(c) + f" AS {c}" if c in ("account_id", "account_holder_name") else c
    for c in ["transaction_id", "account_id", "account_holder_name", "amount", "currency", "merchant_id",
              "merchant_category_code", "booking_timestamp", "settlement_timestamp", "transaction_type", "status",
              "ingest_timestamp"]
)

HASH_MASK_SQL = f"""SELECT customer_id, {_hash_mask_sql('email')} AS email_masked,
  {_hash_mask_sql('kyc_id')} AS kyc_masked FROM bank_customers"""

PARTIAL_MASK_SQL = f"""SELECT customer_id, {_partial_mask_sql('name')} AS name_masked,
  {_partial_mask_sql('kyc_id')} AS kyc_masked FROM bank_customers"""

APPLY_MASKING_SQL = f"SELECT {_LEDGER_MASKED} FROM ledger_txns"
MASKED_VIEW_SQL = APPLY_MASKING_SQL

PSEUDONYMIZE_SQL = f"""
SELECT transaction_id, evaluated_at, sha256(account_id) AS account_hash, {_hash_mask_sql('account_id', 1)} AS account_hint,
  CASE WHEN fraud_score IS NULL THEN NULL WHEN fraud_score < 0.3 THEN 'LOW' WHEN fraud_score < 0.7 THEN 'MEDIUM'
       WHEN fraud_score < 0.9 THEN 'HIGH' ELSE 'CRITICAL' END AS score_band,
  CASE WHEN risk_level = 'CRITICAL' THEN 'CRITICAL' ELSE 'NON_CRITICAL' END AS level_class
FROM fraud_scores
"""

DECIDE_ACCESS_SQL = """
SELECT request_id,
  coalesce(action = 'read' AND user_role IN ('internal-analyst', 'fraud-team') AND data_sensitivity = 'public'
           AND NOT coalesce(requires_approval, FALSE), FALSE) AS allow,
  coalesce(action = 'write' OR data_sensitivity IN ('pii', 'confidential'), FALSE) AS requires_approval,
  coalesce(user_role = 'external-analyst' AND (list_contains(requested_columns, 'account_id')
           OR list_contains(requested_columns, 'account_holder_name')), FALSE) AS mask_pii,
  TRUE AS audit_required
FROM access_requests
"""

APPROVAL_SLA_SQL = f"""
WITH r AS (
  SELECT status,
    CASE WHEN data_sensitivity IN ('public', 'internal') THEN 'automatic'
         WHEN data_sensitivity IN ('confidential', 'pii') THEN 'manager'
         WHEN data_sensitivity = 'restricted' THEN 'director' ELSE 'unknown' END AS tier,
    (epoch_us(approved_at) - epoch_us(requested_at)) / 3600000000.0 AS h,
    (epoch_us({_NOW}) - epoch_us(requested_at)) / 3600000000.0 AS age
  FROM access_requests),
s AS (SELECT *, CASE tier WHEN 'manager' THEN 4.0 WHEN 'director' THEN 2.0 END AS sla FROM r)
SELECT tier, status, count(*) AS requests, count(h) AS decided, avg(h) AS mean_approval_hours,
  CASE WHEN max(sla) IS NOT NULL AND count(h) > 0 THEN {pct_of("count(*) FILTER (WHERE h <= sla)", "count(h)")} END
    AS pct_within_sla,
  count(*) FILTER (WHERE status = 'pending' AND age > sla) AS overdue
FROM s GROUP BY tier, status
"""

COMPLIANCE_VIOLATIONS_SQL = """
WITH inv AS (
  SELECT 'transactions.raw_transactions' AS table_name, column_name,
    column_name IN ('account_id', 'customer_name', 'ssn', 'account_holder_name') AS is_masked,
    2555 AS retention_days FROM (DESCRIBE ledger_txns)
  UNION ALL SELECT 'accounts.accounts', column_name, FALSE, NULL FROM (DESCRIBE account_updates)
  UNION ALL SELECT 'risk_compliance.fraud_scores', column_name, column_name IN ('account_id', 'fraud_score'), 1825
    FROM (DESCRIBE fraud_scores)
  UNION ALL SELECT 'counterparties.merchants', column_name, FALSE, 730 FROM (DESCRIBE counterparties)
  UNION ALL SELECT 'market_data.fx_rates', column_name, FALSE, 365 FROM (DESCRIBE fx_ticks)),
t AS (SELECT DISTINCT table_name, retention_days FROM inv WHERE retention_days IS NOT NULL)
SELECT table_name, NULL::VARCHAR AS column_name, 'retention_min' AS rule, retention_days::INTEGER AS retention_days
  FROM t WHERE retention_days < 365
UNION ALL SELECT table_name, NULL, 'retention_max', retention_days FROM t WHERE retention_days > 3650
UNION ALL SELECT table_name, NULL, 'risk_retention', retention_days FROM t
  WHERE table_name LIKE 'risk_compliance.%' AND retention_days < 3650
UNION ALL SELECT table_name, column_name, 'pii_unmasked', NULL FROM inv
  WHERE column_name IN ('account_id', 'ssn', 'account_holder_name') AND NOT is_masked
"""

_LEDGER_COLS = ("transaction_id, account_id, account_holder_name, amount, currency, merchant_id, "
                "merchant_category_code, booking_timestamp, settlement_timestamp, transaction_type, status, "
                "ingest_timestamp")

APPLY_RETENTION_SQL = f"""
SELECT {_LEDGER_COLS} FROM ledger_txns WHERE booking_timestamp >= {_NOW} - INTERVAL 2555 DAY
"""

RETENTION_WITH_EXCEPTIONS_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id
    ORDER BY last_updated DESC, _committed_at DESC, _batch_id DESC) AS rn FROM account_updates)
  WHERE rn = 1 AND _op <> 'D'),
acc AS (SELECT 'account' AS entity_type, account_id AS entity_id,
  CASE WHEN status = 'CLOSED' THEN last_updated + INTERVAL 1095 DAY END AS expires_at FROM cur),
b AS (SELECT merchant_id AS id, max(booking_timestamp) AS t FROM ledger_txns GROUP BY 1),
p AS (SELECT counterparty_id AS id, max(transaction_date) AS t FROM payments GROUP BY 1),
cp AS (SELECT 'counterparty' AS entity_type, c.counterparty_id AS entity_id,
  greatest(c.updated_at, b.t, p.t) + INTERVAL 730 DAY AS expires_at
  FROM counterparties c LEFT JOIN b ON c.counterparty_id = b.id LEFT JOIN p ON c.counterparty_id = p.id),
u AS (SELECT * FROM acc UNION ALL SELECT * FROM cp)
SELECT *, coalesce(expires_at <= {_NOW}, FALSE) AS expired FROM u
"""

AUDIT_REPORT_SQL = f"""
SELECT user_id, user_role, domain, table_name, count(*) AS queries,
  count(*) FILTER (WHERE status = 'denied') AS denied,
  coalesce(sum(rows_scanned), 0)::BIGINT AS rows_scanned, coalesce(sum(rows_returned), 0)::BIGINT AS rows_returned,
  count(*) FILTER (WHERE coalesce(list_has_any(columns_requested,
    ['account_id', 'account_holder_name', 'ssn', 'customer_email']), FALSE)) AS pii_queries,
  count(*) FILTER (WHERE coalesce(len(columns_masked) > 0, FALSE)) AS masked_queries
FROM ops_log WHERE kind = 'query' AND event_ts >= {sql_ts(d.PERIOD_START)} AND event_ts < {sql_ts(d.PERIOD_END)}
GROUP BY user_id, user_role, domain, table_name
"""

AML_ALERTS_SQL = f"""
SELECT transaction_id, account_id, fraud_score, evaluated_at, model_version,
  (SELECT min(reviewed_at) FROM fraud_reviews r WHERE r.transaction_id = s.transaction_id
     AND reviewed_at > evaluated_at + INTERVAL 2 HOUR AND reviewed_at <= {_NOW}) AS first_reviewed_at
FROM fraud_scores s WHERE fraud_score > 0.9 AND NOT isnan(fraud_score) AND evaluated_at + INTERVAL 2 HOUR <= {_NOW}
  AND NOT EXISTS (SELECT 1 FROM fraud_reviews r WHERE r.transaction_id = s.transaction_id
    AND reviewed_at BETWEEN evaluated_at AND evaluated_at + INTERVAL 2 HOUR)
"""

TRANSACTION_RETENTION_SQL = f"""
WITH f AS (SELECT transaction_id, bool_or(coalesce(fraud_score > 0.9 OR aml_flag, FALSE)) AS fr
  FROM fraud_scores GROUP BY transaction_id),
t AS (SELECT l.transaction_id, l.booking_timestamp, coalesce(f.fr, FALSE) AS fraudulent, FALSE AS test,
  l.booking_timestamp + to_days(CASE WHEN coalesce(f.fr, FALSE) THEN 3650 ELSE 2555 END) AS expires_at
  FROM ledger_txns l LEFT JOIN f ON l.transaction_id = f.transaction_id)
SELECT *, expires_at <= {_NOW} AS expired FROM t
"""

MASKING_AUDIT_SQL = f"""
WITH q AS (SELECT table_name, user_id, unnest(list_distinct(columns_masked)) AS column_name FROM ops_log
  WHERE kind = 'query' AND event_ts >= {sql_ts(d.PERIOD_START)} AND event_ts < {sql_ts(d.PERIOD_END)})
SELECT table_name, column_name, count(*) AS masked_queries, count(DISTINCT user_id) AS masked_users
FROM q GROUP BY table_name, column_name
"""
