"""Jobs over the lake transactions, fraud scores, merchants and KYC verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paylake.functions.timeutil import latest_instant, sql_ts
from paylake.operators import lake as lk
from paylake.operators import merchants as mc
from paylake.operators import risk as rk
from paylake.operators import silver as sv
from paylake.plans import defaults as d
from paylake.plans.sqltext import pct_of
from paylake.session import run_dir
from paylake.sources import feeds
from paylake.sources.sinks import save_parquet
from paylake.sources.tables import Lake

NOW = d.NOW
WEEK_AGO = NOW - dt.timedelta(days=7)


def run_large_transactions(spark: SparkSession, tables_dir: str, since=d.PERIOD_START, over: float = 1000,
                           n: int = 100) -> DataFrame:
    """Largest lake transactions above an amount booked after a date."""
    return lk.large_transactions(Lake(spark, tables_dir).ledger_txns, since, over, n)


def run_scored_transactions(spark: SparkSession, tables_dir: str, now=NOW, n: int = 10_000) -> DataFrame:
    """Last week's transactions with fraud scores, banded, highest first."""
    lake = Lake(spark, tables_dir)
    return lk.scored_transactions(lake.ledger_txns, lake.fraud_scores, now, n)


def build_silver_payments(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the silver payments below ``out``, and beside them the transactions that are none, with the reason."""
    lake = Lake(spark, tables_dir)
    save_parquet(sv.resolve_payments(lake.ledger_txns, lake.account_updates), f"{out}/resolved")
    resolved = spark.read.parquet(f"{out}/resolved")
    save_parquet(resolved.filter("reason IS NULL").select(*sv.SILVER_COLUMNS), f"{out}/payments")
    save_parquet(resolved.filter("reason IS NOT NULL").select("transaction_id", "reason"), f"{out}/set_apart")


def run_build_silver_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver payments from the raw ledger, with the paying customer found through the account."""
    out = run_dir(spark, "silver_payments")
    build_silver_payments(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/payments")


def run_fraud_audit(spark: SparkSession, tables_dir: str, start=d.PERIOD_START, end=d.PERIOD_END,
                    min_score: float = 0.90) -> DataFrame:
    """Transactions booked in a period with a fraud score above the threshold."""
    lake = Lake(spark, tables_dir)
    return lk.fraud_audit(lake.ledger_txns, lake.fraud_scores, start, end, min_score)


def run_block_decisions(spark: SparkSession, tables_dir: str, since=WEEK_AGO, now=NOW) -> DataFrame:
    """BLOCK/ALLOW decisions for last week's scored transactions."""
    lake = Lake(spark, tables_dir)
    return lk.block_decisions(lake.ledger_txns, lake.fraud_scores, since, now)


def run_duplicate_keys(spark: SparkSession, tables_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Transaction ids occurring more than once, with distinct versions."""
    return lk.duplicate_keys(Lake(spark, tables_dir).ledger_txns, keys)


def run_high_risk_merchants(spark: SparkSession, tables_dir: str, now=None, limit_over: float = 50_000,
                            min_avg: float = 0.5) -> DataFrame:
    """Active high-limit merchants with a high mean fraud score over the 24 hours up to ``now``
    (by default the latest booking in the ledger)."""
    lake = Lake(spark, tables_dir)
    now = now or latest_instant(lake.ledger_txns, "booking_timestamp") or NOW
    return mc.high_risk_merchants(lake.counterparties, lake.ledger_txns, lake.fraud_scores, now, limit_over, min_avg)


def run_net_settlement(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """Per merchant: cleared transactions in the settlement period, gross, fees, net."""
    lake = Lake(spark, tables_dir)
    return mc.net_settlement(lake.counterparties, lake.ledger_txns, now)


def run_settlement_close(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """Merge the current-state ledger first, then write the run date's settlement report."""
    lake = Lake(spark, tables_dir)
    out = run_dir(spark, "settlement_close")
    save_parquet(lk.current_ledger(lake.ledger_txns), f"{out}/current_ledger")
    current = spark.read.parquet(f"{out}/current_ledger")
    report = mc.net_settlement(lake.counterparties, current, now).select(
        "counterparty_id", "counterparty_name", "transaction_count", "gross_amount", "fees", "net_settlement")
    path = f"{out}/settlement_report/run_date={now.date().isoformat()}"
    save_parquet(report, path)
    return spark.read.parquet(path)


def run_daily_risk_summary(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """Today's evaluations with CRITICAL/HIGH counts and share."""
    return rk.daily_risk_summary(Lake(spark, tables_dir).fraud_scores, now)


def kyc_verdicts_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = feeds.distinct_messages(Lake(spark, tables_dir).feed_messages)
    return feeds.valid_messages(messages, "kyc-verdicts-raw")


def run_kyc_expiring(spark: SparkSession, tables_dir: str, now=NOW, days: int = 30) -> DataFrame:
    """Approved KYC verdicts expiring within the horizon, with days left."""
    return rk.kyc_expiring(kyc_verdicts_from_feed(spark, tables_dir), now, days)


def run_score_distribution(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """Last day's evaluation counts per score and level."""
    return rk.score_distribution(Lake(spark, tables_dir).fraud_scores, now)


def run_band_risk(spark: SparkSession, tables_dir: str, scale: str = "transaction") -> DataFrame:
    """Derived risk band of each evaluation compared with its stored level."""
    return rk.band_risk(Lake(spark, tables_dir).fraud_scores, scale)


# ---------------------------------------------------------------- reference SQL

_NOW = sql_ts(NOW)
_TODAY = f"date_trunc('day', {_NOW})"

LARGE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, amount, merchant_id, status FROM ledger_txns
WHERE booking_timestamp > {sql_ts(d.PERIOD_START)} AND amount > 1000
ORDER BY amount DESC, transaction_id, ingest_timestamp LIMIT 100
"""

SCORED_TRANSACTIONS_SQL = f"""
SELECT t.transaction_id, t.amount, t.merchant_id, s.fraud_score,
  CASE WHEN s.fraud_score > 0.9 THEN 'CRITICAL' WHEN s.fraud_score > 0.7 THEN 'HIGH' ELSE 'LOW' END AS risk_level
FROM ledger_txns t JOIN fraud_scores s ON t.transaction_id = s.transaction_id
WHERE t.booking_timestamp > {_TODAY} - INTERVAL 7 DAY AND s.fraud_score IS NOT NULL
ORDER BY s.fraud_score DESC, t.transaction_id, s.evaluated_at, t.ingest_timestamp LIMIT 10000
"""

FRAUD_AUDIT_SQL = f"""
SELECT t.transaction_id, t.amount, s.fraud_score, s.evaluated_at
FROM ledger_txns t JOIN fraud_scores s ON t.transaction_id = s.transaction_id
WHERE t.booking_timestamp >= {sql_ts(d.PERIOD_START)} AND t.booking_timestamp < {sql_ts(d.PERIOD_END)}
  AND s.fraud_score > 0.90
ORDER BY s.evaluated_at DESC
"""

BLOCK_DECISIONS_SQL = f"""
SELECT t.transaction_id, t.merchant_id, s.fraud_score, s.risk_level,
  CASE WHEN s.risk_level = 'CRITICAL' THEN 'BLOCK' ELSE 'ALLOW' END AS decision
FROM ledger_txns t JOIN fraud_scores s ON t.transaction_id = s.transaction_id
WHERE t.booking_timestamp > {_TODAY} - INTERVAL 7 DAY AND s.evaluated_at > {sql_ts(WEEK_AGO)}
"""

DUPLICATE_KEYS_SQL = """
SELECT transaction_id, count(*) AS occurrences, count(DISTINCT (account_id, account_holder_name, amount, currency,
  merchant_id, merchant_category_code, booking_timestamp, settlement_timestamp, transaction_type, status,
  ingest_timestamp)) AS distinct_versions
FROM ledger_txns GROUP BY transaction_id HAVING count(*) > 1
"""

HIGH_RISK_MERCHANTS_SQL = f"""
WITH r AS (SELECT t.transaction_id, t.merchant_id, t.amount, s.fraud_score FROM ledger_txns t
  LEFT JOIN fraud_scores s ON t.transaction_id = s.transaction_id
  WHERE t.booking_timestamp > (SELECT max(booking_timestamp) FROM ledger_txns) - INTERVAL 24 HOUR)
SELECT c.counterparty_id, c.counterparty_name, c.credit_limit, c.status,
  count(r.transaction_id) AS transaction_count_24h, sum(r.amount) AS total_amount_24h,
  avg(r.fraud_score) AS avg_fraud_score
FROM counterparties c LEFT JOIN r ON r.merchant_id = c.counterparty_id
WHERE c.credit_limit > 50000 AND c.status = 'ACTIVE'
GROUP BY c.counterparty_id, c.counterparty_name, c.credit_limit, c.status
HAVING avg(r.fraud_score) > 0.5
"""


def _net_settlement_sql(ledger: str, with_terms: bool) -> str:
    terms = "c.settlement_period, c.fee_percentage, " if with_terms else ""
    return f"""
SELECT c.counterparty_id, c.counterparty_name, {terms}count(*) AS transaction_count, sum(t.amount) AS gross_amount,
  round(sum(t.amount) * c.fee_percentage / 100.0, 2) AS fees,
  round(sum(t.amount) * (1 - c.fee_percentage / 100.0), 2) AS net_settlement
FROM counterparties c JOIN {ledger} t ON t.merchant_id = c.counterparty_id
WHERE t.status = 'CLEARED' AND ({_NOW}::DATE - t.booking_timestamp::DATE) < c.settlement_period
GROUP BY c.counterparty_id, c.counterparty_name, c.settlement_period, c.fee_percentage
"""


NET_SETTLEMENT_SQL = _net_settlement_sql("ledger_txns", True)
SETTLEMENT_CLOSE_SQL = _net_settlement_sql(
    "(SELECT * FROM ledger_txns QUALIFY row_number() OVER (PARTITION BY transaction_id "
    "ORDER BY ingest_timestamp DESC) = 1)", False)

DAILY_RISK_SUMMARY_SQL = f"""
SELECT {_NOW}::DATE AS report_date, count(*) AS total_transactions,
  count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical_count,
  count(*) FILTER (WHERE risk_level = 'HIGH') AS high_count,
  {pct_of("count(*) FILTER (WHERE risk_level IN ('CRITICAL', 'HIGH'))", "count(*)")}::DECIMAL(5,2) AS pct_high_risk
FROM fraud_scores WHERE evaluated_at >= {_TODAY}
"""


def _field_ok(field: str, kind: str) -> str:
    t = f"json_type(payload, '$.{field}')"
    return {
        "string": f"{t} = 'VARCHAR'",
        "number": f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')",
        "epoch_ms": f"{t} IN ('BIGINT', 'UBIGINT')",
        "boolean": f"{t} = 'BOOLEAN'",
        "string_array": f"{t} = 'ARRAY'",
    }[kind]


def feed_reason_sql(topic: str) -> str:
    """Reference SQL for the rejection reason of a message of ``topic`` (null when valid)."""
    spec = feeds.FEEDS[topic]
    missing = " OR ".join(f"coalesce(json_type(payload, '$.{n}'), 'NULL') = 'NULL'" for n, _ in spec.required)
    wrong = " OR ".join(f"NOT ({_field_ok(n, k)})" for n, k in spec.required)
    return (f"CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'unparseable' "
            f"WHEN json_type(payload) <> 'OBJECT' THEN 'unparseable' "
            f"WHEN {missing} THEN 'missing_field' WHEN {wrong} THEN 'wrong_type' END")


def feed_value_sql(field: str, kind: str, optional: bool) -> str:
    raw = {
        "string": f"json_extract_string(payload, '$.{field}')",
        "number": f"json_extract_string(payload, '$.{field}')::DOUBLE",
        "epoch_ms": f"epoch_ms(json_extract_string(payload, '$.{field}')::BIGINT)::TIMESTAMPTZ",
        "boolean": f"json_extract_string(payload, '$.{field}')::BOOLEAN",
        "string_array": f"json_extract_string(payload, '$.{field}[*]')",
    }[kind]
    return f"CASE WHEN {_field_ok(field, kind)} THEN {raw} END" if optional else raw


def valid_feed_sql(topic: str) -> str:
    """Reference SQL for the decoded valid messages of a topic (distinct partition and offset)."""
    spec = feeds.FEEDS[topic]
    fields = {}
    for n, k in spec.required:
        fields[spec.renames.get(n, n)] = feed_value_sql(n, k, False)
    for n, k in spec.optional:
        fields[spec.renames.get(n, n)] = feed_value_sql(n, k, True)
    cols = ", ".join(f"{fields[c]} AS {c}" for c in spec.output_columns())
    return f"""
SELECT kafka_partition, kafka_offset, {cols} FROM (
  SELECT * FROM feed_messages WHERE topic = '{topic}'
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY broker_ts) = 1)
WHERE ({feed_reason_sql(topic)}) IS NULL
"""


KYC_EXPIRING_SQL = f"""
SELECT kafka_partition, kafka_offset, account_id, customer_id, kyc_status, expires_at AS expiry_date,
  (expires_at::DATE - {_NOW}::DATE)::INTEGER AS days_until_expiry
FROM ({valid_feed_sql('kyc-verdicts-raw')})
WHERE kyc_status = 'APPROVED' AND expires_at < {_TODAY} + INTERVAL 30 DAY
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT fraud_score, risk_level, count(*) AS count FROM fraud_scores
WHERE evaluated_at > {_NOW} - INTERVAL 1 DAY GROUP BY fraud_score, risk_level ORDER BY fraud_score DESC
"""

BAND_RISK_SQL = """
SELECT transaction_id, evaluated_at, fraud_score, risk_level,
  CASE WHEN fraud_score IS NULL THEN NULL WHEN fraud_score < 0.3 THEN 'LOW' WHEN fraud_score < 0.7 THEN 'MEDIUM'
       WHEN fraud_score < 0.9 THEN 'HIGH' ELSE 'CRITICAL' END AS derived_level,
  (CASE WHEN fraud_score IS NULL THEN NULL WHEN fraud_score < 0.3 THEN 'LOW' WHEN fraud_score < 0.7 THEN 'MEDIUM'
       WHEN fraud_score < 0.9 THEN 'HIGH' ELSE 'CRITICAL' END) = risk_level AS agrees
FROM fraud_scores
"""

BUILD_SILVER_PAYMENTS_SQL = """
WITH t AS (SELECT * FROM ledger_txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp DESC) = 1),
o AS (SELECT * FROM account_updates QUALIFY row_number() OVER (
  PARTITION BY account_id ORDER BY last_updated DESC, _committed_at DESC, _batch_id DESC) = 1)
SELECT t.transaction_id, o.customer_email, o.customer_kyc_id, t.merchant_id AS counterparty_id, t.amount::DECIMAL(15,2) AS amount,
  t.currency, CASE t.status WHEN 'CLEARED' THEN 'executed' ELSE lower(t.status) END AS status, t.booking_timestamp AS transaction_date
FROM t JOIN o ON t.account_id = o.account_id WHERE t.merchant_id IS NOT NULL
"""
