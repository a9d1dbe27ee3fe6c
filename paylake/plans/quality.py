"""Data-quality and service-level jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.text import sql_norm
from paylake.functions.timeutil import latest_instant, sql_ts
from paylake.operators import quality as q
from paylake.operators import slo
from paylake.plans import defaults as d
from paylake.plans import streams
from paylake.plans.sqltext import pct_of
from paylake.session import run_dir
from paylake.sources.sinks import save_parquet
from paylake.sources.tables import Lake

NOW = d.NOW


def _rule_sets(lake: Lake, now) -> list[tuple[str, DataFrame, dict]]:
    return [
        ("transactions", lake.ledger_txns, q.ledger_rules()),
        ("accounts", lake.account_updates, q.account_rules()),
        ("fraud_scores", lake.fraud_scores, q.score_rules()),
        ("counterparties", lake.counterparties, q.counterparty_rules()),
        ("fx_rates", lake.fx_ticks, q.fx_rules(now)),
    ]


def _checked(spark: SparkSession, table: str, df: DataFrame, rules: dict, out: str | None) -> DataFrame:
    """Rule counts; when ``out`` is given the failing rows are written there with their rule names."""
    if out:
        save_parquet(q.failing_rows(df, rules), f"{out}/failing_rows/table={table}")
    return q.rule_counts(df, rules)


def run_ledger_rule_checks(spark: SparkSession, tables_dir: str, write_failures: bool = True) -> DataFrame:
    """Transaction quality rules: pass/fail counts; failing rows written."""
    out = run_dir(spark, "ledger_rules") if write_failures else None
    return _checked(spark, "transactions", Lake(spark, tables_dir).ledger_txns, q.ledger_rules(), out)


def run_account_rule_checks(spark: SparkSession, tables_dir: str, write_failures: bool = True) -> DataFrame:
    """Account quality rules: pass/fail counts; failing rows written."""
    out = run_dir(spark, "account_rules") if write_failures else None
    return _checked(spark, "accounts", Lake(spark, tables_dir).account_updates, q.account_rules(), out)


def run_score_rule_checks(spark: SparkSession, tables_dir: str, write_failures: bool = True) -> DataFrame:
    """Fraud-score quality rules: pass/fail counts; failing rows written."""
    out = run_dir(spark, "score_rules") if write_failures else None
    return _checked(spark, "fraud_scores", Lake(spark, tables_dir).fraud_scores, q.score_rules(), out)


def run_counterparty_rule_checks(spark: SparkSession, tables_dir: str, write_failures: bool = True) -> DataFrame:
    """Counterparty quality rules: pass/fail counts; failing rows written."""
    out = run_dir(spark, "counterparty_rules") if write_failures else None
    return _checked(spark, "counterparties", Lake(spark, tables_dir).counterparties, q.counterparty_rules(), out)


def run_fx_rule_checks(spark: SparkSession, tables_dir: str, now=NOW, write_failures: bool = True) -> DataFrame:
    """Market-data quality rules: pass/fail counts; failing rows written."""
    out = run_dir(spark, "fx_rules") if write_failures else None
    return _checked(spark, "fx_rates", Lake(spark, tables_dir).fx_ticks, q.fx_rules(now), out)


def run_kyc_rule_checks(spark: SparkSession, tables_dir: str, write_failures: bool = True) -> DataFrame:
    """Rules of the ingested KYC verdicts: pass/fail counts; failing rows written."""
    out = run_dir(spark, "kyc_rules") if write_failures else None
    return _checked(spark, "kyc_verdicts", streams.run_ingest_kyc_verdicts(spark, tables_dir), q.kyc_rules(), out)


def run_bond_rule_checks(spark: SparkSession, tables_dir: str, now=NOW, write_failures: bool = True) -> DataFrame:
    """Rules of the ingested bond prices: pass/fail counts; failing rows written."""
    out = run_dir(spark, "bond_rules") if write_failures else None
    return _checked(spark, "bond_prices", streams.run_ingest_bond_prices(spark, tables_dir), q.bond_rules(now), out)


def run_kyc_invalid_transitions(spark: SparkSession, tables_dir: str, allowed=q.KYC_TRANSITIONS_ALLOWED) -> DataFrame:
    """KYC status changes that break the verification lifecycle."""
    return q.kyc_invalid_transitions(Lake(spark, tables_dir).kyc_events, allowed)


def run_quality_run(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """Every table's rules in one job: failing rows per table, one check record per rule appended to
    the run's ops log, and pass/fail counts per table and rule."""
    lake = Lake(spark, tables_dir)
    out = run_dir(spark, "quality_run")
    parts = [
        _checked(spark, t, df, rules, out).select(F.lit(t).alias("table_name"), "rule", "passed", "failed")
        for t, df, rules in _rule_sets(lake, now)
    ]
    counts = reduce(DataFrame.unionByName, parts)
    save_parquet(counts, f"{out}/rule_counts")
    result = spark.read.parquet(f"{out}/rule_counts")
    result.select(
        F.current_timestamp().alias("event_ts"), F.lit("check").alias("kind"), "table_name",
        F.col("rule").alias("rule_name"), (F.col("passed") + F.col("failed")).alias("rows_checked"),
        F.col("failed").alias("rows_failed"),
        F.when(F.col("failed") > 0, "failed").otherwise("success").alias("status"),
    ).write.mode("append").parquet(f"{out}/ops_log")
    return result


def run_check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required-field, enum and uniqueness violations of lake transactions."""
    return q.check_schema(Lake(spark, tables_dir).ledger_txns, q.LEDGER_REQUIRED, q.LEDGER_ENUMS)


def run_invalid_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes that break the transaction lifecycle."""
    return q.invalid_transitions(Lake(spark, tables_dir).ledger_txns, q.TRANSITIONS_ALLOWED)


def run_failure_breakdown(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Check failures per rule in the hour up to ``now`` (by default the latest check run) and
    their share."""
    ops = Lake(spark, tables_dir).ops_log
    if now is None:
        now = latest_instant(ops.filter(F.col("kind") == "check"), "event_ts") or NOW
    return q.failure_breakdown(ops, now)


def run_freshness(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """Minutes since each table's last write against its SLA."""
    return slo.freshness(Lake(spark, tables_dir).ops_log, now)


def run_availability(spark: SparkSession, tables_dir: str, start=d.PERIOD_START, end=d.PERIOD_END) -> DataFrame:
    """Share of successful ingest jobs per domain against its target."""
    return slo.availability(Lake(spark, tables_dir).ops_log, start, end)


def run_completeness(spark: SparkSession, tables_dir: str, tolerance: int = 10) -> DataFrame:
    """Rows written against source counts per table and 10-minute window."""
    return slo.completeness(Lake(spark, tables_dir).ops_log, tolerance)


def run_metric_rates(spark: SparkSession, tables_dir: str, width_seconds: int = 300) -> DataFrame:
    """Totals and per-second rates per 5-minute window and label set."""
    return slo.metric_rates(Lake(spark, tables_dir).ops_log, width_seconds)


def run_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency histograms and exact percentiles per kind and domain."""
    return slo.latency_quantiles(Lake(spark, tables_dir).ops_log)


def run_latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per kind and domain."""
    return slo.latency_quantiles_approx(Lake(spark, tables_dir).ops_log)


def run_consumer_lag(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """Seconds since the newest consumed message per ingest table."""
    return slo.consumer_lag(Lake(spark, tables_dir).ops_log, now)


def run_reconcile_counts(spark: SparkSession, tables_dir: str, start=d.PERIOD_START, end=d.PERIOD_END,
                         tolerance: float = 0.001) -> DataFrame:
    """Stream-reported against lake-received transaction counts."""
    lake = Lake(spark, tables_dir)
    return slo.reconcile_counts(lake.ops_log, lake.ledger_txns, start, end, tolerance)


def run_sustained_alerts(spark: SparkSession, tables_dir: str, start=d.PERIOD_START, end=d.PERIOD_END) -> DataFrame:
    """Breaches that lasted: stale tables, consumer lag, failing checks, slow queries and ingest errors."""
    return slo.service_alerts(Lake(spark, tables_dir).ops_log, start, end)


# ---------------------------------------------------------------- reference SQL

_NOW = sql_ts(NOW)
_LAST_CHECK = "(SELECT max(event_ts) FROM ops_log WHERE kind = 'check')"


def _rule_sql(table: str, rules: dict[str, str]) -> str:
    parts = [f"SELECT '{n}' AS rule, count(*) - count(*) FILTER (WHERE NOT coalesce({r}, TRUE)) AS passed, "
             f"count(*) FILTER (WHERE NOT coalesce({r}, TRUE)) AS failed FROM {table}" for n, r in rules.items()]
    return "\nUNION ALL ".join(parts)


LEDGER_RULES_SQL = {
    "amount_positive": "amount > 0",
    "booking_before_settlement": "booking_timestamp <= settlement_timestamp",
    "account_id_not_null": "account_id IS NOT NULL",
    "settled_within_3_days": "epoch_us(settlement_timestamp) - epoch_us(booking_timestamp) <= 259200000000",
    "mcc_four_digits": "regexp_full_match(merchant_category_code, '[0-9]{4}')",
}
ACCOUNT_RULES_SQL = {
    "balance_non_negative": "balance >= 0",
    "available_within_balance": "available_balance <= balance",
    "legal_account_type": "account_type IN ('CHECKING', 'SAVINGS', 'MONEY_MARKET')",
    "legal_status": "status IN ('ACTIVE', 'INACTIVE', 'CLOSED')",
}
SCORE_RULES_SQL = {
    "score_in_range": "fraud_score BETWEEN 0 AND 1",
    "level_matches_score": "risk_level = CASE WHEN fraud_score IS NULL THEN NULL WHEN fraud_score < 0.3 THEN 'LOW' "
                           "WHEN fraud_score < 0.7 THEN 'MEDIUM' WHEN fraud_score < 0.9 THEN 'HIGH' ELSE 'CRITICAL' END",
    "reasons_for_high_score": "fraud_score < 0.7 OR len(reasons) >= 1",
}
COUNTERPARTY_RULES_SQL = {
    "credit_limit_positive": "credit_limit > 0",
    "fee_in_range": "fee_percentage BETWEEN 0 AND 0.5",
    "period_in_range": "settlement_period BETWEEN 0 AND 3",
    "merchant_has_mcc": "counterparty_type <> 'merchant' OR regexp_full_match(merchant_category_code, '[0-9]{4}')",
}
FX_RULES_SQL = {
    "rate_positive": "rate > 0",
    "fresh": f"tick_ts >= {_NOW} - INTERVAL 300 SECOND",
    "pair_six_capitals": "regexp_full_match(currency_pair, '[A-Z]{6}')",
}
KYC_RULES_SQL = {
    "approved_date_before_expiry": "approved_at < expires_at",
    "approved_status_has_date": "kyc_status IS DISTINCT FROM 'APPROVED' OR approved_at IS NOT NULL",
}
BOND_RULES_SQL = {
    "yield_in_range": "yield > -1 AND yield < 100",
    "recent_timestamp": f"abs(epoch_us(price_ts) - epoch_us({_NOW})) < 300000000",
}

KYC_RULE_CHECKS_SQL = _rule_sql(f"({streams.INGEST_KYC_VERDICTS_SQL})", KYC_RULES_SQL)
BOND_RULE_CHECKS_SQL = _rule_sql(f"({streams.INGEST_BOND_PRICES_SQL})", BOND_RULES_SQL)
LEDGER_RULE_CHECKS_SQL = _rule_sql("ledger_txns", LEDGER_RULES_SQL)
ACCOUNT_RULE_CHECKS_SQL = _rule_sql("account_updates", ACCOUNT_RULES_SQL)
SCORE_RULE_CHECKS_SQL = _rule_sql("fraud_scores", SCORE_RULES_SQL)
COUNTERPARTY_RULE_CHECKS_SQL = _rule_sql("counterparties", COUNTERPARTY_RULES_SQL)
FX_RULE_CHECKS_SQL = _rule_sql("fx_ticks", FX_RULES_SQL)

QUALITY_RUN_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, * FROM ({sql})" for t, sql in [
        ("transactions", LEDGER_RULE_CHECKS_SQL), ("accounts", ACCOUNT_RULE_CHECKS_SQL),
        ("fraud_scores", SCORE_RULE_CHECKS_SQL), ("counterparties", COUNTERPARTY_RULE_CHECKS_SQL),
        ("fx_rates", FX_RULE_CHECKS_SQL)])

CHECK_SCHEMA_SQL = "\nUNION ALL ".join(
    [f"SELECT 'required' AS \"check\", '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations "
     f"FROM ledger_txns" for c in q.LEDGER_REQUIRED]
    + [f"SELECT 'enum', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)})) "
       f"FROM ledger_txns" for c, vals in q.LEDGER_ENUMS.items()]
    + ["SELECT 'unique', 'transaction_id', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM ledger_txns "
       "GROUP BY transaction_id HAVING count(*) > 1)"])

INVALID_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT transaction_id, status, ingest_timestamp FROM ledger_txns),
s AS (SELECT *, lag(status) OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp) AS from_status FROM v)
SELECT transaction_id, from_status, status AS to_status, ingest_timestamp AS "at" FROM s
WHERE from_status IS NOT NULL AND from_status IS DISTINCT FROM status
  AND NOT ((from_status = 'PENDING' AND status = 'CLEARED') OR (from_status = 'PENDING' AND status = 'REVERSED'))
"""

KYC_INVALID_TRANSITIONS_SQL = f"""
WITH e AS (SELECT event_id, {sql_norm('customer_email')} AS customer_email, {sql_norm('customer_kyc_id')} AS customer_kyc_id,
  kyc_status, changed_at FROM kyc_events),
s AS (SELECT *, lag(kyc_status) OVER (PARTITION BY customer_email, customer_kyc_id ORDER BY changed_at, event_id) AS from_status FROM e)
SELECT event_id, customer_email, customer_kyc_id, from_status, kyc_status AS to_status, changed_at FROM s
WHERE from_status <> kyc_status AND (from_status, kyc_status) NOT IN (('NOT_STARTED', 'IN_PROGRESS'),
  ('IN_PROGRESS', 'VERIFIED'), ('IN_PROGRESS', 'REJECTED'), ('VERIFIED', 'EXPIRED'))
"""

FAILURE_BREAKDOWN_SQL = f"""
WITH r AS (SELECT rule_name, count(*) AS checks, coalesce(sum(rows_failed), 0)::BIGINT AS failures FROM ops_log
  WHERE kind = 'check' AND event_ts > {_LAST_CHECK} - INTERVAL 1 HOUR AND event_ts <= {_LAST_CHECK}
  GROUP BY rule_name)
SELECT rule_name, checks, failures,
  CASE WHEN sum(failures) OVER () > 0 THEN {pct_of("failures", "sum(failures) OVER ()")} END AS share_pct FROM r
"""

FRESHNESS_SQL = f"""
WITH l AS (SELECT domain, table_name, max(event_ts) AS last_write FROM ops_log
  WHERE kind = 'ingest' AND status = 'success' AND event_ts <= {_NOW} GROUP BY 1, 2),
s AS (SELECT *, (epoch_us({_NOW}) - epoch_us(last_write)) / 60000000.0 AS minutes_since,
  CASE domain WHEN 'transactions' THEN 5 WHEN 'accounts' THEN 10 WHEN 'risk_compliance' THEN 10
    WHEN 'counterparties' THEN 60 WHEN 'market_data' THEN 1 END AS sla_minutes FROM l)
SELECT *, CASE WHEN sla_minutes IS NULL THEN NULL WHEN minutes_since > sla_minutes THEN 'critical'
  WHEN minutes_since > 0.6 * sla_minutes THEN 'warning' ELSE 'ok' END AS state FROM s
"""

AVAILABILITY_SQL = f"""
WITH a AS (SELECT domain, count(*) AS jobs, count(*) FILTER (WHERE status = 'success') AS succeeded FROM ops_log
  WHERE kind = 'ingest' AND event_ts >= {sql_ts(d.PERIOD_START)} AND event_ts < {sql_ts(d.PERIOD_END)} GROUP BY domain),
t AS (SELECT *, succeeded * 100.0 / jobs AS availability_pct,
  CASE domain WHEN 'transactions' THEN 99.9 WHEN 'accounts' THEN 99.95 WHEN 'risk_compliance' THEN 99.99
    WHEN 'counterparties' THEN 99.9 WHEN 'market_data' THEN 99.95 END::DOUBLE AS target_pct FROM a)
SELECT *, availability_pct >= target_pct AS meets_target FROM t
"""

COMPLETENESS_SQL = """
WITH c AS (SELECT domain, table_name, make_timestamp((epoch_us(event_ts) // 600000000) * 600000000) AS window_start,
  coalesce(sum(source_count), 0)::BIGINT AS source_rows, coalesce(sum(records_written), 0)::BIGINT AS written_rows
  FROM ops_log WHERE kind = 'ingest' GROUP BY 1, 2, 3)
SELECT *, source_rows - written_rows AS gap, abs(source_rows - written_rows) <= 10 AS within_tolerance,
  CASE WHEN source_rows <> 0 THEN written_rows * 100.0 / source_rows END AS completeness_pct FROM c
"""

METRIC_RATES_SQL = """
WITH m AS (SELECT make_timestamp((epoch_us(event_ts) // 300000000) * 300000000) AS window_start, domain, table_name,
  coalesce(sum(records_written), 0)::BIGINT AS records, count(*) FILTER (WHERE status = 'failed') AS errors,
  count(*) FILTER (WHERE kind = 'query') AS queries, count(*) FILTER (WHERE kind = 'check') AS checks
  FROM ops_log GROUP BY 1, 2, 3)
SELECT *, records / 300.0 AS records_per_sec, errors / 300.0 AS errors_per_sec, queries / 300.0 AS queries_per_sec,
  checks / 300.0 AS checks_per_sec FROM m
"""

LATENCY_QUANTILES_SQL = """
WITH d AS (SELECT kind, domain, duration_seconds AS x,
    row_number() OVER (PARTITION BY kind, domain ORDER BY duration_seconds) AS rn,
    count(*) OVER (PARTITION BY kind, domain) AS n
  FROM ops_log WHERE kind IN ('query', 'ingest') AND duration_seconds IS NOT NULL),
b AS (SELECT *, CASE kind WHEN 'query' THEN [1, 5, 10, 30, 60] ELSE [60, 300, 600, 1800, 3600] END AS ub FROM d)
SELECT kind, domain, count(*) AS count,
  count(*) FILTER (WHERE x <= ub[1]) AS le_1, count(*) FILTER (WHERE x <= ub[2]) AS le_2,
  count(*) FILTER (WHERE x <= ub[3]) AS le_3, count(*) FILTER (WHERE x <= ub[4]) AS le_4,
  count(*) FILTER (WHERE x <= ub[5]) AS le_5,
  min(x) FILTER (WHERE rn >= ceil(n * 50 / 100.0)) AS p50,
  min(x) FILTER (WHERE rn >= ceil(n * 95 / 100.0)) AS p95,
  min(x) FILTER (WHERE rn >= ceil(n * 99 / 100.0)) AS p99
FROM b GROUP BY kind, domain
"""

CONSUMER_LAG_SQL = f"""
WITH l AS (SELECT domain, table_name, max(last_message_ts) AS last_message FROM ops_log
  WHERE kind = 'ingest' AND last_message_ts IS NOT NULL AND event_ts <= {_NOW} GROUP BY 1, 2),
s AS (SELECT *, (epoch_us({_NOW}) - epoch_us(last_message)) / 1000000.0 AS lag_seconds,
  CASE domain WHEN 'transactions' THEN 30 WHEN 'market_data' THEN 10 END AS w,
  CASE domain WHEN 'transactions' THEN 60 WHEN 'market_data' THEN 30 END AS c FROM l)
SELECT domain, table_name, last_message, lag_seconds, CASE WHEN w IS NULL THEN NULL WHEN lag_seconds > c THEN 'critical'
  WHEN lag_seconds > w THEN 'warning' ELSE 'ok' END AS state FROM s
"""

RECONCILE_COUNTS_SQL = f"""
WITH g AS (SELECT
  (SELECT coalesce(sum(records_written), 0)::BIGINT FROM ops_log WHERE kind = 'ingest'
    AND table_name = 'raw_transactions' AND event_ts >= {sql_ts(d.PERIOD_START)}
    AND event_ts < {sql_ts(d.PERIOD_END)}) AS hot_count,
  (SELECT count(*) FROM ledger_txns WHERE ingest_timestamp >= {sql_ts(d.PERIOD_START)}
    AND ingest_timestamp < {sql_ts(d.PERIOD_END)}) AS cold_count)
SELECT hot_count, cold_count,
  CASE WHEN hot_count <> 0 THEN abs(hot_count - cold_count)::DOUBLE / hot_count END AS relative_gap,
  CASE WHEN hot_count <> 0 THEN abs(hot_count - cold_count)::DOUBLE / hot_count < 0.001 END AS within_tolerance
FROM g
"""
