"""Explicit schemas of the lake tables (Spark DDL). Reads never infer."""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "feed_messages": (
        "topic STRING, kafka_partition INT, kafka_offset BIGINT, msg_key STRING, "
        "payload STRING, broker_ts TIMESTAMP"
    ),
    "payments": (
        "id BIGINT, transaction_id STRING, customer_email STRING, customer_kyc_id STRING, "
        "counterparty_id STRING, amount DECIMAL(15,2), currency STRING, status STRING, "
        "transaction_date TIMESTAMP, created_at TIMESTAMP"
    ),
    "ledger_txns": (
        "transaction_id STRING, account_id STRING, account_holder_name STRING, amount DOUBLE, "
        "currency STRING, merchant_id STRING, merchant_category_code STRING, "
        "booking_timestamp TIMESTAMP, settlement_timestamp TIMESTAMP, transaction_type STRING, "
        "status STRING, ingest_timestamp TIMESTAMP"
    ),
    "bank_customers": (
        "customer_id STRING, email STRING, kyc_id STRING, name STRING, status STRING, "
        "created_at TIMESTAMP"
    ),
    "account_updates": (
        "account_id STRING, customer_id STRING, customer_email STRING, customer_kyc_id STRING, "
        "customer_name STRING, account_type STRING, currency STRING, balance DOUBLE, "
        "available_balance DOUBLE, status STRING, opened_date TIMESTAMP, last_updated TIMESTAMP, "
        "_batch_id BIGINT, _committed_at TIMESTAMP, _op STRING"
    ),
    "counterparties": (
        "counterparty_id STRING, counterparty_name STRING, counterparty_type STRING, "
        "merchant_category_code STRING, credit_limit DOUBLE, settlement_period INT, "
        "fee_percentage DOUBLE, status STRING, updated_at TIMESTAMP"
    ),
    "fraud_scores": (
        "transaction_id STRING, account_id STRING, fraud_score DOUBLE, risk_level STRING, "
        "kyc_status STRING, sanctions_match BOOLEAN, aml_flag BOOLEAN, reasons ARRAY<STRING>, "
        "evaluated_at TIMESTAMP, model_version STRING"
    ),
    "risk_profiles": (
        "risk_id STRING, customer_email STRING, customer_kyc_id STRING, risk_score DOUBLE, "
        "risk_level STRING, compliance_status STRING, kyc_status STRING, fraud_flags_count INT, "
        "last_review_date TIMESTAMP, next_review_date TIMESTAMP, review_notes STRING"
    ),
    "fx_ticks": (
        "currency_pair STRING, rate DOUBLE, tick_ts TIMESTAMP, source STRING, received_at TIMESTAMP"
    ),
    "access_requests": (
        "request_id STRING, user_id STRING, user_role STRING, data_product_id STRING, "
        "action STRING, data_sensitivity STRING, requires_approval BOOLEAN, justification STRING, "
        "requested_columns ARRAY<STRING>, time_limit_days INT, requested_at TIMESTAMP, "
        "status STRING, approved_by STRING, approved_at TIMESTAMP"
    ),
    "ops_log": (
        "event_id BIGINT, event_ts TIMESTAMP, kind STRING, domain STRING, table_name STRING, "
        "status STRING, duration_seconds DOUBLE, user_id STRING, user_role STRING, "
        "columns_requested ARRAY<STRING>, columns_masked ARRAY<STRING>, "
        "masking_strategies MAP<STRING,STRING>, rows_scanned BIGINT, rows_returned BIGINT, "
        "batch_id BIGINT, source_count BIGINT, records_written BIGINT, records_failed BIGINT, "
        "last_message_ts TIMESTAMP, rule_name STRING, rows_checked BIGINT, rows_failed BIGINT"
    ),
    "fraud_reviews": "transaction_id STRING, reviewer STRING, reviewed_at TIMESTAMP",
    "fx_benchmark": "quote_id BIGINT, currency_pair STRING, rate DOUBLE, quoted_at TIMESTAMP, provider STRING",
    "kyc_events": (
        "event_id BIGINT, customer_email STRING, customer_kyc_id STRING, kyc_status STRING, changed_at TIMESTAMP"
    ),
    "support_tickets": (
        "ticket_id STRING, customer_id STRING, reason STRING, created_date TIMESTAMP, "
        "escalation_flag BOOLEAN, status STRING"
    ),
}

# Column lists that several jobs return unchanged.
LEDGER_COLUMNS = [f.strip().split(" ")[0] for f in TABLE_SCHEMAS["ledger_txns"].split(",")]
ACCOUNT_COLUMNS = [
    "account_id", "customer_id", "customer_email", "customer_kyc_id", "customer_name",
    "account_type", "currency", "balance", "available_balance", "status", "opened_date",
    "last_updated",
]
ACCOUNT_CHANGE_COLUMNS = ACCOUNT_COLUMNS + ["_batch_id", "_committed_at", "_op"]
FX_COLUMNS = ["currency_pair", "rate", "tick_ts", "source", "received_at"]


def schema_of(name: str) -> StructType:
    """The StructType of a lake table."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])
