"""The silver payments table: raw ledger transactions with their paying customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.accounts import winning_changes
from paylake.operators.common import latest_per_key

SILVER_COLUMNS = ["transaction_id", "customer_email", "customer_kyc_id", "counterparty_id", "amount", "currency", "status", "transaction_date"]


def resolve_payments(ledger: DataFrame, account_changes: DataFrame) -> DataFrame:
    """Every transaction once, in its latest version, with the silver columns and ``reason``.

    The customer is the owner in the latest change of the account, also if that
    deleted it. ``reason`` is null for a payment, and says why a transaction is none:
    'no_owner', or 'no_counterparty' for one without a merchant.
    """
    wanted = ["transaction_id", "account_id", "merchant_id", "amount", "currency", "status", "booking_timestamp"]
    latest = latest_per_key(ledger.select(*wanted, "ingest_timestamp"), ["transaction_id"], ["ingest_timestamp"])
    owners = winning_changes(account_changes).select(F.col("account_id").alias("_account"), "customer_email", "customer_kyc_id")
    owned = latest.join(owners, F.col("account_id") == F.col("_account"), "left")
    return owned.select(
        "transaction_id", "customer_email", "customer_kyc_id", F.col("merchant_id").alias("counterparty_id"),
        F.col("amount").cast("decimal(15,2)").alias("amount"), "currency",
        F.when(F.col("status") == "CLEARED", "executed").otherwise(F.lower("status")).alias("status"), F.col("booking_timestamp").alias("transaction_date"),
        F.when(F.col("_account").isNull(), "no_owner").when(F.col("merchant_id").isNull(), "no_counterparty").alias("reason"))
