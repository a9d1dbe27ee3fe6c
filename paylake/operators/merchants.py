"""Counterparty (merchant) analytics over the lake transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.timeutil import ts_lit
from paylake.operators.lake import current_ledger


def high_risk_merchants(cps: DataFrame, ledger: DataFrame, scores: DataFrame, now: dt.datetime,
                        limit_over: float = 50_000, min_avg: float = 0.5) -> DataFrame:
    """ACTIVE merchants above ``limit_over`` whose last 24 hours carry a mean fraud score above ``min_avg``.

    Transactions and scores are aggregated per merchant before meeting the
    merchant table; a hot merchant is reduced map-side.
    """
    recent = ledger.filter(F.col("booking_timestamp") > ts_lit(now) - F.expr("INTERVAL 24 HOURS")).select(
        "transaction_id", "merchant_id", "amount")
    scored = recent.join(scores.select("transaction_id", "fraud_score"), "transaction_id", "left")
    per_merchant = scored.groupBy("merchant_id").agg(
        F.count("transaction_id").alias("transaction_count_24h"),
        F.sum("amount").alias("total_amount_24h"),
        F.avg("fraud_score").alias("avg_fraud_score"),
    )
    m = cps.filter((F.col("credit_limit") > limit_over) & (F.col("status") == "ACTIVE"))
    j = m.join(per_merchant, m["counterparty_id"] == per_merchant["merchant_id"], "left")
    return j.filter(F.col("avg_fraud_score") > min_avg).select(
        "counterparty_id", "counterparty_name", "credit_limit", "status",
        F.coalesce(F.col("transaction_count_24h"), F.lit(0)).cast("long").alias("transaction_count_24h"),
        "total_amount_24h", "avg_fraud_score",
    )


def net_settlement(cps: DataFrame, ledger: DataFrame, now: dt.datetime) -> DataFrame:
    """Per merchant: CLEARED transactions inside its settlement period, gross, fees and net.

    The ledger is first reduced to one row per (merchant, booking day), so the
    join with the merchant terms sees at most one row per merchant and day
    however hot a merchant is.
    """
    daily = (
        ledger.filter(F.col("status") == "CLEARED")
        .groupBy("merchant_id", F.to_date("booking_timestamp").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_gross"))
    )
    terms = cps.select("counterparty_id", "counterparty_name", "settlement_period", "fee_percentage")
    j = daily.join(
        terms,
        (daily["merchant_id"] == terms["counterparty_id"])
        & (F.datediff(F.to_date(ts_lit(now)), daily["_day"]) < terms["settlement_period"]),
    )
    agg = j.groupBy("counterparty_id", "counterparty_name", "settlement_period", "fee_percentage").agg(
        F.sum("_n").cast("long").alias("transaction_count"),
        F.sum("_gross").alias("gross_amount"),
    )
    return agg.select(
        "counterparty_id", "counterparty_name", "settlement_period", "fee_percentage", "transaction_count",
        "gross_amount",
        F.round(F.col("gross_amount") * F.col("fee_percentage") / 100.0, 2).alias("fees"),
        F.round(F.col("gross_amount") * (F.lit(1.0) - F.col("fee_percentage") / 100.0), 2).alias("net_settlement"),
    )


def settlement_close(cps: DataFrame, ledger: DataFrame, now: dt.datetime) -> DataFrame:
    """Net settlement over the current-state ledger (restatements applied, repeats collapsed)."""
    return net_settlement(cps, current_ledger(ledger), now).select(
        "counterparty_id", "counterparty_name", "transaction_count", "gross_amount", "fees", "net_settlement")
