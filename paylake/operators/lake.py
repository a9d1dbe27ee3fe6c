"""Analytics over the lake transactions (account model) and their fraud scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.timeutil import ts_lit, utc_midnight
from paylake.operators.common import latest_per_key
from paylake.sources.schemas import LEDGER_COLUMNS


def current_ledger(ledger: DataFrame) -> DataFrame:
    """One row per transaction id: the latest restatement (largest ingest_timestamp)."""
    return latest_per_key(ledger.select(*LEDGER_COLUMNS), ["transaction_id"], ["ingest_timestamp"])


def first_arrivals(ledger: DataFrame) -> DataFrame:
    """One row per transaction id: the first arrival (smallest ingest_timestamp)."""
    return latest_per_key(ledger.select(*LEDGER_COLUMNS), ["transaction_id"], ["ingest_timestamp"], keep_last=False)


def large_transactions(ledger: DataFrame, since: dt.datetime, over: float = 1000, n: int = 100) -> DataFrame:
    """Top ``n`` by amount above ``over`` booked after ``since``."""
    return (
        ledger.filter((F.col("booking_timestamp") > ts_lit(since)) & (F.col("amount") > over))
        .orderBy(F.desc("amount"), "transaction_id", "ingest_timestamp")
        .limit(n)
        .select("transaction_id", "amount", "merchant_id", "status")
    )


def _week_start(now: dt.datetime):
    return utc_midnight(ts_lit(now)) - F.expr("INTERVAL 7 DAYS")


def scored_transactions(ledger: DataFrame, scores: DataFrame, now: dt.datetime, n: int = 10_000) -> DataFrame:
    """Last week's transactions paired with their scores, banded, highest score first."""
    t = ledger.filter(F.col("booking_timestamp") > _week_start(now)).select(
        "transaction_id", "amount", "merchant_id", "ingest_timestamp"
    )
    s = scores.filter(F.col("fraud_score").isNotNull()).select("transaction_id", "fraud_score", "evaluated_at")
    j = t.join(s, "transaction_id")
    band = F.when(F.col("fraud_score") > 0.9, "CRITICAL").when(F.col("fraud_score") > 0.7, "HIGH").otherwise("LOW")
    return (
        j.orderBy(F.desc("fraud_score"), "transaction_id", "evaluated_at", "ingest_timestamp")
        .limit(n)
        .select("transaction_id", "amount", "merchant_id", "fraud_score", band.alias("risk_level"))
    )


def fraud_audit(ledger: DataFrame, scores: DataFrame, start: dt.datetime, end: dt.datetime,
                min_score: float = 0.90) -> DataFrame:
    """Transactions booked in [start, end) whose score exceeded ``min_score``, newest evaluation first."""
    t = ledger.filter(
        (F.col("booking_timestamp") >= ts_lit(start)) & (F.col("booking_timestamp") < ts_lit(end))
    ).select("transaction_id", "amount")
    s = scores.filter(F.col("fraud_score") > min_score).select("transaction_id", "fraud_score", "evaluated_at")
    return t.join(s, "transaction_id").select(
        "transaction_id", "amount", "fraud_score", "evaluated_at"
    ).orderBy(F.desc("evaluated_at"), "transaction_id")


def block_decisions(ledger: DataFrame, scores: DataFrame, since: dt.datetime, now: dt.datetime) -> DataFrame:
    """BLOCK when the stored level is CRITICAL, else ALLOW, for last week's transactions."""
    t = ledger.filter(F.col("booking_timestamp") > _week_start(now)).select("transaction_id", "merchant_id")
    s = scores.filter(F.col("evaluated_at") > ts_lit(since)).select("transaction_id", "fraud_score", "risk_level")
    return t.join(s, "transaction_id").select(
        "transaction_id", "merchant_id", "fraud_score", "risk_level",
        F.when(F.col("risk_level") == "CRITICAL", "BLOCK").otherwise("ALLOW").alias("decision"),
    )


def duplicate_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key values occurring in more than one row, with row and distinct-version counts."""
    keys = keys or ["transaction_id"]
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*keys)
        .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_versions"))
        .filter(F.col("occurrences") > 1)
        .select(*keys, F.col("occurrences").cast("long"), "distinct_versions")
    )
