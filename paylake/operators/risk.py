"""Risk and compliance analytics over fraud evaluations and KYC verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.bands import risk_band
from paylake.functions.timeutil import ts_lit, utc_midnight


def daily_risk_summary(scores: DataFrame, now: dt.datetime) -> DataFrame:
    """Today's evaluations: total, CRITICAL and HIGH counts and their share (one row)."""
    today = utc_midnight(ts_lit(now))
    t = scores.filter(F.col("evaluated_at") >= today)
    agg = t.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("risk_level") == "CRITICAL").alias("critical_count"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_count"),
    )
    share = F.round(F.try_divide((F.col("critical_count") + F.col("high_count")) * 100.0, F.col("total_transactions")), 2)
    return agg.select(
        F.to_date(ts_lit(now)).alias("report_date"), "total_transactions", "critical_count", "high_count",
        share.cast("decimal(5,2)").alias("pct_high_risk"),
    )


def kyc_expiring(verdicts: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """APPROVED verdicts expiring before (today + ``days``) at midnight, expired ones included."""
    limit = utc_midnight(ts_lit(now)) + F.expr(f"INTERVAL {int(days)} DAYS")
    v = verdicts.filter((F.col("kyc_status") == "APPROVED") & (F.col("expires_at") < limit))
    return v.select(
        "kafka_partition", "kafka_offset", "account_id", "customer_id", "kyc_status",
        F.col("expires_at").alias("expiry_date"),
        F.datediff(F.to_date("expires_at"), F.to_date(ts_lit(now))).alias("days_until_expiry"),
    )


def score_distribution(scores: DataFrame, now: dt.datetime) -> DataFrame:
    """Counts per (score, level) over the last day, highest score first."""
    return (
        scores.filter(F.col("evaluated_at") > ts_lit(now) - F.expr("INTERVAL 1 DAYS"))
        .groupBy("fraud_score", "risk_level").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("fraud_score").desc_nulls_last(), "risk_level")
    )


def band_risk(scores: DataFrame, scale: str = "transaction", score_col: str = "fraud_score",
              level_col: str = "risk_level") -> DataFrame:
    """The band derived from each score, and whether it agrees with the stored level."""
    derived = risk_band(score_col, scale)
    return scores.select(
        "transaction_id", "evaluated_at", score_col, level_col, derived.alias("derived_level"),
        (derived == F.col(level_col)).alias("agrees"),
    )
