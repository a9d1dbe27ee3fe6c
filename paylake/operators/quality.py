"""Data-quality rules: pass/fail counts per rule in one aggregation pass, failing rows with the
names of the rules they broke, schema checks and lifecycle transitions.

A rule is a boolean column; one that evaluates to null passes, as a SQL CHECK
constraint does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.bands import risk_band
from paylake.functions.text import norm
from paylake.functions.timeutil import ts_lit

# \z, unlike $, does not accept a line break at the end.
FOUR_DIGITS = r"^[0-9]{4}\z"
SIX_CAPITALS = r"^[A-Z]{6}\z"


def ledger_rules() -> dict[str, Column]:
    return {
        "amount_positive": F.col("amount") > 0,
        "booking_before_settlement": F.col("booking_timestamp") <= F.col("settlement_timestamp"),
        "account_id_not_null": F.col("account_id").isNotNull(),
        "settled_within_3_days": (F.unix_micros("settlement_timestamp") - F.unix_micros("booking_timestamp"))
        <= F.lit(3 * 86_400_000_000),
        "mcc_four_digits": F.col("merchant_category_code").rlike(FOUR_DIGITS),
    }


def account_rules() -> dict[str, Column]:
    return {
        "balance_non_negative": F.col("balance") >= 0,
        "available_within_balance": F.col("available_balance") <= F.col("balance"),
        "legal_account_type": F.col("account_type").isin("CHECKING", "SAVINGS", "MONEY_MARKET"),
        "legal_status": F.col("status").isin("ACTIVE", "INACTIVE", "CLOSED"),
    }


def score_rules() -> dict[str, Column]:
    return {
        "score_in_range": F.col("fraud_score").between(0, 1),
        "level_matches_score": F.col("risk_level") == risk_band("fraud_score"),
        "reasons_for_high_score": (F.col("fraud_score") < 0.7)
        | F.when(F.col("reasons").isNotNull(), F.size("reasons") >= 1),
    }


def counterparty_rules() -> dict[str, Column]:
    return {
        "credit_limit_positive": F.col("credit_limit") > 0,
        "fee_in_range": F.col("fee_percentage").between(0, 0.5),
        "period_in_range": F.col("settlement_period").between(0, 3),
        "merchant_has_mcc": (F.col("counterparty_type") != "merchant")
        | F.col("merchant_category_code").rlike(FOUR_DIGITS),
    }


def fx_rules(now: dt.datetime) -> dict[str, Column]:
    return {
        "rate_positive": F.col("rate") > 0,
        "fresh": F.col("tick_ts") >= ts_lit(now) - F.expr("INTERVAL 300 SECONDS"),
        "pair_six_capitals": F.col("currency_pair").rlike(SIX_CAPITALS),
    }


def kyc_rules() -> dict[str, Column]:
    return {
        "approved_date_before_expiry": F.col("approved_at") < F.col("expires_at"),
        "approved_status_has_date": ~F.col("kyc_status").eqNullSafe(F.lit("APPROVED")) | F.col("approved_at").isNotNull(),
    }


def bond_rules(now: dt.datetime) -> dict[str, Column]:
    return {
        "yield_in_range": (F.col("yield") > -1) & (F.col("yield") < 100),
        "recent_timestamp": F.abs(F.unix_micros("price_ts") - F.unix_micros(ts_lit(now))) < F.lit(300_000_000),
    }


def _fails(rule: Column) -> Column:
    return F.coalesce(~rule, F.lit(False))


def rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """(rule, passed, failed), from a single aggregation pass over ``df``."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_fails(r)).alias(n) for n, r in rules.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, failed)", "_rows").select(
        "rule", (F.col("_rows") - F.col("failed")).alias("passed"), "failed")


def failing_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows that break at least one rule, with the array of the rules they break."""
    names = F.filter(F.array(*[F.when(_fails(r), F.lit(n)) for n, r in rules.items()]), lambda x: x.isNotNull())
    return df.withColumn("failed_rules", names).filter(F.size("failed_rules") > 0)


def check_schema(ledger: DataFrame, required: Sequence[str], enums: dict[str, Sequence[str]],
                 unique: str = "transaction_id") -> DataFrame:
    """(check, column_name, violations): nulls in required columns, values outside enums, and rows
    whose key occurs more than once."""
    agg = ledger.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"required:{c}") for c in required],
        *[F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias(f"enum:{c}") for c, vals in enums.items()],
    )
    names = [f"required:{c}" for c in required] + [f"enum:{c}" for c in enums]
    stack = ", ".join(f"'{n.split(':')[0]}', '{n.split(':')[1]}', `{n}`" for n in names)
    counts = agg.selectExpr(f"stack({len(names)}, {stack}) AS (check, column_name, violations)")
    dup = (
        ledger.groupBy(unique).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("unique").alias("check"), F.lit(unique).alias("column_name"), "violations")
    )
    return counts.unionByName(dup)


def _allowed_step(to_status: str, allowed: Sequence[tuple[str, str]]) -> Column:
    ok = F.lit(False)
    for a, b in allowed:
        ok = ok | ((F.col("from_status") == a) & (F.col(to_status) == b))
    return ok


def invalid_transitions(ledger: DataFrame, allowed: Sequence[tuple[str, str]]) -> DataFrame:
    """Status changes between consecutive rows of a transaction (by ingest time) not in ``allowed``.

    Identical repeats are collapsed first, so the window sees one row per
    (transaction, ingest time); a transaction has few versions.
    """
    versions = ledger.select("transaction_id", "status", "ingest_timestamp").distinct()
    w = Window.partitionBy("transaction_id").orderBy("ingest_timestamp")
    steps = versions.withColumn("from_status", F.lag("status").over(w)).filter(
        F.col("from_status").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("status")))
    return steps.filter(~_allowed_step("status", allowed)).select(
        "transaction_id", "from_status", F.col("status").alias("to_status"), F.col("ingest_timestamp").alias("at"))


def kyc_invalid_transitions(events: DataFrame, allowed: Sequence[tuple[str, str]]) -> DataFrame:
    """Changes of a customer's KYC status that are not in ``allowed``; case and padding of email and KYC id do not matter."""
    named = events.select("event_id", *[norm(c).alias(c) for c in ("customer_email", "customer_kyc_id")], "kyc_status", "changed_at")
    w = Window.partitionBy("customer_email", "customer_kyc_id").orderBy("changed_at", "event_id")
    steps = named.withColumn("from_status", F.lag("kyc_status").over(w)).filter(F.col("from_status") != F.col("kyc_status"))
    return steps.filter(~_allowed_step("kyc_status", allowed)).select(
        "event_id", "customer_email", "customer_kyc_id", "from_status", F.col("kyc_status").alias("to_status"), "changed_at")


def failure_breakdown(ops: DataFrame, now: dt.datetime) -> DataFrame:
    """Last hour's check failures per rule and each rule's share of all failures."""
    checks = ops.filter(
        (F.col("kind") == "check") & (F.col("event_ts") > ts_lit(now) - F.expr("INTERVAL 1 HOURS"))
        & (F.col("event_ts") <= ts_lit(now)))
    per_rule = checks.groupBy("rule_name").agg(
        F.count(F.lit(1)).alias("checks"), F.coalesce(F.sum("rows_failed"), F.lit(0)).cast("long").alias("failures"))
    total = F.sum("failures").over(Window.partitionBy())
    return per_rule.select(
        "rule_name", "checks", "failures",
        F.when(total > 0, F.round(F.col("failures") * 100.0 / total, 2)).alias("share_pct"))


TRANSITIONS_ALLOWED = (("PENDING", "CLEARED"), ("PENDING", "REVERSED"))
KYC_TRANSITIONS_ALLOWED = (("NOT_STARTED", "IN_PROGRESS"), ("IN_PROGRESS", "VERIFIED"), ("IN_PROGRESS", "REJECTED"),
                           ("VERIFIED", "EXPIRED"))
LEDGER_REQUIRED = ("transaction_id", "account_id", "account_holder_name", "amount", "currency", "merchant_id",
                   "booking_timestamp", "transaction_type", "status")
LEDGER_ENUMS = {"transaction_type": ("PAYMENT", "REVERSAL", "ADJUSTMENT"),
                "status": ("PENDING", "CLEARED", "FAILED", "REVERSED")}
