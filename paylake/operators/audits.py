"""Audit jobs: reads without an access grant, flagged accounts then and now, and stretches of ingest lag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.timeutil import seconds_between, ts_lit
from paylake.operators.lake import current_ledger

# The data product through which each domain's tables are read.
DATA_PRODUCTS = {
    "transactions": "transaction-feed",
    "accounts": "account-master",
    "risk_compliance": "risk-scores",
    "counterparties": "partner-master",
    "market_data": "market-feeds",
}
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
# Seconds behind its newest message at which a domain's ingest is critical.
CRITICAL_LAG_SECONDS = {"transactions": 60, "market_data": 30}


def _named(key: Column, values: dict) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[key]


def ungranted_reads(ops: DataFrame, requests: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per user and table, the successful reads in [start, end) that no approved, unexpired grant covered.

    A grant covers its user's reads of its data product for the days it was
    given, or for ever without a limit. An anti join keeps a read that several
    grants cover from being counted more than once.
    """
    reads = ops.filter(
        (F.col("kind") == "query") & (F.col("status") == "success") & F.col("user_id").isNotNull()
        & (F.col("event_ts") >= ts_lit(start)) & (F.col("event_ts") < ts_lit(end)) & F.col("domain").isin(*DATA_PRODUCTS)
    ).select("user_id", "domain", "table_name", "event_ts", "rows_returned", _named(F.col("domain"), DATA_PRODUCTS).alias("_product"))
    limit = F.col("time_limit_days").cast("long") * F.lit(86_400_000_000)
    grants = requests.filter((F.col("status") == "approved") & F.col("approved_at").isNotNull()).select(
        F.col("user_id").alias("_user"), F.col("data_product_id").alias("_granted"), F.col("approved_at").alias("_from"),
        F.timestamp_micros(F.unix_micros("approved_at") + limit).alias("_until"))
    covered = (
        (F.col("user_id") == F.col("_user")) & (F.col("_product") == F.col("_granted")) & (F.col("event_ts") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("event_ts") < F.col("_until"))))
    return reads.join(grants, covered, "left_anti").groupBy("user_id", "domain", "table_name").agg(
        F.count(F.lit(1)).alias("uncovered_reads"),
        F.coalesce(F.sum("rows_returned"), F.lit(0)).cast("long").alias("rows_returned"),
        F.min("event_ts").alias("first_read"), F.max("event_ts").alias("last_read"))


def suspicious_activity_report(scores: DataFrame, ledger: DataFrame, as_of: dt.datetime, now: dt.datetime) -> DataFrame:
    """Per flagged account: whether it was known at ``as_of``, its risk level then and now, and the money its flagged transactions moved."""
    flagged = F.coalesce(F.col("aml_flag"), F.lit(False)) | F.coalesce(F.col("sanctions_match"), F.lit(False))
    seen = scores.filter(F.col("evaluated_at") <= ts_lit(now)).select(
        "account_id", "transaction_id", "evaluated_at", flagged.alias("_flagged"),
        F.nullif(F.array_position(F.array(*map(F.lit, RISK_LEVELS)), F.col("risk_level")), F.lit(0)).alias("_level"))
    accounts = seen.groupBy("account_id").agg(
        F.min(F.when(F.col("_flagged"), F.col("evaluated_at"))).alias("first_flagged_at"),
        F.max(F.when(F.col("evaluated_at") <= ts_lit(as_of), F.col("_level"))).alias("_then"),
        F.max("_level").alias("_now"),
    ).filter(F.col("first_flagged_at").isNotNull())
    moved = (
        seen.filter("_flagged").select(F.col("account_id").alias("_account"), "transaction_id").distinct()
        .join(current_ledger(ledger).select("transaction_id", "amount"), "transaction_id", "left")
        .groupBy("_account").agg(F.count("transaction_id").alias("flagged_transactions"),
                                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("flagged_amount")))
    name = lambda level: F.get(F.array(*map(F.lit, RISK_LEVELS)), (F.col(level) - 1).cast("int"))
    return accounts.join(moved, F.col("account_id").eqNullSafe(F.col("_account"))).select(
        "account_id", "first_flagged_at", (F.col("first_flagged_at") <= ts_lit(as_of)).alias("known_then"),
        name("_then").alias("level_then"), name("_now").alias("level_now"),
        F.coalesce(F.col("_now") > F.col("_then"), F.lit(False)).alias("escalated"), "flagged_transactions", "flagged_amount")


def consumer_lag_alerts(ops: DataFrame, now: dt.datetime, held_seconds: int = 300) -> DataFrame:
    """Stretches of at least ``held_seconds`` in which a table's newest consumed message was critically old.

    The lag grows while nothing arrives, so a stretch starts between two log
    rows, when the newest message passes the limit, and ends at the row that
    brings a recent enough one. ``ended_at`` is null for a stretch that lasts.
    """
    rows = ops.filter(
        (F.col("kind") == "ingest") & F.col("last_message_ts").isNotNull() & (F.col("event_ts") <= ts_lit(now))
        & F.col("domain").isin(*CRITICAL_LAG_SECONDS)
    ).groupBy("domain", "table_name", "event_ts").agg(F.max("last_message_ts").alias("_message"))
    by_time = Window.partitionBy("domain", "table_name").orderBy("event_ts")
    limit = _named(F.col("domain"), CRITICAL_LAG_SECONDS)
    steps = (
        rows.withColumn("_newest", F.max("_message").over(by_time)).withColumn("_next", F.lead("event_ts").over(by_time))
        .withColumn("_calm", seconds_between(F.col("event_ts"), F.col("_newest")) <= limit)
        .withColumn("_stretch", F.count_if("_calm").over(by_time)))
    passes = F.timestamp_micros(F.unix_micros("_newest") + limit.cast("long") * 1_000_000)
    until = F.coalesce(F.col("_next"), ts_lit(now))
    stretches = steps.groupBy("domain", "table_name", "_stretch").agg(
        F.min(F.when(F.col("_calm"), passes).otherwise(F.col("event_ts"))).alias("_first"),
        F.min(F.when(F.col("_calm"), passes)).alias("_passed"),
        F.max(until).alias("_until"),
        F.when(F.count_if(F.col("_next").isNull()) == 0, F.max("_next")).alias("ended_at"),
        F.max(seconds_between(until, F.col("_newest"))).alias("max_lag_seconds"),
    ).withColumn("started_at", F.coalesce("_passed", "_first"))
    return stretches.filter(seconds_between(F.col("_until"), F.col("started_at")) >= held_seconds).select(
        "domain", "table_name", "started_at",
        F.timestamp_micros(F.unix_micros("started_at") + held_seconds * 1_000_000).alias("fired_at"), "ended_at", "max_lag_seconds")
