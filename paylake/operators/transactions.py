"""Analytics over the silver payments table (customer model).

A customer is the exact stored pair (customer_email, customer_kyc_id).
Counterparty names and types are always left-joined by exact id, so unknown or
null ids keep their rows. Money stays DECIMAL(15,2); sums are DECIMAL(25,2).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.timeutil import seconds_between, ts_lit, whole_days_between
from paylake.operators.common import decimal_mean, left_lookup, pct

CUSTOMER = ["customer_email", "customer_kyc_id"]
MONEY_SUM = "decimal(25,2)"
# Bucket width for the two-level running counts of fraud_features.
BUCKET_UNIT = "hour"
# Characters of a transaction id that rows without a date are grouped by.
ID_START = 12


def _with_counterparty(df: DataFrame, cps: DataFrame, with_type: bool = False) -> DataFrame:
    cols = ["counterparty_name", "counterparty_type"] if with_type else ["counterparty_name"]
    return left_lookup(df, cps, "counterparty_id", "counterparty_id", cols)


def fraud_features(txns: DataFrame, cps: DataFrame, bucket_unit: str = BUCKET_UNIT) -> DataFrame:
    """Per payment: customer running/remaining counts, gap to the previous payment,
    counterparty running count (ties included), customer amount statistics, risk flag.

    Rows are ordered per customer by (transaction_date nulls last, transaction_id).
    Running counts are computed in two levels so a customer or counterparty that
    holds a large share of all rows never lands in one task: rows are windowed
    within (key, hour bucket) partitions, and each bucket's offset is a prefix sum
    over the small per-bucket count table. Undated rows follow every dated bucket, split by
    the first characters of their transaction id.
    ``bucket_unit`` ('day', 'hour', 'minute') trades window-partition size against
    the size of the per-bucket table.
    """
    cols = ["transaction_id", *CUSTOMER, "counterparty_id", "amount", "status", "transaction_date"]
    # Undated rows sort last, by transaction id. The start of the id is their bucket: it follows
    # the order of ids and depends on the row alone, and it comes after every date.
    start = F.concat(F.lit("~"), F.coalesce(F.substring("transaction_id", 1, ID_START), F.lit("")))
    bucketed = txns.select(*cols, F.coalesce(F.date_trunc(bucket_unit, "transaction_date").cast("string"), start).alias("_bucket"))
    p = bucketed.select(
        *cols, "_bucket",
        F.coalesce(F.col("counterparty_id"), F.lit("")).alias("_cp_val"),
        F.col("counterparty_id").isNull().alias("_cp_null"),
    )

    # Per (customer, bucket): row count and last date; prefix sums over buckets.
    cust_buckets = p.groupBy(*CUSTOMER, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.max("transaction_date").alias("_last")
    )
    by_cust = Window.partitionBy(*CUSTOMER).orderBy("_bucket")
    cust_stats = p.groupBy(*CUSTOMER).agg(
        decimal_mean("amount").alias("customer_avg_amount"),
        F.stddev_samp(F.col("amount").cast("double")).alias("customer_stddev_amount"),
        F.count(F.lit(1)).alias("_total"),
    )
    cust_offsets = (
        cust_buckets.select(
            *CUSTOMER, "_bucket",
            F.coalesce(F.sum("_n").over(by_cust.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
            F.lag("_last").over(by_cust).alias("_prev_last"),
        )
        .join(cust_stats, CUSTOMER)
    )

    # Per (counterparty, bucket): prefix sums of row counts.
    cp_keys = ["_cp_val", "_cp_null"]
    by_cp = Window.partitionBy(*cp_keys).orderBy("_bucket")
    cp_offsets = (
        p.groupBy(*cp_keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .select(
            *cp_keys, "_bucket",
            F.coalesce(F.sum("_n").over(by_cp.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_cp_offset"),
            F.sum("_n").over(Window.partitionBy(*cp_keys)).alias("_cp_total"),
        )
    )

    in_cust_bucket = Window.partitionBy(*CUSTOMER, "_bucket").orderBy(
        F.col("transaction_date").asc_nulls_last(), "transaction_id"
    )
    in_cp_bucket = (
        Window.partitionBy(*cp_keys, "_bucket")
        .orderBy(F.col("transaction_date").asc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = (
        p.withColumn("_rn", F.row_number().over(in_cust_bucket))
        .withColumn("_lag", F.lag("transaction_date").over(in_cust_bucket))
        .join(cust_offsets, [*CUSTOMER, "_bucket"])
        .withColumn("_cp_in_bucket", F.count(F.lit(1)).over(in_cp_bucket))
        .join(cp_offsets, [*cp_keys, "_bucket"])
    )
    lifetime = F.col("_offset") + F.col("_rn")
    last_date = F.when(F.col("_rn") == 1, F.col("_prev_last")).otherwise(F.col("_lag"))
    out = rows.select(
        "transaction_id", *CUSTOMER, "counterparty_id", "amount",
        F.col("status").alias("transaction_status"), "transaction_date",
        lifetime.alias("customer_transaction_lifetime_count"),
        (F.col("_total") - lifetime + 1).alias("customer_future_transaction_count"),
        last_date.alias("last_transaction_date"),
        (seconds_between(F.col("transaction_date"), last_date) / 3600.0).alias("hours_since_last_transaction"),
        # A dated row counts its counterparty's rows dated up to it (ties included); an undated
        # row counts the whole group.
        F.when(F.col("transaction_date").isNull(), F.col("_cp_total"))
        .otherwise(F.col("_cp_offset") + F.col("_cp_in_bucket")).alias("counterparty_transaction_total"),
        "customer_avg_amount", "customer_stddev_amount",
        ((F.col("amount") > 5000) | (F.col("status") == "failed")).alias("risk_flag"),
    )
    out = _with_counterparty(out, cps, with_type=True)
    return out.select(
        "transaction_id", *CUSTOMER, "counterparty_id", "counterparty_name", "counterparty_type",
        "amount", "transaction_status", "transaction_date", "customer_transaction_lifetime_count",
        "customer_future_transaction_count", "last_transaction_date", "hours_since_last_transaction",
        "counterparty_transaction_total", "customer_avg_amount", "customer_stddev_amount", "risk_flag",
    )


def high_risk_transactions(
    txns: DataFrame, cps: DataFrame, now: dt.datetime, threshold: float = 5000, include_all: bool = False
) -> DataFrame:
    """Payments above ``threshold`` or failed, labelled by the first matching category, newest first."""
    t = txns
    if not include_all:
        t = t.filter((F.col("amount") > threshold) | (F.col("status") == "failed"))
    category = (
        F.when(F.col("amount") > threshold, "HIGH_AMOUNT")
        .when(F.col("status") == "failed", "FAILED_TXN")
        .when(
            (F.col("status") == "pending")
            & (seconds_between(ts_lit(now), F.col("transaction_date")) > 7200),
            "DELAYED",
        )
        .otherwise("NORMAL")
    )
    out = _with_counterparty(
        t.select("transaction_id", "customer_email", "counterparty_id", "amount", "status",
                 "transaction_date", category.alias("risk_category")),
        cps,
    )
    return out.select(
        "transaction_id", "customer_email", "counterparty_id", "counterparty_name", "amount",
        "status", "transaction_date", "risk_category",
    ).orderBy(F.col("transaction_date").desc_nulls_last(), "transaction_id")


def hourly_velocity(txns: DataFrame, more_than: int = 3) -> DataFrame:
    """Per customer and UTC clock hour: count, total, max and distinct counterparties; busy hours only."""
    return (
        txns.groupBy(*CUSTOMER, F.date_trunc("hour", "transaction_date").alias("transaction_hour"))
        .agg(
            F.count(F.lit(1)).alias("transactions_per_hour"),
            F.sum("amount").cast(MONEY_SUM).alias("total_amount_per_hour"),
            F.max("amount").alias("max_amount"),
            F.count_distinct("counterparty_id").alias("unique_counterparties"),
        )
        .filter(F.col("transactions_per_hour") > more_than)
        .orderBy(F.col("transaction_hour").desc_nulls_last(), *CUSTOMER)
    )


def counterparty_risk(txns: DataFrame, cps: DataFrame) -> DataFrame:
    """Per counterparty id: outcome counts, failure rate, amount statistics, distinct emails."""
    agg = txns.groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("status") == "executed").alias("successful_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        F.sum("amount").cast(MONEY_SUM).alias("total_volume"),
        decimal_mean("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("customer_email").alias("unique_customers"),
    )
    out = _with_counterparty(agg, cps, with_type=True)
    return out.select(
        "counterparty_id", "counterparty_name", "counterparty_type", "total_transactions",
        "successful_count", "failed_count",
        pct(F.col("failed_count"), F.col("total_transactions")).cast("decimal(5,2)").alias("failure_rate"),
        "total_volume", "avg_amount", "min_amount", "max_amount", "unique_customers",
    ).orderBy(F.desc("failed_count"), F.desc("total_transactions"), "counterparty_id")


def customer_profiles(txns: DataFrame) -> DataFrame:
    """Per customer: activity, spend statistics, first/last payment and failure rate, riskiest first."""
    agg = txns.groupBy(*CUSTOMER).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("counterparty_id").alias("unique_counterparties"),
        F.count_distinct(F.to_date("transaction_date")).alias("active_days"),
        F.sum("amount").cast(MONEY_SUM).alias("total_spend"),
        decimal_mean("amount").alias("avg_transaction"),
        F.stddev_samp(F.col("amount").cast("double")).alias("amount_volatility"),
        F.max("amount").alias("max_transaction"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_if(F.col("status") == "failed").alias("failed_transactions"),
    )
    return agg.select(
        *CUSTOMER, "total_transactions", "unique_counterparties", "active_days", "total_spend",
        "avg_transaction", "amount_volatility", "max_transaction", "first_transaction_date",
        "last_transaction_date", "failed_transactions",
        pct(F.col("failed_transactions"), F.col("total_transactions")).cast("decimal(5,2)").alias("failure_rate"),
    ).orderBy(F.desc("failure_rate"), F.desc("total_spend"), *CUSTOMER)


def unsettled(txns: DataFrame, cps: DataFrame, now: dt.datetime, n: int = 100) -> DataFrame:
    """The ``n`` oldest non-executed payments with age in seconds and whole days pending."""
    order = [F.col("transaction_date").asc_nulls_last(), F.col("transaction_id").asc(), F.col("created_at").asc()]
    top = txns.filter(F.col("status") != "executed").orderBy(*order).limit(n)
    nowc = ts_lit(now)
    out = _with_counterparty(top, cps).select(
        "transaction_id", "customer_email", "counterparty_id", "counterparty_name", "amount",
        F.col("status").alias("transaction_status"), "transaction_date",
        seconds_between(nowc, F.col("transaction_date")).alias("seconds_since_transaction"),
        whole_days_between(nowc, F.col("transaction_date")).alias("days_pending"),
        F.col("created_at").alias("loaded_at"),
    )
    return out.orderBy(F.col("transaction_date").asc_nulls_last(), "transaction_id", "loaded_at")


def settlement_breakdown(txns: DataFrame, cps: DataFrame) -> DataFrame:
    """Per counterparty and status: count, total, mean, oldest and newest payment."""
    agg = txns.groupBy("counterparty_id", "status").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        decimal_mean("amount").alias("avg_amount"),
        F.min("transaction_date").alias("oldest_transaction"),
        F.max("transaction_date").alias("newest_transaction"),
    )
    return _with_counterparty(agg, cps).select(
        "counterparty_id", "counterparty_name", "status", "transaction_count", "total_amount",
        "avg_amount", "oldest_transaction", "newest_transaction",
    ).orderBy("counterparty_id", "status")


def pending_over_sla(txns: DataFrame, cps: DataFrame, now: dt.datetime, hours: float = 1) -> DataFrame:
    """Pending payments older than the SLA, with seconds and hours pending, oldest first."""
    nowc = ts_lit(now)
    secs = seconds_between(nowc, F.col("transaction_date"))
    t = txns.filter((F.col("status") == "pending") & F.col("transaction_date").isNotNull()
                    & (secs > hours * 3600.0))
    out = _with_counterparty(t, cps).select(
        "transaction_id", "customer_email", "counterparty_id", "counterparty_name", "amount",
        secs.alias("seconds_pending"),
        F.round(secs / 3600.0, 2).cast("decimal(12,2)").alias("hours_pending"),
    )
    return out.orderBy(F.desc("seconds_pending"), "transaction_id")


def recent_failures(txns: DataFrame, cps: DataFrame, now: dt.datetime, n: int = 50) -> DataFrame:
    """The ``n`` newest failed payments (null dates first) with whole days since the failure."""
    order = [F.col("transaction_date").desc_nulls_first(), F.col("transaction_id").asc(), F.col("created_at").asc()]
    top = txns.filter(F.col("status") == "failed").orderBy(*order).limit(n)
    out = _with_counterparty(top, cps).select(
        "transaction_id", "customer_email", "customer_kyc_id", "counterparty_id", "counterparty_name",
        "amount", "transaction_date", "created_at",
        whole_days_between(ts_lit(now), F.col("transaction_date")).alias("days_since_failure"),
    )
    return out.orderBy(*order)


def daily_reconciliation(txns: DataFrame) -> DataFrame:
    """Per UTC day: total count, and count and amount per status (0 when absent)."""
    def amount_of(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("amount"))), F.lit(0)).cast(MONEY_SUM)

    return (
        txns.groupBy(F.to_date("transaction_date").alias("settlement_date"))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(F.col("status") == "executed").alias("executed"),
            F.count_if(F.col("status") == "pending").alias("pending"),
            F.count_if(F.col("status") == "failed").alias("failed"),
            amount_of("executed").alias("executed_amount"),
            amount_of("pending").alias("pending_amount"),
            amount_of("failed").alias("failed_amount"),
        )
        .orderBy(F.col("settlement_date").desc_nulls_last())
    )


def _one_customer(txns: DataFrame, email: str, kyc_id: str) -> DataFrame:
    return txns.filter((F.col("customer_email") == F.lit(email)) & (F.col("customer_kyc_id") == F.lit(kyc_id)))


def customer_history(txns: DataFrame, cps: DataFrame, email: str, kyc_id: str, n: int = 100) -> DataFrame:
    """One customer's ``n`` newest payments (exact, case-sensitive match) with counterparty details."""
    order = [F.col("transaction_date").desc_nulls_first(), F.col("transaction_id").asc(), F.col("created_at").asc()]
    top = _one_customer(txns, email, kyc_id).orderBy(*order).limit(n)
    out = _with_counterparty(top, cps, with_type=True).select(
        "transaction_id", *CUSTOMER, "counterparty_id", "counterparty_name", "counterparty_type",
        "amount", "status", "transaction_date", F.col("created_at").alias("loaded_at"),
    )
    return out.orderBy(F.col("transaction_date").desc_nulls_first(), "transaction_id", "loaded_at")


def customer_summary(txns: DataFrame, email: str, kyc_id: str) -> DataFrame:
    """One customer's count, total, per-status counts and date range; no row without a match."""
    return _one_customer(txns, email, kyc_id).groupBy(*CUSTOMER).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.count_if(F.col("status") == "executed").alias("executed_count"),
        F.count_if(F.col("status") == "pending").alias("pending_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    )


def customer_daily(txns: DataFrame, email: str, kyc_id: str) -> DataFrame:
    """One customer's payments per UTC day, newest day first."""
    return (
        _one_customer(txns, email, kyc_id)
        .groupBy(F.to_date("transaction_date").alias("transaction_day"))
        .agg(
            F.count(F.lit(1)).alias("daily_count"),
            F.sum("amount").cast(MONEY_SUM).alias("daily_total"),
            F.count_distinct("counterparty_id").alias("unique_counterparties"),
        )
        .orderBy(F.col("transaction_day").desc_nulls_last())
    )


def busiest_customer(txns: DataFrame) -> DataFrame:
    """The customer with most payments (ties by email, then KYC id), as a one-row DataFrame."""
    return (
        txns.groupBy(*CUSTOMER).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), *CUSTOMER).limit(1).select(*CUSTOMER)
    )
