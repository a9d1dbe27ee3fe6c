"""Governance jobs: column masking, pseudonymisation, access decisions, retention, erasure, audit."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.bands import risk_band
from paylake.functions.masking import full_hash, full_mask, hash_mask, partial_mask
from paylake.functions.text import norm
from paylake.functions.timeutil import micros_between, ts_lit

# Column classification per table (pii is hashed, sensitive partially masked,
# confidential fully masked, public left as is; unlisted columns are unchanged).
MASKING_PRESETS = {
    "transactions.raw_transactions": {
        "account_id": "pii",
        "customer_name": "pii",
        "ssn": "confidential",
        "account_holder_name": "pii",
        "amount": "public",
        "merchant_id": "public",
        "timestamp": "public",
    },
    "accounts.account_balances": {
        "account_id": "pii",
        "customer_name": "pii",
        "balance": "sensitive",
        "currency": "public",
    },
    "risk_compliance.fraud_scores": {
        "account_id": "pii",
        "fraud_score": "sensitive",
        "risk_level": "public",
    },
}

# Retention in years per table; days are years * 365. A missing or zero policy keeps everything.
RETENTION_YEARS = {
    "transactions.raw_transactions": 7,
    "transactions.settlement_status": 7,
    "accounts.account_balances": 3,
    "risk_compliance.fraud_scores": 5,
    "risk_compliance.kyc_verdicts": 10,
    "counterparties.merchants": 2,
    "market_data.fx_rates": 1,
}

# The transaction feed's data-product definition masks its PII columns for external analysts;
# the role is spelled three ways across the platform, and all three count.
EXTERNAL_ANALYST_ROLES = ("external-analyst", "external-analysts", "external_analyst")
FEED_PII_COLUMNS = ("account_id", "account_holder_name")

PII_COLUMN_NAMES = ("account_id", "ssn", "account_holder_name")
AUDIT_PII_COLUMNS = ("account_id", "account_holder_name", "ssn", "customer_email")


def retention_days(table: str) -> int | None:
    years = RETENTION_YEARS.get(table)
    return years * 365 if years else None


def _classified(col: str, cls: str | None) -> Column:
    if cls == "pii":
        return hash_mask(F.col(col).cast("string")).alias(col)
    if cls == "sensitive":
        return partial_mask(F.col(col).cast("string")).alias(col)
    if cls == "confidential":
        return full_mask(col).alias(col)
    return F.col(col)


def apply_masking(df: DataFrame, table: str, presets: dict | None = None) -> DataFrame:
    """Mask every column by its class in the table's preset; one generated select."""
    policy = (presets or MASKING_PRESETS).get(table, {})
    return df.select(*[_classified(c, policy.get(c)) for c in df.columns])


def masked_view(df: DataFrame, role: str, view_name: str | None = None) -> DataFrame:
    """The feed as a role sees it: PII hashed for external analysts, untouched otherwise.

    Registered as a temporary view per role. This is a convenience for query
    tools, not a security boundary: whoever can read the files can bypass it.
    """
    if role in EXTERNAL_ANALYST_ROLES:
        out = df.select(*[hash_mask(c).alias(c) if c in FEED_PII_COLUMNS else F.col(c) for c in df.columns])
    else:
        out = df
    name = view_name or "transaction_feed_" + "".join(ch if ch.isalnum() else "_" for ch in role)
    out.createOrReplaceTempView(name)
    return out


def mask_customers(customers: DataFrame, strategy: str, visible: int) -> DataFrame:
    """hash_mask of email and KYC id, or partial_mask of name and KYC id, per customer."""
    if strategy == "hash":
        return customers.select("customer_id", hash_mask("email", visible).alias("email_masked"),
                                hash_mask("kyc_id", visible).alias("kyc_masked"))
    return customers.select("customer_id", partial_mask("name", visible).alias("name_masked"),
                            partial_mask("kyc_id", visible).alias("kyc_masked"))


def pseudonymize(scores: DataFrame) -> DataFrame:
    """Fraud evaluations prepared for sharing: hashed account ids, score bands, critical flag."""
    return scores.select(
        "transaction_id", "evaluated_at",
        full_hash("account_id").alias("account_hash"),
        hash_mask("account_id", 1).alias("account_hint"),
        risk_band("fraud_score").alias("score_band"),
        F.when(F.col("risk_level") == "CRITICAL", "CRITICAL").otherwise("NON_CRITICAL").alias("level_class"),
    )


def decide_access(requests: DataFrame) -> DataFrame:
    """Attribute-based decisions per request: allow (default deny), approval, PII masking, audit."""
    allow = (
        (F.col("action") == "read")
        & F.col("user_role").isin("internal-analyst", "fraud-team")
        & (F.col("data_sensitivity") == "public")
        & ~F.coalesce(F.col("requires_approval"), F.lit(False))
    )
    needs = (F.col("action") == "write") | F.col("data_sensitivity").isin("pii", "confidential")
    asks_pii = F.exists("requested_columns", lambda c: c.isin(*FEED_PII_COLUMNS))
    mask = (F.col("user_role") == "external-analyst") & asks_pii
    return requests.select(
        "request_id",
        F.coalesce(allow, F.lit(False)).alias("allow"),
        F.coalesce(needs, F.lit(False)).alias("requires_approval"),
        F.coalesce(mask, F.lit(False)).alias("mask_pii"),
        F.lit(True).alias("audit_required"),
    )


def approval_tier(sensitivity: Column) -> tuple[Column, Column]:
    """(tier, SLA hours) from data sensitivity; SLA is null where there is none."""
    tier = (
        F.when(sensitivity.isin("public", "internal"), "automatic")
        .when(sensitivity.isin("confidential", "pii"), "manager")
        .when(sensitivity == "restricted", "director")
        .otherwise("unknown")
    )
    sla = F.when(tier == "manager", F.lit(4.0)).when(tier == "director", F.lit(2.0))
    return tier, sla


def approval_sla(requests: DataFrame, now: dt.datetime) -> DataFrame:
    """Per tier and status: counts, mean approval hours, share within SLA, overdue pending requests."""
    tier, sla = approval_tier(F.col("data_sensitivity"))
    hours = micros_between(F.col("approved_at"), F.col("requested_at")) / F.lit(3_600_000_000.0)
    age = micros_between(ts_lit(now), F.col("requested_at")) / F.lit(3_600_000_000.0)
    r = requests.select(F.col("status"), tier.alias("tier"), sla.alias("_sla"), hours.alias("_h"), age.alias("_age"))
    g = r.groupBy("tier", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("_h").alias("decided"),
        F.avg("_h").alias("mean_approval_hours"),
        F.count_if(F.col("_h") <= F.col("_sla")).alias("_within"),
        F.max("_sla").alias("_sla"),
        F.count_if((F.col("status") == "pending") & (F.col("_age") > F.col("_sla"))).alias("overdue"),
    )
    pct = F.when(F.col("_sla").isNotNull() & (F.col("decided") > 0),
                 F.round(F.col("_within") * 100.0 / F.col("decided"), 2))
    return g.select("tier", "status", "requests", "decided", "mean_approval_hours", pct.alias("pct_within_sla"),
                    "overdue")


def column_inventory(spark: SparkSession, tables: dict[str, DataFrame], presets: dict | None = None) -> DataFrame:
    """(table_name, column_name, is_masked, retention_days) from the tables' schemas and the policies."""
    presets = presets or MASKING_PRESETS
    rows = []
    for name, df in tables.items():
        policy = presets.get(name, {})
        for col in df.columns:
            cls = policy.get(col)
            rows.append((name, col, cls is not None and cls != "public", retention_days(name)))
    return spark.createDataFrame(rows, "table_name string, column_name string, is_masked boolean, retention_days int")


def compliance_violations(inventory: DataFrame) -> DataFrame:
    """Retention below one year or above ten, risk data under ten years, and unmasked PII columns."""
    tables = inventory.select("table_name", "retention_days").distinct().filter(F.col("retention_days").isNotNull())

    def table_rule(rule: str, cond: Column) -> DataFrame:
        return tables.filter(cond).select("table_name", F.lit(None).cast("string").alias("column_name"),
                                          F.lit(rule).alias("rule"), "retention_days")

    pii = inventory.filter(F.col("column_name").isin(*PII_COLUMN_NAMES) & ~F.col("is_masked")).select(
        "table_name", "column_name", F.lit("pii_unmasked").alias("rule"), F.lit(None).cast("int").alias("retention_days"))
    return reduce(DataFrame.unionByName, [
        table_rule("retention_min", F.col("retention_days") < 365),
        table_rule("retention_max", F.col("retention_days") > 3650),
        table_rule("risk_retention", F.col("table_name").startswith("risk_compliance.") & (F.col("retention_days") < 3650)),
        pii,
    ])


def split_retention(df: DataFrame, ts_col: str, table: str, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(kept, expired) rows under the table's retention period; no policy keeps everything."""
    days = retention_days(table)
    if days is None:
        return df, df.limit(0)
    cutoff = ts_lit(now) - F.expr(f"INTERVAL {days} DAYS")
    keep = F.col(ts_col) >= cutoff
    return df.filter(keep), df.filter(~keep | F.col(ts_col).isNull())


def retention_with_exceptions(changes: DataFrame, cps: DataFrame, ledger: DataFrame, payments: DataFrame,
                              now: dt.datetime, closed_days: int = 1095, counterparty_days: int = 730) -> DataFrame:
    """Expiry per account (closed accounts 3 years after closure, active never) and per counterparty
    (2 years after its last activity in any table)."""
    from paylake.operators.accounts import current_accounts

    acc = current_accounts(changes).select(
        F.lit("account").alias("entity_type"), F.col("account_id").alias("entity_id"),
        F.when(F.col("status") == "CLOSED", F.col("last_updated") + F.expr(f"INTERVAL {closed_days} DAYS"))
        .alias("expires_at"),
    )
    booked = ledger.groupBy(F.col("merchant_id").alias("_id")).agg(F.max("booking_timestamp").alias("_b"))
    paid = payments.groupBy(F.col("counterparty_id").alias("_id")).agg(F.max("transaction_date").alias("_p"))
    c = cps.join(booked, cps["counterparty_id"] == booked["_id"], "left").drop("_id")
    c = c.join(paid, c["counterparty_id"] == paid["_id"], "left").drop("_id")
    cp = c.select(
        F.lit("counterparty").alias("entity_type"), F.col("counterparty_id").alias("entity_id"),
        (F.greatest("updated_at", "_b", "_p") + F.expr(f"INTERVAL {counterparty_days} DAYS")).alias("expires_at"),
    )
    out = acc.unionByName(cp)
    return out.withColumn("expired", F.coalesce(F.col("expires_at") <= ts_lit(now), F.lit(False)))


def transaction_expiry(ledger: DataFrame, scores: DataFrame, now: dt.datetime,
                       is_test: Column | None = None, fraud_score_over: float = 0.9,
                       default_years: int = 7, fraud_years: int = 10, test_days: int = 30) -> DataFrame:
    """Expiry per lake transaction under the exception rules: a transaction with a fraud score above
    ``fraud_score_over`` (or an AML flag) is kept ``fraud_years``; one matching ``is_test`` only
    ``test_days``; others the table's ``default_years``. Years are 365 days.

    Scores are reduced to one flag per transaction before the join.
    """
    flagged = scores.groupBy("transaction_id").agg(
        F.bool_or(F.coalesce((F.col("fraud_score") > fraud_score_over) | F.col("aml_flag"), F.lit(False)))
        .alias("_fraud"))
    t = ledger.join(flagged, "transaction_id", "left")
    fraud = F.coalesce(F.col("_fraud"), F.lit(False))
    test = F.coalesce(is_test, F.lit(False)) if is_test is not None else F.lit(False)
    days = (F.when(fraud, F.lit(fraud_years * 365)).when(test, F.lit(test_days))
            .otherwise(F.lit(default_years * 365)))
    expires = F.col("booking_timestamp") + F.make_dt_interval(days=days)
    return t.select("transaction_id", "booking_timestamp", fraud.alias("fraudulent"), test.alias("test"),
                    expires.alias("expires_at"), (expires <= ts_lit(now)).alias("expired"))


def erasure_matches(requests: DataFrame, df: DataFrame, email: str, kyc: str) -> DataFrame:
    """Rows of ``df`` that belong to a request (normalised email and KYC id; nulls never match)."""
    req = requests.select("email", "kyc_id", norm("email").alias("_re"), norm("kyc_id").alias("_rk")).distinct()
    rows = df.select(norm(email).alias("_de"), norm(kyc).alias("_dk"))
    return req.join(rows, (req["_re"] == rows["_de"]) & (req["_rk"] == rows["_dk"]))


def erasure_keys(requests: DataFrame) -> DataFrame:
    """The distinct normalised (email, KYC id) pairs to erase; requests with a null match nobody."""
    return requests.select(norm("email").alias("_re"), norm("kyc_id").alias("_rk")).dropna().distinct()


def belongs_to_request(email: str, kyc: str) -> Column:
    """Whether a row belongs to a pair of :func:`erasure_keys`."""
    return (norm(email) == F.col("_re")) & (norm(kyc) == F.col("_rk"))


def erasure_log(requests: DataFrame, tables: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Rows to remove per request and table. ``tables`` holds (log column, table, email column, KYC column)."""
    log = requests.select("email", "kyc_id").distinct()
    for log_col, df, email, kyc in tables:
        counts = (erasure_matches(requests, df, email, kyc).groupBy("email", "kyc_id")
                  .agg(F.count(F.lit(1)).alias(log_col)))
        log = log.join(counts, ["email", "kyc_id"], "left").withColumn(
            log_col, F.coalesce(F.col(log_col), F.lit(0)).cast("long"))
    return log


def audit_report(ops: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per user, role, domain and table: queries, denials, rows scanned/returned, PII and masked queries."""
    q = ops.filter((F.col("kind") == "query") & (F.col("event_ts") >= ts_lit(start)) & (F.col("event_ts") < ts_lit(end)))
    pii = F.exists("columns_requested", lambda c: c.isin(*AUDIT_PII_COLUMNS))
    return q.groupBy("user_id", "user_role", "domain", "table_name").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.col("status") == "denied").alias("denied"),
        F.coalesce(F.sum("rows_scanned"), F.lit(0)).cast("long").alias("rows_scanned"),
        F.coalesce(F.sum("rows_returned"), F.lit(0)).cast("long").alias("rows_returned"),
        F.count_if(F.coalesce(pii, F.lit(False))).alias("pii_queries"),
        F.count_if(F.coalesce(F.size("columns_masked") > 0, F.lit(False))).alias("masked_queries"),
    )


def aml_alerts(scores: DataFrame, reviews: DataFrame, now: dt.datetime, min_score: float = 0.9, review_hours: float = 2.0) -> DataFrame:
    """High-score evaluations that no analyst reviewed within ``review_hours``, judged once that time is over.

    A review counts from the evaluation on, up to and including the end of the time.
    Unfinished reviews (no ``reviewed_at``) don't count. ``first_reviewed_at`` is the
    earliest later review up to ``now``. Every evaluation is judged by itself.
    """
    window = F.expr(f"INTERVAL {int(review_hours * 3600)} SECONDS")
    wanted = ["transaction_id", "account_id", "fraud_score", "evaluated_at", "model_version"]
    high = scores.filter((F.col("fraud_score") > min_score) & ~F.isnan("fraud_score") & (F.col("evaluated_at") + window <= ts_lit(now)))
    done = reviews.filter(F.col("reviewed_at") <= ts_lit(now)).select(F.col("transaction_id").alias("_tid"), F.col("reviewed_at").alias("_at")).distinct()
    # A left join keeps evaluations without a review; the grouping brings each back to one row.
    numbered = high.select(*wanted, F.monotonically_increasing_id().alias("_row"))
    met = numbered.join(done, (F.col("transaction_id") == F.col("_tid")) & (F.col("_at") >= F.col("evaluated_at")), "left")
    return (met.groupBy("_row", *wanted).agg(F.min("_at").alias("first_reviewed_at"))
            .filter(F.col("first_reviewed_at").isNull() | (F.col("first_reviewed_at") > F.col("evaluated_at") + window))
            .select(*wanted, "first_reviewed_at"))


def masking_audit(ops: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per table and masked column in [start, end): queries that had it masked and distinct users."""
    q = ops.filter((F.col("kind") == "query") & (F.col("event_ts") >= ts_lit(start)) & (F.col("event_ts") < ts_lit(end)))
    cols = q.select("table_name", "user_id", F.explode(F.array_distinct("columns_masked")).alias("column_name"))
    return cols.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("masked_queries"), F.count_distinct("user_id").alias("masked_users"))
