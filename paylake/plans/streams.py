"""Streaming jobs: feed ingest, stream dedup, upserts and windowed stream aggregates.

Each ``run_*`` starts its streaming query over the table files as a stream
source, processes everything available (``availableNow``) and returns the
table the query wrote. In production the same queries run with their
micro-batch trigger against the message bus or the landing folder.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paylake.operators.accounts import VERSION_ORDER
from paylake.plans import lake as lake_plans
from paylake.session import ensure_utc, run_dir
from paylake.sources import feeds
from paylake.sources.schemas import ACCOUNT_CHANGE_COLUMNS, ACCOUNT_COLUMNS, FX_COLUMNS, LEDGER_COLUMNS, schema_of
from paylake.sources.tables import table_path
from paylake.streaming import compaction
from paylake.streaming import ingest as ing
from paylake.streaming import state as st


def stream_source(tables_dir: str, name: str) -> str:
    """A stream source path for a table stored as one Parquet file or folder."""
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.readStream.schema(schema_of(name)).parquet(stream_source(tables_dir, name))


def ingest(spark: SparkSession, tables_dir: str, topic: str, out_root: str | None = None,
           checkpoint: str | None = None) -> str:
    """Run one feed's ingest to the end of the available messages; return the output root."""
    ensure_utc(spark)
    out = out_root or run_dir(spark, "ingest")
    ck = checkpoint or f"{out}/checkpoints/{topic}"
    envelopes = ing.read_feed_stream(spark, stream_source(tables_dir, "feed_messages"))
    q = ing.ingest_feed(spark, envelopes, topic, out, ck, available_now=True)
    q.awaitTermination()
    return out


def _ingest_result(spark, tables_dir, topic, table, columns) -> DataFrame:
    out = ingest(spark, tables_dir, topic)
    try:
        return ing.read_target(spark, out, table, columns)
    except AnalysisException:
        # No micro-batch had data: the table is empty, with the feed's schema.
        empty = spark.createDataFrame([], schema_of("feed_messages"))
        decoded = feeds.valid_messages(empty, topic).withColumn("ingest_timestamp", F.current_timestamp())
        return decoded.select(*columns)


_TX = ["kafka_partition", "kafka_offset", *feeds.FEEDS["transactions-raw"].output_columns(), "ingest_timestamp"]
_ACC = ["kafka_partition", "kafka_offset", *feeds.FEEDS["accounts-raw"].output_columns(), "ingest_timestamp"]


def _cols(topic: str) -> list[str]:
    return ["kafka_partition", "kafka_offset", *feeds.FEEDS[topic].output_columns()]


def run_ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream transactions-raw into the lake transactions table."""
    return _ingest_result(spark, tables_dir, "transactions-raw", "raw_transactions", _TX)


def run_ingest_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream accounts-raw into accounts and account_balances."""
    return _ingest_result(spark, tables_dir, "accounts-raw", "accounts", _ACC)


def run_ingest_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream risk-scores-raw into fraud_scores and kyc_verdicts."""
    return _ingest_result(spark, tables_dir, "risk-scores-raw", "risk_messages", _cols("risk-scores-raw"))


def run_ingest_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream counterparties-raw into merchants."""
    return _ingest_result(spark, tables_dir, "counterparties-raw", "merchants", _cols("counterparties-raw"))


def run_ingest_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream market-rates-raw into fx_rates (hourly layout)."""
    return _ingest_result(spark, tables_dir, "market-rates-raw", "fx_rates", _cols("market-rates-raw"))


def run_ingest_settlement_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream settlement-status-raw into settlement_status."""
    return _ingest_result(spark, tables_dir, "settlement-status-raw", "settlement_status", _cols("settlement-status-raw"))


def run_ingest_kyc_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream kyc-verdicts-raw into kyc_verdicts."""
    return _ingest_result(spark, tables_dir, "kyc-verdicts-raw", "kyc_verdicts", _cols("kyc-verdicts-raw"))


def run_ingest_bond_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bond-prices-raw into bond_prices."""
    return _ingest_result(spark, tables_dir, "bond-prices-raw", "bond_prices", _cols("bond-prices-raw"))


# The time that gives a row of an ingested table its day.
INGESTED_TABLES = {
    "raw_transactions": "booking_timestamp", "settlement_status": "booking_timestamp", "accounts": "last_updated",
    "account_balances": "snapshot_date", "fraud_scores": "evaluated_at", "kyc_verdicts": "verified_at", "merchants": None,
    "fx_rates": "rate_ts", "bond_prices": "price_ts",
}


def run_compact_ingested_tables(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest what is new of all feeds under one root, then merge the small files of every table and day."""
    out = out_root or run_dir(spark, "lake")
    for topic in feeds.FEEDS:
        ingest(spark, tables_dir, topic, out)
    reports = [compaction.compact(spark, out, table, column) for table, column in INGESTED_TABLES.items()]
    return functools.reduce(DataFrame.unionByName, reports)


def run_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed message of the eight feeds once, decoded in one pass over the envelopes."""
    from paylake.sources.tables import Lake

    return feeds.dead_letters(feeds.distinct_messages(Lake(spark, tables_dir).feed_messages))


def run_batch_manifest(spark: SparkSession, tables_dir: str, schema_version: str = "2.1") -> DataFrame:
    """Per-partition manifest of everything the transactions ingest wrote, from its per-batch manifests."""
    out = ingest(spark, tables_dir, "transactions-raw")
    return ing.whole_manifest(ing.read_manifests(spark, out, "transactions-raw"))


def _upsert(spark, tables_dir, table, keys, order, keep_last, columns, name, out_root=None) -> DataFrame:
    out, merge = out_root or run_dir(spark, name), st.winner(keys, order, keep_last)
    source = table_stream(spark, tables_dir, table).select(*columns)
    st.state_stream(spark, source, f"{out}/state", f"{out}/checkpoint", keys, merge, merge).awaitTermination()
    try:
        return st.read_state(spark, f"{out}/state", keys, merge).select(*columns)
    except AnalysisException:
        return spark.createDataFrame([], schema_of(table)).select(*columns)


def run_dedup_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming dedup: first arrival per transaction id."""
    return _upsert(spark, tables_dir, "ledger_txns", ["transaction_id"], ["ingest_timestamp"], False,
                   LEDGER_COLUMNS, "dedup_ledger")


def run_current_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming upsert: latest restatement per transaction id."""
    return _upsert(spark, tables_dir, "ledger_txns", ["transaction_id"], ["ingest_timestamp"], True,
                   LEDGER_COLUMNS, "current_ledger")


def run_dedup_fx_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming dedup: first received tick per pair and time."""
    return _upsert(spark, tables_dir, "fx_ticks", ["currency_pair", "tick_ts"], ["received_at", "rate", "source"],
                   False, FX_COLUMNS, "dedup_fx_ticks")


def run_current_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming upsert of account changes into current accounts."""
    state = _upsert(spark, tables_dir, "account_updates", ["account_id"], VERSION_ORDER, True,
                    ACCOUNT_CHANGE_COLUMNS, "current_accounts")
    return state.filter("_op <> 'D'").select(*ACCOUNT_COLUMNS)


def run_stream_hourly_velocity(spark: SparkSession, tables_dir: str, more_than: int = 3, out_root: str | None = None) -> DataFrame:
    """Busy customer hours of the payments stream: every hour once, with all its payments however late they came.

    Hours that are complete are appended to the table ``emitted`` below the output
    root. Running it again with the same root takes in new payments and emits no hour twice;
    a payment later than that still counts in the rows returned.
    """
    out = out_root or run_dir(spark, "stream_hourly_velocity")
    st.state_stream(spark, table_stream(spark, tables_dir, "payments"), f"{out}/state", f"{out}/checkpoint", st.VELOCITY_KEYS,
                    st.hourly_sums, st.add_hourly_sums).awaitTermination()
    try:
        sums = st.read_state(spark, f"{out}/state", st.VELOCITY_KEYS, st.add_hourly_sums)
    except AnalysisException:
        return st.busy_hours(st.hourly_sums(spark.createDataFrame([], schema_of("payments"))), more_than)
    hours = st.busy_hours(sums, more_than)
    st.append_new(st.complete_hours(hours, sums), f"{out}/emitted", [*st.CUSTOMER, "transaction_hour"])
    return hours


def run_settled_fx_ticks_stream(spark: SparkSession, tables_dir: str, grace: int = 600, out_root: str | None = None) -> DataFrame:
    """Latest received version of every FX tick of the stream, however late it came.

    A tick is settled when a tick at least ``grace`` seconds newer has come. Settled ticks are
    appended to the table ``emitted`` below the output root, each pair and time once.
    """
    out = out_root or run_dir(spark, "settled_fx_ticks")
    keys, columns = ["currency_pair", "tick_ts"], ["currency_pair", "tick_ts", "rate", "source", "received_at"]
    ticks = _upsert(spark, tables_dir, "fx_ticks", keys, ["received_at", "rate", "source"], True, columns, "settled_fx_ticks", out)
    settled = ticks.filter(F.col("tick_ts") <= F.lit(ticks.agg(F.max("tick_ts")).first()[0]) - F.expr(f"INTERVAL {int(grace)} SECONDS"))
    st.append_new(settled, f"{out}/emitted", keys)
    return ticks


# ---------------------------------------------------------------- reference SQL

def _ingest_sql(topic: str, extra: str = "") -> str:
    return f"SELECT *{extra} FROM ({lake_plans.valid_feed_sql(topic)})"


INGEST_TRANSACTIONS_SQL = lake_plans.valid_feed_sql("transactions-raw")
INGEST_ACCOUNTS_SQL = lake_plans.valid_feed_sql("accounts-raw")
INGEST_RISK_SCORES_SQL = lake_plans.valid_feed_sql("risk-scores-raw")
INGEST_MERCHANTS_SQL = lake_plans.valid_feed_sql("counterparties-raw")
INGEST_FX_RATES_SQL = lake_plans.valid_feed_sql("market-rates-raw")
INGEST_SETTLEMENT_STATUS_SQL = lake_plans.valid_feed_sql("settlement-status-raw")
INGEST_KYC_VERDICTS_SQL = lake_plans.valid_feed_sql("kyc-verdicts-raw")
INGEST_BOND_PRICES_SQL = lake_plans.valid_feed_sql("bond-prices-raw")

DEAD_LETTERS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"""SELECT topic, kafka_partition, kafka_offset, payload, {lake_plans.feed_reason_sql(t)} AS reason, broker_ts
FROM (SELECT * FROM feed_messages WHERE topic = '{t}'
      QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY broker_ts) = 1)"""
    for t in feeds.FEEDS) + ") WHERE reason IS NOT NULL"

_LEDGER = ", ".join(LEDGER_COLUMNS)
DEDUP_LEDGER_SQL = f"""SELECT DISTINCT {_LEDGER} FROM ledger_txns
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp) = 1"""
CURRENT_LEDGER_SQL = f"""SELECT {_LEDGER} FROM ledger_txns
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp DESC) = 1"""
DEDUP_FX_TICKS_SQL = """SELECT currency_pair, rate, tick_ts, source, received_at FROM fx_ticks
QUALIFY row_number() OVER (PARTITION BY currency_pair, tick_ts ORDER BY received_at, rate, source) = 1"""
CURRENT_ACCOUNTS_SQL = """SELECT account_id, customer_id, customer_email, customer_kyc_id, customer_name, account_type,
  currency, balance, available_balance, status, opened_date, last_updated FROM (
  SELECT * FROM account_updates QUALIFY row_number() OVER (PARTITION BY account_id
    ORDER BY last_updated DESC, _committed_at DESC, _batch_id DESC) = 1) WHERE _op <> 'D'"""
STREAM_HOURLY_VELOCITY_SQL = """
SELECT customer_email, customer_kyc_id, date_trunc('hour', transaction_date) AS transaction_hour,
  count(*) AS transactions_per_hour, sum(amount)::DECIMAL(25,2) AS total_amount_per_hour,
  max(amount) AS max_amount, count(DISTINCT counterparty_id) AS unique_counterparties
FROM payments WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 3
"""

SETTLED_FX_TICKS_STREAM_SQL = """
SELECT currency_pair, tick_ts, rate, source, received_at FROM fx_ticks
QUALIFY row_number() OVER (PARTITION BY currency_pair, tick_ts
  ORDER BY received_at DESC, rate DESC, source DESC) = 1
"""
