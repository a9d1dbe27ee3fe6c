"""Account state rebuilt from the append-only change rows, and account analytics.

Change rows carry ``_batch_id``, ``_committed_at`` and ``_op`` (I, U, D). The
state of an account at an instant is its change row with the latest
``last_updated`` (ties: later ``_committed_at``, then larger ``_batch_id``)
among rows committed by then; a winning delete removes the account. Because
the winner is chosen by content rather than arrival order, late commits and
replays of a batch never change the result.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.timeutil import seconds_between, ts_lit
from paylake.operators.common import latest_per_key
from paylake.session import write_mode
from paylake.sources.schemas import ACCOUNT_CHANGE_COLUMNS, ACCOUNT_COLUMNS

VERSION_ORDER = ["last_updated", "_committed_at", "_batch_id"]


def winning_changes(changes: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Per account the winning change row (deletes included), optionally as of ``at``."""
    c = changes.select(*ACCOUNT_CHANGE_COLUMNS)
    if at is not None:
        c = c.filter(F.col("_committed_at") <= ts_lit(at))
    return latest_per_key(c, ["account_id"], VERSION_ORDER)


def current_accounts(changes: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per live account with its latest version (as of ``at`` when given)."""
    return winning_changes(changes, at).filter(F.col("_op") != "D").select(*ACCOUNT_COLUMNS)


def accounts_as_of(changes: DataFrame, at: dt.datetime) -> DataFrame:
    """The accounts table as it stood at ``at``."""
    return current_accounts(changes, at)


def diff_versions(changes: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Accounts added, removed or changed between the states at ``t1`` and ``t2``."""
    a = accounts_as_of(changes, t1)
    b = accounts_as_of(changes, t2)
    cols = [c for c in ACCOUNT_COLUMNS if c != "account_id"]
    a1 = a.select("account_id", F.lit(True).alias("_in1"), *[F.col(c).alias(f"{c}_1") for c in cols])
    b2 = b.select("account_id", F.lit(True).alias("_in2"), *[F.col(c).alias(f"{c}_2") for c in cols])
    j = a1.join(b2, "account_id", "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"{c}_1").eqNullSafe(F.col(f"{c}_2"))
    change = (
        F.when(F.col("_in1").isNull(), "added")
        .when(F.col("_in2").isNull(), "removed")
        .when(~same, "changed")
    )
    return (
        j.select(
            "account_id", change.alias("change_type"),
            F.col("balance_1").alias("balance_t1"), F.col("balance_2").alias("balance_t2"),
            F.col("status_1").alias("status_t1"), F.col("status_2").alias("status_t2"),
        )
        .filter(F.col("change_type").isNotNull())
    )


def commit_history(changes: DataFrame, start: dt.datetime, end: dt.datetime, bucket_size: int = 10_000) -> DataFrame:
    """Commits (distinct batch ids) in [start, end) with row counts per operation and the gap
    since the previous commit (the next smaller batch id in the whole table).

    The previous commit is found in two levels so no task orders every commit:
    within buckets of ``bucket_size`` consecutive batch ids by a window, and for
    a bucket's first commit from the per-bucket table of last commits.
    """
    commits = changes.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.max("_committed_at").alias("committed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_op") == "I").alias("inserts"),
        F.count_if(F.col("_op") == "U").alias("updates"),
        F.count_if(F.col("_op") == "D").alias("deletes"),
    ).withColumn("_bucket", F.floor(F.col("batch_id") / F.lit(bucket_size)))
    last_of_bucket = commits.groupBy("_bucket").agg(
        F.max_by("committed_at", "batch_id").alias("_last")
    ).withColumn("_prev_bucket_last", F.lag("_last").over(Window.orderBy("_bucket"))).drop("_last")
    in_bucket = Window.partitionBy("_bucket").orderBy("batch_id")
    previous = F.coalesce(F.lag("committed_at").over(in_bucket), F.col("_prev_bucket_last"))
    return (
        commits.join(last_of_bucket, "_bucket")
        .withColumn("gap_seconds", seconds_between(F.col("committed_at"), previous))
        .filter((F.col("committed_at") >= ts_lit(start)) & (F.col("committed_at") < ts_lit(end)))
        .select("batch_id", "committed_at", "rows", "inserts", "updates", "deletes", "gap_seconds")
    )


def compact_history(changes: DataFrame, keep_after: dt.datetime) -> DataFrame:
    """Change rows needed to rebuild every state at or after ``keep_after``: all later rows,
    plus each account's winning row at ``keep_after`` (deletes included)."""
    c = changes.select(*ACCOUNT_CHANGE_COLUMNS)
    later = c.filter(F.col("_committed_at") > ts_lit(keep_after))
    winners = winning_changes(c, keep_after)
    return later.unionByName(winners)


def write_compacted(compacted: DataFrame, path: str, input_rows: int, rows_per_file: int = 2_000_000) -> None:
    """Write in few large files, range-partitioned and sorted by account id."""
    files = max(1, math.ceil(input_rows / rows_per_file))
    (
        compacted.repartitionByRange(files, "account_id")
        .sortWithinPartitions("account_id", "_committed_at")
        .write.mode(write_mode(path)).parquet(path)
    )


def high_balance_accounts(changes: DataFrame, over: float = 100_000, n: int = 1000) -> DataFrame:
    """Largest current ACTIVE balances above ``over``."""
    return (
        current_accounts(changes)
        .filter((F.col("status") == "ACTIVE") & (F.col("balance") > over))
        .orderBy(F.desc("balance"), "account_id")
        .limit(n)
        .select("customer_id", "account_id", "balance", "account_type")
    )


def account_velocity(changes: DataFrame, ledger: DataFrame, now: dt.datetime) -> DataFrame:
    """Per ACTIVE account: 7-day transaction count, total and mean, banded; idle accounts keep 0.

    Transactions are aggregated per account before the join, so a busy account
    is reduced map-side instead of being joined row by row.
    """
    since = ts_lit(now) - F.expr("INTERVAL 7 DAYS")
    recent = (
        ledger.filter(F.col("booking_timestamp") > since)
        .groupBy("account_id")
        .agg(
            F.count("transaction_id").alias("_n"),
            F.sum("amount").alias("total_spent_7d"),
            F.avg("amount").alias("avg_transaction_amount"),
        )
    )
    acc = current_accounts(changes).filter(F.col("status") == "ACTIVE")
    j = acc.join(recent, "account_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return j.select(
        "account_id", "customer_name", "balance", n.alias("transaction_count_7d"),
        "total_spent_7d", "avg_transaction_amount",
        F.when(n > 50, "HIGH").when(n > 20, "MEDIUM").otherwise("LOW").alias("velocity_score"),
    )


def restate_balances(changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Apply ADJUSTMENT transactions booked after each account's current version.

    ``last_applied`` is the latest booking in the new balance.
    """
    from paylake.operators.lake import current_ledger

    adj = current_ledger(ledger).filter(
        (F.col("transaction_type") == "ADJUSTMENT") & ~F.col("status").eqNullSafe(F.lit("FAILED"))
    ).select("account_id", "amount", "booking_timestamp")
    acc = current_accounts(changes).select("account_id", "balance", "last_updated")
    j = acc.join(adj, (acc["account_id"] == adj["account_id"]) & (adj["booking_timestamp"] > acc["last_updated"]))
    return (
        j.groupBy(acc["account_id"]).agg(
            F.first(acc["balance"]).alias("balance_before"),
            F.sum(adj["amount"]).alias("adjustment_total"),
            F.count(F.lit(1)).alias("adjustment_count"),
            F.max(adj["booking_timestamp"]).alias("last_applied"),
        )
        .select(
            "account_id", "balance_before", "adjustment_total", "adjustment_count",
            (F.col("balance_before") + F.col("adjustment_total")).alias("balance_after"), "last_applied",
        )
    )


def restated_versions(changes: DataFrame, restated: DataFrame, batch_id: int, committed_at: dt.datetime) -> DataFrame:
    """New change rows (op 'U') carrying restated balances, to append as a new commit.

    A version is dated no earlier than the last booking in it, so that the next
    restatement does not apply that booking again.
    """
    cur = current_accounts(changes)
    return (
        cur.join(restated.select("account_id", "balance_after", "last_applied"), "account_id")
        .withColumn("balance", F.col("balance_after"))
        .withColumn("last_updated", F.greatest(ts_lit(committed_at), "last_applied"))
        .withColumn("_batch_id", F.lit(batch_id).cast("long"))
        .withColumn("_committed_at", ts_lit(committed_at))
        .withColumn("_op", F.lit("U"))
        .select(*ACCOUNT_CHANGE_COLUMNS)
    )
