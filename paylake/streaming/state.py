"""Streaming upserts and stream aggregates that lose no late row.

What a stream remembers is a table in shared storage instead of executor memory. A
micro-batch is reduced to one row per key and appended, so it writes its own rows only.
Readers merge the appended rows with the last merged table. After every
``merge_every`` batches the writer merges all rows into a new table and publishes it
in one small file; superseded files stay until the storage's own retention removes them.

Each appended row names its batch. A batch that is repeated after a failure is
therefore recognised, also in sums. One stream at a time writes a state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paylake.operators.common import latest_per_key
from paylake.streaming.ingest import run_of

BATCH = "_batch_key"
VERSION = "generation long, path string, merged_before string"
Merge = Callable[[DataFrame], DataFrame]


def newest_version(spark: SparkSession, root: str):
    """The last published merge of a state, or None."""
    try:
        return spark.read.schema(VERSION).parquet(f"{root}/versions").orderBy(F.desc("generation")).first()
    except AnalysisException:
        return None


def read_state(spark: SparkSession, root: str, keys: Sequence[str], merge: Merge) -> DataFrame:
    """One row per key: the merged table with all that was appended since.

    Rows whose key didn't change since the last merge are passed on as they are, so
    the large merged table isn't shuffled while the changes are few. Raises
    AnalysisException before the first batch.
    """
    version = newest_version(spark, root)
    changes = spark.read.parquet(f"{root}/changes")
    if version is None:
        return merge(changes.drop("generation")).drop(BATCH)
    changes = changes.filter(F.col("generation") >= version.generation).drop("generation")
    merged, changed = spark.read.parquet(version.path), changes.select(*keys).distinct()
    same = [merged[k].eqNullSafe(changed[k]) for k in keys]
    touched = merged.join(changed, same, "left_semi").withColumn(BATCH, F.lit(None).cast("string"))
    return merged.join(changed, same, "left_anti").unionByName(merge(changes.unionByName(touched)).drop(BATCH))


def append_batch(spark: SparkSession, rows: DataFrame, root: str, run: str, batch_id: int, keys: Sequence[str], merge: Merge,
                 merge_every: int = 50) -> None:
    """Append the reduced rows of one micro-batch, merging those of earlier batches first when it is time."""
    batch, version = f"{run}/{batch_id}", newest_version(spark, root)
    generation = version.generation if version else 0
    # A repeated batch finds the merge that its first attempt published.
    if batch_id and batch_id % merge_every == 0 and not (version and version.merged_before == batch):
        path, generation = f"{root}/merged/{uuid.uuid4().hex}", generation + 1
        read_state(spark, root, keys, merge).write.parquet(path)
        spark.createDataFrame([(generation, path, batch)], VERSION).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    rows.withColumn(BATCH, F.lit(batch)).write.mode("append").parquet(f"{root}/changes/generation={generation}")


def state_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, keys: Sequence[str], reduce: Merge, merge: Merge,
                 available_now: bool = True, trigger: str = "5 minutes", merge_every: int = 50):
    """Start a streaming query that appends every micro-batch, reduced by ``reduce``, to the state at ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            append_batch(spark, reduce(batch), root, run_of(spark, checkpoint), batch_id, keys, merge, merge_every)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def winner(keys: Sequence[str], order: Sequence[str], keep_last: bool = True) -> Merge:
    """Keep the row with the largest (or smallest) ``order`` values per key.

    The choice depends on the rows alone, so batches may come in any order and more than once.
    """
    return lambda rows: latest_per_key(rows, keys, order, keep_last)


def append_new(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose keys the table at ``path`` doesn't hold yet, so none is emitted twice."""
    try:
        known = rows.sparkSession.read.parquet(path).select(*keys)
    except AnalysisException:
        known = None
    new = rows if known is None else rows.join(known, [rows[k].eqNullSafe(known[k]) for k in keys], "left_anti")
    new.write.mode("append").parquet(path)


CUSTOMER = ["customer_email", "customer_kyc_id"]
VELOCITY_KEYS = [*CUSTOMER, "transaction_hour", "counterparty_id"]


def hourly_sums(payments: DataFrame) -> DataFrame:
    """Count, sum and maximum of dated payments per customer, UTC clock hour and counterparty."""
    return (payments.filter(F.col("transaction_date").isNotNull())
            .groupBy(*CUSTOMER, F.date_trunc("hour", "transaction_date").alias("transaction_hour"), "counterparty_id")
            .agg(F.count("*").alias("payments"), F.sum("amount").cast("decimal(25,2)").alias("total"), F.max("amount").alias("largest")))


def add_hourly_sums(rows: DataFrame) -> DataFrame:
    """Sums of several batches added up; a batch that was appended twice counts once."""
    once = rows.dropDuplicates([*VELOCITY_KEYS, BATCH])
    return once.groupBy(*VELOCITY_KEYS).agg(F.sum("payments").alias("payments"), F.sum("total").cast("decimal(25,2)").alias("total"),
                                            F.max("largest").alias("largest"))


def busy_hours(sums: DataFrame, more_than: int = 3) -> DataFrame:
    """Customer hours with more than ``more_than`` payments, from sums per counterparty."""
    return sums.groupBy(*CUSTOMER, "transaction_hour").agg(
        F.sum("payments").alias("transactions_per_hour"), F.sum("total").cast("decimal(25,2)").alias("total_amount_per_hour"),
        F.max("largest").alias("max_amount"), F.count("counterparty_id").alias("unique_counterparties")
    ).filter(F.col("transactions_per_hour") > more_than)


def complete_hours(hours: DataFrame, sums: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """The hours that ended at least ``lateness`` before the newest hour with a payment."""
    newest = sums.agg(F.max("transaction_hour")).first()[0]
    return hours.filter(F.col("transaction_hour") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}") <= F.lit(newest))


def dedup_events(df: DataFrame, keys: Sequence[str], ts: str, delay: str = "1 hour") -> DataFrame:
    """One row per key. On a stream, state is bounded by a watermark on ``ts``: a copy arriving
    more than ``delay`` after the watermark passed is no longer recognised. On a batch
    DataFrame, the earliest row per key by ``ts`` is kept."""
    if df.isStreaming:
        return df.withWatermark(ts, delay).dropDuplicatesWithinWatermark(list(keys))
    return latest_per_key(df, keys, [ts], keep_last=False)
