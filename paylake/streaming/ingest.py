"""Checkpointed ingest of message-bus feeds into lake tables.

One streaming query per feed: read envelopes, keep the feed's topic, drop
messages whose (partition, offset) an earlier batch brought, then per micro-batch
decode once and write

* the valid rows to each target table (``<table>/topic=<feed>/run=<query>/batch=<id>/...``),
* the malformed messages to the dead-letter table with payload and reason,
* one manifest row per topic partition (offset range, count, checksum).

Every write of micro-batch ``id`` overwrites that batch's own folders, so a
batch replayed after a failure replaces its first attempt instead of
duplicating it, and a restart from the checkpoint skips committed batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paylake.sources import feeds
from paylake.sources.schemas import schema_of
from paylake.streaming.compaction import read_table

TRIGGERS = {
    "transactions-raw": "5 minutes",
    "accounts-raw": "10 minutes",
    "market-rates-raw": "1 minute",
}


@dataclass(frozen=True)
class Target:
    """A table written from a feed: its columns and optional partition columns derived per row."""

    name: str
    columns: tuple[str, ...]
    partitions: dict[str, Callable[[], object]] = field(default_factory=dict)


def _booking_day():
    return F.to_date("booking_timestamp")


def _rate_hour():
    return F.date_trunc("hour", "rate_ts")


TARGETS: dict[str, list[Target]] = {
    "transactions-raw": [Target("raw_transactions", ("kafka_partition", "kafka_offset", *feeds.FEEDS["transactions-raw"].output_columns(), "ingest_timestamp"),
                                {"booking_day": _booking_day})],
    "accounts-raw": [
        Target("accounts", ("kafka_partition", "kafka_offset", *feeds.FEEDS["accounts-raw"].output_columns(), "ingest_timestamp")),
        Target("account_balances", ("kafka_partition", "kafka_offset", "account_id", "balance", "available_balance", "snapshot_date")),
    ],
    "risk-scores-raw": [
        Target("risk_messages", ("kafka_partition", "kafka_offset", *feeds.FEEDS["risk-scores-raw"].output_columns())),
        Target("fraud_scores", ("kafka_partition", "kafka_offset", "transaction_id", "account_id", "fraud_score", "risk_level", "reasons", "evaluated_at")),
        Target("kyc_verdicts", ("kafka_partition", "kafka_offset", "account_id", "kyc_status", "sanctions_match", "aml_flag", "verified_at")),
    ],
    "counterparties-raw": [Target("merchants", ("kafka_partition", "kafka_offset", *feeds.FEEDS["counterparties-raw"].output_columns()))],
    "market-rates-raw": [Target("fx_rates", ("kafka_partition", "kafka_offset", *feeds.FEEDS["market-rates-raw"].output_columns()),
                                {"rate_hour": _rate_hour})],
    "settlement-status-raw": [Target("settlement_status", ("kafka_partition", "kafka_offset", *feeds.FEEDS["settlement-status-raw"].output_columns()))],
    "kyc-verdicts-raw": [Target("kyc_verdicts", ("kafka_partition", "kafka_offset", *feeds.FEEDS["kyc-verdicts-raw"].output_columns()))],
    "bond-prices-raw": [Target("bond_prices", ("kafka_partition", "kafka_offset", *feeds.FEEDS["bond-prices-raw"].output_columns()))],
}


# Columns a target table names differently from the message.
DERIVED = {
    "accounts-raw": {"snapshot_date": "last_updated"},
    "risk-scores-raw": {"verified_at": "evaluated_at"},
}


def read_feed_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Envelope stream. Offline the source is a folder or glob of Parquet envelopes; with
    ``fmt="kafka"`` the broker columns are renamed to the envelope's."""
    reader = spark.readStream.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(
            "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"),
            F.col("timestamp").alias("broker_ts"),
        )
    return reader.schema(schema_of("feed_messages")).load(source)


def manifest_rows(valid: DataFrame, topic: str, batch_id: int, schema_version: str) -> DataFrame:
    """Per topic partition of one micro-batch: offset range, count and an order-independent checksum."""
    value_cols = [c for c in valid.columns if c != "ingest_timestamp"]
    return valid.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("record_count"),
        F.bit_xor(F.xxhash64(*value_cols)).alias("checksum"),
    ).select(F.lit(topic).alias("topic"), "kafka_partition", "first_offset", "last_offset", "record_count",
             F.lit(schema_version).alias("schema_version"), "checksum", F.lit(batch_id).cast("long").alias("batch_id"))


def _committed(spark: SparkSession, manifest_path: str) -> bool:
    try:
        spark.read.parquet(manifest_path).limit(1).count()
        return True
    except AnalysisException:
        return False


# Offsets whose rows one task writes to a layout folder.
OFFSETS_PER_FILE = 1_000_000


def _write_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Write one micro-batch's own folder (replacing what an interrupted attempt of the same
    batch left).

    With layout columns, rows are dealt out by their values and by ranges of offsets: few rows
    make one file per value, and a value with many rows is split over tasks.
    """
    w = df.write.mode("overwrite")
    if partitions:
        dealt = df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partitions, F.floor(F.col("kafka_offset") / OFFSETS_PER_FILE))
        w = dealt.write.mode("overwrite").partitionBy(*partitions)
    w.parquet(path)


def run_of(spark: SparkSession, checkpoint: str) -> str:
    """The id that a checkpoint gives its query. A new checkpoint counts its batches from 0 again, under another id."""
    return spark.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()[0]


def offset_ranges(messages: DataFrame) -> DataFrame:
    """``kafka_partition, block, first_offset, last_offset``: the offsets of distinct messages as unbroken ranges within blocks."""
    block = F.floor(F.col("kafka_offset") / OFFSETS_PER_FILE).alias("block")
    rank = F.row_number().over(Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset"))
    return (messages.select("kafka_partition", "kafka_offset", block).withColumn("island", F.col("kafka_offset") - rank)
            .groupBy("kafka_partition", "block", "island").agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"))
            .drop("island"))


def first_deliveries(batch: DataFrame, seen_path: str, run: str, batch_id: int) -> DataFrame:
    """The messages of a micro-batch that no earlier batch brought, each once, however late they are.

    ``seen_path`` holds the offsets of every batch as ranges, a few rows for each. A message
    only meets those of its own partition and block of offsets.
    """
    fresh = batch.dropDuplicates(["kafka_partition", "kafka_offset"])
    try:
        seen = batch.sparkSession.read.parquet(seen_path)
    except AnalysisException:
        return fresh
    # An interrupted attempt of this very batch doesn't count.
    earlier = seen.filter((F.col("run") != run) | (F.col("batch") < batch_id)).alias("s")
    block = F.floor(F.col("m.kafka_offset") / OFFSETS_PER_FILE)
    return fresh.alias("m").join(earlier, (F.col("m.kafka_partition") == F.col("s.kafka_partition")) & (block == F.col("s.block"))
                                 & F.col("m.kafka_offset").between(F.col("s.first_offset"), F.col("s.last_offset")), "left_anti")


def ingest_feed(spark: SparkSession, envelopes: DataFrame, topic: str, out_root: str, checkpoint: str,
                trigger: str | None = None, available_now: bool = False,
                schema_version: str = "2.1"):
    """Start the ingest query of one feed and return the StreamingQuery."""
    spec_targets = TARGETS[topic]
    stream = envelopes.filter(F.col("topic") == topic)
    seen_path = f"{out_root}/offsets/topic={topic}"

    def write(batch: DataFrame, batch_id: int) -> None:
        run = run_of(spark, checkpoint)
        place = f"topic={topic}/run={run}/batch={batch_id}"
        manifest_path = f"{out_root}/manifests/{place}"
        if _committed(spark, manifest_path):
            return  # a replay of a batch whose writes all completed: nothing to redo
        batch.persist()
        try:
            if batch.isEmpty():
                return
            decoded = feeds.decode(first_deliveries(batch, seen_path, run, batch_id), topic).withColumn("ingest_timestamp", F.current_timestamp())
            decoded.persist()
            valid = decoded.filter(F.col("_reason").isNull())
            for name, source in DERIVED.get(topic, {}).items():
                valid = valid.withColumn(name, F.col(source))
            for t in spec_targets:
                out = valid.select(*t.columns, *[fn().alias(name) for name, fn in t.partitions.items()])
                _write_batch(out, f"{out_root}/{t.name}/{place}", list(t.partitions))
            dead = decoded.filter(F.col("_reason").isNotNull()).select(
                "topic", "kafka_partition", "kafka_offset", "payload", F.col("_reason").alias("reason"), "broker_ts")
            _write_batch(dead, f"{out_root}/dead_letters/{place}", [])
            _write_batch(offset_ranges(decoded), f"{out_root}/offsets/{place}", [])
            first = spec_targets[0]
            # The manifest is written last; its presence marks the batch as committed.
            _write_batch(manifest_rows(valid.select(*first.columns), topic, batch_id, schema_version),
                         manifest_path, [])
            decoded.unpersist()
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or TRIGGERS.get(topic, "5 minutes"))
    return writer.start()


def read_target(spark: SparkSession, out_root: str, table: str, columns) -> DataFrame:
    """A table written by ingest, compacted or not, without the batch and layout folders' columns."""
    return read_table(spark, out_root, table, list(columns)).drop("_file")


def read_manifests(spark: SparkSession, out_root: str, topic: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/manifests/topic={topic}")


def whole_manifest(manifests: DataFrame) -> DataFrame:
    """Per-micro-batch manifests combined per topic partition."""
    return manifests.groupBy("topic", "kafka_partition").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("record_count").cast("long").alias("record_count"), F.max("schema_version").alias("schema_version"),
        F.bit_xor("checksum").alias("checksum"),
    )
