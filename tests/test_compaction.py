"""Ingest over an existing lake and compaction: readers see every message once."""

from __future__ import annotations

from pyspark.sql import functions as F
from paylake.streaming import compaction
from paylake.streaming import ingest as ing
from tests.oracle import spark_rows


def start(spark, source: str, topic: str, out: str, checkpoint: str) -> None:
    ing.ingest_feed(spark, ing.read_feed_stream(spark, source), topic, out, checkpoint, available_now=True).awaitTermination()


def test_readers_see_the_same_rows(spark, odd_dir, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "lake")
    messages = spark.read.parquet(f"{odd_dir}/feed_messages.parquet").filter("kafka_offset < 12")
    tables = {"merchants": None, "kyc_verdicts": "verified_at"}

    def state(table: str) -> list[str]:
        return sorted(map(repr, spark_rows(compaction.read_table(spark, out, table).drop("_file"))))

    for part in range(3):
        messages.filter(F.col("kafka_offset") % 3 == part).write.mode("append").parquet(source)
        for topic in ("counterparties-raw", "kyc-verdicts-raw", "risk-scores-raw"):
            start(spark, source, topic, out, f"{out}/checkpoints/{topic}")
        if part == 1:
            continue
        for table, column in tables.items():
            before = state(table)
            report = compaction.compact(spark, out, table, column).collect()
            assert state(table) == before and sum(r.rows for r in report) == len(before) > 0
            assert all(r.files_after <= r.files_before for r in report)
            assert all(r.files_after == 1 for r in report) and len({r.day for r in report}) == len(report)
    again = compaction.compact(spark, out, "kyc_verdicts", "verified_at").collect()
    assert state("kyc_verdicts") == before and all(r.files_after == r.files_before for r in again)
