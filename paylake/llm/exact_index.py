"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per text, joined to the index by merging the sorted buckets,
and what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.common import load, stored
from paylake.session import run_dir


class DigestIndex:
    """The digests below ``path``, of which there may already be some from earlier sessions."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark, self.table = spark, f"digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
        self.path, self.buckets = path, buckets

    def add(self, docs: DataFrame) -> DataFrame:
        """Add documents (columns doc_id and text); returns ``doc_id, digest, group_size, keep_id`` for each.

        A null text counts as empty. Of equal texts in one batch the largest
        doc_id stays; a text that an earlier batch brought keeps that one's
        doc_id. Rows without a doc_id stay only if no equal text has one, and
        repeated rows with the doc_id that stays all stay.
        """
        digests = stored(docs.select(
            F.col("doc_id").cast("long"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "digests")
        texts = digests.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("group_size"))
        known = self.spark.table(self.table).withColumn("known", F.lit(True))
        # One merge of the buckets tells both what each known text keeps and which texts are new.
        met = stored(texts.join(known.hint("merge"), "digest", "left").select(
            "digest", "group_size", "known", F.when(F.col("known"), F.col("keep_id")).otherwise(F.col("last_id")).alias("keep_id")), "digests_met")
        # Rows are dealt by the number of their bucket, so that a batch adds one file to each.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        met.filter("known IS NULL").select("digest", "keep_id").repartition(self.buckets, bucket).write.mode("append").insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        return digests.join(met.select("digest", "group_size", "keep_id"), "digest")

    def close(self) -> None:
        """Forget the table's name in this session; the index itself stays."""
        self.spark.sql(f"DROP TABLE {self.table}")


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays for its text, the size of its group, and whether it stays itself."""
    index = DigestIndex(spark, run_dir(spark, "digest_index"))
    found = index.add(load(spark, tables_dir, "documents"))
    index.close()
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
