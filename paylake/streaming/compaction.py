"""Merge the small files of ingested tables while others read them.

Ingest appends a folder for every micro-batch. Compaction writes the rows of a day
into few files elsewhere and then publishes a new version of the table: one small
file that names the merged folder of each day and the last batch taken in of every ingest
run. Readers follow the newest version and add the batches that came after it, so
they see each row once at any time. Superseded files stay until the storage's own
retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Folder columns that lay out batches and aren't part of a table.
LAYOUT = {"topic", "run", "batch", "booking_day", "rate_hour"}
VERSION = "version long, days array<struct<day: date, path: string>>, taken array<struct<topic: string, run: string, batch: long>>"
FILES = "_day date, rows long, files long"


def newest_version(spark: SparkSession, root: str, table: str):
    """The last published version of a table, or None."""
    try:
        return spark.read.schema(VERSION).parquet(f"{root}/versions/{table}").orderBy(F.desc("version")).first()
    except AnalysisException:
        return None


def later_batches(spark: SparkSession, root: str, table: str, version) -> DataFrame | None:
    """Rows of the batches that ``version`` doesn't hold, with their layout columns; None before the first ingest.

    The condition is on folder names only, so files taken in already aren't opened.
    """
    try:
        rows = spark.read.option("mergeSchema", True).parquet(f"{root}/{table}")
    except AnalysisException:
        return None
    for t in version.taken if version else ():
        rows = rows.filter((F.col("topic") != t.topic) | (F.col("run") != t.run) | (F.col("batch") > t.batch))
    return rows


def read_table(spark: SparkSession, root: str, table: str, columns: list[str] | None = None, version=None) -> DataFrame:
    """An ingested table as of its newest version and everything ingested since. Two feeds may fill one table."""
    version = version or newest_version(spark, root, table)
    later = later_batches(spark, root, table, version)
    columns = columns or [c for c in later.columns if c not in LAYOUT]
    rows = later.select(*columns, F.col("_metadata.file_path").alias("_file"))
    if version and version.days:
        merged = spark.read.option("mergeSchema", True).parquet(*(d.path for d in version.days))
        rows = rows.unionByName(merged.select(*columns, F.col("_metadata.file_path").alias("_file")))
    return rows


def files_by_day(rows: DataFrame, day: Column) -> DataFrame:
    return rows.groupBy(day.alias("_day"), "_file").agg(F.count("*").alias("n")).groupBy("_day").agg(F.sum("n").alias("rows"), F.count("*").alias("files"))


def compact(spark: SparkSession, root: str, table: str, time_column: str | None, rows_per_file: int = 5_000_000) -> DataFrame:
    """Merge the files of all days that got new batches; returns ``table_name, day, rows, files_before, files_after``.

    ``time_column`` gives a row's UTC day; without one the table is merged as a whole. Large
    days are written by several tasks, into no more files than they had. Running it
    again without new batches changes nothing.
    """
    day = F.to_date(time_column) if time_column else F.lit(None).cast("date")
    old = newest_version(spark, root, table)
    report = f"{root}/reports/{table}/{uuid.uuid4().hex}"
    before = read_table(spark, root, table, version=old)
    files_by_day(before, day).write.parquet(f"{report}/before")
    counts = spark.read.schema(FILES).parquet(f"{report}/before")
    later = later_batches(spark, root, table, old)
    taken = later.groupBy("topic", "run").agg(F.max("batch").cast("long").alias("batch")).collect()
    if taken:
        number, known = (old.version + 1 if old else 1), {d.day: d.path for d in old.days} if old else {}
        changed = later.select(day.alias("_day")).distinct()
        pieces = counts.join(changed, counts["_day"].eqNullSafe(changed["_day"]), "left_semi").select(
            F.col("_day").alias("_merged_day"), F.least("files", F.ceil(F.col("rows") / rows_per_file)).alias("_pieces"))
        rows = before.withColumn("_day", day).drop("_file")
        piece = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.col("_pieces"))
        # An inner join leaves out days without new rows, whose merged folders stay in use.
        dealt = rows.join(pieces, F.col("_day").eqNullSafe(F.col("_merged_day"))).withColumn("_piece", piece).repartition("_day", "_piece")
        target = f"{root}/merged/{table}/{uuid.uuid4().hex}"
        dealt.drop("_merged_day", "_pieces", "_piece").write.partitionBy("_day").parquet(target)
        for r in pieces.select("_merged_day").collect():
            known[r[0]] = f"{target}/_day={r[0] or '__HIVE_DEFAULT_PARTITION__'}"
        runs = {(t.topic, t.run): t.batch for t in old.taken} if old else {}
        runs |= {(t.topic, t.run): t.batch for t in taken}
        version = (number, list(known.items()), [(*run, batch) for run, batch in runs.items()])
        # Readers switch when this file is in place.
        spark.createDataFrame([version], VERSION).coalesce(1).write.mode("append").parquet(f"{root}/versions/{table}")
    files_by_day(read_table(spark, root, table), day).write.parquet(f"{report}/after")
    after = spark.read.schema(FILES).parquet(f"{report}/after")
    return (after.alias("a").join(counts.alias("b"), F.expr("a._day <=> b._day"))
            .select(F.lit(table).alias("table_name"), F.col("a._day").alias("day"), "a.rows", F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after")))
