"""Reading lake tables stored as one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.sources.schemas import TABLE_SCHEMAS
from paylake.sources.versions import current_rows, newest_version


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference; columns matched by name)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


class Lake:
    """Lazy accessor for the tables under one folder: ``Lake(spark, d).payments``.

    A table from which rows were removed is read as of its newest version, kept
    below ``versions_dir`` (the folder itself unless named).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, versions_dir: str | None = None):
        # Calendar days and clock hours are UTC in every job.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.tables_dir = tables_dir
        self.versions_dir = (versions_dir or tables_dir).rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return current_rows(read_table(self.spark, self.tables_dir, name), newest_version(self.spark, self.versions_dir, name))

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
