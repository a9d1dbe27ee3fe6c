"""Rows removed from a table by rewriting only the files that hold them.

A version of a table is one small row: the files that no longer count and the folders
written in their place. Readers switch when it is published. Replaced
files stay until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "number long, replaced array<string>, added array<string>"
FILE = "_metadata.file_path"


def newest_version(spark: SparkSession, root: str, name: str):
    """The last published version of table ``name`` below ``root``, or None."""
    try:
        return spark.read.schema(VERSION).parquet(f"{root}/versions/{name}").orderBy(F.desc("number")).first()
    except AnalysisException:
        return None


def current_rows(original: DataFrame, version, file_column: str | None = None) -> DataFrame:
    """The rows of a version of the table read as ``original``; with the name of each row's file if asked for.

    The condition is on file names, so replaced files aren't opened.
    """
    named = [F.col(FILE).alias(file_column)] if file_column else []
    if version is None:
        return original.select(*original.columns, *named) if named else original
    added = original.sparkSession.read.schema(original.schema).parquet(*version.added)
    parts = [part.filter(~F.col(FILE).isin(version.replaced)).select(*original.columns, *named) for part in (original, added)]
    return parts[0].unionByName(parts[1])


def remove_rows(original: DataFrame, root: str, name: str, keys: DataFrame, belongs: Column) -> int:
    """Publish a version without the rows for which ``belongs`` holds with some row of ``keys``; returns the number of rewritten files.

    The list of files that reaches the driver is no longer than the table's own list of files.
    """
    spark, version = original.sparkSession, newest_version(original.sparkSession, root, name)
    rows = current_rows(original, version, "_file")
    files = [r[0] for r in rows.join(keys, belongs, "left_semi").select("_file").distinct().collect()]
    if files:
        path = f"{root}/rewritten/{name}/{uuid.uuid4().hex}"
        rows.filter(F.col("_file").isin(files)).join(keys, belongs, "left_anti").drop("_file").write.parquet(path)
        number, replaced, added = version or (0, [], [])
        new = (number + 1, [*replaced, *files], [*added, path])
        spark.createDataFrame([new], VERSION).coalesce(1).write.mode("append").parquet(f"{root}/versions/{name}")
    return len(files)
