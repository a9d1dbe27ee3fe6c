"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.session import run_dir


def load(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation of what came
    before, and gives the optimiser real sizes for the joins that follow.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark a stored table of a few narrow columns for broadcast if it has at most so many rows.

    A larger one stays as it is and is joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def own_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_key(text: Column) -> Column:
    """128 bits that identify a text; null counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(whole, F.lit(1)).alias("b"))
