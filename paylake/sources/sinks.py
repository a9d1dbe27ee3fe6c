"""Writing job outputs without ever replacing a folder the job did not create."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paylake.session import write_mode


def save_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet; replaces ``path`` only when this run created it (see ``write_mode``)."""
    df.write.mode(write_mode(path)).parquet(path)


def save_text(df: DataFrame, path: str) -> None:
    """Write one-column text files, compressed with gzip, under the same rule."""
    df.write.mode(write_mode(path)).option("compression", "gzip").text(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append to a log table (nothing is replaced)."""
    df.write.mode("append").parquet(path)
