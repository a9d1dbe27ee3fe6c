"""As-of join: for each row of one table the latest earlier row of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(facts: DataFrame, events: DataFrame, keys: Sequence[str], at: str, event_at: str, order: Sequence[str] = (),
                bucket_seconds: int = 3600) -> DataFrame:
    """``facts`` with a column ``latest``: the row of ``events`` with equal ``keys`` and the latest ``event_at`` at or before ``at``.

    Of events at the same time the one with the largest ``order`` columns, then
    the largest remaining ones, wins. ``latest`` is null where there is none, or where
    ``at`` or a key is null.

    Time is cut into buckets, and only rows of one key and bucket are sorted
    together, so a key with very many rows is spread over tasks. What a bucket starts
    with is carried over from earlier ones, of which only the last event counts.
    """
    rest = [c for c in events.columns if c not in (*keys, event_at, *order)]
    event = F.struct(event_at, *order, *rest, *keys)
    bucket = lambda c: F.floor(F.unix_micros(c) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    none = F.lit(None)
    left = facts.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), F.col(at).alias("_at"), bucket(at), F.struct(*facts.columns).alias("_fact"), none.alias("_event"))
    right = events.filter(F.col(event_at).isNotNull()).select(
        *(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), F.col(event_at).alias("_at"), bucket(event_at), none.alias("_fact"), event.alias("_event"))
    both = left.unionByName(right)
    key = [f"_k{i}" for i in range(len(keys))]
    # One row for each key and bucket: small enough to order a key's buckets in one task.
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*key, "_bucket").agg(F.max("_event").alias("_last")).withColumn("_carried", F.max("_last").over(earlier)).drop("_last")
    # Equal times belong to the same frame, so an event at the very time counts.
    so_far = Window.partitionBy(*key, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_seen", F.max("_event").over(so_far)).filter("_fact IS NOT NULL")
    usable = " AND ".join(f"f.{k} IS NOT NULL" for k in key) + " AND f._at IS NOT NULL"
    same = " AND ".join(f"f.{k} <=> c.{k}" for k in [*key, "_bucket"])
    return (found.alias("f").join(carried.alias("c"), F.expr(same), "left")
            .select("f._fact.*", F.when(F.expr(usable), F.coalesce("f._seen", "c._carried")).alias("latest")))
