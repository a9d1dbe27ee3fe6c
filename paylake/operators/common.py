"""Small relational building blocks shared by the domain operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    keep_last: bool = True,
) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` tuple.

    Written as a grouped ``max``/``min`` over a struct of (order..., row), which
    Spark runs as a (sort-based) aggregate with a map-side partial step: a hot
    key is reduced on every mapper before the shuffle, unlike a ``row_number``
    window, which would pull every row of the key into one task. Ties on the order
    tuple are broken by the remaining columns, so the choice is deterministic.
    """
    cols = df.columns
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    pick = F.max if keep_last else F.min
    return (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(pick(packed).alias("_best"))
        .select("_best._row.*")
    )


def left_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: Sequence[str]) -> DataFrame:
    """Left join that brings ``columns`` of a dimension onto a fact table by exact key.

    No broadcast hint: adaptive execution measures the dimension at run time and
    broadcasts it only when it fits the configured threshold.
    """
    d = dim.select(F.col(dim_key).alias("_dim_key"), *[F.col(c) for c in columns])
    return fact.join(d, fact[fact_key] == d["_dim_key"], "left").drop("_dim_key")


def round_half_up(col: Column, scale: int) -> Column:
    """Round halves away from zero (Spark's ``round``)."""
    return F.round(col, scale)


def pct(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """100 * numerator / denominator rounded; null when the denominator is 0 or null."""
    return F.round(F.try_divide(numerator * F.lit(100.0), denominator), scale)


def decimal_mean(col: str) -> Column:
    """Mean of a DECIMAL column as a double: the exact decimal sum divided by the count,
    so the result does not depend on the order rows are summed in."""
    return F.sum(col).cast("double") / F.count(col)
