"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = _CONNECTIONS.get(tables_dir)
    if con is None:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[tables_dir] = con
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if f != f:
            return "nan"
        return float(f"{f:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _exact_part(row):
    return tuple("~" if isinstance(v, float) else v for v in row)


def _floats(row):
    return [v for v in row if isinstance(v, float)]


def _close_enough(missing: list[tuple], extra: list[tuple], rel: float = 1e-6) -> bool:
    """Pair leftover rows that differ only in float digits."""
    if len(missing) != len(extra):
        return False
    def key(r):
        return repr(_exact_part(r)) + repr(_floats(r))

    for a, b in zip(sorted(missing, key=key), sorted(extra, key=key)):
        if _exact_part(a) != _exact_part(b):
            return False
        for x, y in zip(_floats(a), _floats(b)):
            if abs(x - y) > rel * max(1.0, abs(x), abs(y)):
                return False
    return True


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(tables_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in row) for row in cur.fetchall()]


def assert_same(df, tables_dir: str, sql: str, min_rows: int = 0) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    cols, expected = duck_rows(tables_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())
        extra = list((cg - ce).elements())
        if not _close_enough(missing, extra):
            raise AssertionError(
                f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing[:5]}\nextra: {extra[:5]}"
            )
    assert len(got) >= min_rows, f"only {len(got)} rows"
    return len(got)
