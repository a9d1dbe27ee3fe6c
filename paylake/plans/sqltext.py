"""Helpers that write reference SQL (DuckDB dialect) fragments."""

from __future__ import annotations


def round_ratio(num: str, den: str, scale: int = 2) -> str:
    """num / den rounded half away from zero, computed in exact integer arithmetic.

    ``num`` and ``den`` must be integer expressions. Null when ``den`` is 0.
    """
    f = 10 ** scale
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"((abs(({num})::HUGEINT) * {2 * f} + abs(({den})::HUGEINT)) // (2 * abs(({den})::HUGEINT)))::DOUBLE / {f} END)"
    )


def pct_of(part: str, whole: str, scale: int = 2) -> str:
    """100 * part / whole, rounded half away from zero."""
    return round_ratio(f"100 * ({part})", whole, scale)
