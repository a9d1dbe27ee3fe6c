"""String normalisation used for identity matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: the Unicode White_Space set
# plus the ASCII information separators U+001C..U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (a native trim with an explicit set)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def norm(col: Column | str) -> Column:
    """Lower-case, then strip outer Unicode whitespace; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(F.lower(c))


def sql_norm(expr: str) -> str:
    """The same normalisation as a DuckDB SQL expression (for reference SQL)."""
    chars = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)
    return f"trim(lower({expr}), {chars})"
