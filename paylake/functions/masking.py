"""Masking expressions for PII and sensitive columns.

These are pseudonymisation, not anonymisation: the hashes are unsalted, so a
low-entropy value can be recovered by guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASKED = "[MASKED]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hash_mask(col: Column | str, visible: int = 4) -> Column:
    """First ``visible`` characters, '...', first 8 hex digits of SHA-256 of the whole value.

    Null, empty, or at most ``visible`` code points gives '[MASKED]'.
    """
    c = _c(col)
    return (
        F.when(c.isNull() | (F.char_length(c) <= visible), F.lit(MASKED))
        .otherwise(F.concat(F.substring(c, 1, visible), F.lit("..."), F.substring(F.sha2(c, 256), 1, 8)))
    )


def partial_mask(col: Column | str, visible: int = 2) -> Column:
    """Keep ``visible`` characters at each end, one '*' per hidden character.

    Null, at most ``2 * visible`` code points, or ``visible == 0`` gives '[MASKED]'.
    """
    c = _c(col)
    if visible <= 0:
        return F.lit(MASKED)
    n = F.char_length(c)
    return (
        F.when(c.isNull() | (n <= 2 * visible), F.lit(MASKED))
        .otherwise(
            F.concat(
                F.substring(c, 1, visible),
                F.repeat(F.lit("*"), n - 2 * visible),
                F.substring(c, -visible, visible),
            )
        )
    )


def full_mask(col: Column | str) -> Column:
    """Always '[MASKED]', null included."""
    return F.lit(MASKED)


def full_hash(col: Column | str) -> Column:
    """64 lower-case hex digits of SHA-256 of the value."""
    return F.sha2(_c(col), 256)


def card_mask(col: Column | str) -> Column:
    """Keep the first four and last four digits of a card number, mask the rest."""
    c = _c(col)
    n = F.char_length(c)
    return (
        F.when(c.isNull() | (n <= 8), F.lit(MASKED))
        .otherwise(F.concat(F.substring(c, 1, 4), F.repeat(F.lit("*"), n - 8), F.substring(c, -4, 4)))
    )


STRATEGIES = {
    "hash": hash_mask,
    "partial": partial_mask,
    "full": full_mask,
    "none": lambda c: _c(c),
    "full_hash": full_hash,
    "first_letter_plus_hash": lambda c: hash_mask(c, 1),
    "partial_hash": lambda c: hash_mask(c, 4),
    "card": card_mask,
}
