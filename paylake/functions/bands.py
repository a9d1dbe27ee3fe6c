"""Risk bands derived from scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower cut points of MEDIUM, HIGH and CRITICAL for each scale.
BAND_CUTS = {
    "transaction": (0.3, 0.7, 0.9),
    "profile": (0.25, 0.5, 0.75),
}


def risk_band(score: Column | str, scale: str = "transaction") -> Column:
    """LOW / MEDIUM / HIGH / CRITICAL with inclusive lower bounds; null score gives null."""
    s = F.col(score) if isinstance(score, str) else score
    medium, high, critical = BAND_CUTS[scale]
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < medium, "LOW")
        .when(s < high, "MEDIUM")
        .when(s < critical, "HIGH")
        .otherwise("CRITICAL")
    )
