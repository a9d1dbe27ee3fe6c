"""Default run parameters of the scheduled jobs.

The lake holds events of the first quarter of 2025, so the default report
instant is the middle of its last day. Every job accepts its own values.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

NOW = dt.datetime(2025, 3, 31, 12, 0, 0, tzinfo=UTC)
PERIOD_START = dt.datetime(2025, 3, 1, tzinfo=UTC)
PERIOD_END = dt.datetime(2025, 4, 1, tzinfo=UTC)
CHURN_SINCE = dt.datetime(2025, 2, 1, tzinfo=UTC)
AS_OF = dt.datetime(2025, 3, 1, tzinfo=UTC)
EARLIER = dt.datetime(2025, 2, 1, tzinfo=UTC)
FEED_WINDOW_START = dt.datetime(2025, 3, 30, tzinfo=UTC)
FEED_WINDOW_END = dt.datetime(2025, 3, 31, tzinfo=UTC)

IRI_BASE = "https://data.paylake.example"
VOCAB = "https://data.paylake.example/ontology#"
