"""FX market-data jobs over the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.functions.timeutil import latest_instant, sql_ts
from paylake.operators import market as mk
from paylake.plans import defaults as d
from paylake.sources.tables import Lake

NOW = d.NOW


def run_fx_volatility(spark: SparkSession, tables_dir: str, now=NOW, days: int = 30) -> DataFrame:
    """Per pair: 30-day volatility, range and mean before today."""
    return mk.fx_volatility(Lake(spark, tables_dir).fx_ticks, now, days)


def run_fx_moves(spark: SparkSession, tables_dir: str, now=None, threshold: float = 0.02) -> DataFrame:
    """Hourly OHLC per pair since yesterday where the close moved beyond the threshold; ``now``
    defaults to the latest tick."""
    ticks = Lake(spark, tables_dir).fx_ticks
    return mk.fx_moves(ticks, now or latest_instant(ticks, "tick_ts") or NOW, threshold)


def run_fresh_fx_ticks(spark: SparkSession, tables_dir: str, now=NOW, max_age: int = 300) -> DataFrame:
    """Ticks younger than the staleness limit."""
    return mk.fresh_ticks(Lake(spark, tables_dir).fx_ticks, now, max_age)


def run_settled_fx_ticks(spark: SparkSession, tables_dir: str, now=NOW, grace: int = 600) -> DataFrame:
    """One settled tick per pair and time once the grace period has passed."""
    return mk.settled_ticks(Lake(spark, tables_dir).fx_ticks, now, grace)


def run_feed_health(spark: SparkSession, tables_dir: str, start=d.FEED_WINDOW_START, end=d.FEED_WINDOW_END,
                    interval_seconds: int = 60, min_pct: float = 95.0) -> DataFrame:
    """Per pair: minute windows without ticks and coverage against the target."""
    return mk.feed_health(Lake(spark, tables_dir).fx_ticks, start, end, interval_seconds, min_pct)


def run_fx_benchmark_check(spark: SparkSession, tables_dir: str, max_pct: float = 0.1) -> DataFrame:
    """Per outside FX quote: the feed's rate at that time and whether it deviates by less than ``max_pct`` percent."""
    lake = Lake(spark, tables_dir)
    return mk.benchmark_check(lake.fx_benchmark, lake.fx_ticks, max_pct)


_NOW = sql_ts(NOW)
_TODAY = f"date_trunc('day', {_NOW})"

FX_VOLATILITY_SQL = f"""
SELECT currency_pair, stddev_samp(rate) AS volatility, min(rate) AS min_rate, max(rate) AS max_rate,
  avg(rate) AS avg_rate, CASE WHEN avg(rate) <> 0 THEN (max(rate) - min(rate)) / avg(rate) END AS pct_range
FROM fx_ticks WHERE tick_ts > {_TODAY} - INTERVAL 30 DAY AND tick_ts < {_TODAY}
GROUP BY currency_pair
"""

FX_MOVES_SQL = f"""
WITH g AS (
  SELECT currency_pair, date_trunc('hour', tick_ts) AS hour_start,
    arg_min(rate, (tick_ts, received_at, rate)) AS open_rate, max(rate) AS high_rate, min(rate) AS low_rate,
    arg_max(rate, (tick_ts, received_at, rate)) AS close_rate
  FROM fx_ticks WHERE tick_ts > date_trunc('day', (SELECT max(tick_ts) FROM fx_ticks)) - INTERVAL 1 DAY
  GROUP BY 1, 2)
SELECT *, round(abs(close_rate - open_rate) * 100.0 / open_rate, 2) AS pct_move FROM g
WHERE open_rate <> 0 AND abs(close_rate - open_rate) / open_rate > 0.02
"""

FRESH_FX_TICKS_SQL = f"""
SELECT currency_pair, rate, tick_ts, source, received_at FROM fx_ticks WHERE tick_ts > {_NOW} - INTERVAL 300 SECOND
"""

SETTLED_FX_TICKS_SQL = f"""
SELECT currency_pair, tick_ts, rate, source, received_at FROM fx_ticks
WHERE received_at <= {_NOW} AND tick_ts <= {_NOW} - INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY currency_pair, tick_ts
  ORDER BY received_at DESC, rate DESC, source DESC) = 1
"""

_START, _END = sql_ts(d.FEED_WINDOW_START), sql_ts(d.FEED_WINDOW_END)
_WINDOWS = int((d.FEED_WINDOW_END - d.FEED_WINDOW_START).total_seconds() // 60)

FX_BENCHMARK_CHECK_SQL = """
WITH t AS (SELECT * FROM fx_ticks QUALIFY row_number() OVER (PARTITION BY currency_pair, tick_ts ORDER BY received_at DESC, rate DESC) = 1),
j AS (SELECT q.quote_id, q.currency_pair, q.quoted_at, q.rate AS benchmark_rate, t.rate AS feed_rate, t.tick_ts
  FROM fx_benchmark q ASOF LEFT JOIN t ON q.currency_pair = t.currency_pair AND q.quoted_at >= t.tick_ts),
d AS (SELECT *, CASE WHEN benchmark_rate <> 0 THEN 100 * abs(feed_rate - benchmark_rate) / benchmark_rate END AS deviation_pct FROM j)
SELECT *, deviation_pct < 0.1 AS within_limit FROM d
"""

FEED_HEALTH_SQL = f"""
WITH w AS (
  SELECT currency_pair, count(DISTINCT (epoch_us(tick_ts) - epoch_us({_START})) // 60000000) AS covered
  FROM fx_ticks WHERE regexp_full_match(currency_pair, '[A-Z]{{6}}')
    AND tick_ts >= {_START} AND tick_ts < {_END} GROUP BY currency_pair)
SELECT currency_pair, {_WINDOWS}::BIGINT AS windows, ({_WINDOWS} - covered)::BIGINT AS missing,
  covered * 100.0 / {_WINDOWS} AS coverage_pct, covered * 100.0 / {_WINDOWS} >= 95 AS healthy FROM w
"""
