"""FX tick analytics: dedup, staleness, settlement delay, volatility, hourly moves, feed health.

Pairs are compared exactly as stored ('eurusd' and 'EURUSD' differ); feed
health alone ignores malformed pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.timeutil import parse_ts, ts_lit, utc_midnight
from paylake.operators.asof import join_latest
from paylake.operators.common import latest_per_key
from paylake.sources.schemas import FX_COLUMNS

PAIR_PATTERN = r"^[A-Z]{6}\z"


def first_ticks(ticks: DataFrame) -> DataFrame:
    """One tick per (pair, time): the first received; ties by smaller rate, then source."""
    return latest_per_key(ticks.select(*FX_COLUMNS), ["currency_pair", "tick_ts"],
                          ["received_at", "rate", "source"], keep_last=False)


def fresh_ticks(ticks: DataFrame, now: dt.datetime, max_age: int = 300) -> DataFrame:
    """Ticks younger than ``max_age`` seconds at ``now`` (later ticks kept)."""
    return ticks.filter(F.col("tick_ts") > ts_lit(now) - F.expr(f"INTERVAL {int(max_age)} SECONDS")).select(*FX_COLUMNS)


def settled_ticks(ticks: DataFrame, now: dt.datetime, grace: int = 600) -> DataFrame:
    """One row per (pair, time) once the tick is ``grace`` seconds old: the latest received version
    (ties by larger rate, then source descending)."""
    eligible = ticks.filter(
        (F.col("received_at") <= ts_lit(now)) & (F.col("tick_ts") <= ts_lit(now) - F.expr(f"INTERVAL {int(grace)} SECONDS"))
    )
    best = latest_per_key(eligible.select(*FX_COLUMNS), ["currency_pair", "tick_ts"], ["received_at", "rate", "source"])
    return best.select("currency_pair", "tick_ts", "rate", "source", "received_at")


def fx_volatility(ticks: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """Per pair over the ``days`` before today: sample stddev, min, max, mean and range/mean."""
    d = utc_midnight(ts_lit(now))
    t = ticks.filter((F.col("tick_ts") > d - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("tick_ts") < d))
    agg = t.groupBy("currency_pair").agg(
        F.stddev_samp("rate").alias("volatility"), F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"), F.avg("rate").alias("avg_rate"),
    )
    return agg.withColumn(
        "pct_range", F.when(F.col("avg_rate") != 0, (F.col("max_rate") - F.col("min_rate")) / F.col("avg_rate"))
    )


def fx_moves(ticks: DataFrame, now: dt.datetime, threshold: float = 0.02) -> DataFrame:
    """Hourly OHLC per pair since yesterday's midnight; hours whose close moved more than ``threshold``."""
    since = utc_midnight(ts_lit(now)) - F.expr("INTERVAL 1 DAYS")
    t = ticks.filter(F.col("tick_ts") > since)
    agg = t.groupBy("currency_pair", F.date_trunc("hour", "tick_ts").alias("hour_start")).agg(
        F.min(F.struct("tick_ts", "received_at", "rate")).alias("_open"),
        F.max(F.struct("tick_ts", "received_at", "rate")).alias("_close"),
        F.max("rate").alias("high_rate"), F.min("rate").alias("low_rate"),
    )
    o, c = F.col("_open.rate"), F.col("_close.rate")
    return agg.filter((o != 0) & (F.abs(c - o) / o > threshold)).select(
        "currency_pair", "hour_start", o.alias("open_rate"), "high_rate", "low_rate", c.alias("close_rate"),
        F.round(F.abs(c - o) * 100.0 / o, 2).alias("pct_move"),
    )


def feed_health(ticks: DataFrame, start: dt.datetime, end: dt.datetime, interval_seconds: int = 60,
                min_pct: float = 95.0) -> DataFrame:
    """Per well-formed pair: windows without a tick and whether coverage meets ``min_pct``."""
    s, e = parse_ts(start), parse_ts(end)
    windows = int((e - s).total_seconds() // interval_seconds)
    start_us = int(s.timestamp() * 1_000_000)
    t = ticks.filter(
        F.col("currency_pair").rlike(PAIR_PATTERN) & (F.col("tick_ts") >= ts_lit(s)) & (F.col("tick_ts") < ts_lit(e))
    )
    idx = F.floor((F.unix_micros("tick_ts") - F.lit(start_us)) / F.lit(interval_seconds * 1_000_000))
    covered = t.select("currency_pair", idx.alias("_w")).filter(F.col("_w") < windows).groupBy("currency_pair").agg(
        F.count_distinct("_w").alias("_covered"))
    missing = F.lit(windows) - F.col("_covered")
    pct = (F.col("_covered") * 100.0 / F.lit(windows)) if windows > 0 else F.lit(None).cast("double")
    return covered.select(
        "currency_pair", F.lit(windows).cast("long").alias("windows"), missing.cast("long").alias("missing"),
        pct.alias("coverage_pct"), (pct >= F.lit(min_pct)).alias("healthy"),
    )


def benchmark_check(quotes: DataFrame, ticks: DataFrame, max_pct: float = 0.1) -> DataFrame:
    """Per outside quote: the feed's latest tick at or before it and how far the two rates lie apart.

    Of ticks at the same time the one received last counts, then the higher rate.
    Without a tick, or for a quote of 0, the deviation is null.
    """
    known = join_latest(quotes, ticks.select("currency_pair", "tick_ts", "received_at", "rate"), ["currency_pair"], "quoted_at", "tick_ts", ["received_at", "rate"])
    feed, bench = F.col("latest.rate"), F.col("rate")
    off = F.when(bench != 0, 100 * F.abs(feed - bench) / bench)
    return known.select("quote_id", "currency_pair", "quoted_at", bench.alias("benchmark_rate"), feed.alias("feed_rate"), F.col("latest.tick_ts").alias("tick_ts"),
                        off.alias("deviation_pct"), (off < max_pct).alias("within_limit"))


def feed_deviation(ticks: DataFrame, benchmark_source: str = "composite", max_rel: float = 0.001,
                   interval_seconds: int = 60) -> DataFrame:
    """Per pair and source: ticks in a window where the benchmark feed also ticked, and the share
    of them deviating from the benchmark's mean rate in that window by more than ``max_rel``."""
    us = interval_seconds * 1_000_000
    win = F.floor(F.unix_micros("tick_ts") / F.lit(us)).alias("_w")
    bench = ticks.filter(F.col("source") == benchmark_source).groupBy("currency_pair", win).agg(
        F.avg("rate").alias("_bench"))
    other = ticks.filter(F.col("source") != benchmark_source).select("currency_pair", "source", "rate", win)
    j = other.join(bench, ["currency_pair", "_w"])
    off = F.abs(F.col("rate") - F.col("_bench")) > F.abs(F.col("_bench")) * max_rel
    return j.groupBy("currency_pair", "source").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(off).alias("deviating"),
    ).withColumn("deviating_pct", F.col("deviating") * 100.0 / F.col("compared"))
