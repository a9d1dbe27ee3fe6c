"""Small operators checked on rows built by the tests (brute force or exact round trips)."""

from __future__ import annotations

import datetime as dt
from paylake.operators import market as mk
from paylake.operators.common import latest_per_key
from paylake.streaming.state import dedup_events

T0 = dt.datetime(2025, 3, 1, 12, 0)


def test_latest_per_key_is_deterministic_on_ties(spark):
    rows = [("a", 1, "x"), ("a", 1, "y"), ("a", 0, "z"), ("b", None, "w"), (None, 5, "n")]
    df = spark.createDataFrame(rows, "k string, v int, p string")
    got = {r["k"]: tuple(r) for r in latest_per_key(df, ["k"], ["v"]).collect()}
    assert got == {"a": ("a", 1, "y"), "b": ("b", None, "w"), None: (None, 5, "n")}
    first = {r["k"]: tuple(r) for r in latest_per_key(df, ["k"], ["v"], keep_last=False).collect()}
    assert first == {"a": ("a", 0, "z"), "b": ("b", None, "w"), None: (None, 5, "n")}


def test_dedup_events_keeps_earliest_in_batch(spark):
    df = spark.createDataFrame([("k1", T0), ("k1", T0 - dt.timedelta(minutes=5)), ("k2", T0)], "k string, ts timestamp")
    got = sorted(tuple(r) for r in dedup_events(df, ["k"], "ts").collect())
    assert got == [("k1", T0 - dt.timedelta(minutes=5)), ("k2", T0)]


def test_feed_deviation_counts_off_benchmark_ticks(spark):
    # Made-up ticks: two primary ticks match the composite, one is 1% off, one has no benchmark.
    rows = [("EURUSD", 1.0, T0, "composite", T0), ("EURUSD", 1.0, T0, "primary", T0),
            ("EURUSD", 2.0, T0 + dt.timedelta(minutes=1), "composite", T0),
            ("EURUSD", 2.02, T0 + dt.timedelta(minutes=1), "primary", T0),
            ("EURUSD", 3.0, T0 + dt.timedelta(minutes=2), "primary", T0)]
    df = spark.createDataFrame(rows, "currency_pair string, rate double, tick_ts timestamp, source string, "
                                     "received_at timestamp")
    got = [tuple(r) for r in mk.feed_deviation(df).collect()]
    assert got == [("EURUSD", "primary", 2, 1, 50.0)]


def test_cli_lists_every_job(capsys):
    from paylake.__main__ import jobs, main

    found = jobs()
    assert {"counterparty_risk", "churn_risk", "ingest_transactions", "latency_quantiles"} <= set(found)
    main(["list"])
    out = capsys.readouterr().out
    assert len(out.strip().splitlines()) == len(found)


def test_writers_never_replace_a_folder_they_did_not_create(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from paylake.session import run_dir, write_mode
    from paylake.sources.sinks import save_parquet

    foreign = tmp_path / "kept"
    foreign.mkdir()
    (foreign / "precious.txt").write_text("made up for the test")
    assert write_mode(str(foreign)) == "errorifexists"
    with pytest.raises(AnalysisException):
        save_parquet(spark.range(3), str(foreign))
    assert (foreign / "precious.txt").exists()
    owned = run_dir(spark, "guard-test")
    assert write_mode(f"{owned}/out") == "overwrite"
    save_parquet(spark.range(3), f"{owned}/out")
    save_parquet(spark.range(5), f"{owned}/out")
    assert spark.read.parquet(f"{owned}/out").count() == 5
