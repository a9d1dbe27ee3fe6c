"""As-of join, silver payments and alerts on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from paylake.operators.asof import join_latest
from paylake.operators.governance import aml_alerts
from paylake.plans import lake
from paylake.session import run_dir

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("bucket", [1, 60, 100_000])
def test_latest_event_at_or_before(spark, bucket):
    """One key has most rows; times tie, and some are missing."""
    rng = random.Random(2)
    pair = lambda: rng.choice(["EURUSD"] * 8 + ["USDJPY", "GBPUSD", None])
    time = lambda: rng.choice([None] + [at(rng.randint(0, 400))] * 20)
    ticks = [(pair(), time(), at(rng.randint(0, 3)), float(rng.randint(0, 3))) for _ in range(400)]
    quotes = [(n, pair(), time()) for n in range(300)] + [(900, "EURUSD", at(-5)), (901, "NOKSEK", at(9)), (902, "EURUSD", at(10 ** 6))]
    left = spark.createDataFrame(quotes, "id long, pair string, at timestamp")
    right = spark.createDataFrame(ticks, "pair string, tick timestamp, received timestamp, rate double")
    got = join_latest(left, right, ["pair"], "at", "tick", ["received", "rate"], bucket).selectExpr(
        "id", "unix_micros(latest.tick)", "unix_micros(latest.received)", "latest.rate").collect()
    micros = lambda t: round((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1e6)
    want = {}
    for n, p, t in quotes:
        before = [(micros(k), micros(r), x) for q, k, r, x in ticks if p and q == p and k and t and k <= t]
        want[n] = max(before, default=(None, None, None))
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(quotes)


def test_alerts_depend_on_reviews_in_time(spark):
    hour = 3600
    scores = [(t, "acc", s, "m1", at(e)) for t, s, e in [
        ("in time", 0.95, 0), ("late", 0.95, 0), ("unfinished", 0.95, 0), ("never", 0.95, 0), ("before", 0.95, 100), ("again", 0.95, 0), ("again", 0.99, 3 * hour),
        ("low", 0.9, 0), ("nan", float("nan"), 0), ("none", None, 0), ("open", 0.95, 9 * hour), ("too new", 0.95, 0)]]
    reviews = [("in time", at(2 * hour)), ("late", at(2 * hour + 1)), ("late", at(2 * hour + 1)), ("late", at(5 * hour)), ("unfinished", None), ("before", at(99)),
               ("again", at(3 * hour)), ("too new", at(11 * hour))]
    found = aml_alerts(spark.createDataFrame(scores, "transaction_id string, account_id string, fraud_score double, model_version string, evaluated_at timestamp"),
                       spark.createDataFrame([(t, None, r) for t, r in reviews], "transaction_id string, reviewer string, reviewed_at timestamp"), at(10 * hour))
    seconds = lambda t: t and (t.replace(tzinfo=dt.timezone.utc) - START).total_seconds()
    assert sorted((r.transaction_id, seconds(r.evaluated_at), seconds(r.first_reviewed_at)) for r in found.collect()) == [
        ("again", 0, 3 * hour), ("before", 100, None), ("late", 0, 2 * hour + 1), ("never", 0, None), ("too new", 0, None), ("unfinished", 0, None)]


def test_silver_payments_and_the_rest_hold_every_transaction(spark, tables_dir):
    out = run_dir(spark, "test_silver")
    lake.build_silver_payments(spark, tables_dir, out)
    ids = [r[0] for part in ("payments", "set_apart") for r in spark.read.parquet(f"{out}/{part}").select("transaction_id").collect()]
    known = spark.read.parquet(f"{tables_dir}/ledger_txns.parquet").select("transaction_id").distinct().count()
    assert len(ids) == len(set(ids)) == known
    reasons = {r[0] for r in spark.read.parquet(f"{out}/set_apart").select("reason").distinct().collect()}
    assert reasons <= {"no_owner", "no_counterparty"} and reasons
