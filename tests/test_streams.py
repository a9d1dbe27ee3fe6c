"""Streaming jobs: ingest equals the strict batch decode, restarts add nothing, upserts equal batch rules."""

from __future__ import annotations

import pytest

from paylake.plans import streams as ps
from paylake.streaming import ingest as ing
from tests.oracle import assert_same, duck_rows, spark_rows

INGEST = [
    (ps.run_ingest_transactions, ps.INGEST_TRANSACTIONS_SQL, True),
    (ps.run_ingest_accounts, ps.INGEST_ACCOUNTS_SQL, True),
    (ps.run_ingest_risk_scores, ps.INGEST_RISK_SCORES_SQL, False),
    (ps.run_ingest_merchants, ps.INGEST_MERCHANTS_SQL, False),
    (ps.run_ingest_fx_rates, ps.INGEST_FX_RATES_SQL, False),
    (ps.run_ingest_settlement_status, ps.INGEST_SETTLEMENT_STATUS_SQL, False),
    (ps.run_ingest_kyc_verdicts, ps.INGEST_KYC_VERDICTS_SQL, False),
    (ps.run_ingest_bond_prices, ps.INGEST_BOND_PRICES_SQL, False),
]


@pytest.mark.parametrize("job,sql,stamped", INGEST, ids=[c[0].__name__ for c in INGEST])
def test_ingest_matches_reference_sql(spark, tables_dir, job, sql, stamped):
    df = job(spark, tables_dir)
    if stamped:
        assert df.filter("ingest_timestamp IS NULL").count() == 0
        df = df.drop("ingest_timestamp")
    assert_same(df, tables_dir, sql, min_rows=1)


OTHERS = [
    (ps.run_dead_letters, ps.DEAD_LETTERS_SQL),
    (ps.run_dedup_ledger, ps.DEDUP_LEDGER_SQL),
    (ps.run_current_ledger, ps.CURRENT_LEDGER_SQL),
    (ps.run_dedup_fx_ticks, ps.DEDUP_FX_TICKS_SQL),
    (ps.run_current_accounts, ps.CURRENT_ACCOUNTS_SQL),
    (ps.run_stream_hourly_velocity, ps.STREAM_HOURLY_VELOCITY_SQL),
    (ps.run_settled_fx_ticks_stream, ps.SETTLED_FX_TICKS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", OTHERS, ids=[c[0].__name__ for c in OTHERS])
def test_stream_jobs_match_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_restart_adds_no_rows(spark, odd_dir, tmp_path):
    out = str(tmp_path / "lake")
    ck = str(tmp_path / "ck")
    ps.ingest(spark, odd_dir, "transactions-raw", out, ck)
    first = ing.read_target(spark, out, "raw_transactions", ["kafka_partition", "kafka_offset"]).count()
    ps.ingest(spark, odd_dir, "transactions-raw", out, ck)
    second = ing.read_target(spark, out, "raw_transactions", ["kafka_partition", "kafka_offset"]).count()
    assert first == second > 0


def test_batch_manifest_counts_written_rows(spark, tables_dir):
    manifest = spark_rows(ps.run_batch_manifest(spark, tables_dir))
    _, valid = duck_rows(tables_dir, ps.INGEST_TRANSACTIONS_SQL)
    assert sum(r[4] for r in manifest) == len(valid)
    by_part = {}
    for r in valid:
        by_part.setdefault(r[0], []).append(r[1])
    assert {r[1]: (r[2], r[3]) for r in manifest} == {p: (min(o), max(o)) for p, o in by_part.items()}
