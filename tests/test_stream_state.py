"""State of streams: appended batches, merging on read, repeated and late batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from paylake.plans import streams as ps
from paylake.streaming import state as st
from tests.oracle import assert_same, spark_rows

ALL_HOURS_SQL = ps.STREAM_HOURLY_VELOCITY_SQL.replace("count(*) > 3", "count(*) > 0")
KEEP_LAST = st.winner(["k"], ["v"])


def files(root) -> dict[str, int]:
    return {str(f): f.stat().st_mtime_ns for f in root.rglob("*.parquet")}


@pytest.mark.parametrize("merge_every", [2, 50])
def test_upserts_in_any_order_and_repeated(spark, tmp_path, merge_every):
    rng = random.Random(merge_every)
    rows = [(rng.choice([None, "a", "b", "c", "d"]), rng.randrange(100)) for _ in range(60)]
    best = {k: max(v for key, v in rows if key == k) for k, _ in rows}
    batches = [rows[i::6] for i in range(6)]
    rng.shuffle(batches)
    root, before = tmp_path / "state", {}
    for i, rows_of_batch in enumerate(batches):
        for _ in range(1 + i % 2):
            batch = KEEP_LAST(spark.createDataFrame(rows_of_batch, "k string, v int"))
            st.append_batch(spark, batch, str(root), "run", i, ["k"], KEEP_LAST, merge_every)
        now = files(root)
        assert before.items() <= now.items(), "an earlier file was replaced"
        before = now
    assert dict(spark_rows(st.read_state(spark, str(root), ["k"], KEEP_LAST))) == best
    assert len(list((root / "merged").glob("*"))) == (2 if merge_every == 2 else 0)


def test_sums_count_a_repeated_batch_once(spark, small_dir, tmp_path):
    payments = spark.read.parquet(f"{small_dir}/payments.parquet")
    root = str(tmp_path / "state")
    for i in (0, 1, 2, 2, 3, 3):
        part = payments.filter(F.pmod(F.xxhash64("transaction_id"), F.lit(4)) == i)
        st.append_batch(spark, st.hourly_sums(part), root, "run", i, st.VELOCITY_KEYS, st.add_hourly_sums, merge_every=2)
    sums = st.read_state(spark, root, st.VELOCITY_KEYS, st.add_hourly_sums)
    assert_same(st.busy_hours(sums, 0), small_dir, ALL_HOURS_SQL, min_rows=1)


def test_late_payments_count_and_no_hour_is_emitted_twice(spark, odd_dir, tmp_path):
    """The earlier half of the payments comes a run later than the newer half."""
    source, out = str(tmp_path / "tables"), str(tmp_path / "out")
    payments = spark.read.parquet(f"{odd_dir}/payments.parquet")
    late = F.coalesce(F.pmod(F.xxhash64("transaction_id"), F.lit(2)) == 0, F.lit(True))

    def run() -> list:
        ps.run_stream_hourly_velocity(spark, source, more_than=0, out_root=out).count()
        return spark_rows(spark.read.parquet(f"{out}/emitted").select(*st.CUSTOMER, "transaction_hour"))

    payments.filter(~late).write.parquet(f"{source}/payments.parquet")
    first = run()
    payments.filter(late).write.mode("append").parquet(f"{source}/payments.parquet")
    second = run()
    assert 0 < len(first) < len(second) == len(set(second))
    assert_same(ps.run_stream_hourly_velocity(spark, source, more_than=0, out_root=out), odd_dir, ALL_HOURS_SQL, min_rows=1)
    assert len(run()) == len(second)
