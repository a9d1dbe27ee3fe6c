"""Governance jobs against reference SQL, golden masks and hashlib."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from paylake.functions.masking import hash_mask, partial_mask
from paylake.operators import governance as gov
from paylake.plans import governance as p
from paylake.sources.tables import Lake
from paylake.sources.versions import newest_version
from tests.oracle import assert_same

CASES = [
    (p.run_hash_mask, p.HASH_MASK_SQL),
    (p.run_partial_mask, p.PARTIAL_MASK_SQL),
    (p.run_apply_masking, p.APPLY_MASKING_SQL),
    (p.run_masked_view, p.MASKED_VIEW_SQL),
    (p.run_pseudonymize, p.PSEUDONYMIZE_SQL),
    (p.run_decide_access, p.DECIDE_ACCESS_SQL),
    (p.run_approval_sla, p.APPROVAL_SLA_SQL),
    (p.run_compliance_violations, p.COMPLIANCE_VIOLATIONS_SQL),
    (p.run_apply_retention, p.APPLY_RETENTION_SQL),
    (p.run_retention_with_exceptions, p.RETENTION_WITH_EXCEPTIONS_SQL),
    (p.run_transaction_retention, p.TRANSACTION_RETENTION_SQL),
    (p.run_audit_report, p.AUDIT_REPORT_SQL),
    (p.run_masking_audit, p.MASKING_AUDIT_SQL),
    (p.run_aml_alerts, p.AML_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def _py_hash_mask(v, visible=4):
    if not v or len(v) <= visible:
        return "[MASKED]"
    return v[:visible] + "..." + hashlib.sha256(v.encode()).hexdigest()[:8]


def _py_partial_mask(v, visible=2):
    if not v or len(v) <= 2 * visible or visible == 0:
        return "[MASKED]"
    return v[:visible] + "*" * (len(v) - 2 * visible) + v[-visible:]


# Made-up values for the test, including Unicode, padding, empty and null.
VALUES = ["acct_001", "abcd", "", None, "  pad ded\t", "Zoë Ångström", "日本語のテキスト", "abcde"]


def test_masks_equal_python_reference(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    rows = df.select(hash_mask("v").alias("h"), partial_mask("v").alias("p"), hash_mask("v", 1).alias("h1")).collect()
    assert [r["h"] for r in rows] == [_py_hash_mask(v) for v in VALUES]
    assert [r["p"] for r in rows] == [_py_partial_mask(v) for v in VALUES]
    assert [r["h1"] for r in rows] == [_py_hash_mask(v, 1) for v in VALUES]
    assert rows[0]["h"] == "acct...9185c685" and rows[0]["p"] == "ac****01"


def test_partial_mask_keeps_length(spark):
    df = spark.createDataFrame([(v,) for v in VALUES if v], "v string")
    for v, m in df.select("v", partial_mask("v").alias("m")).collect():
        assert m == "[MASKED]" or len(m) == len(v)


def test_access_truth_table(spark):
    # Made-up access requests covering each rule on both sides.
    rows = [
        ("r1", "internal-analyst", "read", "public", None, ["amount"]),
        ("r2", "fraud-team", "read", "public", True, ["amount"]),
        ("r3", "external-analyst", "read", "pii", False, ["account_id"]),
        ("r4", "external_analyst", "read", "pii", False, ["account_id"]),
        ("r5", "internal-analyst", "write", "public", False, []),
        ("r6", "fraud-team", "read", "confidential", False, ["account_holder_name"]),
    ]
    df = spark.createDataFrame(rows, "request_id string, user_role string, action string, data_sensitivity string, "
                                     "requires_approval boolean, requested_columns array<string>")
    got = {r["request_id"]: tuple(r)[1:] for r in gov.decide_access(df).collect()}
    assert got == {
        "r1": (True, False, False, True), "r2": (False, False, False, True), "r3": (False, True, True, True),
        "r4": (False, True, False, True), "r5": (False, True, False, True), "r6": (False, True, False, True),
    }


def test_masked_view_only_masks_external_roles(spark, small_dir):
    masked = p.run_masked_view(spark, small_dir, role="external_analyst").select("account_id").first()[0]
    plain = p.run_masked_view(spark, small_dir, role="fraud-team").select("account_id").first()[0]
    assert "..." in masked or masked == "[MASKED]"
    assert "..." not in (plain or "")
    assert spark.catalog.tableExists("transaction_feed_fraud_team")


def test_erasure_rewrites_only_files_with_matches(spark, small_dir, tmp_path):
    """Two erasures one after the other; every later read of the folder sees the cleaned tables."""
    folder = str(tmp_path)
    for name in p.ERASED_TABLES.values():
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        rows.repartitionByRange(8, "customer_email").write.parquet(f"{folder}/{name}.parquet")
    people = spark.read.parquet(f"{small_dir}/payments.parquet").select(F.col("customer_email").alias("email"), F.col("customer_kyc_id").alias("kyc_id")).dropna().distinct().orderBy("email")
    first, last = people.limit(2), people.orderBy(F.desc("email")).limit(1)
    files = lambda: {f: f.stat().st_mtime_ns for f in tmp_path.glob("*.parquet/*.parquet")}
    before, gone = files(), []
    for requests in (first, last):
        counts = {name: getattr(Lake(spark, folder), name).count() for name in p.ERASED_TABLES.values()}
        log = p.erase(spark, folder, requests, out_dir=folder)
        assert log.count() == requests.count()
        for column, name in p.ERASED_TABLES.items():
            assert getattr(Lake(spark, folder), name).count() == counts[name] - log.agg(F.sum(column)).first()[0]
        gone.append(log.agg(F.sum("payments_deleted")).first()[0])
    assert min(gone) > 0 and files() == before
    payments, version = spark.read.parquet(f"{folder}/payments.parquet"), newest_version(spark, folder, "payments")
    matched = payments.join(gov.erasure_keys(first.union(last)), gov.belongs_to_request("customer_email", "customer_kyc_id"), "left_semi").select("_metadata.file_path").distinct()
    originals = {f for f in version.replaced if "/rewritten/" not in f}
    assert originals == {r[0] for r in matched.collect()} and len(originals) < len(list(tmp_path.glob("payments.parquet/*.parquet")))
    again = p.erase(spark, folder, first.union(last), out_dir=folder)
    assert again.agg(F.sum("payments_deleted")).first()[0] == 0


def test_transaction_expiry_exceptions(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    t0 = dt.datetime(2020, 1, 1)
    # Made-up ledger rows and scores: a fraudulent, a test and an ordinary transaction.
    ledger = spark.createDataFrame([("f", t0, "M1"), ("t", t0, "TEST"), ("o", t0, "M2")],
                                   "transaction_id string, booking_timestamp timestamp, merchant_id string")
    scores = spark.createDataFrame([("f", 0.95, False), ("f", 0.2, False), ("o", 0.1, None)],
                                   "transaction_id string, fraud_score double, aml_flag boolean")
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = {r["transaction_id"]: r for r in gov.transaction_expiry(
        ledger, scores, now, is_test=F.col("merchant_id") == "TEST").collect()}
    assert rows["f"]["expires_at"] == t0 + dt.timedelta(days=3650) and not rows["f"]["expired"]
    assert rows["t"]["expires_at"] == t0 + dt.timedelta(days=30) and rows["t"]["expired"]
    assert rows["o"]["expires_at"] == t0 + dt.timedelta(days=2555) and not rows["o"]["expired"]
