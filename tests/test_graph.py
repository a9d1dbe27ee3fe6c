"""Identity, graph and churn jobs against reference SQL, golden IRIs and graph/table agreement."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest
from paylake.functions.iri import customer_iri, entity_iri
from paylake.plans import graph as p
from tests.oracle import assert_same, spark_rows

CASES = [
    (p.run_customer_iris, p.CUSTOMER_IRIS_SQL),
    (p.run_entity_iris, p.ENTITY_IRIS_SQL),
    (p.run_orphan_accounts, p.ORPHAN_ACCOUNTS_SQL),
    (p.run_customer_triples, p.CUSTOMER_TRIPLES_SQL),
    (p.run_account_triples, p.ACCOUNT_TRIPLES_SQL),
    (p.run_transaction_triples, p.TRANSACTION_TRIPLES_SQL),
    (p.run_counterparty_triples, p.COUNTERPARTY_TRIPLES_SQL),
    (p.run_risk_profile_triples, p.RISK_PROFILE_TRIPLES_SQL),
    (p.run_build_graph, p.BUILD_GRAPH_SQL),
    (p.run_export_graph_ntriples, p.EXPORT_GRAPH_NTRIPLES_SQL),
    (p.run_export_graph_turtle, p.EXPORT_GRAPH_TURTLE_SQL),
    (p.run_publish_triples, p.BUILD_GRAPH_SQL),
    (p.run_graph_profile, p.GRAPH_PROFILE_SQL),
    (p.run_churn_risk, p.CHURN_RISK_SQL),
    (p.run_churn_candidates, p.CHURN_CANDIDATES_SQL),
    (p.run_churn_summary, p.CHURN_SUMMARY_SQL),
    (p.run_churn_triage, p.CHURN_TRIAGE_SQL),
    (p.run_repeat_failures, p.REPEAT_FAILURES_SQL),
    (p.run_customer_360, p.CUSTOMER_360_SQL),
    (p.run_risk_watchlist, p.RISK_WATCHLIST_SQL),
    (p.run_customer_accounts, p.CUSTOMER_ACCOUNTS_SQL),
    (p.run_link_audit, p.LINK_AUDIT_SQL),
    (p.run_churn_refresh, p.CHURN_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


BASE = "http://example.org"


def _py_iri(email, kyc):
    key = email.lower().strip() + "|" + kyc.lower().strip()
    return f"{BASE}/customer#" + hashlib.sha256(key.encode()).hexdigest()[:8]


def test_customer_iri_golden_values(spark):
    rows = [("john@acme.com", "kyc_9999"), ("  JOHN@acme.COM\t", " KYC_9999 "), ("jane@techcorp.io", "kyc_8888"),
            ("x@y.z", "   "), ("x@y.z", ""), (None, "kyc_1")]
    df = spark.createDataFrame(rows, "email string, kyc string")
    got = [r[0] for r in df.select(customer_iri("email", "kyc", BASE)).collect()]
    assert got[0] == f"{BASE}/customer#9c30b157" == got[1]
    assert got[2] == f"{BASE}/customer#43b226ef"
    assert got[3] == got[4] == _py_iri("x@y.z", "")
    assert got[5] is None


def test_entity_iri_normalises_but_does_not_escape(spark):
    df = spark.createDataFrame([(" RISK_001 ",), ("a b#c",)], "id string")
    got = [r[0] for r in df.select(entity_iri("risk-profile", "id", BASE)).collect()]
    assert got == [f"{BASE}/risk-profile#risk_001", f"{BASE}/risk-profile#a b#c"]


def test_strict_account_triples_raise_on_orphans(spark, odd_dir):
    with pytest.raises(ValueError, match="references unknown customer"):
        p.run_account_triples(spark, odd_dir, strict=True)


def test_publish_twice_is_a_no_op(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    first = p.run_publish_triples(spark, small_dir, store_path=store).count()
    second = p.run_publish_triples(spark, small_dir, store_path=store).count()
    assert first == second > 0


def test_graph_match_optional_and_filters(spark, small_dir):
    df = p.run_graph_match(spark, small_dir)
    rows = spark_rows(df)
    assert rows and all(r[3] in ("HIGH", "CRITICAL") for r in rows)


def test_churn_through_graph_equals_tables(spark, small_dir):
    direct = spark_rows(p.run_churn_risk(spark, small_dir, n=1000))
    via_graph = spark_rows(p.run_churn_refresh(spark, small_dir, n=1000))
    assert sorted(direct) == sorted(via_graph)
    assert direct


def test_stored_churn_summary_is_that_of_the_latest_run(spark, small_dir, tmp_path):
    root = str(tmp_path)
    first = spark_rows(p.run_churn_refresh_summary(spark, small_dir, out_root=root, n=3))
    assert sorted(map(str, first)) == sorted(map(str, spark_rows(p.stored_churn_summary(spark, root))))
    assert_same(p.run_churn_refresh_summary(spark, small_dir, out_root=root), small_dir, p.CHURN_SUMMARY_SQL, min_rows=2)
    assert_same(p.stored_churn_summary(spark, root), small_dir, p.CHURN_SUMMARY_SQL)


def test_norm_equals_python_lower_strip(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from paylake.functions.text import WHITESPACE_CHARS, norm

    pieces = st.text(alphabet=st.sampled_from(list(WHITESPACE_CHARS) + list("aÄbİ.@_ß")), max_size=12)

    @settings(max_examples=30, deadline=None)
    @given(st.lists(pieces, min_size=1, max_size=20))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        assert [r[0] for r in df.select(norm("v")).collect()] == [v.lower().strip() for v in values]

    check()


def test_exports_are_compressed_and_hold_the_returned_rows(spark, small_dir, tmp_path):
    import glob
    import gzip

    def text(folder):
        parts = glob.glob(f"{folder}/part-*")
        assert parts and all(f.endswith(".gz") for f in parts)
        return sorted("".join(gzip.open(f, "rt", encoding="utf-8", newline="").read() for f in parts).split("\n"))

    lines = [r[0] for r in p.run_export_graph_ntriples(spark, small_dir, out_dir=str(tmp_path / "nt")).collect()]
    assert text(tmp_path / "nt") == sorted([*lines, ""]) and len(set(lines)) == len(lines)
    blocks = [r[0] for r in p.run_export_graph_turtle(spark, small_dir, out_dir=str(tmp_path / "ttl")).collect()]
    assert text(tmp_path / "ttl") == sorted(["", *"\n".join(blocks).split("\n")])
    p.run_churn_refresh(spark, small_dir, out_root=str(tmp_path / "churn"))
    assert text(glob.glob(f"{tmp_path}/churn/*/ntriples")[0]) == sorted([*lines, ""])
