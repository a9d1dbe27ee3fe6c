"""Identity, graph and churn jobs over the silver tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.iri import sql_customer_iri, sql_entity_iri
from paylake.functions.text import sql_norm
from paylake.functions.timeutil import sql_ts
from paylake.operators import churn as ch
from paylake.operators import graph as g
from paylake.operators import identity as ident
from paylake.plans import defaults as d
from paylake.session import run_dir
from paylake.sources.sinks import append_parquet, save_parquet, save_text
from paylake.sources.tables import Lake

BASE, VOCAB, NOW, SINCE = d.IRI_BASE, d.VOCAB, d.NOW, d.CHURN_SINCE


def _graph(lake: Lake, base=BASE, vocab=VOCAB, now=NOW) -> DataFrame:
    return g.build_graph(lake.bank_customers, lake.account_updates, lake.payments, lake.counterparties,
                         lake.risk_profiles, base, vocab, now)


def run_customer_iris(spark: SparkSession, tables_dir: str, base=BASE, hex_len: int = 8) -> DataFrame:
    """Deterministic customer IRI for every stored (email, KYC id) pair."""
    lake = Lake(spark, tables_dir)
    return ident.customer_iris(lake.bank_customers, lake.payments, lake.risk_profiles, base, hex_len)


def run_entity_iris(spark: SparkSession, tables_dir: str, base=BASE) -> DataFrame:
    """IRIs of accounts, transactions, counterparties and risk profiles."""
    lake = Lake(spark, tables_dir)
    return ident.entity_iris(lake.account_updates, lake.payments, lake.counterparties, lake.risk_profiles, base)


def run_customer_triples(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW) -> DataFrame:
    """Customer master as graph triples."""
    return g.customer_triples(Lake(spark, tables_dir).bank_customers, base, vocab, now)


def run_account_triples(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW,
                        strict: bool = False) -> DataFrame:
    """Registered non-strict: the lake has accounts whose owner is unknown; strict mode raises."""
    lake = Lake(spark, tables_dir)
    return g.account_triples(lake.account_updates, lake.bank_customers, base, vocab, now, strict)


def run_orphan_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accounts whose owner matches no known customer."""
    lake = Lake(spark, tables_dir)
    return ident.orphan_accounts(lake.account_updates, lake.bank_customers)


def run_transaction_triples(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW) -> DataFrame:
    """Payments as graph triples linked to debtor and creditor."""
    return g.transaction_triples(Lake(spark, tables_dir).payments, base, vocab, now)


def run_counterparty_triples(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW) -> DataFrame:
    """Counterparties as graph triples."""
    return g.counterparty_triples(Lake(spark, tables_dir).counterparties, base, vocab, now)


def run_risk_profile_triples(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW) -> DataFrame:
    """Risk profiles as graph triples linked to the customer IRI."""
    return g.risk_profile_triples(Lake(spark, tables_dir).risk_profiles, base, vocab, now)


def run_build_graph(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW,
                    out_dir: str | None = None) -> DataFrame:
    """Build the graph, store it partitioned by graph and predicate, report orphans; return the stored table."""
    lake = Lake(spark, tables_dir)
    out = out_dir or run_dir(spark, "graph")
    g.write_triples(_graph(lake, base, vocab, now), f"{out}/triples")
    save_parquet(ident.orphan_accounts(lake.account_updates, lake.bank_customers), f"{out}/orphan_accounts")
    return g.read_triples(spark, f"{out}/triples")


def run_export_graph_ntriples(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW,
                              out_dir: str | None = None) -> DataFrame:
    """Write compressed N-Triples text files (overwriting the folder) and return their lines."""
    lake = Lake(spark, tables_dir)
    out = out_dir or run_dir(spark, "ntriples")
    save_text(g.ntriples_lines(_graph(lake, base, vocab, now), repeats=False), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def run_export_graph_turtle(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW,
                            out_dir: str | None = None) -> DataFrame:
    """Write the graph as compressed Turtle text files, one block per subject, and return the blocks."""
    lake = Lake(spark, tables_dir)
    out = out_dir or run_dir(spark, "turtle")
    # Blocks span several lines, so the returned rows come from a table of the blocks
    # (computed once) rather than from re-reading the text files.
    table = run_dir(spark, "turtle_blocks")
    save_parquet(g.turtle_blocks(_graph(lake, base, vocab, now), repeats=False), table)
    blocks = spark.read.parquet(table)
    save_text(blocks, out)
    return blocks


def run_publish_triples(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW,
                        store_path: str | None = None) -> DataFrame:
    """Append to the triple store only the triples it lacks; return the store."""
    lake = Lake(spark, tables_dir)
    path = store_path or f"{run_dir(spark, 'triple_store')}/store"
    store = _existing_store(spark, path)
    new = g.publish_triples(store, _graph(lake, base, vocab, now))
    g.write_triples(new, path, mode="append")
    return g.read_triples(spark, path)


def _existing_store(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return g.read_triples(spark, path)
    except Exception as exc:  # an absent store is an empty store
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return None
        raise


def run_graph_match(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW) -> DataFrame:
    """Customers whose risk profile is HIGH or CRITICAL, with each risk profile and any account
    they own (optional), matched across the accounts and risk domains on the customer IRI."""
    lake = Lake(spark, tables_dir)
    triples = _graph(lake, base, vocab, now)
    v = vocab
    people = g.match_domains(triples, {
        "accounts": [
            g.Pattern("?customer", g.RDF_TYPE, v + "Customer"),
            g.Pattern("?customer", v + "customerEmail", "?email"),
        ],
        "risk_compliance": [
            g.Pattern("?profile", v + "forCustomer", "?customer"),
            g.Pattern("?profile", v + "riskLevel", "?level"),
            g.Pattern("?profile", v + "riskScore", "?score"),
        ],
    }, filters=[g.Filter("?level", "in", ["HIGH", "CRITICAL"])])
    owned = g.match(triples, [g.Pattern("?account", v + "accountOwner", "?customer", "accounts")])
    return people.join(owned, "customer", "left").select("customer", "email", "profile", "level", "score", "account")


def run_graph_profile(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW) -> DataFrame:
    """Entities per class and source, distinct values per predicate of the graph."""
    return g.graph_profile(_graph(Lake(spark, tables_dir), base, vocab, now), vocab)


def run_churn_risk(spark: SparkSession, tables_dir: str, base=BASE, since=SINCE, min_score: float = 0.8,
                   n: int = 50) -> DataFrame:
    """Top customers with recent failed payments and a high risk score, with an action."""
    lake = Lake(spark, tables_dir)
    return ch.churn_risk(lake.bank_customers, lake.payments, lake.risk_profiles, base, since, min_score, n)


def run_churn_candidates(spark: SparkSession, tables_dir: str, base=BASE, since=SINCE,
                         min_score: float = 0.8) -> DataFrame:
    """All customers with failed payments since a date and a high score."""
    lake = Lake(spark, tables_dir)
    return ch.churn_candidates(lake.bank_customers, lake.payments, lake.risk_profiles, base, since, min_score)


def run_churn_summary(spark: SparkSession, tables_dir: str, base=BASE, since=SINCE, min_score: float = 0.8,
                      n: int = 50) -> DataFrame:
    """Churn list totals and score statistics per recommended action."""
    return ch.churn_summary(run_churn_risk(spark, tables_dir, base, since, min_score, n))


def run_churn_triage(spark: SparkSession, tables_dir: str, base=BASE, since=SINCE) -> DataFrame:
    """CRITICAL/HIGH/MEDIUM triage from failures, escalations and risk score."""
    lake = Lake(spark, tables_dir)
    return ch.churn_triage(lake.bank_customers, lake.payments, lake.risk_profiles, lake.support_tickets, base, since)


def run_repeat_failures(spark: SparkSession, tables_dir: str, base=BASE) -> DataFrame:
    """Customer-counterparty pairs with more than one failed payment."""
    lake = Lake(spark, tables_dir)
    return ch.repeat_failures(lake.bank_customers, lake.payments, lake.counterparties, base)


def run_customer_360(spark: SparkSession, tables_dir: str, base=BASE) -> DataFrame:
    """Per customer: highest risk score, account count and transaction count."""
    lake = Lake(spark, tables_dir)
    return ch.customer_360(lake.bank_customers, lake.account_updates, lake.payments, lake.risk_profiles, base)


def run_customer_accounts(spark: SparkSession, tables_dir: str, base=BASE) -> DataFrame:
    """Per customer: current accounts owned under its IRI, with balances."""
    lake = Lake(spark, tables_dir)
    return ch.customer_accounts(lake.bank_customers, lake.account_updates, base)


def run_risk_watchlist(spark: SparkSession, tables_dir: str, base=BASE) -> DataFrame:
    """High-risk or non-compliant profiles with the customer's email."""
    lake = Lake(spark, tables_dir)
    return ch.risk_watchlist(lake.risk_profiles, lake.bank_customers, base)


def run_link_audit(spark: SparkSession, tables_dir: str, base=BASE, hex_len: int = 8) -> DataFrame:
    """Customer IRIs unknown to the master or shared by different keys."""
    lake = Lake(spark, tables_dir)
    return ident.link_audit(lake.bank_customers, lake.account_updates, lake.payments, lake.risk_profiles, base,
                            hex_len)


def run_churn_refresh(spark: SparkSession, tables_dir: str, base=BASE, vocab=VOCAB, now=NOW, since=SINCE,
                      min_score: float = 0.8, n: int = 50, out_root: str | None = None) -> DataFrame:
    """Scheduled churn run: rebuild and publish the graph, export N-Triples, then compute the churn
    list and its summary from the stored graph and write both.

    Every run has a folder of its own below the output root. It counts as the latest one
    when all of it is written.
    """
    lake, root = Lake(spark, tables_dir), out_root or run_dir(spark, "churn_refresh")
    out = f"{root}/{uuid.uuid4().hex}"
    triples = _graph(lake, base, vocab, now)
    g.write_triples(triples, f"{out}/store")
    stored = g.read_triples(spark, f"{out}/store")
    save_parquet(ident.orphan_accounts(lake.account_updates, lake.bank_customers), f"{out}/orphan_accounts")
    save_text(g.ntriples_lines(stored, repeats=False), f"{out}/ntriples")
    churn = ch.churn_from_graph(stored, vocab, since, min_score, n)
    save_parquet(churn, f"{out}/churn_list")
    listed = spark.read.parquet(f"{out}/churn_list")
    save_parquet(ch.churn_summary(listed), f"{out}/churn_summary")
    append_parquet(spark.range(1).select(F.lit(out).alias("folder"), F.current_timestamp().alias("finished_at")), f"{root}/finished")
    return listed.select(*ch.CHURN_COLUMNS)


def stored_churn_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary written by the latest finished churn run below ``root``."""
    latest = spark.read.parquet(f"{root}/finished").orderBy(F.desc("finished_at")).first()
    return spark.read.parquet(f"{latest.folder}/churn_summary")


def run_churn_refresh_summary(spark: SparkSession, tables_dir: str, out_root: str | None = None, **parameters) -> DataFrame:
    """Do the scheduled churn run and read back the summary that it stored."""
    root = out_root or run_dir(spark, "churn_refresh")
    run_churn_refresh(spark, tables_dir, out_root=root, **parameters)
    return stored_churn_summary(spark, root)


# ---------------------------------------------------------------- reference SQL

def _ciri(email: str, kyc: str) -> str:
    return sql_customer_iri(email, kyc, BASE)


_SINCE = sql_ts(SINCE)
_CURRENT_ACCOUNTS = """current_accounts AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id
      ORDER BY last_updated DESC, _committed_at DESC, _batch_id DESC) AS _rn
    FROM account_updates) WHERE _rn = 1 AND _op <> 'D')"""

CUSTOMER_IRIS_SQL = f"""
SELECT email, kyc_id, {_ciri('email', 'kyc_id')} AS customer_iri FROM (
  SELECT email, kyc_id FROM bank_customers
  UNION SELECT customer_email, customer_kyc_id FROM payments
  UNION SELECT customer_email, customer_kyc_id FROM risk_profiles)
"""

ENTITY_IRIS_SQL = f"""
SELECT kind, id, '{BASE}/' || kind || '#' || {sql_norm('id')} AS iri FROM (
  SELECT 'account' AS kind, account_id AS id FROM account_updates
  UNION SELECT 'transaction', transaction_id FROM payments
  UNION SELECT 'counterparty', counterparty_id FROM counterparties
  UNION SELECT 'counterparty', counterparty_id FROM payments
  UNION SELECT 'risk-profile', risk_id FROM risk_profiles) WHERE id IS NOT NULL
"""

ORPHAN_ACCOUNTS_SQL = f"""
WITH {_CURRENT_ACCOUNTS}
SELECT a.account_id, a.customer_id, a.customer_email, a.customer_kyc_id,
  'references unknown customer' AS message
FROM current_accounts a WHERE NOT EXISTS (
  SELECT 1 FROM bank_customers c
  WHERE {sql_norm('c.email')} = {sql_norm('a.customer_email')} AND {sql_norm('c.kyc_id')} = {sql_norm('a.customer_kyc_id')})
"""


def _triples_sql(graph: str, table: str, subject: str, objects: list[tuple[str, str, str, str | None]],
                 where: str = "TRUE") -> str:
    parts = []
    for pred, value, kind, datatype in objects:
        dt_sql = f"'{datatype}'" if datatype else "NULL::VARCHAR"
        parts.append(
            f"SELECT '{graph}' AS graph, {subject} AS subject, '{pred}' AS predicate, ({value})::VARCHAR AS object, "
            f"'{kind}' AS object_kind, {dt_sql} AS datatype FROM {table} WHERE {where}"
        )
    body = "\nUNION ALL ".join(parts)
    return f"SELECT DISTINCT * FROM ({body}) WHERE subject IS NOT NULL AND object IS NOT NULL"


_ISO_NOW = f"'{NOW.strftime('%Y-%m-%dT%H:%M:%S')}'"
_DT = g.XSD_DATETIME
_DEC = g.XSD_DECIMAL


def _common_sql(cls: str, source: str):
    return [
        (g.RDF_TYPE, f"'{VOCAB}{cls}'", "iri", None),
        (VOCAB + "sourceSystem", f"'{source}'", "literal", None),
        (VOCAB + "sourceIngestionTime", _ISO_NOW, "literal", _DT),
    ]


def _iso_sql(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%dT%H:%M:%S')"


CUSTOMER_TRIPLES_SQL = _triples_sql("accounts", "bank_customers", _ciri("email", "kyc_id"), [
    *_common_sql("Customer", "accounts"),
    (VOCAB + "customerName", "name", "literal", None),
    (VOCAB + "customerEmail", "lower(email)", "literal", None),
    (VOCAB + "customerStatus", "status", "literal", None),
])

ACCOUNT_TRIPLES_SQL = f"WITH {_CURRENT_ACCOUNTS}, owned AS (SELECT * FROM current_accounts a WHERE EXISTS (" \
    f"SELECT 1 FROM bank_customers c WHERE {sql_norm('c.email')} = {sql_norm('a.customer_email')} " \
    f"AND {sql_norm('c.kyc_id')} = {sql_norm('a.customer_kyc_id')}))\n" + _triples_sql(
        "accounts", "owned", sql_entity_iri("account", "account_id", BASE), [
            *_common_sql("Account", "accounts"),
            (VOCAB + "accountId", "account_id", "literal", None),
            (VOCAB + "accountStatus", "status", "literal", None),
            (VOCAB + "accountType", "account_type", "literal", None),
            (VOCAB + "accountBalance", "balance::DECIMAL(38,2)", "literal", _DEC),
            (VOCAB + "accountOwner", _ciri("customer_email", "customer_kyc_id"), "iri", None),
        ])

TRANSACTION_TRIPLES_SQL = _triples_sql("transactions", "payments", sql_entity_iri("transaction", "transaction_id", BASE), [
    *_common_sql("Transaction", "transactions"),
    (VOCAB + "transactionId", "transaction_id", "literal", None),
    (VOCAB + "transactionStatus", "status", "literal", None),
    (VOCAB + "transactionAmount", "amount::DECIMAL(38,2)", "literal", _DEC),
    (VOCAB + "transactionDate", _iso_sql("transaction_date"), "literal", _DT),
    (VOCAB + "transactionDebtor", _ciri("customer_email", "customer_kyc_id"), "iri", None),
    (VOCAB + "transactionCreditor", sql_entity_iri("counterparty", "counterparty_id", BASE), "iri", None),
])

COUNTERPARTY_TRIPLES_SQL = _triples_sql("transactions", "counterparties",
                                        sql_entity_iri("counterparty", "counterparty_id", BASE), [
    *_common_sql("Counterparty", "transactions"),
    (VOCAB + "counterpartyId", "counterparty_id", "literal", None),
    (VOCAB + "counterpartyName", "counterparty_name", "literal", None),
    (VOCAB + "counterpartyType", "counterparty_type", "literal", None),
])

RISK_PROFILE_TRIPLES_SQL = _triples_sql("risk_compliance", "risk_profiles",
                                        sql_entity_iri("risk-profile", "risk_id", BASE), [
    *_common_sql("RiskProfile", "risk_compliance"),
    (VOCAB + "riskProfileId", "risk_id", "literal", None),
    (VOCAB + "riskScore", "risk_score::DECIMAL(38,2)", "literal", _DEC),
    (VOCAB + "riskLevel", "risk_level", "literal", None),
    (VOCAB + "complianceStatus", "compliance_status", "literal", None),
    (VOCAB + "kycStatus", "kyc_status", "literal", None),
    (VOCAB + "fraudFlagsCount", "fraud_flags_count", "literal", g.XSD_INTEGER),
    (VOCAB + "lastReviewDate", _iso_sql("last_review_date"), "literal", _DT),
    (VOCAB + "nextReviewDate", _iso_sql("next_review_date"), "literal", _DT),
    (VOCAB + "reviewNotes", "review_notes", "literal", None),
    (VOCAB + "forCustomer", _ciri("customer_email", "customer_kyc_id"), "iri", None),
])

BUILD_GRAPH_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in [CUSTOMER_TRIPLES_SQL, ACCOUNT_TRIPLES_SQL, TRANSACTION_TRIPLES_SQL,
                                     COUNTERPARTY_TRIPLES_SQL, RISK_PROFILE_TRIPLES_SQL]
) + ")"

_NT_ESC = "replace(replace(replace(replace(object, '\\', '\\\\'), '\"', '\\\"'), chr(10), '\\n'), chr(13), '\\r')"
EXPORT_GRAPH_NTRIPLES_SQL = f"""
SELECT DISTINCT '<' || subject || '> <' || predicate || '> ' ||
  CASE WHEN object_kind = 'iri' THEN '<' || object || '>'
       WHEN datatype IS NOT NULL THEN '"' || {_NT_ESC} || '"^^<' || datatype || '>'
       ELSE '"' || {_NT_ESC} || '"' END || ' .' AS line
FROM ({BUILD_GRAPH_SQL})
"""

EXPORT_GRAPH_TURTLE_SQL = f"""
WITH t AS ({BUILD_GRAPH_SQL}),
p AS (SELECT DISTINCT subject, '<' || predicate || '> ' ||
  CASE WHEN object_kind = 'iri' THEN '<' || object || '>'
       WHEN datatype IS NOT NULL THEN '"' || {_NT_ESC} || '"^^<' || datatype || '>'
       ELSE '"' || {_NT_ESC} || '"' END AS pair FROM t)
SELECT '<' || subject || '> ' || array_to_string(list_sort(list(pair)), ' ;' || chr(10) || '    ') || ' .' AS block
FROM p GROUP BY subject
"""

GRAPH_PROFILE_SQL = f"""
WITH t AS ({BUILD_GRAPH_SQL})
SELECT 'class' AS kind, object AS name, count(DISTINCT subject) AS value FROM t
  WHERE predicate = '{g.RDF_TYPE}' GROUP BY object
UNION ALL SELECT 'source', object, count(DISTINCT subject) FROM t
  WHERE predicate = '{VOCAB}sourceSystem' GROUP BY object
UNION ALL SELECT 'predicate', predicate, count(*) FROM (
  SELECT DISTINCT predicate, object, object_kind, datatype FROM t) GROUP BY predicate
"""

_FAILED = f"""failed AS (
  SELECT {_ciri('customer_email', 'customer_kyc_id')} AS customer_iri,
    count(DISTINCT {sql_norm('transaction_id')}) AS failed_transaction_count
  FROM payments WHERE status = 'failed' AND transaction_date > {_SINCE} GROUP BY 1)"""
_PROFILES = f"""profiles AS (
  SELECT DISTINCT {_ciri('customer_email', 'customer_kyc_id')} AS customer_iri, risk_score, risk_level,
    compliance_status FROM risk_profiles WHERE risk_score > 0.8)"""
_CUSTOMERS = f"""customers AS (
  SELECT DISTINCT {_ciri('email', 'kyc_id')} AS customer_iri, name AS customer_name,
    lower(email) AS customer_email FROM bank_customers)"""

CHURN_RISK_SQL = f"""
WITH {_FAILED}, {_PROFILES}, {_CUSTOMERS}
SELECT c.customer_iri, c.customer_name, c.customer_email, p.risk_score, p.risk_level, p.compliance_status,
  f.failed_transaction_count, p.risk_score AS max_risk_score,
  CASE WHEN p.risk_score > 0.95 THEN 'IMMEDIATE_OUTREACH' WHEN p.risk_score > 0.85 THEN 'ESCALATE_TO_RETENTION'
       ELSE 'MONITOR' END AS recommended_action
FROM customers c JOIN failed f USING (customer_iri) JOIN profiles p USING (customer_iri)
WHERE c.customer_iri IS NOT NULL
ORDER BY p.risk_score DESC, c.customer_iri, c.customer_name, c.customer_email, p.risk_level, p.compliance_status
LIMIT 50
"""

CHURN_CANDIDATES_SQL = f"""
WITH {_FAILED}, {_PROFILES},
names AS (SELECT DISTINCT {_ciri('email', 'kyc_id')} AS customer_iri, name AS customer_name FROM bank_customers)
SELECT DISTINCT n.customer_iri, n.customer_name, p.risk_score, f.failed_transaction_count
FROM names n JOIN failed f USING (customer_iri) JOIN profiles p USING (customer_iri)
WHERE n.customer_iri IS NOT NULL
"""

CHURN_SUMMARY_SQL = f"""
WITH churn AS ({CHURN_RISK_SQL})
SELECT recommended_action, count(*) AS customers, avg(risk_score) AS avg_score, max(risk_score) AS max_score,
  min(risk_score) AS min_score FROM churn GROUP BY recommended_action
UNION ALL
SELECT NULL, count(*), avg(risk_score), max(risk_score), min(risk_score) FROM churn
"""

CHURN_TRIAGE_SQL = f"""
WITH cust AS (SELECT {_ciri('email', 'kyc_id')} AS customer_iri, customer_id FROM bank_customers),
iris AS (SELECT DISTINCT customer_iri FROM cust WHERE customer_iri IS NOT NULL),
{_FAILED},
esc AS (SELECT c.customer_iri, count(DISTINCT t.ticket_id) AS n FROM support_tickets t
  JOIN cust c ON t.customer_id = c.customer_id
  WHERE t.escalation_flag AND t.created_date >= {_SINCE} GROUP BY 1),
score AS (SELECT {_ciri('customer_email', 'customer_kyc_id')} AS customer_iri, max(risk_score) AS s
  FROM risk_profiles GROUP BY 1),
j AS (SELECT i.customer_iri, coalesce(f.failed_transaction_count, 0) AS failed_count,
  coalesce(e.n, 0) AS escalation_count, s.s AS max_risk_score
  FROM iris i LEFT JOIN failed f USING (customer_iri) LEFT JOIN esc e USING (customer_iri)
  LEFT JOIN score s USING (customer_iri))
SELECT * FROM (SELECT *, CASE
  WHEN failed_count >= 1 AND escalation_count >= 3 AND max_risk_score > 0.8 THEN 'CRITICAL'
  WHEN failed_count >= 1 AND escalation_count >= 3 AND max_risk_score >= 0.6 AND max_risk_score <= 0.8 THEN 'HIGH'
  WHEN max_risk_score > 0.8 AND ((failed_count >= 1 AND escalation_count = 2)
       OR (failed_count = 0 AND escalation_count >= 3)) THEN 'MEDIUM' END AS triage_level FROM j)
WHERE triage_level IS NOT NULL
"""

REPEAT_FAILURES_SQL = f"""
WITH pairs AS (
  SELECT {_ciri('customer_email', 'customer_kyc_id')} AS customer_iri,
    {sql_entity_iri('counterparty', 'counterparty_id', BASE)} AS counterparty_iri,
    count(DISTINCT {sql_norm('transaction_id')}) AS failure_count
  FROM payments WHERE status = 'failed' AND counterparty_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM pairs WHERE failure_count > 1
  AND customer_iri IN (SELECT {_ciri('email', 'kyc_id')} FROM bank_customers)
  AND counterparty_iri IN (SELECT {sql_entity_iri('counterparty', 'counterparty_id', BASE)} FROM counterparties
                           WHERE counterparty_name IS NOT NULL)
"""

CUSTOMER_360_SQL = f"""
WITH {_CUSTOMERS}, {_CURRENT_ACCOUNTS},
score AS (SELECT {_ciri('customer_email', 'customer_kyc_id')} AS customer_iri, max(risk_score) AS s
  FROM risk_profiles GROUP BY 1),
acc AS (SELECT {_ciri('customer_email', 'customer_kyc_id')} AS customer_iri, count(*) AS n FROM current_accounts GROUP BY 1),
tx AS (SELECT {_ciri('customer_email', 'customer_kyc_id')} AS customer_iri,
  count(DISTINCT {sql_norm('transaction_id')}) AS n FROM payments GROUP BY 1)
SELECT c.customer_iri, c.customer_name, c.customer_email, s.s AS max_risk_score,
  coalesce(a.n, 0) AS account_count, coalesce(t.n, 0) AS transaction_count
FROM customers c LEFT JOIN score s USING (customer_iri) LEFT JOIN acc a USING (customer_iri)
LEFT JOIN tx t USING (customer_iri) WHERE c.customer_iri IS NOT NULL
"""

RISK_WATCHLIST_SQL = f"""
WITH emails AS (SELECT DISTINCT {_ciri('email', 'kyc_id')} AS iri, lower(email) AS customer_email FROM bank_customers),
p AS (SELECT *, {_ciri('customer_email', 'customer_kyc_id')} AS customer_iri FROM risk_profiles
  WHERE risk_level IN ('HIGH', 'CRITICAL') OR compliance_status IN ('NON_COMPLIANT', 'SUSPENDED'))
SELECT DISTINCT p.risk_id, p.customer_iri, e.customer_email, p.risk_score, p.risk_level, p.compliance_status,
  p.fraud_flags_count, p.review_notes
FROM p LEFT JOIN emails e ON p.customer_iri = e.iri
ORDER BY p.risk_score DESC
"""

LINK_AUDIT_SQL = f"""
WITH refs AS (
  SELECT {_ciri('email', 'kyc_id')} AS iri, {sql_norm('email')} || '|' || {sql_norm('kyc_id')} AS k,
    'accounts' AS src, TRUE AS master FROM bank_customers
  UNION ALL SELECT {_ciri('customer_email', 'customer_kyc_id')}, {sql_norm('customer_email')} || '|' || {sql_norm('customer_kyc_id')}, 'accounts', FALSE FROM account_updates
  UNION ALL SELECT {_ciri('customer_email', 'customer_kyc_id')}, {sql_norm('customer_email')} || '|' || {sql_norm('customer_kyc_id')}, 'transactions', FALSE FROM payments
  UNION ALL SELECT {_ciri('customer_email', 'customer_kyc_id')}, {sql_norm('customer_email')} || '|' || {sql_norm('customer_kyc_id')}, 'risk_compliance', FALSE FROM risk_profiles),
agg AS (SELECT iri AS customer_iri, (NOT bool_or(master) AND bool_or(NOT master)) AS unknown_to_accounts,
  count(DISTINCT k) AS distinct_keys, list_sort(list(DISTINCT src)) AS referencing_domains
  FROM refs WHERE iri IS NOT NULL GROUP BY iri)
SELECT * FROM agg WHERE unknown_to_accounts OR distinct_keys > 1
"""

CHURN_REFRESH_SQL = CHURN_RISK_SQL

CUSTOMER_ACCOUNTS_SQL = f"""
WITH {_CUSTOMERS}, {_CURRENT_ACCOUNTS}
SELECT c.customer_iri, c.customer_name, c.customer_email, a.account_id, a.account_type, a.status, a.balance,
  a.available_balance
FROM customers c JOIN current_accounts a ON c.customer_iri = {_ciri('a.customer_email', 'a.customer_kyc_id')}
WHERE c.customer_iri IS NOT NULL
"""
