"""Deterministic IRIs for graph entities.

A customer is identified by the pair (email, KYC id). Its IRI is the base,
``/customer#`` and the first ``hex_len`` hex digits of SHA-256 over
``norm(email) + '|' + norm(kyc_id)``, so case and outer padding never split a
person. Other entities use their normalised id verbatim after ``/<kind>#``.
A null key part yields a null IRI rather than an IRI minted from "None".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions.text import norm, sql_norm

ENTITY_KINDS = ("account", "transaction", "counterparty", "risk-profile", "customer")


def customer_key_hash(email: Column | str, kyc: Column | str) -> Column:
    """Full SHA-256 hex digest of the normalised (email, kyc) pair."""
    return F.sha2(F.concat(norm(email), F.lit("|"), norm(kyc)), 256)


def customer_iri(email: Column | str, kyc: Column | str, base: str, hex_len: int = 8) -> Column:
    """Customer IRI; null when either key part is null."""
    return F.concat(
        F.lit(base.rstrip("/") + "/customer#"),
        F.substring(customer_key_hash(email, kyc), 1, hex_len),
    )


def entity_iri(kind: str, entity_id: Column | str, base: str) -> Column:
    """``base/kind#norm(id)``; nothing is escaped, null id gives null."""
    if kind not in ENTITY_KINDS:
        raise ValueError(f"unknown entity kind {kind!r}")
    return F.concat(F.lit(f"{base.rstrip('/')}/{kind}#"), norm(entity_id))


def sql_customer_iri(email: str, kyc: str, base: str, hex_len: int = 8) -> str:
    """Reference-SQL form of :func:`customer_iri`."""
    return (
        f"('{base.rstrip('/')}/customer#' || "
        f"left(sha256({sql_norm(email)} || '|' || {sql_norm(kyc)}), {hex_len}))"
    )


def sql_entity_iri(kind: str, expr: str, base: str) -> str:
    """Reference-SQL form of :func:`entity_iri`."""
    return f"('{base.rstrip('/')}/{kind}#' || {sql_norm(expr)})"
