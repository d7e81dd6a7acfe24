"""Approximate reports and the personal-data audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profileflow.operators import approx as A
from profileflow.operators import audit
from profileflow.operators import profiles as P
from profileflow.plans.consumer import consumer_tables
from profileflow.schemas import AUDIT_SCHEMA
from profileflow.session import require_utc
from profileflow.sinks import store
from profileflow.sources import tables


def approx_distinct_users_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct emails per nationality over all accepted messages."""
    require_utc(spark)
    accepted = P.accepted(P.plain_profiles(tables.messages_in(spark, tables_dir)))
    return A.distinct_estimate(
        accepted.where(accepted.nat.isNotNull()), "nat", "email", "users_estimate"
    )


def approx_top_email_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email domains holding at least 1% of documents, with estimated counts."""
    docs = tables.analytics_docs_in(spark, tables_dir)
    return A.heavy_hitters(docs, "email_domain", "documents_estimate")


def approx_age_percentiles_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and 90th percentile of document age per gender."""
    docs = tables.analytics_docs_in(spark, tables_dir)
    return A.quantiles_by(docs, "gender", "age")


def pii_leak_audit(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Audit every text column of the consumer's stored tables; fail on any leak."""
    require_utc(spark)
    out = consumer_tables(spark, tables_dir, key)
    secrets = audit.secrets_by_seq(P.parsed(tables.messages_in(spark, tables_dir), AUDIT_SCHEMA))
    report = (
        audit.audit_table(store.read_history(spark, out.history), "history", secrets)
        .unionByName(audit.audit_table(store.read_analytics(spark, out.analytics), "analytics", secrets))
        .unionByName(audit.audit_table(store.read_rejects(spark, out.rejects), "rejects", secrets))
    )
    return audit.assert_no_leaks(report)
