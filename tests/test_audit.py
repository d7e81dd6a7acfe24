"""The audit finds planted plaintext, and nothing in fields that were empty all along."""

from __future__ import annotations

import tempfile

import pytest
from example_key import TEST_KEY
from profiles import golden, messages
from pyspark.sql import functions as F

from profileflow.operators import audit
from profileflow.operators import profiles as P
from profileflow.plans.consumer import run_consumer_batch
from profileflow.schemas import AUDIT_SCHEMA
from profileflow.sinks import store


def test_audit(spark):
    # Made-up people: one with empty fields, which also are empty where they are stored in clear.
    sent = messages(spark, [golden(), golden(email="", phone="", cell="", login__password="", id__name="", gender="")])
    out = run_consumer_batch(spark, sent, tempfile.mkdtemp(prefix="audit-"), "a", TEST_KEY)
    secrets = audit.secrets_by_seq(P.parsed(sent, AUDIT_SCHEMA))
    history = store.read_history(spark, out.history)
    report = lambda table: audit.assert_no_leaks(audit.audit_table(table, "history", secrets))
    assert {r["leaks"] for r in report(history).collect()} == {0}
    for column, text in (("id_name", "555-0100"), ("nat", "see ada@example.com"), ("gender", "login-marker")):
        with pytest.raises(audit.PlaintextLeak, match=f"history.{column}=1"):
            report(history.withColumn(column, F.when(F.col("seq") == 0, text).otherwise(F.col(column))))
