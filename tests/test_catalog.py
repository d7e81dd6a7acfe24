"""Catalog registration of the stored tables and the nested parse."""

from __future__ import annotations

import tempfile

from example_key import TEST_KEY
from profiles import golden, messages

from profileflow.plans.consumer import run_consumer_batch
from profileflow.schemas import PROFILE_FIELDS
from profileflow.sinks.catalog import ensure_tables


def test_ensure_tables_is_idempotent_and_prunes(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    # Made-up messages: the invented profile, a broken payload and one without an email.
    out = run_consumer_batch(spark, messages(spark, [golden(), "{broken", golden(email=None)]), root, "first", TEST_KEY)
    paths = {"history": out.history, "analytics": out.analytics, "rejects": out.rejects}
    names = ensure_tables(spark, "profiles_test", paths)
    assert ensure_tables(spark, "profiles_test", paths) == names
    counts = {n: spark.table(n).count() for n in names}
    assert counts == {"profiles_test.history": 1, "profiles_test.analytics": 1, "profiles_test.rejects": 2}
    q = spark.sql("SELECT count(*) FROM profiles_test.history WHERE ingest_date = DATE'2024-01-01'")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert q.first()[0] == 1 and "PartitionFilters: [isnotnull(ingest_date" in plan


def test_parse_profile_keeps_every_field(spark, sf0001):
    from profileflow.plans.messages import parse_profile

    df = parse_profile(spark, sf0001)
    assert [f.name for f in df.schema["profile"].dataType.fields] == PROFILE_FIELDS
    assert df.count() == df.select("seq").distinct().count() > 0
