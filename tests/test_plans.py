"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

from example_key import TEST_KEY
from pyspark.sql import functions as F

from profileflow.operators import history as H
from profileflow.operators import profiles as P
from profileflow.operators.drift import departures
from profileflow.plans import consumer
from profileflow.sinks import store
from profileflow.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_parsed_once_even_under_filters(spark, sf001):
    cur = P.accepted(P.curated_profiles(tables.messages_in(spark, sf001), TEST_KEY))
    plan = _plan(cur.where(F.col("nat") == "DE"))
    assert plan.count("from_json") == 1


def test_no_python_in_the_curated_pass(spark, sf001):
    cur = P.analytics_rows(P.curated_profiles(tables.messages_in(spark, sf001), TEST_KEY))
    plan = _plan(cur)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in plan


def test_key_is_not_shown_in_plans(spark, sf001):
    cur = P.curated_profiles(tables.messages_in(spark, sf001), TEST_KEY)
    text = cur._jdf.queryExecution().toString()
    assert "000102030405060708090A0B0C0D0E0F" not in text.upper()


def test_history_reads(spark, sf001):
    out = consumer.consumer_tables(spark, sf001, TEST_KEY)
    hist = store.read_history(spark, out.history)
    ranged = H.inserted_between(
        hist,
        dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc),
    )
    plan = _plan(ranged)
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
    lookup = _plan(H.by_email(hist, "someone@example.com", TEST_KEY))
    assert "EqualTo(email," in lookup
    latest = _plan(H.newest_versions(hist, 2))
    assert "WindowGroupLimit" in latest


def test_upsert_probe_reads_only_touched_dates_and_key_columns(spark, sf001):
    import tempfile

    from profileflow.operators.history import resolve_keys, with_ingest_date
    from profileflow.schemas import HISTORY_COLUMNS

    cur = P.curated_profiles(tables.messages_in(spark, sf001), TEST_KEY)
    path = tempfile.mkdtemp(prefix="probe-") + "/history"
    store.upsert_history(spark, path, P.history_rows(cur.where(F.col("seq") < 1500)))
    new = resolve_keys(with_ingest_date(P.history_rows(cur.where(F.col("seq") >= 2500)).select(*HISTORY_COLUMNS, "seq")))
    probe = store.repeated_keys(store.stored_on_touched_dates(spark, path, new), new)
    probe.isEmpty()
    plan = _plan(probe)
    assert "dynamicpruning" in plan.lower()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "complete_name" not in scan and "email" in scan


def test_stored_timestamps_have_statistics(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    out = consumer.consumer_tables(spark, sf001, TEST_KEY)
    files = glob.glob(f"{out.history}/*/*.parquet")
    column = pq.ParquetFile(files[0]).schema_arrow.field("insertion_timestamp")
    assert str(column.type).startswith("timestamp[us")


def test_drift_report_counts_structures_once(spark, sf001):
    # The counts are stored, so no later step of the report goes through all messages for them again.
    plan = _plan(departures(tables.messages_in(spark, sf001)))
    assert "BroadcastHashJoin [seq" in plan and "LeftSemi" in plan
    assert "partial_count(1)" not in plan


def test_consumer_moves_profiles_once_before_the_stores(spark, sf001):
    marked = P.with_repeats_marked(P.curated_profiles(tables.messages_in(spark, sf001), TEST_KEY))
    plan = _plan(marked)
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1


def test_placed_messages_are_not_moved_again(spark, sf001):
    placed = P.by_insertion_time(tables.messages_in(spark, sf001))
    curated = P.curated_profiles(placed, TEST_KEY)
    for rows in (P.with_repeats_marked(curated), H.resolve_keys(P.history_rows(curated))):
        plan = _plan(rows)
        assert plan.count("Exchange") == 1 and plan.count("from_json") == 1
        # Raw messages are moved, before anything is parsed.
        assert plan.index("from_json") < plan.index("Exchange rangepartitioning")
