"""Stores damaged on purpose, and what reconciling them with the topic log finds and leaves."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

from example_key import TEST_KEY
from profiles import golden, messages
from pyspark.sql import functions as F

from profileflow.operators import profiles as P
from profileflow.operators.reconcile import differences
from profileflow.plans.consumer import output_at, run_consumer_batch
from profileflow.plans.reconcile import reconcile
from profileflow.schemas import ANALYTICS_COLUMNS, HISTORY_COLUMNS
from profileflow.sinks import store

DAY = 24 * 60


def folder():
    return tempfile.mkdtemp(prefix="reconcile-")


def contents(spark, out):
    return (
        Counter(store.read_history(spark, out.history).select(*HISTORY_COLUMNS, "seq").collect()),
        Counter(store.read_analytics(spark, out.analytics).select(*ANALYTICS_COLUMNS, "seq").collect()),
    )


def found_in(rows):
    return {(r["store"], r["day"].day if r["day"] else None): (r["expected"], r["missing"], r["surplus"]) for r in rows.collect()}


def files(out):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{out.root}/*/*/*.parquet")}


def test_rows_are_compared_whole_and_counted(spark):
    schema = "day date, a string, b int"
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    expected = spark.createDataFrame([(one, "x", None), (one, "x", None), (one, "y", 1), (None, "n", 1)], schema)
    held = spark.createDataFrame([(one, "x", None), (one, "y", 2), (two, "z", 1), (two, "z", 1), (None, "n", 1)], schema)
    got = {r["day"]: tuple(r)[1:] for r in differences(held, expected, "day").collect()}
    assert got == {one: (3, 2, 1), two: (0, 0, 2), None: (1, 0, 0)}
    none = expected.limit(0)
    assert differences(none, none, "day").collect() == []


def test_damaged_stores_are_repaired_in_place(spark):
    # Made-up people on four days; the last day is in no message of the log.
    people = [golden(email=f"{i}@example.com", nat=None if i % 2 else "DE") for i in range(9)]
    sent = messages(spark, people, minutes=[0, 1, 1, DAY, DAY, DAY + 1, 2 * DAY, 2 * DAY, 3 * DAY])
    log = sent.where("seq < 8")
    truth = run_consumer_batch(spark, log, folder(), "all", TEST_KEY)
    out = output_at(folder())
    curated = lambda rows: P.curated_profiles(rows, TEST_KEY)
    wrong = F.when(F.col("seq") == 3, "XX").otherwise(F.col("nat"))
    store.upsert_history(spark, out.history, P.history_rows(curated(sent.where("seq <> 1"))).withColumn("nat", wrong))
    store.write_load(P.analytics_rows(curated(sent.where("seq NOT IN (4, 8)"))), out.analytics, "first: 1/2")
    store.write_load(P.analytics_rows(curated(sent.where("seq IN (0, 3, 8)"))), out.analytics, "replay: 2/2")

    before = files(out)
    assert found_in(reconcile(spark, out, truth)) == {
        ("history", 1): (3, 1, 0),
        ("history", 2): (3, 1, 1),
        ("history", 3): (2, 0, 0),
        ("history", 4): (0, 0, 1),
        ("analytics", 1): (3, 0, 1),
        ("analytics", 2): (3, 1, 1),
        ("analytics", 3): (2, 0, 0),
        ("analytics", 4): (0, 0, 1),
    }
    assert contents(spark, out) == contents(spark, truth)
    after = files(out)
    right_day = [p for p in before if "ingest_date=2024-01-03" in p]
    assert right_day and all(after.get(p) == before[p] for p in right_day)

    again = found_in(reconcile(spark, out, truth))
    assert len(again) == 6 and all(x[1:] == (0, 0) for x in again.values())
    assert files(out) == after

    # Documents held twice are now in the first load alone, so writing it again still replaces them.
    store.write_load(P.analytics_rows(curated(log.where("seq <> 4"))), out.analytics, "first: 1/2")
    assert contents(spark, out)[1] == contents(spark, truth)[1]


def test_lost_stores_are_built_again(spark):
    truth = run_consumer_batch(spark, messages(spark, [golden(), golden(phone=None)]), folder(), "all", TEST_KEY)
    out = output_at(folder())
    assert found_in(reconcile(spark, out, truth)) == {("history", 1): (1, 1, 0), ("analytics", 1): (1, 1, 0)}
    assert contents(spark, out) == contents(spark, truth)


def test_only_digests_are_moved_to_compare_rows(spark):
    rows = spark.range(9).selectExpr("current_date() AS day", "CAST(id AS string) AS text", "id")
    plan = differences(rows, rows, "day")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(day" in plan and "hashpartitioning(text" not in plan and "text" not in plan.split("sha2")[0]


def test_digests_keep_values_apart(spark):
    schema = "day date, a string, b string"
    day = dt.date(2024, 1, 1)
    held = [(day, "x", "1:y"), (day, None, ""), (day, "-", None), (day, "1:", "x")]
    expected = [(day, "x1:", "y"), (day, "", None), (day, None, "-"), (day, "1", ":x")]
    found = differences(spark.createDataFrame(held, schema), spark.createDataFrame(expected, schema), "day")
    assert [tuple(r) for r in found.collect()] == [(day, 4, 4, 4)]
