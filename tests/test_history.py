"""History semantics on small hand-made messages, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

from example_key import TEST_KEY
from profiles import BASE_TIME, golden, messages
from pyspark.sql import functions as F

from profileflow.operators import history as H
from profileflow.operators import profiles as P
from profileflow.operators.numbering import number_rows
from profileflow.plans.consumer import consumer_tables, output_at, run_consumer_batch
from profileflow.sinks import store


def _versions(spark):
    # Invented users: two emails, a same-millisecond pair, a late message and a copy.
    payloads = [
        golden(email="a@x.example", nat="DE"),
        golden(email="a@x.example", nat="FR"),
        golden(email="b@x.example", nat="IT"),
        golden(email="a@x.example", nat="ES"),
        golden(email="b@x.example", nat=None),
        golden(email="A@x.example", nat="PT"),
    ]
    minutes = [0, 5, 5, 5, 2, 9]
    msgs = messages(spark, payloads, minutes=minutes)
    return msgs.unionByName(msgs.where(F.col("seq") == 1))


def test_repeated_key_keeps_highest_seq_and_rerun_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="history-")
    out = run_consumer_batch(spark, _versions(spark), root, "first", TEST_KEY)
    hist = store.read_history(spark, out.history)
    plain = hist.select(
        P.crypto.decrypt(F.col("email"), TEST_KEY).alias("email"), "nat", "seq", "insertion_timestamp"
    ).collect()
    by_key = {(r.email, r.insertion_timestamp): (r.nat, r.seq) for r in plain}
    five = dt.datetime(2024, 1, 1, 0, 5)
    assert by_key[("a@x.example", five)] == ("ES", 3)
    assert len(plain) == 5
    assert store.read_analytics(spark, out.analytics).count() == 6
    before = Counter(map(tuple, hist.collect()))
    run_consumer_batch(spark, _versions(spark), root, "first", TEST_KEY)
    assert Counter(map(tuple, store.read_history(spark, out.history).collect())) == before
    assert store.read_analytics(spark, out.analytics).count() == 6


def test_latest_and_as_of_against_python(spark):
    root = tempfile.mkdtemp(prefix="history-")
    out = run_consumer_batch(spark, _versions(spark), root, "first", TEST_KEY)
    hist = store.read_history(spark, out.history)
    rows = hist.select("email", "insertion_timestamp", "seq").collect()
    newest = {}
    for r in rows:
        if r.email not in newest or (r.insertion_timestamp, r.seq) > newest[r.email]:
            newest[r.email] = (r.insertion_timestamp, r.seq)
    got = {r.email: (r.insertion_timestamp, r.seq) for r in H.newest_versions(hist, 1).collect()}
    assert got == newest
    t = dt.datetime(2024, 1, 1, 0, 3, tzinfo=dt.timezone.utc)
    at = {r.email for r in H.current_at(hist, t).collect()}
    assert at == {r.email for r in rows if r.insertion_timestamp <= dt.datetime(2024, 1, 1, 0, 3)}
    counts = {r.nat: r.users for r in H.users_by_latest_nationality(hist).collect()}
    assert counts == {"ES": 1, "IT": 1, "PT": 1}


def test_upsert_merge_equals_whole_load(spark):
    msgs = _versions(spark)
    whole = run_consumer_batch(spark, msgs, tempfile.mkdtemp(prefix="whole-"), "first", TEST_KEY)
    path = tempfile.mkdtemp(prefix="merge-") + "/history"
    cur = P.curated_profiles(msgs, TEST_KEY)
    store.upsert_history(spark, path, P.history_rows(cur.where(F.col("seq") >= 3)))
    store.upsert_history(spark, path, P.history_rows(cur.where(F.col("seq") < 3)))
    store.upsert_history(spark, path, P.history_rows(cur.where(F.col("seq") < 3)))
    a = Counter(map(tuple, store.read_history(spark, path).collect()))
    b = Counter(map(tuple, store.read_history(spark, whole.history).collect()))
    assert a == b


def test_number_rows_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("v"), F.col("id"))
    out = number_rows(df, [F.col("v").desc(), F.col("id")], partitions=7).collect()
    expected = sorted(((r.v, r.id) for r in out), key=lambda x: (-x[0], x[1]))
    got = sorted(out, key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 5001))
    assert [(r.v, r.id) for r in got] == expected


def test_output_layout(spark):
    out = output_at("/some/root")
    assert out.history.endswith("/history") and out.analytics.endswith("/analytics")


def test_insertion_range_is_half_open(spark):
    root = tempfile.mkdtemp(prefix="range-")
    out = run_consumer_batch(spark, _versions(spark), root, "first", TEST_KEY)
    hist = store.read_history(spark, out.history)
    t = dt.datetime(2024, 1, 1, 0, 5, tzinfo=dt.timezone.utc)
    assert H.inserted_between(hist, t, t).count() == 0
    exact = H.inserted_between(hist, t, t + dt.timedelta(milliseconds=1)).count()
    assert exact == 2
    assert H.inserted_between(hist, t - dt.timedelta(days=2), t + dt.timedelta(days=2)).count() == 5


def test_number_rows_with_adaptive_ranges(spark):
    df = spark.range(0, 20000).select(((F.col("id") * 104729) % 20011).alias("v"), F.col("id"))
    out = number_rows(df, [F.col("v").asc(), F.col("id").desc()]).collect()
    got = sorted(out, key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 20001))
    assert [(r.v, r.id) for r in got] == sorted(((r.v, r.id) for r in out), key=lambda x: (x[0], -x[1]))


def test_version_diffs_of_busy_and_ordinary_users(spark):
    # Made-up versions: one user has most of them, spread over some days.
    rng = random.Random(4)
    times = {(rng.choice(["busy"] * 9 + ["a", "b", "once"]), rng.randint(0, 5000)) for _ in range(400)}
    rows = [(u, BASE_TIME + dt.timedelta(minutes=m), *[rng.choice("xy") for _ in range(4)], rng.choice(["z", None])) for u, m in times]
    history = spark.createDataFrame(rows, "email string, insertion_timestamp timestamp, complete_name string, complete_address string, nat string, phone string, cell string")
    wanted, before = set(), {}
    for r in sorted(rows, key=lambda r: r[:2]):
        if old := before.get(r[0]):
            wanted.add((r[0], r[1], old[1], *[x != y for x, y in zip(r[2:], old[2:], strict=True)]))
        before[r[0]] = r
    utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
    for busy_rows in (0, 50, 10**5):
        found = H.version_diffs(history, busy_rows)
        assert sorted((r[0], utc(r[1]), utc(r[2]), *r[3:]) for r in found.collect()) == sorted((r[0], utc(r[1]), utc(r[2]), *r[3:]) for r in wanted)
    assert H.version_diffs(history.limit(0)).count() == 0


def test_versions_are_moved_once_to_be_compared(spark, sf001):
    plan = H.version_diffs(store.read_history(spark, consumer_tables(spark, sf001, TEST_KEY).history))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ExistingRDD" not in plan
