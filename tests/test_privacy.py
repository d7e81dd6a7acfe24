"""Erasure, key changes, anonymous groups, version changes and chart points on made-up people."""

from __future__ import annotations

import glob
import tempfile
from collections import Counter

from example_key import TEST_KEY
from profiles import golden, messages
from pyspark.sql import functions as F

from profileflow.functions import crypto
from profileflow.operators.anonymity import release_groups
from profileflow.operators.history import version_diffs
from profileflow.operators.reports import chart_points
from profileflow.plans.consumer import counts_of, output_at, run_consumer_batch
from profileflow.plans.privacy import erase, rotate
from profileflow.sinks import store
from profileflow.streaming.consumer import run_consumer_stream

NEW_KEY = TEST_KEY[::-1]


def consumed(spark, profiles, key=TEST_KEY, minutes=None):
    sent = messages(spark, profiles, minutes=minutes)
    return sent, run_consumer_batch(spark, sent, tempfile.mkdtemp(prefix="people-"), "all", key)


def fresh():
    return tempfile.mkdtemp(prefix="anew-") + "/stores"


def test_erased_users_leave_both_stores(spark):
    # Ada writes the email in three ways, and two of the messages share a minute and a history key.
    emails = ["ada@example.com", "ada@example.com", " Ada@Example.com", "bob@example.com", "ADA@example.com "]
    sent, out = consumed(spark, [golden(email=e) for e in emails], minutes=[0, 0, 1, 2, 3])
    requests = spark.createDataFrame([("Ada@example.COM",), ("ada@example.com",), ("eve@example.com",), (None,)], "email string")
    root = fresh()
    lost = erase(spark, out, sent, requests, TEST_KEY, root)
    assert {(crypto_text(spark, r["email"]), r["history_rows"], r["analytics_documents"]) for r in lost.collect()} == {
        ("ada@example.com", 3, 4),
        ("eve@example.com", 0, 0),
    }
    paths = store.table_paths(root)
    for read, name in ((store.read_history, "history"), (store.read_analytics, "analytics")):
        assert [r["seq"] for r in read(spark, paths[name]).collect()] == [3]


def crypto_text(spark, value):
    return spark.range(1).select(crypto.decrypt(F.lit(value), TEST_KEY)).first()[0]


def test_new_key_gives_what_it_would_have_given_before(spark):
    people = [golden(), golden(email=" B@example.com", nat=None), golden(name__first=None, name__last=None)]
    _, out = consumed(spark, people)
    _, wanted = consumed(spark, people, NEW_KEY)
    new = rotate(spark, out, TEST_KEY, NEW_KEY, fresh())
    back = rotate(spark, new, NEW_KEY, TEST_KEY, fresh())
    for a, b in ((new, wanted), (back, out)):
        for read, name in ((store.read_history, "history"), (store.read_analytics, "analytics")):
            left, right = (Counter(read(spark, getattr(x, name)).collect()) for x in (a, b))
            assert left == right and left.total() == 3


def test_groups_are_as_precise_as_their_size_allows(spark):
    born = ["1990-1-1"] * 3 + ["1990-1-2", "1990-1-3", "1990-1-4"] + ["1990-2-1"] * 2 + ["1991-1-1"] * 1 + ["1992-5-5"]
    rows = [("f", None, *day.split("-")) for day in born] + [("m", "DE", "1990", "1", "1")]
    people = spark.createDataFrame(rows, "gender string, nat string, year string, month string, day string")
    got = {tuple(r) for r in release_groups(people, ["gender", "nat"], ["year", "month", "day"], 3).collect()}
    assert got == {("f", None, "1990", "1", "1", 3), ("f", None, "1990", "1", None, 3), ("f", None, None, None, None, 4)}


def test_changes_between_versions(spark):
    people = [golden(), golden(), golden(phone="1", nat=None), golden(email="b@example.com"), golden(nat=None, name__first="zoë")]
    _, out = consumed(spark, people)
    rows = version_diffs(store.read_history(spark, out.history)).orderBy("insertion_timestamp").collect()
    assert [tuple(r)[3:] for r in rows] == [
        (False, False, False, False, False),
        (False, False, True, True, False),
        (True, False, False, True, False),
    ]
    assert all(r["previous_timestamp"] < r["insertion_timestamp"] for r in rows)


def test_stores_written_anew_are_complete(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    land = lambda people, seq: messages(spark, people, start_seq=seq).coalesce(1).write.mode("append").parquet(f"{root}/landed")
    stream = lambda at, key: run_consumer_stream(spark, f"{root}/landed", at, f"{root}/progress", key, state_partitions=2)
    land([golden(), golden(email="bob@example.com"), golden(phone=None)], 0)  # made-up people
    out = stream(f"{root}/stores", TEST_KEY)
    sent = messages(spark, [golden(), golden(email="bob@example.com")])
    erase(spark, out, sent, spark.createDataFrame([("ada@example.com",)], "email string"), TEST_KEY, f"{root}/erased")
    new = rotate(spark, output_at(f"{root}/erased"), TEST_KEY, NEW_KEY, f"{root}/rotated")
    email = lambda: {r[0]: r[1] for r in store.read_latest(spark, new.latest).select(crypto.decrypt(F.col("email"), NEW_KEY), "seq").collect()}
    assert email() == {"bob@example.com": 1}
    assert counts_of(spark, new).first()["rejected"] == 1
    # The stream goes on at the new place, from where it was.
    land([golden(email="bob@example.com"), golden(email="eve@example.com")], 5)
    stream(new.root, NEW_KEY)
    last = {r["seq"] for r in store.read_history(spark, new.history).collect()}
    assert len(last) == 3 and 1 in last and email().keys() == {"bob@example.com", "eve@example.com"}
    assert store.read_analytics(spark, new.analytics).count() == 3


def test_newest_versions_are_appended_and_compacted(spark, monkeypatch):
    monkeypatch.setattr(store, "LATEST_FILES", 2)
    root = tempfile.mkdtemp(prefix="latest-")
    people = [golden(email=f"{i % 7}@example.com", nat=str(i)) for i in range(40)]  # made-up people
    _, out = consumed(spark, people, minutes=[(i * 13) % 40 for i in range(40)])
    history = store.read_history(spark, out.history).cache()
    files = []
    for n in (3, 1, 0, 2, 2):
        store.upsert_latest(spark, f"{root}/latest", history.where(f"seq % 4 = {n}"), buckets=2)
        files.append(len(glob.glob(f"{root}/latest/*/*.parquet")))
    newest = store.newest_per_email(history).select("email", "seq")
    assert Counter(store.read_latest(spark, f"{root}/latest").select("email", "seq").collect()) == Counter(newest.collect())
    assert any(b <= a for a, b in zip(files, files[1:], strict=False))


def test_charts_lose_no_document(spark):
    _, out = consumed(spark, [golden(), golden(), golden(gender=None, nat=None), golden(registered__date="junk")])
    points = chart_points(store.read_analytics(spark, out.analytics)).collect()
    count = Counter()
    for p in points:
        count[p["chart"]] += p["documents"]
    assert count == {"age_by_gender": 4, "registration_vs_age": 4, "users_by_nationality": 3}
    assert {p["registration_date"] is None for p in points if p["chart"] == "registration_vs_age"} == {True, False}
