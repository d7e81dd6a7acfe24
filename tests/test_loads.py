"""Loads add up, stored results follow their input, and times and payloads are read strictly."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import threading
import time

import pytest
from example_key import TEST_KEY
from profiles import golden, messages
from pyspark.sql import functions as F

from profileflow.functions.payload import decode_utf8, is_malformed, with_parsed_profile
from profileflow.operators.history import current_at, inserted_between
from profileflow.operators.responses import all_profiles, first_profiles
from profileflow.plans import reports
from profileflow.plans.consumer import ensure_tables, ingest_counts, output_at, run_consumer_batch
from profileflow.sinks import store
from profileflow.sources import tables
from profileflow.streaming.consumer import run_consumer_stream


def test_two_loads_keep_all_documents(spark):
    root = tempfile.mkdtemp(prefix="loads-")
    # Made-up messages of invented people.
    run_consumer_batch(spark, messages(spark, [golden(), golden()]), root, "monday", TEST_KEY)
    out = run_consumer_batch(spark, messages(spark, [golden()]), root, "tuesday", TEST_KEY)
    assert store.read_analytics(spark, out.analytics).count() == 3
    run_consumer_batch(spark, messages(spark, [golden()]), root, "tuesday", TEST_KEY)
    assert store.read_analytics(spark, out.analytics).count() == 3


def test_new_files_are_seen_and_outputs_stay_apart(spark):
    folders = [tempfile.mkdtemp(prefix="landed-") for _ in range(2)]
    for folder, n in zip(folders, (1, 3), strict=True):
        messages(spark, [golden()] * n).coalesce(1).write.parquet(f"{folder}/profile_messages.parquet")
    counts = lambda folder: ingest_counts(spark, folder, TEST_KEY).first()["accepted"]
    rows = lambda folder: {r["table_name"].split(".")[1]: r["rows"] for r in ensure_tables(spark, folder, TEST_KEY).collect()}
    assert [counts(f) for f in folders] == [1, 3]
    assert [rows(f)["analytics"] for f in folders] == [1, 3]
    more = messages(spark, [golden()] * 5).where("seq > 1")
    landed = more.count()
    more.coalesce(1).write.mode("append").parquet(f"{folders[0]}/profile_messages.parquet")
    assert counts(folders[0]) >= landed > 1
    assert os.path.isdir(folders[0])


def test_time_ranges_in_any_zone(spark):
    times = [dt.datetime(2024, 3, d, h, tzinfo=dt.timezone.utc) for d, h in ((1, 20), (1, 23), (2, 1), (2, 20))]
    history = spark.createDataFrame([("a", "b", i, t) for i, t in enumerate(times)], "email string, nat string, seq long, insertion_timestamp timestamp")
    history = history.withColumn("ingest_date", F.to_date("insertion_timestamp"))
    t0, t1 = times[0], times[2] + dt.timedelta(minutes=1)
    for hours in (0, 5, -8):
        zone = dt.timezone(dt.timedelta(hours=hours))
        assert inserted_between(history, t0.astimezone(zone), t1.astimezone(zone)).count() == 3
        assert current_at(history, t1.astimezone(zone)).first()["seq"] == 2
    with pytest.raises(ValueError):
        inserted_between(history, dt.datetime(2024, 3, 1), t1)


def test_text_after_the_object_is_malformed(spark):
    good = ['{"email": "x"}', ' {"email": "]}"} \n', "{}"]
    bad = ['{"email": "x"} xyz', '{"a": 1}{"b": 2}', '{"a": 1}]', '{"a": 1}, {"b": 2}', '{"a": 1}, "b": 2', "[]", "null", ""]
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(good + bad)], "i int, value binary")
    df = with_parsed_profile(df.withColumn("value_text", decode_utf8(F.col("value"))))
    got = [r[0] for r in df.orderBy("i").select(is_malformed(F.col("value_text"))).collect()]
    assert got == [False] * len(good) + [True] * len(bad)


def test_elements_of_replies_stay_json(spark):
    # Made-up replies: elements of every kind, and one body with text after its object.
    now = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    elements = [None, "plain", "{}", '{"a": 1}', "null", "5", 'say "hi"', "", 5, True, [1, "x"], {"a": 1}, {"a": "{"}]
    bodies = [json.dumps({"results": elements}), *(json.dumps({"results": [e]}) for e in elements), '{"results": [{}]} more']
    df = spark.createDataFrame([(i, now, 200, b) for i, b in enumerate(bodies)], "response_id long, requested_at timestamp, status_code int, body string")
    first = {r["response_id"]: json.loads(r["profile_json"]) for r in first_profiles(df).collect()}
    assert first == dict(enumerate([None, *elements]))
    every = all_profiles(df).where("response_id = 0").orderBy("position").collect()
    assert [json.loads(r["profile_json"]) for r in every] == elements


def _history(spark, path):
    return sorted((r["seq"], r["insertion_timestamp"], r["nat"]) for r in store.read_history(spark, path).collect())


def test_interrupted_rewrite_is_finished(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="rewrite-")
    minutes = [0, 1, 1440, 2880]
    people = [golden(nat=n) for n in ("DE", "FR", "ES", "IT")]  # made-up versions of an invented person
    run_consumer_batch(spark, messages(spark, people, minutes=minutes), root, "a", TEST_KEY)
    out = output_at(root)
    before = _history(spark, out.history)
    other_day = f"{out.history}/ingest_date=2024-01-02"
    files = set(os.listdir(other_day))

    # The write fails after the old files of the first day are gone.
    write = store._write_history_partitions

    def fails(rows, path, mode="overwrite"):
        if mode == "overwrite":
            os.rename(f"{path}/ingest_date=2024-01-01", f"{root}/lost")
            raise OSError("stopped")
        write(rows, path, mode)

    again = messages(spark, [golden(nat="PL")], start_seq=9, minutes=[0])
    monkeypatch.setattr(store, "_write_history_partitions", fails)
    with pytest.raises(OSError):
        run_consumer_batch(spark, again, root, "b", TEST_KEY)
    monkeypatch.undo()
    assert len(_history(spark, out.history)) == 2
    run_consumer_batch(spark, again, root, "b", TEST_KEY)
    after = _history(spark, out.history)
    assert len(after) == 4 and after[:3] == before[1:] and after[3][::2] == (9, "PL")
    assert set(os.listdir(other_day)) == files


def test_reports_read_the_documents_of_the_consumer(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    # Made-up versions of an invented person; a time on the full second has no fraction as text.
    people = [golden(), golden(registered__date="2012-04-05T00:07:09.000Z", nat="FR")]
    out = run_consumer_batch(spark, messages(spark, people), root, "a", TEST_KEY)
    docs = store.read_analytics(spark, out.analytics)
    dates = reports.coerce_dates(spark, docs).collect()
    assert len({r["doc_id"] for r in dates}) == 2 and all(r["dob_date"] and r["registration_date"] for r in dates)
    months = {r[0] for r in reports.registrations_by_month(spark, docs).collect()}
    assert months == {"2012-03", "2012-04"}
    assert {r["nat"]: r["users"] for r in reports.users_by_nationality(spark, docs).collect()} == {"DE": 1, "FR": 1}
    charts = reports.dashboard_datasets(spark, docs).collect()
    assert all(r["x"] for r in charts) and len([r for r in charts if r["chart"] == "registration_vs_age"]) == 2
    for report in (reports.average_age, reports.top_email_domains, reports.age_by_gender, reports.write_aggregates):
        assert report(spark, docs).count()


def test_consumer_takes_any_stream_until_stopped(spark):
    root = tempfile.mkdtemp(prefix="live-")
    messages(spark, [golden()]).write.parquet(f"{root}/landed")  # made-up message
    stream = tables.stream_messages(spark, f"{root}/landed").where("seq >= 0")
    args = (spark, stream, f"{root}/out", f"{root}/progress", TEST_KEY)
    run = threading.Thread(target=run_consumer_stream, args=args, kwargs={"trigger": {"processingTime": "1 second"}, "state_partitions": 2})
    run.start()
    rows = lambda: store.read_analytics(spark, output_at(f"{root}/out").analytics).count()
    try:
        _wait(lambda: os.path.exists(f"{root}/progress/commits/0"))
        assert rows() == 1
        messages(spark, [golden()], start_seq=5).write.mode("append").parquet(f"{root}/landed")
        _wait(lambda: os.path.exists(f"{root}/progress/commits/1"))
        assert rows() == 2 and run.is_alive()
    finally:
        for query in spark.streams.active:
            query.stop()
        run.join(60)
    assert not run.is_alive()


def _wait(done, seconds=120):
    end = time.monotonic() + seconds
    while not done():
        assert time.monotonic() < end
        time.sleep(0.2)
