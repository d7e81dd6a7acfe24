"""The whole feed from landed responses to both stores, stopped and restarted in many ways."""

from __future__ import annotations

import json
import tempfile

import pytest
from example_key import TEST_KEY
from profiles import BASE_TIME, golden, without
from pyspark.sql import functions as F

from profileflow.plans.consumer import output_at
from profileflow.schemas import RESPONSE_SCHEMA
from profileflow.sinks import store
from profileflow.streaming import feed
from profileflow.streaming.feed import response_ledger, run_feed
from profileflow.streaming.topic import FolderTopic, from_records, to_records


def replies():
    """Made-up replies of the API, and where each has to end."""
    body = lambda *profiles: json.dumps({"results": list(profiles)})
    kinds = [
        (200, body(golden()), "stored"),
        (200, body(golden(email="b@example.com"), golden(email="c@example.com")), "stored"),
        (503, None, "failed_fetch"),
        (404, body(golden()), "failed_fetch"),
        (200, None, "no_profile"),
        (200, body(), "no_profile"),
        (200, body(golden())[:-9], "no_profile"),
        (200, body(None), "malformed_json"),
        (200, body(without("phone")), "missing_contact"),
        (200, body(golden(dob__date="junk")), "bad_dob"),
    ]
    return [(i, BASE_TIME, *kinds[i % len(kinds)]) for i in range(30)]


class StopsOnce(FolderTopic):
    """A topic whose connection breaks after a batch has arrived, the first time."""

    broken = False

    def publish(self, messages):
        super().publish(messages)
        if not self.broken:
            self.broken = True
            raise ConnectionError("stopped")


def test_feed_keeps_its_ledger_through_restarts(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="feed-")
    rows, topic = replies(), StopsOnce(f"{root}/topic", 1)
    land = lambda some: spark.createDataFrame([r[:4] for r in some], RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landed")
    run = lambda: run_feed(spark, f"{root}/landed", topic, f"{root}/out", TEST_KEY, max_files_per_trigger=1, state_partitions=2)
    land(rows[:12])
    with pytest.raises(Exception, match="stopped"):
        run()
    ledger = lambda: {r["response_id"]: r["outcome"] for r in response_ledger(spark, f"{root}/out").collect()}
    assert {ledger()[i] for i, *_, outcome in rows[:12] if outcome == "stored"} == {"published"}
    # The consumer stops before its first batch; then more responses land, old ones among them.
    with monkeypatch.context() as m:
        m.setattr(feed, "start_consumer_stream", lambda *a, **k: (_ for _ in ()).throw(OSError("no consumer")))
        with pytest.raises(OSError):
            run()
    land(rows[5:20])
    run()
    land(rows[20:] + rows[:3])
    run()
    run()
    assert ledger() == {i: outcome for i, *_, outcome in rows}
    out = output_at(f"{root}/out")
    stored = [i for i, *_, outcome in rows if outcome == "stored"]
    assert sorted(r["seq"] for r in store.read_analytics(spark, out.analytics).collect()) == stored
    assert response_ledger(spark, f"{root}/out").where("insertion_timestamp IS NOT NULL").count() == len(stored)
    # All versions of one user were fetched at the same time; the last one has the key.
    assert {r["seq"] for r in store.read_history(spark, out.history).collect()} == set(stored[-2:])


def test_records_keep_messages(spark):
    sent = spark.createDataFrame([(7, BASE_TIME, None, b"{}"), (8, BASE_TIME, b"k", None)], "response_id long, requested_at timestamp, msg_key binary, value binary")
    back = from_records(to_records(sent)).drop("kafka_partition")
    assert back.exceptAll(sent.toDF(*back.columns)).count() == 0 == back.where(F.col("seq").isNull()).count()
