"""Running aggregates and the streaming publisher survive restarts and replays."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from profileflow.operators import profiles as P
from profileflow.plans import producer
from profileflow.sources import tables
from profileflow.streaming import aggregates as A
from profileflow.streaming.publisher import run_publisher_stream


def _land_in_parts(df, key: str, parts: int, folder: str) -> list[str]:
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    out = []
    for i in range(parts):
        path = f"{folder}/part-{i}"
        df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step)).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _link_all(src: str, landing: str, tag: str) -> None:
    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            os.link(f"{src}/{name}", f"{landing}/{tag}-{name}")


def _forget_last_commit(ck: str, scratch: str) -> None:
    commits = sorted(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    os.rename(f"{ck}/commits/{commits[-1]}", f"{scratch}/forgotten")
    if os.path.exists(f"{ck}/commits/.{commits[-1]}.crc"):
        os.rename(f"{ck}/commits/.{commits[-1]}.crc", f"{scratch}/forgotten.crc")


def test_running_nationality_counts_restart_and_replay(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="agg-")
    msgs = tables.read_messages(spark, f"{sf001}/profile_messages.parquet")
    parts = _land_in_parts(msgs, "seq", 3, f"{scratch}/parts")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out, ck = f"{scratch}/result", f"{scratch}/ck"

    def run():
        accepted = A.accepted_stream(spark, landing, max_files_per_trigger=1)
        A.run_complete_aggregate(A.nationality_counts(accepted), out, ck)

    _link_all(parts[0], landing, "a")
    run()
    _link_all(parts[1], landing, "b")
    # Copies of earlier messages arrive again in a later file.
    _link_all(parts[0], landing, "again")
    run()
    _link_all(parts[2], landing, "c")
    run()
    _forget_last_commit(ck, scratch)
    run()
    got = {r.nat: r.users for r in spark.read.parquet(out).collect()}
    plain = P.accepted(P.plain_profiles(msgs)).select("seq", "nat").dropDuplicates(["seq"])
    want = {r.nat: r["count"] for r in plain.where(F.col("nat").isNotNull()).groupBy("nat").count().collect()}
    assert got == want


def test_streaming_publisher_publishes_each_reply_once(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="pub-")
    replies = tables.read_responses(spark, f"{sf001}/api_responses.parquet")
    parts = _land_in_parts(replies, "response_id", 2, f"{scratch}/parts")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out, ck = f"{scratch}/messages", f"{scratch}/ck"
    _link_all(parts[0], landing, "a")
    run_publisher_stream(spark, landing, out, ck, max_files_per_trigger=1)
    _link_all(parts[1], landing, "b")
    run_publisher_stream(spark, landing, out, ck, max_files_per_trigger=1)
    published = Counter(r.response_id for r in spark.read.parquet(out).collect())
    expected = {r.response_id for r in producer.unwrap_envelope(spark, sf001).collect()}
    assert set(published) == expected
    assert max(published.values()) == 1
