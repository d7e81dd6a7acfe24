"""Streams equal batch, however the input is split, stopped, restarted or replayed."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from example_key import TEST_KEY
from profiles import golden, messages
from pyspark.sql import functions as F

from profileflow.operators import history as H
from profileflow.plans.consumer import run_consumer_batch
from profileflow.schemas import HISTORY_COLUMNS
from profileflow.sinks import store
from profileflow.sources import tables
from profileflow.streaming import consumer
from profileflow.streaming.consumer import run_consumer_stream
from profileflow.streaming.progress import bind_output_to_checkpoint


def _split(spark, sf_dir: str, parts: int, folder: str) -> list[str]:
    """Write the messages in seq order as numbered files, copies repeated in a later file."""
    msgs = tables.read_messages(spark, f"{sf_dir}/profile_messages.parquet")
    lo, hi = msgs.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = msgs.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        if i == parts - 1:
            part = part.unionByName(msgs.where(F.col("seq") < lo + step))
        path = f"{folder}/part-{i:03d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _files(path: str) -> list[str]:
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))


def _table(spark, path, reader):
    return Counter(map(tuple, reader(spark, path).drop("load_id").collect()))


def test_stream_with_restart_and_replay_equals_batch(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    parts = _split(spark, sf001, 4, f"{scratch}/parts")
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def land(i):
        for j, f in enumerate(_files(parts[i])):
            os.link(f, f"{landing}/m-{i:03d}-{j}.parquet")

    out_root, ck = f"{scratch}/out", f"{scratch}/ck"
    land(0)
    land(1)
    run_consumer_stream(spark, landing, out_root, ck, TEST_KEY, max_files_per_trigger=1)
    land(2)
    land(3)
    run_consumer_stream(spark, landing, out_root, ck, TEST_KEY, max_files_per_trigger=1)
    # Forget the last commit: the next start replays that micro-batch.
    commits = sorted(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    os.rename(f"{ck}/commits/{commits[-1]}", f"{scratch}/forgotten-commit")
    crc = f"{ck}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.rename(crc, f"{scratch}/forgotten-commit.crc")
    run_consumer_stream(spark, landing, out_root, ck, TEST_KEY, max_files_per_trigger=1)

    batch = run_consumer_batch(
        spark, tables.read_messages(spark, f"{sf001}/profile_messages.parquet"), f"{scratch}/batch", "all", TEST_KEY
    )
    stream_out = f"{out_root}"
    assert _table(spark, f"{stream_out}/history", store.read_history) == _table(
        spark, batch.history, store.read_history
    )
    assert _table(spark, f"{stream_out}/analytics", store.read_analytics) == _table(
        spark, batch.analytics, store.read_analytics
    )
    assert _table(spark, f"{stream_out}/rejects", store.read_rejects) == _table(
        spark, batch.rejects, store.read_rejects
    )
    latest = Counter(
        map(tuple, store.read_latest(spark, f"{stream_out}/latest").select(*HISTORY_COLUMNS, "seq").collect())
    )
    newest = H.newest_versions(store.read_history(spark, batch.history), 1)
    assert latest == Counter(map(tuple, newest.select(*HISTORY_COLUMNS, "seq").collect()))


def test_stores_are_not_written_in_the_few_partitions_of_the_state(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="partitions-")
    for seq in (0, 5):
        # Made-up messages of invented people.
        messages(spark, [golden()], start_seq=seq).coalesce(1).write.mode("append").parquet(f"{root}/landed")
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    used = []

    def write(_, curated, *args, **kwargs):
        used.append([curated.sparkSession.conf.get(name) for name in names])
        curated.count()  # a batch has to be read for its state to be kept

    monkeypatch.setattr(consumer, "write_curated", write)
    run_consumer_stream(
        spark, f"{root}/landed", f"{root}/out", f"{root}/ck", TEST_KEY, max_files_per_trigger=1, state_partitions=2
    )
    assert used == [[spark.conf.get(name) for name in names]] * 2
    for batch in ("0", "1"):
        with open(f"{root}/ck/offsets/{batch}") as noted:
            assert '"spark.sql.shuffle.partitions":"2"' in noted.read()


def test_output_is_tied_to_one_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="bind-")
    bind_output_to_checkpoint(spark, f"{root}/out", f"{root}/ck-a")
    bind_output_to_checkpoint(spark, f"{root}/out", f"{root}/ck-a")
    with pytest.raises(ValueError):
        bind_output_to_checkpoint(spark, f"{root}/out", f"{root}/ck-b")
