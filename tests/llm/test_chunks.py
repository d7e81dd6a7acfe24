"""Chunks stay cheap as a corpus grows: few files, and work by items rather than by buckets."""

from __future__ import annotations

import numpy as np
import pytest

from made_up import documents, frame
from profileflow.llm import chunks as module
from profileflow.llm.chunks import Chunks, questions
from profileflow.llm.passages import remove_repeats


@pytest.mark.parametrize("buckets", [1, 2, 7, 1000, 1 << 30])
def test_every_item_goes_to_the_bucket_of_its_range(buckets):
    hashes = np.sort(np.random.default_rng(5).integers(0, 1 << 64, 500, np.uint64))
    hashes[0], hashes[-1] = 0, (1 << 64) - 1
    (batch,) = questions(7, buckets, hashes, np.arange(500), first=3)
    rows = batch.to_pylist()
    own = [row["bucket"] - 3 for row in rows]
    assert own == sorted(set(own)) and min(own) >= 0 and max(own) < buckets
    assert b"".join(row["hashes"] for row in rows) == hashes.tobytes()
    assert b"".join(row["more_0"] for row in rows) == np.arange(500).tobytes()
    width = -(-(1 << 64) // buckets)
    for row in rows:
        assert {int(h) // width for h in np.frombuffer(row["hashes"], np.uint64)} == {row["bucket"] - 3}


def test_no_items_ask_nothing():
    (batch,) = questions(7, 5, np.zeros(0, np.uint64))
    assert batch.num_rows == 0


def test_files_follow_buckets_and_no_table_stays(spark):
    before = {t.name for t in spark.catalog.listTables()}
    chunks = Chunks(frame(spark).repartition(6), "text", "doc_id", size=500)
    assert chunks.table.count() > 40
    assert len(chunks.table.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {t.name for t in spark.catalog.listTables()} == before
    joined = chunks.table.join(chunks.table.select("chunk").distinct().hint("shuffle_hash"), "chunk")
    assert "hashpartitioning(chunk" not in joined._jdf.queryExecution().executedPlan().toString()


def test_many_small_chunks_give_the_same_result(spark, monkeypatch):
    docs = frame(spark, documents(4))
    rows = lambda: sorted(map(tuple, remove_repeats(docs, k=20, digest_only=True).collect()))
    whole = rows()
    monkeypatch.setattr(module, "CHUNKS_PER_BUCKET", 1)
    monkeypatch.setattr(Chunks.__init__, "__defaults__", (700,))
    assert rows() == whole
