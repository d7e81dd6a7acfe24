"""The whole live feed: API responses to the topic, the topic to the stores, and a ledger of both.

Two streams are chained by the topic. The publisher takes responses as they land, notes what came of
each and publishes the profiles. The consumer stores or rejects them. Each has its own progress
store, so either can be stopped at any point and goes on where it was:

* a response counts once, however often it was saved (its id is kept in the publisher's state);
* notes are written per micro-batch and replaced if that is repeated;
* a message published again after a failure has the position of the first, and the consumer drops it.

The ledger joins the notes with the stores, so it can't say anything that they don't hold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions import derive
from profileflow.operators import responses as R
from profileflow.plans.consumer import output_at
from profileflow.session import require_utc
from profileflow.sinks import store
from profileflow.sources import tables
from profileflow.streaming.consumer import start_consumer_stream
from profileflow.streaming.progress import AVAILABLE_NOW, bind_output_to_checkpoint, finish, start
from profileflow.streaming.topic import Topic

NOTES = "response_id long, outcome string, load_id string"


def publish_batch(responses: DataFrame, topic: Topic, notes: str, batch: str) -> None:
    """Publish the first profile of each good response, and note for every one what came of it."""
    found = R.with_first_profile(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outcome = (
            F.when(~F.coalesce(F.col("status_code") == 200, F.lit(False)), "failed_fetch")
            .when(F.col("profile_json").isNull(), "no_profile")
            .otherwise("published")
        )
        store.write_load(found.select("response_id", outcome.alias("outcome")), notes, batch)
        sent = found.where("profile_json IS NOT NULL")
        topic.publish(
            sent.select("response_id", "requested_at", F.lit(None).cast("binary").alias("msg_key"), F.col("profile_json").cast("binary").alias("value"))
        )
    finally:
        found.unpersist()


def run_feed(
    spark: SparkSession,
    source: str | DataFrame,
    topic: Topic,
    root: str,
    key: bytes | None = None,
    as_of: dt.date = derive.DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    trigger: Mapping[str, Any] = AVAILABLE_NOW,
) -> None:
    """Take every response available from ``source`` through the topic to the stores at ``root``.

    ``source`` is a folder that responses land in, or a stream of them. Run it again with the same
    arguments to go on from there. With a trigger like ``{"processingTime": "1 minute"}`` both streams
    run side by side until one is stopped, which stops the other.
    """
    require_utc(spark)
    bind_output_to_checkpoint(spark, f"{root}/responses", f"{root}/_published")
    if isinstance(source, str):
        source = tables.stream_responses(spark, source, max_files_per_trigger)
    writer = (
        source.dropDuplicates(["response_id"])
        .writeStream.foreachBatch(lambda batch, number: publish_batch(batch, topic, f"{root}/responses", str(number)))
        .option("checkpointLocation", f"{root}/_published")
    )
    running = [start(writer, spark, state_partitions, trigger)]
    try:
        if trigger == AVAILABLE_NOW:
            finish(running.pop())
        consumer, _ = start_consumer_stream(
            spark, topic.messages(spark), root, f"{root}/_consumed", key, as_of,
            maintain_latest=False, state_partitions=state_partitions, trigger=trigger,
        )
        running.append(consumer)
        while len(running) == 2 and all(query.isActive for query in running):
            consumer.awaitTermination(1)
        if len(running) == 2:
            for query in running:
                query.stop()
        for query in running:
            finish(query)
    finally:
        for query in running:
            query.stop()


def response_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Where every response has ended: ``response_id``, ``outcome`` and ``insertion_timestamp``.

    The outcome is ``failed_fetch``, ``no_profile``, the reason a message was rejected for, or
    ``stored``. A message that the consumer hasn't taken yet is ``published``.
    """
    out = output_at(root)
    notes = spark.read.schema(NOTES).parquet(f"{root}/responses").drop("load_id")
    ended = store.read_or_empty(spark, out.analytics, store.ANALYTICS_STORE_SCHEMA).select("seq", F.lit("stored").alias("ended"), "insertion_timestamp")
    rejects = store.read_or_empty(spark, out.rejects, store.REJECT_STORE_SCHEMA).select("seq", F.col("reject_reason").alias("ended"))
    ended = ended.unionByName(rejects, allowMissingColumns=True).withColumnRenamed("seq", "response_id")
    return notes.join(ended, "response_id", "left").select("response_id", F.coalesce("ended", "outcome").alias("outcome"), "insertion_timestamp")
