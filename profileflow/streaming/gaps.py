"""Silence in the live feed: where a topic partition received nothing for too long.

What has to be remembered of all messages so far are the stretches in which they kept coming. That
table is tiny, since a new stretch begins only after a gap. Each micro-batch merges its own
stretches into it, so a message that comes late corrects gaps found before it. Merging the same
messages again changes nothing, and so neither do redelivered copies or a batch that is repeated
after a failure.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators.stretches import as_stretches, gaps_between, merge_stretches
from profileflow.session import require_store_settings, require_utc
from profileflow.sources import tables
from profileflow.streaming.progress import AVAILABLE_NOW, bind_output_to_checkpoint, run_to_completion

QUIET_SECONDS = 3600
STRETCHES = "kafka_partition int, first timestamp, last timestamp, batch long, slot int"
# Micro-batches whose result is kept; the oldest makes room for the next.
SLOTS = 4


def feed_gaps(messages: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """All gaps in a table of messages, without a stream."""
    return gaps_between(merge_stretches(as_stretches(messages, quiet_seconds), quiet_seconds))


def read_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The gaps known by now to the stream that writes to ``root``."""
    return gaps_between(_stretches_before(spark, root, None))


def _stretches_before(spark: SparkSession, root: str, batch: int | None) -> DataFrame:
    """Stretches as the newest micro-batch, or the newest before ``batch``, has left them."""
    known = spark.read.schema(STRETCHES).option("ignoreMissingFiles", "true").parquet(f"{root}/stretches")
    if batch is not None:
        known = known.where(f"batch < {batch}")
    newest = known.selectExpr("max(batch) AS batch")
    return known.join(newest, "batch", "left_semi").drop("batch", "slot")


def run_gap_stream(
    spark: SparkSession,
    source: str | DataFrame,
    root: str,
    checkpoint: str,
    quiet_seconds: int = QUIET_SECONDS,
    max_files_per_trigger: int | None = None,
    trigger: Mapping[str, Any] = AVAILABLE_NOW,
) -> None:
    """Take every message available from ``source`` and bring the gaps at ``root`` up to date.

    Run it again with the same folders to go on from there; :func:`read_gaps` can be called at any
    time. ``quiet_seconds`` is the longest silence that is no gap, and must stay the same.
    """
    require_utc(spark)
    require_store_settings(spark)
    bind_output_to_checkpoint(spark, root, checkpoint)

    def each_batch(batch: DataFrame, number: int) -> None:
        found = as_stretches(batch, quiet_seconds)
        if number:
            found = found.unionByName(_stretches_before(batch.sparkSession, root, number))
        # One row per gap of each partition.
        merged = merge_stretches(found, quiet_seconds).withColumn("batch", F.lit(number).cast("long")).coalesce(1)
        merged.write.mode("overwrite").parquet(f"{root}/stretches/slot={number % SLOTS}")

    if isinstance(source, str):
        source = tables.stream_messages(spark, source, max_files_per_trigger)
    writer = source.select("kafka_partition", "arrival_ts").writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    run_to_completion(writer, spark=spark, trigger=trigger)
