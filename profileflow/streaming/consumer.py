"""The consumer job as a Structured Streaming query.

    landed topic (files)  ->  dropDuplicates(seq)  ->  foreachBatch: curate + fan out

* **Exactly once.** Progress (which files were read) and the set of topic positions
  already seen live in the query's checkpoint. Redelivered copies of a message are dropped
  by the streaming de-duplication however far apart they arrive; every store write is
  idempotent for its micro-batch id, so a batch replayed after a failure replaces, and
  never repeats, what it wrote.
* **One read, every store.** Each micro-batch is curated once and persisted, then written
  to history (upsert), analytics, rejects and the logs, history first.
* **One progress store per output.** The output root records the checkpoint it belongs
  to; starting it with another checkpoint is refused, because a new checkpoint restarts
  batch numbering at 0 and would overwrite earlier loads.

For a live topic, pass the stream of :func:`profileflow.sources.connectors.kafka_messages`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profileflow.functions import derive
from profileflow.operators import profiles as P
from profileflow.plans.consumer import ConsumerOutput, output_at, write_curated
from profileflow.session import require_utc, resolve_key
from profileflow.sources import tables
from profileflow.streaming.progress import AVAILABLE_NOW, bind_output_to_checkpoint, finish, settings, start

DEFAULT_AS_OF = derive.DEFAULT_AS_OF


# Name of the per-batch metrics (distinct messages received) in the query's progress events.
INGEST_METRICS = "ingest"

# A stream fixes its partitions to those of its state, which are few and don't grow with the input.
# The stores are written as in a batch job: in partitions that are small enough to sort in memory.
PLANNING = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")


def deduplicated_messages(stream: DataFrame) -> DataFrame:
    """Each topic position once; the seen positions are kept in the state store."""
    return stream.dropDuplicates(["seq"])


def start_consumer_stream(
    spark: SparkSession,
    source: str | DataFrame,
    out_root: str,
    checkpoint: str,
    key: bytes | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    maintain_latest: bool = True,
    state_partitions: int | None = None,
    trigger: Mapping[str, Any] = AVAILABLE_NOW,
) -> tuple[StreamingQuery, ConsumerOutput]:
    """Start processing the messages of ``source``.

    ``source`` is a folder that message files land in, or any stream with the message columns,
    such as :func:`profileflow.sources.connectors.kafka_messages`; ``max_files_per_trigger``
    is for folders only. Run it again (same ``out_root`` and ``checkpoint``) to take only what
    arrived since. With a trigger like ``{"processingTime": "1 minute"}`` it goes on until the
    query is stopped.
    """
    require_utc(spark)
    k = resolve_key(spark, key)
    bind_output_to_checkpoint(spark, out_root, checkpoint)
    out = output_at(out_root)

    planning = {name: spark.conf.get(name) for name in PLANNING}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        with settings(batch.sparkSession, planning):
            curated = P.curated_profiles(batch, k, as_of)
            write_curated(spark, curated, out, str(batch_id), maintain_latest=maintain_latest)

    if isinstance(source, str):
        source = tables.stream_messages(spark, source, max_files_per_trigger)
    stream = deduplicated_messages(source).observe(INGEST_METRICS, F.count(F.lit(1)).alias("received"))
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return start(writer, spark, state_partitions, trigger), out


def run_consumer_stream(*args: Any, **settings: Any) -> ConsumerOutput:
    """Process every available message and stop; takes what :func:`start_consumer_stream` takes."""
    query, out = start_consumer_stream(*args, **settings)
    finish(query)
    return out
