"""Streaming queries over the landed tables, each run until the available input is drained.

The landed table is read as a file stream with the declared schema; progress lives in a
checkpoint below the query's output folder, so running the same call on a grown input
would only take what is new. Results are read back from the written tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions import derive
from profileflow.plans.consumer import ConsumerOutput, counts_of
from profileflow.schemas import HISTORY_COLUMNS, MESSAGE_COLUMNS, REJECT_COLUMNS
from profileflow.session import fresh_output_dir, resolve_key
from profileflow.sinks import store
from profileflow.sources import tables
from profileflow.streaming import aggregates as A
from profileflow.streaming.consumer import deduplicated_messages, run_consumer_stream
from profileflow.streaming.feed import response_ledger, run_feed
from profileflow.streaming.gaps import QUIET_SECONDS, read_gaps, run_gap_stream
from profileflow.streaming.progress import run_to_completion
from profileflow.streaming.publisher import run_publisher_stream
from profileflow.streaming.topic import FolderTopic

DEFAULT_AS_OF = derive.DEFAULT_AS_OF

# By input folder and settings: the state of the input that the stream has taken, and its output.
_RUNS: dict[tuple, tuple[tuple, ConsumerOutput]] = {}


def _state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream: one per core the cluster offers."""
    return spark.sparkContext.defaultParallelism


def consumer_stream_output(
    spark: SparkSession, tables_dir: str, key: bytes | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> ConsumerOutput:
    """Outputs of the streaming consumer over the landed topic.

    When files have landed since the last call, the stream goes on from its checkpoint.
    """
    k = resolve_key(spark, key)
    ident = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), k, as_of)
    path = tables.table_path(tables_dir, tables.MESSAGES)
    state = tables.table_state(spark, path)
    if ident not in _RUNS or _RUNS[ident][0] != state:
        root = _RUNS[ident][1].root if ident in _RUNS else fresh_output_dir(spark, "consumer-stream")
        out = run_consumer_stream(
            spark,
            path,
            root,
            f"{root}/_checkpoint",
            k,
            as_of,
            state_partitions=_state_partitions(spark),
        )
        _RUNS[ident] = state, out
    return _RUNS[ident][1]


def source_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic read as a stream (declared schema) into a folder, each seq once."""
    root = fresh_output_dir(spark, "source")
    stream = deduplicated_messages(
        tables.stream_messages(spark, tables.table_path(tables_dir, tables.MESSAGES))
    )
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/messages")
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    run_to_completion(writer, state_partitions=_state_partitions(spark), spark=spark)
    return tables.read_messages(spark, f"{root}/messages").select(*MESSAGE_COLUMNS)


def stream_curate_profiles(
    spark: SparkSession, tables_dir: str, key: bytes | None = None
) -> DataFrame:
    """History written by the streaming consumer."""
    out = consumer_stream_output(spark, tables_dir, key)
    return store.read_history(spark, out.history).select(*HISTORY_COLUMNS)


def stream_quarantine_rejects(
    spark: SparkSession, tables_dir: str, key: bytes | None = None
) -> DataFrame:
    """Rejected messages set aside by the streaming consumer, each once, no payload."""
    out = consumer_stream_output(spark, tables_dir, key)
    return store.read_rejects(spark, out.rejects).select(*REJECT_COLUMNS)


def stream_ingest_counts(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Received, accepted, rejected and history rows after the stream drained."""
    return counts_of(spark, consumer_stream_output(spark, tables_dir, key))


def stream_latest_profile(
    spark: SparkSession, tables_dir: str, key: bytes | None = None
) -> DataFrame:
    """The newest version of each user, kept in place by the streaming consumer."""
    out = consumer_stream_output(spark, tables_dir, key)
    return store.read_latest(spark, out.latest).select(*HISTORY_COLUMNS)


def _aggregate_stream(spark: SparkSession, tables_dir: str, build, finish=None) -> DataFrame:
    root = fresh_output_dir(spark, "running")
    accepted = A.accepted_stream(spark, tables.table_path(tables_dir, tables.MESSAGES))
    A.run_complete_aggregate(
        build(accepted), f"{root}/result", f"{root}/_checkpoint", finish, _state_partitions(spark)
    )
    return spark.read.parquet(f"{root}/result")


def stream_nationality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of accepted messages per nationality."""
    return _aggregate_stream(spark, tables_dir, A.nationality_counts)


def stream_top_email_domains(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Running top-k email domains of accepted messages."""
    return _aggregate_stream(spark, tables_dir, A.domain_counts, A.top_domains(k))


def stream_average_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean age of accepted messages."""
    return _aggregate_stream(spark, tables_dir, A.age_totals)


def stream_publish_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages published by the streaming producer, one per qualifying reply."""
    root = fresh_output_dir(spark, "publish-stream")
    run_publisher_stream(
        spark,
        tables.table_path(tables_dir, tables.RESPONSES),
        f"{root}/messages",
        f"{root}/_checkpoint",
        state_partitions=_state_partitions(spark),
    )
    return spark.read.parquet(f"{root}/messages").select(
        "response_id", "requested_at", "msg_key", F.col("value")
    )


def stream_feed_gaps(spark: SparkSession, tables_dir: str, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Stretches of over an hour in which a partition of the topic received nothing."""
    root = fresh_output_dir(spark, "feed-gaps")
    run_gap_stream(spark, tables.table_path(tables_dir, tables.MESSAGES), root, f"{root}/_checkpoint", quiet_seconds)
    return read_gaps(spark, root)


def stream_feed_to_stores(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Publish fetched profiles, consume them into the stores, and tell where every response ended."""
    root = fresh_output_dir(spark, "feed")
    responses = tables.table_path(tables_dir, tables.RESPONSES)
    run_feed(spark, responses, FolderTopic(f"{root}/topic"), root, key, state_partitions=_state_partitions(spark))
    return response_ledger(spark, root)
