"""The producer as a stream: publish the first profile of each good API reply as it lands.

The file sink of Structured Streaming commits each micro-batch's files in its own log,
together with the source progress, so after a restart nothing is published twice.
Replies saved twice are dropped by streaming de-duplication on ``response_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators import responses as R
from profileflow.session import require_utc
from profileflow.sources import tables
from profileflow.streaming.progress import run_to_completion


def published_stream(replies: DataFrame) -> DataFrame:
    """Keyless messages carrying the first profile of each successful reply."""
    first = R.first_profiles(replies.dropDuplicates(["response_id"]))
    return first.select(
        "response_id",
        "requested_at",
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("profile_json").cast("binary").alias("value"),
    )


def run_publisher_stream(
    spark: SparkSession,
    source_path: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Publish every reply available under ``source_path`` to the folder ``out_path``."""
    require_utc(spark)
    replies = tables.stream_responses(spark, source_path, max_files_per_trigger)
    writer = (
        published_stream(replies)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_to_completion(writer, state_partitions=state_partitions, spark=spark)
