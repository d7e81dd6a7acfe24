"""Running aggregates of accepted profiles, kept up to date while messages stream in.

Each is a streaming aggregation in complete mode: the topic positions seen and the
running totals live in the state store (one state row per group), and after every
micro-batch the whole current result replaces the saved one. Restarting from the
checkpoint continues the same totals, and a replayed batch recomputes, not adds to, them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions import derive
from profileflow.operators import profiles as P
from profileflow.operators.reports import rank_by_count
from profileflow.session import require_utc
from profileflow.sources import tables
from profileflow.streaming.consumer import deduplicated_messages
from profileflow.streaming.progress import run_to_completion

DEFAULT_AS_OF = derive.DEFAULT_AS_OF


def accepted_stream(
    spark: SparkSession,
    source_path: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Accepted messages (each topic position once) with their plaintext derived columns.

    Internal: the plaintext never leaves the aggregations built on it.
    """
    require_utc(spark)
    stream = deduplicated_messages(tables.stream_messages(spark, source_path, max_files_per_trigger))
    return P.accepted(P.plain_profiles(stream, as_of))


def nationality_counts(accepted: DataFrame) -> DataFrame:
    return accepted.where(F.col("nat").isNotNull()).groupBy("nat").agg(
        F.count("*").alias("users")
    )


def domain_counts(accepted: DataFrame) -> DataFrame:
    return accepted.where(F.col("email_domain").isNotNull()).groupBy("email_domain").agg(
        F.count("*").alias("messages")
    )


def age_totals(accepted: DataFrame) -> DataFrame:
    return accepted.agg(
        F.avg("age").alias("average_age"), F.count("*").alias("messages")
    )


def run_complete_aggregate(
    aggregate: DataFrame,
    out_path: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run ``aggregate`` to completion, saving the whole current result after each batch."""

    def save(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("overwrite").parquet(out_path)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(save)
        .option("checkpointLocation", checkpoint)
    )
    run_to_completion(writer, state_partitions=state_partitions, spark=aggregate.sparkSession)


def top_domains(k: int) -> Callable[[DataFrame], DataFrame]:
    """Keep the k domains with most messages, ranked, from a complete count table."""

    def finish(counts: DataFrame) -> DataFrame:
        return rank_by_count(counts, "email_domain", "messages", k)

    return finish
