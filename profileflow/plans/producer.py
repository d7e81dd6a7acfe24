"""The producer side: landed API replies to profile messages, and a history backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions import derive
from profileflow.operators import profiles as P
from profileflow.operators import responses as R
from profileflow.operators.history import resolve_keys
from profileflow.operators.numbering import number_rows
from profileflow.schemas import HISTORY_COLUMNS
from profileflow.session import fresh_output_dir, require_utc, resolve_key
from profileflow.sinks import store
from profileflow.sources import tables

DEFAULT_AS_OF = derive.DEFAULT_AS_OF


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    require_utc(spark)
    return tables.responses_in(spark, tables_dir)


def filter_ok_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful (status 200) replies with their columns unchanged, copies removed."""
    return R.ok_responses(_responses(spark, tables_dir))


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches per status code, how many carried profiles, and how many profiles."""
    return R.outcome_counts(_responses(spark, tables_dir))


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first profile (as JSON text) of each successful reply that carries one."""
    return R.first_profiles(_responses(spark, tables_dir))


def unwrap_all_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile (as JSON text) of every successful reply, with its position."""
    return R.all_profiles(_responses(spark, tables_dir)).select(
        "response_id", "position", "requested_at", "profile_json"
    )


def publish_profiles(
    spark: SparkSession, tables_dir: str, out_path: str | None = None
) -> DataFrame:
    """Serialise every unwrapped profile under the fixed schema as a keyless message.

    The messages are written to a folder (the landed form of the topic) and read back.
    """
    path = out_path or fresh_output_dir(spark, "published")
    msgs = R.all_profiles(_responses(spark, tables_dir)).select(
        "response_id",
        "position",
        F.lit(None).cast("binary").alias("msg_key"),
        R.profile_message_value(F.col("profile_json")).alias("value"),
    )
    msgs.write.mode("overwrite").parquet(path)
    return spark.read.schema(msgs.schema).parquet(path)


def fetched_messages(responses: DataFrame) -> DataFrame:
    """One message per successful reply carrying profiles: its first profile, as given.

    Messages are numbered 0, 1, 2 ... in order of fetch time, then response id.
    """
    first = R.first_profiles(responses)
    numbered = number_rows(
        first, [F.col("requested_at").asc(), F.col("response_id").asc()], name="seq", start=0
    )
    return numbered.select(
        "seq",
        "response_id",
        "requested_at",
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("profile_json").cast("binary").alias("value"),
    )


def publish_fetched_profiles(
    spark: SparkSession, tables_dir: str, out_path: str | None = None
) -> DataFrame:
    """The producer job: first profile of each good reply, published once to a folder."""
    path = out_path or fresh_output_dir(spark, "fetched")
    msgs = fetched_messages(_responses(spark, tables_dir))
    msgs.write.mode("overwrite").parquet(path)
    return spark.read.schema(msgs.schema).parquet(path)


def backfill_profiles(responses: DataFrame) -> DataFrame:
    """Every profile held in successful replies, shaped as profile messages.

    ``seq`` is the pair (response_id, position) and orders profiles by it, so the later one wins
    a repeated history key; ``arrival_ts`` is the fetch time.
    """
    profiles = R.all_profiles(responses)
    return profiles.select(
        F.struct("response_id", "position").alias("seq"),
        "response_id",
        "position",
        F.col("requested_at").alias("arrival_ts"),
        F.col("profile_json").cast("binary").alias("value"),
    )


def backfill_from_responses(
    spark: SparkSession,
    tables_dir: str,
    key: bytes | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    out_root: str | None = None,
) -> DataFrame:
    """Load every profile of the landed replies into a history table, as the consumer would.

    Profiles failing the contact or birth-date rules (or not being objects) are counted by
    reason in a ``backfill_rejects`` table beside the history; only accepted ones are stored.
    """
    require_utc(spark)
    k = resolve_key(spark, key)
    root = out_root or fresh_output_dir(spark, "backfill")
    curated = P.curated_profiles(backfill_profiles(_responses(spark, tables_dir)), k, as_of)
    # Only profiles of different replies are left to compare, so the stored order is the reply's.
    newest = resolve_keys(P.history_rows(curated)).withColumn("seq", F.col("seq.response_id"))
    store.upsert_history(spark, f"{root}/history", newest)
    (
        curated.where(F.col("reject_reason").isNotNull())
        .select("seq", "reject_reason")
        .dropDuplicates(["seq"])
        .groupBy("reject_reason")
        .agg(F.count("*").alias("profiles"))
        .write.mode("overwrite")
        .parquet(f"{root}/backfill_rejects")
    )
    return store.read_history(spark, f"{root}/history").select(*HISTORY_COLUMNS)
