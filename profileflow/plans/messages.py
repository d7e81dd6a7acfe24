"""Per-message queries over the landed profile topic.

Each function takes a session and the folder holding the tables, and returns a lazy
DataFrame. They share one narrow pass (:mod:`profileflow.operators.profiles`) and remove
redelivered copies last, on the few columns each result needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions import derive, timestamps
from profileflow.operators import profiles as P
from profileflow.operators.drift import departures
from profileflow.operators.numbering import with_previous
from profileflow.operators.reports import rank_by_count
from profileflow.schemas import PROFILE_SCHEMA
from profileflow.session import require_utc, resolve_key
from profileflow.sources import tables

DEFAULT_AS_OF = derive.DEFAULT_AS_OF


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    require_utc(spark)
    return tables.messages_in(spark, tables_dir)


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic position; redelivered copies (same seq) appear once, resends stay."""
    return P.dedupe_by_seq(_messages(spark, tables_dir))


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload text per message, NULL when the bytes are NULL or not valid UTF-8."""
    df = P.decoded(_messages(spark, tables_dir)).select("seq", "value_text", "valid_utf8")
    return P.dedupe_by_seq(df)


def reject_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message with the first reject reason that applies (NULL = accepted)."""
    return P.classified(P.parsed(_messages(spark, tables_dir)))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages only: seq, arrival_ts and reason, never the payload."""
    return P.rejects(P.parsed(_messages(spark, tables_dir)))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct rejected messages per reason."""
    rej = quarantine_rejects(spark, tables_dir)
    return rej.groupBy("reject_reason").agg(F.count("*").alias("messages"))


def flatten_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat column per profile leaf, for every message holding a JSON object.

    Internal: holds plaintext personal data.
    """
    objects = P.parsed_objects(_messages(spark, tables_dir), PROFILE_SCHEMA)
    return P.dedupe_by_seq(P.flatten(objects))


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parsed_objects(_messages(spark, tables_dir))


def _accepted_plain(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return P.accepted(P.plain_profiles(_messages(spark, tables_dir), as_of))


def parse_dob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth time text and the UTC instant it names (NULL when not exact ISO millis)."""
    df = _objects(spark, tables_dir).select(
        "seq", F.col("dob.date").alias("dob_text"), "dob_date"
    )
    return P.dedupe_by_seq(df)


def parse_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration time text and its UTC instant; a bad value gives NULL, the row stays."""
    df = _objects(spark, tables_dir).select(
        "seq",
        F.col("registered.date").alias("registered_text"),
        timestamps.parse_iso_millis(F.col("registered.date")).alias("registration_date"),
    )
    return P.dedupe_by_seq(df)


def dob_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day, hour and minute of birth as unpadded text, per accepted message."""
    df = _accepted_plain(spark, tables_dir, DEFAULT_AS_OF).select(
        "seq", "dob_date", "dob_year", "dob_month", "dob_day", "dob_hours", "dob_minutes"
    )
    return P.dedupe_by_seq(df)


def derive_age(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age as the analytics store computes it: as-of year minus birth year."""
    df = _accepted_plain(spark, tables_dir, as_of).select("seq", "age")
    return P.dedupe_by_seq(df)


def validate_age(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stated age next to completed years since birth, flagged, nothing dropped."""
    df = P.accepted(P.parsed(_messages(spark, tables_dir), PROFILE_SCHEMA)).select(
        "seq",
        F.col("dob.age").alias("stated_age"),
        derive.completed_years(F.col("dob_date"), as_of).alias("computed_age"),
    )
    df = df.withColumn("age_matches", F.col("stated_age") == F.col("computed_age"))
    return P.dedupe_by_seq(df)


def age_validation_report(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """How many messages have each difference between stated and computed age."""
    v = validate_age(spark, tables_dir, as_of).where(
        F.col("stated_age").isNotNull() & F.col("computed_age").isNotNull()
    )
    return v.groupBy((F.col("stated_age") - F.col("computed_age")).alias("age_diff")).agg(
        F.count("*").alias("messages")
    )


def stamp_insertion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insertion time both stores use: arrival time cut to the millisecond."""
    df = _messages(spark, tables_dir).select(
        "seq", timestamps.insertion_time(F.col("arrival_ts")).alias("insertion_timestamp")
    )
    return P.dedupe_by_seq(df)


def email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased email domain of every message holding a JSON object."""
    df = _objects(spark, tables_dir).select(
        "seq", derive.email_domain(F.col("email")).alias("email_domain")
    )
    return P.dedupe_by_seq(df)


def complete_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plaintext display name (first and last) of every message holding a JSON object."""
    df = _objects(spark, tables_dir).select(
        "seq", derive.complete_name(F.col("name.first"), F.col("name.last")).alias("complete_name")
    )
    return P.dedupe_by_seq(df)


def complete_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plaintext address line of every message holding a JSON object."""
    loc = "location"
    df = _objects(spark, tables_dir).select(
        "seq",
        derive.complete_address(
            F.col(f"{loc}.street.number"),
            F.col(f"{loc}.street.name"),
            F.col(f"{loc}.city"),
            F.col(f"{loc}.state"),
            F.col(f"{loc}.country"),
            F.col(f"{loc}.postcode"),
        ).alias("complete_address"),
    )
    return P.dedupe_by_seq(df)


def encrypt_pii(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The five personal fields of each accepted message, encrypted deterministically."""
    k = resolve_key(spark, key)
    cur = P.accepted(P.curated_profiles(_messages(spark, tables_dir), k))
    df = cur.select("seq", "email", "phone", "cell", "complete_name", "complete_address")
    return P.dedupe_by_seq(df)


def reencrypt_pii(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Name and address encrypted a second time, for stores that hold them doubly encrypted."""
    k = resolve_key(spark, key)
    once = encrypt_pii(spark, tables_dir, k).select("seq", "complete_name", "complete_address")
    return P.encrypt_fields(once, k, ["complete_name", "complete_address"])


def minimise_history(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Each accepted message reduced to the 19 history fields (five encrypted)."""
    k = resolve_key(spark, key)
    return P.minimised_history(P.curated_profiles(_messages(spark, tables_dir), k))


def minimise_analytics(
    spark: SparkSession,
    tables_dir: str,
    key: bytes | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Each accepted message as a reduced analytics document (no email, phone or cell)."""
    k = resolve_key(spark, key)
    return P.analytics_rows(P.curated_profiles(_messages(spark, tables_dir), k, as_of))


def nationality_ranking(messages: DataFrame) -> DataFrame:
    """Accepted messages per non-NULL nationality, ranked by count then nationality."""
    accepted = P.accepted(P.plain_profiles(messages)).select("seq", "nat")
    counts = (
        P.dedupe_by_seq(accepted)
        .where(F.col("nat").isNotNull())
        .groupBy("nat")
        .agg(F.count("*").alias("users"))
    )
    return rank_by_count(counts, "nat", "users")


def ingest_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: messages received, accepted, and rejected by reason.

    A monitoring view of the feed: a jump in one reason points at a broken producer.
    """
    classified = P.classified(P.parsed(_messages(spark, tables_dir)))
    reason = F.col("reject_reason")
    return classified.groupBy(F.to_date("arrival_ts").alias("day")).agg(
        F.count("*").alias("received"),
        F.count_if(reason.isNull()).alias("accepted"),
        *[F.count_if(reason == r).alias(r) for r in ("bad_payload", "malformed_json", "missing_contact", "bad_dob")],
    )


def parse_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested profile struct of every message holding a JSON object.

    Internal: holds plaintext personal data.
    """
    objects = P.parsed_objects(_messages(spark, tables_dir), PROFILE_SCHEMA)
    profile = F.struct(*[F.col(f.name) for f in PROFILE_SCHEMA.fields]).alias("profile")
    return P.dedupe_by_seq(objects.select("seq", profile))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown and missing keys and changed types of arriving profiles, with when each was seen."""
    require_utc(spark)
    return departures(tables.messages_in(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped over an hour before their predecessor in the log, with partition totals.

    The predecessor is the message at the next lower position, in whatever partition.
    """
    stamps = P.dedupe_by_seq(_messages(spark, tables_dir).select("seq", "kafka_partition", "arrival_ts"))
    rows = with_previous(stamps, [F.col("seq")], {"arrival_ts": "previous_arrival_ts"})
    late = F.col("arrival_ts") < F.col("previous_arrival_ts") - F.expr("INTERVAL 1 HOUR")
    totals = rows.groupBy("kafka_partition").agg(
        F.count_if(late).alias("partition_late"), F.count("*").alias("partition_messages")
    )
    # One row per partition of the topic.
    return rows.where(late).join(F.broadcast(totals), "kafka_partition").select(
        "seq", "kafka_partition", "arrival_ts", "previous_arrival_ts", "partition_late", "partition_messages"
    )
