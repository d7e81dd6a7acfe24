"""Versioned user history: one row per (encrypted email, insertion time).

The history is a time series of profile versions per user. Every row also keeps ``seq``,
the topic position of the message that wrote it, which decides between two messages
that produce the same key (the higher position wins), exactly as a later write replaces
an earlier one under the same primary key.

Skew: one account may own a large share of all versions. Per-key resolution groups on the
full key (email *and* time), so a busy account spreads over many groups, and the
newest-n-per-user window is planned with a partial group limit before its shuffle
(``WindowGroupLimit``), so each task sends at most n rows of any user onward.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profileflow.functions import crypto
from profileflow.operators.busy import BUSY_ROWS, SLOT, with_slots
from profileflow.operators.numbering import number_rows
from profileflow.schemas import HISTORY_COLUMNS, HISTORY_KEY

INGEST_DATE = "ingest_date"


def resolve_keys(rows: DataFrame) -> DataFrame:
    """Keep, for each (email, insertion_timestamp), the row with the highest ``seq``."""
    w = Window.partitionBy(*HISTORY_KEY).orderBy(F.col("seq").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_ingest_date(rows: DataFrame) -> DataFrame:
    """Add the UTC insertion date used to partition the stored table."""
    return rows.withColumn(INGEST_DATE, F.to_date(F.col("insertion_timestamp")))


def newest_versions(history: DataFrame, n: int = 1, rank_name: str = "version_rank") -> DataFrame:
    """For every user, the ``n`` newest versions with rank 1 for the newest."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy("email").orderBy(F.col("insertion_timestamp").desc(), F.col("seq").desc())
    ranked = history.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= n)


def _utc(t: dt.datetime) -> dt.datetime:
    """``t`` in UTC, the zone of the partition dates; a time without a zone is ambiguous."""
    if t.tzinfo is None:
        raise ValueError(f"{t} has no time zone")
    return t.astimezone(dt.timezone.utc)


def current_at(history: DataFrame, t: dt.datetime) -> DataFrame:
    """The version of each user current at ``t``: the newest inserted at or before ``t``.

    The date filter lets Spark skip the ``ingest_date`` partitions after ``t``.
    """
    t = _utc(t)
    before = history.where((F.col(INGEST_DATE) <= F.lit(t.date())) & (F.col("insertion_timestamp") <= F.lit(t)))
    return newest_versions(before, 1).drop("version_rank")


def version_counts(history: DataFrame) -> DataFrame:
    """Versions per user with first and last insertion time (partial aggregation first)."""
    return history.groupBy("email").agg(
        F.count("*").alias("versions"),
        F.min("insertion_timestamp").alias("first_seen"),
        F.max("insertion_timestamp").alias("last_seen"),
    )


def by_email(history: DataFrame, email: str, key: bytes) -> DataFrame:
    """Every version of the user whose plaintext email is ``email`` (matched exactly).

    The ciphertext of the constant is folded at planning time, so the equality reaches the
    Parquet reader as a pushed filter.
    """
    return history.where(F.col("email") == crypto.encrypt_literal(email, key))


def newest_first(versions: DataFrame) -> DataFrame:
    """Number one user's versions 1, 2, 3 ... from newest to oldest, without gaps."""
    return number_rows(
        versions, [F.col("insertion_timestamp").desc(), F.col("email")], name="position"
    ).withColumn("position", F.col("position").cast("int"))


def inserted_between(history: DataFrame, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Versions with t0 <= insertion_timestamp < t1.

    The date filter is stated as well, because a filter on the timestamp alone does not
    let Spark skip the ``ingest_date`` partitions outside the range. Both times need a zone.
    """
    t0, t1 = _utc(t0), _utc(t1)
    return history.where(
        (F.col(INGEST_DATE) >= F.lit(t0.date()))
        & (F.col(INGEST_DATE) <= F.lit(t1.date()))
        & (F.col("insertion_timestamp") >= F.lit(t0))
        & (F.col("insertion_timestamp") < F.lit(t1))
    )


def users_by_latest_nationality(history: DataFrame) -> DataFrame:
    """People per nationality, each counted once under the nat of their newest version."""
    latest = newest_versions(history, 1)
    return (
        latest.where(F.col("nat").isNotNull())
        .groupBy("nat")
        .agg(F.count("*").alias("users"))
    )


# What a change between versions is reported for, by the name of its flag.
COMPARED = {
    "name_changed": "complete_name",
    "address_changed": "complete_address",
    "nat_changed": "nat",
    "phone_changed": "phone",
    "cell_changed": "cell",
}


def version_diffs(history: DataFrame, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """For every version but a user's first, what differs from the version just before it.

    Encryption is deterministic, so equal ciphertexts mean equal values. The versions of users with
    more than ``busy_rows`` are compared in slots of time, each with the last version before it.
    """
    columns = [*HISTORY_KEY, *COMPARED.values()]
    rows = with_slots(history.select(*columns).where("email IS NOT NULL"), "email", "insertion_timestamp", busy_rows)
    last = rows.where(F.col(SLOT).isNotNull()).groupBy("email", SLOT).agg(
        F.max_by(F.struct(*columns), "insertion_timestamp").alias("_last")
    )
    following = F.lead(SLOT).over(Window.partitionBy("email").orderBy(SLOT))
    handed = last.select("_last", following.alias(SLOT)).where(F.col(SLOT).isNotNull()).select("_last.*", SLOT)
    both = rows.withColumn("_handed", F.lit(False)).unionByName(handed.withColumn("_handed", F.lit(True)))
    order = Window.partitionBy("email", SLOT).orderBy("insertion_timestamp")
    changed = [(~F.col(c).eqNullSafe(F.lag(c).over(order))).alias(flag) for flag, c in COMPARED.items()]
    compared = both.select(*HISTORY_KEY, F.lag("insertion_timestamp").over(order).alias("previous_timestamp"), *changed, "_handed")
    return compared.where(~F.col("_handed") & F.col("previous_timestamp").isNotNull()).drop("_handed")
