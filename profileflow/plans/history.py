"""Queries over the stored history table of the consumer job.

Each function builds (once per session) or reuses the consumer's tables for the messages
in ``tables_dir`` and reads the partitioned history back, so filters on the email or the
insertion date reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators import history as H
from profileflow.operators.anonymity import release_groups
from profileflow.operators.asof import as_of_join
from profileflow.operators.people import link_people as linked_people
from profileflow.operators.population import population_by_day as population
from profileflow.plans.consumer import consumer_tables
from profileflow.schemas import HISTORY_COLUMNS
from profileflow.session import resolve_key
from profileflow.sinks import store

# Defaults for the parameterised lookups: a busy account, and one day of insertions.
DEFAULT_EMAIL = "qa.probe@monitor.example"
DEFAULT_T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
DEFAULT_T1 = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF_TIME = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


# One reader per stored table: the table has a folder per insertion date, and reusing the
# reader lists those folders once instead of once per query.
_READERS: dict[str, DataFrame] = {}


def stored_history(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The history table written by the consumer job over ``tables_dir``."""
    path = consumer_tables(spark, tables_dir, key).history
    if path not in _READERS:
        _READERS[path] = store.read_history(spark, path)
    return _READERS[path]


def lookup_by_email(
    spark: SparkSession, tables_dir: str, email: str = DEFAULT_EMAIL, key: bytes | None = None
) -> DataFrame:
    """Every stored version of the user with this exact plaintext email."""
    k = resolve_key(spark, key)
    return H.by_email(stored_history(spark, tables_dir, k), email, k).select(*HISTORY_COLUMNS)


def history_newest_first(
    spark: SparkSession, tables_dir: str, email: str = DEFAULT_EMAIL, key: bytes | None = None
) -> DataFrame:
    """One user's versions numbered from newest (1) to oldest."""
    k = resolve_key(spark, key)
    versions = H.by_email(stored_history(spark, tables_dir, k), email, k).select(*HISTORY_COLUMNS)
    return H.newest_first(versions)


def lookup_by_insertion_time(
    spark: SparkSession,
    tables_dir: str,
    t0: dt.datetime = DEFAULT_T0,
    t1: dt.datetime = DEFAULT_T1,
    key: bytes | None = None,
) -> DataFrame:
    """Versions inserted in [t0, t1); only the insertion dates in range are read."""
    return H.inserted_between(stored_history(spark, tables_dir, key), t0, t1).select(
        *HISTORY_COLUMNS
    )


def latest_profile(
    spark: SparkSession, tables_dir: str, n: int = 1, key: bytes | None = None
) -> DataFrame:
    """The n newest versions of each user, ranked 1 (newest) to n."""
    newest = H.newest_versions(stored_history(spark, tables_dir, key), n)
    return newest.select(*HISTORY_COLUMNS, F.col("version_rank").cast("int"))


def profile_as_of(
    spark: SparkSession,
    tables_dir: str,
    t: dt.datetime = DEFAULT_AS_OF_TIME,
    key: bytes | None = None,
) -> DataFrame:
    """For each user seen by ``t``, the version that was current at ``t``."""
    return H.current_at(stored_history(spark, tables_dir, key), t).select(*HISTORY_COLUMNS)


def version_counts_per_user(
    spark: SparkSession, tables_dir: str, key: bytes | None = None
) -> DataFrame:
    """Number of versions per user with first and last insertion time."""
    return H.version_counts(stored_history(spark, tables_dir, key))


def distinct_users_by_nationality(
    spark: SparkSession, tables_dir: str, key: bytes | None = None
) -> DataFrame:
    """People per nationality, under the nationality of each user's newest version."""
    return H.users_by_latest_nationality(stored_history(spark, tables_dir, key))


def history_version_diffs(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """What changed between consecutive versions of each user, to audit how profiles churn."""
    return H.version_diffs(stored_history(spark, tables_dir, key))


def release_anonymous_users(
    spark: SparkSession, tables_dir: str, k: int = 5, key: bytes | None = None
) -> DataFrame:
    """Users by gender, nationality and birth date, in groups of at least ``k``.

    Birth dates lose their day, month and year, in this order, where a group would be smaller.
    """
    users = H.newest_versions(stored_history(spark, tables_dir, key), 1)
    return release_groups(users, ["gender", "nat"], ["dob_year", "dob_month", "dob_day"], k)


def population_by_day(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Users of each nationality at the end of every day of the history."""
    return population(stored_history(spark, tables_dir, key))


def enriched_events(events: DataFrame, history: DataFrame) -> DataFrame:
    """Events (``event_id``, ``user_id``, ``event_type``, ``email``, ``event_ts``) with the profile of the time.

    A user's newest version inserted by the time of the event counts; later ones never do.
    """
    versions = history.select("email", "insertion_timestamp", "gender", "nat", F.col("insertion_timestamp").alias("profile_timestamp"))
    found = as_of_join(events, versions, "email", "event_ts", "insertion_timestamp", ["gender", "nat", "profile_timestamp"])
    email = F.when(F.col("profile_timestamp").isNotNull(), F.col("email")).alias("email")
    return found.select("event_id", "user_id", "event_type", "event_ts", email, "gender", "nat", "profile_timestamp")


def link_people(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The person behind each user, by the phone, cell or national id that profiles share."""
    k = resolve_key(spark, key)
    return linked_people(stored_history(spark, tables_dir, k), k)
