"""Duties towards the people in the stores: telling them what is held, erasing them, and replacing the key.

Where every user has a data key, erasing means destroying it (:func:`destroy_user_keys`). :func:`erase` and
:func:`rotate` are for stores under one key. Both write new tables beside the old ones. Until they are done the old tables stay in use
and unchanged, so a run that was stopped is simply repeated. Whoever runs them then switches
readers to the new tables and deletes the old ones.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions import crypto
from profileflow.operators import profiles as P
from profileflow.plans.consumer import ConsumerOutput, consumer_tables, output_at, write_curated
from profileflow.plans.history import DEFAULT_EMAIL
from profileflow.schemas import ENCRYPTED_COLUMNS, HISTORY_COLUMNS
from profileflow.session import checkpoint_root, fresh_output_dir, require_utc, resolve_key
from profileflow.sinks import email_index, store, user_keys
from profileflow.sources import tables

# Environment variable holding the next key as hex, read when no new key is given.
NEW_KEY_ENV = "PROFILEFLOW_NEW_PII_KEY"


def erase(
    spark: SparkSession, out: ConsumerOutput, messages: DataFrame, requests: DataFrame, key: bytes, root: str
) -> DataFrame:
    """Write the stores anew at ``root`` without the users whose plaintext ``email`` is in ``requests``.

    Analytics documents hold no email; the messages they came from tell whose they are. Returns
    a row per user with the rows that each table lost.
    """
    checkpoint_root(spark)
    users = requests.where(F.col("email").isNotNull()).select(crypto.encrypt_user(F.col("email"), key).alias("email")).distinct()
    users = users.checkpoint()
    sent = P.accepted(P.parsed(messages)).select("seq", crypto.encrypt_user(F.col("email"), key).alias("email"))
    erased = P.dedupe_by_seq(sent.join(users, "email", "left_semi")).checkpoint()
    history, analytics = store.read_history(spark, out.history), store.read_analytics(spark, out.analytics)
    store.write_anew(spark, out.root, root, lambda table: table.join(erased, "seq", "left_anti").select(table.columns))
    for name, table in (("history_rows", history), ("analytics_documents", analytics)):
        lost = table.select("seq").join(erased, "seq").groupBy("email").agg(F.count("*").alias(name))
        users = users.join(lost, "email", "left")
    return users.fillna(0)


def erase_users(spark: SparkSession, tables_dir: str, requests: DataFrame, key: bytes | None = None) -> DataFrame:
    """Erase the users with an ``email`` in ``requests`` from the consumer's stores."""
    require_utc(spark)
    k = resolve_key(spark, key)
    out = consumer_tables(spark, tables_dir, k)
    return erase(spark, out, tables.messages_in(spark, tables_dir), requests, k, fresh_output_dir(spark, "erased"))


def rotate(spark: SparkSession, out: ConsumerOutput, old: bytes, new: bytes, root: str) -> ConsumerOutput:
    """Write the stores anew at ``root`` with personal data encrypted under ``new`` instead of ``old``."""

    def under_new_key(table: DataFrame) -> DataFrame:
        columns = [c for c in ENCRYPTED_COLUMNS if c in table.columns]
        return table.withColumns({c: crypto.encrypt(crypto.decrypt(F.col(c), old), new) for c in columns})

    store.write_anew(spark, out.root, root, under_new_key)
    return output_at(root)


def rotate_pii_key(
    spark: SparkSession, tables_dir: str, new_key: bytes | str | None = None, key: bytes | None = None
) -> DataFrame:
    """Re-encrypt the consumer's stores under a new key and return the new history table."""
    require_utc(spark)
    new_key = new_key or os.environ.get(NEW_KEY_ENV)
    if new_key is None:
        raise ValueError(f"no new key given and {NEW_KEY_ENV} is not set")
    k = resolve_key(spark, key)
    root = fresh_output_dir(spark, "rotated")
    out = rotate(spark, consumer_tables(spark, tables_dir, k), k, resolve_key(spark, new_key), root)
    return store.read_history(spark, out.history).select(*HISTORY_COLUMNS)


def consume_under_user_keys(
    spark: SparkSession, messages: DataFrame, root: str, load_id: str, key: bytes, as_of: dt.date = P.DEFAULT_AS_OF
) -> ConsumerOutput:
    """Write ``messages`` to the stores at ``root`` with each user's fields under a data key of their own.

    The data keys lie beside the stores in ``user_keys``, encrypted under ``key``.
    """
    require_utc(spark)
    out, keys = output_at(root), f"{root}/user_keys"
    accepted = P.accepted(P.parsed(messages)).select("email")
    user_keys.ensure_keys(spark, keys, accepted, key)
    plain = P.plain_profiles(messages, as_of)
    write_curated(spark, user_keys.encrypt_per_user(plain, user_keys.known_keys(spark, keys), key), out, load_id)
    return out


def destroy_user_keys(spark: SparkSession, tables_dir: str, requests: DataFrame, key: bytes | None = None) -> DataFrame:
    """Erase the users with an ``email`` in ``requests`` by their keys; return the history as it then reads."""
    k = resolve_key(spark, key)
    root = fresh_output_dir(spark, "user-key-stores")
    out = consume_under_user_keys(spark, tables.messages_in(spark, tables_dir), root, "all", k)
    user_keys.destroy_keys(spark, f"{root}/user_keys", requests, k)
    history = store.read_history(spark, out.history).select(*HISTORY_COLUMNS)
    return user_keys.decrypt_per_user(history, user_keys.known_keys(spark, f"{root}/user_keys"), k)


def access_export(spark: SparkSession, history: str, index: str, emails: Sequence[str], key: bytes) -> DataFrame:
    """What the history holds about the people with these emails, in readable form.

    The email index is brought up to date first, so only files with versions of these people are opened.
    """
    email_index.refresh(spark, history, index)
    versions = email_index.versions_of(spark, history, index, emails, key).select(*HISTORY_COLUMNS)
    return versions.withColumns({c: crypto.decrypt(F.col(c), key) for c in ENCRYPTED_COLUMNS if c in versions.columns})


def export_personal_data(
    spark: SparkSession, tables_dir: str, emails: Sequence[str] = (DEFAULT_EMAIL,), key: bytes | None = None
) -> DataFrame:
    """Every stored version of the people who ask what is held about them."""
    require_utc(spark)
    k = resolve_key(spark, key)
    return access_export(spark, consumer_tables(spark, tables_dir, k).history, fresh_output_dir(spark, "email-index"), emails, k)
