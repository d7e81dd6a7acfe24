"""From raw profile messages to validated, derived and encrypted profile rows.

One narrow pass (no shuffle) does everything per message:

    decode -> parse (once) -> classify -> derive -> encrypt -> project

Redelivered copies of a message (same ``seq``, identical columns) give identical derived
rows, so they are removed *after* the projection, on narrow rows, by an aggregate whose
map-side partial step already folds copies within each task. Nothing here collects to the
driver or calls Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from profileflow.functions import crypto, derive, payload, timestamps
from profileflow.schemas import (
    ANALYTICS_COLUMNS,
    CURATION_SCHEMA,
    ENCRYPTED_COLUMNS,
    HISTORY_COLUMNS,
    HISTORY_KEY,
    PROFILE_COLUMNS,
    PROFILE_SCHEMA,
    REJECT_COLUMNS,
)

DEFAULT_AS_OF = derive.DEFAULT_AS_OF


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with ``value_text`` (NULL for NULL or invalid UTF-8) and ``valid_utf8``."""
    return messages.select(
        "*",
        payload.decode_utf8(F.col("value")).alias("value_text"),
        payload.is_valid_utf8(F.col("value")).alias("valid_utf8"),
    )


def reject_reason() -> Column:
    """The first reason that applies, or NULL for an accepted message.

    Needs the columns of :func:`parsed`: ``value``, ``value_text``, the profile fields and
    ``dob_date``.
    """
    return (
        F.when(F.col("value").isNull() | F.col("value_text").isNull(), F.lit("bad_payload"))
        .when(payload.is_malformed(F.col("value_text")), F.lit("malformed_json"))
        .when(
            F.col("email").isNull() | F.col("phone").isNull() | F.col("cell").isNull(),
            F.lit("missing_contact"),
        )
        .when(F.col("dob_date").isNull(), F.lit("bad_dob"))
    )


def parsed(messages: DataFrame, schema: T.StructType = CURATION_SCHEMA) -> DataFrame:
    """Decoded and parsed messages with ``dob_date`` and ``reject_reason``; copies kept.

    ``schema`` chooses the profile leaves to build: the curation leaves by default, the
    full profile where every leaf is needed.
    """
    df = payload.with_parsed_profile(decoded(messages), schema=schema)
    df = df.withColumn("dob_date", timestamps.parse_iso_millis(F.col("dob.date")))
    return df.withColumn("reject_reason", reject_reason())


def plain_profile_columns(as_of: dt.date = DEFAULT_AS_OF) -> list[Column]:
    """Derived plaintext columns of the curated profile, from the parsed fields."""
    loc = "location"
    parts = derive.date_parts(F.col("dob_date"))
    return [
        F.col("gender"),
        derive.complete_name(F.col("name.first"), F.col("name.last")).alias("complete_name"),
        derive.complete_address(
            F.col(f"{loc}.street.number"),
            F.col(f"{loc}.street.name"),
            F.col(f"{loc}.city"),
            F.col(f"{loc}.state"),
            F.col(f"{loc}.country"),
            F.col(f"{loc}.postcode"),
        ).alias("complete_address"),
        F.col(f"{loc}.timezone.offset").alias("timezone_offset"),
        F.col(f"{loc}.timezone.description").alias("timezone_description"),
        F.col("email"),
        F.col("dob_date"),
        *[parts[c].alias(c) for c in ("dob_year", "dob_month", "dob_day", "dob_hours", "dob_minutes")],
        timestamps.parse_iso_millis(F.col("registered.date")).alias("registration_date"),
        F.col("phone"),
        F.col("cell"),
        F.col("id.name").alias("id_name"),
        F.col("id.value").alias("id_value"),
        F.col("picture.thumbnail").alias("picture_thumbnail"),
        F.col("nat"),
        timestamps.insertion_time(F.col("arrival_ts")).alias("insertion_timestamp"),
        derive.year_difference_age(F.col("dob_date"), as_of).alias("age"),
        derive.email_domain(F.col("email")).alias("email_domain"),
    ]


def plain_profiles(messages: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every message with its reject reason and derived plaintext columns; copies kept.

    Internal: holds plaintext personal data and is never written as is.
    """
    df = parsed(messages)
    return df.select(
        "seq", "arrival_ts", "reject_reason", *plain_profile_columns(as_of)
    )


def encrypt_fields(df: DataFrame, key: bytes, columns: list[str] = ENCRYPTED_COLUMNS) -> DataFrame:
    """Replace each personal column by its ciphertext, in place."""
    return df.withColumns({c: crypto.encrypt(F.col(c), key) for c in columns})


def curated_profiles(
    messages: DataFrame,
    key: bytes,
    as_of: dt.date = DEFAULT_AS_OF,
    randomised: tuple[str, ...] = (),
) -> DataFrame:
    """Every message with reject reason, derived columns and the five fields encrypted.

    Columns: seq, arrival_ts, reject_reason, the 19 profile columns, insertion_timestamp,
    age and email_domain. Copies are kept. Rejected rows are only ever stored as position,
    time and reason, so their personal fields are blanked rather than encrypted.

    All five fields are encrypted deterministically by default. Fields named in
    ``randomised`` (never ``email``, the history key) use AES-GCM with a fresh IV instead,
    which hides equal values but makes a rerun write different ciphertext for them.
    """
    if "email" in randomised:
        raise ValueError("email is the history key and must be encrypted deterministically")
    plain = plain_profiles(messages, as_of)
    ok = F.col("reject_reason").isNull()
    return plain.withColumns(
        {
            c: F.when(
                ok,
                crypto.encrypt(
                    F.col(c), key, crypto.RANDOMISED if c in randomised else crypto.DETERMINISTIC
                ),
            )
            for c in ENCRYPTED_COLUMNS
        }
    )


def dedupe_by_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing it are copies, so any one may stay."""
    return df.dropDuplicates(["seq"])


def by_insertion_time(messages: DataFrame) -> DataFrame:
    """Messages in ranges of their insertion time.

    Messages with the same history key share that time, and so do copies. Done before messages are
    parsed, this spares moving the curated rows again, both to compare keys and to write by date.
    """
    return messages.repartitionByRange(timestamps.insertion_time(F.col("arrival_ts")))


# Marks of with_repeats_marked.
IS_COPY, IS_NEWEST = "_is_copy", "_is_newest"


def with_repeats_marked(curated: DataFrame) -> DataFrame:
    """Mark all but one of the copies of a message, and the newest message of each history key.

    Copies are equal in every column, so they have the same history key, and one sort by that key
    finds both. Rows already in ranges of their insertion time aren't shuffled for it.
    """
    key = Window.partitionBy(*HISTORY_KEY).orderBy(F.col("seq").desc())
    return curated.withColumns(
        {
            IS_COPY: F.coalesce(F.lag("seq").over(key) == F.col("seq"), F.lit(False)),
            IS_NEWEST: F.row_number().over(key) == 1,
        }
    )


def rejects(curated_or_plain: DataFrame) -> DataFrame:
    """One quarantine row per rejected message: position, time and reason, no payload."""
    narrow = curated_or_plain.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
    return dedupe_by_seq(narrow)


def classified(curated_or_plain: DataFrame) -> DataFrame:
    """One row per distinct message: seq, arrival_ts and reason (NULL when accepted)."""
    return dedupe_by_seq(curated_or_plain.select(*REJECT_COLUMNS))


def accepted(curated_or_plain: DataFrame) -> DataFrame:
    """Rows of accepted messages, copies still present."""
    return curated_or_plain.where(F.col("reject_reason").isNull())


def history_rows(curated: DataFrame) -> DataFrame:
    """Accepted rows in history shape, with ``seq`` kept to resolve repeated keys."""
    return accepted(curated).select("seq", *HISTORY_COLUMNS)


def analytics_rows(curated: DataFrame) -> DataFrame:
    """Accepted rows in analytics shape, one per distinct message (``seq`` kept)."""
    return dedupe_by_seq(accepted(curated).select("seq", *ANALYTICS_COLUMNS))


def minimised_history(curated: DataFrame) -> DataFrame:
    """One row per accepted message with the 19 history fields (five encrypted)."""
    return dedupe_by_seq(accepted(curated).select("seq", *PROFILE_COLUMNS))


def _leaf_columns(schema: T.StructType, prefix: list[str]) -> list[Column]:
    cols: list[Column] = []
    for field in schema.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, T.StructType):
            cols.extend(_leaf_columns(field.dataType, path))
        else:
            cols.append(F.col(".".join(path)).alias("_".join(path)))
    return cols


def flatten(parsed_df: DataFrame) -> DataFrame:
    """One column per profile leaf, named by its path joined with underscores."""
    return parsed_df.select("seq", *_leaf_columns(PROFILE_SCHEMA, []))


def parsed_objects(messages: DataFrame, schema: T.StructType = CURATION_SCHEMA) -> DataFrame:
    """Parsed rows of messages whose payload is valid UTF-8 JSON holding an object."""
    df = parsed(messages, schema)
    return df.where(
        F.col("reject_reason").isNull()
        | ~F.col("reject_reason").isin("bad_payload", "malformed_json")
    )


__all__ = [
    "accepted",
    "analytics_rows",
    "classified",
    "curated_profiles",
    "decoded",
    "dedupe_by_seq",
    "encrypt_fields",
    "flatten",
    "history_rows",
    "minimised_history",
    "parsed",
    "parsed_objects",
    "plain_profiles",
    "rejects",
]
