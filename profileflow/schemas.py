"""Declared schemas of every input and output table.

Nothing in the library infers a schema: sources are read with these types so that
a changed upstream file fails loudly instead of silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The nested user profile as the profile API sends it: 12 fields, 34 leaves, all nullable.
PROFILE_SCHEMA = _struct(
    ("gender", _S),
    ("name", _struct(("title", _S), ("first", _S), ("last", _S))),
    (
        "location",
        _struct(
            ("street", _struct(("number", _I), ("name", _S))),
            ("city", _S),
            ("state", _S),
            ("country", _S),
            ("postcode", _S),
            ("coordinates", _struct(("latitude", _S), ("longitude", _S))),
            ("timezone", _struct(("offset", _S), ("description", _S))),
        ),
    ),
    ("email", _S),
    (
        "login",
        _struct(
            ("uuid", _S),
            ("username", _S),
            ("password", _S),
            ("salt", _S),
            ("md5", _S),
            ("sha1", _S),
            ("sha256", _S),
        ),
    ),
    ("dob", _struct(("date", _S), ("age", _I))),
    ("registered", _struct(("date", _S), ("age", _I))),
    ("phone", _S),
    ("cell", _S),
    ("id", _struct(("name", _S), ("value", _S))),
    ("picture", _struct(("large", _S), ("medium", _S), ("thumbnail", _S))),
    ("nat", _S),
)

PROFILE_FIELDS = [f.name for f in PROFILE_SCHEMA.fields]

# The leaves curation reads. Parsing against this narrower schema lets the JSON reader skip
# the login block, coordinates, stated ages and two picture URLs instead of building them;
# syntax errors anywhere in the text are still detected.
CURATION_SCHEMA = _struct(
    ("gender", _S),
    ("name", _struct(("first", _S), ("last", _S))),
    (
        "location",
        _struct(
            ("street", _struct(("number", _I), ("name", _S))),
            ("city", _S),
            ("state", _S),
            ("country", _S),
            ("postcode", _S),
            ("timezone", _struct(("offset", _S), ("description", _S))),
        ),
    ),
    ("email", _S),
    ("dob", _struct(("date", _S),)),
    ("registered", _struct(("date", _S),)),
    ("phone", _S),
    ("cell", _S),
    ("id", _struct(("name", _S), ("value", _S))),
    ("picture", _struct(("thumbnail", _S),)),
    ("nat", _S),
)

# The leaves the personal-data audit compares stored values with.
AUDIT_SCHEMA = _struct(
    ("email", _S),
    ("login", _struct(("password", _S),)),
    ("dob", _struct(("date", _S),)),
    ("phone", _S),
    ("cell", _S),
)

# Column that from_json fills with the raw text when any part of a record fails to convert.
CORRUPT_COLUMN = "_corrupt_record"

# The profile topic as landed: one row per delivered message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("kafka_partition", _I, True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Raw replies of the profile API, as landed.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("status_code", _I, True),
        T.StructField("body", _S, True),
    ]
)
RESPONSE_COLUMNS = [f.name for f in RESPONSE_SCHEMA.fields]

# Exported analytics collection as earlier writers stored it (dates are text there).
ANALYTICS_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", _S, True),
        T.StructField("gender", _S, True),
        T.StructField("age", _I, True),
        T.StructField("complete_name", _S, True),
        T.StructField("complete_address", _S, True),
        T.StructField("timezone_offset", _S, True),
        T.StructField("timezone_description", _S, True),
        T.StructField("dob_date", _S, True),
        T.StructField("dob_year", _S, True),
        T.StructField("dob_month", _S, True),
        T.StructField("dob_day", _S, True),
        T.StructField("dob_hours", _S, True),
        T.StructField("dob_minutes", _S, True),
        T.StructField("registration_date", _S, True),
        T.StructField("id_name", _S, True),
        T.StructField("id_value", _S, True),
        T.StructField("picture_thumbnail", _S, True),
        T.StructField("nat", _S, True),
        T.StructField("insertion_timestamp", T.TimestampType(), True),
        T.StructField("email_domain", _S, True),
    ]
)
ANALYTICS_DOC_COLUMNS = [f.name for f in ANALYTICS_DOC_SCHEMA.fields]

# The 19 curated profile columns shared by the history table (before its insertion time).
PROFILE_COLUMNS = [
    "gender",
    "complete_name",
    "complete_address",
    "timezone_offset",
    "timezone_description",
    "email",
    "dob_date",
    "dob_year",
    "dob_month",
    "dob_day",
    "dob_hours",
    "dob_minutes",
    "registration_date",
    "phone",
    "cell",
    "id_name",
    "id_value",
    "picture_thumbnail",
    "nat",
]

# History table: one row per (encrypted email, insertion_timestamp).
HISTORY_COLUMNS = PROFILE_COLUMNS + ["insertion_timestamp"]
HISTORY_KEY = ["email", "insertion_timestamp"]

# Reduced analytics document: no email, phone or cell; adds age and email domain.
ANALYTICS_COLUMNS = [
    "gender",
    "age",
    "complete_name",
    "complete_address",
    "timezone_offset",
    "timezone_description",
    "dob_date",
    "dob_year",
    "dob_month",
    "dob_day",
    "dob_hours",
    "dob_minutes",
    "registration_date",
    "id_name",
    "id_value",
    "picture_thumbnail",
    "nat",
    "insertion_timestamp",
    "email_domain",
]

# Quarantine rows hold the position, time and reason only, never the payload.
REJECT_COLUMNS = ["seq", "arrival_ts", "reject_reason"]

# Personal fields replaced by ciphertext before anything is stored.
ENCRYPTED_COLUMNS = ["email", "phone", "cell", "complete_name", "complete_address"]

# Reject reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS = ["bad_payload", "malformed_json", "missing_contact", "bad_dob"]
