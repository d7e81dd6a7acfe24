"""Landed replies of the profile API: outcome accounting, unwrapping and publishing.

A reply body is ``{"results": [profile, ...], "info": {...}}`` on success. Bodies are
parsed once (``inline`` of ``from_json``, as for messages) into the ``results`` array with
each element kept as its JSON text; a body counts only if the whole text is one valid JSON
object, so a reply cut off after its first profile yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow.functions import payload
from profileflow.schemas import CORRUPT_COLUMN, PROFILE_FIELDS, PROFILE_SCHEMA

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("results", T.ArrayType(T.StringType())),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id; rows sharing it are copies saved twice."""
    return responses.dropDuplicates(["response_id"])


def with_envelope(responses: DataFrame) -> DataFrame:
    """Add ``results`` (array of element JSON texts) and ``has_results``.

    ``has_results`` is true when the body is one valid JSON object whose ``results`` is a
    non-empty array.
    """
    env = F.from_json(F.col("body"), ENVELOPE_SCHEMA, payload.JSON_OPTIONS)
    df = responses.select("*", F.inline_outer(F.array(env)))
    valid_object = (
        F.when(F.col("body").isNull() | payload.is_blank(F.col("body")), F.lit(False))
        .when(F.col(CORRUPT_COLUMN).isNotNull(), payload.is_json_object(F.col("body")))
        .otherwise(F.lit(True))
    )
    has_results = valid_object & payload.ends_with_value(F.col("body")) & F.col("results").isNotNull() & (F.size("results") > 0)
    return df.withColumn("has_results", F.coalesce(has_results, F.lit(False))).drop(CORRUPT_COLUMN)


def element_texts() -> Column:
    """The elements of ``results`` as JSON texts.

    ``from_json`` leaves objects as JSON but strips the quotes of strings. Only replies that may
    hold something other than objects are parsed again to tell which elements are strings.
    """
    plain = F.forall("results", lambda x: F.coalesce(x.startswith("{"), F.lit(False))) & ~F.col("body").rlike(r'"(\{|\\u)')
    typed = F.try_variant_get(F.try_parse_json("body"), "$.results", "array<variant>")
    is_text = F.transform(typed, lambda v: F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False)))
    quoted = lambda x: F.regexp_extract(F.to_json(F.array(x)), r"(?s)^\[(.*)\]$", 1)
    exact = F.zip_with("results", is_text, lambda x, text: F.when(text, quoted(x)).otherwise(F.coalesce(x, F.lit("null"))))
    return F.when(plain, F.col("results")).otherwise(exact)


def outcome_counts(responses: DataFrame) -> DataFrame:
    """Per status code: responses, responses carrying profiles, and profiles carried."""
    env = with_envelope(dedupe_responses(responses))
    return env.groupBy("status_code").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("has_results")).alias("with_profiles"),
        F.coalesce(F.sum(F.when(F.col("has_results"), F.size("results"))), F.lit(0))
        .cast("long")
        .alias("profiles"),
    )


def ok_responses(responses: DataFrame) -> DataFrame:
    """Status 200 replies, body not inspected, copies removed."""
    return dedupe_responses(responses.where(F.col("status_code") == 200))


def with_first_profile(responses: DataFrame) -> DataFrame:
    """``responses`` with the JSON text of their first profile; NULL for failed and empty ones."""
    env = with_envelope(responses)
    first = F.when((F.col("status_code") == 200) & F.col("has_results"), element_texts()[0])
    return env.select(*responses.columns, first.alias("profile_json"))


def first_profiles(responses: DataFrame) -> DataFrame:
    """JSON text of the first profile of each successful reply that carries one."""
    env = with_envelope(responses.where(F.col("status_code") == 200))
    out = env.where(F.col("has_results")).select(
        "response_id", "requested_at", element_texts()[0].alias("profile_json")
    )
    return out.dropDuplicates(["response_id"])


def all_profiles(responses: DataFrame) -> DataFrame:
    """Every profile of every successful reply, with its 0-based position."""
    env = with_envelope(responses.where(F.col("status_code") == 200))
    out = env.where(F.col("has_results")).select(
        "response_id", "requested_at", F.posexplode(element_texts()).alias("position", "profile_json")
    )
    return out.dropDuplicates(["response_id", "position"])


def profile_message_value(profile_json: Column) -> Column:
    """UTF-8 JSON of a profile under the fixed 12-field schema.

    Only known fields are kept, each written (NULL as null); a JSON number in a text field
    becomes text, a wrong-typed number field null; a non-object gives all fields null.
    """
    parsed = F.from_json(profile_json, PROFILE_SCHEMA)
    fixed = F.struct(*[parsed[f].alias(f) for f in PROFILE_FIELDS])
    return F.to_json(fixed, {"ignoreNullFields": "false"}).cast("binary")
