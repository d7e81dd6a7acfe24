"""Message payloads: bytes to text, text to the fixed profile struct.

Parsing is permissive and schema-driven: unknown keys are ignored, absent keys become
NULL, key names are case-sensitive, a JSON number in a text field is kept as its text and
a value of the wrong type for a number field becomes NULL while the rest of the record
still parses.

The profile is unpacked with a generator (``inline(array(from_json(...)))``) rather than
a projection. Through a projection Catalyst copies ``from_json`` into every later filter
that reads a parsed field, parsing the text several times; a generator output is an
attribute the optimizer cannot inline, so each payload is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow.schemas import CORRUPT_COLUMN, PROFILE_SCHEMA

# Strict JSON: Spark's defaults would also take single-quoted strings and NaN.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

def with_corrupt_column(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])


PARSE_SCHEMA = with_corrupt_column(PROFILE_SCHEMA)

# Name of a field that is put behind a payload to see where its value ends.
_AFTER = "~after~"

# JSON white space; a payload holding only these is empty.
_BLANK_RE = r"^[ \t\n\r]*$"


def decode_utf8(value: Column) -> Column:
    """Payload bytes as text, exactly; NULL for a NULL or invalid UTF-8 payload."""
    return F.try_validate_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """False for a non-NULL payload that is not valid UTF-8; NULL for a NULL payload."""
    return F.is_valid_utf8(value.cast("string"))


def with_parsed_profile(
    df: DataFrame, text_col: str = "value_text", schema: T.StructType = PROFILE_SCHEMA
) -> DataFrame:
    """Append the profile fields of ``schema`` (and the corrupt-record marker) parsed from text.

    Every input row gives exactly one output row; text that does not parse gives NULLs.
    """
    parsed = F.from_json(F.col(text_col), with_corrupt_column(schema), JSON_OPTIONS)
    return df.select("*", F.inline_outer(F.array(parsed)))


def is_blank(text: Column) -> Column:
    return text.rlike(_BLANK_RE)


def is_malformed(text: Column) -> Column:
    """True when the text is not one JSON object (blank, broken, cut off, an array, null, a number).

    ``from_json`` marks a record corrupt both for a syntax error and for a value of the wrong
    type, and text cut off inside a nested object may still fill some fields. So for the
    few rows carrying the corrupt marker a second, key-only parse (``json_object_keys``,
    NULL unless the whole text is one valid object) decides; clean rows skip it.
    """
    return (
        F.when(is_blank(text), F.lit(True))
        .when(F.col(CORRUPT_COLUMN).isNotNull(), F.json_object_keys(text).isNull())
        .otherwise(F.lit(False))
    ) | ~F.coalesce(ends_with_value(text), F.lit(False))


def ends_with_value(text: Column) -> Column:
    """True if nothing but white space follows the first JSON value of a text.

    The parsers stop at the end of that value. So the text is read as the first of two fields: with
    anything behind its value, it breaks or ends the object, or the object has other fields too. Only
    a text that may hold the name of the second field itself, plain or escaped, needs a closer look.
    """
    fields = F.json_object_keys(F.concat(F.lit('{"p":'), text, F.lit(f',"{_AFTER}":0}}')))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    alone &= F.size(F.json_object_keys(F.concat(F.lit('{"p":'), text, F.lit("}")))) == 1
    unsure = text.contains(_AFTER) | text.contains("\\u")
    return (fields == F.array(F.lit("p"), F.lit(_AFTER))) & (~unsure | alone)


def is_json_object(text: Column) -> Column:
    """True for text that is valid JSON holding an object."""
    return F.json_object_keys(text).isNotNull()
