"""Where arriving profiles depart from the declared schema.

The structure of a JSON text, its keys and types without its values, is itself a short text. There are
few different ones, so messages are counted by structure first, and only one message of each is then
searched for departures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow.functions import payload
from profileflow.operators.profiles import dedupe_by_seq, decoded
from profileflow.schemas import PROFILE_SCHEMA
from profileflow.session import fresh_output_dir

# Parent and key are joined by a character that separates them, whatever is in the names.
_BETWEEN = "\x00"


def _expected(schema: T.StructType, parent: str = "") -> dict[str, dict[str, str]]:
    """By path of each object, its keys and what they should hold."""
    kinds = {f.name: "object" if isinstance(f.dataType, T.StructType) else "number" if isinstance(f.dataType, T.IntegerType) else "string" for f in schema.fields}
    found = {parent: kinds}
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            found |= _expected(f.dataType, f"{parent}.{f.name}".lstrip("."))
    return found


def _map(pairs: dict[str, Column]) -> Column:
    return F.create_map(*[x for name, value in pairs.items() for x in (F.lit(name), value)])


def _kind(value: Column) -> Column:
    structure = F.schema_of_variant(value)
    return (
        F.when(structure.startswith("OBJECT"), "object")
        .when(structure.startswith("ARRAY"), "array")
        .when(structure == "STRING", "string")
        .when(structure == "BOOLEAN", "boolean")
        .when(structure == "VOID", "null")
        .otherwise("number")
    )


def departures(messages: DataFrame, schema: T.StructType = PROFILE_SCHEMA) -> DataFrame:
    """One row per departure: ``path``, ``expected``, ``found``, ``messages``, ``first_seen``, ``last_seen``.

    Found are unknown keys (``expected`` is NULL), missing ones (``found`` is "absent") and values of another
    type; a null is none. Nothing is reported below a departure. Payloads that hold no JSON object are
    left out.
    """
    spark = messages.sparkSession
    # Of a key that is repeated in one object, the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("value_text")
    shaped = decoded(messages).select("seq", "arrival_ts", F.when(payload.ends_with_value(text), F.schema_of_variant(F.try_parse_json(text))).alias("structure"))
    shapes = dedupe_by_seq(shaped.where(F.col("structure").startswith("OBJECT"))).groupBy("structure").agg(
        F.count("*").alias("messages"), F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen"), F.min("seq").alias("seq")
    ).drop("structure")
    # Stored, they are found once, and Spark knows how few they are: the messages stay where they are.
    path = fresh_output_dir(spark, "structures")
    shapes.write.parquet(path)
    shapes = spark.read.schema(shapes.schema).parquet(path)
    examples = decoded(dedupe_by_seq(messages.join(shapes, "seq", "left_semi")))

    objects = _expected(schema)
    kinds = _map({f"{parent}{_BETWEEN}{key}": F.lit(kind) for parent, own in objects.items() for key, kind in own.items()})
    keys = _map({parent: F.array(*map(F.lit, own)) for parent, own in objects.items()})
    below = lambda key: F.when(F.col("parent") == "", key).otherwise(F.concat_ws(".", "parent", key))

    nodes = examples.select("seq", F.lit("").alias("parent"), F.try_parse_json(text).alias("node"))
    found = None
    for _ in range(1 + max(path.count(".") + 1 if path else 0 for path in objects)):
        present = F.map_keys(F.variant_get("node", "$", "map<string,variant>"))
        missing = nodes.select("seq", "parent", F.explode(F.array_except(keys[F.col("parent")], present)).alias("key"))
        missing = missing.select("seq", below(F.col("key")).alias("path"), kinds[F.concat_ws(_BETWEEN, "parent", "key")].alias("expected"), F.lit("absent").alias("found"))
        values = nodes.select("seq", "parent", F.explode(F.variant_get("node", "$", "map<string,variant>")).alias("key", "node"))
        values = values.select(
            "seq", below(F.col("key")).alias("path"), F.try_element_at(kinds, F.concat_ws(_BETWEEN, "parent", "key")).alias("expected"), _kind(F.col("node")).alias("found"), "node"
        )
        wrong = values.where("expected IS NULL OR (found != expected AND found != 'null')").drop("node")
        found = missing.union(wrong) if found is None else found.union(missing).union(wrong)
        nodes = values.where("expected = 'object' AND found = 'object'").select("seq", F.col("path").alias("parent"), "node")
    return found.distinct().join(shapes, "seq").groupBy("path", "expected", "found").agg(
        F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
