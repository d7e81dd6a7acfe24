"""People behind several user accounts, found by the contact data that their profiles share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from profileflow.functions import crypto
from profileflow.session import fresh_output_dir


def _stored(df: DataFrame) -> tuple[DataFrame, dict]:
    """Distinct links in the shared folder, and a digest that changes when they do."""
    seen = Observation()
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    path = fresh_output_dir(df.sparkSession, "people")
    df.distinct().observe(seen, F.count("*").alias("rows"), digest.alias("digest")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get


def linked_groups(links: DataFrame) -> DataFrame:
    """The least member (``least``) of the group of each linked ``member``.

    ``links`` has two columns ``a`` and ``b`` of one type. Every turn first links the larger
    neighbours of each member to its least one, then its smaller ones; the number of turns grows with
    the logarithm of the longest chain. Minimums are taken within tasks first, so a member with very
    many links is no trouble.
    """
    links, before = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"))
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").union(least)
        links, now = _stored(links)
        if now == before:
            return links.select(F.col("a").alias("member"), F.col("b").alias("least")).union(links.select("b", "b").distinct())
        before = now


def link_people(history: DataFrame, key: bytes) -> DataFrame:
    """One row per user: ``email``, the least email of the same ``person``, and their number of ``emails``.

    Users are linked if any of their versions have the same phone, the same cell, or the same kind and
    value of national id. Empty values link nobody; encrypted ones are compared as they are.
    """
    empty = crypto.encrypt_literal("", key)
    shared = [F.when(F.col(c) != empty, F.struct(F.lit(c).alias("kind"), F.lit("").alias("name"), F.col(c).alias("value"))) for c in ("phone", "cell")]
    named = (F.col("id_name") != "") & (F.col("id_value") != "")
    shared.append(F.when(named, F.struct(F.lit("id").alias("kind"), F.col("id_name").alias("name"), F.col("id_value").alias("value"))))
    holders = history.select("email", F.explode(F.array(*shared)).alias("shared")).where("shared IS NOT NULL").distinct()
    # Everybody with a value is linked to the least of them, not to each other.
    least = holders.groupBy("shared").agg(F.min("email").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = linked_groups(holders.join(least, "shared").select(F.col("email").alias("a"), "b"))
    users = history.select("email").distinct().join(groups, F.col("email") == F.col("member"), "left")
    users = users.select("email", F.coalesce("least", "email").alias("person"))
    return users.join(users.groupBy("person").agg(F.count("*").alias("emails")), "person").select("email", "person", "emails")
