"""Stretches of time in which messages kept coming, and the gaps between them.

Messages that lie within the same slot as long as the longest accepted silence never have a gap
between them. So the first and last time of each slot say all about it, and only these are compared
over time. Stretches are merged like messages: a late message may extend one or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def as_stretches(messages: DataFrame, quiet_seconds: int, by: str = "kafka_partition", time: str = "arrival_ts") -> DataFrame:
    """First and last time (``first``, ``last``) of the messages of each slot."""
    slot = F.floor(F.unix_micros(time) / (quiet_seconds * 1_000_000))
    return messages.groupBy(by, slot.alias("slot")).agg(F.min(time).alias("first"), F.max(time).alias("last")).drop("slot")


def merge_stretches(stretches: DataFrame, quiet_seconds: int, by: str = "kafka_partition") -> DataFrame:
    """Join stretches that overlap or lie at most ``quiet_seconds`` apart."""
    order = Window.partitionBy(by).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first") - F.unix_micros(before) > quiet_seconds * 1_000_000
    numbered = stretches.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("number", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(by, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def gaps_between(stretches: DataFrame, by: str = "kafka_partition") -> DataFrame:
    """The time between each merged stretch and the next: ``gap_start`` and ``gap_end``."""
    after = F.lead("first").over(Window.partitionBy(by).orderBy("first"))
    return stretches.select(by, F.col("last").alias("gap_start"), after.alias("gap_end")).where("gap_end IS NOT NULL")
