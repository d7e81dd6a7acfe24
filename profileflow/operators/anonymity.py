"""Publishing groups of people without letting anyone stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def release_groups(people: DataFrame, shared: list[str], parts: list[str], k: int) -> DataFrame:
    """Sizes of groups of at least ``k`` people, each as precise as its size allows.

    People are grouped by ``shared`` and ``parts``. Those in groups under ``k`` are grouped again
    without the last part, then without the last two, and so on; who is left at the end is
    withheld. Parts that were dropped are NULL. People are counted once, in the finest groups;
    everything after that works on the counts.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    groups = people.groupBy(*shared, *parts).agg(F.count("*").alias("users"))
    groups = groups.withColumn("_parts", F.when(F.col("users") >= k, len(parts)))
    for n in reversed(range(len(parts))):
        left = F.when(F.col("_parts").isNull(), F.col("users"))
        together = F.sum(left).over(Window.partitionBy(*shared, *parts[:n]))
        groups = groups.withColumn("_parts", F.coalesce("_parts", F.when(together >= k, n)))
    known = [F.when(F.col("_parts") > i, F.col(part)).alias(part) for i, part in enumerate(parts)]
    released = groups.where(F.col("_parts").isNotNull()).select(*shared, *known, "_parts", "users")
    return released.groupBy(*shared, *parts, "_parts").agg(F.sum("users").alias("users")).drop("_parts")
