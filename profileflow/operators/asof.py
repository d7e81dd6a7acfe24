"""As-of joins: for every row of one table, the newest row of another at that time.

Both tables are brought together once, by key, and read in the order of time. Of a busy key, what a
slot of time needs from earlier ones is a single row, the newest before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profileflow.operators.busy import BUSY_ROWS, SLOT, SLOT_SECONDS, with_slots


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    by: str,
    time: str,
    version_time: str,
    values: list[str],
    slot_seconds: int = SLOT_SECONDS,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """``rows`` with ``values`` of the newest of ``versions`` not later than their ``time``.

    Both tables have the key column ``by``; ``versions`` has at most one row per key and
    ``version_time``. The values are NULL where ``by`` or ``time`` is NULL or no version is old
    enough. Every row stays, repeated ones too.
    """
    state = versions.where(F.col(by).isNotNull() & F.col(version_time).isNotNull()).select(
        F.col(by).alias("_by"), F.col(version_time).alias("_at"), F.struct(*values).alias("_value"), F.lit(1).alias("_kind")
    )
    others = F.struct(*[F.col(c) for c in rows.columns if c != by])
    asked = rows.select(F.col(by).alias("_by"), F.col(time).alias("_at"), others.alias("_row"), F.lit(2).alias("_kind"))
    known = F.col("_by").isNotNull() & F.col("_at").isNotNull()
    both = with_slots(state.unionByName(asked.where(known), allowMissingColumns=True), "_by", "_at", busy_rows, slot_seconds)

    # The newest version of each slot of a busy key, handed on to the slots after it.
    newest = both.where(F.col(SLOT).isNotNull()).groupBy("_by", SLOT).agg(
        F.max_by("_value", F.when(F.col("_kind") == 1, F.col("_at"))).alias("_value")
    )
    earlier = Window.partitionBy("_by").orderBy(SLOT).rowsBetween(Window.unboundedPreceding, -1)
    handed = newest.select("_by", SLOT, F.last("_value", ignorenulls=True).over(earlier).alias("_value"), F.lit(0).alias("_kind"))

    # Order within a slot: what was handed on, then versions before rows of the same time.
    both = both.unionByName(handed.where("_value IS NOT NULL"), allowMissingColumns=True)
    so_far = Window.partitionBy("_by", SLOT).orderBy(F.col("_at").asc_nulls_first(), "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_kind = 2")
    every = found.select("_by", "_row", "_value").unionByName(asked.where(~known).select("_by", "_row"), allowMissingColumns=True)
    own = [F.col("_by").alias(c) if c == by else F.col(f"_row.{c}") for c in rows.columns]
    return every.select(*own, *[F.col(f"_value.{c}").alias(c) for c in values])
