"""Gap-free global numbering (1, 2, 3 ... in a given order) that scales out.

A window with an ORDER BY and no PARTITION BY moves every row into one task. Here rows are
range-partitioned on the order keys instead (Spark samples the keys to balance the ranges),
sorted within each range, and numbered locally; the only data that meets in one place is
one count per range, which is bounded by the number of partitions, not by the data.

The ranged rows are checkpointed to the shared checkpoint folder before they are counted,
so the per-range counts and the numbered rows come from the same materialisation even if
executors are lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profileflow.session import checkpoint_root

_PID = "_range_id"
_LOCAL = "_range_row"


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with column ``name`` = start, start+1, ... following ``order``.

    ``order`` should be a total order (break ties with a unique column) for a stable result.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count, adaptive execution sizes the ranges; it only merges
    # neighbouring ranges, so each partition still holds one contiguous run of the order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    ranged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy(_PID).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = ranged.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.col("_offset") + F.col(_LOCAL) + F.lit(start)).cast("long")
    )
    return numbered.drop(_PID, _LOCAL, "_offset")


def with_previous(df: DataFrame, order: list[Column], values: dict[str, str]) -> DataFrame:
    """``df`` with values of the row just before each row in ``order``; NULL for the first.

    ``values`` maps columns to the names their previous values get. The order runs over all
    rows, so neither a table without groups nor one huge group ends up in a single task.
    """
    rows = number_rows(df, order, "_position")
    before = rows.select(
        (F.col("_position") + 1).alias("_position"), *[F.col(c).alias(name) for c, name in values.items()]
    )
    return rows.join(before, "_position", "left").drop("_position")
