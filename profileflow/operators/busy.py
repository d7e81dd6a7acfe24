"""Ordered windows over keys of which some have very many rows.

A window needs all rows of its key in one task. A busy key is therefore cut into slots of time, with
a window for each, and what a slot needs from earlier ones is handed on as a row of its own. Other
keys stay whole, so that their rows are moved once and nothing has to be handed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT = "_slot"
SLOT_SECONDS = 3600
# Rows of one key that a single task sorts with ease.
BUSY_ROWS = 100_000


def with_slots(
    rows: DataFrame, by: str, time: str, busy_rows: int = BUSY_ROWS, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """``rows`` with the number of their slot for keys of more than ``busy_rows`` rows, else NULL.

    Keys are counted by their hashes, which are short. If two keys share one, both may be cut.
    """
    hashed = F.xxhash64(by)
    busy = rows.groupBy(hashed.alias("_busy")).count().where(F.col("count") > busy_rows).select("_busy")
    slot = F.floor(F.unix_micros(time) / (slot_seconds * 1_000_000))
    # There are at most as many busy keys as there are rows, divided by busy_rows.
    return (
        rows.withColumn("_hash", hashed)
        .join(F.broadcast(busy), F.col("_hash") == F.col("_busy"), "left")
        .withColumn(SLOT, F.when(F.col("_busy").isNotNull(), slot))
        .drop("_hash", "_busy")
    )
