"""How many users of each nationality there were on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profileflow.operators.history import INGEST_DATE


def population_by_day(history: DataFrame) -> DataFrame:
    """Users per day and nationality, each under that of their newest version by the end of the day.

    A user's profile at the end of a day holds until the next day with a version. It adds one to its
    nationality on the first of these days and takes one away on the second; the running sum of these
    changes is the population. One row per user and day is all that a window over a user holds,
    and only changes per day and nationality are summed over time.
    """
    profile = F.max_by(F.struct("nat"), F.struct("insertion_timestamp", "seq"))
    days = history.groupBy("email", F.col(INGEST_DATE).alias("day")).agg(profile.alias("now"))
    before = F.lag("now.nat").over(Window.partitionBy("email").orderBy("day"))
    moves = days.select("day", F.col("now.nat").alias("nat"), before.alias("left"))
    # A user who stays in a nationality changes nothing.
    moves = moves.where(~F.col("nat").eqNullSafe(F.col("left")))
    changes = moves.select("day", F.explode(F.array(F.struct("nat", F.lit(1).alias("n")), F.struct(F.col("left").alias("nat"), F.lit(-1).alias("n")))).alias("c"))
    changes = changes.where("c.nat IS NOT NULL").groupBy("day", "c.nat").agg(F.sum("c.n").alias("n"))

    # Days without changes are filled in: from each change to the day before the next one.
    last = F.lit(history.agg(F.max(INGEST_DATE)).first()[0])
    order = Window.partitionBy("nat").orderBy("day")
    spans = changes.select(
        "nat", "day", F.sum("n").over(order).alias("users"), F.coalesce(F.date_sub(F.lead("day").over(order), 1), last).alias("until")
    )
    return spans.where("users > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "nat", F.col("users").cast("long"))
