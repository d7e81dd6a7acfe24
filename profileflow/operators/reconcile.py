"""Differences between what a table holds and what it should hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(columns: list[str]) -> Column:
    """SHA-256 of all values, each with its length before it, so that only equal rows have equal input."""
    text = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256))


def differences(held: DataFrame, expected: DataFrame, day: str) -> DataFrame:
    """Per day, the rows ``expected``, those ``missing`` from ``held`` and those it has too many of.

    Rows are compared in all columns of ``expected``, NULL equal to NULL, and repeats count: a row
    held twice and expected once is one ``surplus``. ``day`` is a date column of both tables. Equal
    rows fold inside each task before they are shuffled, so many copies of one row are no burden.
    Only the SHA-256 digests of rows are shuffled, which are much shorter than the rows.
    """
    row = _digest(expected.columns).alias("_row")
    count = lambda rows, wanted: rows.select(day, row, F.lit(wanted).alias("_wanted"), F.lit(1 - wanted).alias("_held"))
    rows = count(expected, 1).unionByName(count(held, 0)).groupBy(day, "_row").agg(
        F.sum("_wanted").alias("_wanted"), F.sum("_held").alias("_held")
    )
    return rows.groupBy(F.col(day).alias("day")).agg(
        F.sum("_wanted").alias("expected"),
        F.sum(F.greatest(F.col("_wanted") - F.col("_held"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("_held") - F.col("_wanted"), F.lit(0))).alias("surplus"),
    )
