"""Approximate aggregates with stated error bounds, all mergeable sketches.

Each sketch is built per task and merged in the final aggregation, so the work is one
partial aggregation plus one small shuffle, with memory bounded per group.

* distinct users: HyperLogLog++ (``approx_count_distinct``) at 1% relative standard error,
  so the 5% bound is five standard errors away;
* heavy hitters: the frequent-items sketch behind ``approx_top_k``, tracking 10,000 items;
  its count error is a small fraction of a percent of N, far inside the 0.5% allowed;
* quantiles: ``percentile_approx`` with accuracy 10,000, a rank error of 1/10,000 of n;
  the values it returns occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01

# Heavy hitters: every item with at least MIN_SHARE of N is returned and none below
# EXCLUDE_SHARE; the cut-off sits midway so that the sketch error cannot cross either bound.
MIN_SHARE = 0.01
EXCLUDE_SHARE = 0.005
TRACKED_ITEMS = 10000

QUANTILES = [0.25, 0.5, 0.75, 0.9]
QUANTILE_ACCURACY = 10000


def distinct_estimate(df: DataFrame, group: str, item: str, name: str) -> DataFrame:
    return df.groupBy(group).agg(
        F.approx_count_distinct(item, DISTINCT_RSD).cast("double").alias(name)
    )


def heavy_hitters(df: DataFrame, item: str, name: str) -> DataFrame:
    """Items holding at least ``MIN_SHARE`` of the non-NULL rows, with estimated counts."""
    k = int(1 / EXCLUDE_SHARE)
    summary = df.where(F.col(item).isNotNull()).agg(
        F.expr(f"approx_top_k(`{item}`, {k}, {TRACKED_ITEMS})").alias("top"),
        F.count("*").alias("n"),
    )
    cut = (MIN_SHARE + EXCLUDE_SHARE) / 2
    hits = summary.select(F.explode("top").alias("hit"), "n").where(
        F.col("hit.count") >= F.col("n") * F.lit(cut)
    )
    return hits.select(
        F.col("hit.item").alias(item), F.col("hit.count").cast("long").alias(name)
    )


def quantiles_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """p25, p50, p75 and p90 of ``value`` per group (NULL values left out)."""
    q = F.percentile_approx(value, QUANTILES, QUANTILE_ACCURACY)
    out = df.where(F.col(value).isNotNull()).groupBy(group).agg(q.alias("q"))
    names = [f"p{int(p * 100)}" for p in QUANTILES]
    return out.select(group, *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])
