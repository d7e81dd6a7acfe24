"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from profileflow.operators import approx as A


def test_heavy_hitters_bounds(spark):
    # Made-up domains with a skewed distribution: one holds a third of all rows.
    items = ["big.example"] * 3000 + [f"d{i}.example" for i in range(40) for _ in range(60 - i)]
    items += [f"rare{i}.example" for i in range(3000)]
    df = spark.createDataFrame([(x,) for x in items] + [(None,)], "email_domain string")
    exact = Counter(items)
    n = len(items)
    got = {r.email_domain: r.documents_estimate for r in A.heavy_hitters(df, "email_domain", "documents_estimate").collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert not {k for k, v in exact.items() if v < 0.005 * n} & set(got)
    assert all(abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_distinct_estimate_bounds(spark):
    rows = [("A", f"u{i % 700}") for i in range(5000)] + [("B", f"v{i}") for i in range(2500)]
    got = {r.nat: r.users_estimate for r in A.distinct_estimate(spark.createDataFrame(rows, "nat string, email string"), "nat", "email", "users_estimate").collect()}
    assert abs(got["A"] - 700) <= 0.05 * 700 and abs(got["B"] - 2500) <= 0.05 * 2500


def test_quantile_rank_bounds(spark):
    ages = [(g, (i * 37) % 90) for g in ("f", "m", None) for i in range(2000)]
    df = spark.createDataFrame(ages, "gender string, age int")
    out = {r.gender: r for r in A.quantiles_by(df, "gender", "age").collect()}
    for g in ("f", "m", None):
        values = sorted(a for gg, a in ages if gg == g)
        n = len(values)
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = out[g][col]
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n
    assert df.where(F.col("age").isNull()).count() == 0
