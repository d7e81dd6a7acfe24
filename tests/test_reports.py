"""Saved reports replace earlier results; the dashboard datasets cover every document."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from profileflow.plans import reports


def test_write_aggregates_replaces_earlier_results(spark, odd):
    path = tempfile.mkdtemp(prefix="agg-") + "/aggregates"
    first = reports.write_aggregates(spark, odd, k=3, out_path=path).count()
    again = reports.write_aggregates(spark, odd, k=3, out_path=path)
    assert again.count() == first
    assert again.where(F.col("report") == "top_email_domains").count() == 3
    assert again.where(F.col("report") == "average_age").count() == 1


def test_dashboard_datasets(spark, odd):
    out = reports.dashboard_datasets(spark, odd, tempfile.mkdtemp(prefix="dash-") + "/charts")
    counts = {r.chart: r["count"] for r in out.groupBy("chart").count().collect()}
    docs = reports.scan_analytics(spark, odd)
    assert counts["registration_vs_age"] == docs.count()
    assert counts["nationality_count"] == docs.where(F.col("nat").isNotNull()).select("nat").distinct().count()
    bars = {r.x: r.y for r in out.where(F.col("chart") == "age_by_gender").collect()}
    sums = {r.gender: r["sum(age)"] for r in docs.groupBy("gender").agg(F.sum("age")).collect()}
    assert bars == {g: (float(v) if v is not None else None) for g, v in sums.items()}
