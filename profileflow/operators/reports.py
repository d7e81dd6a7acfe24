"""Aggregates over stored analytics documents: the dashboard's charts and the saved reports.

Documents are counted, not people: one person's repeated documents all count. Every
aggregate is a ``groupBy`` with partial (map-side) aggregation, so a dominant group is
folded inside each task before the shuffle. Rankings keep top-k reports bounded by k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from profileflow.functions import timestamps
from profileflow.operators.numbering import number_rows


def coerce_dates(docs: DataFrame) -> DataFrame:
    """Stored text dates read as UTC timestamps (NULL when unreadable); rows kept.

    Dates that are timestamps already, as the consumer stores them, stay as they are.
    """
    texts = [c for c in ("dob_date", "registration_date") if c in docs.columns and docs.schema[c].dataType == T.StringType()]
    return docs.withColumns({c: timestamps.parse_stored_date(F.col(c)) for c in texts})


def count_by(docs: DataFrame, col: str, name: str, drop_null: bool = True) -> DataFrame:
    src = docs.where(F.col(col).isNotNull()) if drop_null else docs
    return src.groupBy(col).agg(F.count("*").alias(name))


def rank_by_count(
    counts: DataFrame, key: str, count_col: str, k: int | None = None, rank_name: str = "rank"
) -> DataFrame:
    """Rank 1, 2, ... by count descending, ties by key ascending; keep rank <= k if given.

    With k the top rows are taken with a distributed top-k (each task keeps k), so the
    final numbering touches at most k rows; without k the numbering is distributed.
    """
    order = [F.col(count_col).desc(), F.col(key).asc()]
    if k is None:
        return number_rows(counts, order, name=rank_name).withColumn(
            rank_name, F.col(rank_name).cast("int")
        )
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def age_summary(docs: DataFrame, by: list[str]) -> DataFrame:
    """Document count and sum, mean, min and max of non-NULL ages per group."""
    return docs.groupBy(*by).agg(
        F.count("*").alias("documents"),
        F.sum("age").cast("long").alias("age_sum"),
        F.avg("age").alias("age_avg"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
    )


def age_distribution(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("age").isNotNull()).groupBy("gender", "age").agg(
        F.count("*").alias("documents")
    )


def mean_age(docs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean of non-NULL ages and how many ages it used, optionally per group."""
    aggs = [F.avg("age").alias("average_age"), F.count("age").alias("documents")]
    return docs.groupBy(*by).agg(*aggs) if by else docs.agg(*aggs)


def registrations_by_month(docs: DataFrame) -> DataFrame:
    reg = timestamps.parse_stored_date(F.col("registration_date"))
    month: Column = F.date_format(reg, "yyyy-MM")
    return (
        docs.select(month.alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count("*").alias("documents"))
    )


def saved_aggregates(docs: DataFrame, k: int = 10) -> DataFrame:
    """The three promised aggregates in one long table: report, grp, value."""
    nat = count_by(docs, "nat", "n").select(
        F.lit("users_by_nationality").alias("report"),
        F.col("nat").alias("grp"),
        F.col("n").cast("double").alias("value"),
    )
    avg = docs.agg(F.avg("age").alias("value")).select(
        F.lit("average_age").alias("report"), F.lit(None).cast("string").alias("grp"), "value"
    )
    dom = rank_by_count(count_by(docs, "email_domain", "n"), "email_domain", "n", k).select(
        F.lit("top_email_domains").alias("report"),
        F.col("email_domain").alias("grp"),
        F.col("n").cast("double").alias("value"),
    )
    return nat.unionByName(avg).unionByName(dom)


def dashboard(docs: DataFrame) -> dict[str, DataFrame]:
    """The three chart datasets of the dashboard, from one projection of the documents.

    * ``age_by_gender`` – bars: per gender the sum of ages (the stacked bar height the chart
      shows), with count and mean beside it;
    * ``registration_vs_age`` – one point per document;
    * ``nationality_count`` – documents per nationality, most first.
    """
    return {
        "age_by_gender": age_summary(docs, ["gender"]),
        "registration_vs_age": coerce_dates(docs).select("doc_id", "registration_date", "age"),
        "nationality_count": rank_by_count(count_by(docs, "nat", "users"), "nat", "users"),
    }


def chart_points(docs: DataFrame) -> DataFrame:
    """Number of documents at every point of the dashboard's three charts.

    Columns a chart does not use are NULL. An unknown gender, age or date is a point as well,
    so that no document is missing from the first two charts.
    """
    charts = {
        "age_by_gender": (docs, ["gender", "age"]),
        "registration_vs_age": (coerce_dates(docs), ["registration_date", "age"]),
        "users_by_nationality": (docs.where(F.col("nat").isNotNull()), ["nat"]),
    }
    types = {"gender": "string", "age": "int", "registration_date": "timestamp", "nat": "string"}
    points = [
        rows.groupBy(*by).agg(F.count("*").alias("documents")).select(
            F.lit(chart).alias("chart"),
            *[F.col(c) if c in by else F.lit(None).cast(t).alias(c) for c, t in types.items()],
            "documents",
        )
        for chart, (rows, by) in charts.items()
    ]
    return points[0].unionByName(points[1]).unionByName(points[2])
