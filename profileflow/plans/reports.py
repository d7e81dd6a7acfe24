"""Report queries over the stored analytics collection (the dashboard's data).

Each takes the folder that holds the exported collection, or the documents themselves, such
as those the consumer has written: ``users_by_nationality(spark, read_analytics(spark, path))``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators import reports as R
from profileflow.session import fresh_output_dir, require_utc
from profileflow.sources import tables


def _docs(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    require_utc(spark)
    if isinstance(source, str):
        return tables.analytics_docs_in(spark, source)
    if "doc_id" in source.columns:
        return source
    # The consumer's documents are known by the position of their message.
    return source.select(F.lower(F.lpad(F.hex("seq"), 24, "0")).alias("doc_id"), "*")


def scan_analytics(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Every document and column, unchanged, under the declared schema."""
    return _docs(spark, source)


def coerce_dates(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Stored birth and registration dates as UTC timestamps, NULL when unreadable."""
    return R.coerce_dates(_docs(spark, source)).select("doc_id", "dob_date", "registration_date")


def registration_vs_age(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """One (registration date, age) point per document: the scatter chart."""
    return R.coerce_dates(_docs(spark, source)).select("doc_id", "registration_date", "age")


def registrations_by_month(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Documents per UTC month of registration (yyyy-MM)."""
    return R.registrations_by_month(_docs(spark, source))


def users_by_nationality(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Documents per non-NULL nationality: the nationality chart."""
    return R.count_by(_docs(spark, source), "nat", "users")


def rank_nationalities(spark: SparkSession, source: str | DataFrame, k: int | None = None) -> DataFrame:
    """Nationalities ranked by documents (ties by nat); optionally only the top k."""
    counts = users_by_nationality(spark, source)
    return R.rank_by_count(counts, "nat", "users", k)


def age_by_gender(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Per gender: documents and the count, sum, mean, min and max of ages."""
    return R.age_summary(_docs(spark, source), ["gender"])


def age_distribution_by_gender(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Documents per (gender, age)."""
    return R.age_distribution(_docs(spark, source))


def average_age(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Mean of all non-NULL document ages."""
    return R.mean_age(_docs(spark, source))


def average_age_by_nationality(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Mean document age per non-NULL nationality."""
    return R.mean_age(_docs(spark, source).where(F.col("nat").isNotNull()), ["nat"])


def top_email_domains(spark: SparkSession, source: str | DataFrame, k: int = 10) -> DataFrame:
    """The k email domains with most documents, ranked."""
    counts = R.count_by(_docs(spark, source), "email_domain", "documents")
    return R.rank_by_count(counts, "email_domain", "documents", k)


def write_aggregates(
    spark: SparkSession, source: str | DataFrame, k: int = 10, out_path: str | None = None
) -> DataFrame:
    """Save users per nationality, average age and top domains, replacing earlier results."""
    path = out_path or fresh_output_dir(spark, "aggregates")
    R.saved_aggregates(_docs(spark, source), k).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dashboard_datasets(
    spark: SparkSession, source: str | DataFrame, out_path: str | None = None
) -> DataFrame:
    """Load the collection once, save the three chart datasets, return them in long form.

    The four columns the charts use are read once and kept for the three aggregations; each
    dataset is written below ``out_path`` (chart=...). The returned rows are
    (chart, x, y, n): x is the category or registration time as text, y the value drawn.
    """
    path = out_path or fresh_output_dir(spark, "dashboard")
    docs = _docs(spark, source).select(
        "doc_id", "gender", "age", "registration_date", "nat"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for chart, df in R.dashboard(docs).items():
            df.write.mode("overwrite").parquet(f"{path}/chart={chart}")
    finally:
        docs.unpersist()
    bars = spark.read.parquet(f"{path}/chart=age_by_gender").select(
        F.lit("age_by_gender").alias("chart"),
        F.col("gender").alias("x"),
        F.col("age_sum").cast("double").alias("y"),
        F.col("documents").alias("n"),
    )
    points = spark.read.parquet(f"{path}/chart=registration_vs_age").select(
        F.lit("registration_vs_age").alias("chart"),
        F.date_format("registration_date", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("x"),
        F.col("age").cast("double").alias("y"),
        F.lit(1).cast("long").alias("n"),
    )
    nats = spark.read.parquet(f"{path}/chart=nationality_count").select(
        F.lit("nationality_count").alias("chart"),
        F.col("nat").alias("x"),
        F.col("users").cast("double").alias("y"),
        F.col("rank").cast("long").alias("n"),
    )
    return bars.unionByName(points).unionByName(nats)
