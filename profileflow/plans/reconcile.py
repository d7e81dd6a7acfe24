"""Comparing the stores with the topic log, and repairing what crashes and replays did to them.

The log is the truth: the consumer job, run over all of its messages into a folder of its own, gives
the rows that both stores should hold. Only days with a difference are written again, in place.
A repair that was interrupted leaves another difference, so running it again finishes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators.history import INGEST_DATE
from profileflow.operators.reconcile import differences
from profileflow.plans.consumer import ConsumerOutput
from profileflow.schemas import ANALYTICS_COLUMNS, HISTORY_COLUMNS
from profileflow.session import checkpoint_root, fresh_output_dir, require_utc
from profileflow.sinks import store


def reconcile(spark: SparkSession, out: ConsumerOutput, truth: ConsumerOutput) -> DataFrame:
    """Make the history and analytics tables of ``out`` hold what those of ``truth`` hold.

    Returns what was found before the repair: per ``store`` and ``day`` of insertion the rows
    expected, missing and surplus. Stores without a difference are not written to. No other job may
    write to the stores meanwhile.
    """
    require_utc(spark)
    checkpoint_root(spark)
    history = differences(
        store.read_or_empty(spark, out.history, store.HISTORY_STORE_SCHEMA).select(*HISTORY_COLUMNS, INGEST_DATE),
        store.read_history(spark, truth.history).select(*HISTORY_COLUMNS, INGEST_DATE),
        INGEST_DATE,
    )
    analytics = differences(
        _by_day(store.read_or_empty(spark, out.analytics, store.ANALYTICS_STORE_SCHEMA)).select(*ANALYTICS_COLUMNS, INGEST_DATE),
        _by_day(store.read_analytics(spark, truth.analytics)).select(*ANALYTICS_COLUMNS, INGEST_DATE),
        INGEST_DATE,
    )
    found = history.select(F.lit("history").alias("store"), "*").unionByName(
        analytics.select(F.lit("analytics").alias("store"), "*")
    )
    found = found.checkpoint()
    # One row per store and calendar day at most.
    wrong = found.where("missing + surplus > 0").select("store", "day").collect()
    if days := [r["day"] for r in wrong if r["store"] == "history"]:
        _repair_history(spark, out.history, truth.history, days)
    if days := [r["day"] for r in wrong if r["store"] == "analytics"]:
        _repair_analytics(spark, out.analytics, truth.analytics, days)
    return found


def _by_day(documents: DataFrame) -> DataFrame:
    return documents.withColumn(INGEST_DATE, F.to_date("insertion_timestamp"))


def _on(days: list) -> Column:
    """Whether a row is of one of the days, of which one may be NULL."""
    known = F.coalesce(F.col(INGEST_DATE).isin([d for d in days if d is not None]), F.lit(False))
    return known | F.col(INGEST_DATE).isNull() if None in days else known


def _repair_history(spark: SparkSession, path: str, truth: str, days: list) -> None:
    """Write the wrong days again, and empty those on which nothing should be."""
    right = store.read_history(spark, truth).where(_on(days))
    store.replace_history(right, path)
    filled = {r[0] for r in right.select(INGEST_DATE).distinct().collect()}
    store.empty_partitions(spark, path, INGEST_DATE, [d for d in days if d not in filled], store.HISTORY_STORE_SCHEMA)


def _repair_analytics(spark: SparkSession, path: str, truth: str, days: list) -> None:
    """Write the loads that hold documents of wrong days again.

    A document goes back to a load that held it, so that writing the load once more still replaces
    it. Documents that no load held get a load of their own.
    """
    held = _by_day(store.read_or_empty(spark, path, store.ANALYTICS_STORE_SCHEMA))
    loads = [r[0] for r in held.where(_on(days)).select(store.LOAD_ID).distinct().collect()]
    homes = held.where(_on(days)).groupBy("seq").agg(F.min(store.LOAD_ID).alias(store.LOAD_ID))
    right = _by_day(store.read_analytics(spark, truth)).where(_on(days)).drop(store.LOAD_ID)
    right = right.join(homes, "seq", "left").fillna(f"repair-{uuid.uuid4().hex}", [store.LOAD_ID])
    kept = held.where(F.col(store.LOAD_ID).isin(loads) & ~_on(days))
    # The table is both read and replaced, so its new rows are stored elsewhere first.
    staging = fresh_output_dir(spark, "analytics-repair")
    kept.unionByName(right).select(*ANALYTICS_COLUMNS, "seq", store.LOAD_ID).write.parquet(staging)
    new = spark.read.schema(store.ANALYTICS_STORE_SCHEMA).parquet(staging)
    store.replace_loads(new, path)
    filled = {r[0] for r in new.select(store.LOAD_ID).distinct().collect()}
    store.empty_partitions(spark, path, store.LOAD_ID, [x for x in loads if x not in filled], store.ANALYTICS_STORE_SCHEMA)
