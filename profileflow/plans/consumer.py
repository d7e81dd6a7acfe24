"""The consumer job in batch: landed profile messages to history, analytics and rejects.

One read of the messages feeds all three tables: the narrow pass (decode, parse once,
validate, derive, encrypt) is persisted and then written to each store, history first,
then analytics, then rejects. Validation happens once, before any write, so both stores
receive exactly the same accepted messages. Every write is idempotent: running the job
again on the same input leaves the three tables unchanged.

Only ciphertext of the five personal fields is ever written; the login block (with its
plaintext password) is never projected.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from profileflow.functions import derive
from profileflow.operators import profiles as P
from profileflow.operators import reports as R
from profileflow.session import fresh_output_dir, require_utc, resolve_key
from profileflow.sinks import store
from profileflow.sources import tables

DEFAULT_AS_OF = derive.DEFAULT_AS_OF


@dataclass(frozen=True)
class ConsumerOutput:
    """Where one run of the consumer job wrote its tables."""

    root: str
    history: str
    analytics: str
    rejects: str
    fanout: str
    latest: str


def write_curated(
    spark: SparkSession,
    curated: DataFrame,
    out: ConsumerOutput,
    load_id: str,
    maintain_latest: bool = False,
    placed: bool = False,
) -> None:
    """Fan one curated load out to the stores, history first.

    Each write is idempotent for a given load, so a load written again after a failure
    (a replayed micro-batch) leaves every table as one successful write would.

    The rows are brought together and sorted once, by history key: copies of a message share it
    too, so each store only filters what is kept of that pass. ``placed`` says that the rows come
    from messages in ranges of their insertion time; then no profile is moved any more.
    """
    curated = P.with_repeats_marked(curated).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        messages = curated.where(~F.col(P.IS_COPY))
        # Without a shuffle before the write, small loads would get a file for each partition.
        files = spark.sparkContext.defaultParallelism
        history_rows = P.accepted(messages).where(F.col(P.IS_NEWEST)).select("seq", *P.HISTORY_COLUMNS)
        store.upsert_history(spark, out.history, history_rows, resolved=True, placed=placed)
        sent = Observation(f"delivered-{load_id}")
        documents = P.accepted(messages).select("seq", *P.ANALYTICS_COLUMNS)
        documents = documents.observe(sent, F.count(F.lit(1)).alias("messages"))
        store.write_load(documents.coalesce(files), out.analytics, load_id)
        rejected = messages.where(F.col("reject_reason").isNotNull()).select(*P.REJECT_COLUMNS)
        store.write_load(rejected.coalesce(files), out.rejects, load_id)
        store.write_load(_fanout_log(spark, sent.get["messages"]), out.fanout, load_id)
        if maintain_latest:
            store.upsert_latest(spark, out.latest, history_rows)
    finally:
        curated.unpersist()


def _fanout_log(spark: SparkSession, messages: int) -> DataFrame:
    """Distinct accepted messages handed to each store by this load (one row per store).

    Both stores are fed from the same persisted, validated rows, so one count (observed
    while the analytics documents were written) holds for both.
    """
    return spark.createDataFrame(
        [("history", messages), ("analytics", messages)], "store string, messages long"
    )


def output_at(root: str) -> ConsumerOutput:
    paths = store.table_paths(root)
    return ConsumerOutput(
        root,
        paths["history"],
        paths["analytics"],
        paths["rejects"],
        paths["fanout"],
        paths["latest"],
    )


def run_consumer_batch(
    spark: SparkSession,
    messages: DataFrame,
    out_root: str,
    load_id: str,
    key: bytes | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> ConsumerOutput:
    """Curate ``messages`` and write history, analytics and rejects below ``out_root``.

    ``load_id`` names this load: loads with different names add up, and one written again
    under its name replaces itself.
    """
    require_utc(spark)
    k = resolve_key(spark, key)
    out = output_at(out_root)
    write_curated(spark, P.curated_profiles(P.by_insertion_time(messages), k, as_of), out, load_id, placed=True)
    return out


# Stored consumer outputs already built in this process, by state of the input and settings.
_BUILT: dict[tuple, ConsumerOutput] = {}


def consumer_tables(
    spark: SparkSession,
    tables_dir: str,
    key: bytes | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> ConsumerOutput:
    """The consumer job's tables for the messages in ``tables_dir``, built once while they don't change.

    Queries over the stored history read these tables instead of re-running the job. When
    message files have been added or replaced since, the job runs again.
    """
    k = resolve_key(spark, key)
    state = tables.table_state(spark, tables.table_path(tables_dir, tables.MESSAGES))
    ident = (spark.sparkContext.applicationId, state, k, as_of)
    if ident not in _BUILT:
        root = fresh_output_dir(spark, "consumer")
        _BUILT[ident] = run_consumer_batch(spark, tables.messages_in(spark, tables_dir), root, "all", k, as_of)
    return _BUILT[ident]


def curate_profiles_batch(
    spark: SparkSession, tables_dir: str, key: bytes | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the consumer job over ``tables_dir`` and return the written history.

    The job's tables become the session's consumer tables for that input, so the reports
    that follow read them instead of running the job again (a rerun would change nothing).
    """
    out = consumer_tables(spark, tables_dir, key, as_of)
    return store.read_history(spark, out.history).select(*P.HISTORY_COLUMNS)


def write_history(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Write the history table alone and read it back."""
    require_utc(spark)
    k = resolve_key(spark, key)
    path = fresh_output_dir(spark, "history")
    curated = P.curated_profiles(P.by_insertion_time(tables.messages_in(spark, tables_dir)), k)
    store.upsert_history(spark, path, P.history_rows(curated), placed=True)
    return store.read_history(spark, path).select(*P.HISTORY_COLUMNS)


def write_analytics(
    spark: SparkSession, tables_dir: str, key: bytes | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Append one analytics document per accepted message and read the table back."""
    require_utc(spark)
    k = resolve_key(spark, key)
    path = fresh_output_dir(spark, "analytics")
    curated = P.curated_profiles(tables.messages_in(spark, tables_dir), k, as_of)
    store.write_load(P.analytics_rows(curated), path, "batch")
    return store.read_analytics(spark, path).select(*P.ANALYTICS_COLUMNS)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.lit(name).alias("what"), F.count("*").alias("n"))


def _one_row(counts: DataFrame, names: list[str]) -> DataFrame:
    return counts.agg(
        *[F.sum(F.when(F.col("what") == n, F.col("n"))).cast("long").alias(n) for n in names]
    )


def counts_of(spark: SparkSession, out: ConsumerOutput) -> DataFrame:
    """Received, accepted, rejected and history rows of a consumer output, from its logs.

    Reads the per-load delivery log and the reject table; the history row count comes
    from Parquet footers, without reading history rows.
    """
    counts = (
        store.read_fanout(spark, out.fanout)
        .where(F.col("store") == "analytics")
        .agg(F.lit("accepted").alias("what"), F.sum("messages").alias("n"))
        .unionByName(_count(store.read_rejects(spark, out.rejects), "rejected"))
        .unionByName(_count(store.read_history(spark, out.history).select(), "history_rows"))
    )
    row = _one_row(counts, ["accepted", "rejected", "history_rows"]).fillna(0)
    return row.select(
        (F.col("accepted") + F.col("rejected")).alias("received"),
        "accepted",
        "rejected",
        "history_rows",
    )


def ingest_counts(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Messages received, accepted (one analytics document each), rejected, and history rows."""
    return counts_of(spark, consumer_tables(spark, tables_dir, key))


def fan_out(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Rows stored and accepted messages delivered, per store, for one consumer run."""
    out = consumer_tables(spark, tables_dir, key)
    sent = store.read_fanout(spark, out.fanout).groupBy("store").agg(
        F.sum("messages").alias("messages")
    )
    rows = _count(store.read_history(spark, out.history), "history").unionByName(
        _count(store.read_analytics(spark, out.analytics), "analytics")
    )
    return rows.select(F.col("what").alias("store"), F.col("n").alias("rows")).join(
        sent, "store"
    ).select("store", "rows", F.col("messages").cast("long"))


def history_upsert_merge(
    spark: SparkSession,
    tables_dir: str,
    boundary: int | None = None,
    key: bytes | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build history from messages before ``boundary``, then merge the later load into it.

    The later load inserts new keys and replaces stored keys it writes with a higher seq;
    the merge is run twice to show it is idempotent. Without a boundary the middle of the
    seq range is used (one small aggregate).
    """
    require_utc(spark)
    k = resolve_key(spark, key)
    messages = tables.messages_in(spark, tables_dir)
    if boundary is None:
        lo, hi = messages.agg(F.min("seq"), F.max("seq")).first()
        boundary = (lo + hi) // 2 if lo is not None else 0
    path = fresh_output_dir(spark, "merge")
    early = messages.where(F.col("seq") < boundary)
    late = messages.where(F.col("seq") >= boundary)
    store.upsert_history(spark, path, P.history_rows(P.curated_profiles(early, k, as_of)))
    late_rows = P.history_rows(P.curated_profiles(late, k, as_of))
    store.upsert_history(spark, path, late_rows)
    store.upsert_history(spark, path, late_rows)
    return store.read_history(spark, path).select(*P.HISTORY_COLUMNS)


def ensure_tables(spark: SparkSession, tables_dir: str, key: bytes | None = None, database: str | None = None) -> DataFrame:
    """Register the consumer's stored tables in the catalog and report their row counts.

    Without a name, the database is named after the output folder, so outputs don't mix.
    """
    from profileflow.sinks.catalog import ensure_tables as create

    out = consumer_tables(spark, tables_dir, key)
    database = database or "profiles_" + hashlib.sha256(out.root.encode()).hexdigest()[:12]
    names = create(spark, database, {"history": out.history, "analytics": out.analytics, "rejects": out.rejects})
    counts = None
    for name in names:
        one = spark.table(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def refresh_dashboard(
    spark: SparkSession, tables_dir: str, key: bytes | None = None, as_of: dt.date = DEFAULT_AS_OF, path: str | None = None
) -> DataFrame:
    """Bring the analytics table at ``path`` up to date and return the points of the dashboard's charts.

    The table holds the documents of all messages and, as a load of its own, those of the older
    export. Each refresh replaces its own two loads and keeps all others in the table.
    """
    require_utc(spark)
    path = path or fresh_output_dir(spark, "dashboard-documents")
    curated = P.curated_profiles(tables.messages_in(spark, tables_dir), resolve_key(spark, key), as_of)
    store.write_load(P.analytics_rows(curated), path, "messages")
    older = R.coerce_dates(tables.analytics_docs_in(spark, tables_dir))
    store.write_load(older.select(F.lit(None).cast("long").alias("seq"), *P.ANALYTICS_COLUMNS), path, "export")
    return R.chart_points(store.read_analytics(spark, path))
