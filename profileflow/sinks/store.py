"""The three stored tables of the consumer job, as Parquet folders.

* **history** – partitioned by ``ingest_date`` (UTC date of the insertion time), rows
  clustered by email and newest first inside each file. Columns: the 20 history columns,
  ``seq`` of the writing message and the partition column. Writes are upserts: a load
  is appended, except on dates where it repeats stored keys. Those are rewritten (dynamic
  partition overwrite), merged with what they held, so repeating a load leaves the table
  as it was.
* **analytics** – append-only documents, one per accepted message, partitioned by
  ``load_id``. A load is rewritten as a whole when it is written again, so a replayed
  batch replaces, not repeats, its rows.
* **rejects** – quarantine rows (seq, arrival_ts, reason), partitioned by ``load_id`` in
  the same way. They never hold the payload.

Partition replacement is Spark's own commit protocol, which removes a partition before its new
files take its place. A rewrite is therefore noted beside the table with the folder that holds
the merged rows, and one that was interrupted is finished before the table is next written.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from profileflow.operators.history import INGEST_DATE, resolve_keys, with_ingest_date
from profileflow.schemas import ANALYTICS_COLUMNS, HISTORY_COLUMNS, HISTORY_KEY
from profileflow.session import fresh_output_dir, require_store_settings

LOAD_ID = "load_id"

HISTORY_STORE_SCHEMA = T.StructType(
    [
        *[
            T.StructField(
                c,
                T.TimestampType()
                if c in ("dob_date", "registration_date", "insertion_timestamp")
                else T.StringType(),
            )
            for c in HISTORY_COLUMNS
        ],
        T.StructField("seq", T.LongType()),
        T.StructField(INGEST_DATE, T.DateType()),
    ]
)

_TS = ("dob_date", "registration_date", "insertion_timestamp")
ANALYTICS_STORE_SCHEMA = T.StructType(
    [
        *[
            T.StructField(
                c,
                T.TimestampType() if c in _TS else (T.IntegerType() if c == "age" else T.StringType()),
            )
            for c in ANALYTICS_COLUMNS
        ],
        T.StructField("seq", T.LongType()),
        T.StructField(LOAD_ID, T.StringType()),
    ]
)

REJECT_STORE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField(LOAD_ID, T.StringType()),
    ]
)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written to a table."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(jpath) and len(fs.listStatus(jpath)) > 0
    )


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table; no rows if nothing has been written to it yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history table (with ``seq`` and ``ingest_date``)."""
    return spark.read.schema(HISTORY_STORE_SCHEMA).parquet(path)


def read_analytics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ANALYTICS_STORE_SCHEMA).parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECT_STORE_SCHEMA).parquet(path)


FANOUT_STORE_SCHEMA = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField(LOAD_ID, T.StringType()),
    ]
)


def read_fanout(spark: SparkSession, path: str) -> DataFrame:
    """Per load and store, how many distinct accepted messages were handed over."""
    return spark.read.schema(FANOUT_STORE_SCHEMA).parquet(path)


def _write_history_partitions(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows into their date partitions with few files per date.

    Range partitioning on (date, email, time) gives each task a contiguous run of dates, so
    the table does not fill with one small file per task and date; the sampled range bounds
    split a busy day, and a busy account's day, over several tasks.
    Inside each file rows are clustered by email, newest first, which keeps Parquet
    row-group statistics selective for lookups by email.
    """
    rows = rows.select(*HISTORY_COLUMNS, "seq", INGEST_DATE)
    _write_placed_history(rows.repartitionByRange(INGEST_DATE, "email", "insertion_timestamp"), path, mode)


def _write_placed_history(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows whose partitions have few dates each, without moving them."""
    require_store_settings(rows.sparkSession)
    (
        rows.select(*HISTORY_COLUMNS, "seq", INGEST_DATE)
        .sortWithinPartitions(INGEST_DATE, "email", F.col("insertion_timestamp").desc())
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(INGEST_DATE)
        .parquet(path)
    )


def upsert_history(
    spark: SparkSession, path: str, rows: DataFrame, resolved: bool = False, placed: bool = False
) -> None:
    """Merge history rows (with ``seq``) into the table at ``path``.

    A new key is inserted; a stored key is replaced when the new row has a higher ``seq``.
    ``resolved`` says that no key is repeated in ``rows``, ``placed`` that they are in ranges of
    their insertion time.

    Keys rarely repeat, so the stored side is first probed with the load's keys, reading
    only the key columns of the insertion dates the load touches (a semi-join on the
    partition column, which Spark turns into dynamic partition pruning):

    * dates without a repeated key: their rows are appended as new files (work in proportion
      to the load, not to the dates it touches);
    * dates with one (versions in the same millisecond, or a load written again after a
      failure): they are merged and rewritten. The merged rows go to a staging table below
      the checkpoint folder first, so the overwrite never reads the files it replaces.
    """
    require_store_settings(spark)
    write = _write_placed_history if placed else _write_history_partitions
    new = with_ingest_date(rows.select(*HISTORY_COLUMNS, "seq"))
    if not resolved:
        new = resolve_keys(new)
    if not exists(spark, path):
        write(new, path)
        return
    finish_rewrite(spark, path, HISTORY_STORE_SCHEMA, _write_history_partitions)
    # The load is read by the key probe and by the write; keep it instead of deriving twice.
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = stored_on_touched_dates(spark, path, new)
        # One value per calendar day at most.
        dates = [r[0] for r in repeated_keys(stored, new).select(INGEST_DATE).distinct().collect()]
        if not dates:
            write(new, path, mode="append")
            return
        repeated = F.col(INGEST_DATE).isin(dates)
        merged = resolve_keys(read_history(spark, path).where(repeated).unionByName(new.where(repeated)))
        staging = fresh_output_dir(spark, "history-merge")
        merged.write.mode("errorifexists").parquet(staging)
        fresh = new.where(~repeated | F.col(INGEST_DATE).isNull())
        write(fresh, path, mode="append")
    finally:
        new.unpersist()
    rewrite_from(spark, staging, path, HISTORY_STORE_SCHEMA, _write_history_partitions)


# Names the staging folder of a rewrite under way; empty when there is none. Readers of the
# table skip it, because its name begins with an underscore.
REWRITE_NOTE = "_rewrite"


def _note_rewrite(spark: SparkSession, path: str, staging: str) -> None:
    jvm = spark.sparkContext._jvm
    note = jvm.org.apache.hadoop.fs.Path(path, REWRITE_NOTE)
    out = note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(note, True)
    try:
        out.write(bytearray(f"{staging}\n".encode()))
    finally:
        out.close()


def _noted_rewrite(spark: SparkSession, path: str) -> str:
    """The staging folder of an interrupted rewrite, or an empty text."""
    jvm = spark.sparkContext._jvm
    note = jvm.org.apache.hadoop.fs.Path(path, REWRITE_NOTE)
    fs = note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(note):
        return ""
    stream = fs.open(note)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    # Without its line break the note was cut off, before anything was overwritten.
    return text[:-1] if text.endswith("\n") else ""


def rewrite_from(
    spark: SparkSession, staging: str, path: str, schema: T.StructType, write: Callable[[DataFrame, str], None]
) -> None:
    """Replace partitions of the table by the staged ones, so that it can be finished later."""
    _note_rewrite(spark, path, staging)
    write(spark.read.schema(schema).parquet(staging), path)
    _note_rewrite(spark, path, "")
    _remove_own_dir(spark, staging)


def finish_rewrite(
    spark: SparkSession, path: str, schema: T.StructType, write: Callable[[DataFrame, str], None]
) -> None:
    """Finish a rewrite that was interrupted; the staging folder of that run stays."""
    if staging := _noted_rewrite(spark, path):
        write(spark.read.schema(schema).parquet(staging), path)
        _note_rewrite(spark, path, "")


def stored_on_touched_dates(spark: SparkSession, path: str, new: DataFrame) -> DataFrame:
    """Stored history rows on the insertion dates ``new`` touches (pruned at run time)."""
    touched = new.select(INGEST_DATE).distinct()
    return read_history(spark, path).join(touched, INGEST_DATE, "left_semi")


def repeated_keys(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored keys that ``new`` writes again; reads only the key columns."""
    return stored.select(INGEST_DATE, *HISTORY_KEY).join(
        new.select(INGEST_DATE, *HISTORY_KEY), [INGEST_DATE, *HISTORY_KEY], "left_semi"
    )


def _remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


LATEST_BUCKET = "email_bucket"
LATEST_STORE_SCHEMA = T.StructType(
    [
        *[f for f in HISTORY_STORE_SCHEMA.fields if f.name != INGEST_DATE],
        T.StructField(LATEST_BUCKET, T.IntegerType()),
    ]
)


# The table is compacted when its buckets have this many files each.
LATEST_FILES = 50


def upsert_latest(spark: SparkSession, path: str, rows: DataFrame, buckets: int = 16) -> None:
    """Keep, per email, the version with the greatest (insertion_timestamp, seq).

    A load appends the newest version of each of its own users, so it costs what it holds and not
    what the table holds. :func:`read_latest` takes the newest of what was appended; a late message
    never displaces a newer one, and a load written again changes nothing. Now and then the table,
    which is partitioned by a hash bucket of the email, is rewritten with the newest versions alone.
    """
    require_store_settings(spark)
    bucket = F.pmod(F.xxhash64("email"), F.lit(buckets)).cast("int")
    new = newest_per_email(rows.select(*HISTORY_COLUMNS, "seq").withColumn(LATEST_BUCKET, bucket))
    if exists(spark, path):
        finish_rewrite(spark, path, LATEST_STORE_SCHEMA, _write_latest)
    _write_latest(new, path, "append")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    content = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder)
    if content.getFileCount() > buckets * LATEST_FILES:
        staging = fresh_output_dir(spark, "latest-merge")
        read_latest(spark, path).write.mode("errorifexists").parquet(staging)
        rewrite_from(spark, staging, path, LATEST_STORE_SCHEMA, _write_latest)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of each user; no rows if no message has been accepted yet."""
    return newest_per_email(spark.read.schema(LATEST_STORE_SCHEMA).parquet(path))


def _write_latest(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the buckets of ``rows``, each in as few files as its size allows."""
    (
        rows.hint("rebalance", LATEST_BUCKET)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LATEST_BUCKET)
        .parquet(path)
    )


def newest_per_email(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("email").orderBy(F.col("insertion_timestamp").desc(), F.col("seq").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def write_load(df: DataFrame, path: str, load_id: str) -> None:
    """Write one load of an append-only table, replacing that load if it was written before."""
    require_store_settings(df.sparkSession)
    (
        df.withColumn(LOAD_ID, F.lit(str(load_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_ID)
        .parquet(path)
    )


def replace_history(rows: DataFrame, path: str) -> None:
    """Replace the history of the dates in ``rows``, read from another history table and not from this one.

    That table has few files per date, so its rows are written as they are read.
    """
    _write_placed_history(rows, path)


def replace_loads(documents: DataFrame, path: str) -> None:
    """Replace all loads that ``documents`` belong to, which must not be read from the table itself."""
    require_store_settings(documents.sparkSession)
    (
        documents.hint("rebalance", LOAD_ID)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_ID)
        .parquet(path)
    )


# Characters that Spark writes as % and two hex digits in the folder names of partitions.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def empty_partitions(spark: SparkSession, path: str, column: str, values: list, schema: T.StructType) -> None:
    """Replace partitions by empty ones, which an overwrite without rows for them would leave alone."""
    none = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != column]))
    for value in values:
        folder = _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", str(value)) if value is not None else "__HIVE_DEFAULT_PARTITION__"
        none.write.mode("overwrite").parquet(f"{path}/{column}={folder}")


def write_anew(spark: SparkSession, old: str, root: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Write all tables of the stores at ``old`` to new ones at ``root``.

    ``change`` is applied to history and analytics. The newest versions follow from the new history;
    rejects and delivery counts hold nothing about users and are copied.
    """
    require_store_settings(spark)
    was, paths = table_paths(old), table_paths(root)
    _write_history_partitions(change(read_history(spark, was["history"])), paths["history"], mode="errorifexists")
    change(read_analytics(spark, was["analytics"])).write.mode("errorifexists").partitionBy(LOAD_ID).parquet(paths["analytics"])
    for name, read in (("rejects", read_rejects), ("fanout", read_fanout)):
        read(spark, was[name]).write.mode("errorifexists").partitionBy(LOAD_ID).parquet(paths[name])
    if exists(spark, was["latest"]):
        upsert_latest(spark, paths["latest"], read_history(spark, paths["history"]))


def table_paths(root: str) -> dict[str, str]:
    """Locations of the stored tables below an output root."""
    return {name: os.path.join(root, name) for name in ("history", "analytics", "rejects", "fanout", "latest")}
