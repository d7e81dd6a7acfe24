"""Readers for the landed inputs, always under a declared schema.

Each table is one Parquet dataset (a file or a folder of files) named after the table
inside a tables folder. Batch and streaming readers return the same columns, so every
``DataFrame -> DataFrame`` step works on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profileflow.schemas import ANALYTICS_DOC_SCHEMA, MESSAGE_SCHEMA, RESPONSE_SCHEMA

MESSAGES = "profile_messages"
RESPONSES = "api_responses"
ANALYTICS_DOCS = "analytics_docs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The profile topic as landed: seq, kafka_partition, arrival_ts, msg_key, value."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed profile API replies: response_id, requested_at, status_code, body."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def read_analytics_docs(spark: SparkSession, path: str) -> DataFrame:
    """The analytics collection as exported, every column and row unchanged."""
    return spark.read.schema(ANALYTICS_DOC_SCHEMA).parquet(path)


def table_state(spark: SparkSession, path: str) -> tuple:
    """What identifies the content of a table now: its path, files, bytes and last change."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(jpath)
    return path, content.getFileCount(), content.getLength(), fs.getFileStatus(jpath).getModificationTime()


def messages_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, MESSAGES))


def responses_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_responses(spark, table_path(tables_dir, RESPONSES))


def analytics_docs_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_analytics_docs(spark, table_path(tables_dir, ANALYTICS_DOCS))


def _stream_files(
    spark: SparkSession, schema, path: str, max_files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(jpath):
        # A stream source watches a folder: watch the file's folder for this name only.
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = str(jpath.getParent())
    return reader.parquet(path)


def stream_messages(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed topic read as a stream of new files, with the declared schema.

    Progress (which files were taken) lives in the query's checkpoint, so a restart
    resumes where the last run stopped.
    """
    return _stream_files(spark, MESSAGE_SCHEMA, path, max_files_per_trigger)


def stream_responses(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed API responses read as a stream of new files, with the declared schema."""
    return _stream_files(spark, RESPONSE_SCHEMA, path, max_files_per_trigger)
