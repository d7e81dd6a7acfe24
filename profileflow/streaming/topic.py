"""The profile topic between publisher and consumer: a Kafka topic, or a folder that stands for one.

A record has a key, a value and headers. The headers say which API response a message came from and
when that was fetched. They give a message the same position and time however often it is
published, so one that is repeated after a failure counts once.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.streaming.progress import make_folder

RECORDS = "key binary, value binary, headers array<struct<key: string, value: binary>>"


class Topic(Protocol):
    """Where messages are published to, and read from as a stream."""

    def publish(self, messages: DataFrame) -> None:
        """Add messages with the columns response_id, requested_at, msg_key and value."""

    def messages(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream of messages, as the consumer takes them."""


def to_records(messages: DataFrame) -> DataFrame:
    header = lambda name, value: F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))
    headers = F.array(header("response_id", F.col("response_id")), header("requested_at", F.unix_micros("requested_at")))
    return messages.select(F.col("msg_key").alias("key"), "value", headers.alias("headers"))


def from_records(records: DataFrame) -> DataFrame:
    """Messages as landed: the response's id is their position, and its fetch their arrival."""

    def header(name: str) -> Column:
        return F.filter("headers", lambda h: h["key"] == name)[0]["value"].cast("string").cast("long")

    return records.select(
        header("response_id").alias("seq"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.timestamp_micros(header("requested_at")).alias("arrival_ts"),
        F.col("key").alias("msg_key"),
        "value",
    )


class FolderTopic:
    """Records in Parquet files below a folder, for runs without a broker."""

    def __init__(self, path: str, max_files_per_trigger: int | None = None):
        self.path, self.max_files = path, max_files_per_trigger

    def publish(self, messages: DataFrame) -> None:
        to_records(messages).write.mode("append").parquet(self.path)

    def messages(self, spark: SparkSession) -> DataFrame:
        # The stream needs a folder to watch, even before anything was published.
        make_folder(spark, self.path)
        reader = spark.readStream.schema(RECORDS)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files))
        return from_records(reader.parquet(self.path))


class KafkaTopic:
    """A topic of a Kafka cluster; needs Spark's Kafka connector on the classpath."""

    def __init__(self, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None):
        self.servers, self.topic, self.max_offsets = bootstrap_servers, topic, max_offsets_per_trigger

    def publish(self, messages: DataFrame) -> None:
        records = to_records(messages).write.format("kafka").option("kafka.bootstrap.servers", self.servers)
        records.option("topic", self.topic).option("includeHeaders", "true").save()

    def messages(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.servers)
        reader = reader.option("subscribe", self.topic).option("startingOffsets", "earliest").option("includeHeaders", "true")
        if self.max_offsets:
            reader = reader.option("maxOffsetsPerTrigger", str(self.max_offsets))
        return from_records(reader.load())
