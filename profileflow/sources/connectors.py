"""Live sources: the profile topic on Kafka, mapped to the landed message columns.

Requires the Spark Kafka connector on the classpath. Kafka offsets are per partition, so
the topic position ``seq`` combines offset and partition: it is unique across the topic,
increases within each partition, and between partitions the higher offset counts as later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Offsets below 2**48 and at most 2**15 partitions fit one long.
PARTITION_BITS = 15


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The profile topic as a stream with columns seq, kafka_partition, arrival_ts, msg_key, value.

    Starting from the earliest offsets (and from the checkpoint afterwards) means messages
    sent while the consumer was down are not skipped.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )
