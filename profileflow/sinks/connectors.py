"""Writers for live stores: Kafka for published profiles, MongoDB and Cassandra for tables.

Each needs its Spark connector on the classpath; the frames they take are the same ones
the Parquet stores receive, so a deployment swaps the writer and keeps every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (msg_key, value) rows as Kafka records; a NULL key leaves records unkeyed."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def append_to_mongodb(docs: DataFrame, uri: str, database: str, collection: str) -> None:
    """Append analytics documents to a MongoDB collection."""
    (
        docs.write.format("mongodb")
        .mode("append")
        .option("connection.uri", uri)
        .option("database", database)
        .option("collection", collection)
        .save()
    )


def upsert_to_cassandra(history: DataFrame, keyspace: str, table: str) -> None:
    """Write history rows to a Cassandra table keyed by (email, insertion_timestamp).

    Cassandra writes are upserts by primary key, so repeating a load is idempotent.
    """
    (
        history.write.format("org.apache.spark.sql.cassandra")
        .mode("append")
        .option("keyspace", keyspace)
        .option("table", table)
        .save()
    )
