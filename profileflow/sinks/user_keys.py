"""A data key for every user, so that destroying it erases the user from all stores at once.

Personal fields are encrypted under the data key of their user, and data keys under a master key. A
stored field begins with the number of its data key, which says nothing about the user. Once a key is
gone, its fields can't be read by anybody, in backups and exports too, and no stored row changes.

Data keys are random bytes of the operating system, drawn in Python: Spark's own random functions are
predictable. The table is dealt into buckets, and destroying keys rewrites those buckets only.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow.functions import crypto
from profileflow.schemas import ENCRYPTED_COLUMNS
from profileflow.session import fresh_output_dir
from profileflow.sinks import store
from profileflow.sinks.store import finish_rewrite, read_or_empty, rewrite_from

BUCKETS = 64
KEYS = T.StructType([*[T.StructField(c, T.StringType()) for c in ("person", "key_number", "data_key")], T.StructField("bucket", T.IntegerType())])


def _bucket(person: Column) -> Column:
    return F.pmod(F.xxhash64(person), F.lit(BUCKETS)).cast("int")


def _write(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    rows = rows.repartition("bucket", "person")
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def _drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers, keys = ([secrets.token_hex(16) for _ in range(len(batch))] for _ in range(2))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers), pa.array(keys)], ["person", "bucket", "key_number", "data_key"])


def known_keys(spark: SparkSession, path: str) -> DataFrame:
    """The table of data keys: the user's encrypted email, the key's number and the encrypted key."""
    if store.exists(spark, path):
        finish_rewrite(spark, path, KEYS, _write)
    return read_or_empty(spark, path, KEYS)


def ensure_keys(spark: SparkSession, path: str, emails: DataFrame, master: bytes) -> None:
    """Draw a data key for each user with an ``email`` in ``emails`` who has none yet."""
    known = known_keys(spark, path)
    people = emails.select(crypto.encrypt_user(F.col("email"), master).alias("person")).where("person IS NOT NULL").distinct()
    people = people.join(known, "person", "left_anti").withColumn("bucket", _bucket(F.col("person")))
    if not store.exists(spark, path):
        # A row without a person keeps a bucket from running empty: Spark replaces only partitions
        # that it has rows for.
        people = people.unionByName(spark.range(BUCKETS).select(F.lit(None).cast("string").alias("person"), F.col("id").cast("int").alias("bucket")))
    drawn = people.mapInArrow(_drawn, "person string, bucket int, key_number string, data_key string")
    drawn = drawn.withColumn("data_key", crypto.encrypt(F.col("data_key"), master, crypto.RANDOMISED))
    _write(drawn.select(*KEYS.names), path, "append")


def destroy_keys(spark: SparkSession, path: str, emails: DataFrame, master: bytes) -> None:
    """Delete the data keys of the users with an ``email`` in ``emails``; those without one don't matter."""
    gone = emails.select(crypto.encrypt_user(F.col("email"), master).alias("person")).distinct()
    keys = known_keys(spark, path)
    buckets = [r[0] for r in keys.join(gone, "person", "left_semi").select("bucket").distinct().collect()]
    if buckets:
        staging = fresh_output_dir(spark, "user-keys")
        keys.where(F.col("bucket").isin(buckets)).join(gone, "person", "left_anti").write.parquet(staging)
        rewrite_from(spark, staging, path, KEYS, _write)


def _opened(keys: DataFrame, master: bytes) -> DataFrame:
    return keys.where("person IS NOT NULL").withColumn("data_key", F.unhex(crypto.decrypt(F.col("data_key"), master, crypto.RANDOMISED)))


def encrypt_per_user(plain: DataFrame, keys: DataFrame, master: bytes) -> DataFrame:
    """Encrypt the personal columns of accepted rows under their user's data key; others become NULL."""
    # Rejected rows get a person of their own, so that they don't meet in one task.
    person = F.when(F.col("reject_reason").isNull(), crypto.encrypt_user(F.col("email"), master)).otherwise(F.col("seq").cast("string"))
    opened = _opened(keys, master).select("person", "key_number", "data_key")
    rows = plain.withColumn("person", person).join(opened, "person", "left")
    field = lambda c: F.concat("key_number", F.lit("."), crypto.encrypt(F.col(c), F.col("data_key")))
    return rows.withColumns({c: field(c) for c in ENCRYPTED_COLUMNS}).drop("person", "key_number", "data_key")


def decrypt_per_user(table: DataFrame, keys: DataFrame, master: bytes) -> DataFrame:
    """``table`` with its personal columns in clear; NULL for users whose key was destroyed."""
    columns = [c for c in ENCRYPTED_COLUMNS if c in table.columns]
    number = F.substring_index(F.coalesce(*columns), ".", 1)
    rows = table.withColumn("key_number", number).join(_opened(keys, master).select("key_number", "data_key"), "key_number", "left")
    clear = {c: crypto.decrypt(F.substring_index(F.col(c), ".", -1), F.col("data_key")) for c in columns}
    return rows.withColumns(clear).select(*table.columns)
