"""Which history files hold which users, so that a lookup opens only the files of the users it is about.

The history lies in folders by insertion date, and a user may have versions on any date. Without an
index, finding one user means opening every file of every date.

The index goes by file. A stored file never changes, so what the index says of it stays true for as
long as it exists, whatever was appended, merged or rewritten since. Files that the index doesn't know yet are
searched as well: an index that is behind costs time, never rows. It holds encrypted emails only.
When stores are written anew, after an erasure or a key change, index the new ones in a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions import crypto
from profileflow.sinks import store

USERS_SCHEMA, FILES_SCHEMA = "email string, file string", "file string"


def refresh(spark: SparkSession, history: str, index: str) -> int:
    """Add the history files that the index lacks, and return their number.

    Costs what was written since the last time. A refresh that was stopped is simply repeated.
    """
    files, known = _files(spark, history), _indexed(spark, index)
    new = [path for name, path in files.items() if name not in known]
    if new:
        # Sorted by email, so that a lookup skips most of the index by its column statistics.
        users = _read(spark, history, new).select("email", _file().alias("file")).distinct()
        users.repartitionByRange("email", "file").sortWithinPartitions("email").write.mode("append").parquet(f"{index}/users")
        # Files count as indexed only once all their users are.
        names = spark.createDataFrame([(name,) for name in files if name not in known], FILES_SCHEMA)
        names.coalesce(1).write.mode("append").parquet(f"{index}/files")
    return len(new)


def versions_of(spark: SparkSession, history: str, index: str, emails: Sequence[str], key: bytes) -> DataFrame:
    """Every stored version of the users with these plaintext emails, matched exactly.

    Emails are a short list, such as people who ask what is stored about them. Repeated and unknown ones
    change nothing, and no emails give no rows.
    """
    wanted = F.col("email").isin([crypto.encrypt_literal(email, key) for email in emails]) if emails else F.lit(False)
    files = _files(spark, history)
    holding = _holding(spark, index, wanted)
    unknown = files.keys() - _indexed(spark, index)
    found = [files[name] for name in sorted((holding & files.keys()) | unknown)]
    if not found:
        return spark.createDataFrame([], store.HISTORY_STORE_SCHEMA)
    return _read(spark, history, found).where(wanted)


def _read(spark: SparkSession, history: str, files: list[str]) -> DataFrame:
    return spark.read.schema(store.HISTORY_STORE_SCHEMA).option("basePath", history).parquet(*files)


def _file() -> Column:
    """Date folder and name of a row's file."""
    return F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0)


def _files(spark: SparkSession, history: str) -> dict[str, str]:
    """Path of every history file by its date folder and name."""
    return {"/".join(path.split("/")[-2:]): path for path in store.read_history(spark, history).inputFiles()}


def _indexed(spark: SparkSession, index: str) -> set[str]:
    """Files that the index covers; no more names than Spark lists when it opens the table."""
    return {row.file for row in store.read_or_empty(spark, f"{index}/files", FILES_SCHEMA).collect()}


def _holding(spark: SparkSession, index: str, wanted: Column) -> set[str]:
    users = store.read_or_empty(spark, f"{index}/users", USERS_SCHEMA)
    return {row.file for row in users.where(wanted).select("file").distinct().collect()}
