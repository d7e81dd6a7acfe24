"""Catalog entries for the stored tables, so they can be queried by name in Spark SQL.

``ensure_tables`` creates the database and the three tables over their folders unless they
already exist; the history table is declared partitioned by its insertion date, so SQL
filters on ``ingest_date`` prune folders exactly as the DataFrame readers do.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from profileflow.sinks.store import (
    ANALYTICS_STORE_SCHEMA,
    HISTORY_STORE_SCHEMA,
    INGEST_DATE,
    LOAD_ID,
    REJECT_STORE_SCHEMA,
)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def _folder(location: str) -> str:
    """A location without the local scheme, which Spark adds to plain paths."""
    return re.sub(r"^file:/+", "/", location).rstrip("/")


def ensure_tables(spark: SparkSession, database: str, paths: dict[str, str]) -> list[str]:
    """Create ``database`` and the history, analytics and rejects tables if missing.

    ``paths`` maps each table name to its folder. Existing definitions are left as they
    are, and one over another folder is an error; partitions already on disk are
    registered. Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    specs = {
        "history": (HISTORY_STORE_SCHEMA, INGEST_DATE),
        "analytics": (ANALYTICS_STORE_SCHEMA, LOAD_ID),
        "rejects": (REJECT_STORE_SCHEMA, LOAD_ID),
    }
    names = []
    for table, (schema, part) in specs.items():
        name = f"`{database}`.`{table}`"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
            f"PARTITIONED BY (`{part}`) LOCATION '{_quote(paths[table])}'"
        )
        found = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if _folder(found["Location"]) != _folder(paths[table]):
            raise ValueError(f"{name} already exists over {found['Location']}, not {paths[table]}")
        spark.sql(f"MSCK REPAIR TABLE {name}")
        names.append(f"{database}.{table}")
    return names
