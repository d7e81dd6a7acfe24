"""Session settings the jobs rely on, and where they keep their output.

Every job works in UTC: birth-date parts, ages and insertion dates are defined in
UTC, so :func:`require_utc` pins the session zone before a plan is built.

Written tables go below the shared folder the cluster names in
``spark.checkpoint.dir``; on a cluster the jobs refuse to run without it.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session setting holding the 16-byte column key as hex, for callers that do not pass one.
KEY_CONF = "spark.profileflow.pii.key"
# Environment variable holding the key as hex, read when neither argument nor setting gives one.
KEY_ENV = "PROFILEFLOW_PII_KEY"

# Hides binary literals (such as a key) from plans, event logs and error messages.
REDACTION_REGEX = "(?i)0x[0-9A-F]{16,}|X'[0-9A-F]{16,}'"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.redaction.string.regex": REDACTION_REGEX,
    # Streaming de-duplication keeps every topic position seen; RocksDB keeps that state
    # on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "profileflow",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def require_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; date parts and ages are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def require_store_settings(spark: SparkSession) -> None:
    """Write Parquet timestamps as INT64 microseconds.

    The legacy INT96 encoding carries no min/max statistics, so time-range filters could
    not skip row groups of the stored tables. The setting is read from the session at
    write time (not from writer options), so stores set it before writing.
    """
    key = "spark.sql.parquet.outputTimestampType"
    if spark.conf.get(key) != "TIMESTAMP_MICROS":
        spark.conf.set(key, "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (a machine-local folder is not visible to executors). Only
    a local-mode session without one, where driver and executors share the machine, gets
    a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(
                "spark.checkpoint.dir is not set; jobs write their tables below that shared folder"
            )
        root = tempfile.mkdtemp(prefix="profileflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/profileflow/{job}-{uuid.uuid4().hex[:12]}"


def resolve_key(spark: SparkSession, key: bytes | str | None) -> bytes:
    """The 16-byte AES key: given directly, as hex, or from the session setting or environment."""
    if key is None:
        key = spark.conf.get(KEY_CONF, None) or os.environ.get(KEY_ENV)
        if key is None:
            raise ValueError(f"no encryption key given and neither {KEY_CONF} nor {KEY_ENV} is set")
    if isinstance(key, str):
        key = bytes.fromhex(key)
    if len(key) != 16:
        raise ValueError("the column key must be 16 bytes (AES-128)")
    # Sessions built elsewhere would show the key in their plans.
    if spark.conf.get("spark.sql.redaction.string.regex", None) is None:
        spark.conf.set("spark.sql.redaction.string.regex", REDACTION_REGEX)
    return key
