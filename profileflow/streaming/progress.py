"""Running streaming queries to their end and tying outputs to their progress store."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

MARKER = "_progress_store"
AVAILABLE_NOW = {"availableNow": True}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def bind_output_to_checkpoint(spark: SparkSession, out_root: str, checkpoint: str) -> None:
    """Record ``checkpoint`` as the progress store of ``out_root``; refuse any other.

    A fresh checkpoint numbers micro-batches from 0 again, so pairing an existing output
    with a new checkpoint would overwrite earlier loads.
    """
    jvm = spark.sparkContext._jvm
    marker, fs = _fs(spark, f"{out_root.rstrip('/')}/{MARKER}")
    wanted = str(jvm.org.apache.hadoop.fs.Path(checkpoint).makeQualified(fs.getUri(), fs.getWorkingDirectory()))
    if fs.exists(marker):
        stream = fs.open(marker)
        try:
            recorded = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
        finally:
            stream.close()
        if recorded != wanted:
            raise ValueError(
                f"output {out_root} belongs to progress store {recorded}, not {wanted}"
            )
        return
    out = fs.create(marker, False)
    try:
        out.write(bytearray(wanted.encode("utf-8")))
    finally:
        out.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if there is none, so that a stream can watch it."""
    folder, fs = _fs(spark, path)
    fs.mkdirs(folder)


def start(
    writer: DataStreamWriter,
    spark: SparkSession | None = None,
    state_partitions: int | None = None,
    trigger: Mapping[str, Any] = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start the query.

    ``state_partitions`` sets how many partitions the query's state (seen positions,
    running totals) is split into. It is fixed when a checkpoint is first used, so it only
    matters for a new checkpoint; without it the session's shuffle partition count applies.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if (spark is not None and state_partitions) else None
    if previous is not None:
        spark.conf.set(key, str(state_partitions))
    try:
        return writer.trigger(**trigger).start()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Give a session other settings for a while.

    A stream notes those of its session with each micro-batch, so they have to be put back before
    the next one.
    """
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def finish(query: StreamingQuery) -> None:
    """Wait until the query ends; raise what made it fail."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_to_completion(
    writer: DataStreamWriter,
    name: str | None = None,
    state_partitions: int | None = None,
    spark: SparkSession | None = None,
    trigger: Mapping[str, Any] = AVAILABLE_NOW,
) -> None:
    """Start the query and wait until it ends: by itself once the available input is drained,
    or, with another ``trigger`` such as ``{"processingTime": "1 minute"}``, when it is stopped.
    """
    if name:
        writer = writer.queryName(name)
    finish(start(writer, spark, state_partitions, trigger))
