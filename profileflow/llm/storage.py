"""Intermediate tables in the shared folder, which end a plan's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profileflow.session import fresh_output_dir


def stored(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps read the files, so a lost executor costs at most the tasks it was running.
    Parquet holds a hundred rows or more in memory before it looks at their size; where a row takes
    megabytes, ``rows_per_file`` keeps that small (0: no limit).
    """
    path = fresh_output_dir(df.sparkSession, job)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
