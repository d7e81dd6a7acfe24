"""Files of the positional index stay small enough to be written and read in little memory."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from profileflow.llm.contamination import FILE_BLOCKS, build_index


def test_index_files_hold_few_blocks(spark):
    # Made-up texts of over a megabyte, so that each is a block of its own.
    docs = spark.range(0, 2 * FILE_BLOCKS + 1, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('some word ', 120000)").alias("text"))
    files = [f for path in build_index(docs).inputFiles() for f in glob.glob(path.removeprefix("file:").replace("//", "/"))]
    rows = [pq.ParquetFile(f).metadata.num_rows for f in files]
    assert sum(rows) == 2 * FILE_BLOCKS + 1 and max(rows) <= FILE_BLOCKS
