"""Texts in chunks that ask questions about their items and get answers from the whole corpus.

Finding what a corpus repeats means comparing every place of every text with all others. As
one row per place that is far too much to shuffle. Here texts are stored in chunks of about
two megabytes. A chunk hashes its items, drops repeats, and sends each range of hash values
(a bucket) as one row. A bucket compares the items of all chunks and answers each chunk item
by item, in the order it was asked. An item that is everywhere is sent once per chunk, so
frequent passages don't crowd a bucket.

Chunks are stored bucketed by their id, so joining answers to them never moves the texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.words import SLICE_BYTES, slices
from profileflow.session import fresh_output_dir

# Chunks whose items one bucket holds on average; bounds the memory of a task.
CHUNKS_PER_BUCKET = 8


class Chunks:
    """Texts stored in chunks: columns ``chunk``, ``keys`` and ``texts``."""

    def __init__(self, docs: DataFrame, text: str, key: str, size: int = SLICE_BYTES):
        spark = docs.sparkSession

        def chunked(rows):
            for batch in rows:
                for a, b, _, _ in slices(batch.column(1), size):
                    number = uuid.uuid4().int >> 65
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), cell(batch.column(0).slice(a, b - a)), cell(batch.column(1).slice(a, b - a))],
                        ["chunk", "keys", "texts"],
                    )

        name = f"chunks_{uuid.uuid4().hex}"
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = docs.select(F.col(key).cast("long"), F.col(text).cast("string"))
        (
            rows.mapInArrow(chunked, "chunk long, keys array<long>, texts array<string>")
            # Moving the texts once leaves a file per bucket, not one per bucket and task.
            .repartition(parts, "chunk")
            .write.bucketBy(parts, "chunk")
            .options(path=fresh_output_dir(spark, "chunks"), compression="zstd")
            .saveAsTable(name)
        )
        self.table = spark.table(name)
        # The relation keeps its files and buckets; only the name leaves the catalog.
        spark.sql(f"DROP TABLE {name}")
        self.buckets = max(1, -(-self.table.count() // CHUNKS_PER_BUCKET))

    def each(self, work: Callable, schema: str, *answers: DataFrame) -> DataFrame:
        """Rows of ``work(chunk, keys, texts, *answers)`` for every chunk.

        ``keys`` and ``texts`` are Arrow arrays. Each of ``answers`` is a table with ``chunk``
        and other columns; a chunk gets its rows as a list of dictionaries.
        """
        table = self.table
        for i, rows in enumerate(answers):
            columns = [c for c in rows.columns if c != "chunk"]
            lists = rows.groupBy("chunk").agg(F.collect_list(F.struct(*columns)).alias(f"answers_{i}"))
            table = table.join(lists.hint("shuffle_hash"), "chunk", "left")

        def run(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                for i in range(batch.num_rows):
                    chunk, keys, texts, *found = (column[i] for column in batch.columns)
                    yield from work(chunk.as_py(), keys.values, texts.values, *(x.as_py() or [] for x in found))

        return table.mapInArrow(run, schema)


def cell(values: pa.Array) -> pa.Array:
    """One list cell that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def questions(chunk: int, buckets: int, hashes: np.ndarray, *more: np.ndarray, first: int = 0) -> Iterator[pa.RecordBatch]:
    """A row for each bucket with the chunk's items in it; ``hashes`` are sorted.

    Buckets are numbered from ``first``, so that a chunk can ask about items of two kinds.
    """
    # Buckets are found from the items, as a large corpus has far more buckets than a chunk has items.
    width = -(-(1 << 64) // max(buckets, 2))
    bucket = (hashes // np.uint64(width)).astype(np.int64) if buckets > 1 else np.zeros(len(hashes), np.int64)
    heads = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(heads[1:], len(hashes))
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(heads, ends, strict=False)], pa.binary()) for x in (hashes, *more)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(bucket[heads] + first, pa.int32()), pa.array(np.full(len(heads), chunk)), *packed],
        ["bucket", "chunk", "hashes", *(f"more_{i}" for i in range(len(more)))],
    )


def question_schema(more: int = 0) -> str:
    return "bucket int, chunk long, hashes binary" + "".join(f", more_{i} binary" for i in range(more))


def answered(asked: DataFrame, answer: Callable, columns: tuple[str, ...], buckets: int) -> DataFrame:
    """The answers to each chunk: ``chunk``, ``bucket`` and one binary column per answer.

    ``answer(hashes, chunk, *more)`` gets the items of all chunks in a bucket, with the id of
    each item's chunk, and returns one array per column with an entry for every item.
    """

    def run(group: pa.Table) -> pa.Table:
        sizes = np.array([len(x) // 8 for x in group["hashes"].to_pylist()])
        joined = [b"".join(group[c].to_pylist()) for c in group.column_names[2:]]
        chunk = np.repeat(group["chunk"].to_numpy(), sizes)
        found = answer(np.frombuffer(joined[0], np.uint64), chunk, *joined[1:])
        ends = np.cumsum(sizes)
        packed = [pa.array([x[b - n : b].tobytes() for n, b in zip(sizes, ends, strict=True)], pa.binary()) for x in found]
        return pa.Table.from_arrays([group["chunk"], group["bucket"], *packed], ["chunk", "bucket", *columns])

    schema = "chunk long, bucket int" + "".join(f", {c} binary" for c in columns)
    # As many tasks as buckets: their rows are few and their work is not.
    return asked.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(run, schema)


def read_answers(rows: list[dict], column: str, kind: type) -> np.ndarray:
    """A chunk's answers in the order of its items."""
    rows = sorted(rows, key=lambda row: row["bucket"])
    return np.frombuffer(b"".join(row[column] for row in rows), kind)
