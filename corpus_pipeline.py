"""Clean training corpus from raw documents, in stages that each read what the last one kept.

``run`` applies ``STAGES`` in order to ``documents`` and stores every result, so a stage reads
files rather than a growing plan. A stage takes (spark, docs, tables folder); all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profileflow.llm import queries
from profileflow.llm.storage import stored

STAGES = [
    ("quality classifier", queries.keep_good_documents),
    ("near-duplicate removal", queries.keep_one_of_each_group),
    ("repeated passage removal", queries.without_repeated_passages),
    ("benchmark decontamination", queries.without_benchmark_documents),
    ("mixing to target weights", queries.drawn_for_the_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that all stages keep, as the last one returns them."""
    docs = queries.table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
