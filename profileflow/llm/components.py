"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from profileflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component``.

    ``links`` has two long columns; a component is named by its smallest node. Self-links
    and null ends are ignored, and nodes without links do not appear.

    Alternates two star steps, each an aggregate with map-side partial minimums and a join
    that adaptive execution can split, so a node with very many links needs no task of its
    own. The table is stored in the shared folder after each round, and the number of
    rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("to"))
    )
    links, before = _round(links)
    while True:
        links, now = _round(_small_star(_large_star(links)))
        if now == before:
            return links.select("node", F.col("to").alias("component")).union(
                links.select("to", "to").distinct()
            )
        before = now


def _round(links: DataFrame) -> tuple[DataFrame, dict]:
    """The distinct links, stored, and a digest that changes when they do."""
    seen = Observation()
    digest = F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))
    kept = stored(links.distinct().observe(seen, F.count("*").alias("rows"), digest.alias("digest")), "links")
    return kept, seen.get


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node the node knows."""
    both = links.union(links.select("to", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
    larger = links.select(F.col("to").alias("node"), F.col("node").alias("larger"))
    return larger.join(least, "node").select(F.col("larger").alias("node"), F.col("least").alias("to"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = links.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.where("node != to").union(least)
