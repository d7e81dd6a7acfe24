"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and it takes the vectors that lie within a cap around it. Vectors
with a small angle between them share many caps, so only vectors of one cap are compared. The
directions form a product code: the space is turned at random and cut into two halves, each half
has its own random code words, and every pair of words is a direction. A vector is therefore
decoded to the list of all its caps from two short tables of scores, without trying every
direction.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.components import connected_components
from profileflow.llm.simhash import merge_groups
from profileflow.llm.storage import stored

CAP_ROWS = 128  # vectors that a cap takes on average
CAPS = 24  # caps that take a vector on average
LEAST_CAPS = 12  # caps of a vector that few directions are close to
BLOCK_ROWS = 2048  # vectors of one cap that a task compares with as many others at a time


class ProductCode:
    """Directions of a space with ``dimensions``, for caps that hold a ``share`` of all vectors."""

    def __init__(self, dimensions: int, share: float, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.turn = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        self.cut = (dimensions + 1) // 2
        self.size = max(2, math.ceil(math.sqrt(CAPS / share)))
        self.words = []
        for width in (self.cut, dimensions - self.cut):
            words = rng.normal(size=(self.size, width))
            self.words.append(words / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-300))
        self.height = NormalDist().inv_cdf(1 - share) * math.sqrt(2 / dimensions)

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and cap of all caps that take each of the unit vectors, caps ascending by row."""
        turned = unit @ self.turn
        one, two = turned[:, : self.cut] @ self.words[0].T, turned[:, self.cut :] @ self.words[1].T
        # At least the caps of the best words of each half, if too few reach the height.
        k = min(4, self.size)
        best = np.sort(one)[:, -k:, None] + np.sort(two)[:, None, -k:]
        best = np.sort(best.reshape(len(unit), -1))[:, -min(LEAST_CAPS, k * k)]
        height = np.minimum(self.height, best)[:, None]
        order = np.argsort(-two, axis=1)
        row = np.arange(len(unit))[:, None] * 8.0
        ladder = (row - np.take_along_axis(two, order, 1)).ravel()
        fit = np.searchsorted(ladder, (row - (height - one) + 1e-12).ravel(), "right").reshape(one.shape)
        fit = np.clip(fit - np.arange(len(unit))[:, None] * self.size, 0, self.size)
        flat = fit.ravel()
        at = np.repeat(np.arange(len(flat)), flat)
        step = np.arange(len(at)) - np.repeat(np.cumsum(flat) - flat, flat)
        rows, first = np.divmod(at, self.size)
        caps = first * self.size + order[rows, step]
        order = np.lexsort((caps, rows))
        return rows[order], caps[order]


def near_duplicates(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", group: str = "label", cosine: float = 0.93
) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` and ``component_id``.

    Vectors of the same ``group`` are linked if their cosine, in double precision, is at least
    ``cosine``. ``n_links`` counts the vectors linked with this one, and ``component_id`` is the
    smallest key that links lead to, its own included. No link is below the threshold; a link
    near it can be missed if no cap takes both vectors, which is rare.

    Vectors that are null, empty, zero or have null or non-finite parts, and those without a
    group, have no links. Vectors of different lengths are never compared. ``key`` is a unique
    integer, other columns are ignored, and an empty table gives no rows.
    """
    values = F.col(vector).cast("array<double>")
    sound = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(group).alias("group"), values.alias("vector"), sound.alias("sound"))
    # Equal vectors are one from here on, with their number as weight.
    usable = rows.where(F.col("sound") & F.col("group").isNotNull())
    classes = stored(
        usable.groupBy("group", "vector").agg(F.min("key").alias("first"), F.count("*").alias("copies")), "vectors"
    )
    found = []
    sizes = classes.groupBy("group", F.size("vector").alias("d")).count().groupBy("d").agg(F.max("count").alias("n"))
    for d, n in sizes.collect():
        found.append(_linked(classes.where(F.size("vector") == d), ProductCode(d, min(0.05, CAP_ROWS / n)), cosine))
    if not found:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = stored(links, "vector-links")
    components = connected_components(links.select("first", "root"))
    counts = links.groupBy("first").agg(F.sum("links").alias("links"))
    classes = (
        classes.join(counts, "first", "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select(
            "group", "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    return rows.join(classes, ["group", "vector"], "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id")
    )


def _linked(classes: DataFrame, code: ProductCode, cosine: float) -> DataFrame:
    """``first``, weighted ``links`` and a ``root`` linked with it, for each cap it has links in."""

    def decode(batches):
        for batch in batches:
            x = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
            for a in range(0, len(x), 512):
                part = x[a : a + 512]
                part = part / np.abs(part).max(1, keepdims=True)
                rows, caps = code.decode(part / np.linalg.norm(part, axis=1, keepdims=True))
                ends = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(caps))
                yield pa.RecordBatch.from_arrays([*(c.slice(a, 512) for c in batch.columns), lists], [*batch.schema.names, "caps"])

    kind = classes.schema["group"].dataType.simpleString()
    rows = classes.select("group", "vector", "first", "copies").mapInArrow(
        decode, f"group {kind}, vector array<double>, first long, copies long, caps array<long>"
    )
    rows = stored(rows, "vector-caps").withColumn("cap", F.explode("caps"))
    # A crowded cap is dealt out in blocks, and blocks are paired.
    crowd = rows.groupBy("group", "cap").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("first"), "blocks").cast("int")
    rows = (
        rows.join(crowd, ["group", "cap"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        x = np.stack(table["vector"].to_numpy())
        x = x / np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        cap, low, high = (table[c][0].as_py() for c in ("cap", "low", "high"))
        block = table["block"].to_numpy()
        a, b = (np.flatnonzero(block == side) for side in (low, high))
        near = x[a] @ x[b].T >= cosine
        near &= (a[:, None] < b) if low == high else True
        i, j = np.nonzero(near)
        i, j = a[i], b[j]
        # A pair with an earlier cap in common has been counted there.
        lists = table["caps"].combine_chunks()
        caps, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(x)), lists.value_lengths().to_numpy())
        names, place = np.unique(caps[caps < cap], return_inverse=True)
        member = np.zeros((len(x), len(names)), bool)
        member[owner[caps < cap], place] = True
        member = np.packbits(member, axis=1)
        new = np.ones(len(i), bool)
        for k in range(0, len(i), 1 << 16):
            new[k : k + (1 << 16)] = ~(member[i[k : k + (1 << 16)]] & member[j[k : k + (1 << 16)]]).any(1)
        i, j = i[new], j[new]
        copies, first = table["copies"].to_numpy(), table["first"].to_numpy()
        links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        root = np.arange(len(x))
        merge_groups(root, i, j)
        some = np.flatnonzero(links)
        return pa.table({"first": first[some], "links": links[some].astype(np.int64), "root": first[root[some]]})

    return rows.drop("blocks", "other").groupBy("group", "cap", "low", "high").applyInArrow(compare, "first long, links long, root long")
