"""K-means clusters of integer vectors, found exactly.

Most centroids are ruled out for a vector without looking at all of its components. The space is
turned so that its first axes carry most of the variance; a vector is stored with its first
turned coordinates and the length of the rest. The distance between first coordinates plus the
squared difference of those lengths is never more than the true squared distance, so a centroid
whose bound is above a distance already known cannot be the nearest. Those left are compared in
whole numbers, and the result is that of trying every centroid.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.storage import stored

LEADING = 16  # turned coordinates that are stored
LARGEST = 1 << 27  # of a scaled component, so that a squared distance fits a long for 64 of them
SLACK = 1e-5  # rounding of a bound, as a share of the squared lengths of both vectors
SLICE_ROWS = 4096


@dataclass
class Centroids:
    """Centroids in whole numbers, and what their bounds are computed from."""

    values: np.ndarray
    axes: np.ndarray

    def __post_init__(self):
        self.leading, self.rest = turned(self.values, self.axes)

    def nearest(self, x: np.ndarray, leading: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row of ``x`` (the smaller on ties), and its squared distance."""
        squares = lambda v: np.einsum("ij,ij->i", v, v, dtype=np.float64)
        bound = squares(leading)[:, None] + squares(self.leading) - 2 * leading @ self.leading.T
        bound += (rest[:, None] - self.rest) ** 2
        bound -= SLACK * (squares(x)[:, None] + squares(self.values)) + 1e-6
        likely = bound.argmin(1)
        known = ((x - self.values[likely]) ** 2).sum(1)
        row, centre = np.nonzero(bound <= known[:, None])
        exact = np.full(bound.shape, np.iinfo(np.int64).max)
        exact[np.arange(len(x)), likely] = known
        for a in range(0, len(row), 4 * SLICE_ROWS):
            r, c = row[a : a + 4 * SLICE_ROWS], centre[a : a + 4 * SLICE_ROWS]
            exact[r, c] = ((x[r] - self.values[c]) ** 2).sum(1)
        found = exact.argmin(1)
        return found, exact[np.arange(len(x)), found]


def turned(x: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First turned coordinates of each row, and the length of what they leave."""
    leading = x @ axes
    left = x - leading @ axes.T
    return leading, np.sqrt(np.einsum("ij,ij->i", left, left))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _sums(rows: DataFrame, per_batch, width: int, kind: str = "long") -> dict[int, list]:
    """Sums over all rows of one array for each small number that ``per_batch`` gives.

    ``per_batch`` turns an Arrow batch into numbers and arrays; every task adds up its own before
    Spark adds up those of the tasks. The driver gets the totals only.
    """

    def batches(found):
        total: dict[int, np.ndarray] = {}
        for batch in found:
            for number, values in per_batch(batch):
                total[number] = total.get(number, 0) + values
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array([v.tolist() for v in total.values()])],
                ["number", "sums"],
            )

    parts = rows.mapInArrow(batches, f"number int, sums array<{kind}>").select("number", F.posexplode("sums").alias("at", "part"))
    # Totals of whole numbers may need more than a long.
    part = F.col("part").cast("decimal(38,0)") if kind == "long" else F.col("part")
    out: dict[int, list] = {}
    for number, at, total in parts.groupBy("number", "at").agg(F.sum(part)).collect():
        out.setdefault(number, [0] * width)[at] = int(total) if kind == "long" else total
    return out


def _principal_axes(rows: DataFrame, dimensions: int) -> np.ndarray:
    """The directions of most variance over all vectors, as columns."""

    def products(batch):
        x = _matrix(batch.column(0), np.float64)
        x = np.column_stack([x, np.ones(len(x))])
        yield from enumerate(x.T @ x)

    found = _sums(rows.select("vector"), products, dimensions + 1, "double")
    table = np.array([found[i] for i in range(dimensions + 1)], np.float64)
    mean = table[-1, :-1] / table[-1, -1]
    _, axes = np.linalg.eigh(table[:-1, :-1] / table[-1, -1] - np.outer(mean, mean))
    return axes[:, ::-1][:, :LEADING].copy()


def clusters(
    vectors: DataFrame,
    vector: str = "embedding",
    key: str = "vec_id",
    dimensions: int = 64,
    k: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """One row per usable vector: ``key``, ``cluster``, ``distance`` and figures of its cluster.

    A component ``x`` counts as the whole number floor(``scale`` * ``x``). The first centroids are
    the ``k`` vectors with the smallest SHA-256 of ``seed:key``. In each round every vector goes to
    its nearest centroid, and each centroid moves to the mean of its vectors, rounded down; one
    without vectors stays. ``distance`` is squared; ``cluster_inertia`` and ``inertia`` are its sums
    over the cluster and over all rows, and ``centroid_sha256`` names the final centroid.

    Vectors that are null, have another number of components, or null or non-finite ones, are left
    out; a table without any others gives no rows, and one with fewer than ``k`` gives fewer
    clusters. Ties go to the smaller cluster. Repeated rows count each time, and other columns are
    ignored. A component beyond 2^27 after scaling stops the job: its distances fit no long.
    """
    spark = vectors.sparkSession
    parts = F.col(vector).cast("array<double>")
    usable = (F.size(parts) == dimensions) & ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    small = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    rows = vectors.where(usable).select(
        F.col(key).alias("key"), F.transform(parts, lambda x: F.floor(x * scale)).alias("vector")
    )
    rows = rows.select("key", F.when(small, F.col("vector").cast("array<int>")).otherwise(F.raise_error(F.lit("component too large"))).alias("vector"))
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("key").cast("string")), 256)
    first = [r["vector"] for r in rows.orderBy(order, "vector").limit(k).collect()]
    outcome = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    kind = vectors.schema[key].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"`{key}` {kind}, {outcome}")

    axes = _principal_axes(rows, dimensions)

    def turn(batches):
        for batch in batches:
            leading, rest = turned(_matrix(batch.column(1), np.float64), axes)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(leading.ravel()), leading.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], ["key", "vector", "leading", "rest"])

    rows = stored(rows.mapInArrow(turn, f"key {kind}, vector array<int>, leading array<double>, rest double"), "turned-vectors")

    def assigned(batch, centroids):
        for a in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(a, SLICE_ROWS)
            x = _matrix(part["vector"], np.int64)
            yield part, x, *centroids.nearest(x, _matrix(part["leading"], np.float64), part["rest"].to_numpy())

    centroids = Centroids(np.array(first, np.int64), axes)
    for _ in range(rounds):

        def members(batch, centroids=centroids):
            for _, x, found, _ in assigned(batch, centroids):
                for number in np.unique(found):
                    own = x[found == number]
                    yield int(number), np.append(own.sum(0), len(own))

        moved = centroids.values.copy()
        for number, (*sums, count) in _sums(rows, members, dimensions + 1).items():
            moved[number] = [total // count for total in sums]
        centroids = Centroids(moved, axes)

    def final(batches):
        for batch in batches:
            for part, _, found, distance in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([part["key"], pa.array(found.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    found = stored(rows.mapInArrow(final, f"key {kind}, cluster int, distance long"), "clusters")
    sums = {r[0]: int(r[1]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.values.tolist()]
    figures = spark.createDataFrame(
        [(c, own, sum(sums.values()), names[c]) for c, own in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row per cluster.
    return found.withColumnRenamed("key", key).join(F.broadcast(figures), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
