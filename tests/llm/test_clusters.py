"""Clusters compared with plain k-means in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

from profileflow.llm.clusters import clusters


def plain(rows, k, rounds):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [kept[i] for i in order[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centres))[::-1]
    for _ in range(rounds):
        own = {}
        for v in kept.values():
            own.setdefault(nearest(v)[0], []).append(v)
        centres = [[sum(x) // len(own[n]) for x in zip(*own[n], strict=True)] if n in own else c for n, c in enumerate(centres)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = {}
    for n, d in found.values():
        inertia[n] = inertia.get(n, 0) + d
    name = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return {i: (n, d, inertia[n], sum(inertia.values()), name(centres[n])) for i, (n, d) in found.items()}


def test_clusters(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(i % 7, 0.4), rng.gauss(0, 2), rng.gauss(i % 3, 0.1), 0.5]) for i in range(300)]
    # Many ties: small whole numbers, and equal vectors.
    rows += [(300 + i, [float(rng.randint(-1, 1)) / 64 for _ in range(4)]) for i in range(300)]
    odd = [None, [], [1.0], [None] * 4, [float("nan")] * 4, [1.0, 2.0, 3.0, float("-inf")], [0.0] * 5]
    rows += [(700 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows], "vec_id long, embedding array<double>, cluster int, rest double").repartition(5)
    for k, rounds in ((16, 3), (1, 0), (5, 6)):
        found = {r[0]: tuple(r)[1:] for r in clusters(df, dimensions=4, k=k, rounds=rounds).collect()}
        assert found == plain(rows, k, rounds)


def test_few_vectors_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert clusters(spark.createDataFrame([(1, None)], schema), dimensions=2).count() == 0
    twice = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [5.0, 5.0])], schema)
    found = clusters(twice, dimensions=2).orderBy("vec_id").collect()
    assert [(r["vec_id"], r["distance"]) for r in found] == [(1, 0), (1, 0), (2, 0)]
