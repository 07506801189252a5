"""Integer k-means against a version that compares every vector with every centroid."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from lakekit.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int"


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, dimensions: int) -> set[tuple]:
    kept = [(r[0], [math.floor(64 * x) for x in r[1]]) for r in rows if r[1] is not None and len(r[1]) == dimensions and all(x is not None and math.isfinite(x) for x in r[1])]
    means = [v for _, v in sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    for left in range(rounds, -1, -1):
        away = [[sum((a - b) ** 2 for a, b in zip(v, m, strict=True)) for m in means] for _, v in kept]
        own = [d.index(min(d)) for d in away]
        for j in range(len(means) if left else 0):
            members = [v for (_, v), o in zip(kept, own, strict=True) if o == j]
            if members:
                means[j] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    inertia = [sum(min(d) for d, o in zip(away, own, strict=True) if o == j) for j in range(len(means))]
    names = [sha256(",".join(map(str, m)).encode()).hexdigest() for m in means]
    return {(i, o, min(d), inertia[o], sum(inertia), names[o]) for (i, _), o, d in zip(kept, own, away, strict=True)}


@pytest.mark.parametrize("dimensions,spread,count", [(5, 1.0, 200), (3, 0.02, 150), (64, 0.5, 60), (1, 2.0, 80), (4, 1.0, 3)])
def test_clusters_match_full_comparison(spark, dimensions, spread, count):
    """Groups of equal vectors, vectors on a line, and ones to leave out."""
    rng = np.random.default_rng(dimensions)
    vectors = [rng.normal(0, spread, dimensions).astype(np.float32).tolist() for _ in range(count)]
    vectors += [vectors[0]] * 30 + [[float(i)] * dimensions for i in range(5)]
    odd = [None, [], [0.5] * (dimensions + 1), [None] * dimensions, [math.nan] * dimensions, [math.inf] * dimensions]
    rows = [(i, v, "x", i) for i, v in enumerate(vectors + odd)]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), dimensions=dimensions)
    assert {tuple(r) for r in found.collect()} == plain_clusters(rows, 16, 3, dimensions)


def test_no_vectors_and_repeated_ids(spark):
    rows = [(1, [1.0, 2.0], None, 0), (1, [1.0, 2.0], None, 0), (None, [3.0, 2.0], None, 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert centroids.cluster_vectors(vectors.limit(0), dimensions=2).count() == 0
    found = centroids.cluster_vectors(vectors, dimensions=2, clusters=2).collect()
    assert len(found) == 3 and {r["inertia"] for r in found if r["vec_id"] == 1} <= {0, 2 * 64**2, 128**2}


def test_components_too_large_for_exact_distances(spark):
    vectors = spark.createDataFrame([(1, [1e30, 2.0], None, 0)], SCHEMA)
    with pytest.raises(Exception, match="too large"):
        centroids.cluster_vectors(vectors, dimensions=2).collect()
