import hashlib

import numpy as np

from fairtally.llm.centroids import cluster_vectors, dot_products, from_planes, to_planes


def test_planes_give_exact_dot_products():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 1 << 28, (7, 64)), rng.integers(0, 1 << 9, (5, 64))
    assert (from_planes(to_planes(left, 28), 64) == left).all()
    assert (dot_products(to_planes(left, 28), to_planes(right, 9)) == left @ right.T).all()


def brute_force(vectors, clusters, rounds, salt):
    order = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"{salt}{vectors[i][0]}".encode()).hexdigest())
    points = np.array([[int(np.floor(256 * x)) for x in vector] for _, vector in vectors])
    centers = points[order[:clusters]].copy()
    for left in range(rounds, -1, -1):
        distances = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for number in set(nearest.tolist()) if left else ():
            held = points[nearest == number]
            centers[number] = held.sum(axis=0) // len(held)
    return sorted((key, int(number), int(distance)) for (key, _), number, distance
                  in zip(vectors, nearest, distances.min(axis=1), strict=True))


def test_equals_a_plain_version(spark):
    rng = np.random.default_rng(2)
    # Few distinct values, so that distances tie and vectors repeat.
    vectors = [(i, rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(200)]
    rows = cluster_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"),
                           clusters=9, rounds=3, size=3, salt="x").collect()
    assert sorted((row["id"], row["cluster"], row["distance"]) for row in rows) == brute_force(vectors, 9, 3, "x")
    assert {row["inertia"] for row in rows} == {sum(row["distance"] for row in rows)}
    for row in rows:
        assert row["cluster_inertia"] == sum(r["distance"] for r in rows if r["cluster"] == row["cluster"])


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [1e30, 1.0]), (None, [0.25, 1.0])]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, id string")
    found = cluster_vectors(table, clusters=5, rounds=2, size=2).collect()
    assert [row["id"] for row in sorted(found, key=lambda row: row["id"] or 0)] == [None, 1, 1]
    assert {row["distance"] for row in found} == {0}
    empty = cluster_vectors(table.limit(0), clusters=5, rounds=2, size=2)
    assert empty.count() == 0
    assert empty.schema.simpleString() == cluster_vectors(table, 5, 2, size=2).schema.simpleString()
