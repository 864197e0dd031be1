"""Fair and unconstrained farthest-first traversal against a brute-force loop."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fairtally.functions.hashing import h32_py
from fairtally.operators import kcenter as kc
from fairtally.plans import cluster_jobs
from fairtally.sources.points import clean_points
from fairtally.sources.tables import POINTS, load


def dist(a, b):
    s = 0.0
    for x, y in zip(a, b):
        s += (x - y) * (x - y)
    return math.sqrt(s)


def brute(points, k_a, k_b, first=None, seed=0, free=False):
    """Plain single-machine traversal: points are (point_id, coords, grp)."""
    pts = sorted(points)
    count = {"A": 0, "B": 0}

    def open_label(g):
        return (g == "A" and count["A"] < k_a) or (g == "B" and count["B"] < k_b)

    if first is None:
        cands = [p for p in pts if (p[2] == "A" and k_a > 0) or (p[2] == "B" and k_b > 0)]
        if not cands:
            return []
        start = min(cands, key=lambda p: (h32_py(seed, f"start/{p[0]}"), p[0]))
    else:
        start = next(p for p in pts if p[0] == first)
    centers = [(start[0], start[2], None)]
    chosen = {start[0]}
    if start[2] in count:
        count[start[2]] += 1
    d = {p[0]: dist(p[1], start[1]) for p in pts}
    while True:
        if free:
            if len(centers) >= k_a + k_b:
                break
            elig = [p for p in pts if p[0] not in chosen]
        else:
            elig = [p for p in pts if p[0] not in chosen and open_label(p[2])]
        if not elig:
            break
        best = max(elig, key=lambda p: (d[p[0]], -p[0]))
        centers.append((best[0], best[2], d[best[0]]))
        chosen.add(best[0])
        if best[2] in count:
            count[best[2]] += 1
        for p in pts:
            d[p[0]] = min(d[p[0]], dist(p[1], best[1]))
    return centers


def _points(spark, spec):
    # Made-up one-dimensional point sets written label@x.
    rows = [(i, "toy", [float(x)], g) for i, (g, x) in enumerate(spec)]
    return spark.createDataFrame(rows, POINTS)


POINT_ROWS = ("run_id long, k_a int, k_b int, seed long, start_id long, point_id long, "
              "coords array<double>, grp string")
RUNS = "run_id long, dataset string, k_a int, k_b int, blocks int, seed long, first_point_id long"


def _run(spark, k_a, k_b, first=0, blocks=1, seed=7):
    return spark.createDataFrame([(1, "toy", k_a, k_b, blocks, seed, first)], RUNS)


def _centers(rows):
    """Centers of each run in rank order."""
    out = {}
    for row in sorted(rows.collect(), key=lambda r: r["rank"]):
        out.setdefault(row["run_id"], []).append(row)
        assert len(out[row["run_id"]]) == row["rank"]
    return out


CASES = [
    ([("A", 0), ("B", 1), ("A", 100)], 1, 1, [0, 1], 99.0),
    ([("A", 0), ("B", 5), ("B", 9)], 0, 1, [0, 2], 4.0),
    ([("A", 0), ("A", 4), ("B", 9)], 1, 2, [0, 2], 4.0),
    ([("A", 0), ("A", -3), ("A", 3)], 2, 0, [0, 1], 3.0),
    ([("A", 0), ("B", 0)], 1, 1, [0, 1], 0.0),
    ([("A", 0), ("C", 50), (None, 60), ("B", 10)], 1, 1, [0, 3], 50.0),
]


@pytest.mark.parametrize("spec,k_a,k_b,expected,radius", CASES)
def test_small_cases(spark, spec, k_a, k_b, expected, radius):
    pts = _points(spark, spec)
    runs = _run(spark, k_a, k_b)
    centers = kc.forced_traversal(pts, runs)
    assert [c["point_id"] for c in _centers(centers)[1]] == expected
    got = kc.radius(kc.assign(pts, runs, centers)).first()["radius"]
    assert got == pytest.approx(radius)


def test_without_forced_start_only_quota_labels_start(spark):
    pts = _points(spark, [("A", 0), ("B", 5), ("B", 9)])
    _, final = kc.two_round(pts, _run(spark, 0, 1, first=None))
    assert [c["grp"] for c in final.collect()] == ["B"]


def test_blocks_do_not_depend_on_partitioning(spark, small):
    a = cluster_jobs.assign_blocks(spark, small)
    b = a.repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.agg(F.min("block")).first()[0] >= 0


def test_radius_never_grows_with_more_centers(spark, small):
    rows = cluster_jobs.radius_by_rank(spark, small).orderBy("run_id", "centers").collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], []).append(r["radius"])
    for radii in by_run.values():
        assert all(x >= y for x, y in zip(radii, radii[1:]))


def test_cluster_sizes_cover_all_points(spark, small):
    sizes = cluster_jobs.cluster_sizes(spark, small)
    total = {r["run_id"]: r["m"] for r in sizes.groupBy("run_id").agg(F.sum("members").alias("m")).collect()}
    counts = {r["dataset"]: r["n_points"] for r in cluster_jobs.group_counts(spark, small).collect()}
    for run in cluster_jobs._valid_runs(spark, small, "points", forced=True).collect():
        assert total[run["run_id"]] == counts[run["dataset"]]


def test_coreset_sizes_add_up(spark, small):
    sizes = cluster_jobs.coreset_sizes(spark, small)
    counts = {r["dataset"]: r for r in cluster_jobs.group_counts(spark, small).collect()}
    per_run = {r["run_id"]: r for r in sizes.groupBy("run_id").agg(
        F.sum("points").alias("points"), F.sum("centers").alias("centers")).collect()}
    for run in cluster_jobs._valid_runs(spark, small, "points").collect():
        assert per_run[run["run_id"]]["points"] == counts[run["dataset"]]["n_points"]
    for r in sizes.collect():
        assert r["centers"] <= r["points"]


def test_fairness_cost_agrees_with_its_parts(spark, small):
    cost = {r["run_id"]: r for r in cluster_jobs.fairness_cost(spark, small).collect()}
    fair = {r["run_id"]: r["r"] for r in cluster_jobs.group_radius(spark, small)
            .groupBy("run_id").agg(F.max("radius").alias("r")).collect()}
    free = {r["run_id"]: (r["radius"], r["n"]) for r in cluster_jobs.k_center_unconstrained(spark, small)
            .groupBy("run_id").agg(F.max("radius").alias("radius"), F.count("*").alias("n")).collect()}
    fft = {r["run_id"]: r["n"] for r in cluster_jobs.fair_fft(spark, small)
           .groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert cost and set(cost) == set(fair) == set(free)
    for run_id, row in cost.items():
        assert row["fair_radius"] == fair[run_id]
        assert (row["free_radius"], row["free_centers"]) == free[run_id]
        assert row["fair_centers"] == fft[run_id]


def test_assignment_and_outliers_equal_brute_force(spark, small):
    points = clean_points(load(spark, small, "points"))
    runs = {r["run_id"]: r for r in cluster_jobs._valid_runs(spark, small, "points", forced=True).collect()}
    by_set = {}
    for r in points.collect():
        by_set.setdefault(r["dataset"], []).append((r["point_id"], list(r["coords"]), r["grp"]))
    centers = {}
    for r in cluster_jobs.fair_fft(spark, small).collect():
        centers.setdefault(r["run_id"], []).append((r["rank"], r["point_id"]))
    assigned = {(r["run_id"], r["point_id"]): (r["center_rank"], r["center_id"], r["distance"])
                for r in cluster_jobs.assign_points_to_centers(spark, small).collect()}
    outliers = {}
    for r in cluster_jobs.outlier_points(spark, small).collect():
        outliers.setdefault(r["run_id"], []).append((r["rank"], r["point_id"], r["distance"]))
    for run_id, run in runs.items():
        pts = by_set[run["dataset"]]
        coords = {p[0]: p[1] for p in pts}
        ranked = sorted(centers[run_id])
        want = {}
        for pid, c, _ in pts:
            best = min(((dist(c, coords[cid]), rank, cid) for rank, cid in ranked))
            want[pid] = (best[1], best[2], best[0])
            assert assigned[(run_id, pid)] == want[pid]
        worst = sorted(want.items(), key=lambda kv: (-kv[1][2], kv[0]))[:10]
        got = sorted(outliers[run_id])
        assert [(g[1], g[2]) for g in got] == [(pid, v[2]) for pid, v in worst]
