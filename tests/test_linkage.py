import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from rowforge.operators import linkage as L
from rowforge.operators import spatial as S
from rowforge.operators.graph import connected_components

SIX = [(1, [0.0, 0.0]), (2, [0.0, 3.0]), (3, [4.0, 3.0]), (4, [4.0, 5.0]), (5, [12.0, 5.0]), (6, [12.0, 6.0])]


def points_frame(spark, rows):
    return spark.createDataFrame(rows, "point_id bigint, vec array<double>")


def brute_pairs(rows):
    out = []
    for (a, va), (b, vb) in itertools.combinations(sorted(rows), 2):
        out.append((a, b, math.sqrt(sum((x - y) ** 2 for x, y in zip(va, vb)))))
    return out


def kruskal(rows):
    parent = {i: i for i, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tree = []
    for a, b, d in sorted(brute_pairs(rows), key=lambda e: (e[2], e[0], e[1])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            tree.append((a, b, d))
    return tree


def random_points(seed, n=120, dims=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if rows and rng.random() < 0.1:
            rows.append((1000 + i, list(rng.choice(rows)[1])))
        else:
            rows.append((1000 + i, [float(rng.randint(0, 8)) for _ in range(dims)]))
    return rows


def test_six_point_merges(spark):
    merges = L.number_merges(L.minimum_spanning_tree(points_frame(spark, SIX), cell_rows=4, one_task=0)).orderBy("step").collect()
    assert [r.step for r in merges] == [1, 2, 3, 4, 5]
    assert [r.distance for r in merges] == [1.0, 2.0, 3.0, 4.0, 8.0]
    assert [(r.id_a, r.id_b) for r in merges] == [(5, 6), (3, 4), (1, 2), (2, 3), (4, 5)]


@pytest.mark.parametrize("seed", [1, 2])
def test_spanning_tree_against_kruskal(spark, seed):
    rows = random_points(seed)
    got = L.minimum_spanning_tree(points_frame(spark, rows), cell_rows=25, one_task=0).collect()
    want = kruskal(rows)
    assert len(got) == len(rows) - 1
    assert sorted(round(r.distance, 9) for r in got) == sorted(round(d, 9) for _, _, d in want)
    assert sorted((r.id_a, r.id_b) for r in got) == sorted((a, b) for a, b, _ in want)


def test_pairs_within_and_closest_pair(spark):
    rows = random_points(3, n=80)
    df = points_frame(spark, rows)
    for r in (0.0, 1.0, 2.5):
        got = sorted((x.id_a, x.id_b) for x in L.pairs_within(df, r, cell_rows=10, one_cell=100 * int(r == 2.5)).collect())
        want = sorted((a, b) for a, b, d in brute_pairs(rows) if d <= r)
        assert got == want
    best = L.closest_pair(df).first()
    want = min(brute_pairs(rows), key=lambda e: (e[2], e[1], e[0]))
    assert (best.id_a, best.id_b) == (want[0], want[1])
    distinct = [(i, [float(i) * 1.5, float(i % 3)]) for i in range(30)]
    best = L.closest_pair(points_frame(spark, distinct)).first()
    want = min(brute_pairs(distinct), key=lambda e: (e[2], e[1], e[0]))
    assert (best.id_a, best.id_b, round(best.distance, 9)) == (want[0], want[1], round(want[2], 9))
    assert L.closest_pair(points_frame(spark, [(1, [0.0])])).count() == 0


def test_cluster_distances_brute(spark):
    rows = random_points(4, n=60)
    df = points_frame(spark, rows).selectExpr("point_id", "vec", "cast(floor(vec[0] / 3) as bigint) as cluster")
    got = {(r.cluster_a, r.cluster_b): r.distance for r in L.cluster_distances(df, "cluster", cell_rows=16).collect()}
    cl = {i: math.floor(v[0] / 3) for i, v in rows}
    want: dict = {}
    for a, b, d in brute_pairs(rows):
        ca, cb = sorted((cl[a], cl[b]))
        if ca != cb:
            want[(ca, cb)] = min(d, want.get((ca, cb), math.inf))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_connected_components_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101)], "u bigint, v bigint")
    vertices = spark.createDataFrame([(i,) for i in list(range(61)) + [100, 101, 200]], "vertex bigint")
    got = {r.vertex: r.component for r in connected_components(edges, vertices).collect()}
    assert all(got[i] == 0 for i in range(61))
    assert got[100] == 100 and got[101] == 100 and got[200] == 200


def test_segments_count(spark):
    rows = random_points(5, n=50)
    df = points_frame(spark, rows)
    merges = L.number_merges(L.minimum_spanning_tree(df, cell_rows=20, one_task=0))
    for k in (1, 5, 50):
        kept = merges.where(F.col("step") <= len(rows) - k)
        seg = L.clusters_from_edges(df, kept)
        assert seg.select("cluster").distinct().count() == k


def test_pairs_within_splits_crowded_regions(spark):
    # A crowded cell: 60 points packed near one spot plus a sparse remainder.
    rng = random.Random(9)
    rows = [(i, [rng.uniform(0, 0.3), rng.uniform(0, 0.3)]) for i in range(60)]
    rows += [(100 + i, [rng.uniform(0, 10), rng.uniform(0, 10)]) for i in range(40)]
    df = points_frame(spark, rows)
    got = sorted((x.id_a, x.id_b) for x in L.pairs_within(df, 0.5, cell_rows=7, one_cell=0).collect())
    want = sorted((a, b) for a, b, d in brute_pairs(rows) if d <= 0.5)
    assert got == want


def test_closest_pair_in_many_dimensions_beside_an_outlier(spark):
    rng = random.Random(11)
    assert L.closest_pair(points_frame(spark, [(1, [0.0] * 100), (2, [1.0] * 100)])).first().distance == 10.0
    rows = [(i, [rng.uniform(0, 1) for _ in range(100)]) for i in range(60)] + [(99, [1e9] * 100)]
    want = min(brute_pairs(rows), key=lambda e: (e[2], e[1], e[0]))
    for one_cell in (0, 1000):
        best = L.closest_pair(points_frame(spark, rows), cell_rows=8, one_cell=one_cell).first()
        assert (best.id_a, best.id_b) == want[:2] and best.distance == pytest.approx(want[2])


def test_far_cells_never_meet(spark):
    # Two made-up towns far apart, each of several cells.
    rng = random.Random(12)
    rows = [(i, [rng.gauss(1000 * (i % 2), 1), rng.gauss(0, 1)]) for i in range(400)]
    cells = S.with_cells(points_frame(spark, rows).withColumnRenamed("point_id", "id"), 2, 20)
    sizes = [r["count"] for r in cells.groupBy("cell").count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 40
    boxes = S.cell_boxes(cells, 2).withColumns({"reach": F.lit(5.0), "owner": F.lit(S.NOBODY)})
    known = boxes.toPandas()
    near = S.near_cells(boxes, known)
    west = {cell: low[0] < 500 for cell, low in zip(known["cell"], known["low"])}
    assert all(west[r["cell"]] == west[r["near"]] for r in near.collect())


def test_dense_cluster_needs_few_links(spark):
    rng = random.Random(13)
    rows = [(i, [rng.uniform(0, 1), rng.uniform(0, 1)]) for i in range(300)] + [(300, [9.0, 9.0]), (301, [9.5, 9.0])]
    links = L.minimum_spanning_tree(points_frame(spark, rows), longest=2.0)
    assert links.count() == 300
    found = {r.point_id: r.cluster for r in L.clusters_from_edges(points_frame(spark, rows), links).collect()}
    assert found == {i: 0 if i < 300 else 300 for i in range(302)}
