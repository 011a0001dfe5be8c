"""Single-linkage clustering of points as Spark jobs.

* Points lie in cells of bounded size with bounding boxes (``spatial``). Points of two cells are
  compared only if the boxes are near enough to matter, so far regions never meet.
* The merges of single linkage are the edges of the minimum spanning tree in ascending order
  (Gower and Ross, 1969). Each cell first links what no point outside can change. Borůvka rounds
  follow: every component takes its lightest edge to another one, which lies within the distance
  of the lightest edge that its own cells offer. All edges are ordered by (distance, id_a, id_b), a
  strict total order, so ties can never form a cycle and the tree is unique.
* Cutting the tree at a distance needs only edges up to it: n points make less than n links
  however densely they lie.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.operators import spatial as S
from rowforge.operators.graph import connected_components
from rowforge.operators.ranking import with_row_index
from rowforge.session import checkpoint_base
from rowforge.sources.store import written

EDGE_SCHEMA = "id_a bigint, id_b bigint, distance double"
LINK_SCHEMA = "component bigint, other bigint, " + EDGE_SCHEMA
ANYWHERE = float("inf")


ONE_CELL = 4096  # points that are compared at once rather than split into cells


def _in_cells(points: DataFrame, rows: int, one_cell: int = 0) -> tuple[DataFrame, int, bool]:
    """``points`` (id, vec, ...) with ``cell``, their dimensions, and whether they share one cell."""
    checkpoint_base(points.sparkSession)
    dims, n = S.dimensions(points), points.count()
    if n <= one_cell or dims == 0:
        return points.withColumn("cell", F.lit("")), dims, True
    return S.with_cells(points, dims, S.cell_rows(n, dims, rows)), dims, False


def _named(points: DataFrame, id_col: str, vec: str, *more) -> DataFrame:
    return points.select(F.col(id_col).cast("bigint").alias("id"), F.col(vec).cast("array<double>").alias("vec"), *more)


def _pairs_in_reach(cells: DataFrame, dims: int, one_cell: bool, reach: float) -> DataFrame:
    if one_cell:
        near = cells.sparkSession.createDataFrame([("", "")], "cell string, near string")
    else:
        boxes = S.cell_boxes(cells, dims).select("cell", "low", "high", F.lit(reach).alias("reach"), F.lit(S.NOBODY).alias("owner")).checkpoint()
        near = S.near_cells(boxes, boxes.toPandas()).where(F.col("cell") <= F.col("near"))

    def pairs(some: S.Members, others: S.Members) -> S.Members:
        apart = S.distances(some["vec"], others["vec"])
        close = apart <= reach
        if some["id"][0] == others["id"][0]:  # a cell and itself
            close = np.triu(close, 1)
        a, b = np.nonzero(close)
        ids = np.sort([some["id"][a], others["id"][b]], axis=0)
        return {"id_a": ids[0], "id_b": ids[1], "distance": apart[a, b]}

    return S.compared(near, S.packed(cells), pairs, EDGE_SCHEMA)


def pairs_within(points: DataFrame, max_distance: float, id_col: str = "point_id", vec: str = "vec", cell_rows: int = S.CELL_ROWS, one_cell: int = ONE_CELL) -> DataFrame:
    """(id_a, id_b, distance) for every unordered pair with distance <= ``max_distance``.

    Cells are compared whose boxes lie that near. They hold few points however dense a region
    is, so no task has to hold a crowded region.
    """
    cells, dims, single = _in_cells(_named(points, id_col, vec), cell_rows, one_cell)
    if dims == 0:
        return points.sparkSession.createDataFrame([], EDGE_SCHEMA)
    return _pairs_in_reach(cells, dims, single, float(max_distance))


def closest_pair(points: DataFrame, id_col: str = "point_id", vec: str = "vec", cell_rows: int = S.CELL_ROWS, one_cell: int = ONE_CELL) -> DataFrame:
    """The nearest pair (id_a < id_b, distance); ties to the smallest id_b, then id_a.

    Points with equal coordinates are found by grouping on the coordinates, keeping each
    group's two smallest ids (never its pairs). Otherwise the nearest pair inside any cell
    bounds the distance, and only cells that near to each other are compared.
    """
    pts = _named(points, id_col, vec)
    twins = pts.groupBy("vec").agg(F.min("id").alias("id_a"), F.count("*").alias("n")).where(F.col("n") > 1)
    # The second smallest id of each group: the smallest one above the first.
    second = pts.join(twins, "vec").where(F.col("id") > F.col("id_a")).groupBy("id_a").agg(F.min("id").alias("id_b"))
    twin = second.agg(F.min(F.struct("id_b", "id_a")).alias("best")).first()["best"]
    if twin is not None:
        return points.sparkSession.createDataFrame([(twin["id_a"], twin["id_b"], 0.0)], EDGE_SCHEMA)
    cells, dims, single = _in_cells(pts, cell_rows, one_cell)
    if dims == 0:
        return points.sparkSession.createDataFrame([], EDGE_SCHEMA)

    def nearest(cell: pd.DataFrame) -> pd.DataFrame:
        found, _ = _nearest_others(np.stack(cell["vec"].to_numpy()), np.arange(len(cell)))
        return pd.DataFrame({"distance": [found.min()]})

    reach = cells.groupBy("cell").applyInPandas(nearest, "distance double").agg(F.min("distance")).first()[0]
    best = _pairs_in_reach(cells, dims, single, reach).agg(F.min(F.struct("distance", "id_b", "id_a")).alias("best"))
    return best.where(F.col("best").isNotNull()).select("best.id_a", "best.id_b", "best.distance")


def _nearest_others(vecs: np.ndarray, components: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the distance to the nearest one of another component, and the first such point."""
    found, at = np.full(len(vecs), np.inf), np.zeros(len(vecs), np.int64)
    for start in range(0, len(vecs), 512):
        part = slice(start, start + 512)
        apart = S.distances(vecs[part], vecs)
        apart[components[part, None] == components] = np.inf
        at[part] = apart.argmin(axis=1)
        found[part] = apart[np.arange(len(apart)), at[part]]
    return found, at


def local_tree(ids: np.ndarray, vecs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minimum spanning tree of a few points (Prim): places of both ends, and lengths, shortest first.

    ``ids`` ascend, so that among equal distances the smaller ids win.
    """
    n = len(ids)
    outside = np.ones(n, bool)
    nearest, length = np.zeros(n, np.int64), np.full(n, np.inf)
    ends, current = np.zeros((max(n - 1, 0), 2), np.int64), 0
    lengths = np.zeros(max(n - 1, 0))
    places = np.arange(n)
    for step in range(n - 1):
        outside[current] = False
        apart = S.distances(vecs[current : current + 1], vecs)[0]
        # Of two equally near points the one that makes the smaller pair of ids is the smaller one.
        closer = outside & ((apart < length) | ((apart == length) & (current < nearest)))
        nearest[closer], length[closer] = current, apart[closer]
        left = places[outside]
        tied = left[length[left] == length[left].min()]
        low, high = np.minimum(tied, nearest[tied]), np.maximum(tied, nearest[tied])
        current = int(tied[np.lexsort((high, low))[0]])
        ends[step] = sorted((current, nearest[current]))
        lengths[step] = length[current]
    order = np.lexsort((ends[:, 1], ends[:, 0], lengths))
    return ends[order, 0], ends[order, 1], lengths[order]


def _settled(cell: pd.DataFrame, names: np.ndarray, lows: np.ndarray, highs: np.ndarray, longest: float) -> pd.DataFrame:
    """The cell's points with their components, and the tree edges that no point outside can change.

    The cell's own tree is built up from its shortest edge. An edge is final if it is the lightest
    one of a component all of whose points lie nearer to the edge's end than to any other cell.
    """
    cell = cell.sort_values("id", ignore_index=True)
    ids, vecs = cell["id"].to_numpy(), np.stack(cell["vec"].to_numpy())
    first, second, lengths = local_tree(ids, vecs)
    outer = np.full(len(ids), np.inf)
    if len(lengths):
        gaps = S.box_gaps(vecs.min(axis=0), vecs.max(axis=0), lows, highs)
        for other in np.flatnonzero((gaps <= lengths[-1]) & (names != cell["cell"][0])):
            outer = np.minimum(outer, S.box_gaps(lows[other], highs[other], vecs, vecs))
    root, passed_over = list(range(len(ids))), [False] * len(ids)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for a, b, length in zip(first.tolist(), second.tolist(), lengths.tolist()):
        if length > longest:
            break
        low, high = sorted((find(a), find(b)))
        if any(outer[c] > length and not passed_over[c] for c in (low, high)):
            root[high] = low
            outer[low] = min(outer[low], outer[high])
            passed_over[low] = passed_over[low] or passed_over[high]
            kept.append((ids[a], ids[b], length))
        else:
            passed_over[low] = passed_over[high] = True
    cell["component"] = ids[[find(x) for x in range(len(ids))]]
    # A cell has fewer edges than points: each one travels in the row of some point.
    edges = pd.DataFrame(kept, columns=["id_a", "id_b", "distance"]).astype({"id_a": "Int64", "id_b": "Int64", "distance": "float64"})
    return cell.join(edges)


def _lightest_links(component: np.ndarray, other: np.ndarray, ids: np.ndarray, to: np.ndarray, distance: np.ndarray) -> S.Members:
    """Of links between points of two components each, the lightest one of each first component."""
    low, high = np.minimum(ids, to), np.maximum(ids, to)
    order = np.lexsort((high, low, distance))
    order = order[np.isfinite(distance[order])]
    best = order[np.unique(component[order], return_index=True)[1]]
    return {"component": component[best], "other": other[best], "id_a": low[best], "id_b": high[best], "distance": distance[best]}


def _links(cell: pd.DataFrame, samples: pd.DataFrame) -> pd.DataFrame:
    """The lightest edge from each component in a cell to others in it; from a cell of one component, one to another cell's sample."""
    cell = cell.sort_values("id", ignore_index=True)
    ids, own, vecs = cell["id"].to_numpy(), cell["component"].to_numpy(), np.stack(cell["vec"].to_numpy())
    if (own != own[0]).any():
        lengths, at = _nearest_others(vecs, own)
        return pd.DataFrame(_lightest_links(own, own[at], ids, ids[at], lengths))
    foreign = samples[samples["component"] != own[0]]
    n = len(foreign)
    apart = S.distances(vecs[:1], np.stack(foreign["vec"].to_numpy()))[0] if n else np.zeros(0)
    return pd.DataFrame(_lightest_links(own[:1].repeat(n), foreign["component"].to_numpy(), ids[:1].repeat(n), foreign["id"].to_numpy(), apart))


def _links_between(some: S.Members, others: S.Members) -> S.Members:
    """The lightest edge from each component in one cell to others in another cell, for points that can reach it."""
    box = others["vec"].min(axis=0), others["vec"].max(axis=0)
    able = S.box_gaps(*box, some["vec"], some["vec"]) <= some["reach"]
    some = {name: values[able] for name, values in some.items()}
    apart = S.distances(some["vec"], others["vec"])
    apart[some["component"][:, None] == others["component"]] = np.inf
    at = apart.argmin(axis=1)
    return _lightest_links(some["component"], others["component"][at], some["id"], others["id"][at], apart[np.arange(len(at)), at])


def _kept(rows: DataFrame) -> DataFrame:
    return written(rows, "spanning_tree")


def _resolve_pointers(best: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(c, root) for Borůvka's choice table by pointer jumping.

    Every component points at the component across its chosen edge; the pointers form
    trees whose only cycle is a pair choosing each other, broken towards the smaller
    id. Each jump replaces a pointer by its pointer's pointer, so the number of jumps
    grows with the logarithm of the tree depth.
    """
    ptr = best.select("c", F.col("other").alias("p"))
    back = ptr.select(F.col("c").alias("p"), F.col("p").alias("pp"))
    ptr = _kept(ptr.join(back, "p", "left").select(
        "c", F.when((F.col("pp") == F.col("c")) & (F.col("c") < F.col("p")), F.col("c")).otherwise(F.col("p")).alias("p")
    ))
    for _ in range(max_rounds):
        nxt = _kept(ptr.alias("a").join(ptr.alias("b"), F.col("a.p") == F.col("b.c"), "left").select(
            F.col("a.c").alias("c"), F.coalesce(F.col("b.p"), F.col("a.p")).alias("p"),
            (F.coalesce(F.col("b.p"), F.col("a.p")) != F.col("a.p")).alias("moved"),
        ))
        ptr = nxt.select("c", "p")
        if nxt.where("moved").isEmpty():
            break
    else:
        raise RuntimeError(f"pointers not resolved after {max_rounds} rounds")
    return ptr.select("c", F.col("p").alias("root"))



def _lightest(links: DataFrame) -> DataFrame:
    """One edge for each component."""
    best = links.groupBy("component").agg(F.min(F.struct("distance", "id_a", "id_b", "other")).alias("best"))
    return best.select("component", "best.*")


def _forest(dims: int, cells: DataFrame, longest: float) -> DataFrame:
    """Spanning edges of distinct points in many cells."""
    boxes = _kept(S.cell_boxes(cells, dims))
    known = boxes.toPandas()
    arrays = known["cell"].to_numpy(), np.stack(known["low"].to_numpy()), np.stack(known["high"].to_numpy())
    schema = "id bigint, vec array<double>, cell string, component bigint, " + EDGE_SCHEMA
    settled = _kept(cells.select("id", "vec", "cell").groupBy("cell").applyInPandas(lambda cell: _settled(cell, *arrays, longest), schema))
    edges = settled.where(F.col("id_a").isNotNull()).select("id_a", "id_b", "distance")
    points = settled.select("id", "vec", "cell", "component")
    while True:
        ends = [F.min("component").alias("lowest"), F.max("component").alias("highest"), F.min(F.struct("id", "vec", "component")).alias("sample")]
        state = points.groupBy("cell").agg(*ends)
        owner = F.when(F.col("lowest") == F.col("highest"), F.col("lowest")).otherwise(S.NOBODY)
        state = _kept(state.join(boxes.select("cell", "low", "high"), "cell").select("cell", "low", "high", owner.alias("owner"), "sample.*"))
        known = state.toPandas()
        if known["owner"].nunique() == 1 and known["owner"][0] != S.NOBODY:
            return edges
        samples = known[["id", "vec", "component"]]
        links = points.groupBy("cell").applyInPandas(lambda cell: _links(cell, samples), LINK_SCHEMA)
        links = _kept(_lightest(links.where(F.col("distance") <= longest)))
        reach = F.coalesce("distance", F.lit(longest)).alias("reach")
        reaching = points.join(links.select("component", "distance"), "component", "left").select("cell", "id", "vec", "component", reach)
        asked = state.join(reaching.groupBy("cell").agg(F.max("reach").alias("reach")), "cell")
        near = S.near_cells(asked, known).where(F.col("cell") != F.col("near"))
        found = S.compared(near, S.packed(reaching, "component", "reach"), _links_between, LINK_SCHEMA).where(F.col("distance") <= longest)
        chosen = _kept(_lightest(links.unionByName(found)))
        if chosen.isEmpty():
            return edges
        edges = edges.unionByName(chosen.select("id_a", "id_b", "distance").distinct())
        roots = _resolve_pointers(chosen.withColumnRenamed("component", "c")).withColumnRenamed("c", "component")
        points = points.join(roots, "component", "left").select("id", "vec", "cell", F.coalesce("root", "component").alias("component"))
        points = _kept(points)


def minimum_spanning_tree(
    points: DataFrame,
    id_col: str = "point_id",
    vec: str = "vec",
    longest: float = ANYWHERE,
    cell_rows: int = S.CELL_ROWS,
    one_task: int = 5000,
) -> DataFrame:
    """The n - 1 edges (id_a < id_b, distance) of the Euclidean minimum spanning tree.

    With ``longest``, only its edges of up to that length: a forest. Points of equal coordinates
    are linked to the one of the smallest id, and only that one takes part in the search. Up to
    ``one_task`` places are linked by a single task, which takes about a second.
    """
    pts = _named(points, id_col, vec)
    checkpoint_base(points.sparkSession)
    places = pts.groupBy("vec").agg(F.min("id").alias("first"), F.count("*").alias("n")).checkpoint()
    # The second key keeps the join from taking over the grouping, so that a hot place can be split.
    repeated = places.where(F.col("n") > 1).withColumn("zero", F.pmod("first", F.lit(1)))
    twins = pts.withColumn("zero", F.pmod("id", F.lit(1))).join(repeated, ["vec", "zero"]).where(F.col("id") > F.col("first"))
    twins = twins.select(F.col("first").alias("id_a"), F.col("id").alias("id_b"), F.lit(0.0).alias("distance"))
    places = places.select(F.col("first").alias("id"), "vec")
    if places.count() > one_task:
        cells, dims, _ = _in_cells(places, cell_rows)
        return _forest(dims, cells, longest).unionByName(twins).checkpoint()

    def tree(points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("id")
        ids = points["id"].to_numpy()
        first, second, lengths = local_tree(ids, np.stack(points["vec"].to_numpy()))
        kept = lengths <= longest
        return pd.DataFrame({"id_a": ids[first[kept]], "id_b": ids[second[kept]], "distance": lengths[kept]})

    return places.withColumn("cell", F.lit("")).groupBy("cell").applyInPandas(tree, EDGE_SCHEMA).unionByName(twins).checkpoint()


def number_merges(tree: DataFrame) -> DataFrame:
    """Merge steps 1..n-1 in (distance, id_a, id_b) order, numbered by partition offsets."""
    ranked = with_row_index(tree, [F.col("distance"), F.col("id_a"), F.col("id_b")], "step")
    return ranked.select((F.col("step") + 1).alias("step"), "id_a", "id_b", "distance")


def cluster_distances(points: DataFrame, cluster_col: str, id_col: str = "point_id", vec: str = "vec", cell_rows: int = S.CELL_ROWS) -> DataFrame:
    """(cluster_a < cluster_b, distance): smallest member-to-member distance per cluster pair.

    Branch and bound over cells that never mix clusters: one sample point of each cell gives upper
    bounds for all cluster pairs, and only cells whose boxes lie within their pair's bound are compared.
    """
    checkpoint_base(points.sparkSession)
    pts = _named(points, id_col, vec, F.col(cluster_col).cast("bigint").alias("cluster")).where(F.col("cluster").isNotNull())
    dims = S.dimensions(pts)
    if dims == 0:
        return points.sparkSession.createDataFrame([], "cluster_a bigint, cluster_b bigint, distance double")
    cells = S.with_cells(pts, dims, S.cell_rows(pts.count(), dims, cell_rows), F.col("cluster"))
    owner = F.substring_index("cell", "/", 1).cast("bigint").alias("cluster")
    boxes = S.cell_boxes(cells, dims).select("cell", "low", "high", F.col("sample.vec").alias("vec"), owner).checkpoint()
    known = boxes.toPandas()
    names, clusters = known["cell"].to_numpy(), known["cluster"].to_numpy()
    lows, highs, samples = (np.stack(known[name].to_numpy()) for name in ("low", "high", "vec"))

    def bound(frames):
        for frame in frames:
            for own, vec in zip(frame["cluster"], frame["vec"]):
                above = clusters > own
                apart = pd.Series(S.distances(vec[None], samples[above])[0]).groupby(clusters[above]).min()
                yield pd.DataFrame({"cluster": own, "to": apart.index, "reach": apart.to_numpy()})

    def near(frames):
        for frame in frames:
            for cell, low, high, reaches in zip(frame["cell"], frame["low"], frame["high"], frame["reaches"]):
                reach = pd.Series({r["to"]: r["reach"] for r in reaches}).reindex(clusters).to_numpy()
                found = np.flatnonzero(S.box_gaps(low, high, lows, highs) <= reach)
                yield pd.DataFrame({"cell": cell, "near": names[found]})

    def nearest(some: S.Members, others: S.Members) -> S.Members:
        return {"cluster_a": some["cluster"][:1], "cluster_b": others["cluster"][:1], "distance": S.distances(some["vec"], others["vec"]).min(keepdims=True)[0]}

    bounds = boxes.select("cluster", "vec").mapInPandas(bound, "cluster bigint, to bigint, reach double")
    bounds = bounds.groupBy("cluster", "to").agg(F.min("reach").alias("reach"))
    bounds = bounds.groupBy("cluster").agg(F.collect_list(F.struct("to", "reach")).alias("reaches"))
    asked = boxes.join(bounds, "cluster").select("cell", "low", "high", "reaches")
    pairs = asked.mapInPandas(near, "cell string, near string")
    found = S.compared(pairs, S.packed(cells, "cluster"), nearest, "cluster_a bigint, cluster_b bigint, distance double")
    return found.groupBy("cluster_a", "cluster_b").agg(F.min("distance").alias("distance"))


def clusters_from_edges(points: DataFrame, edges: DataFrame, id_col: str = "point_id") -> DataFrame:
    """(point_id, cluster): connected components of ``edges``, named by smallest id."""
    cc = connected_components(
        edges.select(F.col("id_a").alias("u"), F.col("id_b").alias("v")),
        points.select(F.col(id_col).alias("vertex")),
    )
    return cc.select(F.col("vertex").alias("point_id"), F.col("component").alias("cluster"))
