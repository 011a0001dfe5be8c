"""Embedding near-dedup by dual traversal of cover trees.

Unit vectors have a cosine of c or more exactly if they lie within sqrt(2 - 2c) of each other,
so links are a metric range join. Distinct vectors go to the nearest of a few centres, and
each such cell gets a cover tree: nested levels whose radii halve. Two cells, and then two
nodes of their trees, are only compared further if their distance less both covering radii
leaves room for a link. What reaches the leaves is verified in double precision. A task takes two
groups of trees, so that a vector travels once for each group and not for each tree. Links never
leave the task that finds them: it returns a count and a root for each vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.llm.common import group_starts, stored, whole_groups, with_results
from rowforge.llm.links import sum_links

RADII = (1.0, 0.5, 0.25, 0.125)  # of the tree's levels, on the unit sphere
LEVELS = [f"level{n}" for n in range(len(RADII))]
MOST = 2048  # vectors in a cell or a part of it
MOST_CENTRES = 1024
GROUP_VALUES = 1 << 20  # components of the vectors in a group of trees, which bound a task's memory
FEWEST_GROUPS = 5  # if there are as many trees, so that a small table keeps 15 tasks busy
SLACK = 1e-4  # distances between nodes are computed in single precision, covering radii in double
ROUNDING = 1e-7  # of differences between squared distances


def unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``points`` and each one's node at every level.

    In this order a node is a run, its centre comes first, and all others lie within the
    level's radius of it. Every node is part of one node of the level above.
    """
    order, starts = np.arange(len(points)), [0]
    levels = np.zeros((len(points), len(RADII)), np.int32)
    for level, radius in enumerate(RADII):
        found, next_starts, at = [], [], 0
        for start, end in zip(starts, [*starts[1:], len(points)]):
            left = order[start:end]
            while len(left):
                near = distances(points[left], points[left[:1]])[:, 0] <= radius if len(left) > 1 else np.ones(1, bool)
                near[0] = True
                found.append(left[near])
                next_starts.append(at)
                at += int(near.sum())
                left = left[~near]
        order, starts = np.concatenate(found), next_starts
        levels[starts, level] = 1
    return order, np.cumsum(levels, axis=0, dtype=np.int32)


class Side:
    """A cover tree's points in order, with the runs, centres and covering radii of each level."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray):
        self.points = unit(vectors)
        self.single = self.points.astype(np.float32)
        self.starts, self.radii = [], []
        for column in levels.T:
            starts = np.flatnonzero(np.diff(column, prepend=-1))
            centre = np.repeat(starts, np.diff(starts, append=len(column)))
            apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", self.points, self.points[centre]), 0))
            apart[starts] = 0
            self.starts.append(starts)
            self.radii.append(np.maximum.reduceat(apart, starts))
        self.starts.append(np.arange(len(levels)))
        self.radii.append(np.zeros(len(levels)))


def _children(parents: np.ndarray, above: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First child and number of children, among runs ``below``, of the given runs ``above``."""
    first = np.searchsorted(below, above)
    return first[parents], np.diff(first, append=len(below))[parents]


class Cells:
    """Cells around centres, the trees in each, and the groups in which tasks take the trees."""

    def __init__(self, centres: np.ndarray, radius: np.ndarray, trees: np.ndarray, reach: float):
        self.centres, self.radius, self.reach = centres, radius, reach
        self.between = distances(centres, centres)
        self.first = np.cumsum(trees) - trees  # a crowded cell is dealt into several trees
        self.cell_of = np.repeat(np.arange(len(centres)), trees)
        total, together = len(self.cell_of), max(1, GROUP_VALUES // (MOST * centres.shape[1]))
        self.groups = max(-(-total // together), min(total, FEWEST_GROUPS))
        self.group_of = np.arange(total) * self.groups // max(1, total)

    def near(self, points: np.ndarray, cell: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether each of some points, whose own cells are ``cell``, may have a link in each of ``cells``."""
        squares = distances(points, self.centres[cells]) ** 2
        inside = 2 - 2 * np.einsum("ij,ij->i", points, self.centres[cell])
        # All of another cell lies beyond the plane halfway between its centre and this one's.
        beyond = squares - inside[:, None] <= 2 * self.reach * self.between[np.ix_(cell, cells)] + ROUNDING
        return beyond & (squares <= (self.radius[cells] + self.reach) ** 2) | (cell[:, None] == cells)

    def near_groups(self, points: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Whether each point is in a group of trees or may have a link there."""
        starts = np.searchsorted(self.group_of, np.arange(self.groups))
        near = self.near(points, self.cell_of[own], np.arange(len(self.centres)))[:, self.cell_of]
        found = np.logical_or.reduceat(near, starts, axis=1)
        found[np.arange(len(own)), self.group_of[own]] = True
        return found


def _near_nodes(a: Side, b: Side, reach: float) -> np.ndarray:
    """Whether top nodes of two trees lie within their radii and ``reach`` of each other.

    That is d <= r + s for radii r and s with half of ``reach`` each. For unit vectors x and y it
    means xy + rs + r^2/2 + s^2/2 >= 1, which one product of matrices tells for all nodes.
    """
    r, s = a.radii[0] + reach / 2, b.radii[0] + reach / 2
    left = np.column_stack([a.single[a.starts[0]], r, r**2 / 2, np.ones(len(r))]).astype(np.float32)
    right = np.column_stack([b.single[b.starts[0]], s, np.ones(len(s)), s**2 / 2]).astype(np.float32)
    return left @ right.T >= 1


def linked_pairs(a: Side, b: Side, least: float, tops: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with a cosine of at least ``least``; within one tree, each pair once.

    ``tops`` may tell, for the top nodes of each tree, whether they can have links in the other.
    """
    reach, same = math.sqrt(2 - 2 * least) + SLACK, a is b
    near = _near_nodes(a, b, reach)
    if tops:
        near &= tops[0][:, None] & tops[1]
    x, y = np.divmod(np.flatnonzero(np.triu(near) if same else near), near.shape[1])
    for level in range(1, len(a.starts)):
        first_x, count_x = _children(x, a.starts[level - 1], a.starts[level])
        first_y, count_y = _children(y, b.starts[level - 1], b.starts[level])
        sizes = count_x * count_y
        kept_x, kept_y = [], []
        # A million pairs at a time, however many a dense node has.
        for part in np.split(np.arange(len(x)), np.flatnonzero(np.diff(np.cumsum(sizes) // 1_000_000)) + 1):
            pair = np.repeat(part, sizes[part])
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
            one, other = first_x[pair] + nth // count_y[pair], first_y[pair] + nth % count_y[pair]
            if same:
                one, other = one[one <= other], other[one <= other]
            p, q = a.starts[level][one], b.starts[level][other]
            if level < len(RADII):
                apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", a.single[p], b.single[q]), 0))
                stay = apart <= a.radii[level][one] + b.radii[level][other] + reach
            else:
                stay = np.einsum("ij,ij->i", a.points[p], b.points[q]) >= least
                stay &= (p != q) | (not same)
            kept_x.append(one[stay])
            kept_y.append(other[stay])
        x, y = np.concatenate(kept_x), np.concatenate(kept_y)
    return x, y


def smallest_reached(count: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest position connected to each of ``count`` positions by the pairs."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[x], label[y])
        after = label.copy()
        np.minimum.at(after, x, least)
        np.minimum.at(after, y, least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _vectors(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _links(distinct: DataFrame, size: int, least: float) -> DataFrame:
    """(node, links, root) of distinct vectors (class, copies, embedding) of one length."""
    kind = distinct.schema["embedding"].dataType.simpleString()
    total = distinct.count()
    wanted = min(MOST_CENTRES, -(-total // MOST))
    picked = distinct.orderBy(F.xxhash64("embedding"), "class").limit(wanted).select("embedding").collect()
    centres = unit(np.array([r[0] for r in picked]))
    # Centres follow each other by the nearest of a few, so that a group of trees lies together.
    centres = centres[np.argsort(distances(centres, centres[: math.isqrt(len(centres))]).argmin(axis=1), kind="stable")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = distances(unit(_vectors(batch.column(2), size)), centres)
            cell = apart.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), pa.array(apart[np.arange(len(cell)), cell]), *batch.columns],
                ["cell", "apart", "class", "copies", "embedding"],
            )

    placed = stored(
        distinct.mapInArrow(place, f"cell int, apart double, class long, copies long, embedding {kind}"), "embedding_cells"
    )
    cells = placed.groupBy("cell").agg(F.max("apart"), F.count(F.lit(1))).collect()  # one row for each centre
    radius, parts = np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
    for cell, far, count in cells:
        radius[cell], parts[cell] = far, -(-count // MOST)
    layout = Cells(centres, radius, parts, math.sqrt(2 - 2 * least) + SLACK)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, 1):
            starts = [*group_starts(rows, 1).tolist(), rows.num_rows]
            for start, end in zip(starts, starts[1:]):
                part = rows.slice(start, end - start)
                order, levels = cover_tree(unit(_vectors(part.column(3), size)).astype(np.float32))
                part = part.take(pa.array(order)).combine_chunks()
                columns = [pa.array(np.arange(len(order), dtype=np.int32)), *(pa.array(c) for c in levels.T)]
                yield from pa.table(
                    [part.column(0), *columns, *part.columns[1:]], names=["part", "place", *LEVELS, "class", "copies", "embedding"]
                ).to_batches()

    numbers = F.array(*(F.lit(int(n)) for n in layout.first)), F.array(*(F.lit(int(n)) for n in np.maximum(parts, 1)))
    part = numbers[0][F.col("cell")] + F.pmod(F.xxhash64("class", F.lit(3)), numbers[1][F.col("cell")])
    tree = f"part int, place int, {', '.join(f'{n} int' for n in LEVELS)}, class long, copies long, embedding {kind}"
    trees = stored(
        placed.select(part.cast("int").alias("part"), "class", "copies", "embedding")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(grow, tree),
        "embedding_trees",
    )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                own = rows.column(0).to_numpy()
                row, other = np.nonzero(layout.near_groups(unit(_vectors(rows.column(batch.num_columns - 1), size)), own))
                for some in np.array_split(np.arange(len(row)), max(1, len(row) // 20_000)):
                    mine, theirs = layout.group_of[own[row[some]]].astype(np.int32), other[some].astype(np.int32)
                    sent = rows.take(pa.array(row[some]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(mine, theirs)), pa.array(np.maximum(mine, theirs)), *sent.columns],
                        ["i", "j", *sent.schema.names],
                    )

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, 2):
            starts = [*group_starts(rows, 2).tolist(), rows.num_rows]
            for start, end in zip(starts, starts[1:]):
                yield from between_trees(rows.slice(start, end - start))

    def between_trees(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        own_group = rows.column("i")[0].as_py() == rows.column("j")[0].as_py()
        part = rows.column("part").to_numpy()
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        numbers, trees, tops = part[starts], [], []
        if not own_group and layout.group_of[numbers[0]] == layout.group_of[numbers[-1]]:
            return  # nothing of the other group comes near
        for start, end in zip(starts, [*starts[1:], len(part)]):
            tree = rows.slice(start, end - start)
            side = Side(_vectors(tree.column("embedding"), size), np.column_stack([tree.column(n).to_numpy() for n in LEVELS]))
            near = layout.near(side.points, layout.cell_of[part[start:end]], layout.cell_of[numbers])
            tops.append(np.logical_or.reduceat(near, side.starts[0], axis=0))
            trees.append((side, tree.column("class").to_numpy(), tree.column("copies").to_numpy()))
        for n, (one, members, copies) in enumerate(trees):
            for m, (other, other_members, other_copies) in enumerate(trees[n:], n):
                if not own_group and layout.group_of[numbers[n]] == layout.group_of[numbers[m]]:
                    continue  # they meet in their group's own task
                x, y = linked_pairs(one, other, least, (tops[n][:, m], tops[m][:, n]))
                if not len(x):
                    continue
                member, count = (members, copies) if n == m else (np.append(members, other_members), np.append(copies, other_copies))
                y = y if n == m else y + len(members)
                links = np.bincount(x, count[y], len(member)) + np.bincount(y, count[x], len(member))
                root = smallest_reached(len(member), x, y)
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(member[some]), pa.array(links[some].astype(np.int64)), pa.array(member[root[some]])],
                    ["node", "links", "root"],
                )

    return (
        trees.mapInArrow(send, f"i int, j int, {tree}")
        .repartition("i", "j")
        .sortWithinPartitions("i", "j", "part", "place")
        .mapInArrow(traverse, "node long, links long, root long")
    )


def link_near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least_cosine: float = 0.95
) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``: one vector of each component is kept.

    Vectors are linked if their cosine, in double precision, is ``least_cosine`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id
    reachable by links. A vector that is null, empty or zero, or holds null or non-finite
    components, links with nothing, and so do vectors of different lengths and rows without
    an id. Repeated rows are copies of each other. Ids are integers.
    """
    rows = vectors.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("embedding"))
    sound = F.expr(
        "id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    # Classes are numbered, since one id may have several vectors. They are written before they are read twice.
    distinct = stored(
        rows.where(sound)
        .groupBy("embedding")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(F.monotonically_increasing_id().alias("class"), "copies", "embedding", "first"),
        "embedding_distinct",
    )
    sizes = [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]
    found = None
    for size in sizes:
        links = _links(distinct.where(F.size("embedding") == size).drop("first"), size, least_cosine)
        found = links if found is None else found.unionByName(links)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "node long, links long, root long")
    links = sum_links(found, "embedding_links").withColumnRenamed("node", "class")
    linked = distinct.join(links, "class", "left").withColumn("component", F.coalesce("component", "class"))
    names = linked.where("links is not null").groupBy("component").agg(F.min("first").alias("name"))
    # The constant keys let adaptive execution split a large component, and the rows of a very common vector.
    names = names.withColumn("zero", F.pmod("component", F.lit(1)))
    named = (
        linked.withColumn("zero", F.pmod("copies", F.lit(1)))
        .join(names, ["component", "zero"], "left")
        .select(
            F.xxhash64("embedding").alias("hash"),
            F.col("embedding").alias("vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("name", "first").alias("component"),
            F.col("zero").alias("of_sound"),
        )
    )
    # Rows are sorted by a hash. Vectors as keys would be normalised, number by number, at each comparison of the
    # sort, so the two are compared by order and only where hashes are equal.
    keyed = rows.select("*", F.xxhash64("embedding").alias("key"), F.when(sound, F.pmod("id", F.lit(1))).alias("zero"))
    same = (F.col("embedding") <= F.col("vector")) & (F.col("embedding") >= F.col("vector"))
    joined = keyed.join(named, (F.col("key") == F.col("hash")) & (F.col("zero") == F.col("of_sound")) & same, "left")
    component = F.coalesce("component", "id")
    return with_results(
        joined,
        "row",
        {
            "n_links": F.coalesce("links", F.lit(0)).cast("long"),
            "component_id": component,
            "kept": F.coalesce(component == F.col("id"), F.lit(True)),
        },
    )
