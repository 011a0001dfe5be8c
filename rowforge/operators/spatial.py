"""Cells of bounded size for searches among points of any number of dimensions.

Points are split into slabs along their widest side, and crowded slabs are split again along
theirs, until every cell holds few points. Dense regions so get small cells and sparse ones
large cells. Each cell has a bounding box, and a search compares two cells only if their boxes
are near enough. Boxes are few (``MOST_BOX_BYTES`` bounds them), so every task can hold them all.

The lower bounds hold to the last bit: gaps and distances add their squares in the order of the
coordinates, so that rounding never puts a box beyond its own points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Members = dict[str, np.ndarray]

CELL_ROWS = 256
MOST_BOX_BYTES = 32 * 1024 * 1024
NOBODY = -(1 << 63)
SLABS = 64  # into which a cell is split at most at a time


def dimensions(points: DataFrame, vec: str = "vec") -> int:
    """The length of the coordinate arrays; an error if they differ, 0 without points."""
    row = points.agg(F.min(F.size(vec)).alias("lo"), F.max(F.size(vec)).alias("hi")).first()
    if row["lo"] is None:
        return 0
    if row["lo"] != row["hi"]:
        raise ValueError("points must all have the same number of coordinates")
    return row["lo"]


def cell_rows(points: int, dims: int, least: int = CELL_ROWS) -> int:
    """How many points a cell should hold, so that the boxes of all cells stay within their bound."""
    return max(least, -(-points * 24 * dims // MOST_BOX_BYTES))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two matrices."""
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        side = a[:, i, None] - b[None, :, i]
        total += side * side
    return np.sqrt(total)


def box_gaps(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Distances from one box to many: no two of their points are nearer."""
    total = np.zeros(len(lows))
    for i in range(lows.shape[1]):
        side = np.maximum(np.maximum(lows[:, i] - high[i], low[i] - highs[:, i]), 0)
        total += side * side
    return np.sqrt(total)


def with_cells(points: DataFrame, dims: int, rows: int, within: Column | None = None) -> DataFrame:
    """``points`` (vec, ...) with ``cell``, whose cells hold at most ``2 * rows`` points.

    Only points of equal coordinates can exceed that. Cells never mix values of ``within``.
    The result is checkpointed.
    """
    start = F.lit("") if within is None else F.concat(within.cast("string"), F.lit("/"))
    cells = points.withColumn("cell", start).checkpoint()
    values = F.col("vec")
    sides = F.array(
        *[F.struct((F.max(values[i]) - F.min(values[i])).alias("width"), F.lit(i + 1).alias("axis"), F.min(values[i]).alias("low"), F.max(values[i]).alias("high")) for i in range(dims)]
    )
    shares = F.array(*[F.lit(i / SLABS) for i in range(1, SLABS)])
    while True:
        crowded = cells.groupBy("cell").agg(F.count("*").alias("n"), F.array_max(sides).alias("side"))
        # Slabs are as thick as leaves about cubic cells after a split along each of up to three sides.
        slabs = F.least(F.greatest(F.ceil(F.pow(F.col("n") / rows, F.lit(1 / min(dims, 3)))), F.lit(2)), F.lit(SLABS))
        crowded = crowded.where((F.col("n") > 2 * rows) & (F.col("side.width") > 0)).select("cell", "side", slabs.alias("slabs")).checkpoint()
        if crowded.isEmpty():
            return cells
        # There are fewer crowded cells than boxes, which are few.
        split = cells.join(F.broadcast(crowded), "cell", "left").withColumn("value", F.element_at("vec", F.col("side.axis")))
        cuts = split.where(F.col("side").isNotNull()).groupBy("cell").agg(
            F.percentile_approx("value", shares, 1000).alias("cuts"), F.first("slabs").alias("taken"), F.first("side").alias("cut_side")
        )
        # A cut in the middle separates something even where most values are equal.
        middle = F.col("cut_side.low") / 2 + F.col("cut_side.high") / 2
        middle = F.when(middle < F.col("cut_side.high"), middle).otherwise(F.col("cut_side.low"))
        chosen = F.filter("cuts", lambda _, i: F.floor((i + 1) * F.col("taken") / SLABS) > F.floor(i * F.col("taken") / SLABS))
        cuts = cuts.select("cell", F.array_distinct(F.concat(chosen, F.array(middle))).alias("cuts"))
        slab = F.size(F.filter("cuts", lambda cut: F.col("value") > cut))
        name = F.when(F.col("cuts").isNull(), F.col("cell")).otherwise(F.concat("cell", F.lpad(slab.cast("string"), 2, "0")))
        cells = split.join(F.broadcast(cuts), "cell", "left").select(*points.columns, name.alias("cell")).checkpoint()


def cell_boxes(cells: DataFrame, dims: int) -> DataFrame:
    """(cell, low, high, sample): the box of every cell, and its point of the smallest ``id`` as (id, vec)."""
    ends = [F.array(*[end(F.col("vec")[i]) for i in range(dims)]) for end in (F.min, F.max)]
    return cells.groupBy("cell").agg(ends[0].alias("low"), ends[1].alias("high"), F.min(F.struct("id", "vec")).alias("sample"))


def near_cells(asked: DataFrame, boxes: pd.DataFrame) -> DataFrame:
    """(cell, near) for every box within ``reach`` of a cell's own, its own included.

    ``asked`` has (cell, low, high, reach, owner); ``boxes`` are the (cell, low, high, owner) of
    all cells. Two cells of the same owner are left out; ``NOBODY`` owns a cell without one.
    """
    names = boxes["cell"].to_numpy()
    lows, highs = (np.stack(boxes[side].to_numpy()) for side in ("low", "high"))
    owners = boxes["owner"].to_numpy()

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for cell, low, high, reach, owner in zip(frame["cell"], frame["low"], frame["high"], frame["reach"], frame["owner"]):
                near = np.flatnonzero((box_gaps(low, high, lows, highs) <= reach) & ((owners != owner) | (owners == NOBODY)))
                yield pd.DataFrame({"cell": cell, "near": names[near]})

    return asked.select("cell", "low", "high", "reach", "owner").mapInPandas(find, "cell string, near string")


def packed(cells: DataFrame, *columns: str) -> DataFrame:
    """(cell, members): one row for each cell, with its points (id, vec, and ``columns``) by id."""
    return cells.groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("id", "vec", *columns))).alias("members"))


def compared(near: DataFrame, cells: DataFrame, judge: Callable[[Members, Members], Members], schema: str) -> DataFrame:
    """What ``judge`` finds between the members of each cell and those of a near one, as columns of ``schema``.

    ``near`` has (cell, near), ``cells`` comes from ``packed``. Members come as arrays by name,
    with ``vec`` as a matrix.
    """
    others = cells.select(F.col("cell").alias("near"), F.col("members").alias("others"))
    pairs = near.select("cell", "near").join(cells, "cell").join(others, "near").select("members", "others")

    def members(column: pa.Array, row: int) -> Members:
        points = column[row].values
        found = {field.name: points.field(field.name) for field in points.type}
        vecs = found.pop("vec").flatten().to_numpy().reshape(len(points), -1)
        return {"vec": vecs} | {name: values.to_numpy() for name, values in found.items()}

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = judge(*(members(column, row) for column in batch.columns))
                yield pa.RecordBatch.from_pydict(found)

    return pairs.mapInArrow(judged, schema)
