"""Hard negatives for embedding training, by Fagin's threshold algorithm.

An anchor's positives are the rows of its own label with the highest inner product; its hard
negatives are rows of other labels that score somewhat lower than a positive. All rows are dealt
into blocks. A block lists its rows by every dimension, and an anchor reads each list from the
end that its own sign in that dimension favours. What it meets is scored whole; the components
read last give the highest score that an unread row can have. Once that lies strictly below the
worst score still wanted, the rest of the block is left unread. Some anchors at a time read
together, until each has what it wants or every row was met in some list.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowforge.llm.common import release_memory, stored

BLOCK = 8192  # rows of a block
ANCHORS = 16_384  # anchors that meet a block in one task
TOGETHER = 8  # anchors that read a block's lists together
FIRST_RANKS = 16  # ranks of every list that are read first; each later step reads twice as many
NO_ID = (1 << 63) - 1  # stands for a null id, so that it comes last among ties


class SortedLists:
    """The rows of a block, and their order by every dimension."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, parts: np.ndarray):
        self.rows, self.ids, self.labels, self.parts = rows, ids, labels, parts
        self.order = np.argsort(parts, axis=0, kind="stable")
        self.sorted = np.take_along_axis(parts, self.order, axis=0)

    def search(
        self, row: np.ndarray, label: np.ndarray, anchors: np.ndarray, same_label: bool, windows: np.ndarray, most: int
    ) -> np.ndarray:
        """(window, row, id, score) of the ``most`` best rows in each window of scores (lowest, highest).

        Several anchors read the lists together, so that a row is fetched once for all that still
        read. Each has the same number of windows, and these are numbered through all anchors. Only
        rows of the anchor's label are taken, or only rows of others; never the anchor itself.
        """
        row, label, anchors = np.atleast_1d(row), np.atleast_1d(label), np.atleast_2d(anchors)
        total, windows = len(self.rows), windows.reshape(len(anchors), -1, 2)
        needed, highest = windows[:, :, 0].copy(), windows[:, :, 1]
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        window, met, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.parts.dtype)
        reading, seen = np.arange(len(anchors)), np.zeros(total, bool)
        at, ranks = 0, FIRST_RANKS
        while len(reading) and not seen.all():
            upto = min(at + ranks, total)
            fresh = np.full(total, upto == total)  # lists read to their end have every row
            fresh[self.order[total - upto : total - at, above[reading].any(axis=0)]] = True
            fresh[self.order[at:upto, below[reading].any(axis=0)]] = True
            new = np.flatnonzero(fresh & ~seen)
            seen |= fresh
            found = anchors[reading] @ self.parts[new].T
            one, other = np.nonzero(found >= needed[reading].min(axis=1)[:, None])
            found, one, other = found[one, other], reading[one], new[other]
            taken = ((self.labels[other] == label[one]) == same_label) & (self.rows[other] != row[one])
            inside = taken[:, None] & (found[:, None] >= needed[one]) & (found[:, None] <= highest[one])
            pair, place = np.nonzero(inside)
            window = np.concatenate([window, one[pair] * needed.shape[1] + place])
            met, scores = np.concatenate([met, other[pair]]), np.concatenate([scores, found[pair]])
            order = np.lexsort((self.rows[met], self.ids[met], -scores, window))
            rank = np.arange(len(order)) - np.searchsorted(window[order], window[order])
            order, rank = order[rank < most], rank[rank < most]
            window, met, scores = window[order], met[order], scores[order]
            # What an unread row must score to matter: the worst of the ``most`` best, or the window's lower end.
            needed.flat[window[rank == most - 1]] = scores[rank == most - 1]
            highest_unread = above[reading] @ self.sorted[total - upto] + below[reading] @ self.sorted[upto - 1]
            reading = reading[(highest_unread[:, None] >= needed[reading]).any(axis=1)]
            at, ranks = upto, 2 * ranks
        return np.column_stack([window, self.rows[met], self.ids[met], scores.astype(np.int64)])


def _matrix(lists: pa.ChunkedArray, dimensions: int, exact: type) -> np.ndarray:
    """Lists of numbers as rows of a matrix; short lists are filled up with zeros."""
    array = lists.combine_chunks()
    flat, lengths = array.flatten().to_numpy(), array.value_lengths().to_numpy()
    found = np.zeros((len(array), dimensions), exact)
    found[np.arange(dimensions) < lengths[:, None]] = flat
    return found


def _best_rows(rows: DataFrame, anchors: DataFrame, blocks: int, batches: int, dimensions: int, exact: type, same_label: bool, most: int) -> DataFrame:
    """(anchor, place, row, id, score): the ``most`` best rows for each of an anchor's ``windows``, numbered from 0."""
    spread_rows = rows.select(
        "row", "id", "label", "parts", F.pmod("row", F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch")
    )
    spread_anchors = anchors.select(
        F.col("row").alias("anchor"), F.col("label").alias("own_label"), F.col("parts").alias("own_parts"), "windows", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.xxhash64("row"), F.lit(batches)).cast("int").alias("batch"),
    )

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        best = [np.zeros((0, 5), np.int64)]
        if asked.num_rows and block.num_rows:
            columns = [block[name].to_numpy() for name in ("row", "id", "label")]
            lists = SortedLists(*columns, _matrix(block["parts"], dimensions, exact))
            anchor, label, parts = asked["anchor"].to_numpy(), asked["own_label"].to_numpy(), _matrix(asked["own_parts"], dimensions, exact)
            for at in range(0, len(anchor), TOGETHER):
                some = slice(at, at + TOGETHER)
                ends = asked["windows"].slice(at, TOGETHER).to_pylist()
                windows = np.full((len(ends), max(map(len, ends)), 2), (np.inf, -np.inf))  # those not given hold nothing
                for n, given in enumerate(ends):
                    windows[n, : len(given)] = given
                found = lists.search(anchor[some], label[some], parts[some], same_label, windows, most)
                asker, place = np.divmod(found[:, 0], windows.shape[1])
                best.append(np.column_stack([anchor[some][asker], place, found[:, 1:]]))
        release_memory()
        return pa.table(dict(zip(("anchor", "place", "row", "id", "score"), np.concatenate(best).T.copy())))

    found = spread_anchors.groupBy("block", "batch").cogroup(spread_rows.groupBy("block", "batch"))
    found = found.applyInArrow(search, "anchor long, place long, row long, id long, score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 10,
    lowest_percent: int = 30,
    highest_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors of ``vectors``.

    Scores are inner products of the components times ``scale``, rounded down. An anchor has up
    to ``positives`` positives, and each of them up to ``negatives`` negatives, whose scores lie
    between the given percentages of its own. Equal scores are ranked by id, null ids last.
    Rows with a null label, a null vector or a component that is null or not finite take no
    part; short vectors count as filled up with zeros. Repeated rows are rows of their own. An
    error is raised if scores could exceed 64 bits.
    """
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    # One number for each label, whatever its type.
    taking_part = vectors.where(F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & sound)
    rows = stored(
        taking_part.select(
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
            F.xxhash64(label_column).alias("label"),
            F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("parts"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        ),
        "hard_negative_rows",
    )
    size = rows.agg(
        F.count("*").alias("rows"), F.count_if("asks").alias("anchors"), F.max(F.size("parts")).alias("dimensions"),
        F.max(F.greatest(F.array_max("parts"), -F.array_min("parts"))).alias("largest"),
    ).first()
    dimensions = max(size["dimensions"] or 0, 1)
    highest = dimensions * (size["largest"] or 0) ** 2 * 100
    if highest >= 1 << 63:
        raise ValueError("components are too large for scores of 64 bits")
    exact = np.float64 if highest < 1 << 53 else np.int64
    deal = (max(1, math.ceil(size["rows"] / BLOCK)), max(1, math.ceil(size["anchors"] / ANCHORS)), dimensions, exact)

    anchors = rows.where("asks").drop("asks")
    everything = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    near = stored(_best_rows(rows, anchors.withColumn("windows", F.array(everything)), *deal, True, positives), "hard_negative_positives")
    score = F.col("score").cast("decimal(20,0)")
    window = F.array(F.ceil(score * lowest_percent / 100).cast("double"), F.floor(score * highest_percent / 100).cast("double"))
    # The place of a window in its anchor's list is the positive's rank less one.
    windows = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", window.alias("window")))).alias("ranked"))
    asked = anchors.join(windows.select(F.col("anchor").alias("row"), F.col("ranked.window").alias("windows")), "row")
    far = _best_rows(rows, asked, *deal, False, negatives)

    def given(name: str) -> Column:
        return F.nullif(F.col(name), F.lit(NO_ID))

    chosen = near.select("anchor", (F.col("rank") - 1).cast("long").alias("place"), F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    own = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("own"))
    return far.join(chosen, ["anchor", "place"]).join(own, "anchor").select(
        given("own").alias("anchor_id"), given("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        given("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
