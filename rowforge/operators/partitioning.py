"""Partition-count guard for CPU-heavy stages.

A small input (one Parquet file with one row group) is scanned as a single partition,
so per-row work such as tokenising, hashing or growing trees would run in one task.
``spread`` hash-partitions such a frame over the cluster's cores. A large input already
has at least that many partitions, and is returned unchanged: no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.session import checkpoint_base


def spread(df: DataFrame, *keys: str, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` (default: the cluster's cores) partitions."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


# What a task may hold while trees grow: they keep four bytes for each row and dimension, zeros too.
TREE_CELLS = 80_000_000


def keyed_parts(df: DataFrame, key: str, rows: int, rows_per_part: int = 50_000, dimensions: int = 1) -> DataFrame:
    """``df``, which has ``rows`` rows, in partitions that depend only on its rows, sorted by ``key``.

    Forests and trees draw their samples by partition and in row order. On partitions made
    here they come out the same whatever the number of cores. There are at least 8 of them.
    Vectors of many ``dimensions`` come in smaller partitions, of at most ``TREE_CELLS`` values.
    """
    rows_per_part = max(1, min(rows_per_part, TREE_CELLS // dimensions))
    return df.repartition(max(8, -(-rows // rows_per_part)), key).sortWithinPartitions(key)


# Largest dictionary (in rows) that is copied to every task instead of shuffled.
BROADCAST_ROWS = 200_000


def join_dictionary(
    facts: DataFrame,
    dictionary: DataFrame,
    on,
    how: str = "inner",
    limit: int = BROADCAST_ROWS,
    rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table, broadcasting it only when it is proven small.

    Unless the caller passes its exact size in ``rows``, the dictionary is
    checkpointed (computed once) and its rows counted; at most ``limit`` rows are
    broadcast. A larger dictionary is joined with a shuffle, where adaptive execution
    splits partitions that a hot key makes large.
    """
    if rows is None:
        checkpoint_base(dictionary.sparkSession)
        dictionary = dictionary.checkpoint(eager=True)
        rows = dictionary.count()
    if rows <= limit:
        return facts.join(F.broadcast(dictionary), on, how)
    return facts.join(dictionary, on, how)
