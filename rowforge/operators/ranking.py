"""Consecutive row numbers after a global sort, without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single task. Here
the sort is a range-partitioned ``orderBy``; each row gets its position inside its
partition, and partition offsets come from a table with one row per partition. That
table's size is bounded by the number of partitions, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowforge.session import checkpoint_base


def with_row_index(df: DataFrame, order_by: list[Column | str], name: str = "row_index") -> DataFrame:
    """``df`` sorted by ``order_by`` with a 0-based consecutive index column ``name``.

    The sorted rows are checkpointed so that the partition ids and positions used for
    the offsets are the ones the final rows carry.
    """
    checkpoint_base(df.sparkSession)
    sorted_df = df.orderBy(*order_by).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    frozen = sorted_df.checkpoint(eager=True)
    positioned = frozen.withColumn(
        "_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna({"_offset": 0})
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos"))
        .drop("_part", "_mono", "_pos", "_offset")
    )


def frequency_index(
    df: DataFrame, group_col: str | None, value_col: str, count_col: str = "rows", name: str = "index"
) -> DataFrame:
    """Number values by descending count, ties by value text, from 0 within each group.

    ``df`` holds one row per (group, value) with its count. The numbering is global
    (``with_row_index``) and each group's first index is subtracted, so a group with
    many distinct values is never sorted inside one task.
    """
    order = ([F.col(group_col)] if group_col else []) + [F.col(count_col).desc(), F.col(value_col)]
    ranked = with_row_index(df, order, "_global")
    if group_col is None:
        return ranked.withColumn(name, F.col("_global").cast("double")).drop("_global")
    firsts = ranked.groupBy(group_col).agg(F.min("_global").alias("_first"))
    return (
        ranked.join(firsts, group_col)
        .withColumn(name, (F.col("_global") - F.col("_first")).cast("double"))
        .drop("_global", "_first")
    )
