"""Counting links and naming components, for operators that find similar pairs in blocks of members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.llm.common import stored
from rowforge.operators.graph import connected_components


def in_block_pairs(members: DataFrame, size: Column, member: Column, most: int) -> DataFrame:
    """``members`` once for each pair of blocks, ``i`` <= ``j``, that holds the row's own ``block``.

    A group of ``size`` members is dealt into blocks of about ``most``, so any two members
    meet in some pair of blocks, and no task ever holds more than two of them.
    """
    blocks = F.ceil(size / F.lit(most)).cast("int")
    return (
        members.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member, F.lit(7)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .drop("other", "blocks")
    )


def sum_links(found: DataFrame, job: str) -> DataFrame:
    """(node, links, component) from rows (node, links, root) of many blocks.

    ``links`` are added up; ``root`` is some node that ``node`` is connected to, and
    ``component`` the smallest node connected through any of them.
    """
    found = stored(found, job)
    nodes = found.groupBy("node").agg(F.sum("links").alias("links"))
    edges = found.where("node != root").select(F.col("node").alias("u"), F.col("root").alias("v")).distinct()
    components = connected_components(edges, nodes.select(F.col("node").alias("vertex")))
    return stored(nodes.join(components.withColumnRenamed("vertex", "node"), "node"), job)


def roots(count: int, pairs) -> list[int]:
    """The smallest member connected to each of ``count`` members by ``pairs``."""
    above = list(range(count))

    def top(n: int) -> int:
        while above[n] != n:
            above[n] = above[above[n]]
            n = above[n]
        return n

    for a, b in pairs:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return [top(n) for n in range(count)]
