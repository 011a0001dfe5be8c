"""Connected components of an edge table, by alternating large-star and small-star
contractions (Kiveris et al., 2014, "Connected Components in MapReduce and Beyond").

Every round is a pair of aggregations and joins over the edge table; the number of
rounds grows with the logarithm of the number of vertices, not with the length of the
longest chain, so the long chains that single linkage produces converge quickly. The
edge table is checkpointed every round: each star step reads its input twice, so
without the checkpoint the query plan would grow fourfold per round. A vertex with very many
neighbours is reduced by map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.session import checkpoint_base


def _join_on_vertex(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Join edges (u, v) to each u's smallest neighbour m.

    The second key is always 0. With it, the join can't take over the partitioning that the
    aggregation left, and shuffles both sides itself; only such a join has the partition of a
    hot centre split by adaptive execution.
    """
    left = edges.withColumn("zero", F.pmod("v", F.lit(1)))
    return left.join(smallest.withColumn("zero", F.pmod("m", F.lit(1))), ["u", "zero"])


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("u"), F.col("v")).unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    # Repeated edges are removed once per round, at the end of the small-star step.
    return _join_on_vertex(larger, smallest).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v")
    )
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = _join_on_vertex(oriented, smallest)
    to_min = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    self_min = smallest.select("u", F.col("m").alias("v"))
    return to_min.unionByName(self_min).distinct()


def connected_components(edges: DataFrame, vertices: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(vertex, component) where component is the smallest vertex id in its component.

    ``edges`` has columns (u, v); ``vertices`` a column ``vertex``. Vertices without
    edges form their own components. An error is raised if the components are not complete
    after ``max_rounds``, which allows for chains far longer than any table holds.
    """
    checkpoint_base(edges.sparkSession)
    current = edges.select(F.col("u").cast("bigint"), F.col("v").cast("bigint")).where(F.col("u") != F.col("v"))
    current = current.checkpoint(eager=True)
    previous_signature = None
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        signature = nxt.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        signature = (signature[0], signature[1])
        current = nxt
        if signature == previous_signature:
            break
        previous_signature = signature
    else:
        raise RuntimeError(f"components not complete after {max_rounds} rounds")
    labels = current.groupBy("u").agg(F.min("v").alias("component"))
    roots = labels.select(F.col("component").alias("u")).distinct().withColumn("component", F.col("u"))
    mapping = labels.unionByName(roots).groupBy("u").agg(F.min("component").alias("component"))
    return (
        vertices.select(F.col("vertex").cast("bigint"))
        .join(mapping.withColumnRenamed("u", "vertex"), "vertex", "left")
        .select("vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component"))
    )
