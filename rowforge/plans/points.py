"""Point jobs: k-means and bisecting k-means partitions, and single linkage: pairs
within a distance, the closest pair, cluster-to-cluster distances, the full merge
history, cuts by distance and k segments.

Input table ``points``: ``point_id`` and ``vec`` (coordinates, all of one length).
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators import clustering as C
from rowforge.operators import linkage as L
from rowforge.plans.common import output_dir
from rowforge.sources import read_table, write_table

SEED = 42


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def _vectors(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector("vec"))


def _report(out: str, clustered: DataFrame, model) -> None:
    dims = len(model.clusterCenters()[0])
    with_cols, cols = C.array_columns(clustered, "vec", dims)
    sil, centres = C.report(with_cols, model, cols)
    write_table(sil, f"{out}/silhouette")
    write_table(centres, f"{out}/centres")


def points_kmeans(spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED,
                  out_dir: str | None = None) -> DataFrame:
    """Each point's k-means cluster and the coordinates of that cluster's centre."""
    out = output_dir(spark, "points_kmeans", out_dir)
    data = _vectors(_points(spark, data_dir))
    model = C.fit_kmeans(data, k=k, max_iter=20, seed=seed)
    clustered = C.clustered(data, model, [])
    result = write_table(
        clustered.select("point_id", "cluster", C.centre_of(model).alias("centre")), f"{out}/points"
    )
    _report(out, clustered, model)
    return result


def points_bisecting_kmeans(spark: SparkSession, data_dir: str, k: int = 4, seed: int = SEED,
                            out_dir: str | None = None) -> DataFrame:
    """Each point's bisecting k-means cluster (at most four by default)."""
    out = output_dir(spark, "points_bisecting_kmeans", out_dir)
    data = _vectors(_points(spark, data_dir))
    model = C.fit_bisecting(data, k=k, seed=seed)
    clustered = C.clustered(data, model, [])
    result = write_table(clustered.select("point_id", "cluster"), f"{out}/points")
    _report(out, clustered, model)
    return result


def pairwise_distances(spark: SparkSession, data_dir: str, max_distance: float = 1.0) -> DataFrame:
    """Every unordered pair of points within ``max_distance``, with its distance."""
    return L.pairs_within(_points(spark, data_dir), max_distance)


def closest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest pair of points (ties: smallest id_b, then id_a)."""
    return L.closest_pair(_points(spark, data_dir))


def stand_in_clusters(points: DataFrame) -> DataFrame:
    """Clusters for the distance job: the first coordinate in slabs of 25."""
    return points.withColumn("cluster", F.floor(F.col("vec")[0] / F.lit(25.0)).cast("bigint"))


def cluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-linkage distance between every two clusters of points."""
    return L.cluster_distances(stand_in_clusters(_points(spark, data_dir)), "cluster")


def merge_history(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    points = _points(spark, data_dir)
    tree = L.minimum_spanning_tree(points)
    return write_table(L.number_merges(tree), f"{out}/merges")


def single_linkage_merges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The n - 1 single-linkage merges: step, two linked points and the merge distance."""
    out = output_dir(spark, "single_linkage_merges", out_dir)
    return merge_history(spark, data_dir, out)


def linkage_clusters_at_distance(spark: SparkSession, data_dir: str, max_distance: float = 2.0) -> DataFrame:
    """Each point's cluster after every merge at or below ``max_distance``.

    Connected components of the spanning tree's edges up to that distance, named by
    their smallest point id.
    """
    points = _points(spark, data_dir)
    return L.clusters_from_edges(points, L.minimum_spanning_tree(points, longest=max_distance))


def hierarchical_segments(spark: SparkSession, data_dir: str, k: int = 12, out_dir: str | None = None) -> DataFrame:
    """k single-linkage segments (membership after n - k merges); the merges are written too."""
    out = output_dir(spark, "hierarchical_segments", out_dir)
    points = _points(spark, data_dir)
    merges = merge_history(spark, data_dir, out)
    n = points.count()
    kept = merges.where(F.col("step") <= F.lit(max(n - k, 0)))
    return write_table(L.clusters_from_edges(points, kept), f"{out}/segments")
