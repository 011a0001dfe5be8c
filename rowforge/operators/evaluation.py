"""Evaluation of predictions: confusion matrices, classification and regression
metrics, and the silhouette of a clustering.

Classification metrics are all derived from one confusion table, which has at most
(classes x classes) rows, instead of re-scoring the predictions once per metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def confusion(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Count per (actual, predicted) pair that occurs."""
    return (
        pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def metrics_from_confusion(conf: DataFrame) -> DataFrame:
    """accuracy, test_error, accuracy_percent, weighted precision, recall, f_score and f1.

    Per actual class c: precision = tp / predicted-as-c (0 when never predicted),
    recall = tp / actual-c, F1 their harmonic mean (0 when both 0); each weighted by
    the class's share of actual values. f_score is the harmonic mean of the two
    weighted averages, which is not the same as the weighted F1.
    """
    per_actual = conf.groupBy(F.col("actual").alias("cls")).agg(
        F.sum("count").alias("n_actual"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).alias("tp"),
    )
    per_pred = conf.groupBy(F.col("predicted").alias("cls")).agg(F.sum("count").alias("n_pred"))
    classes = per_actual.join(per_pred, "cls", "left").fillna({"n_pred": 0})
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(F.lit(0.0))
    recall = F.col("tp") / F.col("n_actual")
    f1 = F.when((F.col("p") + F.col("r")) > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(
        F.lit(0.0)
    )
    scored = classes.select("n_actual", "tp", precision.alias("p"), recall.alias("r")).withColumn("f1", f1)
    totals = scored.agg(
        F.sum("n_actual").alias("n"),
        F.sum("tp").alias("tp"),
        F.sum(F.col("p") * F.col("n_actual")).alias("wp"),
        F.sum(F.col("r") * F.col("n_actual")).alias("wr"),
        F.sum(F.col("f1") * F.col("n_actual")).alias("wf"),
    )
    acc = F.col("tp") / F.col("n")
    wp = F.col("wp") / F.col("n")
    wr = F.col("wr") / F.col("n")
    return totals.select(
        acc.alias("accuracy"),
        (1 - acc).alias("test_error"),
        F.round(acc * 100, 0).cast("int").alias("accuracy_percent"),
        wp.alias("weighted_precision"),
        wr.alias("weighted_recall"),
        F.when((wp + wr) > 0, 2 * wp * wr / (wp + wr)).otherwise(F.lit(0.0)).alias("f_score"),
        (F.col("wf") / F.col("n")).alias("f1"),
    )


def classification_metrics(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    return metrics_from_confusion(confusion(pred, actual, predicted))


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, rmse and r2 (= 1 - SSE/SST, null when SST is 0) in one pass."""
    err = F.col(label) - F.col(prediction)
    agg = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(F.col(label))).alias("sst"),
    )
    return agg.select(
        F.col("rows").cast("bigint"),
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
    )


def silhouette(points: DataFrame, features: list[str], cluster: str) -> DataFrame:
    """Mean silhouette of a fixed clustering with squared Euclidean distance.

    a: mean squared distance to the other members of the point's cluster; b: smallest
    mean squared distance to another cluster's members; s = (b - a) / max(a, b), 0 for
    a point alone in its cluster or when a = b = 0. Mean squared distance to a cluster
    follows from that cluster's count, coordinate sums and sum of squared norms, so the
    job is two passes over the points plus a (clusters x features) table on the driver.
    Returns one row (silhouette, clusters); silhouette is null for a single cluster.
    """
    sq = sum((F.col(f) * F.col(f) for f in features), F.lit(0.0))
    stats_rows = (
        points.groupBy(cluster)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(sq).alias("sq"),
            *[F.sum(f).alias(f"s_{i}") for i, f in enumerate(features)],
        )
        .collect()
    )
    spark: SparkSession = points.sparkSession
    k = len(stats_rows)
    if k <= 1:
        return spark.createDataFrame([(None, k)], "silhouette double, clusters bigint")
    norm = sq
    dists = []
    for row in stats_rows:
        n = float(row["n"])
        dot = sum((F.col(f) * F.lit(row[f"s_{i}"]) for i, f in enumerate(features)), F.lit(0.0))
        mean_d = norm - 2 * dot / F.lit(n) + F.lit(row["sq"] / n)
        own = F.col(cluster) == F.lit(row[cluster])
        dists.append((own, mean_d, n))
    a = F.lit(None).cast("double")
    size = F.lit(None).cast("double")
    for own, mean_d, n in dists:
        a = F.when(own, mean_d * F.lit(n) / F.lit(max(n - 1.0, 1.0))).otherwise(a)
        size = F.when(own, F.lit(n)).otherwise(size)
    b = F.least(*[F.when(~own, mean_d) for own, mean_d, _ in dists])
    s = (
        F.when(F.col("_size") <= 1, F.lit(0.0))
        .when(F.greatest(F.col("_a"), F.col("_b")) <= 0, F.lit(0.0))
        .otherwise((F.col("_b") - F.col("_a")) / F.greatest(F.col("_a"), F.col("_b")))
    )
    scored = points.select(
        F.greatest(a, F.lit(0.0)).alias("_a"), F.greatest(b, F.lit(0.0)).alias("_b"), size.alias("_size")
    ).withColumn("_s", s)
    return scored.agg(F.avg("_s").alias("silhouette")).withColumn("clusters", F.lit(k).cast("bigint"))
