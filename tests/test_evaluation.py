import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from rowforge.operators import evaluation as E


def test_metrics_fixture(spark):
    rows = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)]
    pred = spark.createDataFrame(rows, "actual double, predicted double")
    m = E.classification_metrics(pred).first()
    assert m.accuracy == pytest.approx(0.5)
    assert m.test_error == pytest.approx(0.5)
    assert m.accuracy_percent == 50
    assert m.weighted_precision == pytest.approx(0.708333, abs=1e-6)
    assert m.weighted_recall == pytest.approx(0.5)
    assert m.f1 == pytest.approx(0.511111, abs=1e-6)
    assert m.f_score == pytest.approx(0.586207, abs=1e-6)
    ev = MulticlassClassificationEvaluator(labelCol="actual", predictionCol="predicted")
    for name, value in (("weightedPrecision", m.weighted_precision), ("weightedRecall", m.weighted_recall),
                        ("f1", m.f1), ("accuracy", m.accuracy)):
        assert ev.setMetricName(name).evaluate(pred) == pytest.approx(value)


def test_confusion_sums_to_rows(spark):
    rows = [("a", "a"), ("a", "b"), ("b", "b"), (None, "b")]
    pred = spark.createDataFrame(rows, "actual string, predicted string")
    assert sum(r["count"] for r in E.confusion(pred).collect()) == 4


def test_silhouette_fixture(spark):
    pts = spark.createDataFrame([(0.0, 0), (1.0, 0), (5.0, 1)], "x double, c int")
    assert E.silhouette(pts, ["x"], "c").first().silhouette == pytest.approx(0.6325)
    one = spark.createDataFrame([(0.0, 0), (1.0, 0)], "x double, c int")
    row = one.transform(lambda d: E.silhouette(d, ["x"], "c")).first()
    assert row.silhouette is None and row.clusters == 1


def test_silhouette_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler

    rows = [(float(i % 7), float((i * 3) % 5), i % 3) for i in range(60)]
    pts = spark.createDataFrame(rows, "x double, y double, c int")
    ours = E.silhouette(pts, ["x", "y"], "c").first().silhouette
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts)
    theirs = ClusteringEvaluator(predictionCol="c", distanceMeasure="squaredEuclidean").evaluate(
        vec.withColumn("c", vec.c.cast("double"))
    )
    assert ours == pytest.approx(theirs, abs=1e-9)


def test_regression_metrics(spark):
    pred = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "label double, prediction double")
    r = E.regression_metrics(pred).first()
    assert r.rows == 3
    assert r.rmse == pytest.approx((0.5 / 3) ** 0.5)
    assert r.r2 == pytest.approx(1 - 0.5 / 2.0)
    flat = spark.createDataFrame([(1.0, 1.5), (1.0, 2.0)], "label double, prediction double")
    assert E.regression_metrics(flat).first().r2 is None
