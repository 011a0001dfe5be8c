"""Regressions on mixed columns and on one feature at a time."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from rowforge.operators.evaluation import regression_metrics
from rowforge.operators.profiling import correlation_matrix
from rowforge.operators.regression import elastic_net_grid, fit_mixed_regression, one_feature_elastic_net
from rowforge.plans import medical


def test_one_feature_fits_equal_spark_elastic_net(spark):
    rows = [(float(i), float((i * 7) % 11), 5.0, 3.0 * i + (i * 5) % 7) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, constant double, y double")
    got = {r.feature: r for r in one_feature_elastic_net(df, "y", ["a", "b", "constant"], 2.0, 0.5).collect()}
    for c in ("a", "b"):
        data = VectorAssembler(inputCols=[c], outputCol="features").transform(df)
        fit = LinearRegression(labelCol="y", regParam=2.0, elasticNetParam=0.5, solver="normal", tol=1e-9).fit(data)
        assert got[c].coefficient == pytest.approx(fit.coefficients[0], abs=1e-4)
        assert got[c].intercept == pytest.approx(fit.intercept, abs=1e-2)
        assert got[c].train_rmse == pytest.approx(fit.summary.rootMeanSquaredError, abs=1e-3)
        assert got[c].train_r2 == pytest.approx(fit.summary.r2, abs=1e-4)
    assert got["constant"].coefficient == 0.0 and got["constant"].train_r2 == 0.0


def test_one_feature_fit_of_a_constant_label(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0)], "a double, y double")
    assert tuple(one_feature_elastic_net(df, "y", ["a"]).first()) == ("a", 0.0, 4.0, 0.0, None)


def test_correlation_of_a_constant_column(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (4.0, 7.0)], "a double, constant double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "constant"]).collect()}
    assert got == {("a", "a"): 1.0, ("constant", "constant"): 1.0, ("a", "constant"): None, ("constant", "a"): None}


def test_mixed_regression_scores_unseen_and_missing_values(spark):
    train = spark.createDataFrame(
        [(float(i), "x" if i % 3 else "z", 2.0 * i + (1.0 if i % 3 else 4.0)) for i in range(30)],
        "n double, kind string, y double",
    )
    model = fit_mixed_regression(train, "y", ["n"], ["kind"])
    odd = spark.createDataFrame([(None, "x"), (1.0, "new"), (1.0, None)], "n double, kind string")
    mean, unseen, null = (r.prediction for r in model.transform(odd).collect())
    assert mean == pytest.approx(2 * 14.5 + 1, abs=1e-6)
    assert unseen == null == pytest.approx(2 + 1 + 2 * 3, abs=1e-6)


def test_medical_charges_regression(spark, sf001):
    got = medical.medical_charges_regression(spark, sf001)
    assert regression_metrics(got).first()["r2"] >= 0.5
    assert got.select(F.count_distinct("member_id") == F.count("*")).first()[0]


def test_grid_matches_direct_fits(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(400, 4)) * [1, 10, 0.1, 5]
    x[:, 3] += x[:, 1] * 0.4
    y = x @ [2, 0.3, 0, -0.5] + random.normal(size=400)
    df = spark.createDataFrame([(*map(float, row), 7.0, float(label)) for row, label in zip(x, y)], "a double, b double, c double, d double, same double, y double")
    settings = [(reg, share) for reg in (0.01, 0.1, 1.0) for share in (0.0, 0.3, 1.0)]
    found = {(r[0], r[1]): (r[2], r[3]) for r in elastic_net_grid(df, "y", ["a", "b", "c", "d", "same"], settings).collect()}
    vectors = VectorAssembler(inputCols=["a", "b", "c", "d", "same"], outputCol="features").transform(df)
    assert len(found) == 9
    for reg, share in settings:
        direct = LinearRegression(labelCol="y", regParam=reg, elasticNetParam=share, maxIter=200, tol=1e-12).fit(vectors).summary
        assert found[reg, share] == (pytest.approx(direct.rootMeanSquaredError, rel=1e-4), pytest.approx(direct.r2, rel=1e-4))
