"""Linear regression on mixed numeric and category columns, and elastic nets from the moments of one pass."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_mixed_regression(train: DataFrame, label: str, numeric: list[str], categories: list[str]) -> PipelineModel:
    """Least squares with intercept of ``label`` on numeric columns (as double) and category indexes.

    Missing numbers take the training mean. A category's index is its rank by training
    frequency, ties by text; null and texts unseen in training share the next index. The
    fitted model's features are in the order ``numeric``, then ``categories``.
    """
    imputed = [f"{c}_imputed" for c in numeric]
    indexes = [f"{c}_index" for c in categories]
    stages = []
    if numeric:
        stages.append(Imputer(strategy="mean", inputCols=numeric, outputCols=imputed))
    if categories:
        stages.append(StringIndexer(inputCols=categories, outputCols=indexes, handleInvalid="keep"))
    stages += [
        VectorAssembler(inputCols=imputed + indexes, outputCol="features"),
        LinearRegression(labelCol=label, solver="normal", regParam=0.0),
    ]
    return Pipeline(stages=stages).fit(train)


def one_feature_elastic_net(
    df: DataFrame, label: str, features: list[str], penalty: float = 0.02, l1_share: float = 0.5
) -> DataFrame:
    """Elastic net of ``label`` on each feature alone: (feature, coefficient, intercept, train_rmse, train_r2).

    With one feature, scaled like the label to unit deviation, the fit has a closed form: the
    correlation, shrunk towards zero by the L1 part and divided by one plus the L2 part. So
    all fits come from the means, deviations and covariances of a single pass. A constant
    feature has coefficient 0. With a constant label all coefficients and errors are 0 and
    train_r2 is null. Columns must have no missing values.
    """
    aggregates = [F.avg(label).alias("mean_y"), F.stddev_pop(label).alias("dev_y")]
    for i, c in enumerate(features):
        aggregates += [
            F.avg(c).alias(f"mean{i}"), F.stddev_pop(c).alias(f"dev{i}"), F.covar_pop(c, label).alias(f"cov{i}")
        ]
    moments = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"mean{i}").alias("mean_x"), F.col(f"dev{i}").alias("dev_x"),
                 F.col(f"cov{i}").alias("cov"))
        for i, c in enumerate(features)
    ])
    r, w, dev_x, dev_y = (F.col(c) for c in ("r", "w", "dev_x", "dev_y"))
    varies = (dev_x > 0) & (dev_y > 0)
    shrunk = F.greatest(F.abs(r) - penalty * l1_share / dev_y, F.lit(0.0))
    return (
        df.agg(*aggregates)
        .select("mean_y", "dev_y", F.inline(moments))
        .withColumn("r", F.when(varies, F.col("cov") / (dev_x * dev_y)).otherwise(0.0))
        .withColumn("w", F.when(varies, F.signum(r) * shrunk / (1 + penalty * (1 - l1_share) / dev_y)).otherwise(0.0))
        .withColumn("coefficient", F.when(varies, w * dev_y / dev_x).otherwise(0.0))
        .select(
            "feature",
            "coefficient",
            (F.col("mean_y") - F.col("coefficient") * F.col("mean_x")).alias("intercept"),
            (dev_y * F.sqrt(1 - 2 * w * r + w * w)).alias("train_rmse"),
            F.when(dev_y > 0, 2 * w * r - w * w).alias("train_r2"),
        )
    )


def elastic_net_grid(
    df: DataFrame, label: str, features: list[str], settings: list[tuple[float, float]], most_sweeps: int = 10
) -> DataFrame:
    """Training fit of elastic nets with intercept: (reg_param, elastic_net_param, train_rmse, train_r2) for each setting.

    All fits share the deviations and correlations of the columns, so the rows are read the
    same number of times for one setting or a thousand. A fit is a coordinate descent over
    standardised columns of at most ``most_sweeps`` sweeps. For each L1 share the settings are
    fitted from the highest penalty to the lowest, each starting from the last one's result.
    Columns must have no missing values. A constant feature is not used; with a constant label
    errors are 0 and train_r2 is null.
    """
    columns = [*features, label]
    spread = df.agg(*[F.when(F.max(c) > F.min(c), F.stddev_pop(c)).alias(f"dev{i}") for i, c in enumerate(columns)]).first()
    deviations = np.array([d or 0.0 for d in spread])
    used = [i for i in range(len(features)) if deviations[i] > 0]
    vectors = df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in columns])).alias("values"))
    found = []
    if deviations[-1] == 0 or not used:
        found = [(reg, share, float(deviations[-1]), 0.0 if deviations[-1] else None) for reg, share in settings]
        return df.sparkSession.createDataFrame(found, "reg_param double, elastic_net_param double, train_rmse double, train_r2 double")
    related = Correlation.corr(vectors, "values").first()[0].toArray()
    among, with_label = related[np.ix_(used, used)], related[used, -1]
    for share in sorted({share for _, share in settings}):
        weights = np.zeros(len(used))
        for reg in sorted({reg for reg, own in settings if own == share}, reverse=True):
            lasso, ridge = reg * share / deviations[-1], reg * (1 - share) / deviations[-1]
            for _ in range(most_sweeps):
                before = weights.copy()
                for j in range(len(used)):
                    free = with_label[j] - among[j] @ weights + weights[j]
                    weights[j] = np.sign(free) * max(abs(free) - lasso, 0) / (1 + ridge)
                if np.abs(weights - before).max() < 1e-9:
                    break
            unexplained = max(1 - 2 * weights @ with_label + weights @ among @ weights, 0.0)
            found.append((reg, share, float(deviations[-1] * np.sqrt(unexplained)), float(1 - unexplained)))
    return df.sparkSession.createDataFrame(found, "reg_param double, elastic_net_param double, train_rmse double, train_r2 double")
