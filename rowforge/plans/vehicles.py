"""Vehicle fuel-economy jobs: lenient typing, profiles, imputation, unit-length feature
vectors as a saved reusable transform, and linear models of mpg.

Input table ``vehicles``: mpg and horsepower arrive as text with junk ('NA', '?', '').
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.cleaning import cast_lenient, drop_missing
from rowforge.operators import evaluation as E
from rowforge.operators import profiling as P
from rowforge.operators.features import unit_vector_pipeline, vector_as_array
from rowforge.operators.models import coefficients
from rowforge.operators.sampling import split_parts
from rowforge.plans.common import output_dir
from rowforge.sources import read_table, write_table

NUMERIC = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year"]
FEATURES = ["cylinders", "weight", "horsepower", "displacement"]
IMPUTED = ["mpg", "horsepower"]
SEED = 42


def typed_vehicles(raw: DataFrame) -> DataFrame:
    """mpg and horsepower read as numbers after trimming; junk becomes null."""
    return cast_lenient(raw, ["mpg", "horsepower"])


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_vehicles(read_table(spark, data_dir, "vehicles"))


def complete_rows(typed: DataFrame) -> DataFrame:
    return drop_missing(typed)


def vehicle_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed vehicles with every column present after lenient casting."""
    return complete_rows(_typed(spark, data_dir))


def vehicle_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of each numeric vehicle column."""
    return P.describe(_typed(spark, data_dir), NUMERIC)


def imputed_vehicles(typed: DataFrame) -> DataFrame:
    """Missing mpg and horsepower replaced by their means over all rows.

    The means are learned in one aggregation pass and applied as constants, as a
    fitted imputer would.
    """
    means = typed.agg(*[F.avg(c).alias(c) for c in IMPUTED]).first()
    return typed.withColumns({c: F.coalesce(F.col(c), F.lit(means[c]).cast("double")) for c in IMPUTED})


def vehicle_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of imputed mpg with each numeric vehicle column."""
    return P.target_correlations(imputed_vehicles(_typed(spark, data_dir)), "mpg", NUMERIC)


def vehicle_numeric_pipeline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and statistics of each numeric column after casting, dropping and imputing."""
    typed = _typed(spark, data_dir)
    steps = [("cast", typed), ("drop", complete_rows(typed)), ("impute", imputed_vehicles(typed))]
    profiles = [
        P.describe(rows, NUMERIC, with_rows=True).select(F.lit(i).alias("step_order"), F.lit(step).alias("step"), "*")
        for i, (step, rows) in enumerate(steps, start=1)
    ]
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


def fit_feature_transform(typed: DataFrame) -> PipelineModel:
    """Learn means (mpg, horsepower) and per-feature maxima from all rows."""
    pipeline = unit_vector_pipeline(FEATURES, IMPUTED, output="features")
    prepared = typed.withColumns({c: F.col(c).cast("double") for c in FEATURES + ["mpg"]})
    return pipeline.fit(prepared)


def apply_feature_transform(model: PipelineModel, typed: DataFrame) -> DataFrame:
    """(vehicle_id, label, features) rows: imputed mpg and the unit-length vector."""
    prepared = typed.withColumns({c: F.col(c).cast("double") for c in FEATURES + ["mpg"]})
    return model.transform(prepared).select(
        "vehicle_id", F.col("mpg_imputed").alias("label"), vector_as_array("features").alias("features")
    )


def vehicle_preparation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile, clean and impute vehicles and build scaled unit-length feature vectors.

    Also writes: profiles before and after casting and imputing, the complete-row count
    beside the imputed count, and the correlations of mpg with every numeric column.
    """
    out = output_dir(spark, "vehicle_preparation", out_dir)
    raw = read_table(spark, data_dir, "vehicles")
    typed = typed_vehicles(raw)
    write_table(
        raw.agg(*[F.count(c).alias(c) for c in raw.columns]), f"{out}/profile_raw_counts"
    )
    write_table(P.describe(typed, NUMERIC), f"{out}/profile_typed")
    write_table(P.describe(imputed_vehicles(typed), NUMERIC), f"{out}/profile_imputed")
    counts = typed.agg(
        F.count(F.lit(1)).alias("imputed_rows"),
        F.count_if(F.col("mpg").isNotNull() & F.col("horsepower").isNotNull()).alias("complete_rows"),
    )
    write_table(counts, f"{out}/row_counts")
    write_table(P.target_correlations(imputed_vehicles(typed), "mpg", NUMERIC), f"{out}/correlations")
    model = fit_feature_transform(typed)
    return write_table(apply_feature_transform(model, typed), f"{out}/features")


def vehicle_feature_transform(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the cleaning and feature steps once, save them, reload and apply to all rows."""
    out = output_dir(spark, "vehicle_feature_transform", out_dir)
    typed = _typed(spark, data_dir)
    fit_feature_transform(typed).save(f"{out}/transform")
    reloaded = PipelineModel.load(f"{out}/transform")
    return write_table(apply_feature_transform(reloaded, typed), f"{out}/features")


def vehicle_mpg_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares mpg on cylinders, weight, horsepower and displacement.

    Solved exactly through the normal equations (one aggregation pass). Returns one
    row per term plus the training r2 and rmse.
    """
    typed = _typed(spark, data_dir).where(F.col("mpg").isNotNull() & F.col("horsepower").isNotNull())
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        typed.withColumns({c: F.col(c).cast("double") for c in FEATURES})
    )
    model = LinearRegression(
        featuresCol="features", labelCol="mpg", solver="normal", regParam=0.0, standardization=False
    ).fit(data)
    fit = model.summary
    terms = coefficients(spark, model, FEATURES)
    extra = spark.createDataFrame(
        [("r2", float(fit.r2)), ("rmse", float(fit.rootMeanSquaredError))], "term string, value double"
    )
    return terms.unionByName(extra)


def vehicle_mpg_regression(
    spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Linear regression of imputed mpg on the unit-length vector, 80/20 split by id.

    Writes coefficients and intercept, held-out R squared and the fitted model.
    """
    out = output_dir(spark, "vehicle_mpg_regression", out_dir)
    typed = _typed(spark, data_dir)
    prepared = apply_feature_transform(fit_feature_transform(typed), typed)
    from pyspark.ml.functions import array_to_vector

    data = prepared.withColumn("features", array_to_vector("features"))
    train, test = split_parts(data, "vehicle_id", seed, (0.8, 0.2))
    model = LinearRegression(featuresCol="features", labelCol="label", maxIter=200).fit(train)
    model.save(f"{out}/model")
    result = write_table(
        model.transform(test).select("vehicle_id", "label", "prediction"), f"{out}/predictions"
    )
    write_table(coefficients(spark, model, FEATURES), f"{out}/coefficients")
    write_table(E.regression_metrics(result).select("rows", "r2"), f"{out}/test_r2")
    return result


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R squared of the stand-in prediction 46.6 - 0.007 x weight against mpg."""
    typed = _typed(spark, data_dir).where(F.col("mpg").isNotNull() & F.col("weight").isNotNull())
    pred = typed.select(
        F.col("mpg").alias("label"), (F.lit(46.6) - F.lit(0.007) * F.col("weight")).alias("prediction")
    )
    return E.regression_metrics(pred)
