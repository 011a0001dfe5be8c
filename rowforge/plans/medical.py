"""Insurance-charge jobs: lenient typing, mean imputation of age, BMI and charges, age
bands, typed profiles before and after, and a regression of the charges.

Input table ``medical_charges``: age, bmi and charges arrive as text with junk.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Bucketizer, Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.parsing import lenient_double
from rowforge.operators.cleaning import cast_lenient
from rowforge.operators.evaluation import regression_metrics
from rowforge.operators.models import coefficients
from rowforge.operators.regression import fit_mixed_regression
from rowforge.operators.sampling import split_parts
from rowforge.operators import profiling as P
from rowforge.plans.common import output_dir
from rowforge.sources import read_table, write_table

MEASURES = ["age", "bmi", "charges"]
# Age band edges: under 24, 24-34, 35-44, 45-54, 55 and over (bands 0 to 4).
AGE_SPLITS = [float("-inf"), 24.0, 35.0, 45.0, 55.0, float("inf")]


def typed_charges(raw: DataFrame) -> DataFrame:
    return cast_lenient(raw, MEASURES)


def impute_and_band(typed: DataFrame) -> DataFrame:
    """Replace missing age, bmi and charges by their means and add ``age_band``."""
    pipeline = Pipeline(stages=[
        Imputer(strategy="mean", inputCols=MEASURES, outputCols=[f"{c}_imputed" for c in MEASURES]),
        Bucketizer(splits=AGE_SPLITS, inputCol="age_imputed", outputCol="age_band"),
    ])
    done = pipeline.fit(typed).transform(typed)
    return done.select(
        "member_id",
        F.col("age_imputed").alias("age"),
        "sex",
        F.col("bmi_imputed").alias("bmi"),
        "children",
        "smoker",
        "region",
        F.col("charges_imputed").alias("charges"),
        F.col("age_band").cast("int").alias("age_band"),
    )


def medical_age_bands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Imputed, age-banded charges table; typed profiles before and after are written."""
    out = output_dir(spark, "medical_age_bands", out_dir)
    typed = typed_charges(read_table(spark, data_dir, "medical_charges"))
    write_table(P.describe(typed, MEASURES + ["children"]), f"{out}/profile_typed")
    banded = write_table(impute_and_band(typed), f"{out}/charges")
    write_table(P.describe(banded, MEASURES + ["children", "age_band"]), f"{out}/profile_imputed")
    return banded


def medical_charges_regression(
    spark: SparkSession,
    data_dir: str,
    label: str = "charges",
    numeric: tuple[str, ...] = ("age", "bmi", "children"),
    categories: tuple[str, ...] = ("sex", "smoker", "region"),
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Held-out predictions (30% of members) of a least-squares fit of ``label``.

    Members without the label are left out. The model, its coefficients and the RMSE and R
    squared of training and test members are written too.
    """
    out = output_dir(spark, "medical_charges_regression", out_dir)
    numbers = {c: lenient_double(F.col(c).cast("string")) for c in (label, *numeric)}
    members = read_table(spark, data_dir, "medical_charges").withColumns(numbers).where(F.col(label).isNotNull())
    train, test = split_parts(members, "member_id", seed)
    model = fit_mixed_regression(train, label, list(numeric), list(categories))
    model.save(f"{out}/model")
    write_table(coefficients(spark, model.stages[-1], [*numeric, *categories]), f"{out}/coefficients")
    scored = {
        part: write_table(
            model.transform(rows).select("member_id", F.col(label).alias("label"), "prediction"), f"{out}/{part}"
        )
        for part, rows in (("train", train), ("test", test))
    }
    fits = [regression_metrics(rows).select(F.lit(part).alias("part"), "*") for part, rows in scored.items()]
    write_table(fits[0].unionByName(fits[1]), f"{out}/metrics")
    return scored["test"]
