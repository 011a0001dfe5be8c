"""Loan interest-rate jobs: ingest an all-text export, audit each cleaning step, turn
padded percents and categories into numbers, and fit, tune and apply rate models.

Input table ``loans``: every measure arrives as text, blanks included (' 36 months',
' 10.65%'). Category columns are replaced by frequency indexes and then used as plain
magnitudes, as the rate models expect.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.parsing import lenient_double, percent_value
from rowforge.operators import profiling as P
from rowforge.operators.cleaning import drop_missing
from rowforge.operators.models import coefficients
from rowforge.operators.regression import elastic_net_grid, one_feature_elastic_net
from rowforge.operators.ranking import frequency_index
from rowforge.operators.partitioning import join_dictionary, spread
from rowforge.operators.sampling import keyed_poisson_sample, keyed_split, split_parts
from rowforge.plans.common import output_dir
from rowforge.session import checkpoint_base
from rowforge.sources import read_table, write_table

# Columns the rate models never use: identifiers, free text, mostly empty or constant.
UNUSED = [
    "member_id", "url", "desc", "zip_code", "addr_state", "earliest_cr_line", "issue_d",
    "pymnt_plan", "mths_since_last_delinq",
]
CATEGORIES = [
    "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "verification_status",
    "loan_status", "purpose", "title", "initial_list_status", "term",
]
PERCENTS = ["int_rate", "revol_util"]
LABEL = "int_rate_final"
SEED = 42


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def ingest(raw: DataFrame) -> DataFrame:
    """Drop the unused columns, then every row with a null in what remains."""
    return drop_missing(raw.drop(*UNUSED))


def loans_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingested loans: all-text values kept exactly, unused columns and incomplete rows dropped."""
    out = output_dir(spark, "loans_ingest", out_dir)
    return write_table(ingest(_loans(spark, data_dir)), f"{out}/loans")


def loans_first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` loans with the smallest id, raw: a repeatable preview (a top-n, not a scan)."""
    cols = ["id", "member_id", "term", "int_rate", "grade", "sub_grade", "loan_status", "purpose"]
    return _loans(spark, data_dir).select(*cols).orderBy("id").limit(n)


def loan_percent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded percent text of int_rate and revol_util as numbers (not divided by 100)."""
    return _loans(spark, data_dir).select(
        "id", "int_rate", "revol_util",
        percent_value("int_rate").alias("int_rate_value"),
        percent_value("revol_util").alias("revol_util_value"),
    )


def category_dictionary(ingested: DataFrame, cols: list[str] = CATEGORIES) -> DataFrame:
    """(column, value, rows, index) for every category column, from one scan.

    The columns are unpivoted into (column, value) pairs and counted in one
    aggregation; indexes follow descending count, ties by text, numbered by a global
    sort so a column with very many distinct values is never ranked inside one task.
    """
    pairs = ingested.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("p")
    ).select("p.column", "p.value")
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return frequency_index(counts, "column", "value", "rows", "index").select("column", "value", "rows", "index")


def loan_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered index dictionaries of the eleven loan category columns."""
    return category_dictionary(ingest(_loans(spark, data_dir)))


def numeric_loans(ingested: DataFrame, dictionary: DataFrame) -> DataFrame:
    """All-double ``<name>_final`` columns; rows with any missing value are dropped.

    Each category column is joined to its slice of the dictionary: a slice is
    broadcast when its counted size is within the broadcast limit, otherwise joined
    with a shuffle in which adaptive execution splits partitions a hot value makes big.
    """
    kept = [c for c in ingested.columns if c != "id"]
    checkpoint_base(dictionary.sparkSession)
    frozen = dictionary.checkpoint(eager=True)
    sizes = {r["column"]: r["count"] for r in frozen.groupBy("column").count().collect()}
    df = ingested
    for c in CATEGORIES:
        slice_ = frozen.where(F.col("column") == c).select(
            F.col("value").alias(c), F.col("index").alias(f"_i_{c}")
        )
        df = join_dictionary(df, slice_, c, "left", rows=sizes.get(c, 0))
    finals = []
    for c in kept:
        if c in CATEGORIES:
            v = F.col(f"_i_{c}")
        elif c in PERCENTS:
            v = percent_value(c)
        else:
            v = lenient_double(c)
        finals.append(v.cast("double").alias(f"{c}_final"))
    return df.select("id", *finals).na.drop(how="any")


def numeric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ingested = ingest(_loans(spark, data_dir))
    return numeric_loans(ingested, category_dictionary(ingested))


def loan_numeric_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ingested loans converted to all-double columns, written and returned."""
    out = output_dir(spark, "loan_numeric_table", out_dir)
    return write_table(numeric_table(spark, data_dir), f"{out}/numeric")


def loan_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns after each cleaning step: read, drop_columns, drop_incomplete, numeric."""
    raw = _loans(spark, data_dir)
    dropped = raw.drop(*UNUSED)
    complete = F.lit(True)
    for c in dropped.columns:
        complete = complete & F.col(c).isNotNull()
    counts = raw.agg(F.count(F.lit(1)).alias("all"), F.count_if(complete).alias("complete")).first()
    numeric_rows = numeric_table(spark, data_dir).count()
    width = len(dropped.columns)
    rows = [
        (1, "read", counts["all"], len(raw.columns)),
        (2, "drop_columns", counts["all"], width),
        (3, "drop_incomplete", counts["complete"], width),
        (4, "numeric", numeric_rows, width),
    ]
    return spark.createDataFrame(rows, "step_order int, step string, rows bigint, columns int")


def keyed_train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Each loan's part, 'train' (70%) or 'test' (30%), fixed by seed and id alone."""
    return keyed_split(_loans(spark, data_dir).select("id"), "id", seed)


def loan_training_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.03, cap: int = 10000, seed: int = SEED
) -> DataFrame:
    """Seeded sample with replacement of about 3% of the numeric loans, at most ``cap`` rows."""
    return keyed_poisson_sample(numeric_table(spark, data_dir), "id", fraction, seed, cap=cap)


def feature_columns(numeric: DataFrame) -> list[str]:
    return [c for c in numeric.columns if c.endswith("_final") and c != LABEL]


def loan_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of every loan feature (the rate label left out), one pass."""
    numeric = numeric_table(spark, data_dir).cache()
    try:
        return P.correlation_matrix(numeric, feature_columns(numeric))
    finally:
        numeric.unpersist()


def loan_elastic_net_one_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net of the interest rate on each loan feature alone, to rank features and check larger fits."""
    numeric = numeric_table(spark, data_dir)
    return one_feature_elastic_net(numeric, LABEL, feature_columns(numeric))


def _assembled(numeric: DataFrame) -> DataFrame:
    feats = feature_columns(numeric)
    return VectorAssembler(inputCols=feats, outputCol="features").transform(numeric).select(
        "id", F.col(LABEL).alias("label"), "features"
    )


def elastic_net(reg: float = 0.02, l1: float = 0.5, max_iter: int = 10) -> LinearRegression:
    return LinearRegression(regParam=reg, elasticNetParam=l1, maxIter=max_iter)


def fit_rate_models(spark: SparkSession, data_dir: str, out: str, seed: int = SEED) -> dict:
    """Split 70/30 by id before anything is fitted; fit elastic net and least squares
    on the training part; save both models and their reports under ``out``."""
    numeric = numeric_table(spark, data_dir)
    feats = feature_columns(numeric)
    data = write_table(_assembled(numeric), f"{out}/assembled")
    train, test = split_parts(data, "id", seed)
    train = spread(train, "id").cache()
    enet = elastic_net().fit(train)
    ols = LinearRegression(regParam=0.0, solver="normal").fit(train)
    enet.save(f"{out}/elastic_net_model")
    ols.save(f"{out}/least_squares_model")
    coef = coefficients(spark, enet, feats).withColumn("model", F.lit("elastic_net")).unionByName(
        coefficients(spark, ols, feats).withColumn("model", F.lit("least_squares"))
    )
    write_table(coef, f"{out}/coefficients")
    fit_rows = [
        ("elastic_net", float(enet.summary.rootMeanSquaredError), float(enet.summary.r2)),
        ("least_squares", float(ols.summary.rootMeanSquaredError), float(ols.summary.r2)),
    ]
    write_table(
        spark.createDataFrame(fit_rows, "model string, train_rmse double, train_r2 double"), f"{out}/training_fit"
    )
    train.unpersist()
    return {"train": train, "test": test, "enet": enet, "ols": ols, "features": feats}


def loan_rate_regression(
    spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Held-out predictions of the elastic-net and least-squares rate models."""
    out = output_dir(spark, "loan_rate_regression", out_dir)
    fit = fit_rate_models(spark, data_dir, out, seed)
    scored = fit["ols"].transform(
        fit["enet"].transform(fit["test"]).withColumnRenamed("prediction", "prediction_elastic")
    ).withColumnRenamed("prediction", "prediction_ols")
    result = write_table(scored.select("id", "label", "prediction_elastic", "prediction_ols"), f"{out}/predictions")
    test_rmse = result.agg(
        F.sqrt(F.avg((F.col("label") - F.col("prediction_elastic")) ** 2)).alias("elastic_net"),
        F.sqrt(F.avg((F.col("label") - F.col("prediction_ols")) ** 2)).alias("least_squares"),
    )
    write_table(test_rmse, f"{out}/test_rmse")
    return result


def loan_elastic_net_grid(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Training RMSE and R squared of elastic net over penalty 0.01..0.15 x L1 share 0.3..0.8."""
    numeric = numeric_table(spark, data_dir)
    train, _ = split_parts(numeric, "id", seed)
    settings = [(round(0.01 * i, 2), round(0.1 * j, 1)) for i in range(1, 16) for j in range(3, 9)]
    return elastic_net_grid(train, LABEL, feature_columns(numeric), settings)


def score_loans(spark: SparkSession, numeric: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved rate model to numeric loans: (id, label, prediction)."""
    model = LinearRegressionModel.load(model_path)
    return model.transform(_assembled(numeric)).select("id", "label", "prediction")


def loan_rate_batch_scoring(
    spark: SparkSession, data_dir: str, model_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Score every numeric loan with the saved elastic-net model and write the result.

    Without ``model_path`` the rate models are first fitted and saved, as
    ``loan_rate_regression`` does.
    """
    out = output_dir(spark, "loan_rate_batch_scoring", out_dir)
    if model_path is None:
        fit_rate_models(spark, data_dir, f"{out}/fit")
        model_path = f"{out}/fit/elastic_net_model"
    return write_table(score_loans(spark, numeric_table(spark, data_dir), model_path), f"{out}/scored")
