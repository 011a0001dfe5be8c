"""Incident-report jobs: ingest with de-duplication and rejects, description tokens,
stop-word filtering, hashed term counts, TF-IDF, category dictionaries, a forest and a
tree classifier of the category, and streaming scoring with the saved forest.

Input table ``incident_reports``: rows identical in every column are copies; the
``split`` column says which rows train the models ('train') and which test them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators import text as T
from rowforge.operators.classification import fit_text_models, model_metrics, predict_text
from rowforge.operators.partitioning import join_dictionary, spread
from rowforge.operators.ranking import frequency_index
from rowforge.plans.common import output_dir
from rowforge.sources import read_table, write_table
from rowforge.sources.tables import RAW_SCHEMAS

UNKNOWN = "__unknown__"
SEED = 42


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "incident_reports"), "report_id")


def distinct_reports(raw: DataFrame) -> DataFrame:
    """Rows identical in every column collapsed to one."""
    return raw.dropDuplicates()


def ingested_reports(raw: DataFrame) -> DataFrame:
    """Distinct reports with a category and a description."""
    return distinct_reports(raw).where(F.col("category").isNotNull() & F.col("descript").isNotNull())


def incident_reports_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse repeats, set aside unlabelled or empty reports, write train and test tables.

    One pass: distinct reports are written once, partitioned by destination
    ('train', 'test', 'rejected'). Returns the training and test rows together.
    """
    out = output_dir(spark, "incident_reports_ingest", out_dir)
    distinct = distinct_reports(_reports(spark, data_dir))
    usable = F.col("category").isNotNull() & F.col("descript").isNotNull()
    tagged = distinct.withColumn("table", F.when(usable, F.col("split")).otherwise(F.lit("rejected")))
    tagged.write.mode("errorifexists").partitionBy("table").parquet(f"{out}/reports")
    written = spark.read.schema(RAW_SCHEMAS["incident_reports"] + ", table string").parquet(f"{out}/reports")
    return written.where(F.col("table") != "rejected").drop("table")


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens of each distinct report's description."""
    reports = distinct_reports(_reports(spark, data_dir)).select("report_id", "descript")
    return T.tokenize(reports, "descript").select("report_id", "tokens")


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.remove_stop_words(tokenize_descriptions(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description tokens without English stop words, order and repeats kept."""
    return _filtered(spark, data_dir).select("report_id", "filtered")


def hashing_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, filtered description tokens counted into 1,000 hash buckets."""
    return T.term_counts(_filtered(spark, data_dir), ["report_id"], "filtered")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts of ingested reports weighted by IDF learned on training reports."""
    ingested = ingested_reports(_reports(spark, data_dir)).select("report_id", "descript", "split")
    filtered = T.remove_stop_words(T.tokenize(ingested, "descript"))
    terms = T.term_counts(filtered, ["report_id"], "filtered")
    train = ingested.where(F.col("split") == "train").select("report_id")
    return T.idf_weights(terms, ["report_id"], train).select("report_id", "bucket", "weight")


def category_dictionary(ingested: DataFrame) -> DataFrame:
    """(category, rows, index) of the training reports, most frequent first."""
    counts = (
        ingested.where(F.col("split") == "train").groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    )
    return frequency_index(counts, None, "category", "rows", "index").select("category", "rows", "index")


def category_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered index of the categories of ingested training reports."""
    return category_dictionary(ingested_reports(_reports(spark, data_dir)))


def category_index_keep_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct report's category index; unseen or null categories get K, decoded
    as '__unknown__'."""
    raw = _reports(spark, data_dir)
    dictionary = category_dictionary(ingested_reports(raw))
    k = dictionary.count()
    reports = distinct_reports(raw).select("report_id", "category")
    joined = join_dictionary(reports, dictionary.select("category", "index"), "category", "left")
    label_index = F.coalesce(F.col("index"), F.lit(float(k)))
    return joined.select(
        "report_id",
        "category",
        label_index.alias("label_index"),
        F.when(F.col("index").isNotNull(), F.col("category")).otherwise(F.lit(UNKNOWN)).alias("decoded"),
    )


def fit_category_models(spark: SparkSession, data_dir: str, out: str, seed: int = SEED) -> dict:
    """Fit forest and tree on the training reports and save them below ``out``; adds the ``test`` reports."""
    columns = ["report_id", "category", "descript", "split"]
    ingested = ingested_reports(_reports(spark, data_dir).select(*columns))
    fit = fit_text_models(ingested.where(F.col("split") == "train"), "report_id", "descript", "category", out, seed)
    return fit | {"test": ingested.where(F.col("split") == "test")}


def incident_category_classification(
    spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Forest and tree category predictions for every test report, with their metrics."""
    out = output_dir(spark, "incident_category_classification", out_dir)
    fit = fit_category_models(spark, data_dir, out, seed)
    result = write_table(predict_text(fit, fit["test"]), f"{out}/predictions")
    write_table(model_metrics(result, "category"), f"{out}/metrics")
    return result
