"""Scoring streams with saved models: incident categories and profile genders.

The saved transform (text features, model and label decoding in one pipeline) is
loaded once and applied to the stream; ML transformers are stateless, so they run
per micro-batch inside the streaming plan. Output goes to a Parquet file sink, whose
log makes every row land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.features import fill_text
from rowforge.plans import incidents, profiles
from rowforge.plans.common import output_dir
from rowforge.streaming.sources import stream_table


def _sink(df: DataFrame, out: str, name: str) -> None:
    query = (
        df.writeStream.format("parquet").option("path", f"{out}/{name}")
        .option("checkpointLocation", f"{out}/checkpoints/{name}")
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def score_incident_stream(spark: SparkSession, source_dir: str, model_dir: str, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct reports with a description, classified by the saved forest pipeline.

    Repeated reports are dropped by streaming de-duplication on report_id, whose state
    is spread over the state-store partitions by report id.
    """
    model = PipelineModel.load(f"{model_dir}/forest_pipeline")
    reports = stream_table(spark, source_dir, "incident_reports", max_files_per_trigger=max_files_per_trigger)
    distinct = reports.where(F.col("descript").isNotNull()).dropDuplicates(["report_id"])
    scored = model.transform(fill_text(distinct, ["descript"])).select(
        "report_id", F.col("predicted_category").alias("prediction")
    )
    _sink(scored, out, "predictions")
    return spark.read.schema("report_id bigint, prediction string").parquet(f"{out}/predictions")


def incident_stream_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Predicted category of every distinct incident report arriving in ``data_dir``.

    Without ``model_dir`` the models are first fitted and saved as the batch
    classification job does.
    """
    out = output_dir(spark, "incident_stream_scoring", out_dir)
    if model_dir is None:
        model_dir = f"{out}/models"
        incidents.fit_category_models(spark, data_dir, model_dir)
    return score_incident_stream(spark, data_dir, model_dir, out)


def score_profile_stream(spark: SparkSession, source_dir: str, model_dir: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Training-row shaped profiles scored by the saved forest gender pipeline."""
    model = PipelineModel.load(f"{model_dir}/forest_pipeline")
    raw = stream_table(spark, source_dir, "profiles", max_files_per_trigger=max_files_per_trigger)
    rows = fill_text(profiles.training_rows(raw), profiles.TEXT_FIELDS)
    scored = model.transform(rows).select("unit_id", F.col("predicted_gender").alias("prediction"))
    _sink(scored, out, "predictions")
    return spark.read.schema("unit_id bigint, prediction string").parquet(f"{out}/predictions")


def profile_gender_stream_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Predicted gender of every qualifying profile arriving in ``data_dir``."""
    out = output_dir(spark, "profile_gender_stream_scoring", out_dir)
    if model_dir is None:
        model_dir = f"{out}/models"
        profiles.fit_gender_models(spark, data_dir, model_dir)["train_vec"].unpersist()
    return score_profile_stream(spark, data_dir, model_dir, out)
