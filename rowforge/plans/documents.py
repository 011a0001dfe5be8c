"""Document jobs: the typed (id, text, label) training table, a binary logistic model of
document quality from hashed raw word counts, and tree models of a document's language.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.classification import fit_text_models, model_metrics, predict_text
from rowforge.operators.cleaning import drop_missing
from rowforge.operators.partitioning import spread
from rowforge.operators.sampling import split_parts
from rowforge.plans.common import output_dir
from rowforge.sources import read_table, write_table

SEED = 42


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that have a labels row (inner match on doc_id)."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return docs.join(labels, "doc_id", "inner")


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, text, label) with label = quality as double; nulls stay null."""
    return labelled(spark, data_dir).select(
        F.col("doc_id").alias("id"), "text", F.col("quality").cast("double").alias("label")
    )


def document_quality_logistic(
    spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Probability of quality 1 for each test document from hashed raw word counts.

    Tokens are lower-cased whitespace splits; no stop-word removal and no IDF. The
    70/30 split is drawn per doc_id. The fitted pipeline is saved under ``out_dir``.
    """
    out = output_dir(spark, "document_quality_logistic", out_dir)
    rows = (
        labelled(spark, data_dir)
        .where(F.col("quality").isNotNull())
        .withColumn("text", F.coalesce(F.col("text"), F.lit("")))
        .withColumn("label", F.col("quality").cast("double"))
    )
    train, test = split_parts(rows, "doc_id", seed)
    pipeline = Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=1000),
            LogisticRegression(regParam=0.001, maxIter=10, labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    model.save(f"{out}/model")
    scored = model.transform(test).select(
        "doc_id",
        "quality",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )
    return write_table(scored, f"{out}/predictions")


def document_language_classification(
    spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Forest and tree predictions of the language of each test document (30%, drawn per doc_id).

    Documents without text or language are left out. A test document whose language no
    training document has counts as wrong in the written metrics.
    """
    out = output_dir(spark, "document_language_classification", out_dir)
    docs = drop_missing(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"), ["lang", "text"])
    train, test = split_parts(spread(docs, "doc_id"), "doc_id", seed)
    fit = fit_text_models(train, "doc_id", "text", "lang", out, seed)
    result = write_table(predict_text(fit, test), f"{out}/predictions")
    write_table(model_metrics(result, "lang"), f"{out}/metrics")
    return result
