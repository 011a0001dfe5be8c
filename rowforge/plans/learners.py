"""Learner skill-level jobs: label dictionary, evaluation of stand-in predictions,
silhouette of the labelled groups, and a decision tree with its rules.

Input table ``learner_scores``: five study scores (sst, srt, sat, sap, sep) and the
skill level ``skl``.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators import evaluation as E
from rowforge.operators.models import tree_leaf_expression, tree_leaves
from rowforge.operators.ranking import frequency_index
from rowforge.operators.partitioning import keyed_parts
from rowforge.operators.sampling import split_parts
from rowforge.plans.common import output_dir
from rowforge.sources import read_table, write_table

FEATURES = ["sst", "srt", "sat", "sap", "sep"]
LABEL = "skl"
SEED = 42


def _learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "learner_scores")


def label_counts(learners: DataFrame) -> DataFrame:
    """(skl, label_index, rows): most frequent level 0, ties by text."""
    counts = learners.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    return frequency_index(counts, None, LABEL, "rows", "label_index").select(LABEL, "label_index", "rows")


def skill_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per skill level with the index each level receives."""
    return label_counts(_learners(spark, data_dir))


def rule_predictions(learners: DataFrame) -> DataFrame:
    """Stand-in predictions from sep alone, to exercise evaluation without a model."""
    sep = F.col("sep")
    predicted = (
        F.when(sep < 0.25, "very_low").when(sep < 0.5, "Low").when(sep < 0.75, "Middle").otherwise("High")
    )
    return learners.select(F.col(LABEL).alias("actual"), predicted.alias("predicted"))


def classification_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix, in long form, of the rule-based skill predictions."""
    return E.confusion(rule_predictions(_learners(spark, data_dir)))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, error, weighted precision/recall, F-score and F1 of the rule predictions."""
    return E.classification_metrics(rule_predictions(_learners(spark, data_dir)))


def silhouette_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette (squared Euclidean) of the learners grouped by their skill level."""
    return E.silhouette(_learners(spark, data_dir), FEATURES, LABEL)


def fit_skill_tree(spark: SparkSession, data_dir: str, seed: int = SEED, max_depth: int = 5) -> dict:
    """Index labels, split 70/30 by learner id, fit a Gini tree on the training part."""
    learners = _learners(spark, data_dir)
    indexer = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc").fit(learners)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    data = assembler.transform(indexer.transform(learners))
    train, test = split_parts(data, "learner_id", seed)
    train = keyed_parts(train, "learner_id", train.count()).cache()
    tree = DecisionTreeClassifier(
        labelCol="label", featuresCol="features", impurity="gini", maxDepth=max_depth,
        maxBins=32, minInfoGain=0.0, seed=seed,
    ).fit(train)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=indexer.labels)
    return {"indexer": indexer, "tree": tree, "train": train, "test": test, "decode": decode,
            "learners": learners}


def skill_level_classification(
    spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Decision-tree skill level per test learner, with the reports written alongside.

    Writes label counts, tree rules, the confusion matrix, accuracy as a whole percent
    and the fitted tree under ``out_dir``.
    """
    out = output_dir(spark, "skill_level_classification", out_dir)
    fit = fit_skill_tree(spark, data_dir, seed)
    scored = fit["decode"].transform(fit["tree"].transform(fit["test"]))
    result = write_table(
        scored.select("learner_id", LABEL, F.col("predicted_level").alias("prediction")), f"{out}/predictions"
    )
    write_table(label_counts(fit["learners"]), f"{out}/label_counts")
    write_table(tree_rules(fit), f"{out}/tree_rules")
    conf = write_table(E.confusion(result, LABEL, "prediction"), f"{out}/confusion")
    write_table(E.metrics_from_confusion(conf).select("accuracy", "accuracy_percent"), f"{out}/accuracy")
    fit["tree"].save(f"{out}/model")
    fit["train"].unpersist()
    return result


def tree_rules(fit: dict) -> DataFrame:
    """One row per leaf: conditions from the root, predicted level and training rows."""
    spark = fit["train"].sparkSession
    leaves = tree_leaves(fit["tree"], FEATURES)
    labels = fit["indexer"].labels
    rules = spark.createDataFrame(
        [(lf.leaf, lf.conditions, labels[int(lf.prediction)]) for lf in leaves],
        "leaf int, conditions array<string>, prediction string",
    )
    counts = (
        fit["train"].select(tree_leaf_expression(fit["tree"], FEATURES).alias("leaf"))
        .groupBy("leaf").agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        rules.join(counts, "leaf", "left")
        .select("leaf", "conditions", "prediction", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )


def skill_tree_rules(
    spark: SparkSession, data_dir: str, seed: int = SEED, fitted_dir: str | None = None
) -> DataFrame:
    """The fitted skill tree as one rule per leaf with the training rows it holds.

    With ``fitted_dir``, the ``out_dir`` of an earlier ``skill_level_classification``, they
    are the rules of its tree; otherwise the tree is fitted first.
    """
    if fitted_dir:
        return spark.read.parquet(f"{fitted_dir}/tree_rules")
    fit = fit_skill_tree(spark, data_dir, seed)
    rules = tree_rules(fit).cache()
    rules.count()
    fit["train"].unpersist()
    return rules
