"""Text classification by a random forest and a decision tree, for any table with a key,
a text and a class column.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.operators.evaluation import classification_metrics
from rowforge.operators.features import fill_text, text_stages
from rowforge.operators.partitioning import keyed_parts

MODELS = ("forest", "tree")


def tree_classifier(name: str, seed: int = 42, max_depth: int = 5, min_info_gain: float = 0.0):
    """The unfitted 'forest' (20 trees) or 'tree': Gini, 32 bins, reading ``label`` and ``features``."""
    settings = {"seed": seed, "maxDepth": max_depth, "minInfoGain": min_info_gain, "maxBins": 32, "impurity": "gini"}
    return RandomForestClassifier(numTrees=20, **settings) if name == "forest" else DecisionTreeClassifier(**settings)


def fit_text_models(
    train: DataFrame, key: str, text: str, target: str, out: str, seed: int = 42,
    max_depth: int = 5, min_info_gain: float = 0.0,
) -> dict:
    """Learn TF-IDF features of ``text`` and both models of ``target`` from the training rows.

    The vectors are computed once for both models. Each model is saved below ``out`` as one
    scoring pipeline from text to class, ``forest_pipeline`` and ``tree_pipeline``, whose
    prediction is the column ``predicted_<target>``. Null text counts as empty.
    """
    train = fill_text(train.select(key, text, target), [text]).cache()
    stages, vector = text_stages(text, text)
    indexer = StringIndexer(inputCol=target, outputCol="label", handleInvalid="keep")
    features = Pipeline(stages=[*stages, indexer]).fit(train)
    vectors = keyed_parts(
        features.transform(train).select(key, "label", F.col(vector).alias("features")), key, train.count()
    ).cache()
    fit = {"features": PipelineModel(features.stages[:-1]), "vector": vector, "labels": features.stages[-1].labels,
           "key": key, "text": text, "target": target}
    for name in MODELS:
        model = tree_classifier(name, seed, max_depth, min_info_gain).fit(vectors)
        fit[name] = model.copy().setFeaturesCol(vector)
        decode = IndexToString(inputCol="prediction", outputCol=f"predicted_{target}", labels=fit["labels"])
        PipelineModel([*fit["features"].stages, fit[name], decode]).save(f"{out}/{name}_pipeline")
    vectors.unpersist()
    train.unpersist()
    return fit


def predict_text(fit: dict, rows: DataFrame) -> DataFrame:
    """(key, target, prediction_forest, prediction_tree) of every row, from one pass over the text."""
    scored = fit["features"].transform(fill_text(rows.select(fit["key"], fit["text"], fit["target"]), [fit["text"]]))
    for name in MODELS:
        scored = fit[name].transform(scored).drop("rawPrediction", "probability")
        decode = IndexToString(inputCol="prediction", outputCol=f"prediction_{name}", labels=fit["labels"])
        scored = decode.transform(scored).drop("prediction")
    return scored.select(fit["key"], fit["target"], *[f"prediction_{name}" for name in MODELS])


def model_metrics(predictions: DataFrame, target: str) -> DataFrame:
    """The full metric set of both models, one row each."""
    forest, tree = (
        classification_metrics(predictions, target, f"prediction_{name}").select(F.lit(name).alias("model"), "*")
        for name in MODELS
    )
    return forest.unionByName(tree)
