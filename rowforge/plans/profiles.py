"""Social-profile gender jobs: typed ingest without malformed records, colour decoding,
training-row selection, multi-field hashed TF-IDF features, forest and tree classifiers
with a full metric report, a text-only multiclass holdout model, and SQL-callable
decoders.

Input table ``profiles``: one row per labelled profile. A record is malformed when its
``gender_confidence`` text is present but not a number (its fields were shifted).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IDF, HashingTF, IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.parsing import hex_to_long_text
from rowforge.functions.registry import register_functions
from rowforge.operators import evaluation as E
from rowforge.operators import text as T
from rowforge.operators.classification import tree_classifier
from rowforge.operators.cleaning import drop_missing, drop_sentinels, keep_values
from rowforge.operators.features import NUM_FEATURES, fill_text, text_stages
from rowforge.operators.partitioning import keyed_parts, spread
from rowforge.operators.sampling import keyed_split, split_parts
from rowforge.plans.common import output_dir
from rowforge.sources import read_table, write_table
from rowforge.sources.csv import read_csv

CLASSES = ["male", "female"]
TEXT_FIELDS = ["text", "description", "name"]
REQUIRED = ["description", "link_color", "name", "sidebar_color", "text"]
SENTINELS = ["0", "-1"]
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
SEED = 42


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "profiles"), "unit_id")


def malformed(col: str = "gender_confidence"):
    t = F.trim(F.col(col))
    return F.col(col).isNotNull() & ~t.rlike(DECIMAL_PATTERN)


def well_formed(raw: DataFrame) -> DataFrame:
    """Profiles whose gender_confidence is null or a number, with it typed as float."""
    return raw.where(~malformed()).withColumn(
        "gender_confidence", F.trim(F.col("gender_confidence")).try_cast("float")
    )


def profiles_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed profile table without malformed records; the dropped count is written too.

    The malformed test reads only ``gender_confidence``, so the result never depends
    on which columns a later step reads.
    """
    out = output_dir(spark, "profiles_ingest", out_dir)
    raw = _profiles(spark, data_dir)
    counts = raw.agg(F.count(F.lit(1)).alias("read"), F.count_if(malformed()).alias("malformed"))
    write_table(counts, f"{out}/counts")
    return write_table(well_formed(raw), f"{out}/profiles")


CSV_COLUMNS = ["unit_id", "gender", "gender_confidence", "description", "fav_number", "link_color", "name",
               "sidebar_color", "text"]
CSV_SCHEMA = ", ".join(f"{c} {'bigint' if c in ('unit_id', 'fav_number') else 'string'}" for c in CSV_COLUMNS)


def ingest_profiles_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Typed profile table from CSV files with a header row and the columns ``CSV_COLUMNS``.

    Quoted values may hold commas, line breaks and outer blanks, which are kept; empty text
    becomes null. Malformed records are dropped and counted. A file with quoted line breaks
    cannot be split, so each file is one task's work: deliver many files, not one large one.
    """
    out = output_dir(spark, "profiles_csv_ingest", out_dir)
    raw = read_csv(spark, path, schema=CSV_SCHEMA, keep_whitespace=True, multi_line=True)
    text = [name for name, kind in raw.dtypes if kind == "string"]
    raw = raw.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})
    counts = raw.agg(F.count(F.lit(1)).alias("read"), F.count_if(malformed()).alias("malformed"))
    write_table(counts, f"{out}/counts")
    return write_table(well_formed(raw), f"{out}/profiles")


def decode_colours(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"link_color_long": hex_to_long_text("link_color"), "sidebar_color_long": hex_to_long_text("sidebar_color")}
    )


def profile_color_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and sidebar colours decoded from hexadecimal to decimal text ('-1' if unreadable)."""
    return decode_colours(_profiles(spark, data_dir).select("unit_id", "link_color", "sidebar_color"))


def filter_steps(raw: DataFrame) -> list[tuple[str, object]]:
    """The training-row filters, in order, as (name, predicate)."""
    required = F.lit(True)
    for c in REQUIRED:
        required = required & F.col(c).isNotNull()
    link, side = hex_to_long_text("link_color"), hex_to_long_text("sidebar_color")
    return [
        ("well_formed", ~malformed()),
        ("two_classes", F.col("gender").isin(CLASSES)),
        ("complete_text", required),
        ("readable_colours", ~link.isin(SENTINELS) & ~side.isin(SENTINELS)),
    ]


def training_rows(raw: DataFrame) -> DataFrame:
    """Two-class, well-formed profiles with all text present and readable colours."""
    two_class = keep_values(raw.where(~malformed()), "gender", CLASSES)
    complete = drop_missing(two_class, REQUIRED)
    decoded = drop_sentinels(decode_colours(complete), ["link_color_long", "sidebar_color_long"], SENTINELS)
    return decoded.select(
        "unit_id", "gender", "description", "name", "text", "link_color", "link_color_long", "sidebar_color_long"
    )


def filter_counts(raw: DataFrame) -> DataFrame:
    """Rows left after each filter, counted in one pass."""
    cond = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("read")]
    for name, predicate in filter_steps(raw):
        cond = cond & F.coalesce(predicate, F.lit(False))
        aggs.append(F.count_if(cond).alias(name))
    return raw.agg(*aggs)


def profile_training_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows fit for two-class gender modelling; row counts after each filter are written."""
    out = output_dir(spark, "profile_training_rows", out_dir)
    raw = _profiles(spark, data_dir)
    write_table(filter_counts(raw), f"{out}/filter_counts")
    return training_rows(raw).drop("link_color")


def field_terms(rows: DataFrame) -> DataFrame:
    """(unit_id, field, bucket, count) for text, description and name (stop words removed)
    and for the lower-cased link colour as one token."""
    stacked = rows.select(
        "unit_id",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f), F.lit("")).alias("value"))
                      for f in TEXT_FIELDS])
        ).alias("s"),
    ).select("unit_id", "s.field", "s.value")
    words = T.remove_stop_words(T.tokenize(stacked, "value"))
    word_terms = T.term_counts(words, ["unit_id", "field"], "filtered")
    colour = rows.select(
        "unit_id", F.lit("link_color").alias("field"), F.array(F.lower(F.col("link_color"))).alias("token")
    )
    colour_terms = T.term_counts(colour, ["unit_id", "field"], "token")
    return word_terms.unionByName(colour_terms)


def profile_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF-weighted hashed terms per profile and field, IDF learned over all training rows."""
    rows = training_rows(_profiles(spark, data_dir))
    terms = field_terms(rows)
    return T.idf_weights(terms, ["unit_id"], rows.select("unit_id"), ["field"]).select(
        "unit_id", "field", "bucket", "weight"
    )


def profile_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-term features joined on unit_id with the decoded colour table."""
    rows = training_rows(_profiles(spark, data_dir))
    words = T.idf_weights(field_terms(rows), ["unit_id"], rows.select("unit_id"), ["field"]).where(
        F.col("field").isin(TEXT_FIELDS)
    )
    colours = rows.select("unit_id", "link_color_long", "sidebar_color_long")
    return words.join(colours, "unit_id", "inner").select(
        "unit_id", "field", "bucket", "weight", "link_color_long", "sidebar_color_long"
    )


def gender_feature_stages() -> tuple[list, list[str]]:
    """Per-field hashed term counts (text, description, name: tokens without stop words;
    link colour: one lower-cased token), assembled into 4 x 1,000 dimensions and
    weighted by one IDF.

    IDF weighs each dimension by its own document frequency, so one IDF over the
    concatenated counts equals a separate IDF per field, at the cost of one pass
    over the training rows instead of four.
    """
    stages, vectors = [], []
    for f in TEXT_FIELDS:
        s, v = text_stages(f, f, idf=False)
        stages += s
        vectors.append(v)
    stages += [
        SQLTransformer(statement="SELECT *, array(lower(link_color)) AS link_color_tokens FROM __THIS__"),
        HashingTF(inputCol="link_color_tokens", outputCol="link_color_tf", numFeatures=1000),
    ]
    vectors.append("link_color_tf")
    stages += [
        VectorAssembler(inputCols=vectors, outputCol="term_counts"),
        IDF(inputCol="term_counts", outputCol="features"),
    ]
    return stages, vectors


def _model_input(rows: DataFrame) -> DataFrame:
    return fill_text(rows, TEXT_FIELDS)


def fit_gender_models(spark: SparkSession, data_dir: str, out: str, seed: int = SEED) -> dict:
    """Split training rows 70/30 by unit_id, fit features on the training part only,
    then a 20-tree forest and a Gini tree on the cached training vectors.

    Each model is saved as one scoring pipeline (text features, model and label
    decoding) under ``out``: ``forest_pipeline`` and ``tree_pipeline``.
    """
    rows = _model_input(training_rows(_profiles(spark, data_dir)))
    train, test = split_parts(rows, "unit_id", seed)
    train = train.cache()
    stages, fields = gender_feature_stages()
    indexer = StringIndexer(inputCol="gender", outputCol="label", handleInvalid="keep")
    features = Pipeline(stages=stages + [indexer]).fit(train)
    train_vec = keyed_parts(
        features.transform(train).select("unit_id", "gender", "label", "features"), "unit_id", train.count(),
        dimensions=len(fields) * NUM_FEATURES,
    ).cache()
    forest = tree_classifier("forest", seed).fit(train_vec)
    tree = tree_classifier("tree", seed).fit(train_vec)
    labels = features.stages[-1].labels
    for name, model in (("forest", forest), ("tree", tree)):
        _save_pipeline(features, model, f"{out}/{name}_pipeline")
    train.unpersist()
    return {"features": features, "forest": forest, "tree": tree, "labels": labels, "train": train,
            "test": test, "train_vec": train_vec}


def _save_pipeline(features: PipelineModel, model, path: str) -> None:
    """Save text features, model and label decoding as one scoring pipeline."""
    *stages, indexer = features.stages
    decode = IndexToString(inputCol="prediction", outputCol="predicted_gender", labels=indexer.labels)
    PipelineModel(stages=[*stages, model, decode]).save(path)


def _score(fit: dict, df: DataFrame) -> DataFrame:
    vec = fit["features"].transform(df)
    f = fit["forest"].transform(vec).withColumnRenamed("prediction", "p_forest").drop("rawPrediction", "probability")
    t = fit["tree"].transform(f).withColumnRenamed("prediction", "p_tree")
    for src, dst in (("p_forest", "prediction_forest"), ("p_tree", "prediction_tree")):
        t = IndexToString(inputCol=src, outputCol=dst, labels=fit["labels"]).transform(t)
    return t.select("unit_id", "gender", "prediction_forest", "prediction_tree")


def model_comparison(pred: DataFrame) -> DataFrame:
    """Full metric set per model from one confusion table each."""
    out = None
    for m in ("forest", "tree"):
        metrics = E.classification_metrics(pred, "gender", f"prediction_{m}").select(
            F.lit(m).alias("model"), "accuracy", "test_error", "weighted_precision", "weighted_recall",
            "f_score", "f1",
        )
        out = metrics if out is None else out.unionByName(metrics)
    return out


def profile_gender_classification(
    spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Forest and tree gender predictions for the test profiles, with their reports."""
    out = output_dir(spark, "profile_gender_classification", out_dir)
    fit = fit_gender_models(spark, data_dir, out, seed)
    result = write_table(_score(fit, fit["test"]), f"{out}/predictions")
    for m in ("forest", "tree"):
        write_table(E.confusion(result, "gender", f"prediction_{m}"), f"{out}/confusion_{m}")
    write_table(model_comparison(result), f"{out}/metrics")
    fit["train_vec"].unpersist()
    return result


def profile_model_comparison(
    spark: SparkSession, data_dir: str, seed: int = SEED, fitted_dir: str | None = None
) -> DataFrame:
    """Accuracy, error, weighted precision and recall, F-score and F1 of both models.

    With ``fitted_dir``, the ``out_dir`` of an earlier ``profile_gender_classification``, its
    predictions are compared; otherwise the models are fitted first.
    """
    if fitted_dir:
        return model_comparison(spark.read.parquet(f"{fitted_dir}/predictions"))
    return model_comparison(profile_gender_classification(spark, data_dir, seed))


def profile_overfit_report(
    spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None, fitted_dir: str | None = None
) -> DataFrame:
    """Training accuracy beside test accuracy for the forest and the tree.

    ``fitted_dir`` names the saved models to report on, as in ``profile_model_comparison``;
    ``seed`` must be the one that they were fitted with.
    """
    out = output_dir(spark, "profile_overfit_report", out_dir)
    if fitted_dir is None:
        fitted_dir = out
        fit_gender_models(spark, data_dir, out, seed)["train_vec"].unpersist()
    rows = keyed_split(_model_input(training_rows(_profiles(spark, data_dir))), "unit_id", seed)
    hit = (F.col("gender") == F.col("predicted_gender")).cast("double")
    forest, tree = (
        PipelineModel.load(f"{fitted_dir}/{name}_pipeline").transform(rows).agg(
            F.avg(F.when(F.col("part") == "train", hit)).alias("train_accuracy"),
            F.avg(F.when(F.col("part") == "test", hit)).alias("test_accuracy"),
        ).select(F.lit(name).alias("model"), "*")
        for name in ("forest", "tree")
    )
    return write_table(forest.unionByName(tree), f"{out}/overfit")


# Depth limit and minimum gain of the gender models, by settings and model.
TREE_SETTINGS = {
    "default": {"forest": (5, 0.0), "tree": (5, 0.0)},
    "tuned": {"forest": (16, 0.0001), "tree": (16, 0.0015)},
}


def profile_tree_settings_comparison(
    spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Depth reached, training and test accuracy of the gender models under each of ``TREE_SETTINGS``.

    A training accuracy far above the test accuracy shows settings that over-fit. The tuned
    models are saved beside the default ones.
    """
    out = output_dir(spark, "profile_tree_settings_comparison", out_dir)
    fit = fit_gender_models(spark, data_dir, out, seed)
    test_vec = fit["features"].transform(fit["test"]).select("label", "features").cache()
    rows = []
    for settings, models in TREE_SETTINGS.items():
        for name, (max_depth, min_gain) in models.items():
            model = fit[name]
            if settings != "default":
                model = tree_classifier(name, seed, max_depth, min_gain).fit(fit["train_vec"])
                _save_pipeline(fit["features"], model, f"{out}/{settings}_{name}_pipeline")
            depth = max(tree.depth for tree in (model.trees if name == "forest" else [model]))
            hit = F.avg((F.col("prediction") == F.col("label")).cast("double"))
            shares = [model.transform(part).agg(hit).first()[0] for part in (fit["train_vec"], test_vec)]
            rows.append((name, settings, max_depth, min_gain, depth, *shares))
    fit["train_vec"].unpersist()
    test_vec.unpersist()
    columns = ("model string, settings string, max_depth int, min_info_gain double, depth int, "
               "train_accuracy double, test_accuracy double")
    return write_table(spark.createDataFrame(rows, columns), f"{out}/comparison")


def profile_gender_holdout(
    spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Multiclass gender from post text alone: 70/30 split, 20-tree forest, confusion matrix."""
    out = output_dir(spark, "profile_gender_holdout", out_dir)
    rows = well_formed(_profiles(spark, data_dir)).where(
        F.col("gender").isNotNull() & F.col("text").isNotNull()
    ).select("unit_id", "gender", "text")
    train, test = split_parts(rows, "unit_id", seed)
    train = train.cache()
    stages, vec = text_stages("text", "text")
    indexer = StringIndexer(inputCol="gender", outputCol="label", handleInvalid="keep")
    features = Pipeline(stages=stages + [indexer]).fit(train)
    train_vec = keyed_parts(
        features.transform(train).select("unit_id", "label", F.col(vec).alias("features")), "unit_id", train.count()
    ).cache()
    forest = RandomForestClassifier(numTrees=20, seed=seed, labelCol="label").fit(train_vec)
    train.unpersist()
    labels = features.stages[-1].labels
    scored = forest.transform(features.transform(test).withColumnRenamed(vec, "features"))
    decoded = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    result = write_table(
        decoded.select("unit_id", "gender", F.col("predicted").alias("prediction")), f"{out}/predictions"
    )
    conf = write_table(E.confusion(result, "gender", "prediction"), f"{out}/confusion")
    write_table(E.metrics_from_confusion(conf).select("accuracy"), f"{out}/accuracy")
    train_vec.unpersist()
    return result


def sql_named_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour decoding and percent stripping called by name from SQL text."""
    register_functions(spark)
    _profiles(spark, data_dir).createOrReplaceTempView("profile_rows")
    read_table(spark, data_dir, "loans").createOrReplaceTempView("loan_rows")
    return spark.sql(
        """
        WITH inputs AS (
          SELECT link_color AS input FROM profile_rows
          UNION SELECT sidebar_color FROM profile_rows
          UNION SELECT int_rate FROM loan_rows
        )
        SELECT input, hex_to_long(input) AS hex_value, strip_percent(input) AS percent_text
        FROM inputs WHERE input IS NOT NULL
        """
    )
