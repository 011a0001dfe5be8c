"""Tree models of text, and the partitions that make them repeatable."""

from pyspark.sql import functions as F

from rowforge.operators.partitioning import keyed_parts
from rowforge.plans import documents, profiles


def test_partitions_depend_on_the_rows_only(spark):
    def parts(df):
        placed = keyed_parts(df, "id", 1000, rows_per_part=100).withColumn("part", F.spark_partition_id())
        return [tuple(r) for r in placed.collect()]

    rows = spark.range(1000)
    assert parts(rows.repartition(3)) == parts(rows.repartition(7)) == parts(rows.orderBy(F.desc("id")))


def test_language_models_beat_the_most_common_language(spark, sf001):
    got = documents.document_language_classification(spark, sf001).toPandas()
    most_common = got.lang.value_counts(normalize=True).iloc[0]
    assert (got.lang == got.prediction_forest).mean() > most_common
    assert (got.lang == got.prediction_tree).mean() > most_common


def test_default_settings_equal_the_overfit_report(spark, sf001):
    got = profiles.profile_tree_settings_comparison(spark, sf001).collect()
    assert all(r.depth <= r.max_depth for r in got)
    default = {(r.model, r.train_accuracy, r.test_accuracy) for r in got if r.settings == "default"}
    assert default == {tuple(r) for r in profiles.profile_overfit_report(spark, sf001).collect()}


def test_reports_on_saved_models(spark, sf0001, tmp_path):
    out = str(tmp_path / "gender")
    result = profiles.profile_gender_classification(spark, sf0001, out_dir=out)
    accuracy = {
        name: result.agg(F.avg((F.col("gender") == F.col(f"prediction_{name}")).cast("double"))).first()[0]
        for name in ("forest", "tree")
    }
    overfit = profiles.profile_overfit_report(spark, sf0001, fitted_dir=out).collect()
    compared = profiles.profile_model_comparison(spark, sf0001, fitted_dir=out).collect()
    assert {r.model: r.test_accuracy for r in overfit} == accuracy == {r.model: r.accuracy for r in compared}
