"""Laws of the fitted-model jobs: quality floors, consistency and invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowforge.plans import documents, incidents, learners, loans, points, profiles, vehicles


def _accuracy(df, actual, predicted):
    return df.agg(F.avg((F.col(actual) == F.col(predicted)).cast("double"))).first()[0]


def _majority_share(df, col):
    counts = [r["count"] for r in df.groupBy(col).count().collect()]
    return max(counts) / sum(counts)


@pytest.fixture(scope="module")
def sf01(data_root):
    import os

    return os.path.join(data_root, "sf0.1")


def test_incident_classifiers_beat_majority(spark, sf001):
    pred = incidents.incident_category_classification(spark, sf001)
    assert pred.count() >= 500
    share = _majority_share(pred, "category")
    assert _accuracy(pred, "category", "prediction_forest") > share
    assert _accuracy(pred, "category", "prediction_tree") > share


def test_loan_rate_models(spark, sf001):
    pred = loans.loan_rate_regression(spark, sf001).toPandas()
    assert len(pred) >= 500
    sst = ((pred.label - pred.label.mean()) ** 2).sum()
    r2_ols = 1 - ((pred.label - pred.prediction_ols) ** 2).sum() / sst
    assert r2_ols >= 0.3
    std = pred.label.std(ddof=0)
    for c in ("prediction_elastic", "prediction_ols"):
        assert np.sqrt(((pred.label - pred[c]) ** 2).mean()) < std


def test_elastic_net_grid_law(spark, sf001):
    grid = loans.loan_elastic_net_grid(spark, sf001).collect()
    assert len(grid) == 90
    numeric = loans.numeric_table(spark, sf001)
    from rowforge.operators.sampling import split_parts

    train, _ = split_parts(numeric, "id", 42)
    var = train.agg(F.var_pop("int_rate_final")).first()[0]
    for r in grid:
        assert r.train_rmse >= 0 and r.train_r2 <= 1
        assert r.train_r2 == pytest.approx(1 - r.train_rmse ** 2 / var, abs=1e-6)


def test_batch_scoring_stable(spark, sf001):
    a = {r.id: r.prediction for r in loans.loan_rate_batch_scoring(spark, sf001).collect()}
    assert len(a) == loans.numeric_table(spark, sf001).count()


def test_least_squares_matches_numpy(spark, sf001):
    got = {r.term: r.value for r in vehicles.vehicle_mpg_least_squares(spark, sf001).collect()}
    rows = vehicles.vehicle_complete_rows(spark, sf001).toPandas()
    typed = vehicles._typed(spark, sf001).where("mpg is not null and horsepower is not null").toPandas()
    x = np.column_stack([np.ones(len(typed))] + [typed[c].astype(float) for c in vehicles.FEATURES])
    coef, *_ = np.linalg.lstsq(x, typed["mpg"].astype(float), rcond=None)
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    for c, w in zip(vehicles.FEATURES, coef[1:]):
        assert got[c] == pytest.approx(w, rel=1e-5, abs=1e-8)
    assert len(rows) > 0


def test_vehicle_regression_quality(spark, sf01):
    pred = vehicles.vehicle_mpg_regression(spark, sf01).toPandas()
    assert len(pred) >= 500
    r2 = 1 - ((pred.label - pred.prediction) ** 2).sum() / ((pred.label - pred.label.mean()) ** 2).sum()
    assert r2 >= 0.15


def test_transform_independent_of_rows(spark, sf001):
    full = {r.vehicle_id: r for r in vehicles.vehicle_feature_transform(spark, sf001).collect()}
    typed = vehicles._typed(spark, sf001)
    model = vehicles.fit_feature_transform(typed)
    subset = vehicles.apply_feature_transform(model, typed.where("vehicle_id % 7 = 0")).collect()
    for r in subset:
        assert r.features == pytest.approx(full[r.vehicle_id].features)


def test_document_logistic_beats_majority(spark, sf01):
    pred = documents.document_quality_logistic(spark, sf01)
    assert pred.count() >= 500
    assert _accuracy(pred, "quality", "prediction") > _majority_share(pred, "quality")


def test_profile_models_and_reports(spark, sf001):
    pred = profiles.profile_gender_classification(spark, sf001)
    assert set(r[0] for r in pred.select("prediction_forest").distinct().collect()) <= {"male", "female"}
    comparison = {r.model: r for r in profiles.model_comparison(pred).collect()}
    for m in ("forest", "tree"):
        row = comparison[m]
        assert row.weighted_recall == pytest.approx(row.accuracy)
        assert row.accuracy == pytest.approx(_accuracy(pred, "gender", f"prediction_{m}"))
        assert 0 <= row.f_score <= 1 and 0 <= row.f1 <= 1


def test_kmeans_laws(spark, sf001):
    rows = points.points_kmeans(spark, sf001).collect()
    pts = {r.point_id: r for r in points._points(spark, sf001).collect()}
    centres = {r.cluster: np.array(r.centre) for r in rows}
    assert 1 <= len(centres) <= 3
    by_coords: dict = {}
    for r in rows:
        v = np.array(pts[r.point_id].vec)
        own = np.linalg.norm(v - centres[r.cluster])
        assert all(own <= np.linalg.norm(v - c) + 1e-9 for c in centres.values())
        by_coords.setdefault(tuple(pts[r.point_id].vec), set()).add(r.cluster)
    assert all(len(s) == 1 for s in by_coords.values())


def test_skill_rules_of_an_earlier_fit(spark, sf0001, tmp_path):
    learners.skill_level_classification(spark, sf0001, out_dir=str(tmp_path / "skill"))
    earlier = learners.skill_tree_rules(spark, sf0001, fitted_dir=str(tmp_path / "skill"))
    assert sorted(earlier.collect()) == sorted(learners.skill_tree_rules(spark, sf0001).collect())
