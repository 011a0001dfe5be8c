"""Whole jobs over the test tables, held against laws and plain Python versions of them."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import StopWordsRemover

from rowforge.plans import customers, points, profiles
from rowforge.streaming import scoring
from tests.test_linkage import kruskal
from tests.test_text import bucket as hashed


def expected_weights(spark, rows):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    found = defaultdict(Counter)
    for row in rows:
        for field in profiles.TEXT_FIELDS:
            # Split as Java does: at ASCII white space, without the empty tokens at the end.
            tokens = row[field].lower().translate({ord(c): "\n" for c in " \t\x0b\f\r"}).split("\n")
            while len(tokens) > 1 and not tokens[-1]:
                tokens.pop()
            found[row["unit_id"], field].update(hashed(t) for t in tokens if t not in stop)
        found[row["unit_id"], "link_color"][hashed(row["link_color"].lower())] += 1
    held = Counter((field, bucket) for (_, field), counts in found.items() for bucket in counts)
    return {
        (unit, field, bucket): n * math.log((len(rows) + 1) / (held[field, bucket] + 1))
        for (unit, field), counts in found.items() for bucket, n in counts.items()
    }


def test_profile_features_equal_plain_python(spark, sf0001):
    rows = profiles.training_rows(profiles._profiles(spark, sf0001)).collect()
    want = expected_weights(spark, rows)
    got = {tuple(r)[:3]: r["weight"] for r in profiles.profile_text_features(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(weight) for key, weight in want.items())
    colours = {r["unit_id"]: (r["link_color_long"], r["sidebar_color_long"]) for r in rows}
    joined = profiles.profile_feature_join(spark, sf0001).collect()
    assert {tuple(r)[:3] for r in joined} == {key for key in want if key[1] != "link_color"}
    assert len(joined) == len({tuple(r)[:3] for r in joined})
    assert all((r["link_color_long"], r["sidebar_color_long"]) == colours[r["unit_id"]] for r in joined)


def test_gender_jobs_predict_known_classes(spark, sf0001):
    held_out = profiles.profile_gender_holdout(spark, sf0001).collect()
    known = {r["gender"] for r in profiles.well_formed(profiles._profiles(spark, sf0001)).select("gender").collect()}
    assert held_out and {r["prediction"] for r in held_out} <= known - {None}
    streamed = scoring.profile_gender_stream_scoring(spark, sf0001).collect()
    qualifying = {r["unit_id"] for r in profiles.training_rows(profiles._profiles(spark, sf0001)).collect()}
    assert {r["unit_id"] for r in streamed} == qualifying and len(streamed) == len(qualifying)
    assert {r["prediction"] for r in streamed} <= {"male", "female"}


def test_point_jobs_agree_with_kruskal(spark, sf0001):
    rows = [(r["point_id"], list(r["vec"])) for r in points._points(spark, sf0001).collect()]
    lengths = [d for _, _, d in kruskal(rows)]
    merges = sorted(points.single_linkage_merges(spark, sf0001).collect())
    assert [r["step"] for r in merges] == list(range(1, len(rows)))
    assert [r["distance"] for r in merges] == pytest.approx(lengths)
    segments = points.hierarchical_segments(spark, sf0001, k=5).collect()
    members = defaultdict(set)
    for r in segments:
        members[r["cluster"]].add(r["point_id"])
    assert len(members) == 5 and all(name == min(ids) for name, ids in members.items())
    halves = points.points_bisecting_kmeans(spark, sf0001).collect()
    assert len(halves) == len(rows) and 2 <= len({r["cluster"] for r in halves}) <= 4


def test_return_prediction_looks_at_the_past_only(spark, sf001):
    found = customers.customer_return_prediction(spark, sf001).collect()
    by_values = defaultdict(set)
    for r in found:
        assert 0 <= r["probability"] <= 1 and r["prediction"] == (r["probability"] > 0.5)
        by_values[r["recency"], r["frequency"], r["monetary"]].add(r["probability"])
    assert len(found) > 100 and all(len(chances) == 1 for chances in by_values.values())
    assert min(r["recency"] for r in found) >= 1
