import math

import pytest
from pyspark.ml.feature import StopWordsRemover

from rowforge.operators import text as T
from rowforge.plans import incidents


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, signed result, for checking bucket numbers."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, n: int = 1000) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def test_reference_hash_matches_known_buckets():
    assert [bucket(t) for t in ["spark", "a", "abcd", "été", ""]] == [286, 467, 100, 461, 372]


def test_tokenize_edge_cases(spark):
    rows = [(1, "The  Cat, sat "), (2, None), (3, ""), (4, "   "), (5, "\tA\nb\x0bc\x0cd\re"), (6, "ÉTÉ Été")]
    df = spark.createDataFrame(rows, "id bigint, t string")
    got = {r.id: r.tokens for r in T.tokenize(df, "t").collect()}
    assert got[1] == ["the", "", "cat,", "sat"]
    assert got[2] == [""]
    assert got[3] == [""]
    assert got[4] == []
    assert got[5] == ["", "a", "b", "c", "d", "e"]
    assert got[6] == ["été", "été"]


def test_stop_words_and_hashing_against_reference(spark):
    rows = [(1, "The cat and THE dog"), (2, "a a a zebra"), (3, None), (4, "été  été ")]
    df = spark.createDataFrame(rows, "report_id bigint, descript string")
    filtered = T.remove_stop_words(T.tokenize(df, "descript"))
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(stop) == 181
    for r in filtered.collect():
        tokens = r.tokens
        expected = [t for t in tokens if t.lower() not in stop]
        assert r.filtered == expected
    counts = T.term_counts(filtered, ["report_id"], "filtered").collect()
    got = {(r.report_id, r.bucket): r["count"] for r in counts}
    expected: dict = {}
    for r in filtered.collect():
        for t in r.filtered:
            key = (r.report_id, bucket(t))
            expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_idf_weights_formula(spark):
    # Three documents: term x in all three, y in one, z in none of the learning set.
    terms = spark.createDataFrame(
        [(1, 10, 1.0), (2, 10, 2.0), (3, 10, 1.0), (1, 20, 3.0), (4, 30, 1.0)],
        "id bigint, bucket int, count double",
    )
    learn = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    got = {(r.id, r.bucket): r.weight for r in T.idf_weights(terms, ["id"], learn).collect()}
    assert got[(1, 10)] == pytest.approx(0.0)
    assert got[(1, 20)] == pytest.approx(3 * math.log(4 / 2))
    assert got[(4, 30)] == pytest.approx(math.log(4 / 1))
    assert got[(2, 10)] == pytest.approx(0.0)


def test_incident_hashing_and_tfidf_consistent(spark, sf001):
    counts = incidents.hashing_term_counts(spark, sf001)
    filtered = {r.report_id: r.filtered for r in incidents.remove_stop_words(spark, sf001).collect()}
    per_report: dict = {}
    for r in counts.collect():
        per_report[r.report_id] = per_report.get(r.report_id, 0) + r["count"]
    for rid, toks in list(filtered.items())[:500]:
        assert per_report.get(rid, 0) == len(toks)
    weights = incidents.tfidf_weights(spark, sf001)
    assert weights.where("weight < 0").count() == 0
    assert weights.select("report_id", "bucket").distinct().count() == weights.count()


def test_stated_stop_words_are_sparks(spark):
    from rowforge.plans.incidents_sql import ENGLISH_STOP_WORDS

    assert ENGLISH_STOP_WORDS == list(StopWordsRemover.loadDefaultStopWords("english"))


def test_incident_token_jobs_match_sql(spark, sf001):
    from rowforge.plans import incidents_sql
    from tests.oracle import assert_same, duck

    con = duck(sf001)
    assert_same(incidents.tokenize_descriptions(spark, sf001), con, incidents_sql.TOKENIZE_DESCRIPTIONS_SQL)
    assert_same(incidents.remove_stop_words(spark, sf001), con, incidents_sql.REMOVE_STOP_WORDS_SQL)
