"""The passage classifier, hard negatives and lexical search on small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowforge.llm import hard_negatives, lexical_search, passage_quality


def test_bad_passage_decides_about_a_long_text(spark):
    random = np.random.default_rng(2)
    words = "stone river light garden window letter summer evening morning table".split()

    def prose(n):
        return " ".join(random.choice(words, n))

    # Made-up junk: one passage of shouted symbols somewhere in ordinary prose.
    rows = []
    for n in range(600):
        text = prose(random.integers(5, 900))
        at = random.integers(0, len(text))
        rows.append((n, text if n % 2 else text[:at] + " $$$ BUY!! ||" * 40 + text[at:], n % 2 == 1, 0.5))
    docs = spark.createDataFrame([(n, text, score) for n, text, _, score in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(n, good) for n, _, good, _ in rows] + [(None, True), (3, None)], "doc_id long, good boolean")
    model = passage_quality.fit(docs.where("doc_id < 400"), labels)
    odd = spark.createDataFrame([(1000, None, 1.0), (1001, "", 1.0), (None, prose(400_000), 1.0), (1, prose(9), 1.0)], docs.schema)
    found = passage_quality.score_quality(docs.where("doc_id >= 400").union(odd), model).collect()
    assert len(found) == 204
    held_out = [(r["score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in found if r["doc_id"] and 400 <= r["doc_id"] < 1000]
    assert sum(held_out) >= 196
    rest = {r["doc_id"]: r for r in found[-4:]}
    assert rest[1000]["score"] == rest[1001]["score"] and 0 <= rest[1000]["score"] <= 1
    assert rest[None]["score"] > 0.5 and rest[None]["n_passages"] > 2000


def test_passage_scores_do_not_depend_on_neighbours():
    weights = passage_quality.fit_bags([], np.zeros(0))
    weights["out"] += 1
    texts = [b"some text" * 300, b"", b"x", b"other words"]
    together, _ = passage_quality.scores(weights, texts)
    assert together == pytest.approx([passage_quality.scores(weights, [t])[0][0] for t in texts])


def test_classifier_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = passage_quality.fit(docs, spark.createDataFrame([], "doc_id long, good boolean"))
    assert [r["score"] for r in passage_quality.score_quality(docs, model).collect()] == [0.5]
    assert passage_quality.score_quality(docs.limit(0), model).collect() == []


def mined_by_brute_force(rows, anchors, k_positive=5, k_negative=10):
    sound = [
        (i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, label, v in sound:
        if a in anchors:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, other, w in sound if b != a)
            for s, b, _ in [x for x in scored if x[2] == label][:k_positive]:
                fits = [x for x in scored if x[2] != label and -30 * s <= -100 * x[0] <= -90 * s][:k_negative]
                out += [(a, b, rank, x[1], -s, -x[0]) for rank, x in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 12))
    vectors = (centres[random.integers(0, 6, 500)] + random.normal(0, 0.7, (500, 12))).round(1)
    vectors[20:120] = vectors[20]  # repeated rows, so that many scores tie
    vectors[40] = 0
    rows = [(n, v.tolist(), int(random.integers(0, 3))) for n, v in enumerate(vectors)]
    rows += [(500, None, 1), (520, [1.0] * 12, None), (540, [float("nan")] * 12, 1), (560, [None] * 12, 1), (580, [float("inf")] * 12, 1)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 20 == 0)
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert sorted(map(tuple, found.collect())) == mined_by_brute_force(exact, set(range(0, 600, 20)))
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).collect() == []


def test_sorted_lists_stop_early():
    random = np.random.default_rng(1)
    parts = random.normal(size=(4000, 2)).round(3) * 256
    lists = hard_negatives.SortedLists(np.arange(4000), np.arange(4000), np.zeros(4000, np.int64), parts)
    scored = []
    lists.parts = type("Counted", (), {"dtype": parts.dtype, "__getitem__": lambda _, rows: scored.extend(rows) or parts[rows]})()
    best = lists.search(-1, 0, np.array([3.0, -2.0]), True, np.array([[-np.inf, np.inf]]), 5)
    assert [b[1] for b in best] == np.argsort(-(parts @ [3.0, -2.0]), kind="stable")[:5].tolist()
    assert len(scored) < 1000


def test_anchors_share_the_reading_of_lists():
    random = np.random.default_rng(5)
    parts = np.floor(random.normal(size=(2000, 64)) * 32)
    parts[3] = 0
    ids, labels = random.permutation(2000) // 2, random.integers(0, 3, 2000)
    lists = hard_negatives.SortedLists(np.arange(2000), ids, labels, parts)
    asked, windows = np.arange(8), np.array([[[-np.inf, np.inf], [-9000.0, 9000.0]]] * 8)
    alone = [(2 * n + w, *rest) for n in asked for w, *rest in lists.search(n, labels[n], parts[n], False, windows[n], 10)]
    fetched = []
    lists.parts = type("Counted", (), {"dtype": parts.dtype, "__getitem__": lambda _, rows: fetched.extend(rows) or parts[rows]})()
    together = lists.search(asked, labels[asked], parts[asked], False, windows, 10)
    assert [tuple(found) for found in together] == alone
    assert len(fetched) == len(set(fetched)) <= 2000


def ranked_by_brute_force(docs, items, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = [(i, Counter(terms(text))) for i, text in docs]
    found = [(i, c, sum(c.values())) for i, c in found if c]
    n, total, held = len(found), sum(f[2] for f in found), Counter(t for _, c, _ in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, size in found:
            m = 75 + 25 * size * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in terms(text)}
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 4000)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 300)
    random = np.random.default_rng(8)
    words = [f"{a}{b}" for a in ("Ab", "cé", "D9", "x", "ñu") for b in "abcdefghij"]
    chance = 1 / np.arange(1, 51)
    docs = [(n, "_. ".join(random.choice(words, random.integers(1, 60), p=chance / chance.sum()))) for n in range(700)]
    docs += [(700 + n, docs[5][1]) for n in range(100)] + [(900, None), (901, ""), (902, "?!"), (903, "aba " * 50_000)]
    items = [(n, " ".join(random.choice(words, 12))) for n in range(12)] + [(50, None), (51, "unknownword"), (52, docs[5][1])]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, rank string")
    found = lexical_search.search_documents(frame, spark.createDataFrame(items, "item_id int, text string"), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked_by_brute_force(docs, items, 7)
    empty = spark.createDataFrame([], "item_id int, text string")
    assert lexical_search.search_documents(frame, empty).collect() == []
    assert lexical_search.search_documents(frame.limit(0), spark.createDataFrame(items, empty.schema)).collect() == []
