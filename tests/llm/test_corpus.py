"""The whole way from documents to packed sequences, on small made-up tables."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_documents import words


def test_repeated_rows_and_rows_without_an_id_are_judged(spark, tmp_path):
    # Made-up texts: ten of their own, one three times under one id, one twice without an id,
    # a copy without an id of a named text, and one without an id that is too short to keep.
    rows = [(n, words(n, 80)) for n in range(10)]
    rows += [(100, words(100, 80))] * 3 + [(None, words(101, 80))] * 2
    rows += [(200, words(102, 80)), (None, words(102, 78) + " other end"), (None, "abc def")]
    docs = spark.createDataFrame([(*row, "aa") for row in rows], "doc_id long, text string, lang string")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).where(F.col("start") == 0)
    assert Counter(r["doc_id"] for r in pieces.collect()) == Counter([*range(10), 100, 200, None])


def test_texts_in_no_learned_language_are_rejected(spark):
    # Made-up texts: the last two are of letters that the labelled ones never use.
    rows = [(n, words(n, 80), "aa") for n in range(40)] + [(40, "abc", "aa")]
    rows += [(n, words(n, 80, "qxzjvkw"), None) for n in (41, 42)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(41))
