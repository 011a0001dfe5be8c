"""Text operators: whitespace tokens, stop-word filtering, hashed term counts as rows,
and inverse-document-frequency weights learned from a chosen set of rows.

Tokens follow Spark's ``Tokenizer``: lower case, split at every single ASCII whitespace
character, leading and inner empty tokens kept and trailing ones dropped. Buckets
follow ``HashingTF``: MurmurHash3 x86 32-bit, seed 42, over UTF-8 bytes, modulo the
number of buckets (non-negative).
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.operators.features import NUM_FEATURES
from rowforge.session import new_run_dir
from rowforge.sources.store import write_table


def tokenize(df: DataFrame, text_col: str, out_col: str = "tokens") -> DataFrame:
    """Lower-cased whitespace tokens of ``text_col``; null text counts as empty text."""
    filled = df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    return Tokenizer(inputCol="_text", outputCol=out_col).transform(filled).drop("_text")


def remove_stop_words(df: DataFrame, tokens_col: str = "tokens", out_col: str = "filtered") -> DataFrame:
    """Drop Spark's English stop words (matched ignoring case), keeping order and repeats."""
    return StopWordsRemover(inputCol=tokens_col, outputCol=out_col, caseSensitive=False).transform(df)


def term_counts(
    df: DataFrame, keys: list[str], tokens_col: str, num_features: int = NUM_FEATURES,
    bucket: str = "bucket", count: str = "count",
) -> DataFrame:
    """One row per (keys..., bucket) with the number of tokens hashed into that bucket.

    ``HashingTF`` counts each row's tokens where the row lies, and the sparse counts become
    rows. Only rows that share their keys still have to be added up. Null tokens don't count.
    """
    tokens = df.select(*keys, F.filter(tokens_col, lambda t: t.isNotNull()).alias("_tokens")).where("_tokens is not null")
    hashed = HashingTF(inputCol="_tokens", outputCol="_counts", numFeatures=num_features).transform(tokens)
    vector = hashed.select(*keys, F.unwrap_udt("_counts").alias("_v"))
    terms = vector.select(*keys, F.explode(F.map_from_arrays("_v.indices", "_v.values")).alias(bucket, count))
    return terms.groupBy(*keys, bucket).agg(F.sum(count).alias(count))


def idf_weights(
    terms: DataFrame, doc_keys: list[str], learn_from: DataFrame, group_cols: list[str] | None = None,
    bucket: str = "bucket", count: str = "count",
) -> DataFrame:
    """Add ``weight = count * ln((N + 1) / (d + 1))`` to term rows.

    N is the number of documents in ``learn_from`` (one row per document, with
    ``doc_keys``) and d the number of them whose terms include the bucket; with
    ``group_cols`` (such as a field name) N and d are counted per group. The document
    frequency table has at most (groups x buckets) rows, so it is broadcast. The term rows
    and the documents' keys are written once, since each is read twice.
    """
    group_cols = group_cols or []
    out = new_run_dir(terms.sparkSession, "idf_weights")
    terms = write_table(terms, f"{out}/terms")
    learned = write_table(learn_from.select(*doc_keys).distinct(), f"{out}/learned")
    learned_terms = terms.join(learned, doc_keys, "left_semi")
    n_docs = learned.count()
    dfreq = learned_terms.groupBy(*group_cols, bucket).agg(F.count(F.lit(1)).alias("_d"))
    weighted = terms.join(F.broadcast(dfreq), group_cols + [bucket], "left").fillna({"_d": 0})
    return weighted.withColumn(
        "weight", F.col(count) * F.log((F.lit(float(n_docs)) + 1.0) / (F.col("_d") + 1.0))
    ).drop("_d")
