"""Quality rules: hashed n-gram likelihood ratio between trusted texts and the whole corpus.

One scan takes from every text its counts for the base rules and its hashed tokens, two bytes
each, and stores them. Unigrams and bigrams of all texts make the raw multinomial, those of
trusted texts the target. A text's score is the mean log ratio of its n-grams; every text is
held against one threshold, which all labelled texts outside the target set.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from rowforge.llm.common import Memo, release_memory, stored, with_results
from rowforge.operators.partitioning import join_dictionary

BUCKETS = 1 << 15  # of unigrams, and as many of bigrams
TOKENS = re.compile(r"\w+|[^\w\s]+")
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TARGET, GOOD, BAD = 1, 2, 3


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(window, twice)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(starts)] |= starts
    return int(covered.sum())


def base_counts(text: str, words: list[bytes]) -> tuple[int, ...]:
    """The counts named in ``COUNTS``."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def hashed_tokens(run: bytes) -> bytes:
    """Two bytes for each token of a white-space-free run: its unigram bucket."""
    found = TOKENS.findall(run.decode())
    return np.array([xxhash.xxh32_intdigest(t) % BUCKETS for t in found], "<u2").tobytes()


def ngrams(tokens: np.ndarray) -> np.ndarray:
    """The buckets of all unigrams and, after them, of all bigrams."""
    wide = tokens.astype(np.uint32)
    pairs = ((wide[:-1] * np.uint32(0x9E3779B1)) ^ (wide[1:] * np.uint32(0x85EBCA77))) >> np.uint32(17)
    return np.concatenate([wide, pairs + np.uint32(BUCKETS)])


def _features(rows: DataFrame) -> DataFrame:
    """Rows (row, text) with the text replaced by its counts and hashed tokens."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(hashed_tokens)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                counts, tokens = [], []
                for text in part.column(1).to_pylist():
                    words = (text or "").encode().split()  # of bytes: splits at ASCII blanks only
                    counts.append(base_counts(text or "", words))
                    tokens.append(b"".join(map(memo.__getitem__, words)))
                columns = [pa.array(c, pa.int64()) for c in zip(*counts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *columns, pa.array(tokens, pa.binary())], ["row", *COUNTS, "tokens"]
                )
        release_memory()

    schema = StructType([rows.schema["row"], *(StructField(n, LongType()) for n in COUNTS), StructField("tokens", BinaryType())])
    return rows.mapInArrow(extract, schema)


def _ratios(features: DataFrame) -> np.ndarray:
    """Log of target over raw probability of every n-gram bucket, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [ngrams(np.frombuffer(t, "<u2")) for t in part.column(1).to_pylist()]
                trusted = [ids for ids, role in zip(found, part.column(0).to_pylist()) if role == TARGET]
                for n, ids in enumerate((found, trusted)):
                    if ids:
                        seen[n] += np.bincount(np.concatenate(ids), minlength=2 * BUCKETS)
        used = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])], ["bucket", "raw", "target"]
        )

    sums = (
        features.select("role", "tokens")
        .mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    table = np.zeros((2, 2 * BUCKETS))
    table[0, sums["bucket"]] = sums["raw"]
    table[1, sums["bucket"]] = sums["target"]
    ratios = np.zeros(2 * BUCKETS)
    for part in (slice(0, BUCKETS), slice(BUCKETS, None)):
        raw, target = table[0, part], table[1, part]
        if target.sum():
            # A bucket's target share leans towards its raw share where the target is thin.
            share = raw / raw.sum()
            ratios[part] = np.log((target + 10 * BUCKETS * share + 1e-9) / (target.sum() + 10 * BUCKETS)) - np.log(share + 1e-12)
            ratios[part][raw == 0] = 0
    return ratios


def _scored(features: DataFrame, ratios: np.ndarray) -> DataFrame:
    @F.pandas_udf("double")
    def score(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda t: float(ratios[ngrams(np.frombuffer(t, "<u2"))].mean()) if t else 0.0)

    return features.withColumn("quality_score", score("tokens")).drop("tokens")


def threshold(known: DataFrame) -> float:
    """The lowest score to keep: it parts good from bad texts with the fewest errors, each side weighted alike.

    ``known`` has (role, quality_score). All its rows count. They are added up by their score to
    four places, so that the table of cuts stays small however many there are.
    """
    score = F.col("quality_score")
    cuts = (
        known.groupBy(F.round(score, 4).alias("near"))
        .agg(
            F.min(score).alias("low"),
            F.max(score).alias("high"),
            F.count_if(F.col("role") == GOOD).alias("good"),
            F.count_if(F.col("role") == BAD).alias("bad"),
        )
        .toPandas()
        .sort_values("near")
    )
    good, bad = cuts["good"].sum(), cuts["bad"].sum()
    if not good or not bad:
        return -np.inf
    gain = (cuts["bad"].cumsum() / bad - cuts["good"].cumsum() / good).to_numpy()
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return -np.inf
    return float((cuts["high"].iloc[best] + cuts["low"].iloc[best + 1]) / 2)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 50,
    most_repeated: float = 0.5,
) -> DataFrame:
    """``docs`` with the counts of the base rules, ``base_failed``, ``quality_score`` and ``kept``.

    ``labels`` has (id, good): whether a document is trusted. All of them are used: by a hash of
    the id, two thirds of the good ones are the target, and the others set the threshold.
    Without both kinds the base rules alone decide. They fail a
    text of fewer than ``min_words`` words, or with more than ``most_repeated`` of them in
    repeated three-word windows. A null text has no words. Rows and other columns stay; a
    column named as a result is replaced.
    """
    id_name, good_name = labels.columns[:2]
    roles = (
        labels.where(F.col(id_name).isNotNull() & F.col(good_name).isNotNull())
        .groupBy(F.col(id_name).alias("labelled"))
        .agg(F.min(good_name).alias("good"))
        .select(
            "labelled",
            F.when(F.col("good") & (F.pmod(F.xxhash64("labelled", F.lit(1)), F.lit(3)) < 2), TARGET)
            .when(F.col("good"), GOOD)
            .otherwise(BAD)
            .alias("role"),
        )
    )
    rest = [c for c in docs.columns if c != text_column]
    found = _features(docs.select(F.struct(*rest).alias("row"), F.col(text_column).alias("text")))
    # Roles are joined to the tokens, which are much smaller than the texts.
    found = join_dictionary(found.withColumn("labelled", F.col("row")[id_column]), roles, "labelled", "left")
    features = stored(found.drop("labelled"), "quality_features")
    ratios = _ratios(features)
    words, repeats = F.col("n_words"), F.col("n_repeat_words")
    failed = (words < min_words) | (repeats > most_repeated * words)
    least = threshold(_scored(features.where(F.col("role").isin(GOOD, BAD) & ~failed).select("role", "tokens"), ratios))
    scored = _scored(features, ratios)
    return with_results(
        scored,
        "row",
        {n: F.col(n) for n in COUNTS}
        | {"base_failed": failed, "quality_score": F.col("quality_score"), "kept": ~failed & (F.col("quality_score") >= least)},
    )
