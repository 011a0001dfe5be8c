"""Feature stages built from ``pyspark.ml.feature``: numeric cleaning and scaling,
text tokens, hashed term counts and IDF weights, category indexes, and helpers to turn
vectors back into plain columns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Imputer,
    MaxAbsScaler,
    Normalizer,
    StopWordsRemover,
    Tokenizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1000


def unit_vector_pipeline(
    feature_cols: list[str], impute_cols: list[str], output: str = "features"
) -> Pipeline:
    """Impute means, assemble, scale each dimension by its largest |value|, L2-normalise.

    ``impute_cols`` are replaced in place by ``<name>_imputed`` copies whose missing
    values (null or NaN) take the column mean learned at fit time.
    """
    imputed = {c: f"{c}_imputed" for c in impute_cols}
    stages = []
    if impute_cols:
        stages.append(
            Imputer(strategy="mean", inputCols=impute_cols, outputCols=[imputed[c] for c in impute_cols])
        )
    stages += [
        VectorAssembler(inputCols=[imputed.get(c, c) for c in feature_cols], outputCol="_assembled"),
        MaxAbsScaler(inputCol="_assembled", outputCol="_scaled"),
        Normalizer(p=2.0, inputCol="_scaled", outputCol=output),
    ]
    return Pipeline(stages=stages)


def text_stages(
    text_col: str,
    prefix: str,
    num_features: int = NUM_FEATURES,
    remove_stop_words: bool = True,
    idf: bool = True,
) -> tuple[list, str]:
    """Tokenise (lower case, split at each whitespace character), drop English stop
    words, hash into ``num_features`` buckets and weight by IDF learned at fit time.

    Returns the stages and the name of the final vector column. Null text must be
    replaced by '' before these stages (see ``fill_text``).
    """
    tokens = f"{prefix}_tokens"
    stages: list = [Tokenizer(inputCol=text_col, outputCol=tokens)]
    current = tokens
    if remove_stop_words:
        stages.append(StopWordsRemover(inputCol=tokens, outputCol=f"{prefix}_filtered"))
        current = f"{prefix}_filtered"
    stages.append(HashingTF(inputCol=current, outputCol=f"{prefix}_tf", numFeatures=num_features))
    current = f"{prefix}_tf"
    if idf:
        stages.append(IDF(inputCol=current, outputCol=f"{prefix}_tfidf"))
        current = f"{prefix}_tfidf"
    return stages, current


def fill_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Null text becomes empty text, which tokenises to one empty token."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in cols})


def vector_as_array(vec: str) -> Column:
    return vector_to_array(F.col(vec), "float64")
