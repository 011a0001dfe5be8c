"""Keyed, repeatable random splits and samples.

Spark's ``randomSplit`` and ``sample`` depend on how rows are partitioned, so the same
seed can give different rows after a repartition. These operators draw each row's
random number from a hash of ``seed`` and the row's key instead: the same key always
lands in the same part, whatever the row order, partitioning or rerun, and distinct
keys draw independently. The hash is the first 32 bits of MD5 of '<seed>:<key>'.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_uniform(key: Column | str, seed: int, stream: str | None = None) -> Column:
    """A number in [0, 1) determined by ``seed``, the optional ``stream`` tag and the key."""
    key_col = F.col(key) if isinstance(key, str) else key
    prefix = f"{seed}:" if stream is None else f"{seed}:{stream}:"
    digest = F.md5(F.concat(F.lit(prefix), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def keyed_split(
    df: DataFrame,
    key: str,
    seed: int = 42,
    weights: tuple[float, ...] = (0.7, 0.3),
    names: tuple[str, ...] = ("train", "test"),
    part_col: str = "part",
) -> DataFrame:
    """Tag each row with a part name chosen by its key's uniform draw and ``weights``."""
    total = float(sum(weights))
    u = keyed_uniform(key, seed)
    expr = None
    cumulative = 0.0
    for w, n in zip(weights[:-1], names[:-1]):
        cumulative += w / total
        expr = (F.when(u < cumulative, F.lit(n)) if expr is None else expr.when(u < cumulative, F.lit(n)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(part_col, expr)


def split_parts(df: DataFrame, key: str, seed: int = 42, weights=(0.7, 0.3)) -> tuple[DataFrame, DataFrame]:
    """(train, test) by ``keyed_split``; disjoint and exhaustive."""
    tagged = keyed_split(df, key, seed, weights)
    return (
        tagged.where(F.col("part") == "train").drop("part"),
        tagged.where(F.col("part") == "test").drop("part"),
    )


def poisson_thresholds(rate: float, max_copies: int) -> list[float]:
    """Cumulative Poisson(rate) probabilities P(K <= k) for k = 0 .. max_copies - 1."""
    out, p, cumulative = [], math.exp(-rate), 0.0
    for k in range(max_copies):
        cumulative += p
        out.append(cumulative)
        p *= rate / (k + 1)
    return out


def most_copies(rate: float) -> int:
    """The number of copies, 6 at least, that a 32-bit draw practically never exceeds at this rate."""
    copies, p = 0, math.exp(-rate)
    while copies < max(6, rate) or p > 2.0**-32:
        copies += 1
        p *= rate / copies
    return copies


def keyed_poisson_sample(
    df: DataFrame,
    key: str,
    fraction: float,
    seed: int = 42,
    cap: int | None = None,
    copy_col: str = "copy",
) -> DataFrame:
    """Sample with replacement: each row appears Poisson(``fraction``) times.

    The count is the inverse Poisson CDF of the key's uniform draw. Copies are numbered 1..k.
    With ``cap``, the ``cap`` copies with the smallest draws are kept: a deterministic
    top-k, computed per partition before one small final merge.
    """
    u = keyed_uniform(key, seed, "sample")
    max_copies = most_copies(fraction)
    copies = F.lit(max_copies)
    for k, threshold in reversed(list(enumerate(poisson_thresholds(fraction, max_copies)))):
        copies = F.when(u < F.lit(threshold), F.lit(k)).otherwise(copies)
    drawn = df.withColumn("_u", u).withColumn("_k", copies).where(F.col("_k") > 0)
    sampled = drawn.withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col("_k"))))
    if cap is not None:
        sampled = sampled.orderBy("_u", key, copy_col).limit(cap)
    return sampled.drop("_u", "_k")
