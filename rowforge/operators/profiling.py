"""Typed profiles of tables: summary statistics, correlations and table shapes.

Each profile is one aggregation pass that returns a long table (a row per column or per
column pair), so wide tables never turn into wide single rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _present(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def describe(df: DataFrame, cols: list[str], with_rows: bool = False) -> DataFrame:
    """count, mean, sample stddev, min and max of each numeric column, typed.

    ``with_rows`` puts the number of all rows before the count of present values.

    Null and NaN are missing and ignored. Values compare as numbers, never as text.
    stddev is null below two present values.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        v = _present(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                *([F.col("rows")] if with_rows else []),
                F.col(f"n{i}").cast("bigint").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def pearson(a: str, b: str) -> Column:
    """Pearson r of two numeric columns over rows where both are present; null if undefined."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _defined(r: Column, sxx: Column, syy: Column) -> Column:
    return F.when((sxx > 0) & (syy > 0), r)


def target_correlations(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """Pearson r of ``target`` with each of ``cols`` (itself included), one pass."""
    aggs = []
    for i, c in enumerate(cols):
        x, y = F.col(target).cast("double"), F.col(c).cast("double")
        aggs.append(
            _defined(pearson(target, c), F.regr_sxx(y, x), F.regr_syy(y, x)).alias(f"r{i}")
        )
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"r{i}").alias("r")) for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson matrix of ``cols`` as (col_a, col_b, r), every ordered pair.

    Rows with a missing value in any of ``cols`` are left out. The matrix comes from
    one pass that tree-aggregates the Gram matrix of the assembled vectors
    (``pyspark.ml.stat.Correlation``), so its cost is one scan plus (columns x columns)
    numbers on the driver. r is 1 on the diagonal, else null when either column is constant.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop(how="any")
    vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(complete).select("_v")
    matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    spread = complete.agg(*[(F.max(c) > F.min(c)).alias(c) for c in cols]).first()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = float(matrix[i][j])
            defined = bool(spread[a]) and bool(spread[b]) and r == r
            rows.append((a, b, 1.0 if i == j else r if defined else None))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def table_shape(steps: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows and columns after each named step, as (step_order, step, rows, columns)."""
    spark = steps[0][1].sparkSession
    out = []
    for order, (name, df) in enumerate(steps, start=1):
        out.append((order, name, df.count(), len(df.columns)))
    return spark.createDataFrame(out, "step_order int, step string, rows bigint, columns int")
