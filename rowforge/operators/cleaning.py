"""Row and column cleaning of dirty tables: lenient casts, value filters and
missing-value removal. All are single projections or filters, so they compile into
the scan's stage and their not-null parts reach Parquet as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.functions.parsing import lenient_double


def cast_lenient(df: DataFrame, cols: Iterable[str], type_name: str = "double") -> DataFrame:
    """Read the text of ``cols`` as numbers; junk ('NA', '?', '', letters) becomes null."""
    return df.withColumns({c: lenient_double(c).cast(type_name) for c in cols})


def cast_all_double(df: DataFrame, suffix: str = "_final", keep: Iterable[str] = ()) -> DataFrame:
    """Every column (but ``keep``) as a lenient double renamed ``<name><suffix>``, in one select."""
    keep = list(keep)
    return df.select(
        *keep, *[lenient_double(F.col(f"`{c}`").cast("string")).alias(f"{c}{suffix}") for c in df.columns if c not in keep]
    )


def keep_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly (case-sensitive); nulls go."""
    return df.where(F.col(col).isin(list(values)))


def drop_sentinels(df: DataFrame, cols: Iterable[str], values: Iterable[str] = ("0", "-1")) -> DataFrame:
    """Rows where none of ``cols`` holds a sentinel value; nulls go."""
    values = list(values)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.col(c).isin(values)
    return df.where(cond)


def drop_missing(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Rows with no null (or NaN) in ``cols`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(cols) if cols is not None else None)
