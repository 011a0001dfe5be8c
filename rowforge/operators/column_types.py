"""Types for text columns, found from all their values so that a little junk doesn't decide.

A column is numeric if nearly all of its values are numbers. Everything comes from one
aggregation over the table, whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TYPES_SCHEMA = (
    "column_name string, present bigint, numbers bigint, whole_numbers bigint, strict_type string, inferred_type string, misfits bigint"
)


def present_text(column: str) -> Column:
    """A value without outer spaces; null if nothing is left."""
    return F.nullif(F.trim(F.col(f"`{column}`")), F.lit(""))


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_TEXT)


def is_whole(text: Column) -> Column:
    """Whether a number has no decimal point and fits 64 bits."""
    return is_number(text) & ~text.contains(".") & text.try_cast("bigint").isNotNull()


def column_types(table: DataFrame, min_share: float = 0.95) -> DataFrame:
    """One row for each text column of ``table``: how many values are present, numbers and whole numbers, and its types.

    ``strict_type`` is the narrowest type that fits every present value. ``inferred_type`` is
    numeric if at least ``min_share`` of them are numbers; ``misfits`` counts the others then.
    """
    counts = []
    for name in table.columns:
        text = present_text(name)
        counts.append(F.struct(F.lit(name).alias("column_name"), F.count(text).alias("present"), F.count_if(is_number(text)).alias("numbers"), F.count_if(is_whole(text)).alias("whole_numbers")))
    rows = table.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
    present, numbers, whole = F.col("present"), F.col("numbers"), F.col("whole_numbers")
    strict = F.when((present == 0) | (numbers < present), "string").when(whole == present, "bigint").otherwise("double")
    inferred = F.when((present == 0) | (numbers / present < min_share), "string").when(whole == numbers, "bigint").otherwise("double")
    rows = rows.select("*", strict.alias("strict_type"), inferred.alias("inferred_type"))
    return rows.withColumn("misfits", F.when(F.col("inferred_type") == "string", 0).otherwise(present - numbers).cast("bigint"))


def with_types(table: DataFrame, types: dict[str, str]) -> DataFrame:
    """``table`` with its numeric columns typed, and null where a value doesn't fit. Text stays as it is."""
    columns = []
    for name in table.columns:
        text = present_text(name)
        typed = F.when(is_number(text), text.try_cast(types[name])) if types[name] != "string" else F.col(f"`{name}`")
        columns.append(typed.alias(name))
    return table.select(*columns)


def misfitting_values(table: DataFrame, types: dict[str, str]) -> DataFrame:
    """(column_name, value, rows): every distinct value that isn't a number in a numeric column."""
    numeric = [name for name, kind in types.items() if kind != "string"]
    if not numeric:
        return table.sparkSession.createDataFrame([], "column_name string, value string, rows bigint")
    odd = [F.struct(F.lit(name).alias("column_name"), F.when(~is_number(present_text(name)), present_text(name)).alias("value")) for name in numeric]
    found = table.select(F.explode(F.filter(F.array(*odd), lambda entry: entry["value"].isNotNull())).alias("odd"))
    return found.groupBy("odd.column_name", "odd.value").agg(F.count("*").alias("rows"))
