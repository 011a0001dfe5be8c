"""Make the colour decoder and percent stripper callable by name from SQL.

They are registered as SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so a
call in SQL text expands into ordinary Spark expressions: Catalyst can see through it,
push it into scans and compile it, which a Python UDF would prevent.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rowforge.functions.parsing import hex_to_long_sql, strip_percent_sql

HEX_FUNCTION = "hex_to_long"
PERCENT_FUNCTION = "strip_percent"


def register_functions(spark: SparkSession) -> list[str]:
    """Register ``hex_to_long(text)`` and ``strip_percent(text)`` for this session."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {HEX_FUNCTION}(s STRING) RETURNS STRING "
        f"RETURN {hex_to_long_sql('s')}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {PERCENT_FUNCTION}(s STRING) RETURNS STRING "
        f"RETURN {strip_percent_sql('s')}"
    )
    return [HEX_FUNCTION, PERCENT_FUNCTION]
