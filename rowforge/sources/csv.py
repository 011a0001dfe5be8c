"""CSV readers for raw exports.

All readers take the header row as column names. By default every value stays text,
which is the safest way to read dirty exports: typing is done afterwards by the
lenient parsers. Inference is available but costs an extra pass over the file, and one
junk token turns a whole column into text; pass an explicit ``schema`` to avoid both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    infer_schema: bool = False,
    drop_malformed: bool = False,
    keep_whitespace: bool = False,
    multi_line: bool = False,
    escape: str = '"',
) -> DataFrame:
    """Read CSV with a header row.

    ``drop_malformed`` discards records that do not fit the schema. Spark parses only
    the columns a query needs, so whether a record is malformed could otherwise depend
    on the later projection (a bare count parses nothing); such reads therefore always
    parse whole records, so the same records are dropped whatever is selected. ``keep_whitespace`` keeps blanks
    around values (' 36 months'). ``multi_line`` accepts line breaks inside quoted values, at the
    price that a file is read by one task. A doubled quote inside a quoted value is unescaped.
    """
    reader = spark.read.option("header", True).option("escape", escape).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED").option("columnPruning", False)
    if keep_whitespace:
        reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    df = reader.csv(path)
    if drop_malformed:
        # A filter that reads every column makes the parser parse whole records for any
        # later projection (counts included), so the same records are always dropped.
        whole = F.concat_ws("\u001f", *[F.col(f"`{c}`").cast("string") for c in df.columns])
        df = df.where(F.length(whole) >= 0)
    return df


def quoted(value: Column) -> Column:
    """A value as a CSV field: in double quotes, inner quotes doubled; null and empty text as an empty field."""
    return F.when(value != "", F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise("")


def read_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every record of CSV files with a header row: text ``columns``, the exact ``record``, and its ``n_fields``.

    Records with too few or too many fields are kept: missing columns are null, surplus
    fields stand in ``record`` only. Values keep their blanks and quoted line breaks.
    """
    # Spark hands out the text of records that don't have as many fields as the schema. With two
    # columns too many that is nearly every record; the rest are written anew from their values.
    spare = ["_spare_1", "_spare_2"]
    schema = ", ".join(f"`{name}` string" for name in [*columns, *spare, "record"])
    reader = spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').option("lineSep", "\n")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    rows = reader.option("columnNameOfCorruptRecord", "record").option("columnPruning", False).csv(path)
    record = F.coalesce("record", F.concat_ws(",", *[quoted(F.col(f"`{name}`")) for name in [*columns, *spare]]))
    between_fields = F.regexp_replace(record, '"[^"]*+"', "")
    n_fields = F.length(between_fields) - F.length(F.replace(between_fields, F.lit(","), F.lit(""))) + 1
    return rows.select(*[F.col(f"`{name}`") for name in columns], record.alias("record"), n_fields.alias("n_fields"))
