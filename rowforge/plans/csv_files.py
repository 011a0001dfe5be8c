"""Jobs that take in CSV files as they come: without a schema, or with damaged records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.column_types import column_types, misfitting_values, with_types
from rowforge.plans.common import output_dir
from rowforge.plans.profiles import CSV_COLUMNS, malformed
from rowforge.sources import write_table
from rowforge.sources.csv import read_csv, read_records


def infer_csv_types(spark: SparkSession, files: dict[str, str], min_share: float = 0.95, out_dir: str | None = None) -> DataFrame:
    """The types found for every column of the CSV files of each table (name -> path).

    Each table is written under its types to ``tables/<name>``, with null for values that don't
    fit, and those values with their counts to ``misfits/<name>``.
    """
    out = output_dir(spark, "csv_types", out_dir)
    found = []
    for name, path in files.items():
        # Parsed once: quoted line breaks make a file one task's work.
        table = write_table(read_csv(spark, path, keep_whitespace=True, multi_line=True), f"{out}/text/{name}")
        types = write_table(column_types(table, min_share), f"{out}/types/{name}")
        chosen = {row["column_name"]: row["inferred_type"] for row in types.collect()}
        write_table(with_types(table, chosen), f"{out}/tables/{name}")
        write_table(misfitting_values(table, chosen), f"{out}/misfits/{name}")
        found.append(types.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


def ingest_damaged_profiles(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Every record of profile CSV files: typed, or malformed with its exact text and a reason.

    A record has too few fields, too many, or a ``gender_confidence`` that is not a number.
    Good records go to ``profiles``, malformed ones to ``quarantine``, and their counts, which
    add up to the records read, to ``counts``.
    """
    out = output_dir(spark, "profiles_csv_quarantine", out_dir)
    records = write_table(read_records(spark, path, CSV_COLUMNS), f"{out}/records")
    reason = (
        F.when(F.col("n_fields") < len(CSV_COLUMNS), "too_few_fields")
        .when(F.col("n_fields") > len(CSV_COLUMNS), "too_many_fields")
        .when((F.col("gender_confidence") != "") & malformed(), "bad_number")
    )
    types = {"unit_id": "bigint", "fav_number": "bigint", "gender_confidence": "float"}
    values = []
    for name in CSV_COLUMNS:
        value = F.trim(name).try_cast(types[name]) if name in types else F.nullif(F.col(name), F.lit(""))
        values.append((value if name == "unit_id" else F.when(F.col("reason").isNull(), value)).alias(name))
    judged = records.withColumn("reason", reason).select(*values, "reason", F.when(F.col("reason").isNotNull(), F.col("record")).alias("record"))
    good = write_table(judged.where(F.col("reason").isNull()).select(*CSV_COLUMNS), f"{out}/profiles")
    bad = write_table(judged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    counts = [(records.count(), good.count(), bad.count())]
    write_table(spark.createDataFrame(counts, "read bigint, good bigint, malformed bigint"), f"{out}/counts")
    return good.unionByName(bad, allowMissingColumns=True)
