"""Writing job results.

Every job writes its results as Parquet into a folder of its own and hands back a
DataFrame read from what was written. Reading back cuts the lineage (a lost executor
re-reads files instead of recomputing the job) and makes the result stable even when
the job involved seeded randomness or model fitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowforge.session import new_run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder ``path`` and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path)
    )


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of ``job`` in the shared checkpoint folder, and read back.

    In loops this replaces a checkpoint: a checkpointed table passes on what is known of its
    columns, which makes each round's plan slower to optimise than the last one's.
    """
    return write_table(df, f"{new_run_dir(df.sparkSession, job)}/table")
