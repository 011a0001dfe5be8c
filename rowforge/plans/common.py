"""Small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rowforge.session import new_run_dir


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder for this run of ``job``."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)
