"""Retail jobs: ingest and quarantine raw invoice lines, de-duplicate them, and derive
line values, invoice summaries, customer RFM tables and approximate country statistics.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds ``retail_lines.parquet``,
writes its results below ``out_dir`` (a fresh run folder by default) and returns the
written result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.parsing import line_total, month_first_timestamp, days_before
from rowforge.operators import retail as R
from rowforge.operators.partitioning import spread
from rowforge.plans.common import output_dir
from rowforge.sources import read_table, write_table

AS_OF = "2024-07-01"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def _spread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of a small file over all cores, since parsing them is most of the work."""
    return spread(_lines(spark, data_dir), "invoice_no")


def ingest_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Validate every raw line once and write the clean typed table and the quarantine.

    Each table is written straight from a scan of the raw lines, in its final columns
    (``clean`` and ``quarantine`` below ``out_dir``), so no staging copy is kept. Read,
    written and quarantined counts must reconcile, else the job fails.

    Returns the paths and counts of what was written.
    """
    out = output_dir(spark, "retail_lines_ingest", out_dir)
    raw = _lines(spark, data_dir)
    validated = R.validate_lines(_spread_lines(spark, data_dir))
    clean = write_table(R.clean_lines(validated), f"{out}/clean")
    quarantine = write_table(R.quarantined_lines(validated), f"{out}/quarantine")
    read, written, quarantined = raw.count(), clean.count(), quarantine.count()
    if written + quarantined != read:
        raise RuntimeError(f"retail ingest read {read} lines but wrote {written} clean and {quarantined} others")
    return {
        "path": out,
        "clean": clean,
        "quarantine": quarantine,
        "read": read,
        "written": written,
        "quarantined": quarantined,
    }


def retail_lines_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean typed retail table: one row per usable raw line, repeats kept."""
    return ingest_lines(spark, data_dir, out_dir)["clean"]


def retail_lines_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw lines that fail validation, each with the first reason it failed."""
    return ingest_lines(spark, data_dir, out_dir)["quarantine"]


def retail_lines_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exactly repeated raw lines collapsed to one row each, with their number of copies."""
    out = output_dir(spark, "retail_lines_dedup", out_dir)
    return write_table(R.dedup_lines(_lines(spark, data_dir)), f"{out}/dedup")


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with quantity x unit price; unreadable sides give null, never an error."""
    return _lines(spark, data_dir).withColumn("line_total", line_total("quantity", "unit_price"))


def invoice_days_before(
    spark: SparkSession, data_dir: str, as_of: str | _dt.date = AS_OF
) -> DataFrame:
    """Each distinct invoice-date text, its month-first parse and days before ``as_of``."""
    dates = _lines(spark, data_dir).select("invoice_date").distinct()
    ts = dates.withColumn("invoice_ts", month_first_timestamp("invoice_date"))
    return ts.withColumn("days_before", days_before("invoice_ts", as_of))


def invoice_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per invoice with usable lines: customer, country, time, line count, total."""
    out = output_dir(spark, "invoice_summary", out_dir)
    summary = R.invoice_summary(R.usable_lines(_spread_lines(spark, data_dir)))
    return write_table(summary, f"{out}/invoices")


def rfm_from_lines(raw: DataFrame, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """Per-customer recency, frequency and monetary value of raw retail lines."""
    return R.rfm(R.usable_lines(raw), as_of)


def rfm_table(
    spark: SparkSession,
    data_dir: str,
    as_of: str | _dt.date = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Recency, frequency and monetary value of every customer with usable lines.

    Writes the per-customer table and returns it.
    """
    out = output_dir(spark, "rfm_table", out_dir)
    return write_table(rfm_from_lines(_spread_lines(spark, data_dir), as_of), f"{out}/customers")


def customers_per_country_approx(spark: SparkSession, data_dir: str, rsd: float = 0.05) -> DataFrame:
    """Exact lines and approximate distinct customers per country, over all raw lines.

    HyperLogLog++ sketches (``approx_count_distinct``) are merged map-side, so each
    task ships one small sketch per country instead of its customer ids.
    """
    return _lines(spark, data_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def line_total_quantiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Exact usable-line count and approximate quartiles of line value per country.

    ``percentile_approx`` keeps a mergeable quantile summary per country with rank
    error about n / ``accuracy``.
    """
    usable = R.usable_lines(_spread_lines(spark, data_dir)).withColumn("value", F.col("total").cast("double"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        usable.groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "country",
            "n",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
        )
    )
