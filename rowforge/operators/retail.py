"""Validation, typing and customer aggregates of raw retail invoice lines.

A raw line is *usable* when no column is null, the trimmed quantity is a whole number,
the trimmed unit price a plain decimal number and the invoice date month-first text
('1/3/2022 7:28'). Every other line is kept aside with the first reason it failed. So are
quantities of more than 16 digits and prices of more than 11 before the point, whose
product has no exact decimal.

Money is summed as an exact decimal and rounded half away from zero only at the end,
so a total never depends on how lines were split across partitions or batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.functions.parsing import (
    MONEY_SCALE,
    QUANTITY_TYPE,
    as_date_literal,
    month_first_timestamp,
    plain_decimal,
    round_money,
    whole_number,
)

RAW_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# Reasons a line is set aside, in the order they are tested.
REASONS = ["null_column", "bad_quantity", "bad_price", "bad_date"]

CLEAN_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "invoice_ts",
    "customer_id",
    "country",
    "is_cancel",
    "line_total",
]


def _typed(raw: DataFrame) -> DataFrame:
    """``raw`` with its typed values. They come out of ``inline``, so that each is parsed once:
    the optimiser would repeat the parsers of plain columns in every filter on them."""
    quantity = whole_number("quantity")
    values = F.struct(
        F.when(quantity.try_cast(QUANTITY_TYPE).isNotNull(), quantity).alias("quantity_value"),
        plain_decimal("unit_price").alias("price_value"),
        month_first_timestamp("invoice_date").alias("invoice_ts"),
    )
    return raw.select("*", F.inline(F.array(values)))


def validate_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with their typed values and ``reason`` (null when the line is usable).

    Adds ``quantity_value`` (bigint), ``price_value`` (exact decimal), ``invoice_ts``
    (timestamp_ntz) and ``reason``, the first failing test of ``REASONS``.
    """
    any_null = F.lit(False)
    for c in RAW_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    reason = (
        F.when(any_null, F.lit("null_column"))
        .when(F.col("quantity_value").isNull(), F.lit("bad_quantity"))
        .when(F.col("price_value").isNull(), F.lit("bad_price"))
        .when(F.col("invoice_ts").isNull(), F.lit("bad_date"))
    )
    return _typed(raw).withColumn("reason", reason)


def exact_total() -> Column:
    """Exact decimal quantity x unit price of a validated line."""
    return F.col("quantity_value").cast(QUANTITY_TYPE) * F.col("price_value")


def clean_lines(validated: DataFrame) -> DataFrame:
    """The usable lines of ``validate_lines`` as the clean typed table."""
    return validated.where(F.col("reason").isNull()).select(
        "invoice_no",
        "stock_code",
        "description",
        F.col("quantity_value").alias("quantity"),
        F.col("price_value").cast("double").alias("unit_price"),
        "invoice_ts",
        "customer_id",
        "country",
        F.col("invoice_no").startswith("C").alias("is_cancel"),
        exact_total().cast("double").alias("line_total"),
    )


def quarantined_lines(validated: DataFrame) -> DataFrame:
    """The lines of ``validate_lines`` that are not usable, raw, with their reason."""
    return validated.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def usable_lines(raw: DataFrame) -> DataFrame:
    """Usable lines reduced to what the aggregates need: keys, time and exact total.

    The test is a plain conjunction, so the not-null parts reach the Parquet scan as
    pushed filters.
    """
    complete = F.lit(True)
    for c in RAW_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    typed = _typed(raw.where(complete))
    readable = (
        F.col("quantity_value").isNotNull() & F.col("price_value").isNotNull() & F.col("invoice_ts").isNotNull()
    )
    return typed.where(readable).select(
        "customer_id", "invoice_no", "country", "invoice_ts", exact_total().alias("total")
    )


def rfm(usable: DataFrame, as_of: str | _dt.date = "2024-07-01") -> DataFrame:
    """Recency, frequency and monetary value per customer from usable lines.

    Two aggregation levels, both with map-side partial aggregation: lines are first
    reduced per (customer, invoice), then per customer. A customer that holds a large
    share of all lines therefore reaches the customer-level shuffle as one partial row
    per map task, never as its raw lines.

    recency: days from the customer's latest invoice date to ``as_of`` (time of day
    ignored, negative when later); frequency: distinct invoices; monetary: exact sum of
    line totals rounded half away from zero to 2 places.
    """
    per_invoice = usable.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_ts").alias("latest_ts"), F.sum("total").alias("total")
    )
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.max("latest_ts").alias("latest_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total").alias("monetary_exact"),
    )
    return per_customer.select(
        "customer_id",
        F.datediff(as_date_literal(as_of), F.to_date("latest_ts")).alias("recency"),
        F.col("frequency").cast("bigint"),
        round_money("monetary_exact").alias("monetary"),
    )


def invoice_summary(usable: DataFrame) -> DataFrame:
    """One row per invoice with usable lines: customer, country, first time, lines, total."""
    return usable.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        F.min("invoice_ts").alias("invoice_ts"),
        F.count(F.lit(1)).alias("lines"),
        round_money(F.sum("total")).alias("total"),
        F.col("invoice_no").startswith("C").alias("is_cancel"),
    )


def dedup_lines(raw: DataFrame, lines_per_part: int = 500_000) -> DataFrame:
    """One row per distinct combination of the raw columns, with how often it occurred.

    Grouping compares values exactly (case, blanks and Unicode form matter) and treats
    null as equal to null.

    Nearly all lines are distinct, so a task holds most of the lines it groups. They are dealt
    out by their values before they are grouped, about ``lines_per_part`` to a task: a Parquet
    file of ordinary size can hold tens of millions.
    """
    parts = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // lines_per_part))
    return raw.repartition(parts, *RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def daily_revenue(usable: DataFrame) -> DataFrame:
    """Per calendar day of invoice time: lines, invoices, customers, revenue, cancellations."""
    day = usable.withColumn("day", F.to_date("invoice_ts"))
    cancel_total = F.when(F.col("invoice_no").startswith("C"), F.col("total")).otherwise(
        F.lit(0).cast(f"decimal(38,{MONEY_SCALE})")
    )
    return day.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        round_money(F.sum("total")).alias("revenue"),
        round_money(F.sum(cancel_total)).alias("cancel_revenue"),
    )
