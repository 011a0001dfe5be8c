"""Scalar ``Column -> Column`` functions. All of them are built from Spark's own
expressions, so they run inside whole-stage code generation and never raise on junk
text, whether or not ANSI mode is on."""

from rowforge.functions.parsing import (
    days_before,
    hex_to_long_text,
    lenient_double,
    line_total,
    month_first_timestamp,
    percent_value,
    plain_decimal,
    round_money,
    strip_percent,
    whole_number,
)
from rowforge.functions.registry import register_functions

__all__ = [
    "days_before",
    "hex_to_long_text",
    "lenient_double",
    "line_total",
    "month_first_timestamp",
    "percent_value",
    "plain_decimal",
    "register_functions",
    "round_money",
    "strip_percent",
    "whole_number",
]
