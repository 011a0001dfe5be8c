"""Lenient parsers for numbers, dates, colours and percents that arrive as text.

Every parser returns null for text it cannot read instead of raising, which is what
``cast`` does under ANSI mode. Each one first checks the whole text against a pattern,
so partial matches never slip through (``conv`` alone would read ``12G4`` as 18).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional sign and digits, after trimming surrounding blanks.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# Plain decimal: optional sign, digits, optional point followed by optional digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# A general number as found in exports: also allows a leading point and an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Month-first invoice time: M/d/yyyy H:mm with one- or two-digit month, day and hour.
MONTH_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
# Colour text: optional sign and 1 to 16 hexadecimal digits.
HEX_PATTERN = r"^[+-]?[0-9A-Fa-f]{1,16}\z"

# Money is summed exactly as a decimal with this many places before rounding. A price of this
# type times a quantity of QUANTITY_TYPE fills a decimal's 38 digits, so Spark cuts no places.
MONEY_SCALE = 10
MONEY_TYPE = f"decimal(21,{MONEY_SCALE})"
QUANTITY_TYPE = "decimal(16,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Trimmed text that is a whole number, as bigint; null otherwise (or on overflow)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def plain_decimal(c: Column | str, type_name: str = MONEY_TYPE) -> Column:
    """Trimmed text that is a plain decimal number, as an exact decimal; null otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(type_name))


def lenient_double(c: Column | str) -> Column:
    """Trimmed numeric text as double; junk such as 'NA', '?', '' or letters is null.

    Text that Spark's cast would also accept but that is not a written number
    ('NaN', 'Infinity', '1d') is treated as junk too.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def month_first_timestamp(c: Column | str) -> Column:
    """Parse 'M/d/yyyy H:mm' text ('1/3/2022 7:28') to timestamp_ntz.

    The whole text must have that form; impossible dates and times (2/30, 24:00) and
    any other layout (ISO, empty, 'N/A') give null. The text is parsed with an explicit
    '+0000' offset and the instant turned back into wall-clock time arithmetically, so
    the session time zone (and its daylight-saving gaps) can never shift the result.
    """
    c = _col(c)
    instant = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("M/d/yyyy H:mm Z"))
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))
    return F.when(c.rlike(MONTH_FIRST_PATTERN), wall)


_EPOCH = "1970-01-01 00:00:00"


def as_date_literal(as_of: str | _dt.date) -> Column:
    return F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)))


def days_before(ts: Column | str, as_of: str | _dt.date) -> Column:
    """Calendar days from the date of ``ts`` to ``as_of``; time of day is ignored."""
    return F.datediff(as_date_literal(as_of), F.to_date(_col(ts)))


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity text times unit-price text as double; null when either side is not a plain decimal.

    The product is exact where both sides fit the decimal types, and that of two doubles
    for numbers with more digits.
    """
    sides = []
    for text, kind in ((F.trim(_col(quantity)), "decimal(19,6)"), (F.trim(_col(unit_price)), "decimal(18,10)")):
        double = F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))
        sides.append((double, text.try_cast(kind)))
    (a, exact_a), (b, exact_b) = sides
    fits = (exact_a.cast("double") == a) & (exact_b.cast("double") == b)
    return F.when(fits, F.try_multiply(exact_a, exact_b).cast("double")).otherwise(a * b)


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half away from zero, then return it as double."""
    return F.round(_col(c), places).cast("double")


def hex_to_long_text(c: Column | str) -> Column:
    """Decode hexadecimal colour text to signed decimal text; '-1' for anything unreadable.

    The trimmed text must be an optional sign and 1 to 16 hex digits (either case) whose
    value fits a signed 64-bit integer: '0084B4' -> '33972', '+ff' -> '255',
    '-ff' -> '-255'. Null, empty, junk ('12G4', '1.10E+17') and overflow
    ('8000000000000000') give '-1'. The result is never null.
    """
    return F.expr(hex_to_long_sql(_sql_of(c)))


def _sql_of(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def hex_to_long_sql(arg: str) -> str:
    """SQL text of the colour decoder applied to the SQL expression ``arg``."""
    t = f"trim({arg})"
    digits = f"regexp_replace({t}, '^[+-]', '')"
    negative = f"startswith({t}, '-')"
    magnitude = f"try_cast(conv(upper({digits}), 16, 10) as decimal(20,0))"
    limit = f"(CASE WHEN {negative} THEN 9223372036854775808 ELSE 9223372036854775807 END)"
    value = f"(CASE WHEN {negative} THEN -{magnitude} ELSE {magnitude} END)"
    return (
        f"CASE WHEN {t} RLIKE r'{HEX_PATTERN}' AND {magnitude} <= {limit} "
        f"THEN cast({value} as string) ELSE '-1' END"
    )


def strip_percent(c: Column | str) -> Column:
    """The text before the first '%' (all of it when there is none); blanks are kept."""
    return F.substring_index(_col(c), "%", 1)


def strip_percent_sql(arg: str) -> str:
    return f"substring_index({arg}, '%', 1)"


def percent_value(c: Column | str) -> Column:
    """Padded percent text (' 10.65%', '7.5 %', '13.08') as the number 10.65, 7.5, 13.08.

    Not divided by 100. Null text, a lone '%', empty text or junk give null.
    """
    return lenient_double(strip_percent(c))
