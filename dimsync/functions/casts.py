"""Strict casts from strings to typed values, returning null for invalid input.

Spark's built-in casts are too lenient for replicated data: they trim whitespace and accept ``yes``
as true and ``2025`` as a date. These casts validate the format first and never depend on the
session time zone.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    timestamp_millis,
    timestamp_seconds,
    when,
)

MONEY_TYPE = "DECIMAL(16,2)"

_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    "TINYINT": _INTEGER_PATTERN,
    "SMALLINT": _INTEGER_PATTERN,
    "INT": _INTEGER_PATTERN,
    "BIGINT": _INTEGER_PATTERN,
    "DECIMAL": _NUMBER_PATTERN,
    "FLOAT": _NUMBER_PATTERN,
    "DOUBLE": _NUMBER_PATTERN,
    "BOOLEAN": "true|false",
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": rf"{_DATE_PATTERN} \d\d:\d\d:\d\d",
}

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the range of a SQL timestamp.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def safe_cast(text: Column, sql_type: str) -> Column:
    """Cast text to ``sql_type``. Dates are ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss`` UTC."""
    base_type = sql_type.partition("(")[0].strip().upper()
    if base_type == "STRING":
        return text
    if base_type not in _PATTERNS_BY_TYPE:
        raise ValueError(
            f"cannot read text as {sql_type}; use STRING or {', '.join(_PATTERNS_BY_TYPE)}"
        )
    is_valid = text.rlike(rf"^(?:{_PATTERNS_BY_TYPE[base_type]})\z")
    if base_type == "TIMESTAMP":
        text = concat(text, lit("Z"))
    elif base_type == "DECIMAL":
        text = _clamp_exponent(text)
    elif base_type in ("FLOAT", "DOUBLE"):
        is_valid &= F.abs(text.try_cast(sql_type)) < math.inf
    return when(is_valid, text.try_cast(sql_type))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return timestamp_seconds(
        when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert integer epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    in_range = millis.between(_FIRST_SECOND * 1000, _LAST_SECOND * 1000 + 999)
    return timestamp_millis(when(in_range, millis))


def _clamp_exponent(number: Column) -> Column:
    """Clamp an extreme exponent to one that still overflows or rounds to zero in any decimal type.

    The result is the same, but the cast need not compute a power of ten with a billion digits.
    """
    mantissa = regexp_extract(number, "^[^eE]*", 0)
    exponent = regexp_extract(number, "[eE](.*)", 1).try_cast("DOUBLE")
    max_exponent = when(mantissa.rlike("[1-9]"), length(mantissa) + 40).otherwise(0)
    clamped_exponent = greatest(least(exponent, max_exponent), -max_exponent).cast(
        "INT"
    )
    has_exponent = number.contains("e") | number.contains("E")
    return when(has_exponent, concat_ws("e", mantissa, clamped_exponent)).otherwise(
        number
    )
