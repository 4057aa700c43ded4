"""Integer division, safe ratios and strict parsing of numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

# Loads are measured in decimal gigabytes and streams in binary megabytes.
BYTES_PER_GB = 1000**3
BYTES_PER_MB = 1024**2

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide an integer by a positive constant, rounding toward negative infinity."""
    return trunc_div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, else null."""
    return when(denominator > 0, try_divide(numerator, denominator))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer; null if invalid.

    A plain cast would also accept whitespace and a plus sign.
    """
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with an optional minus sign, fraction and exponent; null if invalid.

    A plain cast would also accept whitespace, ``NaN``, ``Infinity`` and suffixes such as ``1d``.
    """
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
