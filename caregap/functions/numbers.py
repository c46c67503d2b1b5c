"""Numeric parsing, safe division and rounding that never raise on invalid data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnan, lit, regexp_extract, rint, when

from caregap.functions import ColumnOrName

RATE_BASE = 10_000

_NUMBER_PATTERN = (
    r"\A[ \t]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*\z"
)


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < math.inf


def parse_number(text: ColumnOrName) -> Column:
    """Parse finite decimal or scientific notation; ``1,200``, ``NaN`` and ``1d`` become null."""
    number = regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")
    return when(is_finite(number), number)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return when((denominator > 0) & ~isnan(denominator), numerator / denominator)


def rate_per_population(
    count: Column, population: Column, base: int = RATE_BASE
) -> Column:
    """Return the count per ``base`` residents. Divides first so equal fractions get identical rates."""
    return safe_divide(count, population) * base


def rounded_ratio(
    numerator: Column, denominator: Column, decimals: int, base: int = 100
) -> Column:
    """Return ``base * numerator / denominator``, rounded half to even to ``decimals`` places.

    Scaling the integer ``numerator`` before a single division keeps ties exact. Rounding an
    already computed quotient would expose them to floating-point error.
    """
    scale_factor = 10**decimals
    return (
        rint(safe_divide(numerator * float(base * scale_factor), denominator))
        / scale_factor
    )


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as an integer percentage, rounding half to even: 0.125 -> ``12%``."""
    fraction = col(fraction) if isinstance(fraction, str) else fraction
    return concat(rint(fraction * 100).try_cast("bigint"), lit("%"))


def snap_to_zero(number: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with zero to remove floating-point noise."""
    return when(F.abs(number) <= tolerance, 0.0).otherwise(number)


def double_literal(value: float) -> str:
    """Format a finite float as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"
