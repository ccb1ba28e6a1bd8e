"""Exact arithmetic that behaves the same with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. The divisor must be positive."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage, rounded half up to one decimal place using integer arithmetic."""
    return floor_div(numerator.cast("long") * 2000 + denominator, denominator * 2) / 10


def checked_int(value: Column, name: str) -> Column:
    """Cast to a 32-bit integer, failing the job on overflow instead of wrapping around."""
    error_message = F.format_string(f"{name} %s does not fit a 32-bit integer", value)
    return F.coalesce(value.try_cast("int"), F.raise_error(error_message))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return null_to_zero(F.sum(value))
