"""Numeric helpers that avoid overflow and precision loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod
from pyspark.sql.types import DecimalType

WIDE_INTEGER = DecimalType(38, 0)


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def sum_as_decimal(number: Column) -> Column:
    """Sum integers as ``decimal(38, 0)`` to avoid overflow on extreme values. Return 0 if there are no values."""
    return coalesce(F.sum(number.cast(WIDE_INTEGER)), lit(0).cast(WIDE_INTEGER))


def is_finite(number: Column | str) -> Column:
    """Return a predicate that filters out null, NaN and infinite doubles."""
    return F.abs(number) < float("inf")
