"""Exact order statistics from a histogram.

Spark's ``percentile`` and ``median`` hold all values of a group in the memory of one task. A
histogram is partially aggregated before the shuffle and is ranked here in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from watchweir.functions.numbers import floor_div
from watchweir.operators.running import KeyTotal, RunningSum, with_running_by_number


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts that the aggregates below require.

    ``histogram`` must have one row per key and integer ``value_col``. Rows with a null value are
    kept so that other metrics can be aggregated alongside, but do not count towards the ranks.
    """
    counted = histogram.withColumn(
        "_ranked", when(col(value_col).isNotNull(), col(count_col))
    )
    return with_running_by_number(
        counted,
        keys,
        value_col,
        _last_rank=RunningSum("_ranked"),
        _size=KeyTotal("_ranked"),
    )


def nearest_rank(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` per cent of the key's values at or below it."""
    return _value_at_rank(value_col, floor_div(col("_size") * percent + 99, 100))


def median(value_col: str) -> Column:
    """Aggregate to the key's median, averaging the two middle values if the count is even."""
    size = col("_size")
    return (
        _value_at_rank(value_col, floor_div(size + 1, 2))
        + _value_at_rank(value_col, floor_div(size, 2) + 1)
    ) / 2


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.min(when(col("_last_rank") >= rank, col(value_col)))
