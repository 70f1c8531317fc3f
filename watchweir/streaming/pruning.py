"""Helpers for pruning stored history to the days that a micro-batch can affect."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from watchweir.functions.numbers import floor_div
from watchweir.functions.times import DAY


def epoch_day(time_col: str) -> Column:
    """Convert a column of epoch microseconds to days since the Unix epoch."""
    return floor_div(col(time_col), DAY)


def collect_shifted_days(
    batch_df: DataFrame, time_col: str, day_offsets: Iterable[int]
) -> set[int]:
    """Collect the batch's epoch days, shifted by each offset. The result is bounded by date range, not row count."""
    days = (
        batch_df.select(epoch_day(time_col)).distinct().toArrow().column(0).to_pylist()
    )
    return {day + offset for offset in day_offsets for day in days}
