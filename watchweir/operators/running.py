"""Running aggregates per key that tolerate key skew.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. Here the rows are split into
*slices* of consecutive rows. The window is evaluated within each slice, and one partial aggregate
per slice provides the *carry* values for the other slices of the same key.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from watchweir.workspace import materialize

_BLOCK_BITS = 16


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A running aggregate of ``column`` that can be merged across consecutive slices."""

    column: str

    @abstractmethod
    def inside(self, window: WindowSpec) -> Column:
        """Return each row's local value, computed from its own slice only."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of one slice, whose rows are ordered by ``sort_key``."""

    @abstractmethod
    def carried(self, partial: Column, window: WindowSpec) -> Column:
        """Return a slice's carry value, computed from the partial aggregates of its key's slices."""

    @abstractmethod
    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the local and carry values into the final result; ``carry`` may be null."""


class RunningSum(RunningAggregate):
    """The sum up to and including each row; nulls count as 0."""

    def inside(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(_cumulative_window(window, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.column)

    def carried(self, partial: Column, window: WindowSpec) -> Column:
        return F.sum(partial).over(_cumulative_window(window, -1))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, lit(0)) + coalesce(carry, lit(0))


class KeyTotal(RunningSum):
    """The sum over all rows of the key; nulls count as 0."""

    def inside(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(
            _cumulative_window(window, Window.unboundedFollowing)
        )

    def carried(self, partial: Column, window: WindowSpec) -> Column:
        return F.sum(partial).over(
            _cumulative_window(window, Window.unboundedFollowing)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(carry, local, lit(0))


class LastValue(RunningAggregate):
    """The last non-null value at or before each row."""

    def inside(self, window: WindowSpec) -> Column:
        return last(self.column, ignorenulls=True).over(_cumulative_window(window, 0))

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.column, when(col(self.column).isNotNull(), sort_key))

    def carried(self, partial: Column, window: WindowSpec) -> Column:
        return last(partial, ignorenulls=True).over(_cumulative_window(window, -1))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)


class PreviousValue(LastValue):
    """The last non-null value before each row."""

    def inside(self, window: WindowSpec) -> Column:
        return last(self.column, ignorenulls=True).over(_cumulative_window(window, -1))


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **values: RunningAggregate,
) -> DataFrame:
    """Add the running aggregates ``values`` per key, ordered by ``order``, for any data distribution.

    The slices are range partitions over key and order, so they stay balanced even if a key's rows
    share a single timestamp. Range boundaries are sampled, so the rows are materialized once to
    keep them stable. ``order`` should be unique within a key.
    """
    sliced = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # Each partition boundary splits at most one key, so this averages fewer than two rows per partition.
    carries = _compute_carry_values(sliced, keys, order, values).filter("_is_cut")
    repartitioned = sliced.repartitionById(max(len(sliced.inputFiles()), 1), "_slice")
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return _apply_carry_values(repartitioned, broadcast(carries), keys, window, values)


def with_running_by_number(
    rows: DataFrame, keys: Sequence[str], number: str, **values: RunningAggregate
) -> DataFrame:
    """Like :func:`with_running`, but ordered by an integer that is unique per key, such as an offset or line number.

    Each slice is a fixed range of 65,536 integers, so no sampling or materialization is needed.
    """
    sliced = rows.withColumn(
        "_slice", shiftright(col(number).cast("long"), _BLOCK_BITS)
    )
    # Partition the window by the join key so that the window and the join share one shuffle.
    window = Window.partitionBy("_group").orderBy(number)
    return _apply_carry_values(
        sliced,
        _compute_carry_values(sliced, keys, [number], values),
        keys,
        window,
        values,
    )


def _cumulative_window(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _compute_carry_values(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, RunningAggregate],
) -> DataFrame:
    """Return one row per key and slice (``_group``) with the carry values from the key's other slices."""
    sort_key = struct(*order)
    partials = sliced.groupBy(*keys, "_slice").agg(
        *[agg.summary(sort_key).alias(name) for name, agg in values.items()]
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    return partials.select(
        struct(*keys, "_slice").alias("_group"),
        (
            count("*").over(_cumulative_window(window, Window.unboundedFollowing)) > 1
        ).alias("_is_cut"),
        *[
            agg.carried(col(name), window).alias(f"_carried_{name}")
            for name, agg in values.items()
        ],
    )


def _apply_carry_values(
    sliced: DataFrame,
    carries: DataFrame,
    keys: Sequence[str],
    window: WindowSpec,
    values: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute each row's local values and combine them with its slice's carry values."""
    # Wrapping the join key in a struct makes null keys compare as equal.
    local_values = sliced.withColumn("_group", struct(*keys, "_slice")).withColumns(
        {name: agg.inside(window) for name, agg in values.items()}
    )
    return local_values.join(carries, "_group", "left").select(
        *sliced.drop("_slice").columns,
        *[
            agg.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in values.items()
        ],
    )
