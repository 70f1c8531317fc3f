"""Joins that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from watchweir.operators.rows import union_all
from watchweir.operators.running import LastValue, with_running


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution splits
    a skewed key of ``rows`` across several tasks. It can only do so when both sides are shuffled for the
    join itself, which the null-safe condition ensures even if ``lookup`` was just grouped by ``keys``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def shuffle_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` as a sort-merge join, for lookup tables that grow with the input.

    A broadcast passes through the driver, and an iterative job would send its state there at every step.
    """
    return lookup_join(rows, lookup.hint("merge"), keys, how)


def as_of_join(
    rows: DataFrame, history: DataFrame, key: str, time_col: str, tolerance: int
) -> DataFrame:
    """Add a ``match`` struct to each row with the latest ``history`` row for its key at or before its time.

    ``time_col`` is an integer column on both sides, and a match may be up to ``tolerance`` older than
    the row. Ties on time go to the history row whose remaining columns sort highest. ``match`` is null
    for unmatched rows and rows with a null key or time. To avoid generating candidate pairs, both
    sides are unioned and sorted, and the latest history row is forward-filled.
    """
    value_cols = [name for name in history.columns if name not in (key, time_col)]
    candidates = history.dropna(subset=[key, time_col]).distinct()
    timeline = union_all(
        [
            candidates.select(
                key,
                time_col,
                lit(False).alias("_asks"),
                struct(time_col, *value_cols).alias("_candidate"),
            ),
            rows.withColumns({"_asks": lit(True), "_tie": xxhash64(*rows.columns)}),
        ]
    )
    filled = with_running(
        timeline,
        [key],
        [time_col, "_asks", "_candidate", "_tie"],
        match=LastValue("_candidate"),
    )
    within_tolerance = col(time_col) - col("match")[time_col] <= tolerance
    return filled.filter("_asks").select(
        *rows.columns, when(within_tolerance, col("match")).alias("match")
    )
