"""Top-k selections in which each task keeps only its local top k rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_k(
    rows: DataFrame, metric: str, tiebreakers: Sequence[str], k: int | None
) -> DataFrame:
    """Return the top ``k`` rows by ``metric`` (all for ``None``), ordering ties by ``tiebreakers``, nulls first."""
    ranked = rows.orderBy(desc(metric), *tiebreakers)
    return ranked if k is None else ranked.limit(k)


def most_frequent(rows: DataFrame, keys: Sequence[str], k: int | None) -> DataFrame:
    """Return the ``k`` most frequent values of ``keys`` with their exact ``count``."""
    return top_k(rows.groupBy(*keys).count(), "count", keys, k)


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    metric: str,
    tiebreakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``metric``, numbered from 1 in ``position``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``k`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(desc(metric), *tiebreakers)
    return rows.withColumn("position", row_number().over(window)).filter(
        col("position") <= k
    )
