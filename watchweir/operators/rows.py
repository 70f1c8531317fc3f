"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def deduplicate_by_id(
    rows: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    """Return one row per id, assuming that rows with the same id are exact duplicates.

    Only the id and ``columns`` are shuffled, and each partition is deduplicated before the shuffle.
    """
    return rows.select(id_column, *columns).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, and evaluate them only once per row.

    After ``withColumns``, Spark inlines the expression into every downstream filter on the column. A
    generator acts as an optimization barrier, so the columns are produced by one that yields a single row.
    """
    return rows.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
