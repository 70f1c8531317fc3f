"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from watchweir.schemas import TABLE_SCHEMAS


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts; missing columns are null and naive datetimes are treated as UTC."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def append_parquet_file(data_dir: str, table_name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a stored table."""
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )
    pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a stored table as dicts without using Spark."""
    return _arrow_to_dicts(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def read_deduplicated_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a stored table and deduplicate it by its first column."""
    return list(
        {
            next(iter(row.values())): row
            for row in read_stored_rows(data_dir, table_name)
        }.values()
    )


def dicts(result: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    return _arrow_to_dicts(result.toArrow())


def collect_tuples(result: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with the same conversions as :func:`dicts`."""
    return [tuple(row.values()) for row in dicts(result)]


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain()
    return output.getvalue()


def get_executed_plan(result: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    result.collect()
    return get_physical_plan(result).split("+- == Initial Plan ==")[0]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every action in the ``with`` block; the yielded list is populated on exit."""

    def get_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    previous_executions, plans = get_executions(), []
    yield plans
    plans.extend(
        execution.physicalPlanDescription()
        for execution_id, execution in get_executions().items()
        if execution_id not in previous_executions
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the stored tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, [tuple(row.values()) for row in _arrow_to_dicts(expected)])


def assert_same_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates; doubles are compared with a tolerance."""
    actual_rows = sorted(collect_tuples(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"found {row!r}, expected {other!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _arrow_to_dicts(arrow_table: pa.Table) -> list[dict]:
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other and type(value) is type(other)
