"""Check that each named query returns the same rows as its reference SQL, where one is defined."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, append_parquet_file, collect_tuples
from watchweir.plans.catalog import discover_queries, get_query_sql
from watchweir.schemas import TABLE_SCHEMAS

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("empty"))
    for name in TABLE_SCHEMAS:
        append_parquet_file(path, name, [])
    return path


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_stored_tables(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_query_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_many_partitions_and_non_utc_zone(
    spark, configure, as_if_large, odd_dir, name
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    result = QUERIES[name](spark, odd_dir)
    assert_matches_sql(result, odd_dir, get_query_sql(QUERIES[name]))
    assert not result.isEmpty()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    empty_report = [("total", 1, None, None, 0, None, None, None)]
    expected = {
        "event_count": [(0,)],
        "stream_running_counts": [("all", 0)],
        "security_report": empty_report,
        "security_report_from_files": empty_report,
    }
    assert collect_tuples(QUERIES[name](spark, empty_dir)) == expected.get(name, [])
