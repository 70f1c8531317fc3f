"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from watchweir.analytics import reports
from watchweir.messages.audits import audit_encodings
from watchweir.plans.catalog import discover_queries
from watchweir.sources.tables import read_events, read_table

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("events_by_attack_type", {"tipo_ataque"}),
        ("protocol_stats", {"id", "protocolo", "bytes_transferidos"}),
        ("top_source_ips", {"ip_origen"}),
        ("system_status_counts", {"sistema_destino", "estado"}),
        ("top_payload_words", {"payload"}),
    ],
)
def test_report_prunes_columns_shuffles_once_and_avoids_global_sort(
    spark, data_dir, name, columns
):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert get_scanned_columns(plan) == [columns]
    assert (
        plan.count("Exchange") == 1
        and "partial_count" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_security_report_scans_events_once(spark, data_dir):
    assert get_scanned_columns(
        get_physical_plan(reports.security_report(read_events(spark, data_dir)))
    ) == [set(reports.REPORT_COLUMNS)]


@pytest.mark.parametrize(
    "name",
    [
        "payload_words",
        "sale_totals",
        "sensor_units_and_ranges",
        "sales_to_csv_lines",
        "logs_to_insert_statements",
        "transactions_to_envelopes",
        "decode_envelopes",
    ],
)
def test_conversions_avoid_shuffles_and_python_udfs(spark, data_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("port_scan_detection", "LessThanOrEqual(puerto_destino,65535)"),
        ("top_products_by_category", "EqualTo(estatus,Completada)"),
        ("account_daily_flows", "EqualTo(aprobada,true)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](spark, data_dir))


def test_cube_aggregates_exploded_rows_before_shuffle(spark, data_dir):
    plan_after_explode = get_physical_plan(
        QUERIES["security_event_cube"](spark, data_dir)
    ).split("Generate explode")[0]
    [shuffle] = re.findall("Exchange .*", plan_after_explode)
    assert "ip_origen" not in shuffle


def test_cube_does_not_group_exploded_rows_by_source_ip(spark, data_dir):
    plan_after_explode = get_physical_plan(
        QUERIES["security_event_cube"](spark, data_dir)
    ).split("Generate explode")[0]
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan_after_explode)
    assert grouping_keys and not any("ip_origen" in keys for keys in grouping_keys)
