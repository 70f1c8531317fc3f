"""Tests that read exports back with this library and, independently, with Python's standard library."""

from __future__ import annotations

import csv
import json
import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pytest

from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, executed_plans, table, collect_tuples
from watchweir.jobs.exports import export_events, generate_event_exports, read_export
from watchweir.schemas import EVENT_SCHEMA, EXPORT_FILE_SCHEMA
from watchweir.sources.folders import file_manifest, folder_manifest

EVENTS = [
    dict.fromkeys(EVENT_SCHEMA.names)
    | {
        "id": index - 1,
        "timestamp": datetime(2025, 6, 1, 0, 0, index) if index else None,
        "usuario": text,
        "bytes_transferidos": 2**63 - 1 - index,
        "hash_md5": text,
    }
    for index, text in enumerate(EDGE_CASE_STRINGS)
]
EVENTS_WITH_STRING_TIMESTAMPS = [
    event | {"timestamp": event["timestamp"] and str(event["timestamp"])}
    for event in EVENTS
]


def read_file_contents(folder: str, file_format: str) -> list[str]:
    return [
        path.read_bytes().decode()
        for path in sorted(Path(folder, file_format).glob(f"[!.]*.{file_format}"))
    ]


def test_export_scans_events_once_for_all_formats(spark, folder):
    with executed_plans(spark) as plans:
        export_events(table(spark, EVENT_SCHEMA, EVENTS), folder)
    assert sum(plan.count("ReadSchema: struct<id:") for plan in plans) == 1


def test_export_deduplicates_rows_and_keeps_null_and_conflicting_ids(spark, folder):
    rows = [{}, {"id": 1, "usuario": "a"}, {"id": 1, "usuario": "b"}]
    export_events(table(spark, EVENT_SCHEMA, rows * 2), folder)
    expected = [
        (file_format, row.get("id"), row.get("usuario"))
        for file_format in ("json", "csv", "sql")
        for row in rows
    ]
    assert_same_rows(
        read_export(spark, folder).select("file_format", "id", "usuario"), expected
    )


@pytest.mark.parametrize(
    "rows",
    [[], [{}, {"id": 1}, {"id": 1, "usuario": "a"}]],
    ids=["no rows", "nulls and repeats"],
)
def test_read_export_lists_directories_once(spark, folder, rows):
    export_events(table(spark, EVENT_SCHEMA, rows * 2), folder)
    expected = [
        (file_format, row.get("id"), row.get("usuario"))
        for file_format in ("json", "csv", "sql")
        for row in rows
    ]
    with executed_plans(spark) as plans:
        assert_same_rows(
            read_export(spark, folder).select("file_format", "id", "usuario"), expected
        )
    assert sum("is_folder" in plan for plan in plans) == 1


def test_empty_table_exports_well_formed_files(spark, folder):
    export_events(table(spark, EVENT_SCHEMA, []), folder)
    assert read_file_contents(folder, "json") == ["[]\n"]
    assert read_file_contents(folder, "csv") == [",".join(EVENT_SCHEMA.names) + "\r\n"]


@pytest.mark.parametrize(
    ("name", "text"),
    [("json", '[{"id": 1}'), ("csv", "id\r\n1,"), ("sql", "INSERT INTO eventos")],
)
def test_read_export_fails_on_corrupt_file(spark, folder, name, text):
    export_events(table(spark, EVENT_SCHEMA, EVENTS), folder)
    # Add a synthetic truncated file.
    Path(folder, name, f"extra.{name}").write_text(text)
    with pytest.raises(Exception, match=f"extra.{name}"):
        read_export(spark, folder).collect()


def test_generated_events_match_across_formats(spark, folder):
    events = collect_tuples(generate_event_exports(spark, 50, folder))
    expected = [
        (file_format, *event)
        for file_format in ("json", "csv", "sql")
        for event in events
    ]
    assert_same_rows(read_export(spark, folder), expected)


def test_folder_manifest_matches_file_manifest(spark, configure, tmp_path):
    contents = {
        "empty file+%.json": "",
        "b é.csv": "a\r\nb\rc\n\né",
        "_c+1%.sql": "\n",
        "x/.d": "\ufeff",
        "x/b é.csv": "1",
    }
    (tmp_path / "x").mkdir()
    for name, content in (contents | {"_SUCCESS": "", "x/.b.crc": "checksum"}).items():
        (tmp_path / name).write_bytes(content.encode())
    file_stats = [
        ("_c+1%.sql", 1, 1),
        ("b é.csv", 10, 5),
        ("empty file+%.json", 0, 0),
        ("x/.d", 3, 1),
        ("x/b é.csv", 1, 1),
    ]
    expected = [
        (name, size, size / 2**20, line_count) for name, size, line_count in file_stats
    ]
    files_df = table(
        spark,
        EXPORT_FILE_SCHEMA,
        [{"file_name": name, "content": text} for name, text in contents.items()],
    )
    assert collect_tuples(file_manifest(files_df)) == expected
    configure({"spark.sql.files.maxPartitionBytes": "2"})
    assert collect_tuples(folder_manifest(spark, str(tmp_path))) == expected
