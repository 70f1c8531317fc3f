"""Test loading export files. The malformed files in this module are synthetic test data."""

from __future__ import annotations

import csv
import io
import json
import logging
import re
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    read_stored_rows,
    table,
    collect_tuples,
)
from watchweir.jobs.event_store import EventStore
from watchweir.jobs.exports import export_events
from watchweir.plans import files
from watchweir.schemas import EVENT_SCHEMA, EXPORT_FILE_SCHEMA, TIMESTAMP_NTZ, LONG
from watchweir.sources.folders import list_folder

CSV_HEADER = ",".join(EVENT_SCHEMA.names)
INSERT_PREFIX = "INSERT INTO eventos_seguridad VALUES ("


def create_export_files_df(spark, contents: dict[str, str]):
    modified_at = datetime(2025, 6, 1)
    rows = [
        {"file_name": name, "modified_at": modified_at, "content": text}
        for name, text in contents.items()
    ]
    return table(spark, EXPORT_FILE_SCHEMA, rows)


def parse_event_values(raw_values: list[str | None]) -> list:
    """Cast raw strings to the event schema's types, returning None for invalid values."""

    def try_cast(text, data_type):
        if text is not None and data_type == LONG:
            return (
                int(text)
                if re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
                else None
            )
        if text is not None and data_type == TIMESTAMP_NTZ:
            try:
                return (
                    datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
                    if len(text) == 19
                    else None
                )
            except ValueError:
                return None
        return text

    return [
        try_cast(text, field.dataType)
        for text, field in zip(raw_values, EVENT_SCHEMA, strict=True)
    ]


def test_load_csv_exports_matches_python_csv_reader(spark, large_data_dir):
    expected = []
    for file in read_stored_rows(large_data_dir, "export_files"):
        if file["file_name"].endswith(".csv"):
            records = []
            try:
                records.extend(
                    csv.reader(io.StringIO(file["content"], newline=""), strict=True)
                )
            except csv.Error as error:
                assert "unexpected end of data" in str(error)
            valid_records = [
                record for record in records[1:] if len(record) == len(EVENT_SCHEMA)
            ]
            expected += [
                (
                    file["file_name"],
                    *parse_event_values([text or None for text in record]),
                )
                for record in valid_records
            ]
    assert_same_rows(files.load_csv_exports(spark, large_data_dir), expected)


def test_load_sql_dumps_matches_reference_parser(spark, large_data_dir):
    insert_pattern = re.compile(
        re.escape(INSERT_PREFIX)
        + ", ".join(["(NULL|-?[0-9]+|'[^']*')"] * len(EVENT_SCHEMA))
        + r"\);"
    )
    expected = []
    for file in read_stored_rows(large_data_dir, "export_files"):
        for line in (
            file["content"].replace("\\'", "\uffff").split("\n")
            if file["file_name"].endswith(".sql")
            else ()
        ):
            if match := insert_pattern.fullmatch(line):
                raw_values = [
                    (
                        token
                        if field.dataType == LONG
                        else (
                            token[1:-1].replace("\uffff", "'")
                            if token[0] == "'"
                            else None
                        )
                    )
                    for token, field in zip(match.groups(), EVENT_SCHEMA)
                ]
                expected.append((file["file_name"], *parse_event_values(raw_values)))
    assert_same_rows(files.load_sql_dumps(spark, large_data_dir), expected)


def test_detects_conflicts_across_formats(spark, folder):
    contents = {
        "a.json": '[{"id": 1, "hash_md5": "x"}, {"id": 2, "usuario": ""}, {"id": 3}, {"id": 3, "estado": "new"}, {}]',
        "b.csv": "\n".join(
            [
                CSV_HEADER,
                "1" + "," * 13 + "x",
                "2" + "," * 13,
                "," * 13 + "no id",
                "2,refused",
            ]
        ),
        "c.sql": f"{INSERT_PREFIX}1, '2025-06-01 00:00:00', {'NULL, ' * 11}'y');",
    }
    append_parquet_file(
        folder,
        "export_files",
        [{"file_name": name, "content": text} for name, text in contents.items()],
    )
    assert_same_rows(
        files.conflicting_export_events(spark, folder),
        [
            (1, 2, 3, "timestamp,hash_md5", "a.json", "c.sql"),
            (3, 2, 2, "estado", "a.json", "a.json"),
        ],
    )


def test_conflicts_in_stored_exports_match_reference(spark, data_dir):
    records_by_id = defaultdict(list)
    for loader in (
        files.load_json_exports,
        files.load_csv_exports,
        files.load_sql_dumps,
    ):
        for file_name, event_id, *values in collect_tuples(loader(spark, data_dir)):
            records_by_id[event_id].append(
                (file_name, tuple(None if value == "" else value for value in values))
            )
    expected = []
    for event_id, records in records_by_id.items():
        file_names, versions = zip(*records)
        if event_id is not None and len(set(versions)) > 1:
            diff_columns = [
                column
                for column, values in zip(EVENT_SCHEMA.names[1:], zip(*versions))
                if len(set(values)) > 1
            ]
            expected.append(
                (
                    event_id,
                    len(set(versions)),
                    len(versions),
                    ",".join(diff_columns),
                    min(file_names),
                    max(file_names),
                )
            )
    assert expected
    assert_same_rows(files.conflicting_export_events(spark, data_dir), expected)


class TestMerge:
    STORED = [
        {"id": 1, "estado": "old", "usuario": "ana"},
        {"id": 2, "estado": "same"},
        {"id": 3},
        {"id": 3},
    ]
    DELIVERY = {
        "a.json": '[{"id": 1, "estado": "loses"}, {"id": 2, "estado": "same"}, {"estado": "no id"}]',
        "b.json": '[{"id": 1, "estado": "loses too"}, {"id": 1, "estado": "wins"}, {"id": 4}]',
        "c.json": '[{"id": 1',
    }
    MERGED = [(1, "wins", None), (2, "same", None), (3, None, None), (4, None, None)]

    def test_merge_is_idempotent(self, spark, folder):
        store = EventStore(spark, folder).seed(table(spark, EVENT_SCHEMA, self.STORED))
        first_result = store.merge(create_export_files_df(spark, self.DELIVERY))
        expected_actions = [
            (1, "updated"),
            (2, "unchanged"),
            (3, "unchanged"),
            (4, "inserted"),
        ]
        assert_same_rows(first_result.accepted.select("id", "action"), expected_actions)
        assert_same_rows(
            first_result.quarantined.select("file_name", "estado"),
            [("a.json", "no id"), ("c.json", None)],
        )

        reopened_store = EventStore(spark, folder).seed(
            table(spark, EVENT_SCHEMA, self.STORED)
        )
        second_result = reopened_store.merge(
            create_export_files_df(spark, self.DELIVERY)
        )
        assert collect_tuples(second_result.accepted.select("action").distinct()) == [
            ("unchanged",)
        ]
        assert_same_rows(store.read().select("id", "estado", "usuario"), self.MERGED)

    def test_uncommitted_merge_is_not_visible_and_can_be_retried(self, spark, folder):
        store = EventStore(spark, folder).seed(table(spark, EVENT_SCHEMA, self.STORED))
        uncommitted_dir = Path(folder, "events", "changes", "version=1")
        uncommitted_dir.mkdir()
        (uncommitted_dir / "part-0.parquet").write_bytes(b"half a file")
        assert store.read().count() == 3
        store.merge(create_export_files_df(spark, self.DELIVERY))
        assert_same_rows(store.read().select("id", "estado", "usuario"), self.MERGED)

    def test_keeps_last_record_per_id_across_file_splits(
        self, spark, configure, tmp_path
    ):
        (tmp_path / "exports").mkdir()
        records = [{"id": i % 2, "bytes_transferidos": i} for i in range(500)]
        (tmp_path / "exports/large.json").write_text(json.dumps(records, indent=4))
        configure({"spark.sql.files.maxPartitionBytes": "1k"})
        result = EventStore(spark, str(tmp_path / "store")).merge(
            list_folder(spark, str(tmp_path / "exports"))
        )
        assert_same_rows(
            result.accepted.select("id", "bytes_transferidos"), [(0, 498), (1, 499)]
        )
