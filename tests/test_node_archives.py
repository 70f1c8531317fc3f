"""Tests for the legacy archive maintenance jobs. The truncated and multiline records here are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime
from pathlib import Path

from pyspark.sql.functions import col

from tests.odd_tables import unescaped_texts
from tests.support import (
    assert_same_rows,
    dicts,
    read_stored_rows,
    table,
    collect_tuples,
)
from watchweir.generators.events import generate_row_numbers
from watchweir.generators.records import generate_records
from watchweir.jobs.archive_upkeep import (
    compact_json_archives,
    load_node_archives,
    rebuild_lost_records,
    replay_archives,
    split_by_topic,
)
from watchweir.messages.envelopes import decode_envelopes, parse_records
from watchweir.plans.messages import replay_archives_to_topics
from watchweir.schemas import ARCHIVE_LINE_SCHEMA, LOGS, TOPICS
from watchweir.sources.tables import read_table
from watchweir.sources.topics import FolderTopics


def create_archive_df(spark, **texts_by_format: list[str]):
    rows = [
        {"node_id": 1, "file_format": file_format, "line_no": line_no, "line": line}
        for file_format, texts in texts_by_format.items()
        for line_no, line in enumerate("\n".join(texts).split("\n"), 65_530)
    ]
    return table(spark, ARCHIVE_LINE_SCHEMA, rows)


def make_log_record(
    record_id: int, message: str | None, environment: str = "Pruebas"
) -> dict:
    values = [
        f"{record_id:036d}",
        datetime(2025, 6, 1),
        "INFO",
        "api",
        message,
        "10.0.0.1",
        None,
        200,
        35,
        environment,
    ]
    return dict(zip(LOGS.schema.names, values))


def read_output_lines(folder: Path) -> list[str]:
    return [
        line
        for path in folder.rglob("part-*.txt")
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def test_split_by_topic_archives_or_quarantines_every_line_verbatim(
    spark, odd_dir, folder
):
    result = split_by_topic(read_table(spark, odd_dir, "archive_lines"), folder)
    lines_by_partition = defaultdict(list)
    for row in dicts(result.accepted):
        lines_by_partition[
            f"file_format={row['file_format']}/topic={row['topic']}"
        ].append(row["line"])
    for partition, lines in lines_by_partition.items():
        assert sorted(read_output_lines(Path(folder, "archives", partition))) == sorted(
            lines
        )
    output_lines = read_output_lines(Path(folder, "archives")) + [
        row["line"] for row in dicts(result.quarantined)
    ]
    assert sorted(output_lines) == sorted(
        row["line"] for row in read_stored_rows(odd_dir, "archive_lines")
    )


def test_compaction_is_idempotent(spark, odd_dir, folder):
    first = compact_json_archives(read_table(spark, odd_dir, "archive_lines"), folder)
    assert {"node_id", "line_no"} <= set(
        first.quarantined.columns
    ) and not first.quarantined.isEmpty()
    lines = read_output_lines(Path(folder, "archives"))
    second = compact_json_archives(create_archive_df(spark, json=lines), folder)
    assert (
        sorted(read_output_lines(Path(folder, "archives")))
        == sorted(set(lines))
        == sorted(lines)
    )
    assert second.quarantined.isEmpty()


def test_rebuild_handles_multiline_records_and_unescaped_quotes(
    spark, as_if_large, folder
):
    messages = {
        "said \"yes\" and 'no'": "csv,sql",
        "one\n\n\ttwo\r\nthree": "csv,sql",
        'quote at the break"\nmore': "csv,sql",
        "ends with a break\n": "csv,sql",
        "x');\nundefined": "csv,sql",
        None: "csv,sql",
        "": "csv,sql",
        'holds "," itself': "sql",
        "holds ',' itself": "csv",
    }
    records = [make_log_record(i, message) for i, message in enumerate(messages)] + [
        make_log_record(50, "x", "last\nfield")
    ]
    texts = [unescaped_texts(LOGS, record) for record in records]
    lines = create_archive_df(
        spark,
        csv=[text["csv"] for text in texts] * 2,
        sql=[text["sql"] + "\nundefined" for text in texts],
    )
    rebuilt = rebuild_lost_records(lines, folder)
    expected = [
        (*record.values(), source)
        for record, source in zip(records, [*messages.values(), "csv,sql"])
    ]
    assert_same_rows(rebuilt.tables[LOGS.name], expected)


def test_rebuild_recovers_only_missing_records_and_quarantines_corrupt_lines(
    spark, folder
):
    def encode_log(record_id: int, message: str) -> dict:
        return unescaped_texts(LOGS, make_log_record(record_id, message))

    intact = encode_log(1, "kept\nwhole")
    newer = encode_log(1, "newer")
    corrupt = encode_log(1, "garbled")
    truncated_json = encode_log(2, "torn json")
    truncated_csv = encode_log(3, "torn csv")
    lines = create_archive_df(
        spark,
        json=[intact["json"], truncated_json["json"][:70]],
        csv=[
            "tail of nothing",
            intact["csv"],
            newer["csv"],
            corrupt["csv"],
            truncated_csv["csv"][:70],
            truncated_json["csv"],
        ],
        sql=[intact["sql"], newer["sql"]],
    )
    rebuilt = rebuild_lost_records(lines, folder)
    recovered = rebuilt.tables[LOGS.name].select("mensaje", "recovered_from")
    assert_same_rows(recovered, [("newer", "csv,sql"), ("torn json", "csv")])
    assert_same_rows(
        rebuilt.quarantined.select("unusable", "is_unconfirmed"),
        [
            ("tail of nothing", False),
            (truncated_csv["csv"][:70], False),
            (corrupt["csv"], True),
        ],
    )


def test_rebuild_handles_long_records_and_quarantines_orphan_lines_individually(
    spark, folder
):
    record = make_log_record(1, "line\n" * 10_050)
    encoded = unescaped_texts(LOGS, record)
    orphan_lines = [
        unescaped_texts(LOGS, make_log_record(2, "x"))["csv"][:70],
        *["junk"] * 50,
    ]
    rebuilt = rebuild_lost_records(
        create_archive_df(
            spark,
            csv=[*orphan_lines, encoded["csv"], "undefined"],
            sql=[encoded["sql"]],
        ),
        folder,
    )
    assert_same_rows(rebuilt.tables[LOGS.name], [(*record.values(), "csv,sql")])
    assert_same_rows(
        rebuilt.quarantined.select("unusable"),
        [(line,) for line in [*orphan_lines, "undefined"]],
    )


def test_rebuild_infers_topic_from_csv_value_patterns(spark, folder):
    records = {
        topic.name: dicts(
            generate_records(generate_row_numbers(spark, 20), topic).drop("seq")
        )
        for topic in TOPICS
    }
    lines = [
        unescaped_texts(topic, record)["csv"]
        for topic in TOPICS
        for record in records[topic.name]
    ]
    for name, rebuilt in rebuild_lost_records(
        create_archive_df(spark, csv=lines), folder
    ).tables.items():
        assert_same_rows(
            rebuilt, [(*record.values(), "csv") for record in records[name]]
        )


def test_rebuild_recovers_held_out_json_records_from_stored_archives(
    spark, large_data_dir, folder
):
    lines = read_table(spark, large_data_dir, "archive_lines")
    rebuilt = rebuild_lost_records(lines.filter(col("file_format") != "json"), folder)
    for topic in TOPICS:
        held_out = parse_records(
            lines.filter(col("file_format") == "json"), topic, text="line"
        )
        expected = {
            json.dumps(row, default=str)
            for row in collect_tuples(held_out.dropna(subset=topic.id_field))
        }
        actual = {
            json.dumps(row, default=str)
            for row in collect_tuples(rebuilt.tables[topic.name].drop("recovered_from"))
        }
        assert len(actual & expected) >= 0.97 * max(len(expected), len(actual))


def test_load_preserves_bytes_and_line_numbers_across_file_splits(
    spark, configure, tmp_path
):
    lines = ["\ufefffirst", "", ' "a\r', "undefined", "é" * 300, "\ufeff"] * 20
    contents = {
        "data_node1.csv": "\n".join(lines) + "\n",
        "data_node20.json": "a\n\nopen end",
        "data_node3.sql": "",
    }
    invalid_names = ["_notes.txt", "data_node01.csv", "data_node2.txt"]
    (tmp_path / "files").mkdir()
    for name, text in (contents | dict.fromkeys(invalid_names, "x")).items():
        (tmp_path / "files" / name).write_bytes(text.encode())
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    loaded = load_node_archives(spark, str(tmp_path / "files"), str(tmp_path))
    expected = [(1, "csv", *line) for line in enumerate(lines, 1)]
    expected += [(20, "json", *line) for line in enumerate(["a", "", "open end"], 1)]
    assert_same_rows(read_table(spark, str(tmp_path), "archive_lines"), expected)
    assert_same_rows(loaded.quarantined, [(name,) for name in invalid_names])


def test_replay_preserves_raw_values_and_quarantines_invalid_records(spark, folder):
    valid_line = (
        ' { "id_l\\u006fg" : "a\\"\'b", "n":1.50,"x":null,"y":"null","z":true,"e":""}'
    )
    invalid_lines = [
        '{"id_log":1}',
        '{"n":1,"id_log":"a"}',
        '{"id_log":"a","n":[]}',
        '{"id_log":"a","n":1,"\\u006e":2}',
        "{}",
        "{",
    ]
    topics = FolderTopics(f"{folder}/topics")
    quarantined = replay_archives(
        create_archive_df(
            spark, json=[*invalid_lines, valid_line, valid_line], csv=[valid_line]
        ),
        topics,
        folder,
    )
    assert_same_rows(
        quarantined.select("line_no", "line"), enumerate(invalid_lines, 65_530)
    )
    assert_same_rows(
        decode_envelopes(topics.read(spark)).select(
            "topic", "json_line", "csv_line", "sql_line"
        ),
        [
            (
                "logs-sistema",
                valid_line,
                """"a""'b","1.50","","null","true",""" + '""',
                """INSERT INTO logs_sistema VALUES ('a"''b','1.50',NULL,'null','true','');""",
            )
        ],
    )


def test_replay_matches_python_reference_encoding(spark, tables_dir):
    expected = set()
    topics = {topic.id_field: topic for topic in TOPICS}
    for line in {
        row["line"]
        for row in read_stored_rows(tables_dir, "archive_lines")
        if row["file_format"] == "json"
    }:
        try:
            record, raw_pairs = json.loads(line), json.loads(
                line, parse_int=str, parse_float=str, object_pairs_hook=list
            )
        except ValueError:
            continue
        if (
            not isinstance(record, dict)
            or len(raw_pairs) != len(record)
            or any(isinstance(v, list) for _, v in raw_pairs)
        ):
            continue
        if (
            raw_pairs
            and (topic := topics.get(raw_pairs[0][0]))
            and isinstance(record[topic.id_field], str)
        ):
            values = [
                json.dumps(value) if isinstance(value, bool) else value
                for _, value in raw_pairs
            ]
            csv = ",".join(
                '"' + (value or "").replace('"', '""') + '"' for value in values
            )
            sql = ",".join(
                "NULL" if value is None else "'" + value.replace("'", "''") + "'"
                for value in values
            )
            expected.add(
                (
                    topic.name,
                    values[0],
                    line,
                    csv,
                    f"INSERT INTO {topic.table} VALUES ({sql});",
                )
            )
    assert expected
    assert_same_rows(replay_archives_to_topics(spark, tables_dir), expected)
