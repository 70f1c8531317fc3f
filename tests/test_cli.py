"""End-to-end tests that chain jobs through the CLI."""

from __future__ import annotations

import logging
import re

import pytest

from tests.support import read_stored_rows
from watchweir.cli import main
from watchweir.streaming.archive import TopicArchive
from watchweir.streaming.record_metrics import SensorStates
from watchweir.streaming.security_totals import SecurityTotals


@pytest.fixture
def run(spark, capsys, caplog):
    caplog.set_level(logging.INFO, "watchweir")

    def run_command(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out

    return run_command


def test_generate_events_then_list_report_load_and_stream(spark, run, folder):
    run(
        f"generate-events --rows 300 --seed 1 --as-of 2025-01-01 --output {folder}/exports"
    )
    assert "create-table.sql" in run(f"manifest --exports {folder}/exports")
    report_output = run(f"report --exports {folder}/exports --output {folder}/report")
    assert re.search(r"(?s)^total\n.*\|300 *\|.*attack_words", report_output)
    load_output = run(
        f"load sql --dialect standard --exports {folder}/exports --output {folder}/loaded"
    )
    assert load_output.startswith("300 events loaded, 0 files")
    load_output = run(
        f"load all --dialect standard --exports {folder}/exports --output {folder}/loaded"
    )
    assert load_output.startswith("900 events")
    run(f"follow-exports --exports {folder}/exports --output {folder}/totals")
    assert (
        SecurityTotals(spark, f"{folder}/totals")
        .read()
        .groupBy()
        .sum("event_count")
        .first()[0]
        == 3 * 300
    )


def test_merging_export_of_stored_events_is_a_noop(run, data_dir, folder):
    run(f"export --data {data_dir} --output {folder}/exports")
    merge_output = run(
        f"merge --data {data_dir} --exports {folder}/exports --output {folder}/store"
    )
    assert (
        "unchanged" in merge_output
        and "updated" not in merge_output
        and "inserted" not in merge_output
    )


def test_produce_then_consume(spark, run, odd_dir, folder, caplog):
    transport_args = f"--messages {folder}/topics"
    run(f"generate-messages --rows 40 --topics ventas {transport_args}")
    run(f"consume counts {transport_args} --output {folder}/counts")
    assert "{'all': 40, 'ventas': 40}" in caplog.text
    run(f"publish --data {odd_dir} {transport_args}")
    run(f"consume archive {transport_args} --output {folder}/archive")
    run(
        f"publish-and-archive --data {odd_dir} {transport_args} --output {folder}/archive"
    )
    archived_counts = TopicArchive(spark, f"{folder}/archive").archived_counts()
    assert archived_counts["ventas"] == 40 + 2 * len(
        read_stored_rows(odd_dir, "ventas")
    )


def test_jobs_and_queries_on_stored_tables(spark, run, odd_dir, folder):
    assert "lines quarantined" in run(
        f"tidy-archives compact --data {odd_dir} --output {folder}/compacted"
    )
    run(f"follow-tables sensors --data {odd_dir} --output {folder}/sensors")
    assert SensorStates(spark, f"{folder}/sensors").read().count() == 2
    assert "Brute Force" in run(f"query events_by_attack_type --data {odd_dir}")
    run(f"query sale_totals --data {odd_dir} --save {folder}/saved")
    assert spark.read.parquet(f"{folder}/saved").count() == len(
        read_stored_rows(odd_dir, "ventas")
    )


def test_load_and_replay_node_archives(run, tmp_path):
    (tmp_path / "nodes").mkdir()
    (tmp_path / "nodes/data_node1.json").write_text('{"id_log":"a"}\nundefined\n')
    assert run(
        f"load-archives --archives {tmp_path}/nodes --output {tmp_path}/tables"
    ).startswith("2 lines loaded")
    replay_command = f"replay-archives --data {tmp_path}/tables --messages {tmp_path}/topics --output {tmp_path}/replay"
    assert run(replay_command).startswith("1 lines quarantined")
