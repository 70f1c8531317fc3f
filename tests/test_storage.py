"""Tests for versioned tables and the shared scratch directory."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, table
from watchweir.schemas import BOOLEAN, LONG, STRING, extend_schema, build_schema
from watchweir.sources.versioned import AppendTable, KeyedTable
from watchweir.workspace import (
    IterationState,
    materialize,
    scratch_scope,
    shared_folder,
)

SCHEMA = build_schema(key=STRING, value=LONG)


def get_input_dir(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, folder):
    rng, states = random.Random(7), [{}]
    keyed_table = KeyedTable(spark, folder, SCHEMA, ["key"], snapshot_every=3)
    for version in range(8):
        changes = [
            {
                "key": key,
                "value": rng.choice([None, version]),
                "_deleted": rng.random() < 0.3,
            }
            for key in rng.sample([None, "", "a", "b", "c"], 3)
        ]
        keyed_table.upsert(
            table(spark, extend_schema(SCHEMA, _deleted=BOOLEAN), changes), version
        )
        unchanged = {
            key: value
            for key, value in states[-1].items()
            if key not in [change["key"] for change in changes]
        }
        states.append(
            unchanged
            | {
                change["key"]: change["value"]
                for change in changes
                if not change["_deleted"]
            }
        )
        assert_same_rows(keyed_table.read(before=version), states[-2].items())
    assert_same_rows(keyed_table.read(), states[-1].items())
    assert sorted(path.name for path in Path(folder, "changes").iterdir()) == [
        f"version={n}" for n in range(2, 8)
    ]
    assert [path for path in keyed_table.obsolete_folders() if "/changes/" in path] == [
        f"{folder}/changes/version={version}" for version in range(2, 5)
    ]


def test_upsert_touches_only_affected_partition_and_preserves_snapshots_from_other_runs(
    spark, folder
):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, folder, SCHEMA, ["key"], snapshot_every=1, parts=8)

    open_table().seed(
        table(spark, SCHEMA, [{"key": str(i), "value": 0} for i in range(100)]), 0
    )
    keyed_table = open_table()
    for version in (1, 2, 3):
        change = table(spark, SCHEMA, [{"key": "7", "value": version}])
        assert (
            len(keyed_table.read(version, keyed_table.parts_of(change)).inputFiles())
            == 1
        )
        keyed_table.upsert(change, version)
    assert [
        len(list(Path(folder).glob(f"snapshots/version={version}/_part=*")))
        for version in range(4)
    ] == [8, 0, 1, 1]
    assert_same_rows(keyed_table.read(), [(str(i), 3 * (i == 7)) for i in range(100)])


def test_next_version_follows_last_consecutive_commit(spark, tmp_path):
    for version in range(10):
        assert AppendTable(spark, str(tmp_path), SCHEMA).next_version(0) == version
        (tmp_path / f"version={version}").mkdir()
        (tmp_path / f"version={version}/_SUCCESS").touch()


def test_keyed_table_rejects_out_of_order_versions(spark, folder):
    keyed_table = KeyedTable(spark, folder, SCHEMA, ["key"])
    df = table(spark, SCHEMA, [{"key": "a"}])
    for version in (0, 0, 1, 1):
        keyed_table.upsert(df, version)
    for version in (0, 3):
        with pytest.raises(ValueError, match="does not follow version 1"):
            keyed_table.upsert(df, version)


def test_materialized_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = get_input_dir(materialize(spark.range(3)))
    with scratch_scope():
        inner_dir = get_input_dir(materialize(spark.range(3)))
        assert inner_dir.exists() and inner_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_dir.exists() and not inner_dir.exists()


def test_iteration_state_retains_only_latest_checkpoint(spark):
    state = IterationState()
    first = state.save(spark.range(3))
    second = state.save(first.selectExpr("id + 1 AS id"))
    assert not get_input_dir(first).exists()
    assert_same_rows(second, [(1,), (2,), (3,)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
