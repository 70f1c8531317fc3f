from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    dicts,
    get_physical_plan,
    read_stored_rows,
    collect_tuples,
)
from watchweir.llm import queries
from watchweir.llm.sharding import (
    TABLE_SLOTS,
    _iter_slot_preferences,
    assign_shards,
    build_lookup_table,
    write_shards,
)


def test_lookup_table_is_filled_round_robin_in_preference_order():
    preferences = {
        shard: list(_iter_slot_preferences(shard, 13)) for shard in (2, 5, 9)
    }
    assert all(
        sorted(permutation) == list(range(13)) for permutation in preferences.values()
    )
    slot_to_shard = {}
    for shard in ([2, 5, 9] * 5)[:13]:
        slot_to_shard[
            [slot for slot in preferences[shard] if slot not in slot_to_shard][0]
        ] = shard
    assert build_lookup_table([9, 2, 5], 13) == [
        slot_to_shard[slot] for slot in range(13)
    ]


@pytest.mark.parametrize("shards", [1, 7, 256])
def test_slot_counts_per_shard_differ_by_at_most_one(shards):
    slot_counts = Counter(build_lookup_table(range(shards)))
    assert (
        len(slot_counts) == shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after))
        < 0.01 * TABLE_SLOTS
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_or_oversized_lookup_tables(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_sharding_matches_lookup_table_without_shuffle_or_python_udfs(spark, data_dir):
    sharded_df = queries.shard_documents(spark, data_dir)
    slot_to_shard = build_lookup_table(range(queries.SHARDS))
    assert "BroadcastHashJoin" in get_physical_plan(sharded_df) and not re.search(
        "hashpartitioning|Python|Arrow|RDD", get_physical_plan(sharded_df)
    )
    assert all(row["shard"] == slot_to_shard[row["slot"]] for row in dicts(sharded_df))
    assert_same_rows(
        sharded_df.drop("slot", "shard"),
        [tuple(row.values()) for row in read_stored_rows(data_dir, "documents")],
    )


def test_assigns_all_edge_case_rows_and_colocates_equal_keys(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "b")] * 2
    sharded_df = assign_shards(
        with_conflicting_columns(create_documents_df(spark, rows), "SLOT", "Shard"),
        [3, 40],
        slots=11,
    )
    assert_columns_preserved(sharded_df)
    actual = collect_tuples(sharded_df.select("doc_id", "shard"))
    assert (
        len(actual) == len(rows)
        and len(set(actual)) == len(EDGE_CASE_TEXTS) + 1
        and {row[1] for row in actual} == {3, 40}
    )
    assert assign_shards(create_documents_df(spark, []), 4).isEmpty()


def test_shards_round_trip_through_parquet(spark, folder):
    sharded_df = assign_shards(
        create_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(100)]),
        4,
        key=["text"],
    )
    write_shards(sharded_df, f"{folder}/shards")
    for shard in range(4):
        expected = collect_tuples(
            sharded_df.filter(sharded_df["shard"] == shard).drop("shard")
        )
        assert_same_rows(spark.read.parquet(f"{folder}/shards/shard={shard}"), expected)
