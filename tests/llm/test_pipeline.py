from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_jaccard import brute_force_jaccard_clusters
from tests.llm.test_mixing import reference_targets, count_words
from tests.support import assert_same_rows, dicts, read_stored_rows


def run_pipeline_stages(spark, docs, data_dir: str, output_dir: str) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1] if results else docs, data_dir).write.parquet(
            f"{output_dir}/{name}"
        )
        results.append(spark.read.parquet(f"{output_dir}/{name}"))
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    return results


def test_each_stage_processes_previous_stage_output(spark, small_data_dir, folder):
    docs = spark.read.parquet(f"{small_data_dir}/documents.parquet")
    quality_filtered, deduplicated, decontaminated, mixed, sharded = map(
        dicts, run_pipeline_stages(spark, docs, small_data_dir, folder)
    )

    def get_sorted_ids(rows: list[dict]) -> list[int]:
        return sorted(row["doc_id"] for row in rows)

    labels = read_stored_rows(small_data_dir, "labels")
    assert sum(
        (row["doc_id"] in get_sorted_ids(quality_filtered)) == row["quality"]
        for row in labels
    ) >= 0.93 * len(labels)
    clusters = brute_force_jaccard_clusters(
        {row["doc_id"]: row["text"] for row in quality_filtered}, 5, 0.8
    )
    assert get_sorted_ids(deduplicated) == sorted(
        {cluster_id for _, cluster_id, _ in clusters}
    )
    benchmark_items = [
        tuple(row.values()) for row in read_stored_rows(small_data_dir, "benchmark")
    ]
    assert get_sorted_ids(decontaminated) == get_sorted_ids(
        [
            row
            for row in deduplicated
            if not reference_contamination(row["text"], benchmark_items, 10)["n_hit"]
        ]
    )
    assert (
        docs.count() > len(quality_filtered) > len(deduplicated) > len(decontaminated)
    )

    source_sizes = Counter()
    copy_counts = Counter(get_sorted_ids(mixed))
    for row in decontaminated:
        source_sizes[row["source"]] += count_words(row["text"])
    targets = reference_targets(source_sizes)
    assert all(
        abs(
            copy_counts[row["doc_id"]]
            - targets[row["source"]] / source_sizes[row["source"]]
        )
        < 1
        for row in decontaminated
    )
    assert get_sorted_ids(sharded) == get_sorted_ids(mixed) and set(copy_counts) < set(
        get_sorted_ids(decontaminated)
    )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert_same_rows(
        corpus_pipeline.run(spark, small_data_dir),
        [tuple(row.values()) for row in sharded],
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_stages_handle_edge_case_rows_conflicting_columns_and_empty_input(
    spark, small_data_dir, folder, is_empty
):
    stored_df = spark.read.parquet(f"{small_data_dir}/documents.parquet").select(
        "doc_id", "text", "source"
    )
    long_text = " ".join(
        row["text"] for row in read_stored_rows(small_data_dir, "documents")[:40]
    )
    edge_case_df = create_documents_df(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, long_text], 1_000),
            (None, None),
            (None, long_text[:900]),
        ]
        * 2,
    )
    docs = with_conflicting_columns(
        stored_df.union(edge_case_df),
        "quality",
        "n_hit",
        "class_id",
        "size",
        "copies",
        "copy",
    )
    result = run_pipeline_stages(
        spark, docs.filter(lit(not is_empty)), small_data_dir, folder
    )[-1]
    assert (
        result.columns == [*docs.columns, "slot", "shard"]
        and result.isEmpty() == is_empty
    )
    if not is_empty:
        assert_columns_preserved(result)
        assert_same_rows(
            result.select("quality", "n_hit", "copy").distinct(),
            [("quality", "n_hit", "copy")],
        )
