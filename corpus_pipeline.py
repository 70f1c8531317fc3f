"""Five-stage pipeline that builds a sharded training corpus from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. All stages
but the last preserve the input columns exactly, regardless of their names. Empty input produces
empty output, duplicate rows are treated identically, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchweir.llm.decontamination import find_contamination
from watchweir.llm.jaccard import drop_near_duplicates
from watchweir.llm.mixing import cyclic_weights, explode_copies, plan_mix
from watchweir.llm.quality import score_quality, train_quality
from watchweir.llm.queries import QUALITY_THRESHOLD, SHARDS, SOURCE_WEIGHTS
from watchweir.llm.sharding import assign_shards
from watchweir.llm.tables import read_corpus_table, training_labels
from watchweir.workspace import IterationState, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including null and blank texts."""
    model = train_quality(docs, training_labels(spark, sf_dir, "quality"))
    return _restore_column_names(
        score_quality(_alias_passthrough_columns(docs), model).filter(
            col("quality") >= QUALITY_THRESHOLD
        ),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per cluster. Rows with no ID or no words are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    contamination_df = find_contamination(
        _alias_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(contamination_df.filter(col("n_hit") == 0), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Copies keep their ID."""
    return _restore_column_names(
        explode_copies(
            plan_mix(_alias_passthrough_columns(docs), cyclic_weights(SOURCE_WEIGHTS))
        ),
        docs,
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``slot`` and ``shard`` columns. Copies of a document get the same values, as do rows with a null ID."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    reruns only its own tasks. A stage's intermediate tables and input are deleted once it finishes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = IterationState()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoints.save(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns with the same name cannot overwrite them."""
    operator_columns = ("doc_id", "text", "source")
    return docs.toDF(
        *[
            name if name.lower() in operator_columns else f"carried_{i}"
            for i, name in enumerate(docs.columns)
        ]
    )


def _restore_column_names(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
