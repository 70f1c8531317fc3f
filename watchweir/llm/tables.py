"""Readers for the corpus tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate classifiers."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` from ``label_col`` of the ``labels`` table, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))
