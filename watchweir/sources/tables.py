"""Parquet table I/O. Each source table is a single file or a folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from watchweir.schemas import EVENT_TABLE, MESSAGE_SCHEMA, TABLE_SCHEMAS
from watchweir.sources import filesystem

# Approximate input bytes per core in each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# Envelopes encode each record in three formats and decompress to several times their stored size in consumer memory.
_MESSAGE_EXPANSION = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid the cost of schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the security events table."""
    return read_table(spark, data_dir, EVENT_TABLE)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that also picks up newly added files."""
    path = f"{data_dir}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # A file stream requires a folder or a glob, so wrap the file name in a glob that matches only that file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return stream_parquet(spark, path, TABLE_SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files as a stream, limiting message micro-batches by their estimated uncompressed size."""
    options = file_stream_options(
        spark, _MESSAGE_EXPANSION if schema == MESSAGE_SCHEMA else 1
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)


def file_stream_options(
    spark: SparkSession, expansion: int = 1
) -> dict[str, int | str]:
    """Return options that size micro-batches to the cluster and accept late-arriving files of any age."""
    max_batch_bytes = (
        spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE // expansion
    )
    return {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": "36500d"}


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a job's result to the new table ``<folder>/<name>`` and read it back."""
    path = f"{folder}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ValidationResult(NamedTuple):
    """A job's input, split into accepted and quarantined rows."""

    accepted: DataFrame
    quarantined: DataFrame


def save_with_quarantine(
    rows: DataFrame, is_accepted: Column, folder: str, name: str
) -> ValidationResult:
    """Write rows to the ``status=accepted`` and ``status=quarantined`` partitions of ``<folder>/<name>``.

    Both are written in a single pass and commit, so each row ends up in exactly one partition.
    """
    path = f"{folder}/{name}"
    labeled_df = rows.withColumn(
        "status", when(is_accepted, "accepted").otherwise("quarantined")
    )
    labeled_df.write.partitionBy("status").parquet(path)
    saved_df = rows.sparkSession.read.schema(labeled_df.schema).parquet(path)
    return ValidationResult(
        *[
            saved_df.filter(col("status") == status).drop("status")
            for status in ValidationResult._fields
        ]
    )
