"""Jobs that export security events as JSON, CSV and SQL."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, raise_error, when

from watchweir.generators.events import (
    DEFAULT_AS_OF,
    DEFAULT_SEED,
    generate_security_events,
)
from watchweir.jobs.loads import parse_events
from watchweir.operators.rows import union_all
from watchweir.schemas import EVENT_SCHEMA, EVENT_SQL_TYPES, EVENT_TABLE
from watchweir.session import run_concurrently
from watchweir.sources.csv_files import write_csv
from watchweir.sources.folders import MultiFormatWriter, list_folder, unfinished_export
from watchweir.sources.json_files import read_json_array, write_json_arrays
from watchweir.sources.sql_files import STANDARD, Dialect, write_sql_dump
from watchweir.workspace import IterationState, materialize

logger = logging.getLogger(__name__)


def export_events(
    events_df: DataFrame, folder: str, dialect: Dialect = STANDARD
) -> DataFrame:
    """Write the events to ``json/``, ``csv/`` and ``sql/`` under ``folder`` and return ``(path, size_bytes)``.

    Duplicate rows are dropped because the id is the SQL dump's primary key.
    """
    # Unlike a shuffle, a checkpoint keeps row order stable across task retries, so they write identical files.
    # Saving the small file manifest then replaces the events checkpoint.
    state = IterationState()
    return state.save(
        _write_formats(state.save(events_df.distinct()), folder, dialect, None)
    )


def generate_event_exports(
    spark: SparkSession,
    num_events: int,
    folder: str,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export ``num_events`` synthetic events in all three formats and return them as a DataFrame."""
    events_df = generate_security_events(spark, num_events, seed, as_of)
    _write_formats(events_df, folder, STANDARD, EVENT_SQL_TYPES)
    return events_df


def read_export(
    spark: SparkSession, folder: str, dialect: Dialect = STANDARD
) -> DataFrame:
    """Read an export, returning each event once per ``file_format``. The read fails if any part is corrupt."""
    dfs_by_format = {"json": read_json_array(spark, f"{folder}/json", EVENT_SCHEMA)}
    files_df = materialize(list_folder(spark, folder))
    for fmt in ("csv", "sql"):
        parsed_df = parse_events(files_df, fmt, dialect)
        corrupt_file_error = raise_error(
            concat(lit("Damaged export file "), "file_name")
        )
        dfs_by_format[fmt] = parsed_df.filter(
            when(col("refused").isNull(), True).otherwise(corrupt_file_error)
        )
    return union_all(
        df.select(lit(fmt).alias("file_format"), *EVENT_SCHEMA.names)
        for fmt, df in dfs_by_format.items()
    )


def _write_formats(
    events_df: DataFrame,
    folder: str,
    dialect: Dialect,
    column_types: Mapping[str, str] | None,
) -> DataFrame:
    writer = MultiFormatWriter(events_df)
    with unfinished_export(events_df.sparkSession, folder):
        run_concurrently(
            events_df.sparkSession,
            lambda: write_json_arrays(events_df, folder, shared=writer),
            lambda: write_csv(events_df, folder, shared=writer),
            lambda: write_sql_dump(
                events_df,
                folder,
                EVENT_TABLE,
                "id",
                column_types,
                dialect,
                shared=writer,
            ),
        )
        files_df = writer.run()
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Wrote %d files of %d bytes to %s",
            *files_df.agg(count("*"), F.sum("size_bytes")).first(),
            folder,
        )
    return files_df
