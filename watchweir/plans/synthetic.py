"""Plans that generate synthetic datasets with the same row counts as the corresponding stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchweir.generators.events import generate_row_numbers
from watchweir.generators.records import generate_messages
from watchweir.jobs.exports import generate_event_exports
from watchweir.sources.tables import read_events, read_table
from watchweir.sources.topics import FolderTopics
from watchweir.workspace import new_folder


def generate_security_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic security events and export them as JSON, CSV and SQL."""
    return generate_event_exports(
        spark, read_events(spark, data_dir).count(), new_folder(spark, "export")
    )


def generate_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic envelopes across the five topics and publish them to a file-based topic store."""
    row_count = read_table(spark, data_dir, "topic_messages").count()
    messages = generate_messages(generate_row_numbers(spark, row_count))
    FolderTopics(new_folder(spark, "topics")).publish(messages)
    return messages
