"""Producer jobs and the end-to-end pipeline that publishes stored records to topics and archives them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from watchweir.generators.events import (
    DEFAULT_AS_OF,
    DEFAULT_SEED,
    generate_row_numbers,
)
from watchweir.generators.records import generate_messages
from watchweir.messages.envelopes import (
    with_derived_fields,
    encode_envelopes,
    with_record_fields,
)
from watchweir.operators.rows import union_all
from watchweir.schemas import ID_FIELDS, TIME_FIELDS, TOPIC_BY_NAME, TOPICS, Topic
from watchweir.sources.tables import read_table
from watchweir.sources.topics import TopicStore
from watchweir.streaming.archive import TopicArchive


class ArchiveMismatch(RuntimeError):
    """Raised when the newly archived message counts do not match the published counts."""


def read_record_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five record tables, keyed by topic name."""
    return {topic.name: read_table(spark, data_dir, topic.table) for topic in TOPICS}


def publish_records(tables: Mapping[str, DataFrame], destination: TopicStore) -> None:
    """Add derived fields to each topic's records, encode them as envelopes and publish them."""
    topics = [TOPIC_BY_NAME[name] for name in tables]
    message_dfs = [
        encode_envelopes(with_derived_fields(tables[topic.name], topic), topic)
        for topic in topics
    ]
    destination.publish(union_all(message_dfs))


def publish_synthetic(
    spark: SparkSession,
    num_messages: int,
    destination: TopicStore,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
    topics: Sequence[Topic] = TOPICS,
) -> None:
    """Publish ``num_messages`` synthetic messages, distributed uniformly across ``topics``."""
    destination.publish(
        generate_messages(
            generate_row_numbers(spark, num_messages), seed, as_of, topics
        )
    )


def publish_and_archive(
    tables: Mapping[str, DataFrame], transport: TopicStore, archive: TopicArchive
) -> DataFrame:
    """Publish the tables, consume the topics into the archive and return :func:`read_archived_records`.

    Raises :class:`ArchiveMismatch` unless each topic's archive grew by its table's row count,
    so the archive must be up to date beforehand and no other producer may be running.
    """
    expected_counts = Counter(archive.archived_counts())
    expected_counts.update(_publish_and_count(tables, transport))
    actual_counts = Counter(
        archive.drain(transport.subscribe(archive.spark)).archived_counts()
    )
    if actual_counts != expected_counts:
        raise ArchiveMismatch(
            f"Expected {dict(expected_counts)} archived messages but found {dict(actual_counts)}"
        )
    return read_archived_records(archive)


def read_archived_records(archive: TopicArchive) -> DataFrame:
    """Return the number of ``copies`` and the latest timestamp for each topic and record id in the JSON archive."""
    records_df = with_record_fields(
        archive.lines("json"), "line", record_id=ID_FIELDS, record_time=TIME_FIELDS
    )
    return records_df.groupBy("topic", "record_id").agg(
        F.count("*").alias("copies"), F.max("record_time").alias("record_time")
    )


def _publish_and_count(
    tables: Mapping[str, DataFrame], transport: TopicStore
) -> dict[str, int]:
    """Publish the tables and return their row counts, using observed metrics if the transport supports them."""
    if transport.is_observable:
        observations = {name: Observation() for name in tables}
        observed_tables = {
            name: df.observe(observations[name], F.count("*").alias("rows"))
            for name, df in tables.items()
        }
        publish_records(observed_tables, transport)
        return {
            name: count for name in tables if (count := observations[name].get["rows"])
        }
    topics_df = union_all(
        df.select(lit(name).alias("topic")) for name, df in tables.items()
    )
    counts = dict(topics_df.groupBy("topic").count().collect())
    publish_records(tables, transport)
    return counts
