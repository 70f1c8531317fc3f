"""Typed tables updated incrementally from the message stream."""

from __future__ import annotations

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from watchweir.messages.envelopes import (
    decode_envelopes,
    parse_records,
    with_record_fields,
)
from watchweir.operators.joins import lookup_join
from watchweir.operators.rows import cached, empty_dataframe, union_all
from watchweir.schemas import (
    ID_FIELDS,
    TIMESTAMP,
    LONG,
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    PEOPLE,
    TOPICS,
    Topic,
    extend_schema,
)
from watchweir.session import run_concurrently
from watchweir.sources.topics import filter_by_topics
from watchweir.sources.versioned import AppendTable
from watchweir.streaming.job import StreamJob, UpsertJob, deduplicate_stream


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Populate ``record_id`` and ``json_line`` for valid messages, and keep ``value`` only for invalid ones.

    A message is valid if it has a valid envelope and its record has a string in the topic's ID field.
    """
    decoded_df = with_record_fields(decode_envelopes(messages_df), record_id=ID_FIELDS)
    is_valid = col("record_id").isNotNull()
    return decoded_df.select(
        *MESSAGE_POSITION_COLUMNS,
        "broker_time",
        "record_id",
        when(is_valid, col("json_line")).alias("json_line"),
        when(~is_valid, col("value")).alias("value"),
    )


class TopicTables(StreamJob):
    """Appends deduplicated records to five typed tables and quarantines invalid messages."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tables = {
            topic.name: AppendTable(spark, f"{folder}/{topic.table}", topic.schema)
            for topic in TOPICS
        }
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", MESSAGE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Retries have the same record text. Invalid messages are keyed by partition and offset, so all are kept.
        dedup_key = concat_ws(
            ":",
            "topic",
            coalesce("json_line", concat_ws(":", "partition_id", "msg_offset")),
        )
        validated_df = validate_messages(filter_by_topics(stream_df)).drop("record_id")
        return deduplicate_stream(
            validated_df.withColumn("digest", unhex(sha2(dedup_key, 256))), "digest"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.drop("digest")) as messages_df:
            # This first action populates the cache, so the deduplication state is updated exactly once.
            self.quarantine.write(
                messages_df.filter(col("json_line").isNull()), batch_id
            )
            run_concurrently(
                batch_df.sparkSession,
                *[
                    partial(self._append, messages_df, topic, batch_id)
                    for topic in TOPICS
                ],
            )

    def overview(self) -> DataFrame:
        """Return the topic, ID, timestamp and main measure of every row in the five tables."""
        return union_all(
            self.tables[topic.name]
            .read()
            .select(
                lit(topic.name).alias("topic"),
                col(topic.id_field).alias("record_id"),
                col(topic.time_field).alias("record_time"),
                col(topic.measure_field).cast("double").alias("measure"),
            )
            for topic in TOPICS
        )

    def _append(self, messages_df: DataFrame, topic: Topic, batch_id: int) -> None:
        valid_df = messages_df.filter(
            (col("topic") == topic.name) & col("json_line").isNotNull()
        )
        self.tables[topic.name].write(parse_records(valid_df, topic), batch_id)


class PeopleTable(UpsertJob):
    """Maintains the latest record for each person, even when messages arrive out of order.

    Each row stores its source message's broker time, partition and offset, so stale updates can be detected.
    A batch reads only the table partitions that contain its keys.
    """

    output_mode = "append"
    schema = extend_schema(
        PEOPLE.schema, updated_at=TIMESTAMP, partition_id=LONG, msg_offset=LONG
    )
    keys = (PEOPLE.id_field,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", MESSAGE_SCHEMA)

    def seed(self, people_df: DataFrame) -> Self:
        """Initialize the table from ``people_df`` before the first batch; a no-op if the table already exists."""
        self.table.seed(
            union_all([empty_dataframe(self.spark, self.schema), people_df.distinct()]),
            -1,
        )
        return self

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return validate_messages(filter_by_topics(stream_df, [PEOPLE.name]))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("record_id").isNotNull()
        with cached(batch_df) as messages_df:
            self.quarantine.write(messages_df.filter(~is_valid), batch_id)
            valid_df = messages_df.filter(is_valid)
            existing_df = self.table.read(
                batch_id,
                self.table.parts_of(valid_df.select("record_id").toDF(*self.keys)),
            )
            self.table.upsert(self._newer_rows(valid_df, existing_df), batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("partition_id", "msg_offset")

    def _newer_rows(self, messages_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the latest record for each person, unless the existing row is at least as recent."""
        order_cols = ("updated_at", "partition_id", "msg_offset")
        sort_key = struct(*order_cols)
        records_df = parse_records(
            messages_df.withColumnRenamed("broker_time", "updated_at"),
            PEOPLE,
            keep=order_cols,
        )
        latest_df = (
            records_df.groupBy(*self.keys)
            .agg(max_by(struct("*"), sort_key).alias("row"))
            .select("row.*")
        )
        # Spark has size statistics for the cached batch. If it is small, the existing rows are not shuffled.
        matched_df = lookup_join(
            existing_df,
            messages_df.select("record_id").distinct().toDF(*self.keys),
            self.keys,
            "left_semi",
        )
        applied_df = matched_df.filter(col("updated_at").isNotNull()).select(
            *self.keys, sort_key.alias("applied")
        )
        joined_df = lookup_join(latest_df, applied_df, self.keys, "left")
        return joined_df.filter(col("applied").isNull() | (sort_key > col("applied")))
