"""Consumer that archives every message from the five topics as JSON Lines, CSV and SQL."""

from __future__ import annotations

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    regexp_extract,
    when,
)

from watchweir.messages.envelopes import decode_envelopes
from watchweir.operators.rows import cached, empty_dataframe, union_all
from watchweir.schemas import (
    FORMATS,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TOPIC_NAMES,
    build_schema,
)
from watchweir.session import run_concurrently
from watchweir.sources.folders import list_folder
from watchweir.sources.pieces import cut_at_line_ends, split_lines
from watchweir.sources.topics import filter_by_topics
from watchweir.sources.versioned import AppendTable
from watchweir.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_TOTALS_SCHEMA = build_schema(topic=STRING, archived=LONG, rejected=LONG)
_LINES_SCHEMA = build_schema(topic=STRING, file_format=STRING, line=STRING)


class TopicArchive(StreamJob):
    """Writes three text archives to ``<folder>/<format>/batch=<n>/topic=<name>/`` and invalid messages to ``rejected/``.

    Each batch writes its own subdirectories, then commits by writing the running totals. Readers
    see only committed batches, so a crash between the writes exposes no partial output, and the
    replay overwrites it.
    """

    # One open writer per topic lets a task skip sorting. Spark falls back to a sort once this limit is reached.
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(len(TOPIC_NAMES) + 1)}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._rejected = AppendTable(spark, f"{folder}/rejected", MESSAGE_SCHEMA)
        self._totals = AppendTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_by_topics(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._totals.has(batch_id + 1):
            raise ValueError(f"The archive in {self.folder} is ahead of its checkpoint")
        is_valid = col("valid")
        decoded_df = decode_envelopes(batch_df).withColumn(
            "value", when(~is_valid, col("value"))
        )
        observation = Observation()
        metrics = _count_by_topic(is_valid).alias("archived"), _count_by_topic(
            ~is_valid
        ).alias("rejected")
        with cached(decoded_df) as messages_df:
            # This write populates the cache for the others. It has no shuffle, so a retried task is counted once.
            self._rejected.write(
                messages_df.observe(observation, *metrics).filter(~is_valid), batch_id
            )
            run_concurrently(
                batch_df.sparkSession,
                *[
                    partial(
                        self.write_format, messages_df.filter(is_valid), fmt, batch_id
                    )
                    for fmt in FORMATS
                ],
            )
        new_counts_df = self.spark.createDataFrame(
            pa.table({"topic": TOPIC_NAMES, **observation.get})
        )
        counts_df = self._totals.read([batch_id - 1] if batch_id else []).unionByName(
            new_counts_df.filter("archived + rejected > 0")
        )
        # One partition is enough: there are at most two rows for each of the five topics.
        totals_df = counts_df.coalesce(1).groupBy("topic").sum("archived", "rejected")
        self._totals.write(totals_df.toDF(*_TOTALS_SCHEMA.names), batch_id)
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%d messages archived after batch %d",
                sum(self.archived_counts().values()),
                batch_id,
            )

    def write_format(
        self, messages_df: DataFrame, file_format: str, batch_id: int
    ) -> None:
        """Write a batch in one archive format, partitioned by topic."""
        writer = (
            messages_df.select("topic", f"{file_format}_line")
            .write.partitionBy("topic")
            .mode("overwrite")
        )
        writer.text(f"{self.folder}/{file_format}/batch={batch_id}", lineSep="\n")

    def totals(self) -> DataFrame:
        """Return the ``archived`` and ``rejected`` message counts per topic, across all runs."""
        return self._totals.read(self._finished_batches()[-1:])

    def archived_counts(self) -> dict[str, int]:
        """Return the archived message count for each topic that has received any message."""
        return dict(self.totals().select("topic", "archived").collect())

    def rejected(self) -> DataFrame:
        """Return the raw messages that were not valid envelopes, with their partitions and offsets."""
        return self._rejected.read(self._finished_batches())

    def lines(self, *formats: str) -> DataFrame:
        """Return ``(topic, file_format, line)`` for every line in ``formats`` (default: all three), byte for byte."""
        if not (batch_ids := self._finished_batches()):
            return empty_dataframe(self.spark, _LINES_SCHEMA)
        file_format, batch_id, topic = (
            regexp_extract("file_name", r"\A(\w+)/batch=(\d+)/topic=([^/]+)/", group)
            for group in (1, 2, 3)
        )
        file_filter = file_format.isin(*formats or FORMATS) & (
            batch_id.try_cast("long") <= batch_ids[-1]
        )
        splits_df = cut_at_line_ends(
            list_folder(self.spark, self.folder).filter(file_filter)
        )
        return split_lines(
            splits_df.withColumns({"topic": topic, "file_format": file_format})
        ).select(*_LINES_SCHEMA.names)

    def summary(self) -> DataFrame:
        """Return each topic's message counts, line count per format and total archive size in bytes."""
        line_counts = [
            count_if(col("file_format") == fmt).alias(f"{fmt}_lines") for fmt in FORMATS
        ]
        return (
            union_all([self.totals(), self.lines()])
            .groupBy("topic")
            .agg(
                F.sum("archived").alias("archived"),
                F.sum("rejected").alias("rejected"),
                *line_counts,
                coalesce(F.sum(octet_length("line") + 1), lit(0)).alias(
                    "archive_bytes"
                ),
            )
        )

    def _finished_batches(self) -> range:
        return range(self._totals.next_version(0))


def _count_by_topic(condition: Column) -> Column:
    """Return an array of per-topic counts of messages matching ``condition``, in ``TOPIC_NAMES`` order."""
    return array(
        *[count_if(condition & (col("topic") == name)) for name in TOPIC_NAMES]
    )
