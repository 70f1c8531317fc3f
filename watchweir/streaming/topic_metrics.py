"""Streaming metrics for message volume and delivery lag."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, unix_millis

from watchweir.functions.times import truncate_to_utc_hour
from watchweir.messages.envelopes import decode_envelopes, with_record_fields
from watchweir.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    PEOPLE,
    STRING,
    TIME_FIELDS,
    build_schema,
)
from watchweir.sources.topics import filter_by_topics
from watchweir.streaming.job import UpsertJob

logger = logging.getLogger(__name__)


def running_counts(messages_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the running message count, overall or grouped by ``group_cols``."""
    return messages_df.groupBy(*group_cols).agg(count("*").alias("messages"))


class RunningCounts(UpsertJob):
    """Counts the messages consumed from each of the five topics, valid or not, with the total as ``all``."""

    schema = build_schema(topic=STRING, messages=LONG)
    keys = ("topic",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return running_counts(filter_by_topics(stream_df), self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "Messages after batch %d: %s",
                batch_id,
                dict(sorted(self.read().collect())),
            )

    def read(self) -> DataFrame:
        counts_df = super().read()
        return counts_df.union(
            counts_df.agg(lit("all"), coalesce(F.sum("messages"), lit(0)))
        )


class DeliveryLag(UpsertJob):
    """Computes the lag from event time to broker time, and late record counts, per topic and arrival hour.

    The people topic is excluded because its timestamp is the registration time, not the send time.
    """

    schema = build_schema(
        topic=STRING,
        hour_start=TIMESTAMP,
        messages=LONG,
        late=LONG,
        early=LONG,
        mean_lag_ms=DOUBLE,
        max_lag_ms=LONG,
    )
    keys = ("topic", "hour_start")
    late_after_ms = 600_000

    def transform(self, stream_df: DataFrame) -> DataFrame:
        time_fields = {
            topic: field for topic, field in TIME_FIELDS.items() if topic != PEOPLE.name
        }
        messages_df = with_record_fields(
            decode_envelopes(filter_by_topics(stream_df, list(time_fields))),
            sent_at=time_fields,
        )
        lag_ms = unix_millis("broker_time") - unix_millis("sent_at")
        hour_start = truncate_to_utc_hour("broker_time").alias("hour_start")
        return (
            messages_df.filter(col("sent_at").isNotNull())
            .groupBy("topic", hour_start)
            .agg(
                count("*").alias("messages"),
                count_if(lag_ms > self.late_after_ms).alias("late"),
                count_if(lag_ms < 0).alias("early"),
                avg(lag_ms).alias("mean_lag_ms"),
                F.max(lag_ms).alias("max_lag_ms"),
            )
        )
