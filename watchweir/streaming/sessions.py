"""Sessionization of attack events by source IP and inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)

from watchweir.analytics.threats import is_critical
from watchweir.functions.numbers import WIDE_INTEGER, floor_div, sum_as_decimal
from watchweir.functions.text import is_non_empty
from watchweir.functions.times import DAY, MINUTE, local_from_micros, local_micros
from watchweir.operators.joins import lookup_join
from watchweir.operators.rows import cached
from watchweir.schemas import LONG, STRING, build_schema
from watchweir.sources.versioned import DELETED_COLUMN
from watchweir.streaming.job import UpsertJob, deduplicate_stream
from watchweir.streaming.pruning import epoch_day, collect_shifted_days

_SUM_COLUMNS = ("event_count", "critical_events", "total_bytes")


class AttackSessions(UpsertJob):
    """Maintains one row per session, including open ones; a late event may extend a session or merge two.

    ``session_window`` would shuffle all events of a hot source IP to one task and requires a watermark.
    Instead, events are pre-aggregated into gap-length time buckets, which cannot span two sessions. Each
    source then has at most 48 buckets per day, and these are merged with its stored sessions.

    Sessions lasting up to a day are stored with their start ``day``, so a batch reads only nearby days
    plus the few longer sessions.
    """

    output_mode = "append"
    schema = build_schema(
        ip_origen=STRING,
        start=LONG,
        end=LONG,
        event_count=LONG,
        critical_events=LONG,
        total_bytes=WIDE_INTEGER,
        day=LONG,
    )
    keys = ("ip_origen", "start")
    gap = 30 * MINUTE

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.filter(
            is_non_empty("ip_origen") & col("timestamp").isNotNull()
        )
        event_time = local_micros("timestamp").alias("at")
        return deduplicate_stream(
            events_df.select(
                "id", "ip_origen", event_time, is_critical(), "bytes_transferidos"
            ),
            "id",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = (
            batch_df.groupBy("ip_origen", floor_div(col("at"), self.gap))
            .agg(
                F.min("at").alias("start"),
                F.max("at").alias("end"),
                count("*").alias("event_count"),
                count_if("is_critical").alias("critical_events"),
                sum_as_decimal(col("bytes_transferidos")).alias("total_bytes"),
            )
            .withColumn("day", epoch_day("start"))
            .select(*self.schema.names, lit(False).alias("is_stored"))
        )
        if not self.table.has(batch_id - 1):
            self.table.upsert(self._changes(buckets_df), batch_id)
            return
        with cached(buckets_df):
            day_filter = col("day").isNull() | col("day").isin(
                collect_shifted_days(buckets_df, "start", (-2, -1, 0, 1))
            )
            existing_df = self.table.read(before=batch_id).filter(day_filter)
            existing_df = lookup_join(
                existing_df,
                buckets_df.select("ip_origen").distinct(),
                ["ip_origen"],
                "left_semi",
            )
            self.table.upsert(
                self._changes(
                    buckets_df.union(existing_df.withColumn("is_stored", lit(True)))
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .select(
                "ip_origen",
                local_from_micros(col("start")).alias("session_start"),
                local_from_micros(col("end")).alias("session_end"),
                "event_count",
                "critical_events",
                col("total_bytes").try_cast("long"),
            )
        )

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Return the sessions that contain new events, and tombstones for stored sessions merged into them."""
        source_window = Window.partitionBy("ip_origen").orderBy(
            "start", desc("is_stored")
        )
        prev_max_end = F.max("end").over(
            source_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = intervals_df.withColumn(
            "opens", coalesce(col("start") - prev_max_end > self.gap, lit(True))
        )
        sessionized_df = flagged_df.withColumn(
            "session", count_if("opens").over(source_window)
        )
        session_window = Window.partitionBy("ip_origen", "session")
        merged_df = sessionized_df.withColumns(
            {
                "end": F.max("end").over(session_window),
                "is_unchanged": bool_and("is_stored").over(session_window),
                **{name: F.sum(name).over(session_window) for name in _SUM_COLUMNS},
            }
        )
        changes_df = merged_df.filter(
            ~col("is_unchanged") & (col("opens") | col("is_stored"))
        )
        day = when(col("end") - col("start") <= DAY, epoch_day("start"))
        return changes_df.withColumns(
            {DELETED_COLUMN: ~col("opens"), "day": day}
        ).sortWithinPartitions("start")
