"""The persistent event table, with upserts from incoming JSON exports."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from watchweir.operators.joins import lookup_join
from watchweir.schemas import EVENT_SCHEMA, INT, LONG, STRING, extend_schema
from watchweir.sources.json_files import parse_json_files
from watchweir.sources.tables import ValidationResult
from watchweir.sources.versioned import AppendTable, KeyedTable
from watchweir.workspace import materialize, scratch_scope


class EventStore:
    """Security events keyed by id. Each merge is atomic and writes only the changed rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark,
            f"{folder}/events",
            extend_schema(EVENT_SCHEMA, action=STRING, merge_number=LONG),
            ["id"],
        )
        quarantine_schema = extend_schema(
            EVENT_SCHEMA, file_name=STRING, offset=LONG, position=INT, refused=STRING
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", quarantine_schema)

    def seed(self, events_df: DataFrame) -> Self:
        """Initialize the table with the distinct rows of ``events_df``. No-op if the table already exists."""
        if self.table.last_version() is None:
            self._commit(events_df.distinct().withColumn("action", lit("inserted")), 0)
        return self

    def read(self) -> DataFrame:
        """Return the current snapshot of the events."""
        return self.table.read().select(*EVENT_SCHEMA.names)

    def merge(self, files_df: DataFrame) -> ValidationResult:
        """Upsert events from JSON files, keeping the last record in the latest file for each id.

        Returns the full table with each row's ``action`` for this merge, along with the quarantined
        unreadable files and records without an id. An interrupted merge is safe to retry.
        """
        last_version = self.table.last_version()
        version = 0 if last_version is None else last_version + 1
        rejection_reason = coalesce(
            "refused", when(col("id").isNull(), "element without id")
        )
        with scratch_scope():
            incoming_df = materialize(
                parse_json_files(files_df, EVENT_SCHEMA).withColumn(
                    "refused", rejection_reason
                )
            )
            self.quarantine.write(
                incoming_df.filter(col("refused").isNotNull()), version
            )
            self._commit(
                self._changes(incoming_df.filter(col("refused").isNull())), version
            )
        action = (
            when(col("merge_number") == version, col("action"))
            .otherwise("unchanged")
            .alias("action")
        )
        return ValidationResult(
            self.table.read().select(*EVENT_SCHEMA.names, action),
            self.quarantine.read([version]),
        )

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        """Return the latest incoming record for each id, excluding those identical to the stored event."""
        event = struct(*EVENT_SCHEMA.names)
        latest_df = incoming_df.groupBy("id").agg(
            max_by(
                event, struct("modified_at", "file_name", "offset", "position")
            ).alias("new")
        )
        # The incoming batch is materialized. If Spark finds it small enough to broadcast, stored events are not shuffled.
        existing_df = lookup_join(
            self.read(), incoming_df.select("id").distinct(), ["id"], "left_semi"
        )
        joined_df = latest_df.join(
            existing_df.select("id", event.alias("old")), "id", "left"
        )
        action = (
            when(col("old").isNull(), "inserted").otherwise("updated").alias("action")
        )
        return joined_df.filter(~col("new").eqNullSafe(col("old"))).select(
            "new.*", action
        )

    def _commit(self, changes_df: DataFrame, version: int) -> None:
        self.table.upsert(
            changes_df.withColumn("merge_number", lit(version).cast("long")), version
        )
