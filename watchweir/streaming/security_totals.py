"""Security event totals, updated incrementally as JSON export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from watchweir.functions.numbers import WIDE_INTEGER
from watchweir.operators.rows import cached
from watchweir.schemas import EVENT_SCHEMA, TIMESTAMP, LONG, STRING, build_schema
from watchweir.sources.json_files import parse_json_files
from watchweir.sources.versioned import AppendTable
from watchweir.streaming.job import UpsertJob
from watchweir.workspace import scratch_scope

DIMENSIONS = ("tipo_ataque", "severidad", "protocolo")


class SecurityTotals(UpsertJob):
    """Aggregates event counts and transfer statistics per attack type, severity and protocol.

    The stream has one row per file, with its path or its content. Each file is parsed once, for both
    the totals and the quarantine of unreadable files, and its aggregates are merged into the stored totals.
    """

    output_mode = "append"
    schema = build_schema(
        dimension=STRING,
        label=STRING,
        event_count=LONG,
        transfers=LONG,
        bytes=WIDE_INTEGER,
        largest=LONG,
        smallest=LONG,
    )
    keys = ("dimension", "label")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            build_schema(file_name=STRING, modified_at=TIMESTAMP),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        read_schema = build_schema(
            **{
                name: EVENT_SCHEMA[name].dataType
                for name in (*DIMENSIONS, "bytes_transferidos")
            }
        )
        size = col("bytes_transferidos")
        with scratch_scope(), cached(
            parse_json_files(batch_df, read_schema)
        ) as parsed_df:
            self.quarantine.write(
                parsed_df.filter(col("refused").isNotNull()).hint("rebalance"), batch_id
            )
            events_df = parsed_df.filter(col("refused").isNull()).unpivot(
                size, list(DIMENSIONS), *self.keys
            )
            increments_df = events_df.select(
                *self.keys, lit(1), size.isNotNull().cast("long"), size, size, size
            )
            totals_df = (
                self.table.read(before=batch_id)
                .union(increments_df)
                .groupBy(*self.keys)
                .agg(
                    F.sum("event_count"),
                    F.sum("transfers"),
                    F.sum("bytes"),
                    F.max("largest"),
                    F.min("smallest"),
                )
            )
            self.table.upsert(totals_df.toDF(*self.schema.names), batch_id)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .select(
                *self.keys,
                "event_count",
                try_divide(col("bytes").cast("double"), "transfers").alias(
                    "bytes_promedio"
                ),
                col("largest").alias("bytes_maximo"),
                col("smallest").alias("bytes_minimo"),
            )
        )
