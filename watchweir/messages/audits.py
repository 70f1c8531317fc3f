"""Data quality checks for inconsistent, missing and duplicate messages in the broker log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    translate,
    try_subtract,
    unhex,
    when,
)

from watchweir.functions.strict_json import extract_flat_values
from watchweir.messages.envelopes import decode_envelopes
from watchweir.operators.rows import with_columns_computed_once
from watchweir.operators.running import PreviousValue, with_running_by_number
from watchweir.schemas import MESSAGE_POSITION_COLUMNS


def audit_encodings(messages: DataFrame) -> DataFrame:
    """Compare each envelope's CSV and SQL text with its JSON record as serialized by a producer without escaping.

    The ``unsafe`` flags mark values whose unescaped quotes or line breaks would break a loader. Messages
    without a flat JSON record are skipped.
    """
    decoded = with_columns_computed_once(
        decode_envelopes(messages), texts=extract_flat_values(col("json_line"))
    )

    def join_quoted_values(quote: str) -> Column:
        return concat(lit(quote), array_join("texts", f"{quote},{quote}"), lit(quote))

    table_name = translate("topic", "-", "_")
    expected_sql = concat(
        lit("INSERT INTO "),
        table_name,
        lit(" VALUES ("),
        join_quoted_values("'"),
        lit(");"),
    )
    content = array_join("texts", "")
    return decoded.filter(col("texts").isNotNull()).select(
        *MESSAGE_POSITION_COLUMNS,
        (col("csv_line") == join_quoted_values('"')).alias("csv_matches"),
        (col("sql_line") == expected_sql).alias("sql_matches"),
        content.rlike('["\r\n]').alias("csv_unsafe"),
        content.rlike("['\r\n]").alias("sql_unsafe"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each topic partition."""
    partition_cols = ["topic", "partition_id"]
    offsets = messages.select(*partition_cols, "msg_offset", "broker_time")
    lagged_offsets = with_running_by_number(
        offsets, partition_cols, "msg_offset", previous=PreviousValue("msg_offset")
    )
    first_missing = col("previous") + 1
    return lagged_offsets.filter(first_missing < col("msg_offset")).select(
        *partition_cols,
        first_missing.alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        try_subtract("msg_offset", first_missing).alias("missing"),
        col("broker_time").alias("resumed_at"),
    )


def summarize_topic_health(messages: DataFrame) -> DataFrame:
    """Summarize each topic's volume, invalid and retry counts, and its busiest partition's share of messages.

    A retry is a valid message that is a byte-for-byte duplicate of another in the same topic.
    """
    digest = when(col("valid"), unhex(sha2("value", 256))).alias("digest")
    metadata = decode_envelopes(messages).select(
        "topic", "partition_id", digest, octet_length("value").alias("size")
    )
    # Grouping sets produce one row per partition and one per distinct valid message in a single pass.
    grouped = metadata.groupingSets(
        [("topic", "partition_id"), ("topic", "digest")],
        "topic",
        "partition_id",
        "digest",
    )
    group_stats = grouped.agg(count("*").alias("rows"), F.sum("size").alias("size"))
    is_partition_row = col("partition_id").isNotNull()
    messages_per_partition = when(is_partition_row, col("rows"))
    num_valid = F.sum(when(col("digest").isNotNull(), col("rows")).otherwise(0))
    return group_stats.groupBy("topic").agg(
        count("partition_id").alias("partitions"),
        F.sum(messages_per_partition).alias("messages"),
        coalesce(F.sum(when(is_partition_row, col("size"))), lit(0)).alias(
            "value_bytes"
        ),
        (F.sum(messages_per_partition) - num_valid).alias("invalid"),
        (num_valid - count("digest")).alias("retries"),
        (F.max(messages_per_partition) / F.sum(messages_per_partition)).alias(
            "busiest_share"
        ),
    )
