"""Serialization and deserialization of message envelopes.

An envelope is a UTF-8 JSON object whose string members ``json``, ``csv`` and ``sql`` hold the same record
in three formats. Every transformation here is a projection, so it supports batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from watchweir.analytics.business import with_sale_totals
from watchweir.analytics.sensors import with_sensor_spec
from watchweir.functions.strict_json import parse_object, cast_members, cast_member
from watchweir.functions.wire import WireRecord
from watchweir.operators.rows import with_columns_computed_once
from watchweir.schemas import FORMATS, SALES, SENSORS, TOPIC_BY_NAME, Topic

LINE_COLUMNS = tuple(f"{file_format}_line" for file_format in FORMATS)

_DERIVATIONS = {SALES.name: with_sale_totals, SENSORS.name: with_sensor_spec}


def with_derived_fields(
    df: DataFrame, topic: Topic, keep: Sequence[str] = ()
) -> DataFrame:
    """Project stored rows to the topic's schema, deriving amounts for sales and units for sensor readings."""
    derive = _DERIVATIONS.get(topic.name)
    return (derive(df) if derive else df).select(*keep, *topic.schema.names)


def to_json_lines(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each row as a compact JSON object in ``json_line``, after the columns in ``keep``."""
    return df.select(*keep, WireRecord(df.schema).json().alias("json_line"))


def to_csv_lines(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each row as fully quoted CSV in ``csv_line``, after the columns in ``keep``."""
    return df.select(*keep, WireRecord(df.schema).csv().alias("csv_line"))


def to_insert_statements(
    df: DataFrame, topic: Topic, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row as an INSERT for the topic's table in ``sql_line``, after the columns in ``keep``."""
    return df.select(*keep, WireRecord(df.schema).sql(topic.table).alias("sql_line"))


def encode_envelopes(
    records: DataFrame, topic: Topic, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode a topic's complete records as ``(topic, value)`` messages, after the columns in ``keep``."""
    record = WireRecord(topic.schema)
    envelope = struct(
        record.json().alias("json"),
        record.csv().alias("csv"),
        record.sql(topic.table).alias("sql"),
    )
    return records.select(
        *keep, lit(topic.name).alias("topic"), to_json(envelope).alias("value")
    )


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and the ``json_line``, ``csv_line`` and ``sql_line`` payloads, which are null if invalid."""
    parsed = with_columns_computed_once(
        messages, _envelope=parse_object(col("value"), FORMATS)
    )
    members = [col("_envelope")[name] for name in FORMATS]
    has_json, has_csv, has_sql = (
        schema_of_variant(member).eqNullSafe("STRING") for member in members
    )
    line_cols = {
        name: when(col("valid"), member.cast("string"))
        for name, member in zip(LINE_COLUMNS, members)
    }
    return (
        parsed.withColumn("valid", has_json & has_csv & has_sql)
        .withColumns(line_cols)
        .drop("_envelope")
    )


def parse_records(
    lines: DataFrame, topic: Topic, keep: Sequence[str] = (), text: str = "json_line"
) -> DataFrame:
    """Parse each JSON line into typed columns, after those in ``keep``; fields not in wire format become null."""
    parsed = with_columns_computed_once(
        lines, _record=parse_object(col(text), topic.schema.names)
    )
    return parsed.select(*keep, *cast_members(col("_record"), topic.schema))


def with_record_fields(
    lines: DataFrame, text: str = "json_line", **columns: Mapping[str, str]
) -> DataFrame:
    """Add selected record fields as columns to JSON lines from multiple topics, parsing each line once.

    Each keyword argument names an output column and maps topic names to its source field. All source
    fields of a column must have the same type; unmapped topics get null.
    """
    field_names = {
        field
        for field_by_topic in columns.values()
        for field in field_by_topic.values()
    }
    parsed = with_columns_computed_once(
        lines, _record=parse_object(col(text), sorted(field_names))
    )

    def extract_field(field_by_topic: Mapping[str, str]) -> Column:
        [data_type] = {
            TOPIC_BY_NAME[name].schema[field].dataType
            for name, field in field_by_topic.items()
        }
        topic_values = [
            when(col("topic") == name, col("_record")[field])
            for name, field in field_by_topic.items()
        ]
        return cast_member(coalesce(*topic_values), data_type)

    return with_columns_computed_once(
        parsed,
        **{
            name: extract_field(field_by_topic)
            for name, field_by_topic in columns.items()
        },
    ).drop("_record")
