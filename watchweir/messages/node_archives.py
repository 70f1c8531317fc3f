"""Parse the consumer nodes' legacy archives: three files per node, each mixing all topics with no topic label.

The input is a DataFrame of archive lines matching ``schemas.ARCHIVE_LINE_SCHEMA``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    get,
    greatest,
    json_object_keys,
    least,
    lit,
    map_from_arrays,
    regexp_extract_all,
    replace,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from watchweir.functions.strict_json import (
    extract_unquoted_values,
    parse_object,
    cast_member,
    extract_flat_values,
)
from watchweir.functions.wire import insert_prefix
from watchweir.operators.joins import lookup_join
from watchweir.operators.rows import with_columns_computed_once
from watchweir.schemas import ID_FIELDS, STRING, TOPICS

_TOPIC_BY_ID_FIELD = {topic.id_field: topic.name for topic in TOPICS}
_TOPIC_BY_TABLE = {topic.table: topic.name for topic in TOPICS}

# Line prefix regex for each format. Group 1 identifies the topic and group 2 captures the record ID.
_ID_PATTERN = "([0-9a-f-]{36})"
_LINE_PREFIX_PATTERNS = {
    "csv": rf'\A()"{_ID_PATTERN}"',
    "json": rf'\A\{{"({"|".join(_TOPIC_BY_ID_FIELD)})":"{_ID_PATTERN}"',
    "sql": rf"\AINSERT INTO ({'|'.join(_TOPIC_BY_TABLE)}) VALUES \('{_ID_PATTERN}'",
}


def parse_line_prefix(lines: DataFrame) -> DataFrame:
    """Add ``record_id`` and ``topic`` parsed from each line's prefix; ``topic`` is null for CSV lines."""

    def extract_group(group_index: int) -> Column:
        matches = [
            when(
                col("file_format") == file_format,
                regexp_extract_all("line", lit(pattern), group_index),
            )
            for file_format, pattern in _LINE_PREFIX_PATTERNS.items()
        ]
        return get(coalesce(*matches), 0)

    topic = _map_lookup(extract_group(1), _TOPIC_BY_ID_FIELD | _TOPIC_BY_TABLE)
    return with_columns_computed_once(lines, record_id=extract_group(2), topic=topic)


def topics_by_id(lines: DataFrame) -> DataFrame:
    """Map each ``record_id`` to its ``topic`` using JSON and SQL lines, taking the first by code point on conflict."""
    identified = parse_line_prefix(lines.filter(col("file_format") != "csv")).filter(
        col("record_id").isNotNull()
    )
    return identified.groupBy("record_id").agg(F.min("topic").alias("topic"))


def with_topics(lines: DataFrame) -> DataFrame:
    """Add ``record_id`` and ``topic``, looking up CSV topics by ID in the JSON and SQL files of all nodes."""
    is_csv = col("file_format") == "csv"
    csv_lines = lookup_join(
        parse_line_prefix(lines.filter(is_csv)).drop("topic"),
        topics_by_id(lines),
        ["record_id"],
        "left",
    )
    return parse_line_prefix(lines.filter(~is_csv)).unionByName(csv_lines)


def find_count_mismatches(lines: DataFrame) -> DataFrame:
    """Find records whose counts differ across a node's three files, and flag whether any node has them in all three."""
    identified = parse_line_prefix(lines).filter(col("record_id").isNotNull())
    counts = {
        f"{name}_lines": count_if(col("file_format") == name)
        for name in ("csv", "sql", "json")
    }
    per_node = identified.groupBy("node_id", "record_id").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    # Each window partition has one row per node, regardless of how many duplicates a record has.
    complete_on_any_node = bool_or(least(*counts) > 0).over(
        Window.partitionBy("record_id")
    )
    return per_node.withColumn("complete_somewhere", complete_on_any_node).filter(
        least(*counts) < greatest(*counts)
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Return JSON lines with ``topic`` and ``record_id``, both null unless the line is one complete object with an ID."""
    json_lines = lines.filter(col("file_format") == "json")
    parsed = with_columns_computed_once(
        json_lines, _ids=parse_object(col("line"), ID_FIELDS.values())
    )
    ids = {
        name: cast_member(col("_ids")[field], STRING)
        for name, field in ID_FIELDS.items()
    }
    topic = coalesce(
        *[when(record_id.isNotNull(), name) for name, record_id in ids.items()]
    )
    return with_columns_computed_once(
        parsed, topic=topic, record_id=coalesce(*ids.values())
    ).drop("_ids")


def deduplicate_lines(records: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`parse_json_lines`, counting each line's ``copies`` and distinct ``nodes``."""
    return records.groupBy("line", "topic", "record_id").agg(
        F.count("*").alias("copies"), count_distinct("node_id").alias("nodes")
    )


def with_replay_topic(lines: DataFrame) -> DataFrame:
    """Add ``topic`` for lines that can be replayed unchanged, and null for all others.

    A replayable line is a single flat JSON object with unique keys whose first field is a string ID.
    """
    line = col("line")
    with_keys = with_columns_computed_once(
        lines,
        _names=when(extract_flat_values(line).isNotNull(), json_object_keys(line)),
    )
    is_replayable = (array_distinct("_names") == col("_names")) & (
        get(extract_unquoted_values(line), 0) == ""
    )
    topic = when(is_replayable, _map_lookup(get("_names", 0), _TOPIC_BY_ID_FIELD))
    return with_columns_computed_once(with_keys, topic=topic).drop("_names")


def rebuild_envelopes(records: DataFrame) -> DataFrame:
    """Build ``(topic, value)`` envelopes containing each replayable JSON line and its raw values as CSV and SQL."""

    def join_quoted_values(quote_char: str, null_replacement: str) -> Column:
        def quote(value: Column) -> Column:
            return concat(
                lit(quote_char),
                replace(value, lit(quote_char), lit(2 * quote_char)),
                lit(quote_char),
            )

        return array_join(transform("values", quote), ",", null_replacement)

    line = col("line")
    values = zip_with(
        extract_flat_values(line),
        extract_unquoted_values(line),
        lambda value, unquoted: when(unquoted != "null", value),
    )
    prefix = _map_lookup(
        col("topic"), {topic.name: insert_prefix(topic.table) for topic in TOPICS}
    )
    sql = concat(prefix, join_quoted_values("'", "NULL"), lit(");"))
    envelope = to_json(
        struct(
            line.alias("json"),
            join_quoted_values('"', '""').alias("csv"),
            sql.alias("sql"),
        )
    )
    return with_columns_computed_once(records, values=values).select(
        "topic", envelope.alias("value")
    )


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
