"""Recover records from the legacy CSV and SQL archives when their JSON line is missing.

These archives have no escaping: quotes inside values are written as is, a newline in a value splits
the record across lines, and null is the literal ``null``. Values are therefore split only on a full
separator, ``","`` or ``','``. A value containing one format's separator corrupts that format, so the
record is recovered from the other. Text that does not parse into exactly its topic's fields is
reported as unusable, with no attempt to repair it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    get,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructField

from watchweir.functions.strict_json import extract_flat_values
from watchweir.functions.wire import parse_wire_text
from watchweir.messages.node_archives import (
    parse_json_lines,
    topics_by_id,
    parse_line_prefix,
)
from watchweir.operators.joins import lookup_join
from watchweir.operators.rows import with_columns_computed_once
from watchweir.operators.running import LastValue, RunningSum, with_running_by_number
from watchweir.schemas import STRING, TOPICS, Topic
from watchweir.workspace import materialize

# Regexes for each format's record prefix, value separator and record suffix.
_DELIMITERS = {
    "csv": ('"', '","', '"'),
    "sql": (r"INSERT INTO \w+ VALUES \('", "','", r"'\);"),
}
_FILE_KEYS = ("node_id", "file_format")
_MIN_TYPE_MATCH_SCORE = 2


def find_unmatched_texts(lines: DataFrame) -> DataFrame:
    """Return CSV and SQL texts, with multiline records merged, whose values match no JSON line on any node.

    Each row has its location (``node_id``, ``file_format``, ``line_no``) and ``text``. Valid records
    have ``topic``, ``record_id`` and ``values``. For all other rows, the text is copied to ``unusable``.
    """
    parsed_lines = _with_parsed_values(
        parse_line_prefix(lines.filter(col("file_format").isin(*_DELIMITERS))), "line"
    )
    json_lines = lines.filter(col("file_format") == "json")
    json_digests = materialize(
        json_lines.select(
            _digest(extract_flat_values(col("line"))).alias("digest")
        ).distinct()
    )
    # Nearly all lines are complete records with a matching JSON line, so only sort and merge the remainder.
    unmatched = materialize(parsed_lines.join(json_digests, "digest", "left_anti"))
    merged = _with_parsed_values(
        _merge_multiline_records(unmatched.filter(col("values").isNull())), "text"
    ).join(json_digests, "digest", "left_anti")
    texts = unmatched.filter(col("values").isNotNull()).unionByName(merged)
    texts = texts.withColumn(
        "values", transform("values", lambda value: when(value != "null", value))
    )

    with_id_topic = lookup_join(
        texts,
        topics_by_id(lines).withColumnRenamed("topic", "named_topic"),
        ["record_id"],
        "left",
    )
    resolved = with_columns_computed_once(
        with_id_topic,
        best_topic=coalesce("topic", "named_topic", _infer_topic_from_types()),
    )
    field_count = coalesce(
        *[when(col("best_topic") == topic.name, len(topic.schema)) for topic in TOPICS]
    )
    is_valid_record = col("record_id").isNotNull() & (size("values") == field_count)
    return resolved.select(
        *_FILE_KEYS,
        "line_no",
        "text",
        "record_id",
        "values",
        when(is_valid_record, col("best_topic")).alias("topic"),
        when(~is_valid_record.eqNullSafe(True), col("text")).alias("unusable"),
    )


def flag_lost_records(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``recovered_from``, the source formats, to each lost record in the output of :func:`find_unmatched_texts`.

    If a JSON line with the same ID exists, a single differing text may be corrupt, so CSV and SQL
    must agree for it to count as a lost version of that record. Otherwise it is marked ``unusable``,
    and ``is_unconfirmed`` distinguishes it from malformed text.
    """
    record_keys = ["topic", "record_id", "values"]
    record_formats = (
        texts.filter(col("topic").isNotNull())
        .groupBy(*record_keys)
        .agg(sort_array(collect_set("file_format")).alias("formats"))
    )
    json_ids = (
        parse_json_lines(lines)
        .select("record_id", lit(True).alias("has_json"))
        .distinct()
    )
    is_unconfirmed = (
        col("has_json") & (size("formats") < len(_DELIMITERS))
    ).eqNullSafe(True)
    return (
        lookup_join(
            texts,
            lookup_join(record_formats, json_ids, ["record_id"], "left"),
            record_keys,
            "left",
        )
        .withColumns(
            {
                "is_unconfirmed": is_unconfirmed,
                "recovered_from": when(~is_unconfirmed, array_join("formats", ",")),
                "unusable": when(is_unconfirmed, col("text")).otherwise(
                    col("unusable")
                ),
            }
        )
        .drop("formats", "has_json")
    )


def parse_recovered_records(flagged_texts: DataFrame, topic: Topic) -> DataFrame:
    """Parse a topic's distinct lost records from :func:`flag_lost_records` into its schema, keeping ``recovered_from``."""
    values = col("values")
    fields = [
        parse_wire_text(values[index], field.dataType).alias(field.name)
        for index, field in enumerate(topic.schema)
    ]
    recovered = flagged_texts.filter(
        (col("topic") == topic.name) & col("recovered_from").isNotNull()
    )
    return (
        recovered.select("values", "recovered_from")
        .distinct()
        .select(*fields, "recovered_from")
    )


def _digest(values: Column) -> Column:
    return unhex(sha2(to_json(values), 256))


def _with_parsed_values(df: DataFrame, text_column: str) -> DataFrame:
    """Add the parsed ``values`` and their ``digest`` where the text is exactly one complete record."""
    field_counts = [len(topic.schema) for topic in TOPICS]
    values_by_format = []
    for file_format, (prefix, separator, suffix) in _DELIMITERS.items():
        quote = separator[0]
        value_pattern = f"(?:[^{quote}]++|(?!{separator}){quote})*+"
        last_value_pattern = rf"(?:[^{quote}]++|(?!{separator}|{suffix}\z){quote})*+"
        record_pattern = rf"\A{prefix}((?:{value_pattern}{separator}){{{min(field_counts) - 1},{max(field_counts) - 1}}}?{last_value_pattern}){suffix}\z"
        values = split(
            get(regexp_extract_all(text_column, lit(record_pattern), 1), 0), separator
        )
        values_by_format.append(when(col("file_format") == file_format, values))
    parsed = with_columns_computed_once(df, values=coalesce(*values_by_format))
    return parsed.withColumnRenamed(text_column, "text").withColumn(
        "digest", _digest(col("values"))
    )


def _merge_multiline_records(fragments: DataFrame) -> DataFrame:
    """Concatenate consecutive fragments from the line that starts a record through the line that ends it.

    Fragments outside such a range remain separate rows, so a group never spans more than one record.
    """
    separator_counts, suffix_checks = [], []
    for file_format, (_, separator, suffix) in _DELIMITERS.items():
        values = split("text", separator)
        is_format = col("file_format") == file_format
        separator_counts.append(when(is_format, size(values) - 1))
        suffix_checks.append(
            when(is_format, element_at(values, -1).rlike(rf"{suffix}\z"))
        )
    with_counts = fragments.withColumns(
        {"separators": coalesce(*separator_counts), "one": lit(1)}
    )
    with_totals = with_running_by_number(
        with_counts,
        _FILE_KEYS,
        "line_no",
        seen=RunningSum("separators"),
        rank=RunningSum("one"),
    )

    # Gaps and islands: line number minus rank identifies each run of consecutive fragments.
    run_id = col("line_no") - col("rank")
    start_marker = struct(
        "line_no", run_id.alias("run"), (col("seen") - col("separators")).alias("seen")
    )
    with_markers = materialize(
        with_totals.withColumn(
            "opening", when(col("record_id").isNotNull(), start_marker)
        )
    )
    with_start = with_running_by_number(
        with_markers, _FILE_KEYS, "line_no", start=LastValue("opening")
    )
    field_counts = [len(topic.schema) for topic in TOPICS]
    has_valid_field_count = (col("seen") - col("start.seen") + 1).between(
        min(field_counts), max(field_counts)
    )
    is_record_end = (
        coalesce(*suffix_checks) & has_valid_field_count & (run_id == col("start.run"))
    )
    with_start = materialize(
        with_start.withColumns({"closes": is_record_end, "start": col("start.line_no")})
    )

    record_ends = (
        with_start.filter("closes")
        .groupBy(*_FILE_KEYS, "start")
        .agg(F.min("line_no").alias("end"))
    )
    first_line = when(col("line_no") <= col("end"), col("start")).otherwise(
        col("line_no")
    )
    return (
        lookup_join(with_start, record_ends, [*_FILE_KEYS, "start"], "left")
        .groupBy(*_FILE_KEYS, first_line.alias("first_line"))
        .agg(
            array_join(
                sort_array(collect_list(struct("line_no", "text")))["text"], "\n"
            ).alias("text"),
            F.max("record_id").alias("record_id"),
            F.max("topic").alias("topic"),
        )
        .withColumnRenamed("first_line", "line_no")
    )


def _infer_topic_from_types() -> Column:
    """Infer the topic whose time, numeric and boolean fields best match the values; a fallback for CSV records."""
    values, candidates = col("values"), []
    for topic in TOPICS:
        field_scores = [
            _type_match_score(get(values, index), field)
            for index, field in enumerate(topic.schema)
            if field.dataType != STRING
        ]
        score = when(size(values) == len(topic.schema), sum(field_scores))
        candidates.append(struct(score.alias("score"), lit(topic.name).alias("topic")))
    return array_max(
        F.filter(
            array(*candidates),
            lambda candidate: candidate["score"] >= _MIN_TYPE_MATCH_SCORE,
        )
    )["topic"]


def _type_match_score(value: Column, field: StructField) -> Column:
    return (
        when(value.isNull(), 0)
        .when(parse_wire_text(value, field.dataType).isNull(), -1)
        .otherwise(1)
    )
