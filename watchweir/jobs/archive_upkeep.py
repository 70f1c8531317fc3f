"""Jobs that convert the consumer nodes' legacy mixed-topic archives into queryable datasets."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from watchweir.messages.node_archives import (
    deduplicate_lines,
    parse_json_lines,
    rebuild_envelopes,
    with_replay_topic,
    with_topics,
)
from watchweir.messages.recovery import (
    flag_lost_records,
    parse_recovered_records,
    find_unmatched_texts,
)
from watchweir.schemas import ARCHIVE_LINE_SCHEMA, FORMATS, TOPIC_NAMES, TOPICS
from watchweir.session import run_concurrently
from watchweir.sources.filesystem import reserve_output_path
from watchweir.sources.folders import list_folder
from watchweir.sources.pieces import cut_at_line_ends, split_lines, with_record_numbers
from watchweir.sources.tables import ValidationResult, save_table
from watchweir.sources.topics import TopicStore
from watchweir.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

_NODE_FILE_PATTERN = rf"\Adata_node(0|-?[1-9]\d*)\.({'|'.join(FORMATS)})\z"


class RebuiltRecords(NamedTuple):
    """Recovered records keyed by topic name, and the quarantined archive entries that could not be recovered."""

    tables: dict[str, DataFrame]
    quarantined: DataFrame


def load_node_archives(
    spark: SparkSession, archive_dir: str, folder: str
) -> ValidationResult:
    """Load the ``data_node<n>.<format>`` files in ``archive_dir`` into the ``archive_lines`` table.

    Files may be of any size, and their lines are preserved byte for byte. ``folder`` can then be used as
    the data folder for the other jobs in this module. Files with other names are listed in ``other_files``.
    """
    node_id, file_format = (
        regexp_extract("file_name", _NODE_FILE_PATTERN, group) for group in (1, 2)
    )
    node_id = node_id.try_cast("long")
    with scratch_scope():
        files_df = materialize(list_folder(spark, archive_dir))
        skipped_df = save_table(
            files_df.filter(node_id.isNull()).select("file_name"), folder, "other_files"
        )
        if num_skipped := skipped_df.count():
            logger.warning(
                "Skipped %d files that are not node archives, listed in %s/other_files",
                num_skipped,
                folder,
            )
        lines = materialize(
            split_lines(cut_at_line_ends(files_df.filter(node_id.isNotNull())))
        )
        numbered_df = with_record_numbers(lines, "line_no", lit(True)).select(
            node_id, file_format, "line_no", "line"
        )
        return ValidationResult(
            save_table(
                numbered_df.toDF(*ARCHIVE_LINE_SCHEMA.names),
                folder,
                "archive_lines.parquet",
            ),
            skipped_df,
        )


def replay_archives(
    lines: DataFrame, destination: TopicStore, folder: str
) -> DataFrame:
    """Republish each distinct archived JSON record as a complete envelope and return the quarantined lines."""
    json_lines_df = lines.filter(col("file_format") == "json")
    with scratch_scope():
        valid_df, invalid_df = _split_by_topic_validity(
            materialize(with_replay_topic(json_lines_df))
        )
        quarantined_df = save_table(invalid_df, folder, "quarantine")
        destination.publish(
            rebuild_envelopes(valid_df.select("topic", "line").distinct())
        )
    return quarantined_df


def split_by_topic(lines: DataFrame, folder: str) -> ValidationResult:
    """Write the lines verbatim to ``archives/file_format=<f>/topic=<t>/`` and quarantine those without a topic."""
    valid_df, invalid_df = _split_by_topic_validity(materialize(with_topics(lines)))
    partition_cols = ("file_format", "topic")
    sorted_df = valid_df.sortWithinPartitions(
        *partition_cols, "node_id", "line_no"
    ).select(*partition_cols, "line")
    sorted_df.write.partitionBy(*partition_cols).text(
        f"{folder}/archives", lineSep="\n"
    )
    return ValidationResult(valid_df, save_table(invalid_df, folder, "quarantine"))


def compact_json_archives(lines: DataFrame, folder: str) -> ValidationResult:
    """Write deduplicated JSON records to ``archives/topic=<t>/`` and quarantine invalid lines.

    Both outputs overwrite those of any previous compaction.
    """
    archive_path, quarantine_path = (
        reserve_output_path(lines.sparkSession, folder, name)
        for name in ("archives", "quarantine")
    )
    valid_df, invalid_df = _split_by_topic_validity(
        materialize(parse_json_lines(lines))
    )
    compacted_df = materialize(deduplicate_lines(valid_df))
    writer = (
        compacted_df.select("topic", "line")
        .write.partitionBy("topic")
        .option("partitionOverwriteMode", "static")
    )
    writer.mode("overwrite").text(archive_path, lineSep="\n")
    invalid_df.write.mode("overwrite").parquet(quarantine_path)
    return ValidationResult(compacted_df, invalid_df)


def rebuild_lost_records(lines: DataFrame, folder: str) -> RebuiltRecords:
    """Recover records that exist only in the CSV or SQL archives and write one typed table per topic."""
    with scratch_scope():
        flagged_df = materialize(
            flag_lost_records(materialize(find_unmatched_texts(lines)), lines)
        )
        invalid_df = flagged_df.filter(col("unusable").isNotNull()).select(
            "node_id", "file_format", "line_no", "unusable", "is_unconfirmed"
        )
        quarantined_df, *tables = run_concurrently(
            lines.sparkSession,
            partial(save_table, invalid_df, folder, "quarantine"),
            *[
                partial(
                    save_table,
                    parse_recovered_records(flagged_df, topic),
                    folder,
                    topic.table,
                )
                for topic in TOPICS
            ],
        )
    return RebuiltRecords(dict(zip(TOPIC_NAMES, tables)), quarantined_df)


def _split_by_topic_validity(lines: DataFrame) -> ValidationResult:
    has_topic = col("topic").isNotNull()
    return ValidationResult(
        lines.filter(has_topic), lines.filter(~has_topic).drop("topic")
    )
