"""Plans for encoding, publishing, archiving and auditing topic messages, and for maintaining existing archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit

from watchweir.functions.wire import WireRecord
from watchweir.jobs import archive_upkeep, publishing
from watchweir.messages import audits, envelopes, node_archives
from watchweir.operators.rows import union_all
from watchweir.plans.sql_parts import (
    ENVELOPES_SQL,
    TOPIC_LIST_SQL,
    encoded_lines_sql,
    json_field_sql,
    to_utc_sql,
)
from watchweir.schemas import (
    ID_FIELDS,
    LOGS,
    MESSAGE_POSITION_COLUMNS,
    PEOPLE,
    SALES,
    TOPICS,
    TRANSACTIONS,
)
from watchweir.sources.tables import read_table, stream_table
from watchweir.sources.topics import FolderTopics
from watchweir.streaming.archive import TopicArchive
from watchweir.workspace import new_folder


def people_to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the people table as JSON Lines in wire format and return the written lines."""
    output_dir = new_folder(spark, "people")
    envelopes.to_json_lines(read_table(spark, data_dir, PEOPLE.table)).write.text(
        output_dir
    )
    lines = spark.read.text(output_dir, lineSep="\n").toDF("json_line")
    return lines.select(
        get_json_object("json_line", f"$.{PEOPLE.id_field}").alias(PEOPLE.id_field),
        "json_line",
    )


PEOPLE_TO_JSON_LINES_SQL = (
    f"SELECT record_id AS id_persona, json_line FROM ({encoded_lines_sql(PEOPLE)})"
)


def sales_to_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each sale, including its derived amounts, to the CSV line used in its envelope."""
    sales = envelopes.with_derived_fields(
        read_table(spark, data_dir, SALES.table), SALES
    )
    return envelopes.to_csv_lines(sales, keep=[SALES.id_field])


SALES_TO_CSV_LINES_SQL = (
    f"SELECT record_id AS id_venta, csv_line FROM ({encoded_lines_sql(SALES)})"
)


def logs_to_insert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each log record to the INSERT statement used in its envelope."""
    return envelopes.to_insert_statements(
        read_table(spark, data_dir, LOGS.table), LOGS, keep=[LOGS.id_field]
    )


LOGS_TO_INSERT_STATEMENTS_SQL = (
    f"SELECT record_id AS id_log, sql_line FROM ({encoded_lines_sql(LOGS)})"
)


def transactions_to_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each bank transaction as a message envelope ready for publishing."""
    transactions = read_table(spark, data_dir, TRANSACTIONS.table)
    return envelopes.encode_envelopes(
        transactions, TRANSACTIONS, keep=[TRANSACTIONS.id_field]
    )


TRANSACTIONS_TO_ENVELOPES_SQL = f"""
    SELECT record_id AS id_trx, topic,
           json_object('json', json_line, 'csv', csv_line, 'sql', sql_line)::VARCHAR AS value
    FROM ({encoded_lines_sql(TRANSACTIONS)})"""


def publish_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five record tables to a file-based topic store and read the messages back."""
    topics = FolderTopics(new_folder(spark, "topics"))
    publishing.publish_records(publishing.read_record_tables(spark, data_dir), topics)
    return _read_published_messages(spark, topics)


def _read_published_messages(spark: SparkSession, topics: FolderTopics) -> DataFrame:
    messages = envelopes.with_record_fields(
        envelopes.decode_envelopes(topics.read(spark)), record_id=ID_FIELDS
    )
    return messages.select("topic", "record_id", *envelopes.LINE_COLUMNS)


PUBLISH_TOPIC_RECORDS_SQL = " UNION ALL ".join(
    encoded_lines_sql(topic) for topic in TOPICS
)


def archive_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into the JSON, CSV and SQL archives and return the archived lines."""
    archive = TopicArchive(spark, new_folder(spark, "archive"))
    return archive.drain(stream_table(spark, data_dir, "topic_messages")).lines()


ARCHIVE_TOPIC_STREAM_SQL = f"""
    SELECT topic, file_format, unnest(string_split(text, chr(10))) AS line FROM (
        SELECT topic, unnest(['json', 'csv', 'sql']) AS file_format, unnest([json_line, csv_line, sql_line]) AS text
        FROM ({ENVELOPES_SQL}) WHERE valid AND topic IN ({TOPIC_LIST_SQL})
    )"""


def publish_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five record tables, archive the messages and return a per-record reconciliation."""
    output_dir = new_folder(spark, "flow")
    topics = FolderTopics(f"{output_dir}/topics")
    archive = TopicArchive(spark, f"{output_dir}/archive")
    return publishing.publish_and_archive(
        publishing.read_record_tables(spark, data_dir), topics, archive
    )


PUBLISH_AND_ARCHIVE_SQL = " UNION ALL ".join(
    f"""SELECT '{topic.name}' AS topic, {topic.id_field} AS record_id, count(*) AS copies,
               date_trunc('millisecond', {to_utc_sql(f"max({topic.time_field})")}) AS record_time
        FROM {topic.table} GROUP BY record_id"""
    for topic in TOPICS
)


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its JSON, CSV and SQL lines, flagging invalid envelopes."""
    decoded = envelopes.decode_envelopes(read_table(spark, data_dir, "topic_messages"))
    return decoded.select(*MESSAGE_POSITION_COLUMNS, "valid", *envelopes.LINE_COLUMNS)


DECODE_ENVELOPES_SQL = f"SELECT * EXCLUDE (broker_time, record) FROM ({ENVELOPES_SQL})"


def audit_envelope_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each message's CSV and SQL encodings match its JSON record and are safe to load."""
    return audits.audit_encodings(read_table(spark, data_dir, "topic_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from each topic partition."""
    return audits.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


TOPIC_OFFSET_GAPS_SQL = f"""
    SELECT topic, partition_id,
           lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS first_missing,
           msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing, {to_utc_sql("broker_time")} AS resumed_at
    FROM topic_messages QUALIFY missing > 0"""


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, invalid messages, retries and partition skew per topic."""
    return audits.summarize_topic_health(read_table(spark, data_dir, "topic_messages"))


TOPIC_HEALTH_SQL = f"""
    SELECT topic, count(DISTINCT partition_id) AS partitions, count(*) AS messages,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes, count(*) FILTER (NOT valid) AS invalid,
           count(*) FILTER (valid) - count(DISTINCT value) FILTER (valid) AS retries,
           max(in_partition) / count(*) AS busiest_share
    FROM (SELECT *, count(*) OVER (PARTITION BY topic, partition_id) AS in_partition FROM topic_messages)
    JOIN ({ENVELOPES_SQL}) USING (topic, partition_id, msg_offset) GROUP BY topic"""


_LINE_STARTS = r"""
    SELECT node_id, file_format, line_no, nullif(found.id, '') AS record_id, topic
    FROM (
        SELECT *, CASE file_format
            WHEN 'csv' THEN regexp_extract(line, '^()"([0-9a-f-]{36})"', ['hint', 'id'])
            WHEN 'json' THEN regexp_extract(
                line, '^\{"(id_persona|id_venta|id_log|id_lecturas|id_trx)":"([0-9a-f-]{36})"', ['hint', 'id'])
            WHEN 'sql' THEN regexp_extract(
                line, '^INSERT INTO (personas|ventas|logs_sistema|sensores|transacciones) VALUES \(''([0-9a-f-]{36})''',
                ['hint', 'id'])
        END AS found FROM archive_lines
    ) LEFT JOIN (VALUES
        ('personas', 'id_persona'), ('ventas', 'id_venta'), ('logs-sistema', 'id_log'),
        ('sensores', 'id_lecturas'), ('transacciones', 'id_trx')
    ) topics(topic, id_field) ON found.hint IN (id_field, replace(topic, '-', '_'))"""


def split_archives_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the mixed-topic node archives into per-topic archives and return each line's assigned topic."""
    lines = archive_upkeep.split_by_topic(
        read_table(spark, data_dir, "archive_lines"), new_folder(spark, "split")
    )
    return union_all(lines).select(
        "node_id", "file_format", "line_no", "record_id", "topic"
    )


SPLIT_ARCHIVES_BY_TOPIC_SQL = f"""
    SELECT * REPLACE (if(file_format = 'csv', min(topic) OVER (PARTITION BY record_id), topic) AS topic)
    FROM ({_LINE_STARTS})"""


def reconcile_archive_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose counts differ across a node's JSON, CSV and SQL archives."""
    return node_archives.find_count_mismatches(
        read_table(spark, data_dir, "archive_lines")
    )


RECONCILE_ARCHIVE_FORMATS_SQL = f"""
    WITH counts AS (
        SELECT node_id, record_id, count(*) FILTER (file_format = 'csv') AS csv_lines,
               count(*) FILTER (file_format = 'sql') AS sql_lines, count(*) FILTER (file_format = 'json') AS json_lines
        FROM ({_LINE_STARTS}) WHERE record_id IS NOT NULL GROUP BY ALL
    )
    SELECT *, record_id IN (SELECT record_id FROM counts WHERE csv_lines * sql_lines * json_lines > 0)
           AS complete_somewhere
    FROM counts WHERE csv_lines <> sql_lines OR sql_lines <> json_lines"""


def compact_node_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all nodes' JSON Lines archives into one deduplicated archive per topic."""
    lines = read_table(spark, data_dir, "archive_lines")
    return archive_upkeep.compact_json_archives(
        lines, new_folder(spark, "compacted")
    ).accepted


_RECORD_IDS = ", ".join(json_field_sql("record", topic.schema[0]) for topic in TOPICS)
COMPACT_NODE_ARCHIVES_SQL = f"""
    SELECT line, [{TOPIC_LIST_SQL}][list_position([{_RECORD_IDS}], coalesce({_RECORD_IDS}))] AS topic,
           coalesce({_RECORD_IDS}) AS record_id, count(*) AS copies, count(DISTINCT node_id) AS nodes
    FROM (SELECT *, try(line::JSON) AS record FROM archive_lines WHERE file_format = 'json')
    WHERE record_id IS NOT NULL GROUP BY ALL"""


def replay_archives_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the nodes' archived records to a file-based topic store and read the messages back."""
    output_dir = new_folder(spark, "replay")
    topics = FolderTopics(f"{output_dir}/topics")
    archive_upkeep.replay_archives(
        read_table(spark, data_dir, "archive_lines"), topics, output_dir
    )
    return _read_published_messages(spark, topics)


def rebuild_records_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the CSV and SQL archives to recover records with no JSON line, and regenerate their JSON."""
    lines = read_table(spark, data_dir, "archive_lines")
    rebuilt = archive_upkeep.rebuild_lost_records(lines, new_folder(spark, "rebuilt"))
    return union_all(
        rebuilt.tables[topic.name].select(
            lit(topic.name).alias("topic"),
            col(topic.id_field).alias("record_id"),
            col(topic.time_field).alias("record_time"),
            "recovered_from",
            WireRecord(topic.schema).json().alias("json_line"),
        )
        for topic in TOPICS
    )
