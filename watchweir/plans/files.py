"""Queries that write, load, validate and merge export files of security events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, substring_index

from watchweir.analytics.validation import find_conflicting_events
from watchweir.jobs.event_store import EventStore
from watchweir.jobs.exports import export_events, read_export
from watchweir.jobs.loads import load_events, parse_events, validate_events
from watchweir.operators.rows import union_all
from watchweir.plans.sql_parts import (
    JSON_ELEMENTS_SQL,
    JSON_EVENTS_SQL,
    string_literal_sql,
    as_text,
    distinct_sql,
)
from watchweir.schemas import EVENT_SCHEMA, EVENT_TABLE, FORMATS, LONG, STRING
from watchweir.sources.csv_files import csv_records, write_csv
from watchweir.sources.folders import file_manifest, list_folder
from watchweir.sources.json_files import infer_json_schema
from watchweir.sources.sql_files import STANDARD, insert_statements, write_sql_dump
from watchweir.sources.tables import read_events, read_table
from watchweir.workspace import new_folder


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def export_security_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as JSON arrays, CSV and an SQL dump, and read all three back."""
    output_dir = new_folder(spark, "export")
    export_events(read_events(spark, data_dir), output_dir)
    return read_export(spark, output_dir)


_EMPTY_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in EVENT_SCHEMA
    if field.dataType == STRING
)
EXPORT_SECURITY_EVENTS_SQL = f"""
    WITH exported AS (
        SELECT DISTINCT * REPLACE (date_trunc('second', "timestamp") AS "timestamp") FROM eventos_seguridad
    )
    SELECT 'json' AS file_format, * FROM exported
    UNION ALL SELECT 'sql', * FROM exported
    UNION ALL SELECT 'csv', * REPLACE ({_EMPTY_AS_NULL}) FROM exported"""


def export_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every row as CSV and return the exact text of each written record."""
    output_dir = new_folder(spark, "export")
    write_csv(read_events(spark, data_dir), output_dir)
    records = csv_records(list_folder(spark, output_dir))
    return records.select(
        substring_index("record", ",", 1).try_cast("long"), "record"
    ).toDF("id", "csv_record")


_CSV_FIELDS = ", ".join(
    rf"""CASE WHEN regexp_matches({text}, '[,"\r\n]') THEN '"' || replace({text}, '"', '""') || '"'
         ELSE coalesce({text}, '') END"""
    for text in map(as_text, EVENT_SCHEMA)
)
EXPORT_EVENTS_CSV_SQL = (
    f"SELECT id, concat_ws(',', {_CSV_FIELDS}) AS csv_record FROM eventos_seguridad"
)


def export_events_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated events as a standard SQL script and return the exact text of each written INSERT."""
    output_dir = new_folder(spark, "export")
    write_sql_dump(
        read_events(spark, data_dir).distinct(),
        output_dir,
        EVENT_TABLE,
        primary_key="id",
    )
    statements = insert_statements(list_folder(spark, output_dir), STANDARD)
    return statements.select(
        regexp_extract("statement", r"\(([^,]*)", 1).try_cast("long").alias("id"),
        "statement",
    )


_SQL_LITERALS = ", ".join(
    f"coalesce({as_text(field) if field.dataType == LONG else string_literal_sql(field)}, 'NULL')"
    for field in EVENT_SCHEMA
)
EXPORT_EVENTS_SQL_DUMP_SQL = f"""
    SELECT DISTINCT id,
           'INSERT INTO eventos_seguridad VALUES (' || concat_ws(', ', {_SQL_LITERALS}) || ');' AS statement
    FROM eventos_seguridad"""


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every export file with its size and line count."""
    return file_manifest(read_table(spark, data_dir, "export_files"))


EXPORT_MANIFEST_SQL = r"""
    SELECT file_name, strlen(content) AS size_bytes, size_bytes / 1048576 AS size_mib,
           len(regexp_extract_all(content, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')) AS line_count
    FROM export_files ORDER BY file_name"""


def load_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON array files into a typed table, quarantining unreadable files."""
    return load_events(
        _read_export_files(spark, data_dir), "json", new_folder(spark, "load")
    ).accepted


LOAD_JSON_EXPORTS_SQL = (
    f"SELECT * EXCLUDE (modified_at, place) FROM ({JSON_EVENTS_SQL})"
)


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a typed table, quarantining malformed records."""
    return load_events(
        _read_export_files(spark, data_dir), "csv", new_folder(spark, "load")
    ).accepted


def load_sql_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed events from the SQL dumps without a database, quarantining malformed statements."""
    return load_events(
        _read_export_files(spark, data_dir), "sql", new_folder(spark, "load")
    ).accepted


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the JSON exports and report schema drift, such as mixed types and missing fields."""
    return infer_json_schema(_read_export_files(spark, data_dir))


INFER_EXPORT_SCHEMA_SQL = f"""
    WITH elements AS ({JSON_ELEMENTS_SQL}),
    members AS (
        SELECT m.key AS field,
               if(m.type = 'UBIGINT', if(try_cast(m.value AS BIGINT) IS NULL, 'DOUBLE', 'BIGINT'), m.type) AS kind
        FROM elements, json_each(element) m
    )
    SELECT field,
           CASE string_agg(DISTINCT kind ORDER BY kind) FILTER (kind <> 'NULL')
               WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT,DOUBLE' THEN 'double'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct' ELSE 'string'
           END AS inferred_type,
           (SELECT count(*) FROM elements) - count(*) AS missing,
           count(*) FILTER (kind = 'NULL') AS nulls,
           count(*) FILTER (kind IN ('BIGINT', 'DOUBLE')) AS numbers,
           count(*) FILTER (kind = 'VARCHAR') AS strings,
           count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS others
    FROM members GROUP BY field"""


def validate_security_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the events into a clean and a quarantine table, and report each event's failed columns."""
    tables = validate_events(
        read_events(spark, data_dir), new_folder(spark, "validation")
    )
    return union_all(tables).select("id", "is_valid", "failed_columns")


VALIDATE_SECURITY_EVENTS_SQL = r"""
    SELECT DISTINCT id, failed_columns = '' AS is_valid, failed_columns FROM (
        SELECT id, concat_ws(',',
            if("timestamp" IS NOT NULL, NULL, 'timestamp'),
            if(regexp_full_match(ip_origen || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}'), NULL, 'ip_origen'),
            if(regexp_full_match(ip_destino || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}'), NULL, 'ip_destino'),
            if(puerto_destino BETWEEN 1 AND 65535, NULL, 'puerto_destino'),
            if(length(protocolo) <= 20, NULL, 'protocolo'),
            if(length(tipo_ataque) <= 50, NULL, 'tipo_ataque'),
            if(length(usuario) <= 50, NULL, 'usuario'),
            if(length(sistema_destino) <= 50, NULL, 'sistema_destino'),
            if(severidad IN ('CRÍTICA', 'ALTA', 'MEDIA', 'BAJA', 'INFORMATIVA'), NULL, 'severidad'),
            if(estado IN ('Detectado', 'Bloqueado', 'Mitigado', 'Investigando', 'Resuelto', 'Falso Positivo'),
               NULL, 'estado'),
            if(payload IS NOT NULL, NULL, 'payload'),
            if(bytes_transferidos BETWEEN 0 AND 2147483647, NULL, 'bytes_transferidos'),
            if(regexp_full_match(hash_md5, '[0-9a-f]{32}'), NULL, 'hash_md5')
        ) AS failed_columns
        FROM eventos_seguridad
    )"""


def conflicting_export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event ids with conflicting values across export files of any format, and the columns that differ."""
    files = _read_export_files(spark, data_dir)
    parsed = union_all(parse_events(files, file_format) for file_format in FORMATS)
    return find_conflicting_events(parsed.filter(col("refused").isNull()))


def merge_exports_into_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an event store, upsert the JSON exports into it and report the merge action for each id."""
    store = EventStore(spark, new_folder(spark, "event-store")).seed(
        read_events(spark, data_dir)
    )
    return store.merge(_read_export_files(spark, data_dir)).accepted


MERGE_EXPORTS_INTO_EVENTS_SQL = f"""
    WITH stored AS {distinct_sql("eventos_seguridad")},
    winners AS (
        SELECT * EXCLUDE (file_name, modified_at, place) FROM ({JSON_EVENTS_SQL}) WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, file_name DESC, place DESC) = 1
    ),
    changes AS (FROM winners EXCEPT FROM stored)
    SELECT *, if(id IN (SELECT id FROM stored), 'updated', 'inserted') AS action FROM changes
    UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changes USING (id)"""
