"""Subqueries and expressions shared across SQL statements."""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType

from watchweir.schemas import EVENT_SCHEMA, TOPIC_NAMES, Topic

_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"([01]\d|2[0-3]):\d\d:\d\d"

TOPIC_LIST_SQL = ", ".join(f"'{name}'" for name in TOPIC_NAMES)
WORDS = "regexp_extract_all(lower(payload), '[a-z0-9]+')"
SENSOR_KEY_SQL = "translate(mac_address_sensor, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SENSOR_SPEC_SQL = """
    SELECT s.*, coalesce(unit, '') AS unidad_medida,
           coalesce(low, 0)::DOUBLE AS valor_min, coalesce(high, 100)::DOUBLE AS valor_max
    FROM sensores s LEFT JOIN (VALUES
        ('Temperatura', '°C', -10, 45), ('Humedad', '%', 20, 95), ('Presión', 'hPa', 900, 1100),
        ('Luz', 'Lux', 0, 1000), ('Movimiento', 'Boolean', 0, 1)
    ) spec(kind, unit, low, high) ON kind = tipo_sensor"""

SALE_AMOUNTS_SQL = """
    SELECT *, cantidad * precio_unitario AS subtotal,
           subtotal * 0.16::DOUBLE AS impuesto, subtotal * 1.16::DOUBLE AS total
    FROM ventas"""

JSON_ELEMENTS_SQL = """
    SELECT file_name, modified_at, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (
        SELECT *, try(content::JSON) AS document, json_extract(document, '$[*]') AS elements
        FROM export_files WHERE ends_with(file_name, '.json')
    )
    WHERE json_type(document) = 'ARRAY' AND list_distinct(json_type(document, '$[*]')) = ['OBJECT']"""

ENVELOPES_SQL = """
    SELECT topic, partition_id, msg_offset, broker_time,
           coalesce(json_type(envelope, '$.json') = 'VARCHAR' AND json_type(envelope, '$.csv') = 'VARCHAR'
                    AND json_type(envelope, '$.sql') = 'VARCHAR', false) AS valid,
           CASE WHEN valid THEN envelope->>'json' END AS json_line,
           CASE WHEN valid THEN envelope->>'csv' END AS csv_line,
           CASE WHEN valid THEN envelope->>'sql' END AS sql_line,
           try(json_line::JSON) AS record
    FROM (SELECT *, try(decode(value)::JSON) AS envelope FROM topic_messages)"""


def distinct_sql(table: str) -> str:
    """Build a subquery that deduplicates the rows of ``table``."""
    return f"(SELECT DISTINCT * FROM {table})"


def to_utc_sql(timestamp_expr: str) -> str:
    """Build an expression that converts a timestamp to UTC."""
    return f"timezone('UTC', {timestamp_expr})"


def json_field_sql(json_expr: str, field: StructField) -> str:
    """Build an expression that extracts and casts a JSON field, yielding null if it is not in wire format."""
    type_expr = f"json_type({json_expr}, '$.{field.name}')"
    text_expr = f"({json_expr}->>'{field.name}')"
    is_string = f"{type_expr} = 'VARCHAR'"
    condition, sql_type = {
        "string": (is_string, "VARCHAR"),
        "int": (f"{type_expr} IN ('BIGINT', 'UBIGINT')", "INTEGER"),
        "bigint": (f"{type_expr} IN ('BIGINT', 'UBIGINT')", "BIGINT"),
        "double": (f"{type_expr} IN ('BIGINT', 'UBIGINT', 'DOUBLE')", "DOUBLE"),
        "decimal(10,2)": (
            rf"{is_string} AND regexp_full_match({text_expr}, '-?\d+\.\d\d')",
            "DECIMAL(10,2)",
        ),
        "timestamp": (
            rf"regexp_full_match({text_expr}, '{_DATE}T{_CLOCK}\.\d{{3}}Z')",
            "TIMESTAMP",
        ),
        "timestamp_ntz": (
            f"regexp_full_match({text_expr}, '{_DATE} {_CLOCK}')",
            "TIMESTAMP",
        ),
    }[field.dataType.simpleString()]
    return f"CASE WHEN {condition} THEN try_cast({text_expr} AS {sql_type}) END"


def json_fields_sql(json_expr: str, schema: StructType) -> str:
    """Build a select list that applies :func:`json_field_sql` to every field in ``schema``."""
    return ", ".join(
        f'{json_field_sql(json_expr, field)} AS "{field.name}"' for field in schema
    )


def as_text(field: StructField) -> str:
    """Build an expression that serializes a column to its wire-format string."""
    column = f'"{field.name}"'
    normalized_number = (
        rf"regexp_replace({column}::VARCHAR, '\.0$', '').regexp_replace('^-0$', '0')"
    )
    return {
        "timestamp": f"strftime({to_utc_sql(column)}, '%Y-%m-%dT%H:%M:%S.%gZ')",
        "timestamp_ntz": f"strftime({column}, '%Y-%m-%d %H:%M:%S')",
        "double": f"{normalized_number}.regexp_replace('-?nan', 'NaN').replace('inf', 'Infinity')",
    }.get(field.dataType.simpleString(), f"{column}::VARCHAR")


def string_literal_sql(field: StructField) -> str:
    """Build an expression that quotes a column's wire-format value as a standard SQL string literal."""
    return f"'''' || replace({as_text(field)}, '''', '''''') || ''''"


def encoded_lines_sql(topic: Topic) -> str:
    """Build a query returning ``(topic, record_id, json_line, csv_line, sql_line)`` per row of a topic's table."""
    source = {
        "ventas": f"({SALE_AMOUNTS_SQL})",
        "sensores": f"({SENSOR_SPEC_SQL})",
    }.get(topic.name, topic.table)
    json_parts, csv_parts, sql_parts = [], [], []
    for field in topic.schema:
        text_expr = as_text(field)
        is_unquoted = field.dataType.simpleString() in ("int", "double", "boolean")
        unquoted_value = f"regexp_replace({text_expr}, 'NaN|-?Infinity', 'null')"
        json_value = unquoted_value if is_unquoted else f"to_json({text_expr})::VARCHAR"
        json_parts.append(f"""'"{field.name}":' || coalesce({json_value}, 'null')""")
        csv_parts.append(
            f"""'"' || coalesce(replace({text_expr}, '"', '""'), '') || '"'"""
        )
        sql_parts.append(f"coalesce({string_literal_sql(field)}, 'NULL')")
    return f"""
        SELECT '{topic.name}' AS topic, {topic.id_field} AS record_id,
               '{{' || concat_ws(',', {", ".join(json_parts)}) || '}}' AS json_line,
               concat_ws(',', {", ".join(csv_parts)}) AS csv_line,
               'INSERT INTO {topic.table} VALUES (' || concat_ws(',', {", ".join(sql_parts)}) || ');' AS sql_line
        FROM {source}"""


JSON_EVENTS_SQL = f"SELECT file_name, modified_at, place, {json_fields_sql('element', EVENT_SCHEMA)} FROM ({JSON_ELEMENTS_SQL})"
