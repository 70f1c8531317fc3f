"""Streaming jobs that use stored tables as sources and return their output once all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchweir.plans.sql_parts import (
    ENVELOPES_SQL,
    JSON_EVENTS_SQL,
    SENSOR_KEY_SQL,
    TOPIC_LIST_SQL,
    json_field_sql,
    json_fields_sql,
    distinct_sql,
    to_utc_sql,
)
from watchweir.schemas import (
    EVENT_TABLE,
    LOGS,
    PEOPLE,
    SALES,
    SENSORS,
    TOPICS,
    TRANSACTIONS,
)
from watchweir.sources.tables import read_table, stream_table
from watchweir.streaming.denials import DeniedThenPaid
from watchweir.streaming.record_metrics import (
    HourlyRevenue,
    LogErrorWindows,
    SensorStates,
)
from watchweir.streaming.security_totals import SecurityTotals
from watchweir.streaming.sessions import AttackSessions
from watchweir.streaming.topic_metrics import DeliveryLag, RunningCounts
from watchweir.streaming.topic_tables import PeopleTable, TopicTables
from watchweir.workspace import new_folder


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of consumed messages, per topic and overall."""
    job = RunningCounts(spark, new_folder(spark, "running-counts"))
    return job.drain(stream_table(spark, data_dir, "topic_messages")).read()


STREAM_RUNNING_COUNTS_SQL = f"""
    SELECT coalesce(topic, 'all') AS topic, count(*) AS messages
    FROM topic_messages m WHERE m.topic IN ({TOPIC_LIST_SQL}) GROUP BY ROLLUP (m.topic)"""


def stream_load_topic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages into five typed tables, deduplicating retries, and return each row's ID, time and measure."""
    job = TopicTables(spark, new_folder(spark, "topic-tables"))
    return job.drain(stream_table(spark, data_dir, "topic_messages")).overview()


_LOADED_ROWS = " UNION ALL ".join(
    f"""
    SELECT topic, {json_field_sql("record", topic.schema[topic.id_field])} AS record_id,
           {json_field_sql("record", topic.schema[topic.time_field])} AS record_time,
           ({json_field_sql("record", topic.schema[topic.measure_field])})::DOUBLE AS measure
    FROM texts WHERE topic = '{topic.name}' AND record_id IS NOT NULL"""
    for topic in TOPICS
)
STREAM_LOAD_TOPIC_TABLES_SQL = f"""
    WITH texts AS (SELECT DISTINCT topic, json_line, record FROM ({ENVELOPES_SQL})) {_LOADED_ROWS}"""


def stream_upsert_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest message for each person into a table seeded from the stored people records."""
    job = PeopleTable(spark, new_folder(spark, "people")).seed(
        read_table(spark, data_dir, PEOPLE.table)
    )
    return job.drain(stream_table(spark, data_dir, "topic_messages")).read()


STREAM_UPSERT_PEOPLE_SQL = f"""
    WITH winners AS (
        SELECT {json_fields_sql("record", PEOPLE.schema)}, {to_utc_sql("broker_time")} AS updated_at
        FROM ({ENVELOPES_SQL}) WHERE topic = 'personas' AND id_persona IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id_persona ORDER BY broker_time DESC, partition_id DESC, msg_offset DESC
        ) = 1
    )
    FROM winners
    UNION ALL
    SELECT DISTINCT * REPLACE ({to_utc_sql("fecha_registro")} AS fecha_registro), NULL
    FROM personas ANTI JOIN winners USING (id_persona)"""


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, tax and revenue for completed sales by hour and category."""
    return (
        HourlyRevenue(spark, new_folder(spark, "revenue"))
        .drain(stream_table(spark, data_dir, SALES.table))
        .read()
    )


STREAM_HOURLY_REVENUE_SQL = f"""
    SELECT *, subtotal * 0.16 AS impuesto, subtotal * 1.16 AS total FROM (
        SELECT date_trunc('hour', {to_utc_sql("fecha")}) AS hour_start, categoria, count(*) AS sale_count,
               sum(cantidad)::BIGINT AS units, sum(cantidad * precio_unitario) AS subtotal
        FROM {distinct_sql("ventas")}
        WHERE estatus = 'Completada' AND fecha IS NOT NULL AND cantidad IS NOT NULL AND isfinite(precio_unitario)
        GROUP BY ALL
    )"""


def stream_log_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rate and latency per environment over one-hour sliding windows."""
    job = LogErrorWindows(spark, new_folder(spark, "log-errors"))
    return job.drain(stream_table(spark, data_dir, LOGS.table)).read()


STREAM_LOG_ERROR_WINDOWS_SQL = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, {to_utc_sql("fecha_hora")}) - to_minutes(back) AS window_start, entorno,
           count(*) AS log_lines, count(*) FILTER (nivel IN ('ERROR', 'FATAL')) AS errors,
           errors / log_lines AS error_rate, avg(tiempo_respuesta_ms) AS mean_latency_ms
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {distinct_sql("logs_sistema")})
    WHERE fecha_hora IS NOT NULL GROUP BY window_start, entorno"""


def stream_sensor_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading, battery level, firmware version and alert state."""
    return (
        SensorStates(spark, new_folder(spark, "sensors"))
        .drain(stream_table(spark, data_dir, SENSORS.table))
        .read()
    )


STREAM_SENSOR_LATEST_STATE_SQL = f"""
    SELECT {SENSOR_KEY_SQL} AS sensor, id_lecturas, {to_utc_sql("s.fecha_hora")} AS fecha_hora, tipo_sensor, valor_registrado,
           nivel_bateria, alerta_activa, version_firmware,
           max({to_utc_sql("s.fecha_hora")}) FILTER (alerta_activa) OVER (PARTITION BY sensor) AS last_alert_at
    FROM sensores s WHERE mac_address_sensor IS NOT NULL AND s.fecha_hora IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY s.fecha_hora DESC, id_lecturas DESC) = 1"""


def stream_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lag between event time and broker time by topic and hour."""
    return (
        DeliveryLag(spark, new_folder(spark, "lag"))
        .drain(stream_table(spark, data_dir, "topic_messages"))
        .read()
    )


_SENT_AT = " ".join(
    f"WHEN '{topic.name}' THEN {json_field_sql('record', topic.schema[topic.time_field])}"
    for topic in TOPICS
    if topic != PEOPLE
)
STREAM_DELIVERY_LAG_SQL = f"""
    SELECT topic, date_trunc('hour', {to_utc_sql("broker_time")}) AS hour_start, count(*) AS messages,
           count(*) FILTER (lag_ms > 600000) AS late, count(*) FILTER (lag_ms < 0) AS early,
           avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms
    FROM (
        SELECT *, epoch_us(broker_time) // 1000 - epoch_ms(CASE topic {_SENT_AT} END) AS lag_ms FROM ({ENVELOPES_SQL})
    )
    WHERE lag_ms IS NOT NULL GROUP BY ALL"""


def stream_security_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update event counts and transfer statistics as JSON export files arrive."""
    job = SecurityTotals(spark, new_folder(spark, "totals"))
    return job.drain(stream_table(spark, data_dir, "export_files")).read()


STREAM_SECURITY_TOTALS_SQL = f"""
    SELECT dimension, label, count(*) AS event_count, avg(bytes_transferidos) AS bytes_promedio,
           max(bytes_transferidos) AS bytes_maximo, min(bytes_transferidos) AS bytes_minimo
    FROM (
        SELECT unnest(['tipo_ataque', 'severidad', 'protocolo']) AS dimension,
               unnest([tipo_ataque, severidad, protocolo]) AS label, bytes_transferidos
        FROM ({JSON_EVENTS_SQL})
    ) GROUP BY ALL"""


def stream_attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by source IP using a 30-minute inactivity gap."""
    return (
        AttackSessions(spark, new_folder(spark, "sessions"))
        .drain(stream_table(spark, data_dir, EVENT_TABLE))
        .read()
    )


STREAM_ATTACK_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, "timestamp" > lag("timestamp") OVER (PARTITION BY ip_origen ORDER BY "timestamp")
                  + INTERVAL 30 MINUTE AS opens
        FROM {distinct_sql("eventos_seguridad")} WHERE "timestamp" IS NOT NULL AND ip_origen <> ''
    )
    SELECT ip_origen, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS event_count,
           count(*) FILTER (severidad = 'CRÍTICA') AS critical_events,
           coalesce(sum(bytes_transferidos), 0)::BIGINT AS total_bytes
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip_origen ORDER BY "timestamp") AS number FROM marked)
    GROUP BY ip_origen, number"""


def stream_denied_then_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved transactions made within 30 minutes after the same IP address was denied access."""
    job = DeniedThenPaid(spark, new_folder(spark, "denied-then-paid"))
    transactions, logs = (
        stream_table(spark, data_dir, topic.table) for topic in (TRANSACTIONS, LOGS)
    )
    return job.drain(transactions, logs).read()


STREAM_DENIED_THEN_PAID_SQL = f"""
    SELECT id_trx, ubicacion_ip, {to_utc_sql("t.fecha")} AS fecha, monto,
           count(*) AS denials, {to_utc_sql("max(fecha_hora)")} AS last_denied_at
    FROM {distinct_sql("transacciones")} t JOIN {distinct_sql("logs_sistema")}
        ON ip_origen = ubicacion_ip AND fecha_hora BETWEEN t.fecha - INTERVAL 30 MINUTE AND t.fecha
    WHERE aprobada AND codigo_estado IN (401, 403) AND ubicacion_ip <> '' GROUP BY ALL"""
