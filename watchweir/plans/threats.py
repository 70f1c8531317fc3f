"""Threat detection, trend and approximate aggregation queries on security events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchweir.analytics import estimates, threats, trends
from watchweir.plans.sql_parts import WORDS, distinct_sql, to_utc_sql
from watchweir.schemas import LOGS, PEOPLE, TRANSACTIONS
from watchweir.sources.tables import read_events, read_table, save_table
from watchweir.workspace import new_folder

_EVENTS = distinct_sql("eventos_seguridad")


def source_ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event counts, targets, bytes transferred and the most frequent attack type per source IP."""
    return threats.source_profiles(read_events(spark, data_dir)).drop("attack_types")


SOURCE_IP_PROFILES_SQL = f"""
    SELECT ip_origen, count(*) AS event_count, count(*) FILTER (severidad = 'CRÍTICA') AS critical_events,
           count(DISTINCT ip_destino) AS targets, count(DISTINCT puerto_destino) AS ports,
           coalesce(sum(bytes_transferidos), 0)::BIGINT AS total_bytes,
           min("timestamp") AS first_seen, max("timestamp") AS last_seen,
           first(tipo_ataque ORDER BY of_type DESC, tipo_ataque) AS main_attack
    FROM (SELECT *, count(tipo_ataque) OVER (PARTITION BY ip_origen, tipo_ataque) AS of_type FROM {_EVENTS})
    WHERE ip_origen <> '' GROUP BY ip_origen"""


def brute_force_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs with ten or more password attacks in a sliding ten-minute window, with their peak burst."""
    return threats.brute_force_bursts(read_events(spark, data_dir))


BRUTE_FORCE_BURSTS_SQL = f"""
    SELECT ip_origen, max(size) AS peak_attempts, first("timestamp" ORDER BY size DESC, "timestamp") AS peak_at,
           min("timestamp") FILTER (size >= 10) AS first_alert_at, count(*) AS attempts
    FROM (
        SELECT *,
               count(*) OVER (PARTITION BY ip_origen ORDER BY epoch_us("timestamp") RANGE 599999999 PRECEDING) AS size
        FROM {_EVENTS}
        WHERE tipo_ataque IN ('Brute Force', 'Credential Stuffing') AND ip_origen <> '' AND "timestamp" IS NOT NULL
    ) GROUP BY ip_origen HAVING peak_attempts >= 10"""


def port_scan_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that probe eight or more distinct ports on one target within a clock hour."""
    return threats.port_scans(read_events(spark, data_dir))


PORT_SCAN_DETECTION_SQL = f"""
    SELECT ip_origen, ip_destino, date_trunc('hour', "timestamp") AS hour_start,
           count(DISTINCT puerto_destino) AS port_count, count(*) AS event_count,
           array_to_string(list_sort(list(DISTINCT puerto_destino)), ',') AS ports
    FROM {_EVENTS}
    WHERE "timestamp" IS NOT NULL AND puerto_destino BETWEEN 1 AND 65535 AND ip_origen <> '' AND ip_destino <> ''
    GROUP BY ip_origen, ip_destino, hour_start HAVING port_count >= 8"""


def daily_attack_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each attack type's daily event count with its mean over the previous seven days."""
    return trends.daily_attack_trend(read_events(spark, data_dir))


DAILY_ATTACK_TREND_SQL = f"""
    SELECT *, (sum(event_count) OVER days)::BIGINT AS running_total,
           coalesce(sum(event_count) OVER (
               days RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), 0) / 7 AS prior_week_mean,
           event_count / nullif(prior_week_mean, 0) AS surge
    FROM (
        SELECT tipo_ataque, "timestamp"::DATE AS event_date, count(*) AS event_count
        FROM {_EVENTS} WHERE "timestamp" IS NOT NULL GROUP BY ALL
    ) WINDOW days AS (PARTITION BY tipo_ataque ORDER BY event_date)"""


def security_event_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by every combination of attack type, severity and target system, with subtotals."""
    return trends.event_cube(read_events(spark, data_dir))


SECURITY_EVENT_CUBE_SQL = f"""
    SELECT grouping(tipo_ataque, severidad, sistema_destino)::INT AS rolled_up, tipo_ataque, severidad, sistema_destino,
           count(*) AS event_count, count(*) FILTER (estado = 'Falso Positivo') AS false_positives,
           count(DISTINCT ip_origen) AS sources, coalesce(sum(bytes_transferidos), 0)::BIGINT AS total_bytes
    FROM {_EVENTS} GROUP BY CUBE (tipo_ataque, severidad, sistema_destino) HAVING event_count > 0"""


def distinctive_attack_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinctive payload words for each attack type."""
    return trends.distinctive_attack_words(read_events(spark, data_dir))


DISTINCTIVE_ATTACK_WORDS_SQL = f"""
    WITH shares AS (
        SELECT tipo_ataque, palabra, count(*) AS event_count,
               count(*) / sum(count(*)) OVER (PARTITION BY palabra) AS word_share
        FROM (SELECT DISTINCT id, tipo_ataque, unnest({WORDS}) AS palabra FROM eventos_seguridad)
        WHERE tipo_ataque IS NOT NULL GROUP BY tipo_ataque, palabra
    )
    SELECT tipo_ataque,
           (row_number() OVER (PARTITION BY tipo_ataque ORDER BY event_count DESC, palabra))::INT AS position,
           palabra, event_count, word_share
    FROM shares WHERE word_share >= 0.5 QUALIFY position <= 10"""


def attack_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities and mean time gaps between consecutive attacks from the same source IP."""
    return threats.attack_transitions(read_events(spark, data_dir))


ATTACK_TRANSITIONS_SQL = f"""
    SELECT from_attack, to_attack, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_attack) AS probability, avg(gap) / 1e6 AS mean_gap_seconds
    FROM (
        SELECT lag(tipo_ataque) OVER steps AS from_attack, tipo_ataque AS to_attack,
               epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER steps AS gap
        FROM {_EVENTS} WHERE "timestamp" IS NOT NULL AND tipo_ataque IS NOT NULL AND ip_origen <> ''
        WINDOW steps AS (PARTITION BY ip_origen ORDER BY "timestamp", id)
    ) WHERE from_attack IS NOT NULL GROUP BY from_attack, to_attack"""


def transfer_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with an unusually large transfer size for their protocol, by z-score."""
    return threats.transfer_size_outliers(read_events(spark, data_dir))


TRANSFER_SIZE_OUTLIERS_SQL = f"""
    SELECT id, protocolo, bytes_transferidos, avg(bytes_transferidos) OVER (PARTITION BY protocolo) AS protocol_mean,
           stddev_samp(bytes_transferidos) OVER (PARTITION BY protocolo) AS protocol_stddev,
           (bytes_transferidos - protocol_mean) / nullif(protocol_stddev, 0) AS z_score
    FROM {_EVENTS} QUALIFY z_score > 3"""


def transactions_after_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each bank transaction to the latest event from the same IP in the preceding 24 hours."""
    transactions = read_table(spark, data_dir, TRANSACTIONS.table)
    return threats.transactions_after_attack(transactions, read_events(spark, data_dir))


TRANSACTIONS_AFTER_ATTACK_SQL = f"""
    SELECT id_trx, ubicacion_ip, id AS event_id, tipo_ataque, severidad,
           (epoch_us(fecha) - epoch_us("timestamp")) // 1000000 AS seconds_since
    FROM transacciones LEFT JOIN eventos_seguridad
        ON ip_origen = nullif(ubicacion_ip, '')
        AND "timestamp" BETWEEN {to_utc_sql("fecha")} - INTERVAL 24 HOUR AND {to_utc_sql("fecha")}
    QUALIFY row_number() OVER (PARTITION BY id_trx ORDER BY "timestamp" DESC, id DESC) = 1"""


def user_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations, security events and denied requests per user."""
    people, logs = (
        read_table(spark, data_dir, topic.table) for topic in (PEOPLE, LOGS)
    )
    return threats.user_exposure(people, read_events(spark, data_dir), logs)


USER_EXPOSURE_SQL = f"""
    SELECT user_name, coalesce(people, 0) AS registrations, coalesce(events, 0) AS event_count,
           coalesce(critical, 0) AS critical_events, last_event_at, coalesce(lines, 0) AS log_lines,
           coalesce(denied, 0) AS denied_lines
    FROM (SELECT trim(lower(usuario), ' ') AS user_name, count(*) AS people FROM {distinct_sql("personas")} GROUP BY ALL)
    FULL JOIN (
        SELECT trim(lower(usuario), ' ') AS user_name, count(*) AS events,
               count(*) FILTER (severidad = 'CRÍTICA') AS critical, max("timestamp") AS last_event_at
        FROM {_EVENTS} GROUP BY ALL
    ) USING (user_name)
    FULL JOIN (
        SELECT trim(lower(usuario_sesion), ' ') AS user_name, count(*) AS lines,
               count(*) FILTER (codigo_estado IN (401, 403)) AS denied
        FROM {distinct_sql("logs_sistema")} GROUP BY ALL
    ) USING (user_name)
    WHERE user_name <> ''"""


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source IPs per attack type for each day and trailing week, from stored daily sketches."""
    sketches = estimates.build_daily_source_sketches(read_events(spark, data_dir))
    return estimates.estimate_daily_and_weekly_sources(
        save_table(sketches, new_folder(spark, "sketches"), "daily_sources")
    )


def approx_bytes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of transfer size per protocol."""
    return estimates.estimate_transfer_percentiles(read_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent source IPs, users and payload words using bounded memory."""
    return estimates.heavy_hitters(read_events(spark, data_dir))
