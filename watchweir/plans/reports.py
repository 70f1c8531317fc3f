"""Standard security event reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchweir.analytics import reports
from watchweir.jobs.loads import report_on_files
from watchweir.plans.sql_parts import JSON_EVENTS_SQL, WORDS
from watchweir.sources.tables import read_events, read_table
from watchweir.workspace import new_folder

_MOST_FREQUENT = """
    SELECT {key}, count(*) AS count FROM eventos_seguridad
    GROUP BY ALL ORDER BY count DESC, {key} NULLS FIRST LIMIT {k}"""

_FULL_REPORT = f"""
    WITH loaded AS ({{events}}),
    tokens AS (SELECT tipo_ataque, unnest({WORDS}) AS word FROM loaded),
    counts(section, k, key1, key2, n, bytes_promedio, bytes_maximo, bytes_minimo) AS (
        SELECT 'total', 1, NULL, NULL, count(*), NULL, NULL, NULL FROM loaded
        UNION ALL SELECT 'attack', 15, tipo_ataque, NULL, count(*), NULL, NULL, NULL FROM loaded GROUP BY 3
        UNION ALL SELECT 'severity', 20, severidad, NULL, count(*), NULL, NULL, NULL FROM loaded GROUP BY 3
        UNION ALL SELECT 'protocol', 20, protocolo, NULL, count(id), avg(bytes_transferidos),
                         max(bytes_transferidos), min(bytes_transferidos) FROM loaded GROUP BY 3
        UNION ALL SELECT 'source', 20, ip_origen, NULL, count(*), NULL, NULL, NULL FROM loaded GROUP BY 3
        UNION ALL SELECT 'user', 15, usuario, NULL, count(*), NULL, NULL, NULL FROM loaded GROUP BY 3
        UNION ALL SELECT 'system', 20, sistema_destino, estado, count(*), NULL, NULL, NULL FROM loaded GROUP BY 3, 4
        UNION ALL SELECT 'words', 20, word, NULL, count(*), NULL, NULL, NULL FROM tokens GROUP BY 3
        UNION ALL SELECT 'attack_words', 15, tipo_ataque, NULL, count(*), NULL, NULL, NULL FROM tokens GROUP BY 3
    )
    SELECT section, (row_number() OVER ranking)::INT AS position, * EXCLUDE (section, k) FROM counts
    WINDOW ranking AS (PARTITION BY section ORDER BY n DESC, key1 NULLS FIRST, key2 NULLS FIRST)
    QUALIFY position <= k"""


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded events."""
    return reports.event_count(read_events(spark, data_dir))


EVENT_COUNT_SQL = "SELECT count(*) AS count FROM eventos_seguridad"


def events_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent attack types."""
    return reports.events_by_attack_type(read_events(spark, data_dir))


EVENTS_BY_ATTACK_TYPE_SQL = _MOST_FREQUENT.format(key="tipo_ataque", k=15)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by severity."""
    return reports.severity_distribution(read_events(spark, data_dir))


SEVERITY_DISTRIBUTION_SQL = _MOST_FREQUENT.format(key="severidad", k=20)


def protocol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and the mean, maximum and minimum bytes transferred per protocol."""
    return reports.protocol_stats(read_events(spark, data_dir))


PROTOCOL_STATS_SQL = """
    SELECT protocolo, count(id) AS total_eventos, avg(bytes_transferidos) AS bytes_promedio,
           max(bytes_transferidos) AS bytes_maximo, min(bytes_transferidos) AS bytes_minimo
    FROM eventos_seguridad GROUP BY ALL ORDER BY total_eventos DESC, protocolo NULLS FIRST LIMIT 20"""


def top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 source IPs by event count."""
    return reports.top_source_ips(read_events(spark, data_dir))


TOP_SOURCE_IPS_SQL = _MOST_FREQUENT.format(key="ip_origen", k=20)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 users by event count."""
    return reports.top_users(read_events(spark, data_dir))


TOP_USERS_SQL = _MOST_FREQUENT.format(key="usuario", k=15)


def system_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent (target system, status) pairs."""
    return reports.system_status_counts(read_events(spark, data_dir))


SYSTEM_STATUS_COUNTS_SQL = """
    SELECT sistema_destino, estado, count(*) AS count FROM eventos_seguridad
    GROUP BY ALL ORDER BY count DESC, sistema_destino NULLS FIRST, estado NULLS FIRST LIMIT 20"""


def top_payload_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in payloads."""
    return reports.top_words(read_events(spark, data_dir))


TOP_PAYLOAD_WORDS_SQL = f"""
    SELECT palabra, count(*) AS count FROM (SELECT unnest({WORDS}) AS palabra FROM eventos_seguridad)
    GROUP BY ALL ORDER BY count DESC, palabra LIMIT 20"""


def words_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and distinct word counts for the 15 attack types with the most payload words."""
    return reports.words_by_attack_type(read_events(spark, data_dir), distinct=True)


WORDS_BY_ATTACK_TYPE_SQL = f"""
    SELECT tipo_ataque, count(*) AS count, count(DISTINCT palabra) AS distinct_words
    FROM (SELECT tipo_ataque, unnest({WORDS}) AS palabra FROM eventos_seguridad)
    GROUP BY ALL ORDER BY count DESC, tipo_ataque NULLS FIRST LIMIT 15"""


def payload_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize payloads into one row per word occurrence."""
    return reports.explode_words(
        read_events(spark, data_dir), keep=["id", "tipo_ataque"]
    )


PAYLOAD_WORDS_SQL = (
    f"SELECT id, tipo_ataque, unnest({WORDS}) AS palabra FROM eventos_seguridad"
)


def security_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine standard reports in a single scan of the stored events."""
    return reports.security_report(read_events(spark, data_dir))


SECURITY_REPORT_SQL = _FULL_REPORT.format(events="FROM eventos_seguridad")


def security_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine standard reports from the JSON exports, skipping and listing unreadable files."""
    return report_on_files(
        read_table(spark, data_dir, "export_files"), new_folder(spark, "report")
    ).rows


SECURITY_REPORT_FROM_FILES_SQL = _FULL_REPORT.format(events=JSON_EVENTS_SQL)
