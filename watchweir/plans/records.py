"""Analyses of the business records: sales, people, accounts, logs and sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchweir.analytics import business, logs, sensors
from watchweir.plans.sql_parts import (
    SALE_AMOUNTS_SQL,
    SENSOR_KEY_SQL,
    SENSOR_SPEC_SQL,
    distinct_sql,
    to_utc_sql,
)
from watchweir.schemas import LOGS, PEOPLE, SALES, SENSORS, TRANSACTIONS
from watchweir.sources.tables import read_table


def sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subtotal, tax and total for each sale."""
    sales = read_table(spark, data_dir, SALES.table)
    return business.with_sale_totals(
        sales.select("id_venta", "cantidad", "precio_unitario")
    )


SALE_TOTALS_SQL = f"SELECT id_venta, cantidad, precio_unitario, subtotal, impuesto, total FROM ({SALE_AMOUNTS_SQL})"


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products in each category by units sold."""
    return business.top_products_by_category(read_table(spark, data_dir, SALES.table))


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
    SELECT categoria,
           (row_number() OVER (PARTITION BY categoria ORDER BY sum(cantidad) DESC, producto))::INT AS position,
           producto, sum(cantidad)::BIGINT AS units, sum(cantidad * precio_unitario * 1.16) AS revenue,
           count(DISTINCT cliente) AS buyers
    FROM {distinct_sql("ventas")}
    WHERE estatus = 'Completada' AND producto IS NOT NULL AND cantidad IS NOT NULL AND isfinite(precio_unitario)
    GROUP BY categoria, producto QUALIFY position <= 5"""


def people_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registration counts and income by city, age band and gender."""
    return business.people_demographics(read_table(spark, data_dir, PEOPLE.table))


PEOPLE_DEMOGRAPHICS_SQL = f"""
    SELECT ciudad, CASE WHEN edad BETWEEN 18 AND 80 THEN edad // 10 * 10 END AS age_band, genero,
           count(*) AS registrations, avg(ingreso_mensual) AS mean_income,
           median(ingreso_mensual::DOUBLE) AS median_income
    FROM {distinct_sql("personas")} GROUP BY ALL"""


def account_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflow, outflow and running balance per account."""
    return business.account_daily_flows(read_table(spark, data_dir, TRANSACTIONS.table))


ACCOUNT_DAILY_FLOWS_SQL = f"""
    SELECT account, flow_date, sum(money_in)::DECIMAL(20,2) AS inflow, sum(money_out)::DECIMAL(20,2) AS outflow,
           count(*) AS movements,
           (sum(sum(money_in - money_out)) OVER (PARTITION BY account ORDER BY flow_date))::DECIMAL(20,2) AS balance
    FROM (
        SELECT {to_utc_sql("fecha")}::DATE AS flow_date, unnest([cuenta_origen, cuenta_destino]) AS account,
               unnest([0, monto]) AS money_in, unnest([monto, 0]) AS money_out
        FROM {distinct_sql("transacciones")} WHERE aprobada AND fecha IS NOT NULL AND monto IS NOT NULL
    ) WHERE account IS NOT NULL GROUP BY account, flow_date"""


def log_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request volume, error counts and exact latency percentiles per environment and module."""
    return logs.latency_report(read_table(spark, data_dir, LOGS.table))


LOG_LATENCY_REPORT_SQL = f"""
    SELECT * EXCLUDE (times), times[(timed_lines * 50 + 99) // 100] AS p50_ms,
           times[(timed_lines * 95 + 99) // 100] AS p95_ms, times[(timed_lines * 99 + 99) // 100] AS p99_ms
    FROM (
        SELECT entorno, modulo, count(*) AS log_lines,
               count(*) FILTER (codigo_estado BETWEEN 400 AND 499) AS client_errors,
               count(*) FILTER (codigo_estado BETWEEN 500 AND 599) AS server_errors,
               count(*) FILTER (tiempo_respuesta_ms >= 0) AS timed_lines,
               list_sort(list(tiempo_respuesta_ms) FILTER (tiempo_respuesta_ms >= 0)) AS times
        FROM {distinct_sql("logs_sistema")} GROUP BY ALL
    )"""


def sensor_units_and_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with the unit and valid range for its sensor type, plus an in-range flag."""
    readings = read_table(spark, data_dir, SENSORS.table)
    return sensors.with_range_check(
        readings.select("id_lecturas", "tipo_sensor", "valor_registrado")
    )


SENSOR_UNITS_AND_RANGES_SQL = f"""
    SELECT id_lecturas, tipo_sensor, valor_registrado, unidad_medida, valor_min, valor_max,
           valor_registrado BETWEEN valor_min AND valor_max AS in_range
    FROM ({SENSOR_SPEC_SQL})"""


def sensor_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample valid readings to hourly means, forward-filling gaps of up to 24 hours."""
    return sensors.hourly_series(read_table(spark, data_dir, SENSORS.table))


SENSOR_HOURLY_SERIES_SQL = f"""
    WITH hourly AS (
        SELECT {SENSOR_KEY_SQL} AS sensor, tipo_sensor, date_trunc('hour', {to_utc_sql("fecha_hora")}) AS filled_hour,
               count(*) AS used, avg(valor_registrado) AS mean_value
        FROM {distinct_sql(f"({SENSOR_SPEC_SQL})")}
        WHERE sensor IS NOT NULL AND fecha_hora IS NOT NULL AND valor_registrado BETWEEN valor_min AND valor_max
        GROUP BY ALL
    ),
    spans AS (
        SELECT *, date_diff('hour', filled_hour, lead(filled_hour) OVER series) AS span
        FROM hourly WINDOW series AS (PARTITION BY sensor, tipo_sensor ORDER BY filled_hour)
    )
    SELECT sensor, tipo_sensor, filled_hour + to_hours(later) AS hour_start,
           if(later = 0, used, 0) AS readings, mean_value
    FROM (SELECT *, unnest(range(if(span <= 25, span, 1))) AS later FROM spans)"""


def sensor_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive alerts into episodes with start, end and cleared timestamps."""
    return sensors.alert_episodes(read_table(spark, data_dir, SENSORS.table))


SENSOR_ALERT_EPISODES_SQL = f"""
    WITH readings AS (
        SELECT {SENSOR_KEY_SQL} AS sensor, id_lecturas, {to_utc_sql("fecha_hora")} AS moment, alerta_activa, nivel_bateria
        FROM {distinct_sql("sensores")} WHERE sensor IS NOT NULL AND fecha_hora IS NOT NULL AND alerta_activa IS NOT NULL
    ),
    runs AS (
        SELECT *, lead(moment) OVER in_order AS next_moment, row_number() OVER in_order AS place,
               count(*) FILTER (NOT alerta_activa) OVER in_order AS run
        FROM readings WINDOW in_order AS (PARTITION BY sensor ORDER BY moment, id_lecturas)
    )
    SELECT sensor, first(id_lecturas ORDER BY place) AS first_reading,
           min(moment) AS started_at, max(moment) AS last_alert_at,
           last(next_moment ORDER BY place) AS cleared_at, count(*) AS readings, min(nivel_bateria) AS min_battery
    FROM runs WHERE alerta_activa GROUP BY sensor, run"""
