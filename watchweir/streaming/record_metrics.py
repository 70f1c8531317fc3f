"""Streaming metrics for sales, log lines and sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    struct,
    when,
    window,
)

from watchweir.analytics.business import filter_completed_sales, compute_sale_amounts
from watchweir.analytics.sensors import normalized_sensor_id
from watchweir.functions.times import truncate_to_utc_hour
from watchweir.schemas import (
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    build_schema,
)
from watchweir.streaming.job import UpsertJob, deduplicate_stream
from watchweir.vocabulary import ERROR_LEVELS


class HourlyRevenue(UpsertJob):
    """Aggregates units, tax and revenue of completed sales per UTC hour and category."""

    schema = build_schema(
        hour_start=TIMESTAMP,
        categoria=STRING,
        sale_count=LONG,
        units=LONG,
        subtotal=DOUBLE,
        impuesto=DOUBLE,
        total=DOUBLE,
    )
    keys = ("hour_start", "categoria")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales_df = (
            filter_completed_sales(stream_df)
            .filter(col("fecha").isNotNull())
            .select(
                "id_venta",
                truncate_to_utc_hour("fecha").alias("hour_start"),
                "categoria",
                "cantidad",
                "precio_unitario",
            )
        )
        hourly_df = (
            deduplicate_stream(sales_df, "id_venta")
            .groupBy(*self.keys)
            .agg(
                count("*").alias("sale_count"),
                F.sum("cantidad").alias("units"),
                F.sum(col("cantidad") * col("precio_unitario")).alias("subtotal"),
            )
        )
        return hourly_df.withColumns(compute_sale_amounts(col("subtotal")))


class LogErrorWindows(UpsertJob):
    """Computes error rate and mean latency per environment over one-hour windows sliding every 15 minutes."""

    schema = build_schema(
        window_start=TIMESTAMP,
        entorno=STRING,
        log_lines=LONG,
        errors=LONG,
        error_rate=DOUBLE,
        mean_latency_ms=DOUBLE,
    )
    keys = ("window_start", "entorno")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_error = col("nivel").isin(*ERROR_LEVELS).alias("is_error")
        logs_df = stream_df.select(
            "id_log", "fecha_hora", "entorno", "tiempo_respuesta_ms", is_error
        )
        deduplicated_df = deduplicate_stream(
            logs_df.filter(col("fecha_hora").isNotNull()), "id_log"
        )
        windowed_df = deduplicated_df.groupBy(
            window("fecha_hora", "1 hour", "15 minutes"), "entorno"
        ).agg(
            count("*").alias("log_lines"),
            count_if("is_error").alias("errors"),
            avg("tiempo_respuesta_ms").alias("mean_latency_ms"),
        )
        return windowed_df.withColumns(
            {
                "window_start": col("window.start"),
                "error_rate": col("errors") / col("log_lines"),
            }
        )


class SensorStates(UpsertJob):
    """Tracks each sensor's latest reading by event time, and the time of its last alert."""

    schema = build_schema(
        sensor=STRING,
        id_lecturas=STRING,
        fecha_hora=TIMESTAMP,
        tipo_sensor=STRING,
        valor_registrado=DOUBLE,
        nivel_bateria=INT,
        alerta_activa=BOOLEAN,
        version_firmware=STRING,
        last_alert_at=TIMESTAMP,
    )
    keys = ("sensor",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reading = struct(
            *[name for name in self.schema.names if name in stream_df.columns]
        )
        # Duplicates do not change a maximum, so no deduplication state is needed.
        states_df = (
            stream_df.dropna(subset=["mac_address_sensor", "fecha_hora"])
            .groupBy(normalized_sensor_id())
            .agg(
                max_by(reading, struct("fecha_hora", "id_lecturas")).alias("reading"),
                F.max(when(col("alerta_activa"), col("fecha_hora"))).alias(
                    "last_alert_at"
                ),
            )
        )
        return states_df.select("sensor", "reading.*", "last_alert_at")
