"""Sensor analytics: units and valid ranges, hourly time series and alert episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from watchweir.functions.text import ascii_lower
from watchweir.functions.times import HOUR, utc_epoch_hour
from watchweir.operators.rows import deduplicate_by_id
from watchweir.operators.running import RunningSum, with_running
from watchweir.vocabulary import SENSOR_SPECS, UNKNOWN_SENSOR


def normalized_sensor_id() -> Column:
    """Return the lowercased MAC address, aliased as ``sensor``."""
    return ascii_lower("mac_address_sensor").alias("sensor")


def with_sensor_spec(readings: DataFrame) -> DataFrame:
    """Add ``unidad_medida``, ``valor_min`` and ``valor_max``, looked up by exact match on sensor type."""

    def lookup_spec(attribute: str) -> Column:
        cases = [
            when(col("tipo_sensor") == kind, getattr(spec, attribute))
            for kind, spec in SENSOR_SPECS.items()
        ]
        return coalesce(*cases, lit(getattr(UNKNOWN_SENSOR, attribute)))

    return readings.withColumns(
        {
            "unidad_medida": lookup_spec("unit"),
            "valor_min": lookup_spec("low"),
            "valor_max": lookup_spec("high"),
        }
    )


def with_range_check(readings: DataFrame) -> DataFrame:
    """Add the sensor spec columns and ``in_range``, which is null for a missing value and false for NaN."""
    in_range = col("valor_registrado").between(col("valor_min"), col("valor_max"))
    return with_sensor_spec(readings).withColumn("in_range", in_range)


def hourly_series(readings: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Average valid readings by sensor, sensor type and hour, forward-filling gaps of at most ``max_gap_hours``."""
    valid = with_range_check(
        readings.dropna(subset=["mac_address_sensor", "fecha_hora"])
    ).filter("in_range")
    series_keys = ("sensor", "tipo_sensor")
    hour = utc_epoch_hour("fecha_hora").alias("hour")
    deduped = deduplicate_by_id(
        valid,
        "id_lecturas",
        normalized_sensor_id(),
        "tipo_sensor",
        hour,
        "valor_registrado",
    )
    hourly = deduped.groupBy(*series_keys, "hour").agg(
        count("*").alias("readings"), avg("valor_registrado").alias("mean_value")
    )
    # Aggregating first limits the window to one row per hour, regardless of the sensor's reporting rate.
    gap = (
        lead("hour").over(Window.partitionBy(*series_keys).orderBy("hour"))
        - col("hour")
        - 1
    )
    spans = hourly.withColumn("fill", when(gap <= max_gap_hours, gap).otherwise(0))
    return spans.withColumn("later", explode(sequence(lit(0), "fill"))).select(
        *series_keys,
        timestamp_micros((col("hour") + col("later")) * HOUR).alias("hour_start"),
        when(col("later") == 0, col("readings")).otherwise(0).alias("readings"),
        "mean_value",
    )


def alert_episodes(readings: DataFrame) -> DataFrame:
    """Group each sensor's consecutive alerts into episodes with start, last-alert and cleared timestamps."""
    valid = readings.dropna(
        subset=["mac_address_sensor", "fecha_hora", "alerta_activa"]
    )
    non_alert = (~col("alerta_activa")).cast("long").alias("calm")
    deduped = deduplicate_by_id(
        valid,
        "id_lecturas",
        normalized_sensor_id(),
        "fecha_hora",
        "nivel_bateria",
        non_alert,
    )
    running_counts = with_running(
        deduped,
        ["sensor"],
        ["fecha_hora", "id_lecturas"],
        calm_so_far=RunningSum("calm"),
    )
    # An episode's alerts and the reading that clears it have the same number of preceding non-alert readings.
    episode_id = (col("calm_so_far") - col("calm")).alias("episode")
    is_alert = col("calm") == 0
    alert_time = when(is_alert, col("fecha_hora"))
    return (
        running_counts.groupBy("sensor", episode_id)
        .agg(
            min_by("id_lecturas", struct("fecha_hora", "id_lecturas")).alias(
                "first_reading"
            ),
            F.min(alert_time).alias("started_at"),
            F.max(alert_time).alias("last_alert_at"),
            F.max(when(~is_alert, col("fecha_hora"))).alias("cleared_at"),
            count_if(is_alert).alias("readings"),
            F.min(when(is_alert, col("nivel_bateria"))).alias("min_battery"),
        )
        .filter(col("readings") > 0)
        .drop("episode")
    )
