"""Forecast next week's hourly event counts for each target system.

A forecast is the system's mean hourly count multiplied by hour-of-day and day-of-week seasonal
factors. Attacks come in bursts, which makes per-system seasonality noisy, so the factors are
estimated from data pooled across all systems.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, posexplode

from watchweir.functions.numbers import floor_div
from watchweir.functions.times import (
    HOUR,
    epoch_micros,
    local_from_micros,
    local_micros,
)
from watchweir.models.training import DEFAULT_CUTOFF, ScoringResult
from watchweir.operators.rows import deduplicate_by_id
from watchweir.sources.tables import save_table
from watchweir.workspace import materialize, scratch_scope

DEFAULT_HISTORY_DAYS = 23

_HOURS_PER_WEEK = 7 * 24


def forecast_hourly_events(
    events: DataFrame,
    folder: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    history_days: int = DEFAULT_HISTORY_DAYS,
) -> ScoringResult:
    """Return ``forecast`` and ``actual`` counts for the 168 hours from ``cutoff``, for each system in the history.

    The quality table compares each system's mean absolute error with a baseline that always predicts its mean.
    """
    cutoff_micros = epoch_micros(cutoff)
    period_start, period_end = (
        local_from_micros(lit(cutoff_micros + hours * HOUR))
        for hours in (-24 * history_days, _HOURS_PER_WEEK)
    )
    period_events = events.filter(
        (col("timestamp") >= period_start) & (col("timestamp") < period_end)
    )
    hour_offset = (
        floor_div(local_micros("timestamp") - cutoff_micros, HOUR)
        .cast("int")
        .alias("hour")
    )
    deduplicated = deduplicate_by_id(
        period_events.dropna(subset="sistema_destino"),
        "id",
        "sistema_destino",
        hour_offset,
    )
    with scratch_scope():
        hourly_counts = materialize(
            deduplicated.groupBy("sistema_destino", "hour").count()
        )
        history = hourly_counts.filter(col("hour") < 0)
        hourly_totals = dict(history.groupBy("hour").sum("count").collect())
        levels = history.groupBy("sistema_destino").agg(
            (F.sum("count") / (24 * history_days)).alias("level")
        )
        horizon = levels.select(
            "*",
            posexplode(
                lit(estimate_weekly_seasonality(hourly_totals, history_days))
            ).alias("hour", "factor"),
        )
        forecasts = horizon.join(
            hourly_counts, ["sistema_destino", "hour"], "left"
        ).select(
            "sistema_destino",
            local_from_micros(cutoff_micros + col("hour").cast("long") * HOUR).alias(
                "hour_start"
            ),
            coalesce("count", lit(0)).alias("actual"),
            (col("level") * col("factor")).alias("forecast"),
            "level",
        )
        saved_forecasts = save_table(forecasts, folder, "forecasts")
    errors = saved_forecasts.groupBy("sistema_destino").agg(
        avg(F.abs(col("forecast") - col("actual"))).alias("forecast_error"),
        avg(F.abs(col("level") - col("actual"))).alias("flat_error"),
    )
    return ScoringResult(
        saved_forecasts.drop("level"), save_table(errors, folder, "quality")
    )


def estimate_weekly_seasonality(
    hourly_totals: dict[int, int], history_days: int
) -> np.ndarray:
    """Estimate seasonal factors for the next 168 hours from past totals keyed by hour offset (-1, -2, ...)."""
    counts = np.array(
        [hourly_totals.get(hour, 0) for hour in range(-24 * history_days, 0)], float
    ).reshape(history_days, 24)
    if not counts.any():
        return np.ones(_HOURS_PER_WEEK)
    counts /= counts.mean()
    weekday = np.arange(-history_days, 0) % 7
    # Smooth with one average day as a pseudo-observation, since a short history has few samples per weekday.
    weekday_factors = (np.bincount(weekday, counts.mean(axis=1), 7) + 1) / (
        np.bincount(weekday, minlength=7) + 1
    )
    hour_factors = np.median(counts / weekday_factors[weekday, None], axis=0)
    return np.outer(weekday_factors, hour_factors).ravel()
