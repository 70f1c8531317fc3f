"""Security event aggregates by time, category and payload word. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lag,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from watchweir.functions.numbers import sum_as_decimal
from watchweir.functions.text import tokenize
from watchweir.operators.ranking import top_k_per_group
from watchweir.operators.rows import deduplicate_by_id
from watchweir.vocabulary import FALSE_POSITIVE


def daily_attack_trend(events: DataFrame) -> DataFrame:
    """Compute each attack type's daily count, running total and ratio to the mean of the previous seven days."""
    event_date = col("timestamp").cast("date").alias("event_date")
    deduped = deduplicate_by_id(
        events.filter(col("timestamp").isNotNull()), "id", "tipo_ataque", event_date
    )
    daily = deduped.groupBy("tipo_ataque", "event_date").agg(
        count("*").alias("event_count")
    )
    # Aggregating first limits the windows to one row per day, regardless of an attack type's event volume.
    date_window = Window.partitionBy("tipo_ataque").orderBy(unix_date("event_date"))
    trend = daily.withColumns(
        {
            "running_total": F.sum("event_count").over(date_window),
            "prior_week_mean": coalesce(
                F.sum("event_count").over(date_window.rangeBetween(-7, -1)), lit(0)
            )
            / 7,
        }
    )
    return trend.withColumn("surge", try_divide("event_count", "prior_week_mean"))


def event_cube(events: DataFrame) -> DataFrame:
    """Aggregate events over every grouping set of attack type, severity and target system.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up dimensions (4, 2 and 1, in that order)
    that distinguishes a subtotal from a null in the data.
    """
    dimensions = ("tipo_ataque", "severidad", "sistema_destino")
    is_false_positive = (col("estado") == FALSE_POSITIVE).alias("is_false")
    deduped = deduplicate_by_id(
        events, "id", *dimensions, "ip_origen", "bytes_transferidos", is_false_positive
    )
    per_source = deduped.groupBy("ip_origen", *dimensions).agg(
        count("*").alias("events"),
        count_if("is_false").alias("false_events"),
        sum_as_decimal(col("bytes_transferidos")).alias("bytes"),
    )
    # With a distinct count, ``cube`` shuffles eight copies of its input. Instead, flag each source's first
    # pre-aggregated row in each cell, so the copies are combined map-side and a task keeps one entry per cell.
    flagged = per_source.withColumn("is_first", _source_dedup_flags(dimensions))
    exploded = flagged.withColumn("rolled_up", explode(lit(list(range(8)))))
    cells = exploded.withColumns(
        {
            name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
            for name, bit in zip(dimensions, (4, 2, 1))
        }
    )
    return cells.groupBy("rolled_up", *dimensions).agg(
        F.sum("events").alias("event_count"),
        F.sum("false_events").alias("false_positives"),
        count(when(get("is_first", "rolled_up"), col("ip_origen"))).alias("sources"),
        F.sum("bytes").try_cast("long").alias("total_bytes"),
    )


def _source_dedup_flags(dimensions: tuple[str, str, str]) -> Column:
    """Build an array of flags, indexed by ``rolled_up``, marking each source's first row in a cube cell.

    Requires one row per source and dimension combination. Every subset of three columns is a prefix
    of one of their three rotations, so three sort orders cover all grouping sets.
    """
    bits = dict(zip(dimensions, (4, 2, 1)))
    is_first = {0: lit(True)}
    for sort_columns in zip(dimensions, (*dimensions[1:], dimensions[0])):
        window = Window.partitionBy("ip_origen").orderBy(*sort_columns)
        mask, is_new_group = 7, row_number().over(window) == 1
        is_first.setdefault(mask, is_new_group)
        for name in sort_columns:
            mask, is_new_group = mask - bits[name], is_new_group | ~lag(name).over(
                window
            ).eqNullSafe(col(name))
            is_first[mask] = is_new_group
    return array(*[is_first[mask] for mask in range(8)])


def distinctive_attack_words(
    events: DataFrame, k: int = 10, min_share: float = 0.5
) -> DataFrame:
    """Return the top ``k`` payload words per attack type, where the type has ``min_share`` or more of their events."""
    deduped = deduplicate_by_id(
        events.filter(col("tipo_ataque").isNotNull()), "id", "tipo_ataque", "payload"
    )
    tokens = deduped.select(
        "tipo_ataque", explode(array_distinct(tokenize("payload"))).alias("palabra")
    )
    counts = tokens.groupBy("tipo_ataque", "palabra").agg(
        count("*").alias("event_count")
    )
    # Aggregating first limits the window to one row per attack type, regardless of word frequency.
    share = col("event_count") / F.sum("event_count").over(
        Window.partitionBy("palabra")
    )
    distinctive_words = counts.withColumn("word_share", share).filter(
        col("word_share") >= min_share
    )
    ranked = top_k_per_group(
        distinctive_words, ["tipo_ataque"], "event_count", ["palabra"], k
    )
    return ranked.select(
        "tipo_ataque", "position", "palabra", "event_count", "word_share"
    )
