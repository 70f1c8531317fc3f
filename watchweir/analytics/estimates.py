"""Approximate aggregations that use fixed-size sketches where an exact result would need a large shuffle."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from watchweir.functions.text import is_non_empty, tokenize

# 2^14 registers give a standard error of 0.8% in 8 KiB.
_HLL_BITS = 14
# This size gives a normalized rank error below 0.04% with 99% confidence.
_KLL_SIZE = 8192
_MERGE_GROUPS = 256
_DIMENSIONS = ("ip_origen", "usuario", "palabra")


def build_daily_source_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of source IPs for each attack type and day."""
    valid_events = events.filter(
        is_non_empty("ip_origen") & col("timestamp").isNotNull()
    )
    return valid_events.groupBy(
        "tipo_ataque", col("timestamp").cast("date").alias("event_date")
    ).agg(hll_sketch_agg("ip_origen", _HLL_BITS).alias("sketch"))


def estimate_distinct_sources(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct ``sources`` per attack type over an inclusive date range."""
    sketches_in_range = sketches.filter(col("event_date").between(start_date, end_date))
    return sketches_in_range.groupBy("tipo_ataque").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("sources")
    )


def estimate_daily_and_weekly_sources(sketches: DataFrame) -> DataFrame:
    """For each daily sketch, estimate distinct sources for that day and for the 7-day window ending on it."""
    exploded = sketches.withColumn("age", explode(lit(list(range(7)))))
    return (
        exploded.groupBy(
            "tipo_ataque", date_add("event_date", "age").alias("event_date")
        )
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias(
                "day_sources"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_sources"),
        )
        .filter(col("day_sources").isNotNull())
    )


def estimate_transfer_percentiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate transfer size percentiles per protocol. Each is an observed value within 0.1% of the exact rank."""
    transfers = events.filter(col("bytes_transferidos").isNotNull()).withColumn(
        "group", _merge_group_id()
    )
    partial_sketches = transfers.groupBy("protocolo", "group").agg(
        count("*").alias("values"),
        kll_sketch_agg_bigint("bytes_transferidos", _KLL_SIZE).alias("sketch"),
    )
    merged_sketch = call_function("kll_merge_agg_bigint", col("sketch"), lit(_KLL_SIZE))
    return partial_sketches.groupBy("protocolo").agg(
        F.sum("values").alias("value_count"),
        *[
            kll_sketch_get_quantile_bigint(merged_sketch, lit(p / 100)).alias(f"p{p}")
            for p in percentiles
        ],
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the source IPs, users and payload words that account for at least ``min_share`` of their dimension.

    All such items are returned, and none below half the threshold. Counts are overestimated by at most
    a quarter of the threshold, the worst-case error of the frequent-items sketch at this size.
    """
    occurrences = events.select(
        _merge_group_id().alias("group"),
        posexplode(concat(array("ip_origen", "usuario"), tokenize("payload"))).alias(
            "place", "item"
        ),
    ).filter(col("item").isNotNull())
    sketch_size = lit(math.ceil(11 / min_share))
    partial_sketches = occurrences.groupBy(
        least("place", lit(len(_DIMENSIONS) - 1)).alias("place"), "group"
    ).agg(
        count("*").alias("total"),
        call_function("approx_top_k_accumulate", col("item"), sketch_size).alias(
            "sketch"
        ),
    )
    merged_sketches = partial_sketches.groupBy("place").agg(
        F.sum("total").alias("total"),
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
    )
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    return merged_sketches.select(
        get(lit(list(_DIMENSIONS)), "place").alias("dimension"),
        inline(candidates).alias("item", "estimate"),
        "total",
    ).filter(col("estimate") >= 0.75 * min_share * col("total"))


def _merge_group_id() -> Column:
    """Assign each partition to a merge group so that no single task has to merge every partition's sketch."""
    return spark_partition_id() % _MERGE_GROUPS
