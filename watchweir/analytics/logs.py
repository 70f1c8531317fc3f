"""Service-level metrics computed from system logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from watchweir.operators.quantiles import nearest_rank, with_ranks
from watchweir.operators.rows import deduplicate_by_id


def latency_report(
    logs: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute volume, errors and exact latency percentiles per environment and module, ignoring negative latencies."""
    keys = ["entorno", "modulo"]
    latency = when(col("tiempo_respuesta_ms") >= 0, col("tiempo_respuesta_ms")).alias(
        "latency"
    )
    counts = {
        "log_lines": F.count("*"),
        "client_errors": count_if(col("codigo_estado").between(400, 499)),
        "server_errors": count_if(col("codigo_estado").between(500, 599)),
        "timed_lines": F.count("latency"),
    }
    histogram = (
        deduplicate_by_id(logs, "id_log", *keys, "codigo_estado", latency)
        .groupBy(*keys, "latency")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    return (
        with_ranks(histogram, keys, "latency", "log_lines")
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            *[nearest_rank("latency", p).alias(f"p{p}_ms") for p in percentiles],
        )
    )
