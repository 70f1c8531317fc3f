"""Detections and profiles that tell analysts which sources, events and users to look at.

Repeated rows count once throughout, and a source is an address that is neither null nor empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    grouping,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    unix_micros,
    when,
)

from watchweir.functions.numbers import floor_div, sum_as_decimal
from watchweir.functions.text import is_non_empty, normalize_name
from watchweir.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    local_from_micros,
    truncate_to_local_hour,
    local_micros,
)
from watchweir.operators.joins import as_of_join, lookup_join
from watchweir.operators.rows import union_all, deduplicate_by_id
from watchweir.operators.running import PreviousValue, RunningSum, with_running
from watchweir.vocabulary import CRITICAL, DENIAL_CODES, PASSWORD_ATTACKS
from watchweir.workspace import materialize


def is_critical() -> Column:
    """Whether an event has the highest severity."""
    return (col("severidad") == CRITICAL).alias("is_critical")


def source_profiles(events: DataFrame) -> DataFrame:
    """Activity, reach, volume, number of attack types and main attack type of every source."""
    facets = ("ip_destino", "puerto_destino", "tipo_ataque")
    sourced = events.filter(is_non_empty("ip_origen"))
    used = deduplicate_by_id(
        sourced,
        "id",
        "ip_origen",
        *facets,
        "timestamp",
        "bytes_transferidos",
        is_critical(),
    )
    # One row per source and value of one facet; a busy source is spread over its many values.
    by_facet = used.groupingSets(
        [("ip_origen", facet) for facet in facets], "ip_origen", *facets
    ).agg(
        (grouping("tipo_ataque") == 0).alias("is_by_type"),
        count("*").alias("events"),
        count_if("is_critical").alias("critical"),
        sum_as_decimal(col("bytes_transferidos")).alias("bytes"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )

    def total(column: str) -> Column:
        return F.sum(when(col("is_by_type"), col(column)))

    rank = when(col("tipo_ataque").isNotNull(), struct(-col("events"), "tipo_ataque"))
    return by_facet.groupBy("ip_origen").agg(
        total("events").alias("event_count"),
        total("critical").alias("critical_events"),
        count("ip_destino").alias("targets"),
        count("puerto_destino").alias("ports"),
        count("tipo_ataque").alias("attack_types"),
        total("bytes").try_cast("long").alias("total_bytes"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        min_by("tipo_ataque", rank).alias("main_attack"),
    )


def brute_force_bursts(
    events: DataFrame, minutes: int = 10, threshold: int = 10
) -> DataFrame:
    """Sources with at least ``threshold`` password attacks within any ``minutes``, and their worst burst."""
    is_attempt = (
        col("tipo_ataque").isin(*PASSWORD_ATTACKS)
        & is_non_empty("ip_origen")
        & col("timestamp").isNotNull()
    )
    attempts = deduplicate_by_id(
        events.filter(is_attempt),
        "id",
        "ip_origen",
        local_micros("timestamp").alias("at"),
    )
    # An attempt raises its source's burst size when it happens and lowers it when it leaves the window.
    steps = attempts.select("ip_origen", "at", explode(lit([1, -1])).alias("step"))
    at = (
        when(col("step") == 1, col("at"))
        .otherwise(col("at") + minutes * MINUTE)
        .alias("at")
    )
    moments = steps.groupBy("ip_origen", at).agg(
        F.sum("step").alias("step"), count_if(col("step") == 1).alias("attempts")
    )
    sized = with_running(
        moments, ["ip_origen"], ["at"], size=RunningSum("step")
    ).filter(col("attempts") > 0)
    return (
        sized.groupBy("ip_origen")
        .agg(
            F.max("size").alias("peak_attempts"),
            local_from_micros(max_by("at", struct("size", -col("at")))).alias(
                "peak_at"
            ),
            local_from_micros(F.min(when(col("size") >= threshold, col("at")))).alias(
                "first_alert_at"
            ),
            F.sum("attempts").alias("attempts"),
        )
        .filter(col("peak_attempts") >= threshold)
    )


def port_scans(events: DataFrame, min_ports: int = 8) -> DataFrame:
    """Sources that touch at least ``min_ports`` ports of one target within a clock hour, whatever the label."""
    is_probe = (
        is_non_empty("ip_origen")
        & is_non_empty("ip_destino")
        & col("puerto_destino").between(1, 65_535)
    )
    pair = ("ip_origen", "ip_destino")
    probes = deduplicate_by_id(
        events.filter(is_probe & col("timestamp").isNotNull()),
        "id",
        *pair,
        truncate_to_local_hour("timestamp").alias("hour_start"),
        "puerto_destino",
    )
    # The set is bounded by the 65,535 valid ports and is built before the shuffle.
    ports = sort_array(collect_set("puerto_destino"))
    return (
        probes.groupBy(*pair, "hour_start")
        .agg(
            size(ports).cast("long").alias("port_count"),
            count("*").alias("event_count"),
            array_join(ports.cast("array<string>"), ",").alias("ports"),
        )
        .filter(col("port_count") >= min_ports)
    )


def attack_transitions(events: DataFrame) -> DataFrame:
    """How often, and how soon, a source follows one attack type with another."""
    used = events.filter(is_non_empty("ip_origen")).dropna(
        subset=["timestamp", "tipo_ataque"]
    )
    steps = deduplicate_by_id(
        used, "id", "ip_origen", "tipo_ataque", local_micros("timestamp").alias("at")
    )
    pairs = with_running(
        steps,
        ["ip_origen"],
        ["at", "id"],
        from_attack=PreviousValue("tipo_ataque"),
        since=PreviousValue("at"),
    ).filter(col("from_attack").isNotNull())
    counts = pairs.groupBy("from_attack", col("tipo_ataque").alias("to_attack")).agg(
        count("*").alias("transitions"),
        avg((col("at") - col("since")) / SECOND).alias("mean_gap_seconds"),
    )
    probability = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_attack")
    )
    return counts.select(
        "from_attack",
        "to_attack",
        "transitions",
        probability.alias("probability"),
        "mean_gap_seconds",
    )


def transfer_size_outliers(events: DataFrame, min_z_score: float = 3.0) -> DataFrame:
    """Events whose transfer lies more than ``min_z_score`` standard deviations above their protocol's mean."""
    transfers = events.filter(col("bytes_transferidos").isNotNull()).select(
        "id", "protocolo", "bytes_transferidos"
    )
    stats = (
        transfers.distinct()
        .groupBy("protocolo")
        .agg(
            avg("bytes_transferidos").alias("protocol_mean"),
            stddev_samp("bytes_transferidos").alias("protocol_stddev"),
        )
    )
    z_score = try_divide(
        col("bytes_transferidos") - col("protocol_mean"), col("protocol_stddev")
    )
    # Once written, the statistics have a known size, and the events need no shuffle to meet them.
    scored = lookup_join(transfers, materialize(stats), ["protocolo"]).withColumn(
        "z_score", z_score
    )
    return scored.filter(col("z_score") > min_z_score).distinct()


def transactions_after_attack(
    transactions: DataFrame, events: DataFrame, within: int = DAY
) -> DataFrame:
    """Each transaction with the latest event from its address in the ``within`` microseconds before it."""
    payments = deduplicate_by_id(
        transactions, "id_trx", "ubicacion_ip", unix_micros("fecha").alias("at")
    )
    attacks = events.filter(is_non_empty("ip_origen")).select(
        col("ip_origen").alias("ubicacion_ip"),
        local_micros("timestamp").alias("at"),
        "id",
        "tipo_ataque",
        "severidad",
    )
    # Few attackers ever bank, so most events can go before anything is sorted.
    attacks = lookup_join(
        attacks,
        transactions.select("ubicacion_ip").distinct(),
        ["ubicacion_ip"],
        "left_semi",
    )
    return as_of_join(payments, attacks, "ubicacion_ip", "at", within).select(
        "id_trx",
        "ubicacion_ip",
        col("match.id").alias("event_id"),
        "match.tipo_ataque",
        "match.severidad",
        floor_div(col("at") - col("match.at"), SECOND).alias("seconds_since"),
    )


def user_exposure(people: DataFrame, events: DataFrame, logs: DataFrame) -> DataFrame:
    """Registrations, security events and denied requests of every user name in any of the three tables."""
    user = normalize_name("usuario").alias("user_name")
    is_denied = col("codigo_estado").isin(*DENIAL_CODES).alias("is_denied")
    # A union and one aggregation take the place of two full outer joins.
    activity = union_all(
        [
            deduplicate_by_id(people, "id_persona", user),
            deduplicate_by_id(events, "id", user, is_critical(), "timestamp"),
            deduplicate_by_id(
                logs,
                "id_log",
                normalize_name("usuario_sesion").alias("user_name"),
                is_denied,
            ),
        ]
    )
    return (
        activity.filter(is_non_empty("user_name"))
        .groupBy("user_name")
        .agg(
            count("id_persona").alias("registrations"),
            count("id").alias("event_count"),
            count_if("is_critical").alias("critical_events"),
            F.max("timestamp").alias("last_event_at"),
            count("id_log").alias("log_lines"),
            count_if("is_denied").alias("denied_lines"),
        )
    )
