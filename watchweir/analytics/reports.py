"""Standard security event reports, computed individually or together in a single pass.

Reports use the events as loaded: duplicates are counted, values are not normalized and nulls form
their own group. ``k=None`` returns all groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    lit,
    posexplode_outer,
    size,
    when,
)

from watchweir.functions.text import tokenize
from watchweir.operators.ranking import most_frequent, top_k, top_k_per_group
from watchweir.operators.rows import union_all


class ReportSection(NamedTuple):
    """Grouping keys, row limit and count column name for one section of the full report."""

    keys: tuple[str, ...]
    k: int
    count_name: str = "count"


REPORT_SECTIONS = {
    "total": ReportSection((), 1),
    "attack": ReportSection(("tipo_ataque",), 15),
    "severity": ReportSection(("severidad",), 20),
    "protocol": ReportSection(("protocolo",), 20, "total_eventos"),
    "source": ReportSection(("ip_origen",), 20),
    "user": ReportSection(("usuario",), 15),
    "system": ReportSection(("sistema_destino", "estado"), 20),
    "words": ReportSection(("palabra",), 20),
    "attack_words": ReportSection(("tipo_ataque",), 15),
}
REPORT_COLUMNS = (
    "id",
    "ip_origen",
    "protocolo",
    "tipo_ataque",
    "usuario",
    "sistema_destino",
    "severidad",
    "estado",
    "payload",
    "bytes_transferidos",
)
_TRANSFER_STATS = {"bytes_promedio": avg, "bytes_maximo": F.max, "bytes_minimo": F.min}


def event_count(events: DataFrame) -> DataFrame:
    """Return the event count as a single-row DataFrame."""
    return events.groupBy().count()


def events_by_attack_type(
    events: DataFrame, k: int | None = REPORT_SECTIONS["attack"].k
) -> DataFrame:
    """Return the top ``k`` attack types by event count."""
    return most_frequent(events, ["tipo_ataque"], k)


def severity_distribution(
    events: DataFrame, k: int | None = REPORT_SECTIONS["severity"].k
) -> DataFrame:
    """Count events per severity, ordered by frequency rather than severity level."""
    return most_frequent(events, ["severidad"], k)


def protocol_stats(
    events: DataFrame, k: int | None = REPORT_SECTIONS["protocol"].k
) -> DataFrame:
    """Return the top ``k`` protocols by count of non-null event IDs, with mean, max and min bytes transferred."""
    stats = events.groupBy("protocolo").agg(
        count("id").alias("total_eventos"), *_transfer_aggregations()
    )
    return top_k(stats, "total_eventos", ["protocolo"], k)


def top_source_ips(
    events: DataFrame, k: int | None = REPORT_SECTIONS["source"].k
) -> DataFrame:
    """Return the top ``k`` source IPs by event count."""
    return most_frequent(events, ["ip_origen"], k)


def top_users(
    events: DataFrame, k: int | None = REPORT_SECTIONS["user"].k
) -> DataFrame:
    """Return the top ``k`` users by event count."""
    return most_frequent(events, ["usuario"], k)


def system_status_counts(
    events: DataFrame, k: int | None = REPORT_SECTIONS["system"].k
) -> DataFrame:
    """Return the top ``k`` (target system, status) pairs by event count."""
    return most_frequent(events, ["sistema_destino", "estado"], k)


def explode_words(
    df: DataFrame, text_col: str = "payload", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode ``text_col`` into one row per word occurrence (``palabra``), retaining the columns in ``keep``."""
    return df.select(*keep, explode(tokenize(text_col)).alias("palabra"))


def top_words(
    df: DataFrame, text_col: str = "payload", k: int | None = REPORT_SECTIONS["words"].k
) -> DataFrame:
    """Return the ``k`` most frequent words in ``text_col``."""
    return most_frequent(explode_words(df, text_col), ["palabra"], k)


def words_by_attack_type(
    events: DataFrame,
    k: int | None = REPORT_SECTIONS["attack_words"].k,
    distinct: bool = False,
) -> DataFrame:
    """Return the top ``k`` attack types by payload word count; ``distinct`` adds a distinct word count."""
    tokens = explode_words(events, keep=["tipo_ataque"])
    if not distinct:
        return most_frequent(tokens, ["tipo_ataque"], k)
    counts = tokens.groupBy("tipo_ataque").agg(
        count("*").alias("count"), count_distinct("palabra").alias("distinct_words")
    )
    return top_k(counts, "count", ["tipo_ataque"], k)


def security_report(events: DataFrame) -> DataFrame:
    """Compute all report sections in a single scan, returning one row per ``section`` and ``position``.

    Each event is exploded into one row per section plus one per payload word. A single aggregation
    counts these rows, so the events do not need to be cached or rescanned.
    """
    section_names = list(REPORT_SECTIONS)
    # A zero-weight row ensures the total section is present when there are no events.
    zero_total = events.sparkSession.range(1, numPartitions=1).select(
        lit(section_names.index("total")).alias("part"), lit(0).cast("long").alias("n")
    )
    counts = (
        union_all([_explode_section_keys(events), zero_total])
        .groupBy("part", "key1", "key2")
        .agg(F.sum("n").alias("n"), *_transfer_aggregations())
    )
    limits = [section.k for section in REPORT_SECTIONS.values()]
    ranked = top_k_per_group(counts, ["part"], "n", ["key1", "key2"], max(limits))
    top_rows = ranked.filter(col("position") <= get(lit(limits), "part")).orderBy(
        "part", "position"
    )
    section = get(lit(section_names), "part").alias("section")
    return top_rows.limit(sum(limits)).select(
        section, "position", "key1", "key2", "n", *_TRANSFER_STATS
    )


def split_report_sections(report: DataFrame) -> dict[str, DataFrame]:
    """Split :func:`security_report` output into nine ranked DataFrames with the individual reports' columns."""
    # The section limits bound the report's size, so collect it once instead of recomputing it nine times.
    ranked = report.sparkSession.createDataFrame(report.toArrow().sort_by("position"))
    tables = {}
    for name, section in REPORT_SECTIONS.items():
        keys = [col(f"key{i}").alias(key) for i, key in enumerate(section.keys, 1)]
        stats = _TRANSFER_STATS if name == "protocol" else ()
        section_rows = ranked.filter(col("section") == name)
        tables[name] = section_rows.select(
            *keys, col("n").alias(section.count_name), *stats
        )
    return tables


def _transfer_aggregations() -> list[Column]:
    return [
        aggregate("bytes_transferidos").alias(name)
        for name, aggregate in _TRANSFER_STATS.items()
    ]


def _explode_section_keys(events: DataFrame) -> DataFrame:
    """Explode each event into rows with a section index (``part``), grouping keys and a weight (``n``)."""
    section_indexes = {name: i for i, name in enumerate(REPORT_SECTIONS)}
    event_sections = [name for name in REPORT_SECTIONS if name != "words"]
    first_keys = [
        col(REPORT_SECTIONS[name].keys[0]) if REPORT_SECTIONS[name].keys else lit(None)
        for name in event_sections
    ]
    tokenized = events.withColumn("words", tokenize("payload")).select(
        "id",
        "estado",
        "bytes_transferidos",
        size("words").alias("word_count"),
        concat(array(*first_keys), "words").alias("keys"),
    )
    exploded = tokenized.select("*", posexplode_outer("keys").alias("place", "key1"))
    section_index = coalesce(
        get(lit([section_indexes[name] for name in event_sections]), "place"),
        lit(section_indexes["words"]),
    )

    def is_section(name: str) -> Column:
        return col("place") == event_sections.index(name)

    weight = (
        when(is_section("protocol"), col("id").isNotNull().cast("long"))
        .when(is_section("attack_words"), col("word_count"))
        .otherwise(1)
    )
    return exploded.filter(
        ~is_section("attack_words") | (col("word_count") > 0)
    ).select(
        section_index.alias("part"),
        "key1",
        when(is_section("system"), col("estado")).alias("key2"),
        weight.alias("n"),
        when(is_section("protocol"), col("bytes_transferidos")).alias(
            "bytes_transferidos"
        ),
    )
