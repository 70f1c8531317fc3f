"""Graph analytics on attacks between hosts, linked registrations and transfers between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from watchweir.analytics.business import MONEY_TOTAL_TYPE
from watchweir.functions.text import is_non_empty, normalize_name
from watchweir.functions.times import local_from_micros, local_micros
from watchweir.operators.graph import (
    connected_components,
    earliest_arrivals,
    pagerank,
    strong_components,
)
from watchweir.operators.joins import lookup_join, shuffle_lookup_join
from watchweir.operators.rows import deduplicate_by_id
from watchweir.vocabulary import CRITICAL, TRANSFER
from watchweir.workspace import materialize


def build_attack_edges(events: DataFrame) -> DataFrame:
    """Return events with non-empty source and destination IPs, renaming those columns to ``src`` and ``dst``."""
    valid_events = events.filter(is_non_empty("ip_origen") & is_non_empty("ip_destino"))
    return valid_events.withColumnsRenamed({"ip_origen": "src", "ip_destino": "dst"})


def attack_components(events: DataFrame) -> DataFrame:
    """Assign each address to an incident, defined as its connected component in the attack graph."""
    return connected_components(build_attack_edges(events)).toDF(
        "address", "component", "component_size"
    )


def address_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each address, weighting source-to-target edges by attack count."""
    attacks = deduplicate_by_id(build_attack_edges(events), "id", "src", "dst")
    weighted_edges = attacks.groupBy("src", "dst").agg(count("*").alias("weight"))
    return pagerank(weighted_edges, iterations, damping).withColumnRenamed(
        "node", "address"
    )


def exposure_times(events: DataFrame) -> DataFrame:
    """Find when each host first received a critical attack, or any attack from a previously exposed host."""
    attacks = (
        build_attack_edges(events)
        .filter(col("timestamp").isNotNull())
        .withColumn("at", local_micros("timestamp"))
    )
    seed_nodes = attacks.filter(col("severidad") == CRITICAL).select(
        col("dst").alias("node"), "at"
    )
    return earliest_arrivals(attacks, seed_nodes).select(
        col("node").alias("address"),
        local_from_micros(col("reached_at")).alias("exposed_at"),
        local_from_micros(col("started_at")).alias("first_critical_at"),
    )


def linked_registrations(people: DataFrame) -> DataFrame:
    """Resolve registrations to identities by transitively linking records that share an email or username."""
    identifiers = people.select(
        col("id_persona").alias("src"),
        posexplode(array(normalize_name("email"), normalize_name("usuario"))).alias(
            "kind", "name"
        ),
    )
    # Link records that share an identifier to their minimum record ID to avoid generating all pairwise edges.
    min_ids = (
        identifiers.filter(is_non_empty("name"))
        .groupBy("kind", "name")
        .agg(F.min("src").alias("dst"))
    )
    edges = lookup_join(identifiers, min_ids, ["kind", "name"], "left").withColumn(
        "dst", coalesce("dst", "src")
    )
    return connected_components(edges).toDF(
        "id_persona", "identity_id", "identity_size"
    )


def transfer_rings(transactions: DataFrame) -> DataFrame:
    """Find rings (strongly connected components) of approved transfers and total what each account sent within its ring."""
    transfers = transactions.withColumnsRenamed(
        {"cuenta_origen": "src", "cuenta_destino": "dst"}
    )
    is_eligible = (
        col("aprobada") & (col("divisa") == TRANSFER) & (col("src") != col("dst"))
    )
    eligible_transfers = deduplicate_by_id(
        transfers.filter(is_eligible), "id_trx", "src", "dst", "monto"
    )
    edges = materialize(
        eligible_transfers.groupBy("src", "dst").agg(F.sum("monto").alias("sent"))
    )
    rings = strong_components(edges)
    edges_with_src_ring = shuffle_lookup_join(
        edges, rings.toDF("src", "ring_id", "ring_size"), ["src"]
    )
    dst_rings = rings.select("node", "component").toDF("dst", "ring_id")
    intra_ring_edges = shuffle_lookup_join(
        edges_with_src_ring, dst_rings, ["dst", "ring_id"], "left_semi"
    )
    return intra_ring_edges.groupBy(
        col("src").alias("account"), "ring_id", "ring_size"
    ).agg(coalesce(F.sum("sent"), lit(0)).cast(MONEY_TOTAL_TYPE).alias("sent_in_ring"))
