"""Graph analyses of attacks, registrations and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchweir.analytics import networks
from watchweir.schemas import PEOPLE, TRANSACTIONS
from watchweir.sources.tables import read_events, read_table


def attack_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses into incidents using the connected components of the attack graph."""
    return networks.attack_components(read_events(spark, data_dir))


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each IP address in the attack graph."""
    return networks.address_pagerank(read_events(spark, data_dir))


def lateral_exposure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest time a critical attack could have reached each host through lateral movement."""
    return networks.exposure_times(read_events(spark, data_dir))


def link_repeat_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve registrations to identities by matching on shared email addresses and usernames."""
    return networks.linked_registrations(read_table(spark, data_dir, PEOPLE.table))


def transfer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by cycles of approved transfers."""
    return networks.transfer_rings(read_table(spark, data_dir, TRANSACTIONS.table))
