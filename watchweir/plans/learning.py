"""Queries that train a model, save it and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchweir.models import (
    attack_types,
    behaviour,
    forecast,
    likelihoods,
    log_templates,
)
from watchweir.schemas import LOGS, TRANSACTIONS
from watchweir.sources.tables import read_events, read_table
from watchweir.workspace import new_folder


def classify_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's attack type from its payload tokens."""
    scored = attack_types.classify_attack_types(
        read_events(spark, data_dir), new_folder(spark, "attack-types")
    )
    return scored.scores.select("id", "is_training", "predicted_attack", "confidence")


def score_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each event is a false positive."""
    return likelihoods.score_false_positives(
        read_events(spark, data_dir), new_folder(spark, "false-positives")
    ).scores


def score_transaction_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each transaction is approved."""
    transactions = read_table(spark, data_dir, TRANSACTIONS.table)
    scored = likelihoods.score_approvals(transactions, new_folder(spark, "approvals"))
    return scored.scores.withColumnRenamed("label", "aprobada")


def cluster_source_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source IP addresses into six clusters by behaviour."""
    return behaviour.cluster_sources(
        read_events(spark, data_dir), new_folder(spark, "behaviour")
    ).sources


def forecast_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week forecast of hourly event counts per target system, alongside the actual counts."""
    return forecast.forecast_hourly_events(
        read_events(spark, data_dir), new_folder(spark, "forecast")
    ).scores


def mine_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line with its mined template, flagged if the template is rare or new."""
    return log_templates.mine_templates(
        read_table(spark, data_dir, LOGS.table), new_folder(spark, "templates")
    ).lines


def service_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the templates mined from the additional service logs, with their usage and rare/new flags."""
    logs = read_table(spark, data_dir, "logs_servicios")
    return log_templates.mine_templates(logs, new_folder(spark, "templates")).templates
