"""Shared helpers for supervised models: the time-based train/test split, persistence and metrics reporting."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from watchweir.sources.tables import save_table

logger = logging.getLogger(__name__)

# Default train/test cutoff: rows before this time are used for training.
DEFAULT_CUTOFF = datetime(2025, 6, 24)

# Classifier parameters that disable the other output columns, each of which costs a conversion per row.
PROBABILITY_ONLY = {"rawPredictionCol": "", "predictionCol": ""}


class ScoringResult(NamedTuple):
    """A model's predictions for every row and its evaluation metrics on the holdout set."""

    scores: DataFrame
    quality: DataFrame


def fit_and_save(
    pipeline: Pipeline, training_df: DataFrame, folder: str
) -> PipelineModel:
    """Fit the pipeline, save it to ``<folder>/model`` and return the reloaded model."""
    pipeline.fit(training_df).save(f"{folder}/model")
    return load_model(folder)


def load_model(folder: str) -> PipelineModel:
    """Load the model that a training job saved in ``folder``."""
    return PipelineModel.load(f"{folder}/model")


def report_metrics(metrics: DataFrame, folder: str) -> DataFrame:
    """Save one row of evaluation metrics to ``<folder>/quality`` and log it."""
    saved_metrics = save_table(metrics, folder, "quality")
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Quality of %s/model on later rows: %s",
            folder,
            saved_metrics.first().asDict(),
        )
    return saved_metrics
