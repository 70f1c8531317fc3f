"""Logistic regression models for binary outcomes: false-positive events and transaction approvals.

All features are categorical, with amounts bucketed by order of magnitude. Nulls, outliers and unseen
values therefore need no special handling, and the training rows aggregate into weighted combinations,
so the optimizer does not scan the full table on each iteration.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    lit,
    log2,
    pmod,
    signum,
    sort_array,
    struct,
    try_divide,
    unix_micros,
)

from watchweir.functions.times import epoch_micros, local_literal, utc_epoch_hour
from watchweir.models.training import (
    DEFAULT_CUTOFF,
    PROBABILITY_ONLY,
    ScoringResult,
    fit_and_save,
    report_metrics,
)
from watchweir.operators.rows import deduplicate_by_id
from watchweir.sources.tables import save_table
from watchweir.vocabulary import FALSE_POSITIVE
from watchweir.workspace import materialize, scratch_scope

# Default number of feature hash buckets; pass a larger value to the jobs for higher-cardinality data.
NUM_HASHED_FEATURES = 1 << 14


def event_features() -> Column:
    """Return the hashed features for the false-positive model."""
    categorical_columns = (
        "severidad",
        "tipo_ataque",
        "sistema_destino",
        "protocolo",
        "puerto_destino",
    )
    return _hash_features(
        {
            **{name: col(name) for name in categorical_columns},
            "bytes": _signed_log_bucket("bytes_transferidos"),
        }
    )


def transaction_features() -> Column:
    """Return the hashed features for the approval model."""
    categorical_columns = {
        name: col(name) for name in ("divisa", "banco", "dispositivo")
    }
    return _hash_features(
        {
            **categorical_columns,
            "monto": _signed_log_bucket("monto"),
            "hour": pmod(utc_epoch_hour("fecha"), lit(24)),
        }
    )


def score_false_positives(
    events: DataFrame,
    folder: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    features: int = NUM_HASHED_FEATURES,
) -> ScoringResult:
    """Train on events before ``cutoff`` and predict the ``probability`` that each event is a false positive."""
    is_before_cutoff = col("timestamp") < local_literal(cutoff)
    return _train_and_score(
        events,
        "id",
        event_features(),
        col("estado") == FALSE_POSITIVE,
        is_before_cutoff,
        folder,
        features,
    )


def score_approvals(
    transactions: DataFrame,
    folder: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    features: int = NUM_HASHED_FEATURES,
) -> ScoringResult:
    """Train on transactions before ``cutoff`` and predict the ``probability`` that each transaction is approved."""
    is_before_cutoff = unix_micros("fecha") < epoch_micros(cutoff)
    return _train_and_score(
        transactions,
        "id_trx",
        transaction_features(),
        col("aprobada"),
        is_before_cutoff,
        folder,
        features,
    )


def with_probability(
    df: DataFrame, hashed_features: Column, model: PipelineModel | None
) -> DataFrame:
    """Add the ``probability`` predicted from each row's ``hashed_features``, or null if there is no model."""
    if model is None:
        return df.withColumn("probability", lit(None).cast("double"))
    predictions = model.transform(df.withColumn("traits", hashed_features))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def compute_auc(scores: DataFrame, score_bins: int = 10_000) -> DataFrame:
    """Return the count of labelled ``rows`` and their ROC ``auc``, treating scores in the same bin as ties."""
    score_bin = floor(col("probability") * score_bins).alias("bin")
    bins = (
        scores.filter(col("label").isNotNull())
        .groupBy(score_bin)
        .agg(count_if("label").alias("yes"), count_if(~col("label")).alias("no"))
    )

    def accumulate_bin(acc: Column, next_bin: Column) -> Column:
        concordant_pairs = acc["wins"] + next_bin["yes"] * (
            acc["no"] + next_bin["no"] / 2
        )
        return struct(
            concordant_pairs.alias("wins"), (acc["no"] + next_bin["no"]).alias("no")
        )

    initial_value = struct(lit(0.0).alias("wins"), lit(0.0).alias("no"))
    totals = aggregate(
        sort_array(collect_list(struct("bin", "yes", "no"))),
        initial_value,
        accumulate_bin,
    )
    pair_count = F.sum("yes").cast("double") * F.sum("no")
    return bins.agg(
        coalesce(F.sum("yes") + F.sum("no"), lit(0)).alias("rows"),
        try_divide(totals["wins"], pair_count).alias("auc"),
    )


def _train_and_score(
    df: DataFrame,
    id_column: str,
    hashed_features: Column,
    label: Column,
    is_before_cutoff: Column,
    folder: str,
    features: int,
) -> ScoringResult:
    is_training = (label.isNotNull() & is_before_cutoff.eqNullSafe(True)).alias(
        "is_training"
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="traits", outputCol="features", numFeatures=features),
            # Without standardization, regularization shrinks rare categories more than common ones.
            LogisticRegression(
                labelCol="outcome",
                weightCol="count",
                family="binomial",
                regParam=0.002,
                standardization=False,
                maxIter=30,
                tol=1e-4,
                **PROBABILITY_ONLY,
            ),
        ]
    )
    with scratch_scope():
        deduplicated = materialize(
            deduplicate_by_id(
                df,
                id_column,
                label.alias("label"),
                is_training,
                hashed_features.alias("traits"),
            )
        )
        outcome = col("label").cast("double").alias("outcome")
        counts = deduplicated.filter("is_training").groupBy("traits", outcome).count()
        training_df = materialize(counts.sortWithinPartitions("traits", "outcome"))
        model = (
            None
            if training_df.isEmpty()
            else fit_and_save(pipeline, training_df, folder)
        )
        scores = save_table(
            with_probability(deduplicated, col("traits"), model).drop("traits"),
            folder,
            "scores",
        )
    return ScoringResult(
        scores, report_metrics(compute_auc(scores.filter(~col("is_training"))), folder)
    )


def _hash_features(feature_columns: Mapping[str, Column]) -> Column:
    """Hash each (feature name, value) pair, treating null as its own category."""
    return array(*[F.hash(lit(name), value) for name, value in feature_columns.items()])


def _signed_log_bucket(column: str) -> Column:
    value = col(column).cast("double")
    return (signum(value) * ceil(log2(F.abs(value) + 1))).cast("int")
