"""Classify an event's attack type from its payload tokens using naive Bayes.

The model is a table of counts joined at scoring time, so it scales with the data and has no limit
on the number of classes or the vocabulary size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    log1p,
    log2,
    md5,
    monotonically_increasing_id,
    octet_length,
    split,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from watchweir.functions.text import tokenize
from watchweir.functions.times import local_literal
from watchweir.models.evidence import PREDICTION_SCHEMA, classify_payloads
from watchweir.models.training import DEFAULT_CUTOFF, ScoringResult, report_metrics
from watchweir.operators.joins import lookup_join, shuffle_lookup_join
from watchweir.operators.ranking import top_k
from watchweir.operators.rows import union_all, deduplicate_by_id
from watchweir.sources.tables import save_table
from watchweir.workspace import materialize, scratch_scope

_SMOOTHING = 0.5
# Fixed-point scale for evidence. Summing integers keeps tie-breaking independent of token order.
_UNIT = 1e-9
# Sentinel token for the fallback prediction, used when a payload has no in-vocabulary tokens.
_NO_WORD = ""
# A block holds at most 2 ** 22 bytes of payloads, or a single oversized payload.
_BLOCK_BITS = 22
_LEAST_PAYLOAD_BYTES = 64


def classify_attack_types(
    events: DataFrame, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> ScoringResult:
    """Train on labelled events before ``cutoff``, score every event and report accuracy on the holdout set."""
    is_training = col("tipo_ataque").isNotNull() & (
        col("timestamp") < local_literal(cutoff)
    ).eqNullSafe(True)
    with scratch_scope():
        deduplicated = materialize(
            deduplicate_by_id(
                events, "id", "tipo_ataque", "payload", is_training.alias("is_training")
            )
        )
        model = save_table(_train(deduplicated.where("is_training")), folder, "model")
        scores = save_table(
            predict_attack_types(deduplicated, model).drop("payload"), folder, "scores"
        )
    holdout = scores.where(~col("is_training") & col("tipo_ataque").isNotNull())
    accuracy = avg((col("predicted_attack") == col("tipo_ataque")).cast("double"))
    return ScoringResult(
        scores,
        report_metrics(
            holdout.agg(count("*").alias("rows"), accuracy.alias("accuracy")), folder
        ),
    )


def load_attack_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load the model that :func:`classify_attack_types` saved in ``folder``."""
    return spark.read.parquet(f"{folder}/model")


def predict_attack_types(events: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_attack`` and ``confidence`` from each row's ``payload``; both are null if the model is empty.

    The candidates are the majority class and every class seen with any of the payload's tokens. A payload
    with no in-vocabulary tokens gets the majority class, with the class prior as its confidence.

    Distinct payloads are scored in blocks. Each block is joined with the model rows for its own
    tokens, so the rows for a common token are shuffled once per block instead of once per payload.
    """
    payload_text = coalesce("payload", lit(""))
    payload_key = unhex(md5(payload_text)).alias("_payload")
    # Longer payloads are grouped into fewer consecutive rows per block, which bounds the block size in bytes.
    size_bits = ceil(log2(greatest(octet_length("payload"), lit(_LEAST_PAYLOAD_BYTES))))
    bucketed_payloads = (
        events.select(payload_text.alias("payload"))
        .distinct()
        .withColumn("run_bits", greatest(_BLOCK_BITS - size_bits, lit(0)).cast("int"))
    )
    payloads = materialize(
        bucketed_payloads.select(
            "run_bits",
            call_function(
                "shiftright", monotonically_increasing_id(), col("run_bits")
            ).alias("run"),
            payload_key,
            array_join(
                array_union(tokenize("payload"), array(lit(_NO_WORD))), " "
            ).alias("words"),
        )
    )
    block_keys = ("run_bits", "run")
    block_tokens = (
        payloads.select(*block_keys, explode(split("words", " ")))
        .toDF(*block_keys, "word")
        .distinct()
    )
    block_model_rows = shuffle_lookup_join(block_tokens, model, ["word"])
    predictions = (
        payloads.groupBy(*block_keys)
        .cogroup(block_model_rows.groupBy(*block_keys))
        .applyInArrow(
            lambda payload_block, model_block: classify_payloads(
                payload_block, model_block, _UNIT
            ),
            from_arrow_schema(PREDICTION_SCHEMA),
        )
    )
    return shuffle_lookup_join(
        events.select("*", payload_key), predictions, ["_payload"], "left"
    ).drop("_payload")


def _train(events: DataFrame) -> DataFrame:
    """Build the model table, with one row per observed (token, class) pair.

    ``unseen`` is the class's log-likelihood for an unseen token, and ``evidence`` is this token's increment
    over it. ``is_first`` flags one row per token so that scoring can count in-vocabulary tokens.
    """
    labelled = events.withColumnRenamed("tipo_ataque", "type")
    class_tokens = labelled.select(
        "type", explode(array_distinct(tokenize("payload"))).alias("word")
    )
    token_counts = materialize(class_tokens.groupBy("word", "type").count())
    vocabulary = token_counts.groupBy("word").agg(F.min("type").alias("first_type"))

    class_totals = (
        union_all([labelled.select("type", lit(1).alias("events")), token_counts])
        .groupBy("type")
        .agg(
            F.sum("events").alias("events"),
            coalesce(F.sum("count"), lit(0)).alias("words"),
        )
    )
    prior = col("events") / _row_count(labelled)
    unseen_log_likelihood = log(
        _SMOOTHING / (col("words") + _SMOOTHING * (_row_count(vocabulary) + 1))
    )
    class_stats = materialize(
        class_totals.select(
            "type", prior.alias("prior"), unseen_log_likelihood.alias("unseen")
        )
    )

    token_weights = lookup_join(
        lookup_join(token_counts, vocabulary, ["word"]), class_stats, ["type"]
    ).select(
        *class_stats.columns,
        "word",
        (log1p(col("count") / _SMOOTHING) / _UNIT).cast("long").alias("evidence"),
        (col("type") == col("first_type")).alias("is_first"),
    )
    return token_weights.union(
        top_k(class_stats, "prior", ["type"], 1).select(
            "*", lit(_NO_WORD), lit(0), lit(False)
        )
    )


def _row_count(rows: DataFrame) -> Column:
    return rows.groupBy().count().scalar()
