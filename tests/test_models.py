"""Test model quality on holdout data and check that every input row is scored."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    dicts,
    read_deduplicated_rows,
    table,
    collect_tuples,
)
from watchweir.models import attack_types
from watchweir.models.attack_types import (
    classify_attack_types,
    load_attack_model,
    predict_attack_types,
)
from watchweir.models.behaviour import FEATURE_COLUMNS, cluster_sources
from watchweir.models.forecast import forecast_hourly_events
from watchweir.models.likelihoods import (
    event_features,
    score_approvals,
    score_false_positives,
    with_probability,
)
from watchweir.models.log_templates import mine_templates
from watchweir.models.training import DEFAULT_CUTOFF, load_model
from watchweir.plans.learning import service_log_templates
from watchweir.schemas import EVENT_SCHEMA, LOGS
from watchweir.sources.tables import read_events, read_table

EARLY = DEFAULT_CUTOFF - timedelta(seconds=1)
LATE = DEFAULT_CUTOFF


def create_events_df(spark, rows):
    return table(
        spark,
        EVENT_SCHEMA,
        [{"id": event_id, **row} for event_id, row in enumerate(rows)] * 2,
    )


def exact_auc(scores_pdf: pd.DataFrame) -> float:
    is_positive = scores_pdf["label"].astype(bool)
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (
        scores_pdf["probability"].rank()[is_positive].sum()
        - num_pos * (num_pos + 1) / 2
    ) / (num_pos * num_neg)


def test_attack_classifier_meets_min_holdout_accuracy(spark, data_dir, folder):
    result = classify_attack_types(read_events(spark, data_dir), folder)
    events_by_id = {
        event["id"]: event
        for event in read_deduplicated_rows(data_dir, "eventos_seguridad")
    }
    scores = dicts(result.scores)
    assert sorted(row["id"] for row in scores) == sorted(events_by_id)
    assert all(0 <= row["confidence"] <= 1 for row in scores)
    labelled_ids = {
        event_id
        for event_id, event in events_by_id.items()
        if event["tipo_ataque"] is not None
    }
    training_ids = {
        event_id
        for event_id in labelled_ids
        if (events_by_id[event_id]["timestamp"] or LATE) < LATE
    }
    assert {row["id"] for row in scores if row["is_training"]} == training_ids
    holdout_rows = [
        row for row in scores if row["id"] in labelled_ids and not row["is_training"]
    ]
    accuracy = np.mean(
        [
            row["predicted_attack"] == events_by_id[row["id"]]["tipo_ataque"]
            for row in holdout_rows
        ]
    )
    assert accuracy >= 0.65
    assert collect_tuples(result.quality) == [
        (len(holdout_rows), pytest.approx(accuracy))
    ]


def test_attack_classifier_ignores_holdout_labels_and_matches_saved_model(
    spark, folder
):
    training_rows = [
        {"timestamp": EARLY, "tipo_ataque": label, "payload": text}
        for label, text in [("XSS", "script"), ("", "Año")]
    ]
    holdout_rows = [
        {"timestamp": ts, "tipo_ataque": "DDoS", "payload": text}
        for ts in (LATE, None)
        for text in ("SCRIPT", "o", None, "?")
    ]
    events_df = create_events_df(spark, training_rows + holdout_rows * 3)
    scores_df = classify_attack_types(events_df, folder).scores.select(
        "id", "predicted_attack", "confidence"
    )
    assert [row[1] for row in sorted(collect_tuples(scores_df))[:4]] == [
        "XSS",
        "",
        "XSS",
        "",
    ]
    assert {row[1] for row in collect_tuples(scores_df)} == {"XSS", ""}
    rescored_df = predict_attack_types(
        events_df.distinct(), load_attack_model(spark, folder)
    )
    assert_same_rows(rescored_df.select(*scores_df.columns), collect_tuples(scores_df))


def test_attack_classifier_learns_300_classes(spark, folder):
    rows = [
        {"timestamp": EARLY, "tipo_ataque": f"type {i}", "payload": f"common word{i}"}
        for i in range(300)
    ]
    scores_df = classify_attack_types(create_events_df(spark, rows * 5), folder).scores
    assert_same_rows(
        scores_df.select("tipo_ataque", "predicted_attack"),
        [(row["tipo_ataque"],) * 2 for row in rows * 5],
    )


def test_token_shared_by_many_classes_does_not_inflate_shuffle(
    spark, folder, as_if_large, capsys
):
    rows = [
        {
            "timestamp": EARLY,
            "tipo_ataque": f"type {n % 50}",
            "payload": f"common word{n}",
        }
        for n in range(2000)
    ]
    events_df = create_events_df(spark, rows)
    classify_attack_types(events_df, folder)
    scores_df = predict_attack_types(events_df, load_attack_model(spark, folder))
    assert all(row.predicted_attack == row.tipo_ataque for row in scores_df.collect())
    scores_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 5 * len(rows)


def test_attack_classifier_matches_reference_naive_bayes_across_blocks(
    spark, folder, monkeypatch
):
    rng = random.Random(5)
    labels = ["a", "b", "c", "ñ"]
    docs = [
        {f"w{rng.randrange(150)}" for _ in range(rng.choice([0, 1, 3, 40, 300]))}
        for _ in range(120)
    ]
    training = [(rng.choice(labels), doc) for doc in docs[:90] if len(doc) < 4]
    rows = [
        {"timestamp": EARLY, "tipo_ataque": label, "payload": " ".join(doc)}
        for label, doc in training
    ]
    rows += [{"payload": " ".join(doc)} for doc in docs]
    label_counts = Counter(label for label, _ in training)
    word_counts = Counter((label, w) for label, doc in training for w in doc)
    word_totals = Counter(label for label, _ in word_counts.elements())
    vocabulary = {word for _, word in word_counts}

    def predict_naive_bayes(payload: str) -> tuple[str, float]:
        known_words = vocabulary & set(payload.split())
        majority_label = max(labels, key=label_counts.get)
        if not known_words:
            return majority_label, label_counts[majority_label] / len(training)
        joint_probs = {
            label: label_counts[label]
            / len(training)
            * np.prod(
                sorted(
                    (word_counts[label, word] + 0.5)
                    / (word_totals[label] + 0.5 * (len(vocabulary) + 1))
                    for word in known_words
                )
            )
            for label in labels
            if label == majority_label
            or any(word_counts[label, word] for word in known_words)
        }
        return max(joint_probs, key=joint_probs.get), float(
            max(joint_probs.values()) / sum(joint_probs.values())
        )

    monkeypatch.setattr(attack_types, "_BLOCK_BITS", 9)
    scores_df = classify_attack_types(create_events_df(spark, rows), folder).scores
    actual = collect_tuples(
        scores_df.orderBy("id").select("predicted_attack", "confidence")
    )
    assert actual == [
        (label, pytest.approx(prob))
        for label, prob in (predict_naive_bayes(row["payload"]) for row in rows)
    ]


@pytest.mark.parametrize(
    ("time", "prediction"), [(EARLY, ("XSS", 1.0)), (LATE, (None, None))]
)
def test_attack_classifier_with_empty_vocabulary_or_no_training_rows(
    spark, folder, time, prediction
):
    events_df = create_events_df(
        spark, [{"timestamp": time, "tipo_ataque": "XSS"}, {"payload": "x"}]
    )
    result = classify_attack_types(events_df, folder)
    assert (
        collect_tuples(result.scores.select("predicted_attack", "confidence"))
        == [prediction] * 2
    )


@pytest.mark.parametrize(
    ("score", "name", "least_auc"),
    [
        (score_false_positives, "eventos_seguridad", 0.68),
        (score_approvals, "transacciones", 0.65),
    ],
)
def test_likelihoods_meet_min_holdout_auc(
    spark, data_dir, folder, score, name, least_auc
):
    result = score(read_table(spark, data_dir, name), folder)
    scores_pdf = pd.DataFrame(dicts(result.scores))
    assert (
        len(scores_pdf) == len(read_deduplicated_rows(data_dir, name))
        and scores_pdf["probability"].between(0, 1).all()
    )
    holdout_pdf = scores_pdf[~scores_pdf["is_training"] & scores_pdf["label"].notna()]
    assert exact_auc(holdout_pdf) >= least_auc
    assert collect_tuples(result.quality) == [
        (len(holdout_pdf), pytest.approx(exact_auc(holdout_pdf), abs=0.001))
    ]


def test_likelihoods_ignore_holdout_labels_and_handle_extreme_inputs(spark, folder):
    training_rows = [
        {"timestamp": EARLY, "severidad": "BAJA", "estado": "Falso Positivo"},
        {"timestamp": EARLY, "estado": "Resuelto"},
    ]
    extreme_row = {
        "bytes_transferidos": -(2**63),
        "puerto_destino": 2**63 - 1,
        "protocolo": "new",
    }
    holdout_rows = [{"severidad": "BAJA"}, {}, extreme_row]
    results = []
    for status in ("Falso Positivo", "Resuelto"):
        events_df = create_events_df(
            spark,
            training_rows
            + [{"timestamp": LATE, "estado": status, **row} for row in holdout_rows],
        )
        scores_df = score_false_positives(events_df, f"{folder}/{status}").scores
        results.append(dict(collect_tuples(scores_df.select("id", "probability"))))
    assert results[0] == pytest.approx(results[1])
    assert (
        results[0][0] == results[0][2] > 0.5 > results[0][1] == results[0][3]
        and 0 <= results[0][4] <= 1
    )
    rescored_df = with_probability(
        events_df, event_features(), load_model(f"{folder}/{status}")
    )
    assert dict(collect_tuples(rescored_df.select("id", "probability"))) == results[1]


@pytest.mark.parametrize(
    ("status", "probability"),
    [("Falso Positivo", 1.0), ("Resuelto", 0.0), (None, None)],
)
def test_likelihoods_with_single_class_or_no_training_rows(
    spark, folder, status, probability
):
    result = score_false_positives(
        create_events_df(spark, [{"timestamp": EARLY, "estado": status}, {}]), folder
    )
    assert collect_tuples(result.scores.select("probability")) == [(probability,)] * 2


def test_clusters_have_low_variance_and_assign_sources_to_nearest_centroid(
    spark, tables_dir, folder
):
    clustering = cluster_sources(read_events(spark, tables_dir), folder)
    sources_pdf = pd.DataFrame(dicts(clustering.sources))
    centroids = dicts(clustering.centres)
    points = np.log1p(sources_pdf[list(FEATURE_COLUMNS)])
    inertia = (
        ((points - points.groupby(sources_pdf["cluster_id"]).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert inertia <= 0.3 * ((points - points.mean()) ** 2).sum().sum()
    distances = pd.DataFrame(
        {
            row["cluster_id"]: ((points - row["centre"]) ** 2).sum(axis=1)
            for row in centroids
        }
    )
    assert (distances.idxmin(axis=1) == sources_pdf["cluster_id"]).all() and set(
        distances
    ) <= set(range(6))
    assert {row["cluster_id"]: row["size"] for row in centroids} == Counter(
        sources_pdf["cluster_id"]
    )
    events_pdf = pd.DataFrame(
        read_deduplicated_rows(tables_dir, "eventos_seguridad")
    ).query("ip_origen != ''")
    attack_type_counts = events_pdf.groupby("ip_origen")["tipo_ataque"].nunique()
    assert (
        sources_pdf.set_index("ip_origen")["attack_types"].to_dict()
        == attack_type_counts.to_dict()
    )


def test_sources_with_identical_features_form_one_cluster(spark, folder):
    clustering = cluster_sources(
        create_events_df(
            spark, [{"ip_origen": "a"}, {"ip_origen": "b"}, {"ip_origen": ""}]
        ),
        folder,
    )
    assert_same_rows(
        clustering.sources, [(source_ip, 1, 0, 0, 0, 0, 0) for source_ip in "ab"]
    )


def test_forecast_outperforms_per_system_mean_baseline(spark, large_data_dir, folder):
    events = [
        event
        for event in read_deduplicated_rows(large_data_dir, "eventos_seguridad")
        if event["timestamp"]
    ]
    hourly_counts = Counter(
        (event["sistema_destino"], event["timestamp"].replace(minute=0, second=0))
        for event in events
    )
    training_counts = Counter(
        event["sistema_destino"]
        for event in events
        if datetime(2025, 6, 1) <= event["timestamp"] < LATE
    )
    result = forecast_hourly_events(read_events(spark, large_data_dir), folder)
    forecast_keys = [
        (system, LATE + timedelta(hours=hour))
        for system in training_counts
        if system is not None
        for hour in range(168)
    ]
    assert_same_rows(
        result.scores.drop("forecast"),
        [(*key, hourly_counts[key]) for key in forecast_keys],
    )
    mae = np.mean(
        [
            abs(forecast - actual)
            for *_, actual, forecast in collect_tuples(result.scores)
        ]
    )
    assert mae < np.mean(
        [
            abs(training_counts[key[0]] / (23 * 24) - hourly_counts[key])
            for key in forecast_keys
        ]
    )
    assert np.mean(
        [row["forecast_error"] for row in dicts(result.quality)]
    ) == pytest.approx(mae)


def test_forecast_learns_daily_seasonality_from_training_window_only(spark, folder):
    training_rows = [
        {"sistema_destino": "Linux", "timestamp": LATE - timedelta(days=day, hours=-9)}
        for day in range(1, 24)
    ]
    timestamps = (LATE, datetime(1970, 1, 1))
    out_of_window_rows = [
        {"sistema_destino": system, "timestamp": ts}
        for system in ("Linux", "New")
        for ts in timestamps
    ]
    rows = dicts(
        forecast_hourly_events(
            create_events_df(spark, training_rows + out_of_window_rows), folder
        ).scores
    )
    assert len(rows) == 168
    assert [row["forecast"] for row in rows] == pytest.approx(
        [float(row["hour_start"].hour == 9) for row in rows]
    )


def test_mines_templates_and_flags_rare_or_new_ones(spark, as_if_large, folder):
    rng = random.Random(8)

    def generate_name() -> str:
        return (
            "popular" if rng.random() < 0.4 else "".join(rng.choices("abcdefgh", k=6))
        )

    # Synthetic log message generators, keyed by expected template.
    generators = {
        "request <*> served by <*>": lambda: f"request {rng.randrange(999)} served by {generate_name()}",
        "deadlock between <*> and <*>": lambda: f" deadlock  between {generate_name()} and {generate_name()}\n",
        "index <*> opened": lambda: f"index {generate_name()} opened",
        "index <*> closed": lambda: f"index {generate_name()} closed",
        "denied <*>": lambda: f"denied /{generate_name()}/{generate_name()}",
        "heartbeat received": lambda: "heartbeat received",
        "": lambda: rng.choice([None, " "]),
    }
    lines = [
        (template, generate(), EARLY)
        for template, generate in generators.items()
        for _ in range(200)
    ]
    lines.append(("request <*> refused by policy", "request 7 refused by policy", LATE))
    logs = [
        {"id_log": str(log_id), "mensaje": text, "fecha_hora": ts}
        for log_id, (_, text, ts) in enumerate(lines)
    ]
    result = mine_templates(table(spark, LOGS.schema, logs + logs[:50]), folder)
    expected = [
        (str(log_id), template) for log_id, (template, _, _) in enumerate(lines)
    ]
    assert_same_rows(result.lines.select("id_log", "template"), expected)
    assert_same_rows(
        result.templates.select("template", "template_lines", "is_rare", "is_new"),
        [
            *[(template, 200, False, False) for template in generators],
            (lines[-1][0], 1, True, True),
        ],
    )


def test_template_mining_tolerates_noise_and_flags_injected_anomalies(
    spark, large_data_dir, folder
):
    # Synthetic log messages for two templates: one rare and one new.
    injected_logs = [
        {"id_log": "rare", "mensaje": "latido no recibido", "fecha_hora": EARLY},
        *[
            {
                "id_log": str(log_id),
                "mensaje": f"ventilador {log_id} parado",
                "fecha_hora": LATE,
            }
            for log_id in range(40)
        ],
    ]
    result = mine_templates(
        read_table(spark, large_data_dir, LOGS.table).union(
            table(spark, LOGS.schema, injected_logs)
        ),
        folder,
    )
    templates = dicts(result.templates)
    assert sum(row["template_lines"] for row in templates) == len(
        read_deduplicated_rows(large_data_dir, LOGS.table) + injected_logs
    )
    assert [row["template"] for row in templates if row["is_rare"]] == [
        "latido no recibido"
    ]
    assert [row["template"] for row in templates if row["is_new"]] == [
        "ventilador <*> parado"
    ]
    assert 15 <= len(templates) <= 25


def test_service_log_templates_do_not_subsume_each_other(spark, large_data_dir):
    templates = dicts(service_log_templates(spark, large_data_dir))
    assert sum(row["template_lines"] for row in templates) == len(
        read_deduplicated_rows(large_data_dir, "logs_servicios")
    )
    patterns = [
        re.compile(".+".join(map(re.escape, row["template"].split("<*>"))))
        for row in templates
    ]
    assert all(
        sum(bool(pattern.fullmatch(row["template"])) for pattern in patterns) == 1
        for row in templates
    )
    common_templates = [row for row in templates if not row["is_rare"]]
    assert (
        24 <= len(common_templates) <= 48
        and 2 <= sum(row["is_new"] for row in common_templates) <= 8
        and len(templates) < 80
    )
