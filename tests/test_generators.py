from __future__ import annotations

import csv
import json
import re
import uuid
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.support import assert_same_rows, dicts, get_executed_plan, collect_tuples
from watchweir import vocabulary
from watchweir.generators.events import (
    PAYLOADS,
    USERS,
    generate_security_events,
    generate_row_numbers,
)
from watchweir.generators.records import generate_messages, generate_records
from watchweir.messages.envelopes import decode_envelopes, parse_records
from watchweir.schemas import (
    EVENT_SCHEMA,
    LOGS,
    PEOPLE,
    SALES,
    SENSORS,
    TOPIC_BY_NAME,
    TOPIC_NAMES,
    TOPICS,
)
from watchweir.sources.topics import FolderTopics

AS_OF = datetime(2024, 2, 29, 12)

CHOICES = {
    "puerto_destino": vocabulary.PORTS,
    "protocolo": vocabulary.PROTOCOLS,
    "tipo_ataque": vocabulary.ATTACK_TYPES,
    "sistema_destino": vocabulary.TARGET_SYSTEMS,
    "severidad": vocabulary.SEVERITIES,
    "estado": vocabulary.EVENT_STATUSES,
    "payload": PAYLOADS,
    "edad": range(18, 81),
    "genero": vocabulary.GENDERS,
    "cantidad": range(1, 6),
    "metodo_pago": vocabulary.PAYMENT_METHODS,
    "estatus": vocabulary.SALE_STATUSES,
    "divisa": vocabulary.TRANSACTION_KINDS,
    "aprobada": (True, False),
    "nivel": vocabulary.LOG_LEVELS,
    "codigo_estado": vocabulary.STATUS_CODES,
    "entorno": vocabulary.ENVIRONMENTS,
    "tipo_sensor": vocabulary.SENSOR_SPECS,
    "nivel_bateria": range(101),
    "alerta_activa": (True, False),
}
RANGES = {
    "bytes_transferidos": (100, 1_000_000),
    "ingreso_mensual": (5_000, 50_000),
    "precio_unitario": (100, 2_000),
    "monto": (100, 10_000),
    "tiempo_respuesta_ms": (10, 5_000),
}
PATTERNS = {
    "hash_md5": "[0-9a-f]{32}",
    "email": r"[a-z.0-9]+@example\.\w+",
    "cuenta_origen": r"\d{8}",
    "cuenta_destino": r"\d{8}",
    "mac_address_sensor": "[0-9a-f]{2}(:[0-9a-f]{2}){5}",
    "version_firmware": r"\d\.\d\.\d",
}


def assert_uniform(values, choices) -> None:
    """Assert that every choice occurs and chi-squared is less than five standard deviations above its mean."""
    counts = Counter(values)
    expected = len(values) / len(choices)
    assert set(counts) == set(choices)
    chi_squared = sum((count - expected) ** 2 / expected for count in counts.values())
    assert chi_squared < len(choices) + 5 * (2 * len(choices)) ** 0.5


def assert_valid_column_values(rows: list[dict]) -> None:
    for column in rows[0]:
        values = [row[column] for row in rows]
        assert None not in values
        if column in CHOICES:
            assert_uniform(values, CHOICES[column])
        if column in RANGES:
            assert RANGES[column][0] <= min(values) and max(values) <= RANGES[column][1]
        if column in PATTERNS:
            assert all(re.fullmatch(PATTERNS[column], value) for value in values)


def test_event_columns_are_valid_uniform_and_independent(spark):
    events_df = generate_security_events(spark, 20_000, as_of=AS_OF)
    events = dicts(events_df)
    assert events_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in EVENT_SCHEMA
    ]
    assert [event["id"] for event in events] == list(range(1, 20_001))
    assert_valid_column_values(events)
    assert_uniform([event["usuario"] for event in events], USERS)
    assert_uniform(
        [(AS_OF - event["timestamp"]).days for event in events], range(1, 31)
    )
    assert not any(event["timestamp"].microsecond for event in events)
    for position, octets in enumerate(
        [range(1, 224), range(256), range(256), range(1, 255)]
    ):
        assert_uniform(
            [int(event["ip_origen"].split(".")[position]) for event in events], octets
        )
    pairs = [
        (protocol, system)
        for protocol in vocabulary.PROTOCOLS
        for system in vocabulary.TARGET_SYSTEMS
    ]
    assert_uniform(
        [(event["protocolo"], event["sistema_destino"]) for event in events], pairs
    )
    assert "Exchange" not in get_executed_plan(events_df)


def test_events_depend_on_seed_but_not_partitioning(spark):
    events = collect_tuples(generate_security_events(spark, 100))
    assert collect_tuples(generate_security_events(spark, 1000))[:100] == events
    assert not set(collect_tuples(generate_security_events(spark, 100, seed=43))) & set(
        events
    )


@pytest.mark.parametrize("topic", TOPICS, ids=TOPIC_NAMES)
def test_records_match_schema_and_value_constraints(spark, topic):
    records_df = generate_records(
        generate_row_numbers(spark, 5_000), topic, as_of=AS_OF
    ).drop("seq")
    records = dicts(records_df)
    assert records_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in topic.schema
    ]
    assert_valid_column_values(records)
    lookback = timedelta(days=365 if topic == PEOPLE else 1)
    for record in records:
        assert AS_OF - lookback < record[topic.time_field] < AS_OF
        if topic == SALES:
            subtotal = record["cantidad"] * record["precio_unitario"]
            assert [record[name] for name in SALES.derived_fields] == [
                subtotal,
                subtotal * 0.16,
                subtotal * 1.16,
            ]
        if topic == SENSORS:
            spec = vocabulary.SENSOR_SPECS[record["tipo_sensor"]]
            value = record["valor_registrado"]
            assert (
                record["unidad_medida"] == spec.unit
                and spec.low <= value <= spec.high
                and value == round(value, 2)
            )


def test_messages_have_unique_ids_and_matching_json_csv_and_sql(spark):
    messages = dicts(generate_messages(generate_row_numbers(spark, 3_000)))
    assert sorted(message["seq"] for message in messages) == list(range(1, 3_001))
    assert_uniform([message["topic"] for message in messages], TOPIC_NAMES)
    ids = set()
    for message in messages:
        topic = TOPIC_BY_NAME[message["topic"]]
        envelope = json.loads(message["value"])
        record = json.loads(envelope["json"])
        json_values = [
            value if isinstance(value, str) else json.dumps(value)
            for value in record.values()
        ]
        assert list(record) == topic.schema.names
        assert next(csv.reader([envelope["csv"]])) == json_values
        sql_values = (
            envelope["sql"]
            .removeprefix(f"INSERT INTO {topic.table} VALUES (")
            .removesuffix(");")
        )
        assert next(csv.reader([sql_values], quotechar="'")) == json_values
        assert uuid.UUID(json_values[0]).version == 4
        ids.add(json_values[0])
    assert len(ids) == len(messages)


def test_streaming_messages_match_batch(spark, folder):
    generate_row_numbers(spark, 50).write.parquet(f"{folder}/numbers")
    stream_df = generate_messages(
        spark.readStream.schema("seq long").parquet(f"{folder}/numbers"),
        topics=[LOGS, SALES],
    )
    store = FolderTopics(f"{folder}/topics")
    store.stream_publisher(stream_df, f"{folder}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
    expected = collect_tuples(
        generate_messages(generate_row_numbers(spark, 50), topics=[LOGS, SALES]).drop(
            "seq"
        )
    )
    assert_same_rows(store.read(spark).selectExpr("topic", "string(value)"), expected)


def test_messages_are_deterministic_per_seed_and_limited_to_selected_topics(spark):
    seq_df = generate_row_numbers(spark, 200)
    messages_df = generate_messages(seq_df, topics=[LOGS])
    assert_same_rows(
        generate_messages(seq_df.repartition(3), topics=[LOGS]),
        collect_tuples(messages_df),
    )
    assert not set(
        collect_tuples(generate_messages(seq_df, seed=7, topics=[LOGS]))
    ) & set(collect_tuples(messages_df))
    parsed_df = parse_records(decode_envelopes(messages_df), LOGS, keep=["seq"])
    assert_same_rows(parsed_df, collect_tuples(generate_records(seq_df, LOGS)))
