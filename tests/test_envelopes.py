"""Tests for envelope encoding, decoding and publishing. The malformed messages are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name

from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    dicts,
    executed_plans,
    read_stored_rows,
    table,
    collect_tuples,
)
from watchweir.analytics.business import with_sale_totals
from watchweir.jobs.publishing import ArchiveMismatch, publish_and_archive
from watchweir.messages import envelopes
from watchweir.messages.audits import audit_encodings
from watchweir.operators.rows import empty_dataframe
from watchweir.plans import messages
from watchweir.schemas import (
    BOOLEAN,
    DOUBLE,
    LOGS,
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    PEOPLE,
    SALES,
    STRING,
    TOPICS,
    build_schema,
)
from watchweir.sources import tables as stored
from watchweir.sources.tables import read_table, stream_table
from watchweir.sources.topics import FolderTopics, KafkaTopics, from_kafka_rows
from watchweir.streaming.archive import TopicArchive


def create_messages_df(spark, values):
    rows = [
        {"topic": "logs-sistema", "msg_offset": offset, "value": value}
        for offset, value in enumerate(values)
    ]
    return table(spark, MESSAGE_SCHEMA, rows)


def test_serializes_record_to_json_csv_and_sql(spark):
    schema = build_schema(a=STRING, b=STRING, c=DOUBLE, d=BOOLEAN, e=STRING)
    df = table(spark, schema, [{"a": 'a"b', "b": "O'Hara, J", "c": 300.0, "d": True}])
    assert (
        envelopes.to_json_lines(df).first()[0]
        == '{"a":"a\\"b","b":"O\'Hara, J","c":300,"d":true,"e":null}'
    )
    assert (
        envelopes.to_csv_lines(df).first()[0] == '"a""b","O\'Hara, J","300","true",""'
    )
    statement = (
        "INSERT INTO logs_sistema VALUES ('a\"b','O''Hara, J','300','true',NULL);"
    )
    assert envelopes.to_insert_statements(df, LOGS).first()[0] == statement


def test_sale_total_uses_one_floating_point_multiplication(spark):
    sales_df = table(
        spark, SALES.stored_schema, [{"cantidad": 1, "precio_unitario": 100.0}]
    )
    amounts_df = with_sale_totals(sales_df).select("subtotal", "impuesto", "total")
    assert collect_tuples(amounts_df) == [(100.0, 16.0, 115.99999999999999)]


def test_doubles_serialize_to_shortest_representation(spark):
    rng = random.Random(5)
    numbers = [10 ** rng.uniform(-3, 7) for _ in range(20_000)] + [
        2.0**power for power in range(-9, 23)
    ]
    numbers += [
        rng.randrange(1, 10**8) / 100 * rng.choice([1, 0.16, 1.16])
        for _ in range(20_000)
    ]
    numbers += [0.001, 0.002, 0.0]
    df = table(spark, build_schema(x=DOUBLE), [{"x": number} for number in numbers])
    expected = [repr(number).removesuffix(".0") for number in numbers]
    assert collect_tuples(envelopes.to_csv_lines(df)) == [
        (f'"{text}"',) for text in expected
    ]
    assert collect_tuples(envelopes.to_json_lines(df)) == [
        (f'{{"x":{text}}}',) for text in expected
    ]


def test_timestamps_truncate_to_milliseconds_including_pre_epoch(spark):
    texts = [
        "1969-12-31 23:59:59.999999",
        "2025-03-01 15:26:30",
        "0001-01-01 00:00:00.0019",
    ]
    timestamps = map(datetime.fromisoformat, texts)
    people_df = table(
        spark,
        PEOPLE.schema,
        [{"fecha_registro": timestamp} for timestamp in timestamps],
    )
    serialized = [
        json.loads(line)["fecha_registro"]
        for (line,) in collect_tuples(envelopes.to_json_lines(people_df))
    ]
    assert serialized == [
        "1969-12-31T23:59:59.999Z",
        "2025-03-01T15:26:30.000Z",
        "0001-01-01T00:00:00.001Z",
    ]


@pytest.mark.parametrize("topic", TOPICS, ids=lambda topic: topic.name)
def test_records_round_trip_through_envelopes(spark, topic):
    generator = EdgeCaseTableGenerator(seed=6)
    timestamp_override = {topic.time_field: datetime(2025, 6, 29, 8, 5, 9, 120_000)}
    records = [
        generator.record(topic, record_id, finite=True) | timestamp_override
        for record_id in generator.ids
    ]
    decoded_df = envelopes.decode_envelopes(
        envelopes.encode_envelopes(table(spark, topic.schema, records), topic)
    )
    assert_same_rows(
        envelopes.parse_records(decoded_df, topic),
        [tuple(record.values()) for record in records],
    )


def test_only_well_formed_utf8_objects_with_three_string_fields_are_valid(spark):
    envelope = b'{"json":"j","csv":"","sql":"s"}'
    valid = [
        envelope,
        b" " + envelope + b"\r\n",
        b'{"json":1,"x":[{}],' + envelope[1:],
        envelope.replace(b'"json"', b'"\\u006ason"'),
    ]
    invalid = [
        None,
        b"",
        b"null",
        b"{}",
        b'"text"',
        b"[" + envelope + b"]",
        envelope[:-1],
        b"\xef\xbb\xbf" + envelope,
        *[envelope + suffix for suffix in (b"x", b"," + envelope, b"]}")],
        *[
            envelope.replace(b'"j"', value)
            for value in (b'"\xff"', b"7", b"null", b"{}")
        ],
        envelope.replace(b"json", b"JSON"),
        envelope.replace(b'"', b"'"),
        envelope[:-1] + b',"sql":0}',
        envelope.decode().encode("utf-16"),
    ]
    decoded_df = envelopes.decode_envelopes(
        create_messages_df(spark, valid + invalid)
    ).select("valid", *envelopes.LINE_COLUMNS)
    assert collect_tuples(decoded_df) == [(True, "j", "", "s")] * len(valid) + [
        (False, None, None, None)
    ] * len(invalid)


def test_decoding_fuzzed_envelopes_matches_python_parser(spark):
    # Synthetic malformed messages.
    rng = random.Random(5)
    envelope = '{"json":"j","csv":"c","sql":"s"}'
    duplicate_key_envelope = '{"json":{"a":1,"a":2},"json":"j","csv":"c:\\"","sql":"s"}'
    texts = [
        envelope + '],"x":[1',
        envelope + '],"closed":true} any junk',
        '],"values":[' + envelope,
        f"{envelope},{envelope}",
        duplicate_key_envelope,
    ]
    fuzz_tokens = [
        *'{}[]",:\\ 1-\n',
        "null",
        "NaN",
        '"x":[],',
        '"sql":{"b":[{"c":1,"c":1}]},',
        '"csv":01,',
        "/**/",
        "",
    ]
    for _ in range(4000):
        text = rng.choice([envelope, duplicate_key_envelope])
        for pos in rng.sample(range(len(text) + 1), rng.randint(1, 2)):
            text = text[:pos] + rng.choice(fuzz_tokens) + text[pos + rng.randrange(2) :]
        texts.append(text)

    def decode_with_python(text: str) -> tuple:
        try:
            parsed = json.loads(text, parse_constant=int)
        except ValueError:
            parsed = None
        fields = (
            [parsed.get(name) for name in ("json", "csv", "sql")]
            if isinstance(parsed, dict)
            else [None]
        )
        return (
            (True, *fields)
            if all(isinstance(value, str) for value in fields)
            else (False, None, None, None)
        )

    decoded_df = envelopes.decode_envelopes(
        table(spark, build_schema(value=STRING), [{"value": text} for text in texts])
    )
    assert_same_rows(decoded_df, [(text, *decode_with_python(text)) for text in texts])


def test_publish_assigns_unique_positions_without_reading_existing_messages(
    spark, tmp_path
):
    topic_store = FolderTopics(str(tmp_path))
    messages_df = table(spark, MESSAGE_SCHEMA, [{"topic": "ventas", "value": b"v"}] * 9)
    topic_store.publish(messages_df)
    existing_files = {path: path.read_bytes() for path in tmp_path.glob("part-*")}
    for path in existing_files:
        path.write_bytes(b"unreadable for now")
    topic_store.publish(messages_df)
    for path, content in existing_files.items():
        path.write_bytes(content)
    assert (
        topic_store.read(spark).select(*MESSAGE_POSITION_COLUMNS).distinct().count()
        == 18
    )


def test_fields_violating_wire_format_parse_as_null(spark):
    lines = [
        '{"edad":30,"ingreso_mensual":"-5000.50","fecha_registro":"2025-03-01T15:26:30.000Z","nombre":""}',
        '{"edad":2147483648,"ingreso_mensual":5000.50,"fecha_registro":"2025-03-01T15:26:30Z","nombre":1}',
        '{"edad":"30","ingreso_mensual":"123456789.00","fecha_registro":"2025-02-30T15:26:30.000Z"}',
        '{"edad":30.0,"ingreso_mensual":"5000.505","fecha_registro":1740842790000}',
    ]
    df = table(
        spark, build_schema(json_line=STRING), [{"json_line": line} for line in lines]
    )
    parsed_df = envelopes.parse_records(df, PEOPLE)
    assert collect_tuples(
        parsed_df.select("edad", "ingreso_mensual", "fecha_registro", "nombre")
    ) == [
        (30, Decimal("-5000.50"), datetime(2025, 3, 1, 15, 26, 30), ""),
        *[(None,) * 4] * 3,
    ]


def test_audit_preserves_number_formatting_and_skips_nested_records(spark):
    def build_envelope(record: str, csv_line: str) -> bytes:
        return json.dumps({"json": record, "csv": csv_line, "sql": ""}).encode()

    values = [
        build_envelope(
            ' { "a" : 1.50 , "b":1E3,"c":-0,"d":null,"e":"}$1\\\\\\u00e9"}\n',
            '"1.50","1E3","-0","null","}$1\\é"',
        ),
        build_envelope('{"a":1.50}', '"1.5"'),
        *[
            build_envelope(record, "")
            for record in (
                "{}",
                '{"a":[1]}',
                '{"a":{}}',
                '{"a":1',
                '{"a":1}x',
                '{"a":01}',
                "[1]",
            )
        ],
    ]
    audit_df = audit_encodings(create_messages_df(spark, values))
    assert collect_tuples(audit_df.select("msg_offset", "csv_matches")) == [
        (0, True),
        (1, False),
    ]


def test_audit_matches_python_parser(spark, tables_dir):
    expected = []
    for message in read_stored_rows(tables_dir, "topic_messages"):
        try:
            envelope = json.loads(message["value"].decode())
            values = list(
                json.loads(envelope["json"], parse_int=str, parse_float=str).values()
            )
            csv_line, sql_line = envelope["csv"] + "", envelope["sql"] + ""
        except (AttributeError, KeyError, TypeError, ValueError):
            continue
        if values and not any(isinstance(value, (list, dict)) for value in values):
            texts = [
                value if isinstance(value, str) else json.dumps(value)
                for value in values
            ]
            statement = (
                f"INSERT INTO {message['topic'].replace('-', '_')} VALUES ('"
                + "','".join(texts)
                + "');"
            )
            expected.append(
                (
                    *[message[name] for name in MESSAGE_POSITION_COLUMNS],
                    csv_line == '"' + '","'.join(texts) + '"',
                    sql_line == statement,
                    *[
                        bool(set("".join(texts)) & {quote, "\r", "\n"})
                        for quote in "\"'"
                    ],
                )
            )
    assert_same_rows(messages.audit_envelope_encodings(spark, tables_dir), expected)


def test_streaming_encode_and_publish_matches_batch(spark, odd_dir, folder):
    topic_store = FolderTopics(f"{folder}/topics")
    stream_df = envelopes.encode_envelopes(
        stream_table(spark, odd_dir, PEOPLE.table), PEOPLE
    )
    topic_store.stream_publisher(stream_df, f"{folder}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
    people_df = read_table(spark, odd_dir, PEOPLE.table)
    topic_store.publish(envelopes.encode_envelopes(people_df, PEOPLE))

    published_df = envelopes.decode_envelopes(topic_store.read(spark))
    assert_same_rows(
        published_df.select("json_line"),
        collect_tuples(envelopes.to_json_lines(people_df)) * 2,
    )
    assert (
        published_df.select(*MESSAGE_POSITION_COLUMNS).distinct().count()
        == 2 * people_df.count()
    )


def test_publish_and_archive_fails_on_message_loss(spark, folder):
    class LossyTopicStore(FolderTopics):
        def publish(self, messages_df):
            super().publish(messages_df.filter(~col("value").contains("lost")))

    tables = {
        PEOPLE.name: table(
            spark, PEOPLE.schema, [{"id_persona": "kept"}, {"id_persona": "lost"}]
        )
    }
    archive = TopicArchive(spark, f"{folder}/archive")
    assert (
        publish_and_archive(tables, FolderTopics(f"{folder}/topics"), archive).count()
        == 2
    )
    with pytest.raises(ArchiveMismatch, match="'personas': 4.*'personas': 3"):
        publish_and_archive(tables, LossyTopicStore(f"{folder}/topics"), archive)


def test_publish_and_archive_scans_each_record_table_once(spark, odd_dir):
    with executed_plans(spark) as plans:
        messages.publish_and_archive(spark, odd_dir)
    assert [
        sum(plan.count(f"/{topic.table}.parquet") for plan in plans) for topic in TOPICS
    ] == [1] * len(TOPICS)


def test_publish_and_archive_handles_null_ids_duplicates_and_empty_tables(
    spark, folder
):
    topic_store = FolderTopics(f"{folder}/topics")
    archive = TopicArchive(spark, f"{folder}/archive")
    empty_tables = {
        PEOPLE.name: table(spark, PEOPLE.schema, []),
        SALES.name: empty_dataframe(spark, SALES.stored_schema),
    }
    assert publish_and_archive(empty_tables, topic_store, archive).isEmpty()
    logs_df = table(
        spark, LOGS.schema, [{}, {}, {"id_log": "a"}, {"id_log": "a"}, {"id_log": ""}]
    )
    records_df = publish_and_archive(
        empty_tables | {LOGS.name: logs_df}, topic_store, archive
    )
    assert_same_rows(
        records_df.select("record_id", "copies"), [(None, 2), ("a", 2), ("", 1)]
    )


def test_publish_and_archive_fails_on_unpublished_or_undelivered_messages(
    spark, folder
):
    class NoOpPublishStore(FolderTopics):
        def publish(self, messages_df):
            pass

    class PartialDeliveryStore(FolderTopics):
        def subscribe(self, session):
            return (
                super()
                .subscribe(session)
                .filter(~col("value").cast("string").contains("lost"))
            )

    tables = {
        PEOPLE.name: table(
            spark, PEOPLE.schema, [{"id_persona": "kept"}, {"id_persona": "lost"}]
        )
    }
    for store_class, archived_counts in (
        (NoOpPublishStore, "{}"),
        (PartialDeliveryStore, "{'personas': 1}"),
    ):
        case_dir = f"{folder}/{store_class.__name__}"
        with pytest.raises(ArchiveMismatch) as exc_info:
            publish_and_archive(
                tables,
                store_class(f"{case_dir}/topics"),
                TopicArchive(spark, f"{case_dir}/archive"),
            )
        assert (
            str(exc_info.value)
            == f"Expected {{'personas': 2}} archived messages but found {archived_counts}"
        )


def test_single_producer_task_respects_max_records_per_file(spark, folder):
    topic_store = FolderTopics(folder)
    topic_store.publish(
        spark.range(250_000, numPartitions=1).selectExpr(
            "'ventas' AS topic", "string(id) AS value"
        )
    )
    assert sorted(
        row_count
        for _, row_count in collect_tuples(
            topic_store.read(spark).groupBy(input_file_name()).count()
        )
    ) == [50_000, 100_000, 100_000]
    assert (
        topic_store.read(spark).select(*MESSAGE_POSITION_COLUMNS).distinct().count()
        == 250_000
    )


def test_micro_batch_size_accounts_for_decoding_overhead(spark, folder, monkeypatch):
    topic_store = FolderTopics(f"{folder}/topics")
    archive = TopicArchive(spark, f"{folder}/archive")
    people_df = table(
        spark,
        PEOPLE.schema,
        [{"id_persona": str(person_id)} for person_id in range(40)],
    )
    topic_store.publish(envelopes.encode_envelopes(people_df.repartition(2), PEOPLE))
    stored_bytes = sum(
        file.stat().st_size for file in Path(topic_store.folder).glob("*.parquet")
    )
    monkeypatch.setattr(
        stored,
        "_BATCH_BYTES_PER_CORE",
        2 * stored_bytes // spark.sparkContext.defaultParallelism,
    )
    assert archive.drain(topic_store.subscribe(spark)).archived_counts() == {
        PEOPLE.name: 40
    }
    assert len(list(Path(archive.folder).glob("json/batch=*"))) == 2
    assert_same_rows(
        archive.lines("json").select("line"),
        collect_tuples(envelopes.to_json_lines(people_df)),
    )


def test_kafka_source_reads_from_earliest_offset_and_maps_to_message_schema(spark):
    kafka_store = KafkaTopics("a.example:9092", {"minPartitions": "3"})
    options = kafka_store.consumer_options(spark, ["ventas", "logs-sistema"])
    assert (
        options.items()
        >= {
            "kafka.bootstrap.servers": "a.example:9092",
            "subscribe": "ventas,logs-sistema",
            "startingOffsets": "earliest",
            "minPartitions": "3",
        }.items()
    )
    kafka_df = spark.createDataFrame(
        [(None, b"v", "ventas", 2, 7, None, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    assert from_kafka_rows(kafka_df).schema == MESSAGE_SCHEMA
    assert dicts(from_kafka_rows(kafka_df))[0]["msg_offset"] == 7
