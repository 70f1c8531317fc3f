"""Small edge-case tables with nulls, duplicates, ties, extreme numbers and malformed text.

All values, including the attack strings and the corrupt files, are synthetic test data.
"""

from __future__ import annotations

import json
import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import append_parquet_file
from watchweir.schemas import TOPICS, Topic

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "null",
    " padded ",
    "O'Hara",
    "''",
    'say "hi"',
    '"',
    "a,b",
    "back\\slash",
    "ends with \\",
    "\\'",
    "two\nlines",
    "crlf\r\nline",
    "lone\rreturn",
    "ends\n",
    "tab\tand\x01\x00",
    "Año_1 °C 警告 🙂",
    "${name}",
    "x');\nINSERT INTO eventos_seguridad VALUES (1",
    "#comment",
    "007 7 A a",
    "line\u2028separator",
]
IP_ADDRESSES = [
    None,
    "",
    "10.0.0.1",
    "10.0.0.1",
    "10.0.0.1",
    "10.0.0.2",
    "10.0.0.3",
    "10.0.0.1\n",
    "010.0.0.1",
    "::1",
]
INVALID_VALUES = [
    "n/d",
    "12",
    12,
    1.5,
    True,
    2**63,
    [1],
    {"a": 1},
    "2025-02-30 00:00:00",
    "2025-06-01T00:00:00Z",
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"\xff\xfe",
    b"[]",
    b"{}",
    b'{"json":1,"csv":"","sql":""}',
    b'{"json":"","csv":"","sql":""}',
]
START_TIME = datetime(2025, 3, 9, 1, 30)


def to_json_value(value):
    """Convert a value to its representation in a JSON record."""
    if isinstance(value, datetime):
        return value.isoformat(timespec="milliseconds") + "Z"
    return str(value) if isinstance(value, Decimal) else value


def unescaped_texts(topic: Topic, record: dict) -> dict[str, str]:
    """Serialize a record to JSON, CSV and SQL, simulating a producer that does not escape CSV or SQL values."""
    json_record = {name: to_json_value(value) for name, value in record.items()}
    values = [
        value if isinstance(value, str) else json.dumps(value)
        for value in json_record.values()
    ]
    return {
        "json": json.dumps(json_record, separators=(",", ":"), ensure_ascii=False),
        "csv": '"' + '","'.join(values) + '"',
        "sql": f"INSERT INTO {topic.table} VALUES ('" + "','".join(values) + "');",
    }


class EdgeCaseTableGenerator:
    """Generates rows for every stored table from small value pools, so that key collisions and ties are common."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ids = [
            str(uuid.UUID(int=self.random.getrandbits(128))) for _ in range(300)
        ]

    def write(self, data_dir: str) -> None:
        for name, rows in self.tables().items():
            append_parquet_file(data_dir, name, rows)

    def tables(self) -> dict[str, list[dict]]:
        records = {
            topic.table: [self.record(topic, record_id) for record_id in self.ids]
            for topic in TOPICS
        }
        base_tables = {
            "eventos_seguridad": [self.event(event_id) for event_id in range(1500)],
            **records,
        }
        return {
            **{name: self.with_copies(rows) for name, rows in base_tables.items()},
            "export_files": self.export_files(),
            "topic_messages": self.messages(),
            "archive_lines": self.archive_lines(),
            "logs_servicios": records["logs_sistema"],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order with duplicates and skew: one row makes up about a third of the table."""
        with_duplicates = (
            rows + self.random.sample(rows, 30) + [rows[0]] * (len(rows) // 2)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def moment(self) -> datetime | None:
        """Return a random timestamp or None; most fall on five-minute boundaries around a DST gap in some zones."""
        if self.random.random() < 0.1:
            return self.pick([None, datetime(1970, 1, 1, 5), datetime(2035, 6, 1)])
        hours = self.pick([0, 0, 0, 0, 0, 0, 24, 27, 55, 200])
        minutes = 5 * self.random.randrange(24)
        microseconds = self.pick([0, 0, 0, 1])
        return START_TIME + timedelta(
            hours=hours, minutes=minutes, microseconds=microseconds
        )

    def event(self, event_id: int | None) -> dict:
        pick = self.pick
        return {
            "id": event_id,
            "timestamp": self.moment(),
            "ip_origen": pick(IP_ADDRESSES),
            "ip_destino": pick(IP_ADDRESSES),
            "puerto_destino": pick([None, -1, 0, 65535, 65536, *range(1, 12)]),
            "protocolo": pick([None, "", "TCP", "TCP", "tcp", "é" * 20, "x" * 21]),
            "tipo_ataque": pick(
                [
                    None,
                    "",
                    "Brute Force",
                    "Brute Force",
                    "Credential Stuffing",
                    "XSS",
                    "Ｘ",
                    "🙂",
                ]
            ),
            "usuario": pick([*EDGE_CASE_STRINGS, "Ana", " ana "]),
            "sistema_destino": pick([None, "Linux", "Proxy"]),
            "severidad": pick([None, "CRÍTICA", "CRÍTICA", "ALTA"]),
            "estado": pick([None, "Falso Positivo", "Resuelto", "resuelto"]),
            "payload": pick([*EDGE_CASE_STRINGS, f"word{self.random.randrange(40)}"]),
            "bytes_transferidos": (
                2**40
                if self.random.random() < 0.01
                else pick([None, -1, 0, 100, 2**31 - 1, 2**31])
            ),
            "hash_md5": pick([None, "a" * 32, "A" * 32, "a" * 32 + "\n"]),
        }

    def record(self, topic: Topic, record_id: str, finite: bool = False) -> dict:
        values_by_field = {
            "estatus": ["Completada", "Completada", "completada"],
            "cantidad": [-1, 0, 1, 3],
            "categoria": ["Hogar", "Ropa"],
            "ciudad": ["Altamar", ""],
            "genero": ["male"],
            "edad": [17, 18, 19, 80, 81],
            "cuenta_origen": ["01", "1", "02", ""],
            "cuenta_destino": ["01", "1", "02"],
            "divisa": ["Transferencia"],
            "ubicacion_ip": IP_ADDRESSES,
            "ip_origen": IP_ADDRESSES,
            "codigo_estado": [200, 401, 403, 499, 500, 600],
            "nivel": ["ERROR", "FATAL", "error"],
            "modulo": ["api"],
            "entorno": ["Pruebas", "Producción"],
            "mac_address_sensor": ["0A:É", "0a:É", "0a:é"],
            "tipo_sensor": ["Temperatura", "Movimiento", "luz"],
        }
        values_by_type = {
            "string": EDGE_CASE_STRINGS,
            "int": [-1, 0, 10, 65535, 65536, 120_000, 2**31 - 1],
            "boolean": [True, True, False],
            "double": [0.0, 0.25, 1.0, -10.0, 45.0, 100.0, 1999.5]
            + ([] if finite else [float("nan"), float("inf")]),
            "decimal(10,2)": [
                Decimal(text)
                for text in ("0.00", "-0.05", "5000.50", "5000.51", "99999999.99")
            ],
        }
        record = {
            field.name: (
                self.moment()
                if field.name == topic.time_field
                else self.pick(
                    [
                        None,
                        *values_by_field.get(
                            field.name, values_by_type[field.dataType.simpleString()]
                        ),
                    ]
                )
            )
            for field in topic.schema
        }
        return {**record, topic.id_field: record_id}

    def damaged(self, record: dict) -> dict:
        """Randomly return the record unchanged or with a missing, extra or wrongly typed field."""
        field_name = self.pick(list(record))
        invalid_value = self.pick(INVALID_VALUES)
        without_field = {
            key: value for key, value in record.items() if key != field_name
        }
        return self.pick(
            [
                record,
                record,
                without_field,
                {**record, field_name: invalid_value},
                {**record, field_name.upper(): invalid_value},
            ]
        )

    def export_files(self) -> list[dict]:
        def generate_json_array() -> str:
            events = [
                self.event(self.pick([None, *range(1480, 1520)])) for _ in range(20)
            ]
            return json.dumps(
                [self.damaged(event) for event in events],
                default=str,
                indent=2,
                ensure_ascii=False,
            )

        edge_case_contents = [
            "",
            "[]",
            "null",
            generate_json_array()[:-1],
            generate_json_array() + "x",
            generate_json_array() + generate_json_array(),
            '{"id":1}\n{"id":2}\n',
            '[{"id":1},2]',
            '[{"id":1},null]',
            "[{'id':1}]",
            '{"id":1}',
            "\r\n\r\n\n\rtail",
        ]
        files = {
            f"{index}.json": content
            for index, content in enumerate(
                [generate_json_array() for _ in range(12)] + edge_case_contents
            )
        }
        files |= {
            "upper.JSON": generate_json_array(),
            "notes.txt": generate_json_array(),
        }
        return [
            {
                "file_name": name,
                "modified_at": START_TIME + timedelta(days=self.random.randrange(3)),
                "content": content,
            }
            for name, content in files.items()
        ]

    def messages(self) -> list[dict]:
        rows = []
        for topic in TOPICS:
            values = list(MALFORMED_MESSAGES)
            for _ in range(80):
                record = self.record(
                    topic, self.pick([*self.ids[:15], "new"]), finite=True
                )
                values.append(
                    json.dumps(unescaped_texts(topic, self.damaged(record))).encode()
                )
            values += [
                values[-1][:-1],
                values[-1] + b"}",
                *self.random.sample(values, 10),
            ]
            offsets = self.random.sample(
                [*range(65_480, 65_590), *range(2**40, 2**40 + 20)], len(values)
            )
            rows += [
                {
                    "topic": self.pick([topic.name] * 9 + [topic.name.upper()]),
                    "partition_id": self.pick([0, 0, 0, 1]),
                    "msg_offset": offset,
                    "broker_time": self.moment() or START_TIME,
                    "value": value,
                }
                for offset, value in zip(offsets, values)
            ]
        return self.random.sample(rows, len(rows))

    def archive_lines(self) -> list[dict]:
        files = {
            (node, file_format): []
            for node in (1, 2)
            for file_format in ("json", "csv", "sql")
        }
        topics = self.random.choices(TOPICS, k=60)
        records = [
            self.record(topic, self.pick(self.ids[:50]), finite=True)
            for topic in topics
        ]
        envelopes = list(map(unescaped_texts, topics, records))
        for envelope in self.random.choices(envelopes, k=150):
            node = self.pick([1, 2])
            for file_format, text in envelope.items():
                files[node, file_format] += self.pick(
                    [text, text, text, text[:60], "undefined"]
                ).split("\n")
        return [
            {
                "node_id": node,
                "file_format": file_format,
                "line_no": line_no,
                "line": line,
            }
            for (node, file_format), lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]
