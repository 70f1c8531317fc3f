"""Schemas for the stored tables and the records published to each topic.

Column names are in Spanish for compatibility with existing files and messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
MONEY = DecimalType(10, 2)
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


EVENT_TABLE = "eventos_seguridad"
EVENT_SCHEMA = build_schema(
    id=LONG,
    timestamp=TIMESTAMP_NTZ,
    ip_origen=STRING,
    ip_destino=STRING,
    puerto_destino=LONG,
    protocolo=STRING,
    tipo_ataque=STRING,
    usuario=STRING,
    sistema_destino=STRING,
    severidad=STRING,
    estado=STRING,
    payload=STRING,
    bytes_transferidos=LONG,
    hash_md5=STRING,
)

# Column types of the event table in existing SQL databases. Only valid events fit these types.
EVENT_SQL_TYPES = {
    "id": "INT",
    "timestamp": "DATETIME",
    "ip_origen": "VARCHAR(15)",
    "ip_destino": "VARCHAR(15)",
    "puerto_destino": "INT",
    "protocolo": "VARCHAR(20)",
    "tipo_ataque": "VARCHAR(50)",
    "usuario": "VARCHAR(50)",
    "sistema_destino": "VARCHAR(50)",
    "severidad": "VARCHAR(15)",
    "estado": "VARCHAR(20)",
    "payload": "TEXT",
    "bytes_transferidos": "INT",
    "hash_md5": "VARCHAR(32)",
}

EXPORT_FILE_SCHEMA = build_schema(
    file_name=STRING, modified_at=TIMESTAMP, content=STRING
)
MESSAGE_SCHEMA = build_schema(
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    broker_time=TIMESTAMP,
    value=BinaryType(),
)
MESSAGE_POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
ARCHIVE_LINE_SCHEMA = build_schema(
    node_id=LONG, file_format=STRING, line_no=LONG, line=STRING
)

# Record serialization formats, used as envelope fields and as export and archive file formats.
FORMATS = ("json", "csv", "sql")


@dataclass(frozen=True)
class Topic:
    """A topic definition. ``schema`` lists the record's fields in wire order, starting with its ID."""

    name: str
    schema: StructType
    time_field: str
    measure_field: str
    derived_fields: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The name of the table that holds this topic's records."""
        return self.name.replace("-", "_")

    @property
    def id_field(self) -> str:
        """The field that identifies a record."""
        return self.schema.names[0]

    @property
    def stored_schema(self) -> StructType:
        """The source table's schema, which excludes fields derived by the producer."""
        return StructType(
            [field for field in self.schema if field.name not in self.derived_fields]
        )


PEOPLE = Topic(
    "personas",
    build_schema(
        id_persona=STRING,
        nombre=STRING,
        apellido=STRING,
        email=STRING,
        usuario=STRING,
        edad=INT,
        genero=STRING,
        ciudad=STRING,
        ingreso_mensual=MONEY,
        fecha_registro=TIMESTAMP,
    ),
    time_field="fecha_registro",
    measure_field="ingreso_mensual",
)
SALES = Topic(
    "ventas",
    build_schema(
        id_venta=STRING,
        fecha=TIMESTAMP,
        cliente=STRING,
        producto=STRING,
        categoria=STRING,
        cantidad=INT,
        precio_unitario=DOUBLE,
        subtotal=DOUBLE,
        impuesto=DOUBLE,
        total=DOUBLE,
        metodo_pago=STRING,
        estatus=STRING,
    ),
    time_field="fecha",
    measure_field="total",
    derived_fields=("subtotal", "impuesto", "total"),
)
LOGS = Topic(
    "logs-sistema",
    build_schema(
        id_log=STRING,
        fecha_hora=TIMESTAMP,
        nivel=STRING,
        modulo=STRING,
        mensaje=STRING,
        ip_origen=STRING,
        usuario_sesion=STRING,
        codigo_estado=INT,
        tiempo_respuesta_ms=INT,
        entorno=STRING,
    ),
    time_field="fecha_hora",
    measure_field="tiempo_respuesta_ms",
)
SENSORS = Topic(
    "sensores",
    build_schema(
        id_lecturas=STRING,
        mac_address_sensor=STRING,
        fecha_hora=TIMESTAMP,
        tipo_sensor=STRING,
        valor_registrado=DOUBLE,
        unidad_medida=STRING,
        ubicacion=STRING,
        nivel_bateria=INT,
        alerta_activa=BOOLEAN,
        version_firmware=STRING,
    ),
    time_field="fecha_hora",
    measure_field="valor_registrado",
    derived_fields=("unidad_medida",),
)
TRANSACTIONS = Topic(
    "transacciones",
    build_schema(
        id_trx=STRING,
        fecha=TIMESTAMP,
        cuenta_origen=STRING,
        cuenta_destino=STRING,
        banco=STRING,
        monto=MONEY,
        divisa=STRING,
        dispositivo=STRING,
        ubicacion_ip=STRING,
        aprobada=BOOLEAN,
    ),
    time_field="fecha",
    measure_field="monto",
)

TOPICS = (PEOPLE, SALES, LOGS, SENSORS, TRANSACTIONS)
TOPIC_BY_NAME = {topic.name: topic for topic in TOPICS}
TOPIC_NAMES = tuple(TOPIC_BY_NAME)
ID_FIELDS = {topic.name: topic.id_field for topic in TOPICS}
TIME_FIELDS = {topic.name: topic.time_field for topic in TOPICS}

TABLE_SCHEMAS = {
    EVENT_TABLE: EVENT_SCHEMA,
    "export_files": EXPORT_FILE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "archive_lines": ARCHIVE_LINE_SCHEMA,
    "logs_servicios": LOGS.schema,
    **{topic.table: topic.stored_schema for topic in TOPICS},
}
