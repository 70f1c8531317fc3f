"""Synthetic people, sales, transactions, logs and sensor readings, as per-topic records or mixed-topic messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    timestamp_millis,
    translate,
)

from watchweir import vocabulary
from watchweir.functions.draws import RandomColumnGenerator, to_padded_hex
from watchweir.functions.times import DAY, epoch_micros
from watchweir.generators.events import DEFAULT_AS_OF, DEFAULT_SEED
from watchweir.messages.envelopes import with_derived_fields, encode_envelopes
from watchweir.operators.rows import union_all
from watchweir.schemas import LOGS, PEOPLE, SALES, SENSORS, TOPICS, TRANSACTIONS, Topic

# Short word lists used to build free-text fields.
FIRST_NAMES = (
    "Ana",
    "Bruno",
    "Carmen",
    "Diego",
    "Elena",
    "Félix",
    "Inés",
    "Jorge",
    "Lucía",
    "Mateo",
    "Noemí",
    "Óscar",
)
LAST_NAMES = (
    "Acosta",
    "Blanco",
    "Cruz",
    "Duarte",
    "Ibáñez",
    "Lara",
    "Muñoz",
    "Ortega",
    "Pardo",
    "Ríos",
    "Vega",
)
CITIES = (
    "Altamar",
    "Bellavista",
    "El Roble",
    "Las Peñas",
    "Puerto Claro",
    "Río Verde",
    "San Telmo",
    "Valle Hondo",
)
STREETS = (
    "Avenida Central",
    "Calle del Sol",
    "Calle Olmos",
    "Camino Real",
    "Paseo del Río",
    "Plaza Mayor",
)
MAIL_DOMAINS = ("example.com", "example.net", "example.org")
PRODUCTS = (
    "Balón",
    "Cafetera",
    "Camisa",
    "Lámpara",
    "Mesa",
    "Mochila",
    "Reloj",
    "Silla",
    "Teclado",
    "Toalla",
)
PRODUCT_LINES = ("Básico", "Clásico", "Eco", "Mini", "Plus", "Pro")
DEPARTMENTS = (
    "Cocina",
    "Deportes",
    "Electrónica",
    "Hogar",
    "Jardín",
    "Juguetes",
    "Libros",
    "Ropa",
)
BANK_KINDS = ("Banco", "Caja", "Crédito", "Financiera")
PLATFORMS = (
    "Android 14; Mobile",
    "iPhone; CPU iPhone OS 17_5",
    "Windows NT 10.0; Win64; x64",
    "X11; Linux x86_64",
)
MODULES = (
    "api",
    "base-de-datos",
    "caché",
    "cola",
    "cortafuegos",
    "índice",
    "pagos",
    "sesiones",
)
LOG_PHRASES = (
    "petición %d atendida",
    "conexión %d cerrada por el cliente",
    "lote %d enviado",
    "reintento %d sin respuesta",
    "caché renovada con %d entradas",
    "cola vaciada en %d ms",
)


def generate_records(
    seq_df: DataFrame,
    topic: Topic,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate a complete, typed ``topic`` record for each ``seq`` in a batch or streaming DataFrame.

    Registration timestamps fall in the year before ``as_of``. All other records fall in the day before it.
    """
    draws = RandomColumnGenerator(seed)
    lookback_ms = (365 if topic == PEOPLE else 1) * DAY // 1000
    records_df = seq_df.withColumns(
        {
            topic.id_field: draws.uuid(col("seq") * len(TOPICS) + TOPICS.index(topic)),
            topic.time_field: timestamp_millis(
                epoch_micros(as_of) // 1000 - draws.integer("age", 1, lookback_ms - 1)
            ),
            **_FIELD_GENERATORS[topic.name](draws),
        }
    )
    return with_derived_fields(records_df, topic, keep=["seq"])


def generate_messages(
    seq_df: DataFrame,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
    topics: Sequence[Topic] = TOPICS,
) -> DataFrame:
    """Generate ``(seq, topic, value)`` for each ``seq`` in a batch or streaming DataFrame, sampling topics uniformly."""
    topic_index = RandomColumnGenerator(seed).integer("topic", 0, len(topics) - 1)
    return union_all(
        encode_envelopes(
            generate_records(seq_df.filter(topic_index == index), topic, seed, as_of),
            topic,
            keep=["seq"],
        )
        for index, topic in enumerate(topics)
    )


def _generate_person_fields(draws: RandomColumnGenerator) -> dict[str, Column]:
    first_name = draws.choice("nombre", FIRST_NAMES)
    last_name = draws.choice("apellido", LAST_NAMES)
    suffix = draws.integer("usuario", 1, 999_999).cast("string")
    username = translate(
        lower(concat(first_name, lit("."), last_name, suffix)), "áéíóúñ", "aeioun"
    )
    return {
        "nombre": first_name,
        "apellido": last_name,
        "email": concat_ws("@", username, draws.choice("email", MAIL_DOMAINS)),
        "usuario": username,
        "edad": draws.integer("edad", 18, 80).cast("int"),
        "genero": draws.choice("genero", vocabulary.GENDERS),
        "ciudad": draws.choice("ciudad", CITIES),
        "ingreso_mensual": draws.money("ingreso_mensual", 5_000, 50_000),
    }


def _generate_sale_fields(draws: RandomColumnGenerator) -> dict[str, Column]:
    return {
        "cliente": concat_ws(
            " ",
            draws.choice("nombre", FIRST_NAMES),
            draws.choice("apellido", LAST_NAMES),
        ),
        "producto": concat_ws(
            " ", draws.choice("producto", PRODUCTS), draws.choice("gama", PRODUCT_LINES)
        ),
        "categoria": draws.choice("categoria", DEPARTMENTS),
        "cantidad": draws.integer("cantidad", 1, 5).cast("int"),
        "precio_unitario": draws.money("precio_unitario", 100, 2_000).cast("double"),
        "metodo_pago": draws.choice("metodo_pago", vocabulary.PAYMENT_METHODS),
        "estatus": draws.choice("estatus", vocabulary.SALE_STATUSES),
    }


def _generate_transaction_fields(draws: RandomColumnGenerator) -> dict[str, Column]:
    def generate_account_number(label: str) -> Column:
        return lpad(draws.integer(label, 0, 10**8 - 1).cast("string"), 8, "0")

    return {
        "cuenta_origen": generate_account_number("cuenta_origen"),
        "cuenta_destino": generate_account_number("cuenta_destino"),
        "banco": concat_ws(
            " ", draws.choice("banco", BANK_KINDS), draws.choice("apellido", LAST_NAMES)
        ),
        "monto": draws.money("monto", 100, 10_000),
        "divisa": draws.choice("divisa", vocabulary.TRANSACTION_KINDS),
        "dispositivo": draws.choice(
            "dispositivo", [f"Mozilla/5.0 ({platform})" for platform in PLATFORMS]
        ),
        "ubicacion_ip": draws.ipv4("ubicacion_ip"),
        "aprobada": draws.boolean("aprobada"),
    }


def _generate_log_fields(draws: RandomColumnGenerator) -> dict[str, Column]:
    number = draws.integer("cifra", 1, 999).cast("string")
    return {
        "nivel": draws.choice("nivel", vocabulary.LOG_LEVELS),
        "modulo": draws.choice("modulo", MODULES),
        "mensaje": replace(draws.choice("mensaje", LOG_PHRASES), lit("%d"), number),
        "ip_origen": draws.ipv4("ip_origen"),
        "usuario_sesion": concat(
            lit("usuario"), draws.integer("usuario", 1, 999_999).cast("string")
        ),
        "codigo_estado": draws.choice("codigo_estado", vocabulary.STATUS_CODES),
        "tiempo_respuesta_ms": draws.integer("tiempo_respuesta_ms", 10, 5_000).cast(
            "int"
        ),
        "entorno": draws.choice("entorno", vocabulary.ENVIRONMENTS),
    }


def _generate_sensor_fields(draws: RandomColumnGenerator) -> dict[str, Column]:
    specs = vocabulary.SENSOR_SPECS
    # Reusing a label selects the same index in equal-length lists, so the bounds match the sensor type.
    low = draws.choice("tipo_sensor", [int(spec.low * 100) for spec in specs.values()])
    high = draws.choice(
        "tipo_sensor", [int(spec.high * 100) for spec in specs.values()]
    )
    version_parts = [
        draws.integer(f"version.{index}", 0, 9).cast("string") for index in range(3)
    ]
    house_number = draws.integer("portal", 1, 9_999).cast("string")
    return {
        "mac_address_sensor": regexp_replace(
            to_padded_hex(draws.integer("mac", 0, 16**12 - 1), 12), "(..)(?!$)", "$1:"
        ),
        "tipo_sensor": draws.choice("tipo_sensor", list(specs)),
        "valor_registrado": draws.integer("valor_registrado", low, high) / 100,
        "ubicacion": concat_ws(" ", house_number, draws.choice("calle", STREETS)),
        "nivel_bateria": draws.integer("nivel_bateria", 0, 100).cast("int"),
        "alerta_activa": draws.boolean("alerta_activa"),
        "version_firmware": concat_ws(".", *version_parts),
    }


_FIELD_GENERATORS = {
    PEOPLE.name: _generate_person_fields,
    SALES.name: _generate_sale_fields,
    TRANSACTIONS.name: _generate_transaction_fields,
    LOGS.name: _generate_log_fields,
    SENSORS.name: _generate_sensor_fields,
}
