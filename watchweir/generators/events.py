"""Synthetic security events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from watchweir import vocabulary
from watchweir.functions.draws import RandomColumnGenerator
from watchweir.functions.times import DAY, SECOND, epoch_micros, local_from_micros

DEFAULT_SEED = 42
DEFAULT_AS_OF = datetime(2025, 7, 1)

# Usernames and sample attack payloads for synthetic events. The payloads are never executed.
USERS = (
    *(f"user{number}" for number in range(1, 101)),
    "admin",
    "root",
    "hacker",
    "anonymous",
)
PAYLOADS = (
    "login=guest' OR 'a'='a",
    '<img src="x" onerror="probe()">',
    "GET /.git/config HTTP/1.1",
    "SYN flood from 4096 hosts",
    "invoice_june.pdf.scr attached",
    "sweep of ports 1-1024",
    "%n%n%n in greeting field",
    "forged ARP reply for gateway",
)

_ROWS_PER_TASK = 1_000_000


def generate_row_numbers(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate ``seq`` from 1 to ``num_rows``, with enough partitions to use every core and limit task size."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF("seq")


def generate_security_events(
    spark: SparkSession,
    num_events: int,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate security events with ids from 1 to ``num_events``.

    Timestamps are at least 1 and less than 31 days before ``as_of``. All other fields are sampled uniformly.
    """
    draws = RandomColumnGenerator(seed)
    age_micros = (
        draws.integer("timestamp", DAY // SECOND, 31 * DAY // SECOND - 1) * SECOND
    )
    columns = {
        "id": col("seq"),
        "timestamp": local_from_micros(epoch_micros(as_of) - age_micros),
        "ip_origen": draws.ipv4("ip_origen"),
        "ip_destino": draws.ipv4("ip_destino"),
        "puerto_destino": draws.choice("puerto_destino", vocabulary.PORTS).cast("long"),
        "protocolo": draws.choice("protocolo", vocabulary.PROTOCOLS),
        "tipo_ataque": draws.choice("tipo_ataque", vocabulary.ATTACK_TYPES),
        "usuario": draws.choice("usuario", USERS),
        "sistema_destino": draws.choice("sistema_destino", vocabulary.TARGET_SYSTEMS),
        "severidad": draws.choice("severidad", vocabulary.SEVERITIES),
        "estado": draws.choice("estado", vocabulary.EVENT_STATUSES),
        "payload": draws.choice("payload", PAYLOADS),
        "bytes_transferidos": draws.integer("bytes_transferidos", 100, 1_000_000),
        "hash_md5": md5(draws.bits("hash_md5").cast("string")),
    }
    return generate_row_numbers(spark, num_events).withColumns(columns).drop("seq")
