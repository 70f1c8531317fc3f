"""Pre-load data quality checks for events: database column constraints and conflicts between deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit, nullif, when

from watchweir.functions.text import matches_fully
from watchweir.schemas import EVENT_SCHEMA, STRING
from watchweir.vocabulary import EVENT_STATUSES, SEVERITIES

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"


def get_event_validation_rules() -> dict[str, Column]:
    """Return the validation rule for each column that needs more than a not-null check."""
    return {
        "ip_origen": matches_fully("ip_origen", _IPV4_PATTERN),
        "ip_destino": matches_fully("ip_destino", _IPV4_PATTERN),
        "puerto_destino": col("puerto_destino").between(1, 65_535),
        "protocolo": length("protocolo") <= 20,
        "tipo_ataque": length("tipo_ataque") <= 50,
        "usuario": length("usuario") <= 50,
        "sistema_destino": length("sistema_destino") <= 50,
        "severidad": col("severidad").isin(*SEVERITIES),
        "estado": col("estado").isin(*EVENT_STATUSES),
        "bytes_transferidos": col("bytes_transferidos").between(0, 2**31 - 1),
        "hash_md5": matches_fully("hash_md5", "[0-9a-f]{32}"),
    }


def with_validation_results(events: DataFrame) -> DataFrame:
    """Add ``failed_columns``, a comma-separated list of null or invalid columns, and ``is_valid``."""
    rules = get_event_validation_rules()
    failures = [
        when(col(name).isNull() | ~rules.get(name, lit(True)), name)
        for name in EVENT_SCHEMA.names
    ]
    validated = events.withColumn("failed_columns", concat_ws(",", *failures))
    return validated.withColumn("is_valid", col("failed_columns") == "")


def find_conflicting_events(deliveries: DataFrame) -> DataFrame:
    """Find event IDs with conflicting versions in the loaded files, and list the columns that differ.

    ``deliveries`` must contain the event columns plus ``file_name``. Empty strings are treated as null
    because CSV cannot distinguish the two.
    """
    columns = EVENT_SCHEMA.names[1:]
    empty_to_null = {
        field.name: nullif(field.name, lit(""))
        for field in EVENT_SCHEMA
        if field.dataType == STRING
    }
    versions = (
        deliveries.filter(col("id").isNotNull())
        .withColumns(empty_to_null)
        .groupBy("id", *columns)
        .agg(
            count("*").alias("deliveries"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )
    conflicts = [
        when((F.min(name) != F.max(name)) | ~count(name).isin(0, count("*")), name)
        for name in columns
    ]
    return (
        versions.groupBy("id")
        .agg(
            count("*").alias("versions"),
            F.sum("deliveries").alias("deliveries"),
            concat_ws(",", *conflicts).alias("differing_columns"),
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
        )
        .filter(col("versions") > 1)
    )
