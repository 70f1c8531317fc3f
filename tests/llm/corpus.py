"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, table, collect_tuples
from watchweir.schemas import LONG, STRING, build_schema

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=STRING, source=STRING)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Año İ ß 警告 🙂 joined too",
    "\0 nul \x1f ${name}",
    "x" * 70_000,
)
# Column names that operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_key",
    "_facts",
    "_fields",
    "_lines",
    "bucket",
    "count",
    "label",
    "weight",
    "owner",
    "kind",
    "start",
    "digest",
    "leaf",
    "line",
    "draw",
    "carried_0",
    "a.b",
    "With Space",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sol",
    "pi",
    "vor",
    "ny",
    "gu",
    "shi",
    "om",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return table(
        spark, DOCUMENT_SCHEMA, [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMN_NAMES`` and ``output_columns`` as literal columns, each set to its own name."""
    return docs.select(
        "*",
        *[
            lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)
        ],
    )


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert that the conflicting columns are unchanged and all column names are unique."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert set(
        collect_tuples(
            result.select([f"`{name}`" for name in CONFLICTING_COLUMN_NAMES])
        )
    ) == {CONFLICTING_COLUMN_NAMES}


def assert_matches_corpus_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
