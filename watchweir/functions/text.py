"""String helpers for tokenization, normalization and full regex matching."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    translate,
    trim,
)


def tokenize(text: Column | str) -> Column:
    """Lowercase the text and extract its ``[a-z0-9]+`` tokens in order. Null input yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit("[a-z0-9]+"), 0)


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def is_non_empty(column: str) -> Column:
    """Return a predicate that filters out null and empty strings."""
    return col(column) != ""


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ``A-Z``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(text: Column | str) -> Column:
    """Lowercase and trim a username or email address."""
    return trim(lower(text))
