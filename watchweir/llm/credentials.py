"""Secret scanning that classifies each candidate by its prevalence in the corpus.

A key from a tutorial appears under many owners, while a real key appears under only one. Distinct
repositories and owners are therefore counted per candidate across the corpus. The scan replaces secrets
with SHA-256 hashes, so none are written to shuffle files or intermediate tables. It runs entirely in the JVM.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from watchweir.operators.joins import lookup_join
from watchweir.workspace import materialize


class SecretDetector(NamedTuple):
    """A detection rule based on the leftmost non-overlapping matches of ``pattern``.

    Capture group ``group`` contains the secret, which must be at least ``min_length`` characters long.
    Matches from a ``tentative`` detector are low-confidence. They are reported only if they are
    classified as live and do not overlap a high-confidence match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{14,}"),
    SecretDetector("hex", r"[0-9a-f]{16,}"),
    SecretDetector(
        "url", r"://[^\s:/@]{1,256}+:([^\s/@]{1,256}+)@", 1, 8, tentative=True
    ),
    SecretDetector(
        "opaque",
        r"(?<![A-Za-z0-9+_-])(?=[A-Za-z+_-]*+[0-9])[A-Za-z0-9+_-]{24,}+={0,2}",
        tentative=True,
    ),
)

# Common placeholders used instead of real secrets.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456|abcdef"
_MIN_DISTINCT_CHARACTERS = 7


def scan_secrets(
    docs_df: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    detectors: Sequence[SecretDetector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return one row per finding: ``(doc_id, kind, start, end, secret_sha256, n_repositories, n_owners, verdict)``.

    ``start`` (inclusive) and ``end`` (exclusive) are zero-based code point offsets of the full match.
    ``repository_col`` and ``owner_col`` are column names in ``docs_df``. The verdict is one of:

    - ``example``: has at least ``min_example_owners`` owners and ``min_example_repositories`` repositories.
    - ``placeholder``: any other secret that does not look randomly generated.
    - ``live``: looks randomly generated and has a single owner.
    - ``shared``: anything else. The secret may have leaked to a few other owners.

    Null texts, empty texts and empty inputs produce no findings. Texts are scanned in full regardless
    of length, and duplicate rows are counted and reported once. Null owners count as a single owner,
    and each owner's null repositories count as a single repository. Rows without an id are reported
    with a null id. Other columns are ignored, regardless of their names.
    """
    candidates_df = materialize(
        _find_candidate_secrets(docs_df, repository_col, owner_col, detectors)
    )
    per_owner_df = candidates_df.groupBy("secret_sha256", "owner").agg(
        count_distinct("repository").alias("repositories")
    )
    prevalence_df = per_owner_df.groupBy("secret_sha256").agg(
        F.sum("repositories").alias("n_repositories"), count("*").alias("n_owners")
    )
    verdict = (
        when(
            (col("n_owners") >= min_example_owners)
            & (col("n_repositories") >= min_example_repositories),
            "example",
        )
        .when(~col("looks_generated"), "placeholder")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    classified_df = lookup_join(
        candidates_df.drop("repository", "owner"), prevalence_df, ["secret_sha256"]
    ).withColumn("verdict", verdict)
    return classified_df.filter(~col("tentative") | (col("verdict") == "live")).select(
        "doc_id",
        "kind",
        "start",
        "end",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )


def _find_candidate_secrets(
    docs_df: DataFrame,
    repository_col: str,
    owner_col: str,
    detectors: Sequence[SecretDetector],
) -> DataFrame:
    """Return all matches with their offsets, excluding tentative matches that overlap a high-confidence match.

    Spark has no function that returns every match offset, so offsets are computed as a running sum
    of match lengths and the gaps between them. Each window partition holds matches from a single text.
    """
    texts_df = docs_df.select(
        "doc_id",
        "text",
        xxhash64(repository_col).alias("repository"),
        xxhash64(owner_col).alias("owner"),
    )
    match_arrays = [
        regexp_extract_all("text", lit(detector.pattern), 0).alias(f"found_{i}")
        for i, detector in enumerate(detectors)
    ]
    # The generator stops predicate pushdown from duplicating the regexes in downstream filters.
    scanned_df = texts_df.select("*", inline(array(struct(*match_arrays))))
    has_match = reduce(
        operator.or_, [size(f"found_{i}") > 0 for i in range(len(detectors))]
    )
    key_cols = ["doc_id", "repository", "owner", "text_hash"]
    matches_df = (
        scanned_df.filter(has_match)
        .withColumn("text_hash", xxhash64("text"))
        .select(
            *key_cols,
            inline(
                concat(
                    *[
                        _build_match_structs(detector, col(f"found_{i}"))
                        for i, detector in enumerate(detectors)
                    ]
                )
            ),
        )
    )

    detector_window = Window.partitionBy(*key_cols, "kind").orderBy("number")
    spans_df = matches_df.distinct().withColumn(
        "end", F.sum(col("gap") + col("length")).over(detector_window)
    )
    spans_df = spans_df.withColumn("start", col("end") - col("length")).filter(
        "is_long_enough"
    )

    def null_if_tentative(offset_col: str) -> Column:
        return when(~col("tentative"), col(offset_col))

    doc_window = Window.partitionBy(*key_cols)
    previous_end = coalesce(
        F.max(null_if_tentative("end")).over(doc_window.orderBy("start")), "start"
    )
    next_start = coalesce(
        F.min(null_if_tentative("start")).over(doc_window.orderBy(desc("start"))), "end"
    )
    has_no_overlap = (previous_end <= col("start")) & (col("end") <= next_start)
    return (
        spans_df.withColumn("is_clear", has_no_overlap)
        .filter(~col("tentative") | col("is_clear"))
        .select(
            "doc_id",
            "repository",
            "owner",
            "kind",
            "tentative",
            "start",
            "end",
            "secret_sha256",
            "looks_generated",
        )
    )


def _build_match_structs(detector: SecretDetector, matches: Column) -> Column:
    """Build one struct per match, including the length of the preceding gap."""
    gaps = when(
        size(matches) > 0, F.slice(split("text", detector.pattern), 1, size(matches))
    ).otherwise(matches)

    def build_struct(gap: Column, index: Column) -> Column:
        match = get(matches, index)
        secret = (
            regexp_extract(match, detector.pattern, detector.group)
            if detector.group
            else match
        )
        return struct(
            lit(detector.kind).alias("kind"),
            lit(detector.tentative).alias("tentative"),
            index.alias("number"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            (length(secret) >= detector.min_length).alias("is_long_enough"),
            sha2(secret, 256).alias("secret_sha256"),
            _looks_generated(secret).alias("looks_generated"),
        )

    return transform(gaps, build_struct)


def _looks_generated(secret: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & has_enough_distinct_chars
    )
