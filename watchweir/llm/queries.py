"""Queries that apply each corpus operator to its full stored table, with the signature ``(spark, data_dir)``.

The results are audit tables: one row per document, with counts and digests instead of text. Queries that
can be expressed in SQL are followed by the equivalent DuckDB statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from watchweir.llm.credentials import DETECTORS, scan_secrets
from watchweir.llm.decontamination import find_contamination
from watchweir.llm.inner_products import top_inner_products
from watchweir.llm.jaccard import find_jaccard_clusters
from watchweir.llm.line_templates import remove_template_lines
from watchweir.llm.mixing import cyclic_weights, plan_mix
from watchweir.llm.quality import score_quality, train_quality
from watchweir.llm.sharding import assign_shards
from watchweir.llm.substrings import remove_duplicate_substrings
from watchweir.llm.tables import is_held_out, read_corpus_table, training_labels
from watchweir.llm.toxicity import score_toxicity, train_toxicity

SHARDS = 256
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its lookup table slot and shard."""
    return assign_shards(_read_documents(spark, data_dir), SHARDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, training without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = train_quality(docs, training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model, "score"), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model, "score"), TOXICITY_THRESHOLD)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (five-word shingles, Jaccard threshold 0.8)."""
    return find_jaccard_clusters(_read_documents(spark, data_dir))


JACCARD_JOIN_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(w) - 3, 2)), lambda i: w[i:i + 4])) AS shingle
    FROM words WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, including repeats, with cyclic source weights 1, 2, 3."""
    mix_plan = plan_mix(
        _read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_word_count = col("size") * col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count.alias("taken"),
        "source",
        "copies",
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th vector, with components quantized to 1/256."""

    def quantize(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(component.cast("double") * 256)
        )

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", transform("embedding", quantize))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_BY_INNER_PRODUCT_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, treating documents as repositories and sources as owners."""
    docs = _read_documents(spark, data_dir)
    kinds = [detector.kind for detector in DETECTORS]
    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if not detector.tentative
    ]
    finding = struct(
        "start",
        array_position(lit(kinds), col("kind")).alias("order"),
        "kind",
        "end",
        "verdict",
    )
    findings_by_doc = (
        scan_secrets(docs)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    findings = coalesce("findings", array())

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter(findings, lambda x: x[field].isin(*values))

    def format_spans(selected_findings: Column) -> Column:
        spans = transform(
            selected_findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    return (
        docs.select("doc_id")
        .join(findings_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *[
                size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
                for kind in high_confidence_kinds
            ],
            sha2(
                format_spans(filter_findings("kind", *high_confidence_kinds)), 256
            ).alias("base_sha256"),
            format_spans(findings).alias("spans"),
            array_join(findings["verdict"], ",").alias("verdicts"),
            *[
                size(filter_findings("verdict", verdict))
                .cast("long")
                .alias(f"n_{verdict}")
                for verdict in ("live", "example")
            ],
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by ten-word benchmark windows, and summarise the matching items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ), []) AS w
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item, text FROM benchmark)
), windows AS (
    SELECT item, unnest(list_transform(range(1, greatest(len(w) - 8, 2)), lambda i: w[i:i + 9])) AS words
    FROM texts WHERE doc_id IS NULL AND len(w) > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
        unnest(list_transform(range(1, len(w) - n + 2), lambda i: w[i:i + n - 1])) AS words
    FROM texts JOIN (SELECT DISTINCT len(words) AS n FROM windows) ON n <= len(w) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT *, unnest(range(start, start + len(words))) AS position FROM runs JOIN windows USING (words))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document whose template occurs in at least five documents."""
    return remove_template_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, data_dir), window=20
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalised_text, lit("")), 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), []) AS w FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 18)) AS start,
        unnest(list_transform(range(1, len(w) - 18), lambda i: array_to_string(w[i:i + 19], ' '))) AS words
    FROM texts
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS position
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY words ORDER BY doc_id, start) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM (SELECT doc_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS position FROM texts)
    ANTI JOIN removed USING (doc_id, position) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
