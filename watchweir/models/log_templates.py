"""Mine templates from log messages, such as ``cola <*> vaciada en <*> ms``.

Obviously variable tokens are masked first, leaving far fewer distinct normalized messages (*shapes*)
than lines. The remaining variable tokens are found by frequency, with no pairwise shape comparison:

1. A token is a wildcard candidate if its support (the number of shapes with it at that position) is
   below half the median for its shape. Counting shapes keeps a frequent value from looking constant.
2. Shapes that differ only in their candidates form a family. A candidate becomes a wildcard if its
   family has several distinct tokens at that position, so a rare message keeps its text.
   Adjacent wildcards are collapsed into one, which handles lists of any length.
3. Extra text before, after or in place of a value shifts token positions and creates a new template.
   A template is therefore merged into a far more frequent parent if it contains all the parent's
   literal segments, intact and in order. If it only fills in wildcards, as with a very frequent value,
   the parent need not be more frequent. Candidate pairs use the parent's rarest token as the join key.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    length,
    lit,
    max_by,
    md5,
    percentile_approx,
    posexplode,
    position,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from watchweir.functions.times import epoch_micros
from watchweir.models.training import DEFAULT_CUTOFF
from watchweir.operators.joins import lookup_join
from watchweir.operators.rows import deduplicate_by_id
from watchweir.sources.tables import save_table
from watchweir.workspace import materialize, scratch_scope

WILDCARD = "<*>"

# A token is treated as variable if it contains a digit or is a path, an address or a dotted name.
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])(?=[^ ]*?(?:[\d/\\@]|\w\.\w))[^ ]++"
# Noisy variants merge into a parent with at least two literal tokens and at least ten times their line count.
_PARENT_RATIO, _PARENT_WORDS = 10, 2


class MinedTemplates(NamedTuple):
    """The log lines joined to their templates, and the template catalogue."""

    lines: DataFrame
    templates: DataFrame


def mine_templates(
    logs: DataFrame,
    folder: str,
    new_since: datetime = DEFAULT_CUTOFF,
    rare_fraction: float = 0.001,
    min_variants: int = 3,
) -> MinedTemplates:
    """Assign each log line to a template and save the lines and templates under ``folder``.

    A template is flagged ``is_rare`` if it covers less than ``rare_fraction`` of the lines, and ``is_new`` if
    it was first seen at or after ``new_since``. Lines without a message share the empty template.
    """
    with scratch_scope():
        lines = materialize(
            deduplicate_by_id(
                logs,
                "id_log",
                "fecha_hora",
                normalize_message("mensaje").alias("shape"),
            )
        )
        lines = lines.withColumn("shape_id", unhex(md5("shape")))
        shapes = materialize(
            lines.groupBy("shape_id", "shape").agg(count("*").alias("lines"))
        )
        shape_templates = materialize(
            shapes.join(assign_templates(shapes, min_variants), "shape_id").drop(
                "shape"
            )
        )
        parents = _find_parent_templates(
            materialize(
                shape_templates.groupBy("template").agg(F.sum("lines").alias("size"))
            )
        )
        templates = lookup_join(
            shape_templates, parents, ["template"], "left"
        ).withColumn("template", coalesce("parent", "template"))
        assignments = lookup_join(lines, templates, ["shape_id"]).select(
            "id_log", "fecha_hora", md5("template").alias("template_id"), "template"
        )
        assignments = save_table(assignments, folder, "lines")
    template_stats = assignments.groupBy("template_id", "template").agg(
        count("*").alias("template_lines"), F.min("fecha_hora").alias("first_seen")
    )
    flags = {
        "is_rare": col("template_lines")
        < rare_fraction * assignments.groupBy().count().scalar(),
        "is_new": (unix_micros("first_seen") >= epoch_micros(new_since)).eqNullSafe(
            True
        ),
    }
    catalogue = save_table(template_stats.withColumns(flags), folder, "templates")
    return MinedTemplates(
        lookup_join(
            assignments.select("id_log", "template_id"), catalogue, ["template_id"]
        ),
        catalogue,
    )


def normalize_message(message_column: str) -> Column:
    """Normalize whitespace and mask obviously variable tokens across the full message."""
    normalized = trim(regexp_replace(coalesce(message_column, lit("")), r"\s+", " "))
    return regexp_replace(normalized, _VARIABLE_TOKEN_PATTERN, WILDCARD)


def assign_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Derive the ``template`` for each distinct ``(shape_id, shape)``."""
    tokens = materialize(
        shapes.select(
            "shape_id", posexplode(split("shape", " ")).alias("place", "word")
        )
    )
    with_support = lookup_join(
        tokens,
        tokens.groupBy("place", "word").agg(count("*").alias("support")),
        ["place", "word"],
    )
    # Each window partition and the final collect_list hold only the tokens of one message.
    shape_window = Window.partitionBy("shape_id")
    median_support = -percentile_approx(
        when(col("word") != WILDCARD, -col("support")), 0.5
    ).over(shape_window)
    with_literals = with_support.withColumn(
        "fixed",
        when(2 * col("support") >= coalesce(median_support, lit(0)), col("word")),
    )
    families = materialize(
        with_literals.withColumn(
            "family", bit_xor(xxhash64("place", "fixed")).over(shape_window)
        )
    )
    variant_counts = (
        families.filter(col("fixed").isNull())
        .groupBy("family", "place")
        .agg(count_distinct("word").alias("variants"))
    )
    template_token = (
        when(col("variants") >= min_variants, WILDCARD)
        .otherwise(col("word"))
        .alias("word")
    )
    template = array_join(
        sort_array(collect_list(struct("place", template_token)))["word"], " "
    )
    return (
        lookup_join(families, variant_counts, ["family", "place"], "left")
        .groupBy("shape_id")
        .agg(
            regexp_replace(template, rf"(?<=\Q{WILDCARD}\E) \Q{WILDCARD}\E", "").alias(
                "template"
            )
        )
    )


def _find_parent_templates(template_counts: DataFrame) -> DataFrame:
    """Return ``(template, parent)`` rows mapping each variant template to its most specific parent."""

    def advance_past_segment(start: Column, segment: Column) -> Column:
        match_position = position(segment, col("template"), start)
        return when(match_position > 0, match_position + length(segment))

    distinct_tokens = array_distinct(regexp_extract_all("template", lit(r"\p{L}+"), 0))
    keyed = template_counts.withColumns(
        {"key": unhex(md5("template")), "words": distinct_tokens}
    )
    tokens = keyed.select(
        "key", size("words").alias("n_words"), "size", explode("words").alias("word")
    )
    parent_tokens = tokens.filter((col("n_words") >= _PARENT_WORDS) & (col("size") > 1))
    blocking_keys = (
        lookup_join(parent_tokens, tokens.groupBy("word").count(), ["word"])
        .groupBy("key")
        .agg(F.min(struct("count", "word"))["word"])
    )
    candidate_pairs = lookup_join(
        tokens.select("key", "word"), blocking_keys.toDF("other", "word"), ["word"]
    ).filter("key <> other")
    template_lookup = keyed.select("key", "template", "size")
    candidates = lookup_join(
        lookup_join(candidate_pairs, template_lookup, ["key"]),
        template_lookup.toDF("other", "parent", "parent_size"),
        ["other"],
    )

    segments = split("parent", rf" ?\Q{WILDCARD}\E ?")
    template = col("template")
    only_fills_wildcards = (
        (size(segments) > 1)
        & template.startswith(segments[0])
        & template.endswith(element_at(segments, -1))
    )
    meets_frequency_ratio = col("parent_size") >= when(
        only_fills_wildcards, 1 / _PARENT_RATIO
    ).otherwise(_PARENT_RATIO) * col("size")
    contains_segments = (
        aggregate(array_remove(segments, ""), lit(1), advance_past_segment) > 0
    )
    matches = materialize(candidates.filter(meets_frequency_ratio & contains_segments))
    # Exclude parents that are themselves variants.
    matches = lookup_join(
        matches,
        matches.select(col("key").alias("other")).distinct(),
        ["other"],
        "left_anti",
    )
    return matches.groupBy("template").agg(
        max_by("parent", struct(length("parent"), "parent")).alias("parent")
    )
