"""Boilerplate line removal with a fixed-depth template tree (Drain; He et al., 2017).

Tokens that contain a digit are masked as wildcards up front. The tree groups lines by token count
and leading tokens. Within a leaf, each line is merged into the most similar template, and the positions
where they differ become wildcards. Templates that recur across documents are boilerplate.

The tree is implemented as a Spark shuffle keyed on each line's path. Mining runs on deduplicated lines,
encoded as two bytes per token. An oversized leaf is sorted by its remaining tokens and split into chunks,
like a deeper tree, which bounds the number of tokens a task mines at once. The templates and unmerged
lines of those chunks, called *patterns*, are then merged across the whole leaf until no two are similar.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    sequence,
    sort_array,
    split,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from watchweir.llm.columns import (
    hint_shuffle_hash,
    select_non_null_texts,
    prefilter_by_join_key,
    unique_column_name,
    join_lookup,
)
from watchweir.llm.hashing import iter_document_bytes, hash_words
from watchweir.operators.joins import lookup_join
from watchweir.operators.running import KeyTotal, RunningSum, with_running
from watchweir.workspace import materialize

_WILDCARD_TOKEN = b"<*>"
_DIGIT_PATTERN = re.compile(rb"[0-9]")
_LINE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("line", pa.int32()),
        ("leaf", pa.int64()),
        ("shape", pa.int64()),
        ("tokens", pa.binary()),
    ]
)
# Each row either assigns a shape to a template or, if shape is null, lists a pattern's fixed (position, token) fields.
_MINING_RESULT_SCHEMA = pa.schema(
    [
        ("shape", pa.int64()),
        ("template", pa.int64()),
        ("leaf", pa.int64()),
        ("needed", pa.int32()),
        ("fields", pa.list_(pa.int64())),
    ]
)


class TemplateTree(NamedTuple):
    """Configuration for template mining.

    ``similarity`` is the minimum fraction of tokens after the ``leading_tokens`` that a template must keep fixed.

    Each leaf is mined in chunks of about ``part_tokens`` tokens, then similar lines and templates are merged
    across chunks. If a line matches several templates, the merge order determines its assignment.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    part_tokens: int = 200_000


def remove_template_lines(
    docs: DataFrame, min_documents: int = 5, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove the lines found by :func:`find_recurring_lines` from ``text``.

    Adds ``n_lines`` (the line count before removal), ``n_removed`` and ``removed_lines`` (zero-based indices).
    The remaining lines keep their content and order.

    A null text stays null and has no lines. An empty text is one blank line, and blank lines are never
    removed. Lines and texts are compared without truncation. Duplicate rows count as one document,
    rows with a null ID are excluded from mining and left unchanged, and empty input gives empty output.
    Other columns are preserved, except that output columns overwrite any of the same name.
    """
    recurring_lines = find_recurring_lines(docs, min_documents, tree)
    lines_to_remove = materialize(
        recurring_lines.groupBy("doc_id").agg(
            sort_array(collect_set("line")).alias("lines")
        )
    )

    def remove_lines(df: DataFrame, lookup: Column) -> DataFrame:
        temp_col = unique_column_name(df, "_lines")
        lines = col(temp_col)
        removed_indices = coalesce(lookup["lines"], array())
        remaining_lines = transform(
            array_except(sequence(lit(0), array_size(lines) - 1), removed_indices),
            lambda i: lines[i],
        )
        return (
            df.withColumn(temp_col, split("text", "\n"))
            .withColumns(
                {
                    "text": array_join(remaining_lines, "\n"),
                    "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
                    "n_removed": array_size(removed_indices).cast("long"),
                    "removed_lines": removed_indices,
                }
            )
            .drop(temp_col)
        )

    return join_lookup(docs, hint_shuffle_hash(lines_to_remove), "doc_id", remove_lines)


def find_recurring_lines(
    docs: DataFrame, min_documents: int = 5, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``(doc_id, line, template, n_documents)`` for lines whose template is in at least ``min_documents`` documents.

    Lines are split on line feeds and tokens on ASCII whitespace. A line in which every token contains a digit,
    such as a row of numbers, is its own template. Copies of a document count separately, so deduplicate first.
    """
    if min_documents < 2 or not 0 < tree.similarity <= 1:
        raise ValueError(
            "A template recurs in two documents at least, and the similarity must lie in (0, 1]"
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for document in iter_document_bytes(batches)
            for row in _parse_lines(*document, tree.leading_tokens)
        )
        return _to_record_batches(rows, _LINE_SCHEMA)

    lines = materialize(
        select_non_null_texts(docs).mapInArrow(
            parse_batches, from_arrow_schema(_LINE_SCHEMA)
        )
    )
    assignments = materialize(_mine_templates(lines, min_documents, tree))
    line_templates = lookup_join(
        lines.select("doc_id", "line", "shape"),
        hint_shuffle_hash(assignments),
        ["shape"],
        "left",
    )
    line_templates = line_templates.select(
        "doc_id", "line", coalesce("template", "shape").alias("template")
    )
    doc_counts = line_templates.groupBy("template").agg(
        count_distinct("doc_id").alias("n_documents")
    )
    return lookup_join(
        line_templates,
        hint_shuffle_hash(doc_counts.where(col("n_documents") >= min_documents)),
        ["template"],
    )


def _parse_lines(doc_id: int, text: bytes, leading_tokens: int) -> Iterator[tuple]:
    """Yield each non-blank line's leaf, shape (masked token hash) and 16-bit codes for the tokens after the prefix."""
    for line_index, line in enumerate(text.split(b"\n")):
        tokens, depth = line.split(), leading_tokens
        if _DIGIT_PATTERN.search(line):
            masked = [
                _WILDCARD_TOKEN if _DIGIT_PATTERN.search(token) else token
                for token in tokens
            ]
            tokens, depth = (
                (tokens, len(tokens))
                if set(masked) == {_WILDCARD_TOKEN}
                else (masked, leading_tokens)
            )
        if tokens:
            codes = np.maximum(hash_words(tokens[depth:]).astype(np.uint16), 1)
            leaf, shape = (
                _hash(len(tokens), b" ".join(key_tokens))
                for key_tokens in (tokens[:depth], tokens)
            )
            yield doc_id, line_index, leaf, shape, codes.tobytes()


def _mine_templates(
    lines: DataFrame, min_documents: int, tree: TemplateTree
) -> DataFrame:
    """Return ``(shape, template)`` assignments for lines whose template ID differs from their shape."""
    leaf_stats = lines.groupBy("leaf").agg(
        count("*").alias("lines"), (F.min("shape") < F.max("shape")).alias("varies")
    )
    # An approximate filter is sufficient, because mining extra leaves is harmless.
    candidate_lines, _ = prefilter_by_join_key(
        lines, leaf_stats.where(col("varies") & (col("lines") >= min_documents)), "leaf"
    )
    shapes = candidate_lines.select("leaf", "shape", "tokens").distinct()
    sized_shapes = shapes.withColumn("size", octet_length("tokens") / 2)
    running_totals = with_running(
        sized_shapes,
        ["leaf"],
        ["tokens", "shape"],
        filled=RunningSum("size"),
        total=KeyTotal("size"),
    )
    chunk_id = ceil(col("filled") / tree.part_tokens)
    is_split = col("total") > tree.part_tokens
    chunks = running_totals.select(
        "leaf", chunk_id.alias("part"), "shape", "tokens", is_split.alias("is_cut")
    )

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, _, has_other_chunks), group in groupby(
            _iter_rows(batches), itemgetter(0, 1, 4)
        ):
            rows = [row[:4] for row in group]
            template_by_shape = dict(_mine_chunk(rows, tree.similarity))
            yield from (
                (shape, template, None, None, None)
                for shape, template in template_by_shape.items()
            )
            if has_other_chunks:
                yield from _extract_patterns(rows, template_by_shape, tree.similarity)

    sorted_chunks = chunks.repartition("leaf", "part").sortWithinPartitions(
        "leaf", "part", "tokens", "shape"
    )
    assignments, patterns = _split_assignments_and_patterns(
        materialize(_map_in_arrow(sorted_chunks, mine_partition))
    )
    return _compose_assignments(assignments, _merge_across_chunks(patterns))


def _mine_chunk(rows: Sequence[tuple], similarity: float) -> Iterator[tuple[int, int]]:
    """Merge each line into the most similar existing template, preferring the oldest on ties. Code 0 is a wildcard.

    Uses prefix filtering to avoid an all-pairs comparison: if a line may differ from a template in at most
    k positions, looking up its k + 1 rarest fields in an inverted index finds every template it can match.
    """
    leaves, _, shapes, codes = zip(*rows)
    lines = np.frombuffer(b"".join(codes), np.uint16).reshape(len(rows), -1)
    num_tokens = lines.shape[1]
    min_matches = _min_matching_tokens(num_tokens, similarity)
    fields = lines + (np.arange(num_tokens) << 16)
    _, inverse, counts = np.unique(fields, return_inverse=True, return_counts=True)
    frequency = counts[inverse]
    rarest_fields = np.take_along_axis(
        fields,
        np.argsort(frequency, axis=1, kind="stable")[:, : num_tokens - min_matches + 1],
        axis=1,
    )

    templates = lines.copy()
    clusters = defaultdict(list)
    inverted_index = defaultdict(list)
    for line_index in np.flatnonzero(
        (frequency > 1).sum(axis=1) >= min_matches
    ).tolist():
        candidates = sorted(
            {
                cluster_id
                for field in rarest_fields[line_index].tolist()
                for cluster_id in inverted_index.get(field, ())
            }
        )
        match_counts = (templates[candidates] == lines[line_index]).sum(axis=1)
        cluster_id = (
            candidates[match_counts.argmax()]
            if candidates and match_counts.max() >= min_matches
            else line_index
        )
        templates[cluster_id, templates[cluster_id] != lines[line_index]] = 0
        clusters[cluster_id].append(shapes[line_index])
        if cluster_id == line_index:
            for field in rarest_fields[line_index].tolist():
                inverted_index[field].append(line_index)
    for cluster_id, member_shapes in clusters.items():
        if len(member_shapes) > 1:
            template = _hash(leaves[0], templates[cluster_id].tobytes())
            yield from ((shape, template) for shape in member_shapes)


def _extract_patterns(
    rows: Sequence[tuple], template_by_shape: dict[int, int], similarity: float
) -> Iterator[tuple]:
    """Return the fixed fields of each template and each unmerged line in a chunk."""
    leaf = rows[0][0]
    num_tokens = len(rows[0][3]) // 2
    fixed_fields = {}
    positions = np.arange(num_tokens) << 16
    for _, _, shape, codes in rows:
        template, fields = template_by_shape.get(shape, shape), set(
            (np.frombuffer(codes, np.uint16) + positions).tolist()
        )
        fixed_fields[template] = fixed_fields.get(template, fields) & fields
    return (
        (
            None,
            template,
            leaf,
            _min_matching_tokens(num_tokens, similarity),
            sorted(fields),
        )
        for template, fields in fixed_fields.items()
    )


def _merge_across_chunks(patterns: DataFrame) -> DataFrame:
    """Return ``(shape, template)`` for each pattern merged into another. A lower hash counts as older.

    In each iteration, patterns with no older similar pattern are roots, and the rest are candidates to merge
    into their most similar root. Merging only removes fields, so it never adds edges to the similarity graph.
    """
    patterns = materialize(patterns.dropDuplicates(["template"]))
    assignments = patterns.select(col("template").alias("shape"), "template").limit(0)
    pairs = _find_candidate_pairs(patterns)
    while True:
        edges = materialize(
            _filter_similar_pairs(pairs, patterns).select("older", "newer", "agreement")
        )
        if edges.isEmpty():
            return assignments
        non_roots = edges.select(col("newer").alias("older")).distinct()
        root_edges = lookup_join(
            edges, hint_shuffle_hash(non_roots), ["older"], "left_anti"
        )
        best_matches = root_edges.groupBy("newer").agg(
            min_by("older", struct(-col("agreement"), "older")).alias("older")
        )
        candidates = _filter_similar_pairs(best_matches, patterns).repartition("older")
        sorted_candidates = candidates.sortWithinPartitions(
            "older", desc("agreement"), "newer"
        ).drop("agreement")
        id_mapping, roots = _split_assignments_and_patterns(
            materialize(_map_in_arrow(sorted_candidates, _merge_compatible_patterns))
        )
        assignments = materialize(_compose_assignments(assignments, id_mapping))

        remapped_edges = _remap_template_ids(
            _remap_template_ids(edges, "older", id_mapping), "newer", id_mapping
        ).where(col("older") != col("newer"))
        remapped_edges = remapped_edges.select(
            least("older", "newer").alias("older"),
            greatest("older", "newer").alias("newer"),
        )
        pairs = materialize(remapped_edges.distinct())
        if pairs.isEmpty():
            return assignments
        active_ids = pairs.select(
            explode(array("older", "newer")).alias("template")
        ).distinct()
        unchanged = lookup_join(
            patterns,
            hint_shuffle_hash(roots.select("template")),
            ["template"],
            "left_anti",
        )
        patterns = materialize(
            lookup_join(
                unchanged.unionByName(roots),
                hint_shuffle_hash(active_ids),
                ["template"],
                "left_semi",
            )
        )


def _find_candidate_pairs(patterns: DataFrame) -> DataFrame:
    """Return ``(older, newer)`` pairs of patterns that share one of their rarest fields, by frequency in the whole leaf.

    As in :func:`_mine_chunk`, a pattern that allows k mismatches looks up k + 1 fields, so no similar pair is missed.
    """
    fields = patterns.select(
        "template", "leaf", "needed", explode("fields").alias("field")
    )
    shared_fields = fields.groupBy("leaf", "field").count().where(col("count") > 1)
    field_bit = call_function(
        "shiftleft", lit(1).cast("long"), F.hash("field").bitwiseAND(63)
    )
    ranked_fields = (
        lookup_join(fields, hint_shuffle_hash(shared_fields), ["leaf", "field"])
        .groupBy("template", "leaf", "needed")
        .agg(
            sort_array(collect_list(struct("count", "field")))["field"].alias("fields"),
            bit_xor(field_bit).alias("bits"),
        )
    )
    candidates = materialize(
        ranked_fields.withColumn("spare", array_size("fields") - col("needed")).where(
            "spare >= 0"
        )
    )
    rarest_fields = explode(F.slice("fields", 1, col("spare") + 1))
    older, newer = (
        candidates.select(
            "leaf",
            rarest_fields.alias("field"),
            struct("template", "spare", "bits").alias(side),
        )
        for side in ("older", "newer")
    )
    # Each differing bit implies at least one field that is present in only one of the two patterns.
    min_mismatches = bit_count(col("older.bits").bitwiseXOR(col("newer.bits")))
    pairs = older.join(newer.hint("merge"), ["leaf", "field"]).where(
        (col("older.template") < col("newer.template"))
        & (min_mismatches <= col("older.spare") + col("newer.spare"))
    )
    return (
        pairs.select("older.template", "newer.template")
        .toDF("older", "newer")
        .distinct()
    )


def _filter_similar_pairs(pairs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the pairs similar enough to merge, with their shared ``fields`` and the count of those as ``agreement``."""
    older = patterns.withColumnRenamed("template", "older")
    newer = patterns.select(
        col("template").alias("newer"), col("fields").alias("others")
    )
    joined = lookup_join(
        lookup_join(pairs, hint_shuffle_hash(older), ["older"]),
        hint_shuffle_hash(newer),
        ["newer"],
    )
    overlaps = joined.select(
        "older",
        "newer",
        "leaf",
        "needed",
        array_intersect("fields", "others").alias("fields"),
    )
    return overlaps.withColumn("agreement", array_size("fields")).where(
        col("agreement") >= col("needed")
    )


def _merge_compatible_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Greedily merge candidate patterns into each root, skipping any that would leave too few fixed fields."""
    for (root, leaf, min_matches), candidates in groupby(
        _iter_rows(batches), itemgetter(0, 2, 3)
    ):
        fixed_fields = None
        for _, pattern, _, _, fields in candidates:
            remaining_fields = (
                set(fields)
                if fixed_fields is None
                else fixed_fields.intersection(fields)
            )
            if len(remaining_fields) >= min_matches:
                fixed_fields = remaining_fields
                yield pattern, root, None, None, None
        yield None, root, leaf, min_matches, sorted(fixed_fields)


def _compose_assignments(assignments: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Union two ``(shape, template)`` tables after remapping the first one's template IDs through the second."""
    return _remap_template_ids(assignments, "template", id_mapping).unionByName(
        id_mapping
    )


def _remap_template_ids(df: DataFrame, id_col: str, id_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, hint_shuffle_hash(id_mapping.toDF(id_col, "moved_to")), [id_col], "left"
    )
    return joined.withColumn(id_col, coalesce("moved_to", id_col)).drop("moved_to")


def _map_in_arrow(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: _to_record_batches(
            partition_fn(batches), _MINING_RESULT_SCHEMA
        ),
        from_arrow_schema(_MINING_RESULT_SCHEMA),
    )


def _split_assignments_and_patterns(
    mining_results: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split mining results into assignment rows and pattern rows."""
    is_pattern = col("shape").isNull()
    return mining_results.where(~is_pattern).select(
        "shape", "template"
    ), mining_results.where(is_pattern).drop("shape")


def _min_matching_tokens(num_tokens: int, similarity: float) -> int:
    return math.ceil(round(similarity * num_tokens, 9))


def _hash(prefix: int, content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(b"%d %b" % (prefix, content)) - 2**63


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(list, zip(*batch_rows))), schema)
        for batch_rows in batched(rows, 10_000)
    )
