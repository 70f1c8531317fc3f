"""Jaccard self-join on shingles with Bayesian pruning (BayesLSH-Lite; Satuluri and Parthasarathy, 2012).

Spark shuffles documents; candidate pairs are only generated inside tasks:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a MinHash band are candidates. In an oversized bucket, each is first
   compared with one central document, its *pivot*. Those close enough to the pivot to be provably
   linked form a *core*, whose pairs are counted without being compared.
3. Each candidate is assigned to a size-bounded *block* by its pivot, or failing that by its largest
   bucket, so that a group of near duplicates occupies few blocks.
4. A *tile* is a pair of blocks that share a bucket and are not in the same core. It receives each relevant
   text once, regardless of the number of shared bands, so a large group is spread over many tasks.
5. Each tile compares its candidates' signatures incrementally, prunes a pair once the posterior probability
   of reaching the threshold is negligible, and verifies the rest on the shingle sets. It returns one
   row per document, with its link count and one edge that preserves connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from watchweir.llm.columns import (
    hint_shuffle_hash,
    select_non_null_texts,
    prefilter_by_join_key,
)
from watchweir.llm.hashing import iter_document_bytes, iter_text_bytes
from watchweir.llm.shingles import (
    MinHashPlan,
    similarity_lower_bound,
    find_similar_pairs,
)
from watchweir.operators.graph import connected_components
from watchweir.operators.graph.blocks import find_component_roots
from watchweir.operators.joins import lookup_join
from watchweir.operators.rows import union_all
from watchweir.workspace import materialize

BLOCK_DOCUMENTS = 500
# When sizing blocks, a document's weight increases by one for every this many shingles.
_SHINGLES_PER_DOCUMENT = 1_000
_SKETCHES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("digest", pa.binary()),
        ("shingles", pa.int64()),
        ("bands", pa.list_(pa.int64())),
    ]
)
_FAMILIES = pa.schema(
    [("doc_id", pa.int64()), ("pivot", pa.int64()), ("is_core", pa.bool_())]
)
# Minimum similarity to the pivot, as a fraction of the threshold, for a document to share blocks with its pivot group.
_FAMILY_SHARE = 0.5


def find_jaccard_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-7,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates, returning ``(doc_id, class_id, n_links)`` for every id in ``docs``.

    Two documents are linked if their sets of ``shingle_words`` consecutive lowercased words have a
    Jaccard similarity of at least ``threshold``. ``n_links`` counts a document's links, including those
    to exact duplicates, and ``class_id`` is the smallest id in its connected component. Every link is
    verified on the shingle sets, and no caps are applied. A link exactly at the threshold is missed
    with a probability on the order of ``tolerance``, and more similar pairs far less often.

    A text shorter than ``shingle_words`` is a single shingle, and long texts are never truncated. Null,
    empty and blank texts have no links and form singleton clusters. Duplicate rows count as one document.
    Rows with a null id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    plan = MinHashPlan.of(shingle_words, threshold, tolerance)
    clusters = _cluster_documents(docs, plan, block_documents, counts_links=True)
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(clusters, "doc_id", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-7,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Keep rows with the smallest id in each :func:`find_jaccard_clusters` cluster, plus all rows with a null id.

    Clustering needs fewer comparisons than counting links, since all documents linked to a pivot are in its cluster.
    """
    plan = MinHashPlan.of(shingle_words, threshold, tolerance)
    clusters = _cluster_documents(docs, plan, block_documents, counts_links=False)
    duplicate_ids = materialize(
        clusters.where(col("doc_id") != col("class_id")).select("doc_id")
    )
    candidate_docs, unmatched_docs = prefilter_by_join_key(docs, duplicate_ids)
    return unmatched_docs.unionByName(
        candidate_docs.join(hint_shuffle_hash(duplicate_ids), "doc_id", "left_anti")
    )


def _cluster_documents(
    docs: DataFrame, plan: MinHashPlan, block_documents: int, counts_links: bool
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for non-blank documents, plus ``n_links`` if ``counts_links`` is set."""
    texts = select_non_null_texts(docs)
    sketches = materialize(_compute_sketches(texts, plan))
    doc_digests = sketches.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    copies = materialize(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    representatives = sketches.join(copies, ["doc_id", "digest"], "left_semi")

    shared_buckets = materialize(_find_shared_buckets(representatives))
    pivot_assignments = materialize(
        _select_pivots(shared_buckets.where(col("count") > block_documents))
    )
    pivot_groups = materialize(
        _build_pivot_groups(
            texts, pivot_assignments, plan, steps=2 if counts_links else 1
        )
    )
    comparisons = materialize(
        _plan_block_comparisons(shared_buckets, pivot_groups, block_documents).join(
            copies, "doc_id"
        )
    )
    cores = pivot_groups.where("is_core").select("doc_id", col("pivot").alias("root"))
    core_matches = _with_core_links(cores, copies) if counts_links else cores
    matches = materialize(
        union_all([_compare_tiles(texts, comparisons, plan), core_matches])
    )
    link_counts = matches.groupBy("doc_id").agg(F.sum("links").alias("links"))
    edges = (
        matches.where(col("doc_id") != col("root"))
        .select("doc_id", "root")
        .toDF("src", "dst")
    )
    components = connected_components(edges).select(
        col("node").alias("doc_id"), "component"
    )

    clusters = (
        copies.join(hint_shuffle_hash(link_counts), "doc_id", "left")
        .join(hint_shuffle_hash(components), "doc_id", "left")
        .select(
            "digest",
            coalesce("component", "doc_id").alias("class_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    return lookup_join(
        doc_digests, clusters if counts_links else clusters.drop("n_links"), ["digest"]
    ).drop("digest")


def _compute_sketches(texts: DataFrame, plan: MinHashPlan) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = (
                (doc_id, plan.shingles(text))
                for doc_id, text in iter_document_bytes([batch])
            )
            rows = [
                (
                    doc_id,
                    xxhash.xxh3_128_digest(shingles),
                    len(shingles),
                    plan.band_keys(plan.signature(shingles)),
                )
                for doc_id, shingles in shingle_sets
                if len(shingles)
            ]
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows))), _SKETCHES)

    return texts.mapInArrow(sketch_batches, from_arrow_schema(_SKETCHES))


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``(doc_id, load, bucket, count)`` for each LSH bucket a document shares with ``count - 1`` others."""
    load = (1 + col("shingles") / _SHINGLES_PER_DOCUMENT).cast("int")
    doc_buckets = representatives.select(
        "doc_id", load.alias("load"), explode("bands").alias("bucket")
    )
    return lookup_join(
        doc_buckets,
        doc_buckets.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
    )


def _select_pivots(oversized_buckets: DataFrame) -> DataFrame:
    """Return ``(doc_id, pivot)``, choosing from each document's buckets the member with the largest total bucket size."""
    doc_weights = oversized_buckets.groupBy("doc_id").agg(
        F.sum("count").alias("weight"), collect_set("bucket").alias("buckets")
    )
    bucket_leaders = (
        doc_weights.withColumn("bucket", explode("buckets"))
        .groupBy("bucket")
        .agg(F.max(struct("weight", "doc_id")).alias("leader"))
    )
    return (
        lookup_join(oversized_buckets, bucket_leaders, ["bucket"])
        .groupBy("doc_id")
        .agg(F.max("leader")["doc_id"].alias("pivot"))
    )


def _build_pivot_groups(
    texts: DataFrame, pivot_assignments: DataFrame, plan: MinHashPlan, steps: int
) -> DataFrame:
    """Return ``(doc_id, pivot, is_core)`` for documents sufficiently similar to their assigned pivot.

    With ``steps=1``, core members are linked to the pivot. With ``steps=2``, they are also linked to each other.
    """

    def compare_to_pivots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_pivot_shingles = lru_cache(maxsize=8)(plan.shingles)
        for batch in batches:
            is_near_pivot, is_core = np.zeros((2, len(batch)), bool)
            for index, (text, pivot_text) in enumerate(
                zip(
                    iter_text_bytes(batch["text"]), iter_text_bytes(batch["pivot_text"])
                )
            ):
                shingle_sets = plan.shingles(text), get_pivot_shingles(pivot_text)
                is_core[index] = (
                    similarity_lower_bound(*shingle_sets, steps) >= plan.threshold
                )
                is_near_pivot[index] = (
                    is_core[index]
                    or similarity_lower_bound(*shingle_sets)
                    >= _FAMILY_SHARE * plan.threshold
                )
            yield pa.record_batch(
                [batch["doc_id"], batch["pivot"], is_core], _FAMILIES
            ).filter(is_near_pivot)

    prefiltered_texts = prefilter_by_join_key(texts, pivot_assignments)[0].where(
        _has_words()
    )
    pivots = prefiltered_texts.join(
        hint_shuffle_hash(pivot_assignments.select("pivot").distinct()),
        col("doc_id") == col("pivot"),
    )
    pivot_texts = pivots.groupBy("pivot").agg(F.min("text").alias("pivot_text"))
    doc_pivot_pairs = lookup_join(
        prefiltered_texts.join(hint_shuffle_hash(pivot_assignments), "doc_id"),
        pivot_texts,
        ["pivot"],
    )
    return doc_pivot_pairs.mapInArrow(
        compare_to_pivots, from_arrow_schema(_FAMILIES)
    ).distinct()


def _with_core_links(cores: DataFrame, copies: DataFrame) -> DataFrame:
    """Return ``(doc_id, links, root)``, counting each core member's links to all copies of the other members."""
    members = cores.join(copies, "doc_id")
    totals = members.groupBy("root").agg(F.sum("copies").alias("total"))
    return lookup_join(members, totals, ["root"]).select(
        "doc_id", (col("total") - col("copies")).alias("links"), "root"
    )


def _plan_block_comparisons(
    shared: DataFrame, pivot_groups: DataFrame, block_documents: int
) -> DataFrame:
    """Return ``(doc_id, block, partners)`` with each candidate's block and the block ranges to compare it against.

    A document's blocking key (``home``) identifies the core or non-core part of its pivot group, or else
    its largest bucket. Each key is split into numbered blocks. A small bucket lists its members' blocks.
    A large one lists the full block range of each key; it has few keys, since each derives from a large bucket.
    """
    largest_buckets = shared.groupBy("doc_id").agg(
        F.max(struct("count", "bucket"))["bucket"].alias("bucket"),
        F.max("load").alias("load"),
    )
    blocking_key = when(col("pivot").isNull(), col("bucket")).otherwise(
        xxhash64("pivot", "is_core")
    )
    keyed_docs = materialize(
        largest_buckets.join(pivot_groups, "doc_id", "left").select(
            "doc_id",
            "load",
            blocking_key.alias("home"),
            when(col("is_core"), blocking_key).alias("core"),
        )
    )
    block_counts = keyed_docs.groupBy("home").agg(
        ceil(F.sum("load") / block_documents).alias("blocks")
    )
    block_assignments = lookup_join(keyed_docs, block_counts, ["home"]).withColumn(
        "number", pmod(xxhash64("doc_id"), "blocks")
    )
    bucket_members = shared.drop("load").join(block_assignments, "doc_id")

    is_small_bucket = col("count") <= block_documents
    first_block, last_block = (
        when(is_small_bucket, col("number")).otherwise(bound)
        for bound in (lit(0), col("blocks") - 1)
    )
    block_ranges = collect_set(
        struct("home", first_block.alias("first"), last_block.alias("last"))
    )
    ranges_by_bucket = bucket_members.groupBy("bucket").agg(
        block_ranges.alias("partners")
    )
    ranges_outside_core = F.filter(
        "partners", lambda block_range: ~block_range["home"].eqNullSafe(col("core"))
    )
    comparisons = (
        lookup_join(bucket_members, ranges_by_bucket, ["bucket"])
        .withColumn("partners", ranges_outside_core)
        .where(size("partners") > 0)
    )
    return comparisons.groupBy("doc_id", xxhash64("home", "number").alias("block")).agg(
        array_distinct(flatten(collect_set("partners"))).alias("partners")
    )


def _compare_tiles(texts: DataFrame, visits: DataFrame, plan: MinHashPlan) -> DataFrame:
    """Return a ``(doc_id, links, root)`` row per document for each tile in which it has links."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids, block_ids, copies = (
            tile[name].to_numpy() for name in ("doc_id", "block", "copies")
        )
        # Pairs within a block are only compared in its diagonal tile (the block paired with itself).
        is_diagonal = tile["low"][0] == tile["high"][0]
        pair_mask = (doc_ids[:, None] < doc_ids) & (
            (block_ids[:, None] == block_ids) == is_diagonal
        )
        left, right = find_similar_pairs(
            plan, list(iter_text_bytes(tile["text"])), pair_mask
        )
        link_counts = np.zeros(len(doc_ids), np.int64)
        np.add.at(
            link_counts,
            np.concatenate([left, right]),
            copies[np.concatenate([right, left])],
        )
        roots = doc_ids[find_component_roots(len(doc_ids), left, right)]
        return pa.table(
            {"doc_id": doc_ids, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)

    def expand_block_range(block_range: Column) -> Column:
        block_numbers = sequence(block_range["first"], block_range["last"])
        return transform(
            block_numbers,
            lambda block_number: xxhash64(block_range["home"], block_number),
        )

    partner_block = explode(
        array_distinct(flatten(transform("partners", expand_block_range)))
    )
    prefiltered_texts, _ = prefilter_by_join_key(texts, visits)
    candidates = (
        prefiltered_texts.where(_has_words())
        .join(hint_shuffle_hash(visits), "doc_id")
        .dropDuplicates(["doc_id"])
    )
    tile_docs = candidates.withColumn("partner", partner_block).select(
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        "doc_id",
        "block",
        "copies",
        "text",
    )
    return tile_docs.groupBy("low", "high").applyInArrow(
        compare_tile, "doc_id long, links long, root long"
    )


def _has_words() -> Column:
    return col("text").rlike(r"[^\x20\x09-\x0D]")
