"""Near-duplicate detection: HyperMinHash generates candidates, verified on full shingle sets.

1. Link documents with identical shingle sets, and continue with only the smallest id of each.
2. Make the smallest id in each LSH bucket its leader. A leader's buckets form a candidate group.
3. Split each group into bounded-size blocks that all include its most central member. A task finds
   a block's connected components and returns one edge per member. This resolves small groups, and
   large groups made up of variants of one text.
4. In large groups that still have several components, prune members with too many unique shingles.
   This resolves pages generated from the same template.
5. Compare members still outside the main component with the rest, block by block, to miss no edge.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.llm import hyperminhash
from skuloom.llm.columns import (
    apply_batch_udf,
    filter_by_ids,
    iter_slices,
    sanitize_text,
    expand_struct,
)
from skuloom.llm.words import to_list_array, offsets_of
from skuloom.operators.components import find_connected_components
from skuloom.operators.skew import semi_join, join_lookup
from skuloom.scratch import materialize, materialize_with_cleanup

# Pairs with an estimate up to this many standard errors below the threshold are still verified.
_STANDARD_ERRORS = 5.5
_EDGE_SCHEMA = "node BIGINT, root BIGINT"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity settings and per-task block size limits for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their shingles is at least ``threshold``.
    The LSH false negative rate is at most ``miss_rate`` at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_docs: int = 512
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.block_docs, self.block_bytes) < 1:
            raise ValueError(
                "shingle_words, block_docs and block_bytes must be positive"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie above 0 and up to 1")


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest connected id) and kept for each row.

    Null and blank texts have no shingles and match nothing. Texts are never truncated. Rows that
    share a doc_id are treated as one document, linked through any of its texts, and each gets an
    output row. Rows with a null doc_id match nothing and are kept. Other columns are ignored, and
    empty input yields empty output. Shingles are compared as 64-bit hashes.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _find_connected_components(texts, config)
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Rows sharing a doc_id are deduplicated to one with the minimum text. Null doc_ids are all kept.
    """
    components = find_near_duplicates(docs, config).filter("doc_id IS NOT NULL")
    id_counts = aggregate_by(components, ["doc_id", "kept"], n_rows="count(*)")
    affected_ids = materialize(id_counts.filter("NOT kept OR n_rows > 1"))
    unaffected_docs = filter_by_ids(docs, affected_ids, "left_anti")
    if affected_ids.filter("kept").isEmpty():
        return unaffected_docs
    duplicate_id_docs = filter_by_ids(docs, affected_ids.filter("kept"), "left_semi")
    deduplicated = duplicate_id_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), sanitize_text("text")).alias("row")
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _find_connected_components(
    texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    sketches = materialize(_add_sketches(texts, config).drop("text", "registers"))
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        aggregate_by(
            eligible,
            ["fingerprint"],
            root="min(doc_id)",
            n="count(*)",
            bands="first(bands)",
        )
    )
    exact_matches = eligible.join(
        representatives.filter("n > 1").select("fingerprint", "root"), "fingerprint"
    )

    members = materialize(_build_candidate_groups(representatives))
    centralities = materialize(
        aggregate_by(members, ["doc_id"], centrality="sum(company)")
    )
    candidate_texts = filter_by_ids(texts, centralities, "left_semi").distinct()
    weight = (
        f"greatest(octet_length(text) / {config.block_bytes}, 1 / {config.block_docs})"
    )
    candidates = materialize(
        with_column_exprs(
            _add_sketches(candidate_texts, config).drop("bands"),
            weight=weight,
            salt="xxhash64(fingerprint)",
        )
    )
    weighted_members = members.join(candidates.drop("text", "registers"), "doc_id")
    groups = aggregate_by(
        weighted_members.join(centralities, "doc_id"),
        ["leader"],
        blocks="ceil(sum(weight))",
        hub="max(struct(centrality, doc_id)).doc_id",
    )
    large_groups = materialize(groups.filter("blocks > 1"))

    edges = _solve(_assign_blocks(members, large_groups, candidates), config)
    roots = find_connected_components(
        edges.union(exact_matches.select("doc_id", "root"))
    )
    large_group_members = _with_component(
        weighted_members.join(large_groups, "leader", "left_semi"), roots
    )
    component_ranges = aggregate_by(
        large_group_members,
        ["leader"],
        first="min(component_id)",
        last="max(component_id)",
    )
    unresolved = materialize(
        join_lookup(
            large_group_members,
            component_ranges.filter("first < last"),
            ["leader"],
            "left_semi",
        )
    )
    if not unresolved.isEmpty():
        tiles = _build_cross_block_tiles(
            materialize(_prune_by_size_bound(unresolved, candidates, config)),
            candidates,
        )
        cross_block_edges = materialize(_solve(tiles, config))
        if not cross_block_edges.isEmpty():
            roots = find_connected_components(roots.union(cross_block_edges))
    labeled = _with_component(sketches.select("doc_id", "n_shingles"), roots)
    return with_column_exprs(labeled, kept="doc_id <=> component_id")


def _add_sketches(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    rows_per_band = hyperminhash.rows_per_band(config.threshold, config.miss_rate)

    def compute_sketches(batch: pa.Array) -> list:
        shingle_sets = hyperminhash.shingle_sets(batch, config.shingle_words)
        registers = hyperminhash.compute_registers(shingle_sets)
        keys = hyperminhash.band_keys(registers, rows_per_band)
        return [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            [row.tobytes() for row in registers],
            to_list_array(
                keys.shape[1] * np.arange(len(shingle_sets) + 1), keys.ravel()
            ),
        ]

    schema = (
        "n_shingles BIGINT, fingerprint BINARY, registers BINARY, bands ARRAY<BIGINT>"
    )
    return expand_struct(
        texts, apply_batch_udf(F.col("text"), lambda: compute_sketches, schema)
    )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Group documents in shared buckets by ``leader``, summing their bucket sizes as ``company``."""
    entries = representatives.selectExpr("explode(bands) AS bucket", "root AS doc_id")
    buckets = aggregate_by(entries, ["bucket"], leader="min(doc_id)", size="count(*)")
    collisions = entries.join(materialize(buckets.filter("size > 1")), "bucket")
    return aggregate_by(collisions, ["leader", "doc_id"], company="sum(size)")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return with_column_exprs(joined, component_id="coalesce(root, doc_id)").drop("root")


def _assign_blocks(
    members: DataFrame, large_groups: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Assign each member to one block of its group, and replicate the hub to every block."""
    joined = (
        members.join(large_groups, "leader", "left")
        .fillna({"blocks": 1})
        .join(candidates, "doc_id")
    )
    block_ids = "IF(doc_id = hub, sequence(0L, blocks - 1), array(pmod(salt, blocks)))"
    return with_column_exprs(
        joined, tile=f"explode({block_ids})", component_id="doc_id", asks="true"
    )


def _prune_by_size_bound(
    members: DataFrame, candidates: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Drop members with too many unique shingles to meet the similarity threshold.

    A text's shared shingles give an upper bound (``reach``) on the size of any match. The smaller
    text of a matching pair is within its own bound, so a member's bound must be at least the size
    of the smallest such text in its group.
    """

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = hyperminhash.shingle_sets(batch, config.shingle_words)
        return [
            to_list_array(
                offsets_of(list(map(len, shingle_sets))),
                np.concatenate(shingle_sets).view(np.int64),
            )
        ]

    shingles = apply_batch_udf(
        F.col("text"), lambda: compute_shingles, "shingles ARRAY<BIGINT>"
    )["shingles"]
    doc_shingles = semi_join(candidates, members, ["doc_id"]).select(
        "salt", F.explode(shingles).alias("shingle")
    )
    salt_ranges = aggregate_by(
        doc_shingles, ["shingle"], salt="min(salt)", last="max(salt)"
    )
    unique_counts = aggregate_by(
        salt_ranges.filter("salt = last"), ["salt"], private="count(*)"
    )
    size_bound = f"(n_shingles - coalesce(private, 0)) * {1 + 1 / config.threshold}D - n_shingles + 0.001"
    with_bounds = with_column_exprs(
        members.join(materialize(unique_counts), "salt", "left"), reach=size_bound
    )
    min_sizes = aggregate_by(
        with_bounds.filter("reach >= n_shingles"), ["leader"], least="min(n_shingles)"
    )
    return join_lookup(with_bounds, min_sizes, ["leader"], "inner").filter(
        "reach >= least"
    )


def _build_cross_block_tiles(
    labeled_members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build tiles that pair each block outside the main component with every block in its group."""
    components = aggregate_by(
        labeled_members, ["leader", "component_id"], weight="sum(weight)"
    )
    groups = aggregate_by(
        components,
        ["leader"],
        pieces="count(*)",
        main="max(struct(weight, component_id)).component_id",
        inner_blocks="ceil(max(weight))",
        outer_blocks="ceil(sum(weight) - max(weight))",
    )
    members = labeled_members.select("leader", "doc_id", "component_id").distinct()
    joined = members.join(materialize(groups.filter("pieces > 1")), "leader").join(
        candidates, "doc_id"
    )
    in_main = "component_id = main"
    block_pairs = with_column_exprs(
        joined,
        own=f"IF({in_main}, outer_blocks + pmod(salt, inner_blocks), pmod(salt, outer_blocks))",
        other=f"explode(sequence(0L, outer_blocks + IF({in_main}, 0, inner_blocks) - 1))",
    )
    return with_column_exprs(
        block_pairs, tile="sort_array(array(own, other))", asks="own <= other"
    )


def _solve(tiles: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component_id"].to_numpy()
        new_labels = _merge_components(tile, config)
        nodes, first_indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {"node": nodes, "root": new_labels[old_labels != new_labels][first_indices]}
        )

    required_cols = ["component_id", "asks", "n_shingles", "registers", "text"]
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Near-duplicates compress so well that AQE would otherwise coalesce many tiles into one task.
    repartitioned = tiles.select("leader", "tile", *required_cols).repartition(
        n_partitions, "leader", "tile"
    )
    return repartitioned.groupBy("leader", "tile").applyInArrow(
        find_edges, _EDGE_SCHEMA
    )


def _merge_components(tile: pa.Table, config: NearDuplicateConfig) -> np.ndarray:
    """Return each row's minimum component id after linking query rows (``asks``) to their matches.

    Only pairs that pass the estimated similarity filter and are not yet connected are verified.
    """
    labels = tile["component_id"].to_numpy().copy()
    sizes = tile["n_shingles"].to_numpy()
    query_rows = np.flatnonzero(tile["asks"].to_numpy())
    if not len(query_rows):
        return labels
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), "<u2").reshape(
        len(tile), -1
    )
    estimates = hyperminhash.estimate_jaccard(registers, sizes, query_rows)
    std_error = sqrt(config.threshold * (1 - config.threshold) / hyperminhash.BUCKETS)
    min_estimate = (
        config.threshold
        - _STANDARD_ERRORS * std_error
        - 2 / np.maximum(sizes, 1)
        - 0.01
    )
    is_candidate = (
        (estimates >= min_estimate) & (labels[query_rows, None] != labels) & (sizes > 0)
    )
    candidate_rows = np.union1d(
        query_rows[is_candidate.any(axis=1)], np.flatnonzero(is_candidate.any(axis=0))
    )
    if not len(candidate_rows):
        return labels

    batches = iter_slices(tile["text"].take(candidate_rows).combine_chunks())
    shingle_sets = [
        hashes
        for batch in batches
        for hashes in hyperminhash.shingle_sets(batch, config.shingle_words)
    ]
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shingles = dict(
        zip(
            candidate_rows,
            np.split(shingle_ids, np.cumsum(sizes[candidate_rows])[:-1]),
            strict=True,
        )
    )
    # Shingles unique to one text cannot overlap, which prunes most outliers without comparing them.
    shared_counts = np.zeros(len(tile), np.int64)
    shared_counts[candidate_rows] = [
        np.count_nonzero(doc_freqs[ids] > 1) for ids in shingles.values()
    ]
    numerator, denominator = (
        Fraction(config.threshold).limit_denominator(10**6).as_integer_ratio()
    )
    in_query = np.zeros(len(doc_freqs), bool)
    for row, candidate_mask in zip(query_rows, is_candidate, strict=True):
        min_overlap = -(-numerator * (sizes + sizes[row]) // (numerator + denominator))
        to_verify = (
            candidate_mask
            & (labels != labels[row])
            & (shared_counts.clip(max=shared_counts[row]) >= min_overlap)
        )
        if not to_verify.any():
            continue
        in_query[shingles[row]] = True
        for other in np.flatnonzero(to_verify):
            low, high = sorted((labels[row], labels[other]))
            if (
                low != high
                and np.count_nonzero(in_query[shingles[other]]) >= min_overlap[other]
            ):
                labels[labels == high] = low
        in_query[shingles[row]] = False
    return labels
