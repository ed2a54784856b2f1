"""Mix sources to target weights by upsampling or downsampling whole documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.llm.columns import apply_batch_udf, sanitize_text, with_lookup
from skuloom.llm.pivotal import UNITS_PER_NODE, pivotal_sample
from skuloom.llm.words import build_byte_classes, to_utf8_buffers
from skuloom.operators.sequences import number_rows
from skuloom.operators.skew import join_lookup
from skuloom.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

_WORD_BYTES = build_byte_classes(rb"[^ \t-\r]")


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, up to ``max_copies`` per document."""

    share: float = 1.0
    max_copies: int = 2
    seed: int = 0
    node_units: int = UNITS_PER_NODE

    def __post_init__(self) -> None:
        if not (self.share >= 0 and self.max_copies >= 1 and self.max_copies % 1 == 0):
            raise ValueError(
                f"share must not be negative, and max_copies a whole number: {self}"
            )


def assign_weights_round_robin(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.selectExpr("source", "source IS NULL AS unnamed").distinct()
    ranked = number_rows(materialize(sources), ["unnamed", "source"], first=0)
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source", weights[F.col("row_no") % len(weight_cycle)].alias("weight")
    )


def with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to each source, based on its ``source_size`` and ``weight``.

    Sources that would exceed ``max_copies`` are capped, and the excess is redistributed by weight.
    Each iteration runs one aggregation and caps every source over its limit, so few are needed.
    """
    limit = F.col("source_size") * config.max_copies
    is_capped = F.lit(False)
    prev_n_capped = -1
    while True:
        n_capped, remaining_words, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size") * config.share
            - F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if uncapped_weight == inf:
            raise ValueError("the weights of the sources must be finite")
        allocation = (
            F.col("weight") * remaining_words / uncapped_weight
            if uncapped_weight
            else F.lit(0.0)
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.when(is_capped, limit).otherwise(F.least(allocation, limit))
            return sources.withColumn("target", target)
        is_capped = allocation >= limit
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each row's copy count, given ``weights`` with ``source`` and ``weight`` columns.

    Returns ``doc_id``, ``source``, the row's ``size`` in words, ``source_size``, the source's
    ``target``, ``copies`` and the sampled word count ``taken``. All documents in a source have the
    same expected copy count, which is rounded up or down per document. Rounding is coordinated so
    that each source is within half a document of its target.

    Returns one row per input row, so empty input yields empty output. Texts are never truncated.
    Null and blank texts have size 0 and no copies. Null sources are grouped as one source. Sources
    without a positive weight get no copies, and duplicate weight entries are summed. Rows with the
    same id, source and text are sampled together as one document of their combined size. Other
    columns are ignored. The result is deterministic for the same rows and seed, regardless of order
    or partitioning. NaN weights are treated as zero, and infinite weights raise ``ValueError``.
    """
    doc_sizes = _compute_document_sizes(docs)
    plan = doc_sizes.join(_allocate_copies(doc_sizes, weights, config), "key")
    output_cols = ("doc_id", "key.source", "size", "source_size", "target", "copies")
    return plan.selectExpr(*output_cols, "size * copies AS taken")


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, adding a 1-based ``copy_no``.

    All columns are preserved, except that an existing ``copy_no`` is replaced.
    """

    def build_copy_numbers(allocation: Column) -> Column:
        copy_numbers = F.when(
            allocation["copies"] > 0, F.sequence(F.lit(1), allocation["copies"])
        )
        return F.struct(copy_numbers.alias("copy_no"))

    numbered = with_lookup(
        docs,
        _document_key(),
        _allocate_copies(_compute_document_sizes(docs), weights, config),
        build_copy_numbers,
    )
    return numbered.withColumn("copy_no", F.explode("copy_no"))


def summarize_mix(plan: DataFrame) -> DataFrame:
    """Summarize a ``plan_mix`` result with available, target and sampled word counts per source.

    Returns ``source_size``, ``target``, ``taken``, ``n_docs``, the counts of omitted and repeated
    documents, and the source's ``share`` of the sampled words (null if no words were sampled).
    """
    sources = aggregate_by(
        plan,
        ["source"],
        source_size="max(source_size)",
        target="max(target)",
        taken="sum(taken)",
        n_docs="count(*)",
        n_left_out="count_if(copies = 0)",
        n_repeated="count_if(copies > 1)",
    )
    sources, metrics = materialize_with_metrics(sources, words="sum(taken)")
    return sources.withColumn("share", F.try_divide("taken", F.lit(metrics["words"])))


def _document_key() -> Column:
    return F.struct("source", F.xxhash64("doc_id", "text").alias("digest"))


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    size = apply_batch_udf(sanitize_text("text"), lambda: _count_words, "size BIGINT")[
        "size"
    ]
    return materialize(
        docs.select("doc_id", _document_key().alias("key"), size.alias("size"))
    )


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(_WORD_BYTES), bool)
    after_boundary = np.append(True, ~is_word_byte)
    after_boundary[offsets] = True
    return [
        np.diff(
            np.searchsorted(np.flatnonzero(is_word_byte & after_boundary[:-1]), offsets)
        )
    ]


def _allocate_copies(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return ``copies``, ``source_size`` and the source's ``target`` for each distinct ``key``."""

    def build_allocations() -> DataFrame:
        units = aggregate_by(doc_sizes, ["key"], weight="sum(size)").selectExpr(
            "*", "key.source AS pool", f"xxhash64(key.digest, {config.seed}L) AS unit"
        )
        units = materialize(units)
        source_sizes = aggregate_by(
            units, ["pool"], source_size="sum(weight)", pool_units="count(*)"
        )
        clamped_weight = "greatest(nanvl(double(weight), 0D), 0D)"
        source_weights = weights.selectExpr(
            "source AS pool", f"{clamped_weight} AS weight"
        )
        weighted = join_lookup(
            source_sizes,
            aggregate_by(source_weights, ["pool"], weight="sum(weight)"),
            ["pool"],
        )
        sources = with_targets(
            materialize(weighted.fillna(0, ["weight"])), config
        ).drop("weight")
        with_rates = with_column_exprs(
            join_lookup(units, sources, ["pool"]),
            rate="IF(weight = 0, 0, target / source_size)",
        )
        fractional = with_column_exprs(
            with_rates, mass="weight * (rate - floor(rate))"
        ).filter("mass > 0")
        max_pool_units = sources.selectExpr("max(pool_units)").first()[0] or 0
        extra_copies = with_column_exprs(
            pivotal_sample(fractional, max_pool_units, config.node_units), extra="1"
        )
        return join_lookup(with_rates, extra_copies, ["pool", "unit"]).selectExpr(
            "key",
            "source_size",
            "target",
            "int(floor(rate)) + coalesce(extra, 0) AS copies",
        )

    return materialize_with_cleanup(doc_sizes.sparkSession, build_allocations)
