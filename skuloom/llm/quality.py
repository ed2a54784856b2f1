"""Document quality filters with thresholds fitted to the corpus per language and source.

Everything here runs as built-in Spark expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuloom.functions.sql import let, literal, aggregate_by
from skuloom.llm.columns import expand_struct, with_lookup
from skuloom.llm.quantiles import (
    RELATIVE_ERROR,
    compress_sketches,
    estimate_quantiles,
    build_sketches,
)
from skuloom.operators.skew import join_lookup
from skuloom.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FENCE_MULTIPLIER = 3.0
PRIOR_DOCS = 20


class Signal(NamedTuple):
    """A ratio of quality metrics. ``resolution`` is the fallback when a sketch has zero spread."""

    formula: str
    resolution: float
    bad_when_low: bool = False


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.2, bad_when_low=True),
    "symbols": Signal("n_symbols / n_words", 0.03),
    "capitals": Signal("n_capitals / word_chars", 0.05),
    "duplicate_lines": Signal("n_dup_lines / n_lines", 0.12),
    "repeated_words": Signal("n_repeat_words / n_words", 0.1),
}

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

# Ratio of (p90 - median) to (p75 - median) in a normal distribution.
_QUARTILE_TO_DECILE = 1.9


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add or overwrite the quality metric columns, ``text_hash`` and ``base_failed``.

    Words are split on ASCII whitespace, and null text has no words. ``n_lines`` counts non-blank
    lines, ``n_dup_lines`` those that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by repeated trigrams. Text that is too short or mostly repeated trigrams fails the base
    rules.
    """
    metrics_expr = f"""named_struct(
        'n_words', bigint(size(words)),
        'word_chars', bigint(length(array_join(words, ''))),
        'n_symbols', bigint(regexp_count(body, {literal("[#*$%&|<>]")})),
        'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
        'n_repeat_words', bigint(repeated),
        'n_lines', bigint(size(lines)),
        'n_capitals', bigint(regexp_count(body, {literal(r"\p{Lu}")})),
        'text_hash', xxhash64(body),
        'base_failed',
            size(words) < {MIN_WORDS} OR 100L * repeated > {MAX_REPEAT_PERCENT}L * size(words))"""
    for name, value in (
        ("repeated", _repeated_words_expr()),
        (
            "lines",
            f"filter(split(body, '\\n'), line -> line RLIKE {literal(_WORD_CHAR_PATTERN)})",
        ),
        ("words", f"regexp_extract_all(body, {literal(_WORD_CHAR_PATTERN + '+')}, 0)"),
        ("body", "coalesce(string(text), '')"),
    ):
        metrics_expr = let(name, value, metrics_expr)
    return expand_struct(docs, F.expr(metrics_expr))


def _repeated_words_expr() -> str:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Duplicates are found by sorting all trigrams by hash, then the few candidates by their text.
    Each sort key packs a trigram's hash into the upper 32 bits and its position into the lower 32.
    """
    trigram = "words[at], words[at + 1], words[at + 2]"
    keys = f"transform(sequence(0, size(words) - 3), at -> shiftleft(xxhash64({trigram}), 32) | at)"
    candidate_keys = _filter_adjacent_duplicates(keys, "shiftright({}, 32)")
    candidate_trigrams = f"""transform(
        transform({candidate_keys}, key -> int(key & 2147483647)),
        at -> struct(concat_ws(' ', {trigram}) AS run, at AS place))"""
    duplicates = _filter_adjacent_duplicates(candidate_trigrams, "{}.run")
    positions = (
        f"flatten(transform({duplicates}, hit -> sequence(hit.place, hit.place + 2)))"
    )
    return f"IF(size(words) < 4, 0, size(array_distinct({positions})))"


def _filter_adjacent_duplicates(array_expr: str, key_template: str) -> str:
    """Build SQL that sorts an array and keeps the elements whose key equals a neighbour's."""
    key, prev_key, next_key = map(
        key_template.format, ("one", "get(sorted, i - 1)", "get(sorted, i + 1)")
    )
    filter_expr = (
        f"filter(sorted, (one, i) -> {key} <=> {prev_key} OR {key} <=> {next_key})"
    )
    return let("sorted", f"sort_array({array_expr})", filter_expr)


def sketch_signals(metrics_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and signal, mergeable across runs.

    Texts are deduplicated within each language and source so copies cannot skew the distribution.
    """
    ratios = (f"double({signal.formula}) AS {name}" for name, signal in SIGNALS.items())
    valid_df = metrics_df.filter("NOT base_failed")
    deduped_df = valid_df.selectExpr(
        "string(lang)", "string(source)", "text_hash", *ratios
    ).distinct()
    stack_args = ", ".join(f"'{name}', {name}" for name in SIGNALS)
    unpivoted_df = deduped_df.selectExpr(
        "lang", "source", f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value)"
    )
    return build_sketches(unpivoted_df, ["lang", "source", "signal"], "value")


def fit_limits(
    sketches: DataFrame, reach: float = FENCE_MULTIPLIER, prior_docs: int = PRIOR_DOCS
) -> DataFrame:
    """Fit ``limits``, a map of signal to ``low`` and ``high`` thresholds, per language and source.

    The thresholds extend the interdecile range (the middle 80%) by ``reach`` times its width on
    each side, so outliers fail while a clean source loses no rows. The range is estimated from the
    median and the nearer quartile, which stay within the clean data even if a third of the texts
    are low quality, in one tail or both.

    Each source's sketch is smoothed with a prior of ``prior_docs`` values from its language's
    distribution, and each language's with as many from the corpus. Estimates for small sources
    therefore shrink toward their language.
    """
    base_sketches = materialize(sketches)
    smoothed, parent_keys = base_sketches, ["signal"]
    for level in ("lang", "source"):
        keys = [*parent_keys, level]
        groups = base_sketches.select(keys).distinct()
        prior = join_lookup(
            groups,
            compress_sketches(smoothed, parent_keys, prior_docs),
            parent_keys,
            "inner",
        )
        smoothed = base_sketches.select(*keys, "bucket", "n").unionByName(prior)
        parent_keys = keys
    # Allow for sketch rounding error in both quantiles so that a narrow gap is not underestimated.
    radius = f"{_QUARTILE_TO_DECILE}D * (gap + {2 * RELATIVE_ERROR}D * median)"
    resolutions = ", ".join(
        f"'{name}', {signal.resolution}D" for name, signal in SIGNALS.items()
    )
    fences = estimate_quantiles(
        smoothed, keys, q1=0.25, median=0.5, q3=0.75
    ).selectExpr(
        "*",
        "least(median - q1, q3 - median) AS gap",
        f"{radius} AS radius",
        f"radius + {reach}D * (2 * radius + IF(gap > 0, 0, map({resolutions})[signal])) AS margin",
    )
    entry = "struct(signal, struct(median - margin AS low, median + margin AS high))"
    return aggregate_by(
        fences, ["lang", "source"], limits=f"map_from_entries(collect_list({entry}))"
    )


def apply_limits(metrics_df: DataFrame, limits: DataFrame) -> DataFrame:
    """Add a ``kept`` flag and an ``outliers`` array of the signals outside their inclusive limits.

    Rows whose language and source have no entry in ``limits`` are checked by the base rules only.
    """
    join_key = F.expr("struct(string(lang) AS lang, string(source) AS source)")

    def check_limits(group: Column) -> Column:
        outlier_exprs = []
        for name, signal in SIGNALS.items():
            value = F.expr(signal.formula)
            limit = group["limits"][name]
            is_outlier = (value > limit["high"]) | (
                (value < limit["low"]) & signal.bad_when_low
            )
            outlier_exprs.append(
                F.when(F.col("base_failed"), None).when(is_outlier, name)
            )
        outliers = F.array_compact(F.array(*outlier_exprs))
        is_valid = ~F.col("base_failed") & (F.size(outliers) == 0)
        return F.struct(is_valid.alias("kept"), outliers.alias("outliers"))

    lookup_df = materialize(limits.select(join_key.alias("key"), "limits"))
    return with_lookup(metrics_df, join_key, lookup_df, check_limits)


def evaluate_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Evaluate each document against limits fitted to ``docs``.

    Returns doc_id, lang, source, the ``add_quality_metrics`` columns, ``kept`` and ``outliers``.

    Full texts are read once and never shuffled. Null and empty texts fail the base rules. A null
    language or source forms its own group. Duplicate rows count once when fitting, but each is
    evaluated. Other columns are ignored, and empty input produces empty output. ``options`` are
    passed to ``fit_limits``.
    """
    metrics_df = materialize(
        add_quality_metrics(docs.select("doc_id", "lang", "source", "text")).drop(
            "text"
        )
    )
    return apply_limits(metrics_df, fit_limits(sketch_signals(metrics_df), **options))


def drop_low_quality(docs: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Drop failing rows, leaving columns unchanged. By default, limits are fitted to ``docs``."""
    metrics_df = add_quality_metrics(
        docs.select(F.struct("*").alias("row"), "lang", "source", "text")
    )
    limits = fit_limits(sketch_signals(metrics_df)) if limits is None else limits
    return apply_limits(metrics_df, limits).filter("kept").select("row.*")
