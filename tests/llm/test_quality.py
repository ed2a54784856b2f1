"""Tests for text metrics (against a Python reference), quantile sketches and per-group thresholds."""

import random
import re
from collections import Counter
from math import ceil, log

import numpy as np
import pyarrow.parquet as pq
import pytest

from skuloom.llm import jobs, quality, quantiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document,
    documents,
    make_text,
    with_extra_columns,
)
from tests.support import frame, get_executed_plan, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts_of(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, gram in enumerate(trigrams)
            if trigram_counts[gram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abA😀#<\xa0   \n\r\v", k=size)) for size in range(400)
    ]
    half_repeated = " ".join(
        f"w{n}" for n in [*range(13), *range(13), *range(100, 126)]
    )
    texts += [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated.rpartition(" ")[0],
        "a " * 50_000,
        make_text(0, 120_000),
    ]
    metrics_df = quality.add_quality_metrics(
        with_extra_columns(documents(spark, texts), "words", "at", "N_WORDS", "key")
    )
    assert collect_by_doc_id(metrics_df, *COUNT_COLUMNS) == list(map(counts_of, texts))
    assert [counts_of(text)[-1] for text in texts[-4:-2]] == [False, True]


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 5000).tolist()
    rows = [{"g": 0, "day": i % 3, "x": x} for i, x in enumerate([*values, None])]
    df = frame(spark, "g INT, day INT, x DOUBLE", rows)
    daily_sketches = quantiles.build_sketches(df, ["g", "day"], "x")
    overall_sketch = quantiles.build_sketches(df, ["g"], "x")
    assert collect_sorted_tuples(
        quantiles.merge(daily_sketches, ["g"]), "*"
    ) == collect_sorted_tuples(overall_sketch, "*")
    estimates = quantiles.estimate_quantiles(
        daily_sketches, ["g"], a=0.1, b=0.5, c=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert estimates.n == 5000 and estimates[2:] == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_thresholds_are_per_source_and_small_sources_use_language_prior(spark):
    def text(seed, has_symbols):
        return make_text(seed, 80).replace(" ", " #" if has_symbols else " ")

    # The first document in each group is symbol-heavy, which is an outlier only in some groups.
    groups = [
        ("en", "news", 150, False),
        ("en", "tags", 12, True),
        ("en", "tiny", 1, False),
        (None, None, 12, True),
        (None, "tiny", 1, False),
    ]
    rows = [
        make_document(
            1000 * group_index + i, text(i, has_symbols or i == 0), lang, source
        )
        for group_index, (lang, source, size, has_symbols) in enumerate(groups)
        for i in range(size)
    ]
    rows += [*[make_document(-1, None)] * 2, make_document(-2, "too short")]
    quality_df = quality.evaluate_quality(
        with_extra_columns(documents(spark, rows), "kept"), prior_docs=10
    )
    assert collect_sorted_tuples(
        quality_df.where("NOT kept"), "doc_id", "outliers"
    ) == [
        (-1, []),
        (-1, []),
        (-2, []),
        (0, ["symbols"]),
        (2000, ["symbols"]),
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(quality_df))


def test_similar_sources_are_kept_regardless_of_size(spark):
    sizes = {"news": 500, "fewer": 99, "more": 100, "small": 30}
    rows = [
        make_document(
            doc_id,
            make_text(doc_id, 60).replace(" ", " " if source == "news" else " #"),
            source=source,
        )
        for source, size in sizes.items()
        for doc_id in range(size)
    ]
    filtered_df = quality.evaluate_quality(documents(spark, rows)).where("kept")
    assert dict(filtered_df.groupBy("source").count().collect()) == sizes


def brute_force_verdicts(rows, reach, prior_docs=quality.PRIOR_DOCS):
    """Return each row's expected ``kept`` flag, using exact quantiles of values rounded to sketch buckets."""
    gamma = (1 + quantiles.RELATIVE_ERROR) / (1 - quantiles.RELATIVE_ERROR)

    def compute_signals(text):
        n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words, _ = counts_of(text)
        n_lines = sum(bool(line.strip()) for line in text.split("\n"))
        n_upper = sum(map(str.isupper, text))
        return (
            n_chars / n_words,
            n_symbols / n_words,
            n_upper / n_chars,
            n_dup_lines / n_lines,
            n_repeat_words / n_words,
        )

    def quantile(values, q):
        return sorted(values)[ceil(q * len(values) - 1e-9) - 1]

    def build_prior(values):
        return [quantile(values, (i + 0.5) / prior_docs) for i in range(prior_docs)]

    docs = {
        (x["lang"], x["source"], x["text"])
        for x in rows
        if not counts_of(x["text"])[-1]
    }
    signals_by_doc = {doc: compute_signals(doc[2]) for doc in docs}
    valid_docs = set(docs)
    for signal_index, signal in enumerate(quality.SIGNALS.values()):
        rounded = {
            doc: 2
            * gamma ** ceil(log(max(values[signal_index], 1e-9), gamma))
            / (1 + gamma)
            for doc, values in signals_by_doc.items()
        }
        for group in {doc[:2] for doc in docs}:
            values = list(rounded.values())
            for depth in (1, 2):
                group_values = [
                    value
                    for doc, value in rounded.items()
                    if doc[:depth] == group[:depth]
                ]
                values = group_values + build_prior(values)
            q1, median, q3 = (quantile(values, q) for q in (0.25, 0.5, 0.75))
            spread = min(median - q1, q3 - median)
            radius = 1.9 * (spread + 0.01 * median)
            margin = radius + reach * (2 * radius + signal.resolution * (spread == 0))
            for doc in (doc for doc in docs if doc[:2] == group):
                deviation = signals_by_doc[doc][signal_index] - median
                if deviation > margin or signal.bad_when_low and -deviation > margin:
                    valid_docs.discard(doc)
    return [(x["lang"], x["source"], x["text"]) in valid_docs for x in rows]


def test_evaluate_quality_matches_brute_force(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        lines = [
            make_text(f"{doc_id} {rng.randrange(40)}", 12)
            for _ in range(rng.randint(4, 9))
        ]
        text = "\n".join(lines).replace("ba", "Ba").replace(" ", " $", rng.randrange(9))
        source = rng.choices(["hot", "a", None, "rare"], [20, 8, 4, 1])[0]
        rows.append(make_document(doc_id, text, rng.choice(["en", "en", None]), source))
    expected = brute_force_verdicts(rows, reach=0.2)
    assert 100 < sum(expected) < 300
    assert (
        collect_by_doc_id(
            quality.evaluate_quality(documents(spark, rows), reach=0.2), "kept"
        )
        == expected
    )


def test_low_quality_documents_do_not_widen_source_thresholds(spark):
    # Synthetic low-quality text: inject symbols, concatenate words or split them into fragments.
    symbol_heavy = [make_text(seed, 80).replace(" ", " #") for seed in range(60)]
    concatenated = [
        re.sub(r" (\S+) (\S+)", r"\1\2", make_text(seed, 240)) for seed in range(30)
    ]
    fragmented = [
        " ".join(re.findall(r"\w\w", make_text(seed, 30))) for seed in range(30)
    ]
    low_quality_by_source = {
        "a third copies": symbol_heavy[:1] * 60,
        "mostly copies": symbol_heavy[:1] * 300,
        "a third of one kind": symbol_heavy,
        "both sides": concatenated + fragmented,
    }
    clean_texts = [make_text(seed, 80) for seed in range(120)]
    rows = [
        make_document(doc_id, text, source=source)
        for source, texts in low_quality_by_source.items()
        for doc_id, text in enumerate(clean_texts + texts)
    ]
    valid_rows = (
        quality.evaluate_quality(documents(spark, rows)).where("kept").collect()
    )
    assert Counter(row.doc_id for row in valid_rows) == dict.fromkeys(
        range(len(clean_texts)), len(low_quality_by_source)
    )


def test_drop_low_quality_preserves_input_columns(spark):
    texts = [
        *(make_text(seed, 60) for seed in range(20)),
        make_text(0, 60).upper(),
        None,
    ]
    filtered_df = quality.drop_low_quality(
        with_extra_columns(documents(spark, texts), "kept", "row", "limits")
    )
    assert collect_by_doc_id(filtered_df, "text", "kept") == [
        (text, "extra") for text in texts[:20]
    ]
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_executed_plan(filtered_df)
    )


def test_evaluate_quality_handles_empty_input(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []


def test_quality_report_job_matches_reference_counts_and_labels(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    report_df = jobs.quality_report(spark, data_dir)
    assert collect_by_doc_id(report_df, *COUNT_COLUMNS) == list(map(counts_of, texts))
    labeled_df = report_df.where("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
