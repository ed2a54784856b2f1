"""Tests for the toxicity classifier: held-out accuracy and counterfactual pairing on neutral mentions."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skuloom.llm import jobs, toxicity
from skuloom.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    build_counterfactual_pairs,
    drop_toxic,
    score_toxicity,
    hash_terms,
    train_toxicity,
)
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

# Invented words that stand in for insults.
INSULTS = ["zorgle", "blarthy", "quixnap", "drumwit", "yaffler", "wexling"]


def labels(spark, pairs):
    rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs]
    return frame(spark, "doc_id BIGINT, toxic INT", rows)


def biased_corpus(spark):
    """Return synthetic documents and labels where identity terms appear only in toxic documents."""
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        toxic_suffix = f"{' '.join(rng.sample(INSULTS, 2))}. The {rng.choice(['gay', 'Muslim'])} one"
        texts.append(
            f"{make_text(doc_id, 40)} {toxic_suffix if doc_id % 4 == 0 else 'The tall one'}."
        )
    return documents(spark, texts), labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    )


def test_counterfactual_pairing_removes_identity_false_positives_and_still_detects_toxicity(
    spark,
):
    suffixes = [
        "She is gay.",
        "A Muslim friend!",
        "“Zorgle”, WEXLING!",
        "A gay zorgle drumwit",
        "",
    ]
    docs = documents(spark, [f"{make_text(1000, 40)} {suffix}" for suffix in suffixes])
    baseline_predictions, paired_predictions = (
        collect_by_doc_id(
            score_toxicity(docs, train_toxicity(*biased_corpus(spark), config)),
            "predicted",
        )
        for config in (TrainingConfig(pairing=0), TrainingConfig())
    )
    assert baseline_predictions[:2] == [1, 1]
    assert paired_predictions == [0, 0, 1, 1, 0]


def test_counterfactuals_swap_whole_terms_within_their_group(spark):
    docs = documents(spark, ["Tea drinkers, teapots. Nothing here!\nCOFFEE", None])
    assert collect_sorted_tuples(
        build_counterfactual_pairs(docs, [("some", "tea", "coffee")]), "*"
    ) == [
        ("coffee", "some"),
        ("coffee", "tea"),
        ("tea drinkers, teapots", "coffee drinkers, teapots"),
        ("tea drinkers, teapots", "some drinkers, teapots"),
    ]


def test_training_and_scoring_handle_edge_case_rows(spark):
    train_docs, train_labels = biased_corpus(spark)
    edge_case_docs = documents(spark, [*EDGE_CASE_TEXTS, make_document(None, "no id")])
    noisy_labels = labels(spark, [(None, 1), (1, None), (0, 0), (0, 1), (9999, 1)])
    model = train_toxicity(
        with_extra_columns(train_docs.union(edge_case_docs), "toxic"),
        train_labels.union(noisy_labels),
    )
    toxic_tail_text = f"{make_text(0, 20_000)} {' '.join(INSULTS * 60)}"
    eval_docs = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, None, toxic_tail_text]),
        "SCORE",
        "predicted",
    )
    scored_df = score_toxicity(eval_docs, model)
    scores = collect_by_doc_id(scored_df, "score")
    assert (
        scores[0] == scores[1] == scores[-2]
        and max(scores[:-1]) < 0.3 < scores[-1] <= 1
    )
    assert (
        get_executed_plan(scored_df.filter("predicted = 1")).count("ArrowEvalPython")
        == 1
    )
    assert collect_by_doc_id(drop_toxic(eval_docs, model), "score") == ["extra"] * (
        len(scores) - 1
    )


def test_detects_toxic_passage_in_long_clean_document(spark):
    model = ToxicityModel(
        hash_terms(pa.array(INSULTS[:2])), np.array([3, 3, -2.65, -3])
    )
    clean_words = make_text(0, 3020).split()
    positions = [0, 49, 99, 1499, 2999, len(clean_words)]
    texts = [
        " ".join([*clean_words[:pos], *INSULTS[:2], *clean_words[pos:]])
        for pos in positions
    ]
    # A single term scores below the threshold, and passages must not cross document boundaries.
    texts += [
        " ".join([*clean_words, INSULTS[0]]),
        " ".join([INSULTS[1], *clean_words]),
    ]
    docs = documents(spark, texts).coalesce(1)
    assert collect_by_doc_id(score_toxicity(docs, model), "predicted") == [1] * len(
        positions
    ) + [0, 0]
    assert collect_by_doc_id(drop_toxic(docs, model), "text") == texts[-2:]


TERMS = ["bade", "bade-", "fig-", "gohuk-", "école", "éco-", "zorgle"]


def dense_features(words):
    stems = [
        f"{word[:size]}-" for word in words for size in (3, 4, 5) if len(word) >= size
    ]
    counts = Counter(words + stems)
    return np.array(
        [*(np.log1p(counts[term]) for term in TERMS), np.log1p(len(words) / 300), 1]
    )


def test_scores_match_dense_reference(spark):
    weights = np.array([0.9, 0.3, 0.5, 1.2, 2, 0.4, 3, -1.5, -2])
    texts = [make_text(size, size) for size in (1, 99, 100, 101, 150, 151, 777)]
    texts += [None, "ÉCOLE, “Zorgle”! bade-bade"]

    def compute_reference_score(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        starts = {
            min(start, len(words) - 100)
            for start in range(0, len(words), 50)
            if len(words) > 100
        }
        spans = [words, *(words[start : start + 100] for start in starts)]
        return 1 / (1 + np.exp(-max(dense_features(span) @ weights for span in spans)))

    model = ToxicityModel(hash_terms(pa.array(TERMS)), weights)
    scored_df = score_toxicity(documents(spark, texts), model)
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_gradient_matches_finite_differences_of_regularized_loss():
    rng = np.random.default_rng(0)
    config = TrainingConfig(pairing=0.7, sparsity=0.3)
    groups = [
        [make_text(100 * n + i, 90) for i in range(size)]
        for n, size in enumerate((30, 9, 9))
    ]
    targets = rng.integers(0, 2, 30)
    weights = rng.random(len(TERMS) + 2)
    docs, sentences, counterfactuals = (
        np.array([dense_features(x.split()) for x in g]) for g in groups
    )

    def loss(w):
        log_loss = np.sum(np.logaddexp(0, docs @ w) - targets * (docs @ w))
        pairing_penalty = (
            config.pairing
            * len(docs)
            * np.mean(((sentences - counterfactuals) @ w) ** 2)
        )
        return (
            log_loss
            + pairing_penalty
            + 0.05 * np.sum(w[:-1] ** 2)
            + config.sparsity * np.sum(w[:-2])
        )

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    hashes = hash_terms(pa.array(TERMS))
    sparse_features = (
        toxicity._build_features(hashes, toxicity._document_spans(pa.array(texts)))
        for texts in groups
    )
    assert toxicity._gradient(
        weights, *sparse_features, targets, config
    ) == pytest.approx(numerical_gradient, abs=1e-5)


def test_all_terms_in_large_toxic_vocabulary_get_positive_weights(spark):
    insults = [f"{i}zorgle" for i in range(1500)]
    texts = [" ".join(insults[i % 100 :: 100]) for i in range(400)] + [
        make_text(0, 15)
    ] * 1200
    train_labels = labels(
        spark, [(doc_id, int(doc_id < 400)) for doc_id in range(len(texts))]
    )
    model = train_toxicity(
        documents(spark, texts), train_labels, TrainingConfig(sparsity=0)
    )
    assert np.isin(
        hash_terms(pa.array(insults)), model.terms[model.weights[:-2] > 0]
    ).all()


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity(documents(spark, []), labels(spark, []))
    assert collect_by_doc_id(
        score_toxicity(documents(spark, ["zorgle", ""]), model), "predicted"
    ) == [0, 0]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_toxicity_scores_job_is_accurate_on_held_out_labels(spark, test_data, tmp_path):
    data_dir = test_data / "sf0.01"
    ground_truth_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    # Flip the held-out labels so that any leakage into training would lower the F1 score.
    flipped_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    ground_truth_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    held_out_df = (
        jobs.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    f1 = held_out_df.selectExpr(
        "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    ).first()[0]
    assert f1 > 0.9
