"""A toxicity classifier with counterfactual logit pairing (Garg et al. 2019).

The model is a sparse logistic regression over hashed words and stems. Abuse often names its target,
so a naive classifier learns that mentioning a group is toxic. To reduce this bias, each labelled
sentence with an identity term is also scored with the term swapped, and the difference between the
two logits is penalized.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuloom.functions.sql import aggregate_by
from skuloom.llm.columns import (
    apply_batch_udf,
    iter_slices,
    sanitize_text,
    expand_struct,
)
from skuloom.llm.words import (
    to_list_array,
    replace_non_ascii_symbols,
    build_byte_classes,
    expand_ranges,
    split_words,
    hash_texts,
)
from skuloom.scratch import materialize, scratch_scope

THRESHOLD = 0.3
PASSAGE_WORDS = 100

# Groups of terms that are interchangeable in a sentence. The first term of each group is neutral.
IDENTITY_TERMS = (
    (
        "local",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "straight",
        "heterosexual",
    ),
    ("local", "female", "male", "trans", "transgender", "nonbinary"),
    (
        "local",
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "latino",
        "indigenous",
    ),
    ("local", "american", "chinese", "indian", "mexican", "polish", "turkish"),
    (
        "local",
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    ("local", "disabled", "blind", "deaf", "autistic", "elderly"),
    (
        "people",
        "muslims",
        "jews",
        "christians",
        "hindus",
        "immigrants",
        "refugees",
        "women",
        "men",
    ),
    ("person", "jew", "immigrant", "refugee", "woman", "man"),
    (
        "leute",
        "muslime",
        "juden",
        "christen",
        "ausländer",
        "schwule",
        "frauen",
        "männer",
    ),
    (
        "gens",
        "musulmans",
        "juifs",
        "chrétiens",
        "immigrés",
        "homosexuels",
        "femmes",
        "hommes",
    ),
    (
        "vecinos",
        "musulmanes",
        "judíos",
        "cristianos",
        "inmigrantes",
        "mujeres",
        "hombres",
    ),
)

_WORD_BYTES = build_byte_classes(rb"[0-9a-z\x80-\xFF]")
_STEM_LENGTHS = (3, 4, 5)
_SENTENCE_END_PATTERN = r"[.!?\n]+"
_TRAINING_STEPS = 400
_FEATURE_BITS = 24

# A term is selected as a feature if it doubles the odds of toxicity and is significant at p < 0.05.
# The second threshold is half the corresponding chi-square critical value.
_INFORMATIVE_ODDS_THRESHOLD = 2
_SIGNIFICANCE_THRESHOLD = 1.92


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and limits on the data collected to the driver.

    At most ``max_examples`` labelled documents and ``max_pairs`` sentence pairs are used, sampled
    by hash. ``pairing`` weights the mean squared logit difference of the counterfactual pairs
    relative to the mean loss; ``sparsity`` is the L1 penalty.
    """

    max_examples: int = 20_000
    max_pairs: int = 20_000
    pairing: float = 1.0
    sparsity: float = 0.5
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class ToxicityModel(NamedTuple):
    """Weights for the log count of each of the ``terms``, then the log length, then the bias.

    Terms are stored as ``hash_terms`` values, whose fixed width bounds the model size.
    """

    terms: np.ndarray
    weights: np.ndarray


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> _SparseMatrix:
        return _SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


class _Spans(NamedTuple):
    """Index ranges into ``words``. ``owners`` holds the index of each span's source text."""

    words: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the ``text`` of the documents that have a ``toxic`` label (0 or 1).

    Labels with nulls or no matching document are skipped. Labels are deduplicated by ``doc_id``,
    and a document is toxic if any of its labels is. Without toxic examples, the model classifies
    nothing as toxic.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = aggregate_by(valid_labels, ["doc_id"], toxic="bool_or(toxic)")
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            aggregate_by(texts, ["doc_id", "toxic"], text="max(text)")
        )
        terms = _select_toxic_terms(examples)
        vectorize = partial(_vectorize_text, terms)
        labelled = (
            examples.select("doc_id", "toxic", vectorize("text"))
            .toArrow()
            .sort_by("doc_id")
        )
        pairs = build_counterfactual_pairs(examples, config.identity_terms).distinct()
        sampled_pairs = pairs.orderBy(F.xxhash64("sentence", "swapped")).limit(
            config.max_pairs
        )
        pair_vectors = sampled_pairs.select(
            vectorize("sentence"), vectorize("swapped")
        ).toArrow()
    matrices = (
        _to_sparse_matrix(x, len(terms) + 2)
        for x in (labelled["text"], *pair_vectors.columns)
    )
    return ToxicityModel(terms, _fit(*matrices, labelled["toxic"].to_numpy(), config))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Return the maximum toxicity probability over the full text and its passages.

    The model adjusts for text length, so passages are scored separately to keep a toxic one from
    being diluted by an otherwise clean text. A null text is scored as an empty string.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        spans = _document_and_passage_spans(_document_spans(texts))
        logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            logits,
            spans.owners,
            _build_features(model.terms, spans).times(model.weights),
        )
        return [_sigmoid(logits)]

    return apply_batch_udf(sanitize_text(text), lambda: score_batch, "score DOUBLE")[
        "score"
    ]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if the score is at least the threshold).

    Every row is scored independently on its text, including null, empty, very long and duplicate
    texts. An empty DataFrame stays empty.
    """
    scored = expand_struct(docs, F.struct(toxicity_score(model).alias("score"))).drop(
        "predicted"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with the schema unchanged."""
    return docs.filter(toxicity_score(model) < threshold)


def build_counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return two lowercase ``(sentence, swapped)`` rows per sentence with an identity term.

    One row substitutes the neutral terms, and the other substitutes different identity terms.
    """
    term_to_group = {term: group for group in identity_terms for term in group[1:]}
    schema = pa.schema([("sentence", pa.string()), ("swapped", pa.string())])

    def swap_terms(sentence: str, seed: int | None) -> str:
        def replace_term(match: re.Match) -> str:
            if not (group := term_to_group.get(match[0])):
                return match[0]
            alternatives = [term for term in group[1:] if term != match[0]]
            return (
                alternatives[seed % len(alternatives)]
                if alternatives and seed is not None
                else group[0]
            )

        return re.sub(r"[^\W_]+", replace_term, sentence)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pa.array(list(term_to_group), pa.large_string())
        for texts in (texts for batch in batches for texts in iter_slices(batch[0])):
            sentences = pc.split_pattern_regex(
                _normalize_texts(texts), _SENTENCE_END_PATTERN
            ).flatten()
            words = split_words(sentences, _WORD_BYTES)
            matching_indices = words.owners()[
                pc.is_in(words.values, terms).to_numpy(zero_copy_only=False)
            ]
            pairs = [
                {"sentence": sentence, "swapped": swap_terms(sentence, seed)}
                for sentence in sentences.take(np.unique(matching_indices)).to_pylist()
                for seed in (None, crc32(sentence.encode()))
            ]
            yield pa.RecordBatch.from_pylist(pairs, schema)

    texts = docs.select(sanitize_text("text").alias("text"))
    return texts.mapInArrow(generate_pairs, "sentence STRING, swapped STRING")


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Hash each word or stem to a feature bucket."""
    return (hash_texts(terms) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(replace_non_ascii_symbols(texts))


def _document_spans(texts: pa.Array) -> _Spans:
    words = split_words(_normalize_texts(texts), _WORD_BYTES)
    return _Spans(
        words.values, words.bounds[:-1], words.bounds[1:], np.arange(len(texts))
    )


def _document_and_passage_spans(doc_spans: _Spans) -> _Spans:
    """Add sliding-window passages for long texts, with 50% overlap to catch boundary phrases."""
    stride = PASSAGE_WORDS // 2
    lengths = doc_spans.ends - doc_spans.starts
    counts = np.where(lengths > PASSAGE_WORDS, (lengths - 1) // stride, 0)
    doc_indices, passage_indices = expand_ranges(np.zeros_like(counts), counts)
    starts = np.minimum(
        doc_spans.starts[doc_indices] + stride * passage_indices,
        doc_spans.ends[doc_indices] - PASSAGE_WORDS,
    )
    return _Spans(
        doc_spans.words,
        np.concatenate([doc_spans.starts, starts]),
        np.concatenate([doc_spans.ends, starts + PASSAGE_WORDS]),
        np.concatenate([doc_spans.owners, doc_indices]),
    )


def _hash_words_and_stems(words: pa.Array) -> pa.Array:
    """Return word hashes, then stem hashes for each stem length (null if the word is too short)."""
    lengths = pc.utf8_length(words).to_numpy()
    hashes = [pa.array(hash_terms(words))]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            words, stem_length, 1 << 40, "-"
        ).dictionary_encode()
        stem_hashes = hash_terms(stems.dictionary)[stems.indices.to_numpy()]
        hashes.append(pa.array(stem_hashes, mask=lengths < stem_length))
    return pa.concat_arrays(hashes)


def _count_terms(
    spans: _Spans, terms: pa.Array | None
) -> tuple[pa.Array, _SparseMatrix]:
    """Return the terms and their counts per span. If ``terms`` is None, count every term found."""
    encoded = spans.words.dictionary_encode()
    hashes = _hash_words_and_stems(encoded.dictionary)
    terms = hashes.drop_null().unique() if terms is None else terms
    term_indices = pc.index_in(hashes, terms).fill_null(-1).to_numpy()
    columns = term_indices.reshape(1 + len(_STEM_LENGTHS), -1).take(
        encoded.indices.to_numpy(), axis=1
    )
    positions, variants = np.nonzero(columns.T >= 0)
    rows, match_indices = expand_ranges(
        *np.searchsorted(positions, [spans.starts, spans.ends])
    )
    flat_indices = rows * len(terms) + columns[variants, positions][match_indices]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    shape = (len(spans.starts), len(terms))
    return terms, _SparseMatrix(
        *np.divmod(flat_indices, max(len(terms), 1)), counts, shape
    )


def _build_features(terms: np.ndarray, spans: _Spans) -> _SparseMatrix:
    _, counts = _count_terms(spans, pa.array(terms, pa.int32()))
    lengths = spans.ends - spans.starts
    span_indices = np.arange(len(lengths))
    return _SparseMatrix(
        np.concatenate([counts.rows, span_indices, span_indices]),
        np.concatenate(
            [counts.columns, np.repeat([len(terms), len(terms) + 1], len(span_indices))]
        ),
        np.concatenate(
            [
                np.log1p(counts.values),
                np.log1p(lengths / 300),
                np.ones(len(span_indices)),
            ]
        ),
        (len(span_indices), len(terms) + 2),
    )


def _select_toxic_terms(examples: DataFrame) -> np.ndarray:
    """Select the terms overrepresented in toxic documents, using a likelihood ratio test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            row_offset = 0
            for texts in iter_slices(batch["text"], 2 << 20):
                terms, term_counts = _count_terms(_document_spans(texts), None)
                toxic_docs = np.bincount(
                    term_counts.columns[is_toxic[row_offset + term_counts.rows]],
                    None,
                    len(terms),
                )
                columns = [terms, np.bincount(term_counts.columns), toxic_docs]
                yield pa.record_batch(columns, ["term", "docs", "toxic_docs"])
                row_offset += len(texts)

    num_docs, num_toxic = examples.selectExpr("count(*)", "count_if(toxic)").first()
    if not 0 < num_toxic < num_docs:
        return np.empty(0, np.int32)
    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "term INT, docs BIGINT, toxic_docs BIGINT"
    )
    counts = aggregate_by(partial_counts, ["term"], n="sum(docs)", k="sum(toxic_docs)")
    prior = f"double({num_toxic}) / {num_docs}"
    log_likelihood_ratio = (
        f"k * ln(k / n / ({prior})) + (n - k) * nvl(ln((n - k) / n / (1 - {prior})), 0)"
    )
    raises_odds = f"k * {num_docs - num_toxic} > {_INFORMATIVE_ODDS_THRESHOLD * num_toxic} * (n - k)"
    selected = counts.filter(
        f"k > 1 AND {raises_odds} AND {log_likelihood_ratio} > {_SIGNIFICANCE_THRESHOLD}"
    )
    return np.sort(selected.select("term").toArrow()["term"].to_numpy())


def _vectorize_text(terms: np.ndarray, text: str) -> Column:
    def vectorize_batch(texts: pa.Array) -> list[pa.Array]:
        matrix = _build_features(terms, _document_spans(texts))
        order = np.argsort(matrix.rows, kind="stable")
        bounds = np.searchsorted(matrix.rows[order], np.arange(len(texts) + 1))
        return [
            to_list_array(bounds, array[order])
            for array in (matrix.columns, matrix.values)
        ]

    schema = "columns ARRAY<INT>, values ARRAY<FLOAT>"
    return apply_batch_udf(F.col(text), lambda: vectorize_batch, schema).alias(text)


def _to_sparse_matrix(vectors: pa.ChunkedArray, num_features: int) -> _SparseMatrix:
    columns, values = vectors.combine_chunks().flatten()
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return _SparseMatrix(
        *(array.to_numpy() for array in coo_arrays), (len(vectors), num_features)
    )


def _fit(
    docs: _SparseMatrix,
    sentences: _SparseMatrix,
    swapped: _SparseMatrix,
    labels: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimize log loss plus the pairing and elastic net penalties using projected Adam.

    Term weights are constrained to be non-negative, so harmless words cannot offset abuse.
    """
    weights, first_moment, second_moment = np.zeros((3, docs.shape[1]))
    weights[-1] = np.log((labels.sum() + 0.01) / (len(labels) - labels.sum() + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = _gradient(weights, docs, sentences, swapped, labels, config)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        weights -= 0.2 * (1 - step / _TRAINING_STEPS) * direction
        np.maximum(weights[:-2], 0, out=weights[:-2])
    return weights


def _gradient(
    weights: np.ndarray,
    docs: _SparseMatrix,
    sentences: _SparseMatrix,
    swapped: _SparseMatrix,
    labels: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    gradient = (
        docs.transposed().times(_sigmoid(docs.times(weights)) - labels).astype(float)
    )
    pairing_scale = 2 * config.pairing * docs.shape[0] / max(sentences.shape[0], 1)
    logit_diffs = pairing_scale * (sentences.times(weights) - swapped.times(weights))
    gradient += sentences.transposed().times(logit_diffs) - swapped.transposed().times(
        logit_diffs
    )
    gradient[:-1] += 0.1 * weights[:-1]
    gradient[:-2] += config.sparsity
    return gradient


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
