"""Predefined jobs that each apply one operator to the tables in a data directory.

The tables are Parquet files or directories named ``<table>.parquet``:

* documents: doc_id, text, lang, source, n_chars
* labels: doc_id, toxic (0 or 1), for a subset of the documents
* benchmark: item_id, text
* weights: source, weight
* pages: page_id, url, html
* conversations: conv_id, turn, role, text
"""

from __future__ import annotations

import os
from functools import partial
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.functions.sql import literals
from skuloom.llm.boilerplate import strip_boilerplate
from skuloom.llm.chats import format_chats
from skuloom.llm.columns import (
    BatchFunction,
    apply_batch_udf,
    sanitize_text,
    expand_struct,
)
from skuloom.llm.decontamination import find_contamination
from skuloom.llm.main_text import extract_main_text
from skuloom.llm.merkle import Manifest, build_manifest
from skuloom.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    summarize_mix,
    assign_weights_round_robin,
)
from skuloom.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from skuloom.llm.periodic_runs import find_runs
from skuloom.llm.pii import PATTERNS, detect_pii, train_tagger
from skuloom.llm.pii_examples import generate_training_examples
from skuloom.llm.quality import evaluate_quality
from skuloom.llm.token_files import read_token_files, write_token_files
from skuloom.llm.tokens import Codec
from skuloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from skuloom.scratch import scratch_path
from skuloom.session import apply_job_settings

# Texts can be long, so cap Arrow batches by byte size well before they reach the row limit.
_CORPUS_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Hold out a quarter of the documents from training so they can be used for model evaluation.
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    apply_job_settings(spark, _CORPUS_SETTINGS)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def personal_data(
    spark: SparkSession, data_dir: str, examples: str | None = None
) -> DataFrame:
    """Detect PII spans in each document and count the pattern matches per PII type.

    The tagger is trained on the Parquet table ``examples``, or on built-in examples by default.
    """
    tagger = train_tagger(
        spark.read.parquet(examples) if examples else generate_training_examples(spark)
    )
    pii_df = detect_pii(read_corpus_table(spark, data_dir, "documents"), tagger)
    matches = "filter(spans, span -> span.by_pattern)"
    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({matches}, x -> x.kind = '{k}'))) AS n_{k}"
            for k in PATTERNS
        ),
        f"sha2({_format_spans(matches)}, 256) AS base_sha256",
        f"{_format_spans('spans')} AS spans",
    )


def _format_spans(spans: str) -> str:
    """Build a SQL expression that formats spans as "kind:start:end,...".

    Spans are sorted by kind and then by start offset, with the kinds in ``PATTERNS`` first.
    """
    rank = f"array_position(array({literals(PATTERNS)}, x.kind), x.kind)"
    sorted_spans = (
        f"sort_array(transform({spans}, x -> struct({rank}, x.kind, x.start, x.end)))"
    )
    return f"array_join(transform({sorted_spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "outliers")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations as ChatML, dropping any contained in a longer one."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across many documents from the same source."""
    stripped_df = strip_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return stripped_df.select("doc_id", "source", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words and matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, x) for x in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, NearDuplicateConfig(shingle_words, threshold))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on three quarters of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored_df.selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    docs, labels = (
        read_corpus_table(spark, data_dir, x) for x in ("documents", "labels")
    )
    return train_toxicity(docs, labels.filter(f"NOT ({_HOLDOUT_CONDITION})"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_with_checksums(docs, tokenizer_file).drop("token_ids")


def encode_with_checksums(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, their count, and checksums before and after decoding."""
    codec = Codec(
        docs.sparkSession, tokenizer_file or _tokenizer_path("word_bpe_49k.json")
    )

    def make_batch_fn() -> BatchFunction:
        return partial(_round_trip, codec.encoder(), codec.decoder())

    schema = "token_ids ARRAY<INT>, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    return expand_struct(
        docs,
        apply_batch_udf(sanitize_text("text"), make_batch_fn, schema, size=2 << 20),
    ).drop("text")


def _round_trip(encode: BatchFunction, decode: BatchFunction, texts: pa.Array) -> list:
    (encoded,) = encode(texts)
    (decoded,) = decode(encoded)
    ids = encoded.values.to_numpy().astype("<i4", copy=False)
    offsets = encoded.offsets.to_pylist()
    return [
        encoded,
        encoded.value_lengths(),
        [sha256(ids[start:end]).hexdigest() for start, end in pairwise(offsets)],
        [sha256(text.encode()).hexdigest() for text in decoded],
    ]


def pack_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write the documents as bit-packed token files and return a summary of their contents."""
    output_path = output_dir or scratch_path(spark)
    tokenizer_file = tokenizer_file or _tokenizer_path("byte_bpe_50k.json")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_path, tokenizer_file, end_id)
    tokens_df = read_token_files(spark, output_path, as_bytes=True)
    return tokens_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: str = "3,1,2",
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Assign source weights round-robin and report the number of words sampled per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    source_weights = assign_weights_round_robin(
        docs, [float(w) for w in weights.split(",")]
    )
    plan_df = plan_mix(docs, source_weights, MixConfig(share, max_copies, seed))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def mix_summary(
    spark: SparkSession,
    data_dir: str,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Preview each source's contribution to the mix defined by the weights table."""
    docs, weights = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "weights")
    )
    return summarize_mix(plan_mix(docs, weights, MixConfig(share, max_copies, seed)))


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to the weights table, returning one row per sampled copy."""
    docs, weights = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "weights")
    )
    return mix_sources(docs, weights, MixConfig(share, max_copies, seed))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with those runs collapsed."""
    runs_df = find_runs(read_corpus_table(spark, data_dir, "documents"))
    return runs_df.select("doc_id", "n_words", "runs", "collapsed")


def dataset_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest of the documents and return each document's inclusion proof."""
    output_path = output_dir or scratch_path(spark)
    build_manifest(read_corpus_table(spark, data_dir, "documents")).save(output_path)
    return Manifest.load(spark, output_path).proofs()


def verify_dataset(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Verify documents against a manifest, labeling each as intact, altered, added or gone.

    If the published ``root`` is given, the manifest is rejected unless the Merkle root recomputed
    from all its leaves matches. A forged manifest then cannot mark a tampered document as intact
    or hide a deletion.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    manifest = Manifest.load(spark, manifest_dir or f"{data_dir}/manifest")
    if root is not None and manifest.rebuilt_root() != root.lower():
        raise ValueError(f"the leaves of the manifest do not make up the root {root}")
    state = "CASE WHEN verified THEN 'intact' WHEN leaf IS NULL THEN 'added' ELSE 'altered' END"
    present_df = manifest.verify(docs, root).selectExpr("doc_id", f"{state} AS state")
    return present_df.union(manifest.absent_from(docs).selectExpr("doc_id", "'gone'"))


def release_changes(
    spark: SparkSession, data_dir: str, since: str | None = None
) -> DataFrame:
    """Diff manifests to list the documents added, altered or removed ``since`` an older release."""
    if since is None:
        raise ValueError("give the data folder of the older release")
    current, previous = (
        Manifest.load(spark, f"{path}/manifest") for path in (data_dir, since)
    )
    return current.changes_since(previous)


def _tokenizer_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer file, or set TOKENIZER_DIR to a folder with {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
