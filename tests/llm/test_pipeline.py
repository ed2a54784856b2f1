"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skuloom.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    make_text,
    make_revisions,
    get_tokenizer_path,
    with_extra_columns,
)
from tests.support import to_arrow_table, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_TEXTS = {doc_id: make_text(doc_id, 90) for doc_id in range(60)}


def write_test_corpus(data_dir, extra_texts=()):
    """Write clean texts with a shared footer, synthetic toxic texts, duplicates and a benchmark passage."""
    texts = {
        doc_id: f"{text}\nAll rights reserved" for doc_id, text in CLEAN_TEXTS.items()
    }
    texts |= {
        doc_id: f"zorgle {make_text(doc_id, 90)} wexling" for doc_id in range(100, 130)
    }
    texts |= {
        200: CLEAN_TEXTS[0],
        201: f"{CLEAN_TEXTS[1]} more",
        202: "All rights reserved",
    }
    texts |= {300: f"{make_text(300, 80)} {make_text(301, 14).upper()}"}
    texts |= dict(extra_texts)
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 100)}
        for doc_id in texts
        if doc_id < 120
    ]
    tables = {
        "documents": to_arrow_table(
            DOCUMENT_SCHEMA, [make_document(*pair) for pair in texts.items()]
        ),
        "labels": to_arrow_table("doc_id BIGINT, toxic INT", labels),
        "benchmark": to_arrow_table(
            "item_id INT, text STRING", [{"item_id": 1, "text": make_text(301, 30)}]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_tokenizes_only_clean_documents(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k"))
    result = corpus_pipeline.run(spark, write_test_corpus(tmp_path))
    expected = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in CLEAN_TEXTS.items()
    }
    assert dict(collect_sorted_tuples(result, "doc_id", "token_ids")) == expected


def test_keeps_one_intact_article_when_near_duplicates_are_a_third_of_source(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k"))
    revisions = make_revisions(400, 32)
    near_duplicates = {
        400 + i: f"{text}\nAll rights reserved" for i, text in enumerate(revisions)
    }
    result = corpus_pipeline.run(spark, write_test_corpus(tmp_path, near_duplicates))
    expected = {
        doc_id: tokenizer.encode(text).ids
        for doc_id, text in (CLEAN_TEXTS | {400: revisions[0]}).items()
    }
    assert dict(collect_sorted_tuples(result, "doc_id", "token_ids")) == expected


def test_writes_every_body_when_documents_share_a_large_template(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k"))
    template = "\n".join(make_text(seed, 50) for seed in range(900, 910))
    bodies = {doc_id: make_text(doc_id, 55) for doc_id in range(400, 600)}
    data_dir = write_test_corpus(
        tmp_path, {doc_id: f"{template}\n{text}" for doc_id, text in bodies.items()}
    )
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")
    expected = {
        doc_id: tokenizer.encode(text).ids
        for doc_id, text in (CLEAN_TEXTS | bodies).items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                spark.read.parquet(f"{data_dir}/tokens"), "doc_id", "token_ids"
            )
        )
        == expected
    )


def test_line_dedup_does_not_require_n_chars_column(spark):
    docs = documents(spark, [f"Menu\n{text}" for text in CLEAN_TEXTS.values()]).drop(
        "n_chars"
    )
    assert (
        dict(
            collect_sorted_tuples(
                STAGES["line_dedup"](spark, docs, ""), "doc_id", "text"
            )
        )
        == CLEAN_TEXTS
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name):
    get_tokenizer_path("word_bpe_49k")
    data_dir = write_test_corpus(tmp_path)
    duplicate_row = make_document(50, make_text(50, 30), None, None)
    rows = [
        *EDGE_CASE_TEXTS,
        make_text(51, 40_000),
        duplicate_row,
        duplicate_row,
        make_document(None, None, None, None),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "row", "score", "kept", "n_removed", "n_tokens"
    )
    result = materialize(STAGES[name](spark, docs, data_dir))
    if name == "bpe":
        assert result.filter(
            "n_tokens = size(token_ids) AND row = 'extra'"
        ).count() == len(rows)
    else:
        assert result.dtypes == docs.dtypes
        assert collect_sorted_tuples(result, "*") == collect_sorted_tuples(
            docs.distinct() if name == "near_dedup" else docs, "*"
        )
    assert STAGES[name](spark, documents(spark, []), data_dir).collect() == []
