"""Test benchmark decontamination against a brute-force n-gram lookup in pure Python."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skuloom.llm import decontamination, jobs
from skuloom.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated_documents,
    find_contamination,
)
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document,
    documents,
    make_text,
    with_extra_columns,
)
from tests.support import frame, get_executed_plan, collect_sorted_tuples


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force(texts, items, ngram_size=10):
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, words_of(text)) for item_id, text in items if words_of(text)
    ):
        for start in range(max(len(words) - ngram_size, 0) + 1):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return frame(spark, "item_id BIGINT, text STRING", rows)


@pytest.mark.side_by_side
@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 400])
def test_find_contamination_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(0)

    def make_random_text(max_words):
        return " ".join(
            rng.choices(["a", "A,", "b-", "É", "é", "7"], k=rng.randint(3, max_words))
        )

    items = [(rng.choice([None, *range(12)]), make_random_text(16)) for _ in range(30)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "two WORDS"),
        (22, "two WORDS"),
        (23, make_text(1, 12)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(make_random_text(40) for _ in range(150)),
    ]
    texts += ["two", "words", f"{make_text(0, 100_000)} {make_text(1, 12)}"]
    docs_df = with_extra_columns(documents(spark, texts), "spans", "N_HIT", "_added_0")
    result_df = find_contamination(docs_df, benchmark(spark, items), 6, broadcast_bytes)
    actual = collect_by_doc_id(
        result_df, "n_words", "spans", "item_ids", "n_hit", "contaminated"
    )
    for row, (n_words, hit_positions, item_ids) in zip(
        actual, brute_force(texts, items, 6), strict=True
    ):
        assert (row[0], *row[2:]) == (
            n_words,
            item_ids,
            len(hit_positions),
            bool(hit_positions),
        )
        assert [i for span in row[1] for i in range(*span)] == sorted(hit_positions)
    assert "Exchange hashpartitioning" not in get_executed_plan(result_df)
    file_schemas = (
        pq.read_schema(file.removeprefix("file://")) for file in result_df.inputFiles()
    )
    assert not any("text" in schema.names for schema in file_schemas)


def test_hash_collisions_do_not_cause_false_positives():
    table = pa.table({"item_id": ["1", "2"], "text": ["a b c", "c d"]})
    index = decontamination._build_ngram_index(table, 3, multiplier=0)
    assert not index.hashes.any()
    _, hits, item_ids = decontamination._scan_batch(
        index, pa.array(["c b a", "x a b c", "d c d"])
    )
    assert hits.to_pylist() == [[], [1, 2, 3], [1, 2]]
    assert item_ids.to_pylist() == [[], ["1"], ["2"]]


@pytest.mark.side_by_side
def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = benchmark(spark, [(1, "what is the café called")])
    texts = [
        "😀 Q: What is, the café\ncalled? Yes. what is the café called",
        "What is it?",
        None,
    ]
    docs_df = documents(spark, [*texts, make_document(None, texts[1])])
    cleaned_df = remove_contaminated_spans(
        docs_df.filter("doc_id IS NOT NULL"), benchmark_df
    )
    assert collect_by_doc_id(cleaned_df, "text") == ["😀 Q: ? Yes. ", *texts[1:]]
    filtered_df = drop_contaminated_documents(
        with_extra_columns(docs_df, "contaminated", "row"), benchmark_df
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "contaminated") == [
        (doc_id, "extra") for doc_id in (1, 2, None)
    ]


@pytest.mark.side_by_side
def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, ["a b", ""]), benchmark(spark, []))
    assert collect_by_doc_id(result_df, "n_words", "contaminated") == [
        (2, False),
        (0, False),
    ]


@pytest.mark.side_by_side
def test_job_matches_brute_force_on_sample_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    items = [
        row.values()
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    result_df = jobs.benchmark_leaks(spark, data_dir)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == [
        (
            n_words,
            len(hit_positions),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for n_words, hit_positions, ids in brute_force(texts, items)
    ]
