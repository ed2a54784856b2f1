"""Tests for the backtracking encoder, decoder and token files against the tokenizers library."""

import json
import random
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skuloom.llm import jobs, shards, tokens
from skuloom.llm.bpe import BacktrackingEncoder
from skuloom.llm.token_files import read_manifest, read_token_files, write_token_files
from skuloom.llm.tokens import decode, encode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document,
    documents,
    make_text,
    get_tokenizer_path,
    with_extra_columns,
)
from tests.support import get_executed_plan

pytestmark = pytest.mark.side_by_side

TOKENIZERS = ["word_bpe_49k", "byte_bpe_50k"]


def make_random_strings(count):
    fragments = [*"aAb1 !.-\n\t\x1c\x85\xa0 　́é×÷😀Σ", "'s", "</w>", "<|endoftext|>"]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(count)]


def encode_with_reference_tokenizer(name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_bpe_merges_match_reference_tokenizer(name):
    encoder = BacktrackingEncoder(
        json.loads(Path(get_tokenizer_path(name)).read_bytes())["model"]
    )
    model = Tokenizer.from_file(get_tokenizer_path(name)).model
    words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("aeh", repeat=size)
    ]
    words += [symbol * size for symbol in "a!-.=0" for size in range(1, 90)]
    words += [make_text(0, 10_000).replace(" ", ""), "a" * 50_001]
    for word in words:
        assert encoder.encode(word) == [token.id for token in model.tokenize(word)]


def test_encoder_never_emits_unreachable_tokens():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    encoder = BacktrackingEncoder(
        {"vocab": vocabulary, "merges": ["a b", "b c", "a bc"]}
    )
    assert encoder.encode("abc") == [3, 2]
    with pytest.raises(ValueError, match="cannot spell"):
        encoder.encode("abx")


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *make_random_strings(500),
        make_text(1, 30_000),
    ]
    docs = with_extra_columns(
        documents(spark, texts), "TOKEN_IDS", "decoded", "_added_0"
    )
    result = decode(encode(docs, get_tokenizer_path(name)), get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected_ids = encode_with_reference_tokenizer(name, texts)
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False), "extra")
        for ids in expected_ids
    ]
    assert collect_by_doc_id(result, "token_ids", "decoded", "_added_0") == expected
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize("memo_bytes", [12, 20_000])
def test_small_chunk_cache_does_not_change_token_ids(memo_bytes):
    config_json = Path(get_tokenizer_path("byte_bpe_50k")).read_text()
    encoder = tokens._TextEncoder(
        tokens._build_library_encoder(config_json), memo_bytes
    )
    for batch_index in range(8):
        texts = [
            *make_random_strings(40 * batch_index),
            make_text(batch_index % 3, 200 * batch_index),
        ]
        assert encoder(pa.array(texts))[
            0
        ].to_pylist() == encode_with_reference_tokenizer("byte_bpe_50k", texts)


def test_merges_do_not_cross_word_boundaries():
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k")).read_bytes())
    vocabulary = {
        token: token_id for token_id, token in enumerate(["a", "b", "Ġ", "aĠ"])
    }
    model = config["model"] | {"vocab": vocabulary, "merges": ["a Ġ"]}
    config_json = json.dumps(config | {"model": model, "added_tokens": []})
    (ids,) = tokens._TextEncoder(tokens._build_library_encoder(config_json))(
        pa.array([" a b"])
    )
    assert ids.to_pylist() == [[2, 0, 2, 1]]


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = spark.sql(
        "VALUES (0, NULL), (1, array(64, NULL, -5, 999999, 65)), (2, array(127))"
    )
    decoded_df = decode(
        token_ids_df.toDF("doc_id", "token_ids"), get_tokenizer_path("byte_bpe_50k")
    )
    assert collect_by_doc_id(decoded_df, "decoded") == ["", "ab", "�"]


def test_encode_rejects_tokenizer_incompatible_with_chunking(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        encode(documents(spark, []), str(tmp_path / "spaced.json"))


def test_bit_packing_round_trips_with_exact_bit_width():
    assert [shards.bits_for(size) for size in (1, 2, 3, 65_536, 65_537)] == [
        1,
        1,
        2,
        16,
        17,
    ]
    for bits, count in product(range(1, 32), (0, 1, 7, 8, 9, 100)):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, count)
        packed_int = sum(int(token_id) << bits * i for i, token_id in enumerate(ids))
        assert shards.pack_bits(ids, bits) == packed_int.to_bytes(
            (bits * count + 7) // 8, "little"
        )
        assert (
            shards.unpack_bits(shards.pack_bits(ids, bits), bits, count) == ids
        ).all()
    with pytest.raises(ValueError, match="token ids"):
        shards.pack_bits(np.array([8]), 3)


def test_token_files_store_all_rows_in_order_and_support_random_access(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *make_random_strings(200), make_text(2, 40_000)]
    rows = [make_document(None, "no id"), *[make_document(-7, "twice")] * 2]
    rows += [make_document(3 * i, text) for i, text in enumerate(texts)]
    session = spark.newSession()
    output_dir = str(tmp_path / "with space")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    docs = with_extra_columns(documents(session, rows[::-1]), "tie", "token_ids")
    write_token_files(
        docs, output_dir, get_tokenizer_path("byte_bpe_50k"), 50_256, shard_tokens=1000
    )
    # Simulate a partial shard left by a failed task; it is not listed in the manifest.
    Path(output_dir, "shards", "000000-0000-lost.bin").write_bytes(b"half written")

    expected_ids = [
        [*ids, 50_256]
        for ids in encode_with_reference_tokenizer(
            "byte_bpe_50k", [x["text"] for x in rows]
        )
    ]
    starts = accumulate(map(len, expected_ids), initial=0)
    expected = [
        (x["doc_id"], start, len(ids), ids)
        for x, start, ids in zip(rows, starts, expected_ids)
    ]
    for doc_id_range, expected_rows in (
        (None, expected),
        ((2, 9), expected[4:7]),
        ((1, 2), []),
    ):
        actual_rows = read_token_files(session, output_dir, doc_id_range).collect()
        assert sorted(map(tuple, actual_rows), key=lambda row: row[1]) == expected_rows

    *earlier_shards, last_shard = (
        read_manifest(session, output_dir).orderBy("start").collect()
    )
    stream = np.concatenate(expected_ids)[last_shard.start :]
    assert earlier_shards and len(stream) > shards.BLOCK_TOKENS
    with shards.ShardReader(f"{output_dir}/shards/{last_shard.file}") as reader:
        for start, end in ((0, 0), (3, 4), (5, len(stream)), (65_530, 66_900)):
            assert (reader.tokens(start, end) == stream[start:end]).all()
    assert Path(output_dir, "shards", last_shard.file).stat().st_size < 2.02 * len(
        stream
    )
    with pytest.raises(ValueError, match="not a complete"):
        shards.ShardReader(f"{output_dir}/shards/000000-0000-lost.bin")


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = get_tokenizer_path("byte_bpe_50k")
    write_token_files(empty_df, str(tmp_path), tokenizer_path, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert decode(encode(empty_df, tokenizer_path), tokenizer_path).collect() == []


def test_token_jobs_match_reference_tokenizer(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k"))
    actual = collect_by_doc_id(
        jobs.bpe_round_trip(spark, data_dir), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == [
        (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for ids in encode_with_reference_tokenizer("word_bpe_49k", texts)
    ]
    ids_with_eos = [
        np.array([*ids, 0], "<u4")
        for ids in encode_with_reference_tokenizer("byte_bpe_50k", texts)
    ]
    starts = accumulate(map(len, ids_with_eos), initial=0)
    packed = collect_by_doc_id(
        jobs.pack_tokens(spark, data_dir), "start", "n_tokens", "ids_crc32"
    )
    assert packed == [
        (start, len(ids), crc32(ids)) for start, ids in zip(starts, ids_with_eos)
    ]
