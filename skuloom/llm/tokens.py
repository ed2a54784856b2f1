"""Encode texts to token ids and decode them using a byte-level BPE tokenizer file.

These tokenizers never merge a word with the whitespace or punctuation after it. Texts are split
into chunks at those boundaries, each distinct chunk is encoded once per worker, and the ids are
assembled with Arrow.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skuloom.llm.bpe import BacktrackingEncoder
from skuloom.llm.columns import (
    BatchFunction,
    apply_batch_udf,
    sanitize_text,
    expand_struct,
)
from skuloom.llm.words import (
    to_list_array,
    from_utf8_buffers,
    offsets_of,
    hash_texts,
    to_utf8_buffers,
)

# Per-worker memory limit for the cache of chunks and their token ids.
_MAX_CACHE_BYTES = 32 << 20
_CACHE_SCHEMA = pa.schema([("chunk", pa.large_string()), ("ids", pa.list_(pa.int32()))])
_CHUNKS_PER_BATCH = 2048
_WORDS_PER_ROW = 64
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
_BYTE_LEVEL_SPACE = "Ġ"

# Yields record batches with `chunk` and `ids` columns. Input order is not guaranteed.
ChunkEncoder = Callable[[pa.Array], Iterable[pa.RecordBatch]]


class Codec:
    """A broadcast tokenizer definition whose methods build Arrow batch functions on executors.

    Chaining these in one Python function avoids serializing the token ids through the JVM.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        self._shared = spark.sparkContext.broadcast(
            (_read_definition(tokenizer_file), {})
        )

    def encoder(self) -> BatchFunction:
        return self._started(
            "encoder",
            lambda definition: _TextEncoder(_build_backtracking_encoder(definition)),
        )

    def library_encoder(self) -> BatchFunction:
        """Like ``encoder``, but delegate BPE merging to the tokenizers library."""
        return self._started(
            "library",
            lambda definition: _TextEncoder(_build_library_encoder(definition)),
        )

    def decoder(self) -> BatchFunction:
        return self._started(
            "decoder", lambda definition: _Decoder(json.loads(definition))
        )

    def _started(
        self, name: str, factory: Callable[[str], BatchFunction]
    ) -> BatchFunction:
        """Get or create a batch function, cached in the broadcast value for reuse across tasks."""
        definition, instances = self._shared.value
        if name not in instances:
            instances[name] = factory(definition)
        return instances[name]


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` using the backtracking encoder, which matches the tokenizers library.

    No tokens are added, and no truncation or padding is applied. A special token that appears in a
    text is encoded as its id. Null and empty texts produce no ids, duplicate rows are each encoded,
    and an existing ``token_ids`` column is replaced. Very long texts are encoded in full, and an
    empty DataFrame stays empty. The tokenizer file is read on the driver.
    """
    codec = Codec(docs.sparkSession, tokenizer_file)
    return expand_struct(
        docs,
        apply_batch_udf(sanitize_text(text), codec.encoder, "token_ids ARRAY<INT>"),
    )


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, matching the tokenizers library's output with special tokens kept.

    If the file has no decoder, tokens are joined with spaces. Null lists decode to an empty
    string, null and unknown ids are skipped, and an existing ``decoded`` column is replaced.
    """
    codec = Codec(df.sparkSession, tokenizer_file)
    decoded = apply_batch_udf(F.col(ids), codec.decoder, "decoded STRING", size=1 << 20)
    return expand_struct(df, decoded)


def vocabulary_size(tokenizer_file: str) -> int:
    """Return the largest token id plus one."""
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values()) + 1


def _read_definition(tokenizer_file: str) -> str:
    """Read the tokenizer JSON, disabling truncation and padding; reject unsupported tokenizers."""
    definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    unsupported_options += [
        token[name]
        for token in definition["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    definition_json = json.dumps(definition | {"truncation": None, "padding": None})
    if (
        model["type"] != "BPE"
        or any(unsupported_options)
        or last_step.get("type") != "ByteLevel"
        or (definition["decoder"] or last_step)["type"] != "ByteLevel"
        or not _supports_chunking(Tokenizer.from_str(definition_json))
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return definition_json


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join(["One two.\n\nThree, 4.5  it's!?six:\t", *added_tokens])
    data, offsets = to_utf8_buffers(pa.array([probe]))
    chunks = from_utf8_buffers(data, _chunk_offsets(data, offsets)).to_pylist()
    expected_ids, *chunk_ids = (
        tokenizer.encode(x, add_special_tokens=False).ids for x in (probe, *chunks)
    )
    return expected_ids == list(chain(*chunk_ids))


def _build_backtracking_encoder(definition: str) -> ChunkEncoder:
    parsed = json.loads(definition)
    encoder = BacktrackingEncoder(parsed["model"])
    special_tokens = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    split_on_special = re.compile(f"({special_pattern or '(?!)'})").split
    pre_tokenize = _build_pre_tokenizer(parsed)

    def encode_chunk(chunk: str) -> list[int]:
        ids = []
        for part in split_on_special(chunk):
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for word in pre_tokenize(part):
                    ids += encoder.encode(word)
        return ids

    def encode_chunks(chunks: pa.Array) -> Iterable[pa.RecordBatch]:
        for batch in batched(chunks.to_numpy(zero_copy_only=False), _CHUNKS_PER_BATCH):
            yield pa.record_batch(
                [list(batch), list(map(encode_chunk, batch))], _CACHE_SCHEMA
            )

    return encode_chunks


def _build_pre_tokenizer(definition: dict) -> Callable[[str], list[str]]:
    """Build a function that normalizes and pre-tokenizes a text into words for BPE merging.

    If the library leaves runs of Latin letters unsplit and maps each letter independently, a
    translation table is used as a fast path for them.
    """
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    tokenizer = Tokenizer.from_str(json.dumps(definition | empty_model))
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def split_with_library(text: str) -> list[str]:
        return [word for word, _ in pre_tokenize(normalize(text))]

    table = {
        ord(letter): "".join(split_with_library(letter))
        for letter in " " + _LATIN_LETTERS
    }
    probes = _LATIN_LETTERS, " " + _LATIN_LETTERS[::-1]
    if any(split_with_library(probe) != [probe.translate(table)] for probe in probes):
        return split_with_library
    is_latin_word = re.compile(
        f" ?[{_LATIN_LETTERS}]{{1,{len(_LATIN_LETTERS)}}}"
    ).fullmatch
    return lambda text: (
        [text.translate(table)] if is_latin_word(text) else split_with_library(text)
    )


def _build_library_encoder(definition: str) -> ChunkEncoder:
    """Build a chunk encoder backed by the tokenizers library.

    Most chunks are a space followed by a word, which the byte-level regex does not split. These are
    fastest to encode concatenated into long rows with the regex disabled. Tokens with a leading
    space then mark the chunk boundaries. If a merge crosses a boundary, the encoder falls back to
    encoding the chunks individually.
    """
    # Spark allocates one core per task, so stop the library from starting a thread per host core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    is_word_start = np.array([token.startswith(_BYTE_LEVEL_SPACE) for token in tokens])
    pre_tokenizer = tokenizer.pre_tokenizer
    no_regex_pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    is_standard = isinstance(pre_tokenizer, ByteLevel) and tokenizer.normalizer is None

    def encode_concatenated(words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(words)
        rows = from_utf8_buffers(
            data, np.append(offsets[:-1:_WORDS_PER_ROW], offsets[-1])
        ).to_pylist()
        tokenizer.pre_tokenizer = no_regex_pre_tokenizer
        encodings = tokenizer.encode_batch_fast(rows, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        starts = np.flatnonzero(is_word_start[ids])
        if len(starts) != len(words):
            return encode_individually(words)
        return to_list_array(np.append(starts, len(ids)), ids)

    def encode_individually(chunks: pa.Array) -> pa.ListArray:
        tokenizer.pre_tokenizer = pre_tokenizer
        encodings = tokenizer.encode_batch_fast(
            chunks.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [encoding.ids for encoding in encodings], _CACHE_SCHEMA.field("ids").type
        )

    def encode_chunks(chunks: pa.Array) -> Iterable[pa.RecordBatch]:
        use_fast_path = pc.and_(
            pc.match_substring_regex(chunks, f"^ [{_LATIN_LETTERS}]+$"), is_standard
        )
        for mask, encode_batch in (
            (use_fast_path, encode_concatenated),
            (pc.invert(use_fast_path), encode_individually),
        ):
            selected = chunks.filter(mask)
            for start in range(0, len(selected), _CHUNKS_PER_BATCH):
                batch = selected[start : start + _CHUNKS_PER_BATCH]
                yield pa.record_batch([batch, encode_batch(batch)], _CACHE_SCHEMA)

    return encode_chunks


class _TextEncoder:
    """Encodes batches of texts chunk by chunk, using a size-bounded cache of encoded chunks.

    Each hash slot points to the latest chunk with that hash. Lookups compare the full chunk to
    detect collisions.
    """

    def __init__(
        self, encode_chunks: ChunkEncoder, max_cache_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._encode_chunks = encode_chunks
        self._memo_bytes = max_cache_bytes
        self._memo = pa.record_batch([[], []], _CACHE_SCHEMA)
        self._slots = np.zeros(max_cache_bytes // 12, np.int32)
        self._uses = np.zeros(0, np.uint16)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        data, offsets = to_utf8_buffers(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunks = from_utf8_buffers(data, chunk_offsets).dictionary_encode()
        ids_per_chunk = self._ids_of(chunks.dictionary).take(chunks.indices)
        bounds = ids_per_chunk.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, offsets)
        ]
        return [to_list_array(bounds, ids_per_chunk.values)]

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        slots = hash_texts(chunks) % len(self._slots)
        rows = self._slots[slots]
        candidates = self._memo["chunk"].take(
            pa.array(rows, mask=rows >= len(self._memo))
        )
        miss_indices = np.flatnonzero(pc.not_equal(candidates, chunks).fill_null(True))
        uncached = chunks.take(miss_indices)
        num_cached = len(self._memo)
        self._memo = pa.concat_batches([self._memo, *self._encode_chunks(uncached)])
        rows[miss_indices] = (
            num_cached
            + pc.index_in(uncached, self._memo["chunk"][num_cached:]).to_numpy()
        )
        self._slots[slots] = rows
        self._uses = np.append(self._uses, np.zeros(len(miss_indices), np.uint16))
        self._uses[rows] += 1
        ids = self._memo["ids"].take(rows)
        while len(self._memo) and self._memo.nbytes > self._memo_bytes:
            self._forget_rare()
        return ids

    def _forget_rare(self) -> None:
        """Halve the usage counts and evict the chunks whose count drops to zero."""
        keep_mask = self._uses > 1
        self._memo, self._uses = (
            self._memo.filter(keep_mask),
            self._uses[keep_mask] // 2,
        )
        self._slots = offsets_of(keep_mask).astype(np.int32)[self._slots]


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split offsets: text boundaries, ASCII whitespace starts, punctuation after a letter."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.append(is_space, True)
    is_boundary[1:] &= ~is_space
    # Multi-byte whitespace is two bytes with lead byte C2, or three with lead byte E1 to E3.
    is_boundary[2:] &= (data != 0xC2)[:-1]
    is_boundary[3:] &= ((data < 0xE1) | (data > 0xE3))[:-2]
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Two-byte characters with lead byte C3 are accented Latin letters, except for × and ÷.
    is_letter[1:] |= (data == 0xC3)[:-1] & (data | 0x20 != 0xB7)[1:]
    is_punctuation = np.logical_or.reduce([data == mark for mark in b".,:;!?"])
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _Decoder:
    """Decodes token ids with a lookup table: one buffer of all token bytes plus their offsets."""

    def __init__(self, definition: dict) -> None:
        id_to_token = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        added_tokens = {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        self._spaced = definition["decoder"] is None
        if self._spaced:
            id_to_bytes = {
                token_id: f" {token}".encode()
                for token_id, token in (id_to_token | added_tokens).items()
            }
        else:
            alphabet = _byte_alphabet()
            id_to_bytes = {
                token_id: token.translate(alphabet).encode("latin-1")
                for token_id, token in id_to_token.items()
                if token_id not in added_tokens
            }
            id_to_bytes |= {
                token_id: token.encode() for token_id, token in added_tokens.items()
            }
        self._unknown = max(id_to_bytes) + 1
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        buffers = offsets_of(list(map(len, token_bytes))), b"".join(token_bytes)
        self._table = pa.Array.from_buffers(
            pa.large_binary(), len(token_bytes), [None, *map(pa.py_buffer, buffers)]
        )

    def __call__(self, id_lists: pa.Array) -> list[list[str]]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, offsets = to_utf8_buffers(self._table.take(lookup_ids))
        bounds = offsets[
            offsets_of(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        spans = pairwise(bounds.tolist())
        return [
            [
                str(data[start + self._spaced : end], "utf-8", "replace")
                for start, end in spans
            ]
        ]


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level vocabulary code points to bytes. Printable bytes map to themselves."""
    printable = {
        byte: byte for byte in chain(range(33, 127), range(161, 173), range(174, 256))
    }
    non_printable = (byte for byte in range(256) if byte not in printable)
    return printable | dict(enumerate(non_printable, start=256))
