"""Shard files of token ids, bit-packed at the minimum width for the vocabulary.

File layout, with all index and trailer numbers stored as little-endian 64-bit integers:

* Data blocks: token ids, least significant bit first, with each block padded to a byte boundary
* Block index: the blocks' token offsets, then their byte offsets, each with a final end offset
* Document index: the documents' token offsets with a final end offset, then the document ids
* Trailer: bit width, block count, document count, number of leading null ids, and magic bytes
"""

from __future__ import annotations

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

from skuloom.llm.words import offsets_of

BLOCK_TOKENS = 1 << 16

_TRAILER_FORMAT = "<4q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MAGIC_BYTES = b"TOKBITS1"


def bits_for(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids into ``bits`` bits each.

    Eight ids fill exactly ``bits`` bytes, so each of the eight lanes takes one vectorized shift.
    """
    if len(ids) and not 0 <= ids.min() <= int(ids.max()) < 1 << bits:
        raise ValueError(f"token ids must lie between 0 and {(1 << bits) - 1}")
    groups = np.pad(ids.astype(np.uint64), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(8):
        offset, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane] << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    n_groups = (count + 7) // 8
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, 8), np.int32)
    for lane in range(8):
        offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (np.ndarray(n_groups, "<u8", padded, offset, bits) >> shift) & (
            1 << bits
        ) - 1
    return ids.ravel()[:count]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return FileSystem.from_uri("/" + uri.removeprefix("file:").lstrip("/"))
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class ShardWriter:
    """Writes documents to a new shard file. Documents must be added in ascending id order."""

    def __init__(self, uri: str, bits: int) -> None:
        fs, path = _resolve_filesystem(uri)
        self._file = fs.open_output_stream(path, compression=None)
        self._bits = bits
        self._block_tokens: list[int] = []
        self._block_bytes: list[int] = []
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        for start in range(0, len(ids), BLOCK_TOKENS):
            block = ids[start : start + BLOCK_TOKENS]
            self._block_tokens.append(len(block))
            self._block_bytes.append(self._file.write(pack_bits(block, self._bits)))
        self._doc_ids.append(doc_ids)
        self._lengths.append(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        self.n_tokens += len(ids)

    def close(self) -> dict:
        """Write the offset tables and trailer, close the file and return the shard's statistics."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        sizes = self._block_tokens, self._block_bytes, np.concatenate(self._lengths)
        tables = [*map(offsets_of, sizes), doc_ids.fill_null(0).to_numpy()]
        counts = len(self._block_tokens), len(doc_ids), doc_ids.null_count
        with self._file as file:
            file.write(np.concatenate(tables).astype("<i8").tobytes())
            file.write(struct.pack(_TRAILER_FORMAT, self._bits, *counts, _MAGIC_BYTES))
        return {
            "n_docs": len(doc_ids),
            "n_tokens": self.n_tokens,
            "first_id": pc.min(doc_ids).as_py(),
            "last_id": pc.max(doc_ids).as_py(),
        }


class ShardReader:
    """Random-access reader for one shard, usable from a training loader without a Spark session."""

    def __init__(self, uri: str) -> None:
        fs, path = _resolve_filesystem(uri)
        self._file = fs.open_input_file(path)
        trailer_offset = self._file.size() - _TRAILER_BYTES
        trailer = self._file.read_at(_TRAILER_BYTES, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC_BYTES):
            raise ValueError(f"{uri} is not a complete token shard")
        self.bits, n_blocks, n_docs, self._without_id, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        sizes = [n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs]
        tables = np.frombuffer(
            self._file.read_at(8 * sum(sizes), trailer_offset - 8 * sum(sizes)), "<i8"
        )
        self._block_starts, self._block_bytes, self.doc_starts, self._doc_ids = (
            tables[start:end] for start, end in pairwise(offsets_of(sizes))
        )

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *error: object) -> None:
        self._file.close()

    def doc_ids(self) -> pa.Array:
        return pa.array(
            self._doc_ids, mask=np.arange(len(self._doc_ids)) < self._without_id
        )

    def places(self, first_id: int, last_id: int) -> range:
        """Return the indices of documents with ids from ``first_id`` to ``last_id`` inclusive."""
        non_null_ids = self._doc_ids[self._without_id :]
        null_count = self._without_id
        start = np.searchsorted(non_null_ids, first_id)
        end = np.searchsorted(non_null_ids, last_id, "right")
        return range(null_count + start, null_count + end)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)``, reading only the required bytes."""
        starts = self._block_starts
        chunks = [np.empty(0, np.int32)]
        if not 0 <= start <= end <= starts[-1]:
            raise IndexError(f"the shard has {starts[-1]} tokens")
        while start < end:
            block = np.searchsorted(starts, start, "right") - 1
            group, n_skipped = divmod(int(start - starts[block]), 8)
            count = n_skipped + int(min(end, starts[block + 1]) - start)
            byte_offset = int(self._block_bytes[block]) + group * self.bits
            packed = self._file.read_at((count * self.bits + 7) // 8, byte_offset)
            chunks.append(unpack_bits(packed, self.bits, count)[n_skipped:])
            start += count - n_skipped
        return np.concatenate(chunks)
