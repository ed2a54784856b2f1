"""Store a corpus as one stream of bit-packed token ids, in shard files listed by a manifest.

Tasks write shards under unique names, and Spark commits the manifest last. Orphaned shards from
failed or duplicate task attempts are not listed in the manifest, so they are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skuloom.files import HadoopFileSystem
from skuloom.llm.columns import iter_slices, sanitize_text
from skuloom.llm.shards import ShardReader, ShardWriter, bits_for
from skuloom.llm.tokens import Codec, vocabulary_size
from skuloom.llm.words import to_list_array, from_utf8_buffers

_MANIFEST_SCHEMA = pa.schema(
    [("file", pa.string()), ("task", pa.int32()), ("number", pa.int32())]
    + [(name, pa.int64()) for name in ("n_docs", "n_tokens", "first_id", "last_id")]
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize ``docs`` and write the token ids in doc_id order, appending ``end_id`` to each text.

    Null or empty text is written as just ``end_id``. Rows with a null doc_id come first. Rows that
    share a doc_id, including exact duplicates, are all written, ordered by text hash. Other columns
    are ignored, and empty input produces an empty manifest. A shard is closed once it reaches
    ``shard_tokens``, but a document is never split across shards.

    ``folder`` must not already contain a manifest, and must be writable by both Spark and PyArrow.
    """
    vocab_size = vocabulary_size(tokenizer_path)
    if not 0 <= end_id < vocab_size:
        raise ValueError(f"end_id must lie between 0 and {vocab_size - 1}")
    fs = HadoopFileSystem(docs.sparkSession, folder)
    fs.make_folder(f"{folder}/shards")
    # Sort before tokenizing: the sort samples its input, which would rerun the costly tokenization.
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sorted_df = (
        texts.withColumn("tie", F.xxhash64("text")).orderBy("doc_id", "tie").drop("tie")
    )
    codec = Codec(docs.sparkSession, tokenizer_path)
    shards_uri = fs.qualified(f"{folder}/shards")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write(
            shards_uri,
            bits_for(vocab_size),
            shard_tokens,
            _tokenize_batches(codec, end_id, batches),
        )

    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")


def _tokenize_batches(
    codec: Codec, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    encode = None
    for batch in batches:
        encode = encode or codec.library_encoder()
        row_offset = 0
        for texts in iter_slices(batch["text"]):
            (token_lists,) = encode(texts)
            offsets = token_lists.offsets.to_numpy()
            terminated_ids = np.insert(
                token_lists.values.to_numpy(), offsets[1:], end_id
            )
            # take() copies the ids; a slice would keep all of the batch's texts in memory.
            doc_ids = batch["doc_id"].take(row_offset + np.arange(len(texts)))
            yield doc_ids, to_list_array(
                offsets + np.arange(len(offsets)), terminated_ids
            )
            row_offset += len(texts)


def _write(
    folder: str,
    bits: int,
    shard_tokens: int,
    doc_batches: Iterator[tuple[pa.Array, pa.ListArray]],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for shard_index, first_batch in enumerate(doc_batches):
        file_name = f"{partition_id:06d}-{shard_index:04d}-{uuid4().hex}.bin"
        writer = ShardWriter(f"{folder}/{file_name}", bits)
        for doc_ids, token_ids in chain([first_batch], doc_batches):
            writer.add(doc_ids, token_ids)
            if writer.n_tokens >= shard_tokens:
                break
        entry = {
            "file": file_name,
            "task": partition_id,
            "number": shard_index,
        } | writer.close()
        yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard file, with its ``start`` offset in the global token stream."""
    shards = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )
    return shards.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY task, number) - n_tokens AS start"
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    between: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``token_ids``.

    ``between`` is an inclusive doc_id range; only the matching shards and byte ranges are read.
    With ``as_bytes``, ``token_ids`` is a binary value of little-endian int32s instead of an array.
    """
    shards = read_manifest(spark, folder)
    if between:
        shards = shards.where(
            (F.col("last_id") >= between[0]) & (F.col("first_id") <= between[1])
        )
    partitioned_shards = shards.repartitionByRange(
        max(1, shards.count()), "task", "number"
    )
    read_partition = partial(
        _read_shards,
        HadoopFileSystem(spark, folder).qualified(f"{folder}/shards"),
        between,
        as_bytes,
    )
    token_ids_type = "BINARY" if as_bytes else "ARRAY<INT>"
    return partitioned_shards.select("file", "start").mapInArrow(
        read_partition,
        f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids {token_ids_type}",
    )


def _read_shards(
    folder: str,
    between: tuple[int, int] | None,
    as_bytes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with ShardReader(f"{folder}/{entry['file']}") as reader:
            doc_ids = reader.doc_ids()
            doc_range = reader.places(*between) if between else range(len(doc_ids))
            batch_ids = (
                reader.doc_starts[doc_range.start : doc_range.stop] // _TOKENS_PER_BATCH
            )
            batch_starts = doc_range.start + np.flatnonzero(
                np.diff(batch_ids, prepend=-1)
            )
            for start, end in pairwise([*batch_starts, doc_range.stop]):
                doc_starts = reader.doc_starts[start : end + 1]
                offsets, ids = doc_starts - doc_starts[0], reader.tokens(
                    doc_starts[0], doc_starts[-1]
                )
                columns = {
                    "doc_id": doc_ids[start:end],
                    "start": entry["start"] + doc_starts[:-1],
                    "n_tokens": np.diff(doc_starts),
                    "token_ids": (
                        _as_bytes(offsets, ids)
                        if as_bytes
                        else to_list_array(offsets, ids)
                    ),
                }
                yield pa.record_batch(columns)


def _as_bytes(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    return from_utf8_buffers(ids.astype("<i4", copy=False), 4 * offsets).cast(
        pa.binary()
    )
