"""Read and write a tokenized corpus as compact binary shards that can be streamed and decoded quickly.

Tokens are ranked by their frequency across the corpus, and the ranks are encoded with Stream VByte, so the
256 most frequent tokens take one byte. The output folder contains the shards and a Parquet `manifest`, which is
written last: `file`, `start` (the token count of all preceding shards) and `n_tokens`. All integers are little-endian.

    shard   magic, u32 vocabulary size, u32 token id of each rank, blocks
    block   u32 document count, u64 body size, u32 CRC-32 of the body, body
    body    i64 document ids, u8 null flags for those ids, u32 token counts, control bytes, data bytes
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeflux import storage
from lakeflux.llm.arrays import lengths_to_bounds, slice_by_weight
from lakeflux.llm.batches import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    to_struct_lists,
)
from lakeflux.llm.documents import doc_id, sanitized_text
from lakeflux.llm.stream_vbyte import control_size, decode, encode
from lakeflux.llm.tokenizer import BATCH_BYTES, TextEncoder, broadcast_encoder
from lakeflux.task_files import create_file, open_file
from lakeflux.workspace import Workspace

MAGIC = b"LFXTOK01"

_SHARD_HEADER = "<8sI"
_BLOCK_HEADER = "<IQI"
_BLOCK_TOKENS = 1 << 18
_BLOCK_SCHEMA = (
    "part int, block int, doc_ids array<bigint>, lengths array<bigint>, id_bytes int, ids binary,"
    " frequencies array<struct<token: bigint, occurrences: bigint>>"
)
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint"


def _encode_blocks(
    worker_encoder: Callable[[], TextEncoder], end_id: int, docs: Batches
) -> Batches:
    """Tokenize a sorted partition of documents into numbered blocks of raw token ids and token frequencies."""
    block_index = 0
    for batch in split_batches_by_bytes(docs, "text", BATCH_BYTES):
        ids, bounds = worker_encoder().encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        lengths = np.diff(bounds) + 1
        bounds = lengths_to_bounds(lengths)
        for row_slice in slice_by_weight(lengths, _BLOCK_TOKENS):
            block = ids[bounds[row_slice.start] : bounds[row_slice.stop]]
            tokens, occurrences = (
                values.cast(pa.int64())
                for values in pa.array(block).value_counts().flatten()
            )
            id_bytes = 2 if block.max() <= 0xFFFF else 4
            list_offsets = [0, row_slice.stop - row_slice.start]
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "block": pa.array([block_index], pa.int32()),
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, batch["doc_id"][row_slice]
                    ),
                    "lengths": pa.ListArray.from_arrays(
                        list_offsets, lengths[row_slice]
                    ),
                    "id_bytes": pa.array([id_bytes], pa.int32()),
                    "ids": pa.array([block.astype(f"<u{id_bytes}").tobytes()]),
                    "frequencies": to_struct_lists(
                        np.array([0, len(tokens)]),
                        token=tokens,
                        occurrences=occurrences,
                    ),
                }
            )
            block_index += 1


def _tokens_by_frequency(blocks: DataFrame) -> np.ndarray:
    """Return the distinct tokens by descending frequency, then by id. The result is bounded by the vocabulary size."""
    token_counts = (
        blocks.select(F.inline("frequencies"))
        .groupBy("token")
        .agg(F.sum("occurrences"))
        .toArrow()
    )
    tokens, occurrences = (values.to_numpy() for values in token_counts.columns)
    return tokens[np.lexsort((tokens, -occurrences))].astype("<u4")


def _assign_shards(
    blocks: Batches, shard_tokens: int
) -> Iterator[tuple[str, pa.StructScalar]]:
    """Yield (shard name, block) pairs. A shard contains only consecutive blocks and is named after its first one."""
    shard_name = ""
    expected_key = None
    remaining_tokens = 0
    for batch in blocks:
        for block in batch.to_struct_array():
            partition_id = block["part"].as_py()
            block_index = block["block"].as_py()
            if (partition_id, block_index) != expected_key or remaining_tokens <= 0:
                shard_name = f"{partition_id:08d}-{block_index:08d}.tokens"
                remaining_tokens = shard_tokens
            expected_key = (partition_id, block_index + 1)
            remaining_tokens -= block["lengths"].values.sum().as_py()
            yield shard_name, block


def _pack_block(block: pa.StructScalar, token_to_rank: np.ndarray) -> bytes:
    doc_ids = block["doc_ids"].values
    ids = np.frombuffer(block["ids"].as_buffer(), f"<u{block['id_bytes'].as_py()}")
    body = b"".join(
        [
            doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
            block["lengths"].values.to_numpy().astype("<u4").tobytes(),
            *encode(token_to_rank.take(ids)),
        ]
    )
    return struct.pack(_BLOCK_HEADER, len(doc_ids), len(body), zlib.crc32(body)) + body


def _write_shards(
    folder: str, ranking: Broadcast, shard_tokens: int, blocks: Batches
) -> Batches:
    tokens = ranking.value
    token_to_rank = np.zeros(int(tokens.max(initial=0)) + 1, np.uint32)
    token_to_rank[tokens] = np.arange(len(tokens))
    for shard_name, shard_blocks in groupby(
        _assign_shards(blocks, shard_tokens), key=lambda pair: pair[0]
    ):
        n_tokens = 0
        with create_file(f"{folder}/{shard_name}") as shard:
            shard.write(
                struct.pack(_SHARD_HEADER, MAGIC, len(tokens)) + tokens.tobytes()
            )
            for _, block in shard_blocks:
                shard.write(_pack_block(block, token_to_rank))
                n_tokens += block["lengths"].values.sum().as_py()
        yield pa.record_batch({"file": [shard_name], "n_tokens": [n_tokens]})


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    workspace: Workspace,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    Texts are shuffled and tokenized once; the token ids are staged in the workspace while frequencies are computed.
    A null or empty text produces only `end_id`, and a long text gets its own block. Null document ids sort first,
    ties on `doc_id` are broken by text hash, and duplicate rows are preserved. Other columns are ignored, and
    empty input produces an empty manifest.

    Raises:
        FileExistsError: if the folder already exists.
    """
    spark = docs.sparkSession
    root = storage.create_new_folder(spark, folder)
    sorted_df = docs.select(doc_id(), sanitized_text()).orderBy(
        "doc_id", F.xxhash64("text")
    )
    encoded_df = sorted_df.mapInArrow(
        partial(_encode_blocks, broadcast_encoder(spark, tokenizer_file), end_id),
        _BLOCK_SCHEMA,
    )
    with workspace.scratch() as scratch:
        blocks_df = scratch.materialize(encoded_df, bulky=True)
        ranking = spark.sparkContext.broadcast(_tokens_by_frequency(blocks_df))
        write_partition = partial(_write_shards, root, ranking, shard_tokens)
        shards_df = blocks_df.drop("frequencies").mapInArrow(
            write_partition, "file string, n_tokens bigint"
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col(
            "n_tokens"
        )
        shards_df.select("file", start_offset.alias("start"), "n_tokens").write.parquet(
            f"{root}/manifest"
        )


def read_shard(path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Stream a shard like a training data loader, yielding each block's document ids, token ids and document bounds.

    Raises:
        ValueError: if the file is not a token shard or contains a corrupt block.
    """
    with open_file(path) as shard:
        header = shard.read(struct.calcsize(_SHARD_HEADER))
        if not header.startswith(MAGIC):
            raise ValueError(f"{path} is not a token shard.")
        tokens = np.frombuffer(
            shard.read(4 * struct.unpack(_SHARD_HEADER, header)[1]), "<u4"
        )
        while header := shard.read(struct.calcsize(_BLOCK_HEADER)):
            n_docs, body_size, checksum = struct.unpack(_BLOCK_HEADER, header)
            body = shard.read(body_size)
            if zlib.crc32(body) != checksum:
                raise ValueError(f"{path} holds a damaged block.")
            reader = pa.BufferReader(body)
            doc_ids = pa.array(
                np.frombuffer(reader.read(8 * n_docs), "<i8"),
                mask=np.frombuffer(reader.read(n_docs), bool),
            )
            bounds = lengths_to_bounds(np.frombuffer(reader.read(4 * n_docs), "<u4"))
            ranks = decode(
                reader.read(control_size(bounds[-1])), reader.read(), bounds[-1]
            )
            yield doc_ids, tokens.take(ranks), bounds


def _read_shards(folder: str, manifest: Batches) -> Batches:
    for shard in (row for batch in manifest for row in batch.to_pylist()):
        offset = shard["start"]
        for doc_ids, ids, bounds in read_shard(f"{folder}/{shard['file']}"):
            span_columns = {"start": offset + bounds[:-1], "n_tokens": np.diff(bounds)}
            yield pa.record_batch(
                {"doc_id": doc_ids, **span_columns, "ids": to_binary_array(ids, bounds)}
            )
            offset += bounds[-1]
        if offset != shard["start"] + shard["n_tokens"]:
            raise ValueError(
                f"{folder}/{shard['file']} is not as long as the manifest says."
            )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by `write_tokens`, using one task per shard.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens` and `ids` (the document's
    token ids as little-endian unsigned 32-bit integers).
    """
    root = storage.qualify(spark, folder)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        storage.escape_glob(f"{root}/manifest")
    )
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        partial(_read_shards, root),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
