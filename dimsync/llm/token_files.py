"""Write a corpus as compressed binary files of token ids, and read it back.

A corpus is a folder with ``shards`` and a Parquet ``manifest``. Shard layout (little-endian):

    concatenated token ids of all documents, block-encoded by :mod:`dimsync.llm.frame_blocks`
    int64[n_blocks + 1]       block index: the byte offset of each block
    int64[n_docs]             document ids
    int64[n_docs + 1]         the token offset of each document
    int64, int64, 8 bytes     trailer: block count, document count and magic bytes ``PFORIDS1``

Each task attempt writes to unique file names, and Spark commits the manifest from successful
attempts only. Orphaned files from a lost executor are therefore never read.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, spark_partition_id

from dimsync.llm.batches import (
    list_array,
    sizes_to_offsets,
    sanitize_text,
    broadcast_with_code,
    slice_by_size,
    iter_text_slices,
)
from dimsync.llm.frame_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from dimsync.llm.tokenizing import TextEncoder
from dimsync.plans.staging import materialize
from dimsync.sinks.files import Folder

_SHARD_SCHEMA = (
    "file STRING, part LONG, first_doc_id LONG, last_doc_id LONG, "
    "n_docs LONG, n_tokens LONG, n_bytes LONG"
)
_TRAILER_FORMAT = "<qq8s"
_MAGIC = b"PFORIDS1"
# A multiple of the block size, small enough to encode or decode within the CPU cache.
_TOKENS_PER_STEP = 1024 * BLOCK_SIZE

# A chunk of tokenized documents: (document ids, token counts, concatenated token ids).
_Run = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    percentile: float = 90,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize the documents, write them in ``doc_id`` order and return the manifest.

    ``folder`` is a path or URI accessible to Spark and Arrow on every executor; it must not already
    contain a corpus. Each task streams a range of ids into shards of about ``shard_tokens`` tokens.
    Texts are shuffled only if they are not already range-partitioned by id. A document is never
    split across shards, regardless of its length.

    ``eos_token_id`` is appended to every document, so a null or empty text is stored as that token
    alone. Rows with duplicate ids are all stored, ordered by text; rows with a null id are dropped.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark, folder = docs.sparkSession, _to_absolute_uri(folder)
    if Folder(spark, folder).exists("manifest"):
        raise FileExistsError(f"a corpus already exists in {folder}")
    encoder = broadcast_with_code(spark, TextEncoder(tokenizer_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                token_ids = encoder.value.encode(batch["text"][row_slice])
                token_counts = token_ids.value_lengths().to_numpy()
                tokens = np.insert(
                    token_ids.flatten().to_numpy(),
                    np.cumsum(token_counts),
                    eos_token_id,
                )
                yield batch["doc_id"][
                    row_slice
                ].to_numpy().copy(), token_counts + 1, tokens

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encode_batches(batches)
        for part, first_chunk in enumerate(chunks):
            shard = _write_shard(
                folder, chain([first_chunk], chunks), percentile, shard_tokens
            )
            yield pa.RecordBatch.from_pylist(
                [{"file": shard["file"], "part": part, **shard}]
            )

    def write_shards(partitioned_df: DataFrame) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
        return materialize(sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA))

    valid_df = docs.filter(col("doc_id").isNotNull())
    texts = valid_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    shards = (
        write_shards(texts)
        if _has_disjoint_partition_ranges(texts, "doc_id", "doc_id")
        else None
    )
    # Spark may partition an id-only scan differently from full rows, so validate the output too.
    if shards is None or not _has_disjoint_partition_ranges(
        shards, "first_doc_id", "last_doc_id"
    ):
        shards = write_shards(texts.repartitionByRange("doc_id"))
    # This unpartitioned window only processes one row per shard, not per document.
    preceding_window = Window.orderBy("first_doc_id", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its file, id range, sizes and starting token offset."""
    reader = spark.read.schema(f"{_SHARD_SCHEMA}, start LONG")
    return reader.parquet(f"{_to_absolute_uri(folder)}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    between: tuple[int, int] = (-(1 << 63), (1 << 63) - 1),
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``token_ids``.

    ``between`` is an inclusive ``doc_id`` range; only the blocks covering that range are read.
    With ``as_bytes``, ``token_ids`` is a single binary value of little-endian 32-bit integers.
    """
    shards = read_manifest(spark, folder).filter(
        (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
    )
    read_shard = partial(
        _read_shard, _to_absolute_uri(folder), between=between, as_bytes=as_bytes
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(**shard)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    token_ids_type = "BINARY" if as_bytes else "ARRAY<INT>"
    schema = f"doc_id LONG, start LONG, n_tokens LONG, token_ids {token_ids_type}"
    return (
        shards.select("file", "start")
        .repartition(n_partitions)
        .mapInArrow(read_partition, schema)
    )


def _has_disjoint_partition_ranges(df: DataFrame, min_col: str, max_col: str) -> bool:
    """Check that partition id ranges do not overlap. The window processes one row per partition."""
    bounds = F.min(min_col).alias("low"), F.max(max_col).alias("high")
    by_partition = df.select(
        spark_partition_id().alias("task"), *{min_col, max_col}
    ).groupBy("task")
    overlaps = col("low") <= lag("high").over(Window.orderBy("low"))
    return (
        by_partition.agg(*bounds)
        .select(overlaps.alias("interleaved"))
        .filter("interleaved")
        .isEmpty()
    )


def _write_shard(
    folder: str, chunks: Iterator[_Run], percentile: float, max_tokens: int
) -> dict:
    """Write chunks until the shard is full or the input is exhausted, and return its metadata."""
    filesystem, root = _resolve_filesystem(folder)
    file_name = f"shards/{uuid.uuid4().hex}.pfor"
    filesystem.create_dir(f"{root}/shards")
    doc_ids, token_counts, block_sizes = [], [], []
    n_tokens, buffer = 0, np.zeros(0, np.int32)
    with filesystem.open_output_stream(f"{root}/{file_name}") as out:

        def flush(tokens: np.ndarray) -> None:
            for offset in range(0, len(tokens), _TOKENS_PER_STEP):
                data, sizes = encode_blocks(
                    tokens[offset : offset + _TOKENS_PER_STEP], percentile
                )
                out.write(data)
                block_sizes.append(sizes)

        for chunk_doc_ids, chunk_token_counts, tokens in chunks:
            doc_ids.append(chunk_doc_ids)
            token_counts.append(chunk_token_counts)
            n_tokens += len(tokens)
            buffer = np.concatenate([buffer, tokens])
            full_blocks, buffer = np.split(
                buffer, [len(buffer) // BLOCK_SIZE * BLOCK_SIZE]
            )
            flush(full_blocks)
            if n_tokens >= max_tokens:
                break
        flush(buffer)

        all_doc_ids = np.concatenate(doc_ids)
        block_offsets = sizes_to_offsets(np.concatenate(block_sizes))
        for index in (
            block_offsets,
            all_doc_ids,
            sizes_to_offsets(np.concatenate(token_counts)),
        ):
            out.write(index.astype("<i8").tobytes())
        out.write(
            struct.pack(
                _TRAILER_FORMAT, len(block_offsets) - 1, len(all_doc_ids), _MAGIC
            )
        )
        n_bytes = out.tell()
    return {
        "file": file_name,
        "first_doc_id": int(all_doc_ids[0]),
        "last_doc_id": int(all_doc_ids[-1]),
        "n_docs": len(all_doc_ids),
        "n_tokens": n_tokens,
        "n_bytes": n_bytes,
    }


def _read_shard(
    folder: str, file: str, start: int, between: tuple[int, int], as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{root}/{file}") as source:
        block_offsets, doc_ids, doc_offsets = _read_indexes(source, file)
        first = doc_ids.searchsorted(between[0])
        last = doc_ids.searchsorted(between[1], "right")
        doc_ids, doc_offsets = doc_ids[first:last], doc_offsets[first : last + 1]
        for row_slice in slice_by_size(np.diff(doc_offsets), _TOKENS_PER_STEP):
            bounds = doc_offsets[row_slice.start : row_slice.stop + 1]
            tokens = _read_tokens(source, block_offsets, bounds[0], bounds[-1])
            offsets = bounds - bounds[0]
            if as_bytes:
                buffers = [
                    None,
                    pa.py_buffer((4 * offsets).astype(np.int32)),
                    pa.py_buffer(tokens),
                ]
                token_ids = pa.Array.from_buffers(
                    pa.binary(), len(offsets) - 1, buffers
                )
            else:
                token_ids = list_array(offsets, tokens.astype(np.int32))
            columns = [
                doc_ids[row_slice],
                start + bounds[:-1],
                np.diff(bounds),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])


def _read_indexes(source: pa.NativeFile, file_name: str) -> list[np.ndarray]:
    trailer_offset = max(source.size() - struct.calcsize(_TRAILER_FORMAT), 0)
    trailer = source.read_at(source.size() - trailer_offset, trailer_offset)
    if not trailer.endswith(_MAGIC):
        raise ValueError(f"{file_name} is not a whole token file")
    n_blocks, n_docs, _ = struct.unpack(_TRAILER_FORMAT, trailer)
    index_size = 8 * (n_blocks + 2 * n_docs + 2)
    indexes = np.frombuffer(
        source.read_at(index_size, trailer_offset - index_size), "<i8"
    )
    return np.split(indexes, [n_blocks + 1, n_blocks + 1 + n_docs])


def _read_tokens(
    source: pa.NativeFile, block_offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Read the shard's tokens in ``[start, end)``, fetching only the blocks that contain them."""
    bounds = block_offsets[start // BLOCK_SIZE : (end - 1) // BLOCK_SIZE + 2]
    data = np.frombuffer(source.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8)
    tokens = decode_blocks(data, bounds[:-1] - bounds[0])
    return tokens[start % BLOCK_SIZE :][: end - start].astype("<u4", copy=False)


def _to_absolute_uri(folder: str) -> str:
    """Return an absolute URI. A path without a scheme is assumed to be mounted on every node."""
    return folder if urlparse(folder).scheme else f"file://{Path(folder).absolute()}"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path. Arrow needs escaped URIs and ``s3`` for Hadoop's ``s3a``."""
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe="/:@"))
