"""Storage for a corpus as one stream of token ids, in compressed bit or byte planes.

The stream contains the documents in ascending ``doc_id`` order, each followed by an end-of-document
id. It is split into chunks of whole documents, and each chunk into blocks of a fixed number of ids.
Each block is transposed into planes, which hold the same byte or bit of every id. High-order planes
have much lower entropy than low-order ones, so each plane is compressed as a separate zstandard
frame, with a checksum.

A store is a folder with two Parquet tables. Because Spark commits the files, a store works on any
file system and retried tasks leave no orphan files.

``chunks``
    One row per chunk: its ``frames``, ordered by block and then from the lowest plane up; the
    decoding parameters ``planes``, ``id_bytes`` and ``block_ids``; and its ``doc_ids`` with their
    ``lengths``.
``index``
    One row per chunk: its first and last document id, its ``start`` offset in the stream, ``n_ids``
    and the ``file`` that contains it. It is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from newsloom.llm.corpus import (
    broadcast,
    freeing_shuffles,
    select_texts_with_id,
    deduplicate_by_id,
    slice_batches,
)
from newsloom.llm.ragged import list_lengths, lengths_to_offsets, to_binary_array
from newsloom.llm.tokenizing import TextEncoder
from newsloom.operators.skew import broadcast_if_small

# A shard is the output of one task, identified by its first doc_id.
_CHUNK_SCHEMA = (
    "shard long, start_in_shard long, first_doc_id long, last_doc_id long, n_ids long, "
    "planes string, id_bytes long, block_ids long, "
    "doc_ids array<long>, lengths array<long>, frames array<binary>"
)
_CHUNK_WRITE_OPTIONS = {"compression": "none", "parquet.block.size": str(32 << 20)}
_ENCODE_BATCH_BYTES = 6 << 20


@dataclass(frozen=True)
class PlaneFormat:
    """Codec between token ids and compressed frames. ``planes`` is ``byte`` or ``bit``."""

    planes: str = "byte"
    block_ids: int = 32_768
    level: int = 1

    def __post_init__(self) -> None:
        if self.planes not in ("byte", "bit") or self.block_ids < 1:
            raise ValueError("planes must be 'byte' or 'bit', and block_ids positive")

    def compress(self, ids: np.ndarray, id_bytes: int) -> list[bytes]:
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        byte_matrix = ids.astype(f"<u{id_bytes}").view(np.uint8).reshape(-1, id_bytes)
        frames = []
        for start in range(0, len(ids), self.block_ids):
            planes = byte_matrix[start : start + self.block_ids].T
            if self.planes == "bit":
                planes = np.packbits(
                    np.unpackbits(planes, axis=0, bitorder="little"), axis=1
                )
            frames += map(compressor.compress, np.ascontiguousarray(planes))
        return frames

    def expand(self, frames: list[bytes], id_bytes: int, n_ids: int) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        frames_per_block = id_bytes * (8 if self.planes == "bit" else 1)
        byte_matrix = np.zeros((n_ids, 4), np.uint8)
        for block_index, start in enumerate(range(0, n_ids, self.block_ids)):
            block = byte_matrix[start : start + self.block_ids]
            block_frames = frames[
                block_index * frames_per_block : (block_index + 1) * frames_per_block
            ]
            planes = np.stack(
                [np.frombuffer(decompress(frame), np.uint8) for frame in block_frames]
            )
            if self.planes == "bit":
                bits = np.unpackbits(planes, axis=1, count=len(block))
                planes = np.packbits(bits, axis=0, bitorder="little")
            for byte_index, plane in enumerate(planes):
                block[:, byte_index] = plane
        return byte_matrix.view("<u4").ravel()


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    plane_format: PlaneFormat = PlaneFormat(),
    chunk_ids: int = 131_072,
) -> None:
    """Tokenize ``text`` and write a new store with about ``chunk_ids`` token ids per chunk.

    The texts are shuffled once, to range-partition them by ``doc_id``. A null or empty text is
    stored as just ``end_id``, and a very long text produces an oversized chunk. For duplicate
    ``doc_id`` values, the greatest text is stored; rows with a null id cannot be ordered and are
    dropped. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast(spark, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            pa.record_batch(
                {
                    "doc_id": texts["doc_id"],
                    "ids": broadcast_encoder.value.encode(texts["text"]),
                }
            )
            for texts in slice_batches(batches, size=_ENCODE_BATCH_BYTES)
        )
        shard_id, offset = None, 0
        for documents in slice_batches(encoded, "ids", chunk_ids):
            chunk = _encode_chunk(documents, end_id, plane_format)
            shard_id = chunk["first_doc_id"] if shard_id is None else shard_id
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "start_in_shard": offset} | chunk]
            )
            offset += chunk["n_ids"]

    texts = deduplicate_by_id(select_texts_with_id(docs))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with freeing_shuffles(spark):
        chunks = sorted_texts.mapInArrow(encode_partition, _CHUNK_SCHEMA)
        chunks.write.options(**_CHUNK_WRITE_OPTIONS).parquet(f"{folder}/chunks")
    _index(_read_chunks(spark, folder)).write.parquet(f"{folder}/index")


def read_token_store(
    spark: SparkSession, folder: str, token_range: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers and include the end-of-document id. If
    ``token_range`` is given, only the documents that overlap that range of the stream are returned,
    and only their chunks are read.
    """
    chunks = _read_chunks(spark, folder)
    index = spark.read.parquet(f"{folder}/index")
    shard_offsets = index.groupBy("shard").agg(F.min("start").alias("shard_start"))

    def filter_overlapping(df: DataFrame, length_col: str) -> DataFrame:
        end = least(col("start") + col(length_col), lit(token_range.stop))
        return df.filter(greatest("start", lit(token_range.start)) < end)

    if token_range is not None:
        chunk_bounds = filter_overlapping(index, "n_ids").agg(
            F.min("first_doc_id"), F.max("first_doc_id")
        )
        chunks = chunks.filter(col("first_doc_id").between(*chunk_bounds.first()))
    documents = chunks.join(broadcast_if_small(shard_offsets), "shard").mapInArrow(
        _decode_chunks, "doc_id long, start long, n_tokens long, ids binary"
    )
    return (
        documents if token_range is None else filter_overlapping(documents, "n_tokens")
    )


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{folder}/chunks")


def _encode_chunk(
    documents: pa.RecordBatch, end_id: int, plane_format: PlaneFormat
) -> dict:
    doc_ids = documents["doc_id"].to_numpy()
    lengths = list_lengths(documents["ids"])
    ids = documents["ids"].flatten().to_numpy().view(np.uint32)
    ids = np.insert(ids, np.cumsum(lengths), end_id)
    id_bytes = np.min_scalar_type(ids.max()).itemsize
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_ids": len(ids),
        "planes": plane_format.planes,
        "id_bytes": id_bytes,
        "block_ids": plane_format.block_ids,
        "doc_ids": doc_ids,
        "lengths": lengths + 1,
        "frames": plane_format.compress(ids, id_bytes),
    }


def _index(chunks: DataFrame) -> DataFrame:
    """Build the chunk index. The running total scans one row per shard, not one per chunk."""
    shard_totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    shard_start = F.sum("total").over(Window.orderBy("shard")) - col("total")
    shard_offsets = shard_totals.select("shard", shard_start.alias("shard_start"))
    chunks_with_offsets = chunks.withColumn("file", col("_metadata.file_name")).join(
        shard_offsets, "shard"
    )
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    return chunks_with_offsets.select(
        "first_doc_id", "last_doc_id", start, "n_ids", "shard", "file"
    )


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            (chunk,) = batch.slice(row, 1).to_pylist()
            plane_format = PlaneFormat(chunk["planes"], chunk["block_ids"])
            ids = plane_format.expand(
                chunk["frames"], chunk["id_bytes"], chunk["n_ids"]
            )
            lengths = np.array(chunk["lengths"])
            starts = (
                chunk["shard_start"]
                + chunk["start_in_shard"]
                + lengths_to_offsets(lengths)[:-1]
            )
            yield pa.record_batch(
                [chunk["doc_ids"], starts, lengths, to_binary_array(ids, lengths)],
                ["doc_id", "start", "n_tokens", "ids"],
            )
