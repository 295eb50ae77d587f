"""Split documents into training sequences with power-of-two lengths to avoid padding.

Each document is chunked by the binary decomposition of its length. Chunks of equal length share a
bucket from which batches are drawn. No sequence spans documents, so no attention mask is needed.
See Pouransari et al., "Dataset Decomposition" (2024).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.texts import iter_text_blocks, text_bytes
from shelfcast.llm.tokenization import ID_BYTES, TextEncoder, pack_ids
from shelfcast.operators.joins import join_lookup_by_size
from shelfcast.sources.scratch import materialize

MAX_LENGTH = 2048
# Larger blocks contain more repeated words, but a block uses about ten times its size in memory.
_BLOCK_BYTES = 6 << 20
_NUMERIC_COLUMNS = ("doc_id", "doc_tokens", "start", "length", "rank")
_CHUNK_SCHEMA = (
    ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", token_ids binary"
)


def binary_chunk_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Split `n_tokens` into chunks of `max_length`, then the rest into descending powers of two."""
    n_full_chunks, remainder = divmod(n_tokens, max_length)
    tail_lengths = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return [max_length] * n_full_chunks + tail_lengths


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize each text, append `end_id`, and return one row (training sequence) per chunk.

    A chunk has `doc_id`, `doc_tokens`, `start` (its token offset), `length` and `token_ids`
    (little-endian unsigned 32-bit). `bucket` is log2 of its length. `sequence_id` is zero-based and
    contiguous, ordered by bucket with the longest first. Sequences with the same `bucket` and
    `batch` total `max_length` tokens, except in each bucket's last batch. Input file order is
    preserved within a bucket.

    A null or empty text becomes the single token `end_id`, and a long text yields as many chunks as
    needed. Every row is packed, even if its id is null or duplicated. Other columns are ignored,
    and empty input returns an empty result. `tokenizer_path` is read on the driver.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two.")
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    sanitized = documents.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
    texts = sanitized.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    chunks = texts.mapInArrow(
        lambda batches: _tokenize_and_chunk(
            batches, tokenizer_json, end_id, max_length
        ),
        _CHUNK_SCHEMA,
    )
    chunks = materialize(chunks.withColumn("task", F.spark_partition_id()), "pieces")
    return _assign_sequence_ids(chunks, max_length)


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: Broadcast,
    end_id: int,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the chunks of one partition's documents; `rank` numbers chunks of the same length."""
    encoder, length_counts = None, Counter()
    chunk_type = pa.struct(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("token_ids", pa.binary())]
    )
    for batch in batches:
        if encoder is None:
            encoder = TextEncoder(tokenizer_json.value)
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            chunks = []
            for encoded, doc_id in zip(encoder.encode(texts), doc_ids):
                token_ids = encoded + pack_ids([end_id])
                start, n_tokens = 0, len(token_ids) // ID_BYTES
                for length in binary_chunk_lengths(n_tokens, max_length):
                    chunk = token_ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    chunks.append(
                        (doc_id, n_tokens, start, length, length_counts[length], chunk)
                    )
                    length_counts[length] += 1
                    start += length
            yield pa.RecordBatch.from_struct_array(pa.array(chunks, chunk_type))


def _assign_sequence_ids(chunks: DataFrame, max_length: int) -> DataFrame:
    """Assign sequence ids from counts per partition and length, without sorting any bucket."""
    bucket_window = Window.partitionBy("length").orderBy("task")
    counts = chunks.groupBy("length", "task").count()
    preceding_count = F.sum("count").over(bucket_window) - F.col("count")
    offsets = materialize(
        counts.withColumn("first_in_bucket", preceding_count), "bucket-offsets"
    )
    buckets = offsets.groupBy("length").agg(F.sum("count"), F.count("*")).collect()

    n_offsets = sum(n_tasks for _, _, n_tasks in buckets)
    with_offsets = join_lookup_by_size(
        chunks, offsets, n_offsets, ["length", "task"], ["rank"]
    )
    index_in_bucket = F.col("first_in_bucket") + F.col("rank")
    preceding_bucket_sizes = (
        F.when(F.col("length") < length, size).otherwise(0)
        for length, size, _ in buckets
    )
    return with_offsets.select(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "token_ids",
        sum(preceding_bucket_sizes, index_in_bucket).alias("sequence_id"),
        F.bit_count(F.col("length") - 1).alias("bucket"),
        F.expr(f"(first_in_bucket + rank) * length DIV {max_length}").alias("batch"),
    )
