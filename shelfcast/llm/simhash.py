"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import with_component_roots
from shelfcast.llm.groups import compute_salt, with_group_minimum
from shelfcast.llm.hamming_trie import BITS, hamming_links
from shelfcast.llm.texts import map_text_blocks, unique_column_name
from shelfcast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text`: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle; a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_text_blocks(
        lambda texts: [_compute_fingerprint(text, shingle_words) for text in texts],
        "long",
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add each fingerprint's connected component `root`. The input is already deduplicated."""
    fingerprints = materialize(fingerprints, "distinct-fingerprints")
    return with_component_roots(
        fingerprints, "fingerprint", hamming_links(fingerprints, max_distance)
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (signed 64-bit) and `component_id` for each input row.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is
    the smallest id in the connected component. Null and blank texts are matched like any others,
    and long texts are not truncated. Duplicate rows and rows that share an id are grouped by text.
    A row with a null id gets its component's id, which is null if no member has one. Other
    columns are ignored, and empty input returns an empty result.
    """
    fingerprinted = documents.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprinted = materialize(fingerprinted, "fingerprints").withColumn(
        "salt", compute_salt("doc_id")
    )
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.collect_set("salt").alias("salts")
    )
    components = with_group_minimum(
        _cluster_fingerprints(distinct_fingerprints, max_distance),
        "root",
        "first_id",
        "component_id",
    )
    salted_components = components.select(
        "fingerprint", "component_id", F.explode("salts").alias("salt")
    )
    joined = fingerprinted.join(salted_components, ["fingerprint", "salt"])
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    fingerprinted = documents.select(row_key, fingerprint(shingle_words)).toDF(
        "row", "fingerprint"
    )
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min("row").alias("row")
    )
    representatives = (
        _cluster_fingerprints(distinct_fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("row").alias("row"))
    )

    # Use one string key for both the window and the join, so the documents are shuffled only once.
    key_col = unique_column_name(documents, "key")
    row_number_col = unique_column_name(documents, "copy")
    numbered = documents.withColumn(key_col, row_key.cast("string")).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    representative_keys = representatives.select(
        F.col("row").cast("string").alias(key_col)
    )
    return (
        numbered.filter(F.col(row_number_col) == 1)
        .join(representative_keys, key_col, "semi")
        .drop(key_col, row_number_col)
    )
