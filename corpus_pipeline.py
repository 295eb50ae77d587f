"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the output of the previous stage, and the corpus directory containing
the `labels` and `benchmark` tables. All stages but the last preserve the input columns, regardless
of their names. Every stage returns an empty table for empty input, processes long texts without
truncation, and passes through nulls in columns other than `doc_id` and `text`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.quality import score_quality
from shelfcast.llm.queries import (
    fit_corpus_quality_model,
    read_corpus_table,
    build_training_sequences,
)
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.texts import quoted
from shelfcast.sources.scratch import create_scratch_folder, scratch_scope, store


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to ids and texts, nesting other columns in a struct to avoid collisions."""
    other_cols = docs.drop("text").columns
    passthrough = F.col("given")
    result = transform(
        docs.select("doc_id", "text", F.struct(*map(quoted, other_cols)).alias("given"))
    )
    return result.select(
        [
            (passthrough[name] if name in other_cols else F.col("text")).alias(name)
            for name in docs.columns
        ]
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the corpus quality model.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    model = fit_corpus_quality_model(spark, sf_dir)
    return _apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Duplicate rows are reduced to one, and all null and blank texts count as one cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate passages of 20 or more words, and update `n_chars`.

    Documents that lose all their words are dropped, including later duplicates of a row with 20 or
    more words. Null and blank texts are kept.
    """
    has_remainder = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    deduped_df = _apply_preserving_columns(
        docs, lambda df: remove_repeated_passages(df).filter(has_remainder)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items.

    Null and blank texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack rows into power-of-two-length sequences; null text yields one end token."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
