"""Queries that run each operator on a full corpus table with default settings.

A corpus directory contains the Parquet tables `documents` (doc_id, text, ...), `labels` (doc_id,
quality), `benchmark` (item_id, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url,
html). Large outputs are returned as digests, so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.additive_model import AdditiveModel
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.embedding_dedup import embedding_groups
from shelfcast.llm.html_extraction import (
    extract_main_text,
    fit_token_weights,
    label_by_article,
)
from shelfcast.llm.language_model import score_documents
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.page_examples import example_pages
from shelfcast.llm.quality import fit_quality_model, score_quality
from shelfcast.llm.simhash import near_duplicate_groups
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.url_examples import example_urls
from shelfcast.llm.url_filter import UrlRule, filter_urls, fit_url_model

QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<corpus_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")


def is_held_out(n_folds: int) -> Column:
    """Flag one in `n_folds` documents as held out by id checksum. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def fit_corpus_quality_model(spark: SparkSession, corpus_dir: str) -> AdditiveModel:
    """Fit the quality model on the corpus labels, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, corpus_dir, "labels").filter(
        ~is_held_out(QUALITY_FOLDS)
    )
    return fit_quality_model(_read_texts(spark, corpus_dir), labels)


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the tokenizer in `tokenizer_dir`, by default `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return pack_documents(documents, tokenizer_path, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
        "batch",
        "token_ids",
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicate_groups(_read_texts(spark, corpus_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log probability and code length, training on 90% of the corpus."""
    texts = _read_texts(spark, corpus_dir).withColumn(
        "held_out", is_held_out(LANGUAGE_MODEL_FOLDS)
    )
    return score_documents(texts, learn_from=~F.col("held_out")).drop("text")


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the first vector in its group."""
    return embedding_groups(read_corpus_table(spark, corpus_dir, "embeddings"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        _read_texts(spark, corpus_dir), fit_corpus_quality_model(spark, corpus_dir)
    )
    held_out = is_held_out(QUALITY_FOLDS).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    contamination = find_contamination(
        _read_texts(spark, corpus_dir),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page URL by `URL_RULES`, falling back to a model fit on example URLs."""
    pages = read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url")
    classified = filter_urls(pages, fit_url_model(example_urls(spark)), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and remaining-text digest."""
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(_read_texts(spark, corpus_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk among the training sequences."""
    return build_training_sequences(_read_texts(spark, corpus_dir)).drop("token_ids")


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, training on example pages and pages with article markup."""
    pages = read_corpus_table(spark, corpus_dir, "pages").select(
        "page_id", "url", "html"
    )
    weights = fit_token_weights(label_by_article(pages).union(example_pages(spark)))
    return extract_main_text(pages, weights).drop("html")
