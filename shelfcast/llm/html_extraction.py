"""Extract the main text of web pages as the maximum-scoring span of words and tags.

Words get positive scores and tags negative ones, using weights learned from labelled pages. A linear
scan finds the span with the highest total. See Pasternack and Roth, "Extracting Article Text from
the Web with Maximum Subsequence Segmentation" (2009).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.html_tokens import (
    CONTENT_END,
    CONTENT_START,
    BOILERPLATE_ZONES,
    Token,
    tokenize_page,
)
from shelfcast.llm.texts import evaluate_once, map_text_blocks, text_bytes

# Maps each (token kind, page zone) feature to its weight.
Weights = Mapping[tuple[str, str], float]

# Most words on a typical page are content, so features are scored against this baseline ratio.
_NEUTRAL_SHARE = 0.75
_MIN_WEIGHT = 0.002


def label_by_article(pages: DataFrame) -> DataFrame:
    """Select pages with exactly one `article` element and label its inner HTML as content."""
    open_tag_pattern = r"(?i)<article(?:\s[^<>]*+)?>"
    single_article_pages = pages.select("html").filter(
        F.regexp_count("html", F.lit(open_tag_pattern)) == 1
    )
    with_start_marker = F.regexp_replace("html", open_tag_pattern, f"$0{CONTENT_START}")
    labelled_html = F.regexp_replace(
        with_start_marker, "(?i)</article>", f"{CONTENT_END}$0"
    )
    return single_article_pages.select(labelled_html.alias("html"))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for page in batch["html"]:
            tokens = tokenize_page(page.as_py().decode(errors="replace"))
            for kind, zone, size, _, is_content in tokens:
                counts[kind, zone, is_content] += size
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, names=["kind", "zone", "is_content", "n"])


def _feature_weight(kind: str, zone: str, content_ratio: float) -> float:
    if kind != "word":
        return min(content_ratio - _NEUTRAL_SHARE, -_MIN_WEIGHT)
    return (
        0.0
        if zone in BOILERPLATE_ZONES
        else max(content_ratio - _NEUTRAL_SHARE, _MIN_WEIGHT)
    )


def fit_token_weights(labelled_pages: DataFrame) -> Weights:
    """Fit each feature's weight from its content ratio across all labelled pages, without sampling.

    Content in the `html` column must be delimited by `CONTENT_START` and `CONTENT_END` comments.
    """
    pages = labelled_pages.select(text_bytes("html").alias("html"))
    schema = "kind string, zone string, is_content boolean, n long"
    counts = pages.mapInArrow(_count_features, schema)
    content_ratio = F.sum(F.col("n") * F.col("is_content").cast("int")) / F.sum("n")
    ratios = counts.filter("n > 0").groupBy("kind", "zone").agg(content_ratio).collect()
    return {
        (kind, zone): _feature_weight(kind, zone, ratio) for kind, zone, ratio in ratios
    }


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum subarray as a slice, which is empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span = slice(start, end)
            best_sum = running_sum
    return best_span


def _score(token: Token, weights: Weights) -> float:
    weight = weights.get((token.kind, token.zone))
    return token.size * (
        _feature_weight(token.kind, token.zone, 1.0) if weight is None else weight
    )


def _extract_page_text(page: bytes, weights: Weights) -> str:
    tokens = tokenize_page(page.decode(errors="replace"))
    content_tokens = tokens[
        find_max_subarray(_score(token, weights) for token in tokens)
    ]
    blocks = (
        "".join(
            token.text for token in group if token.zone not in BOILERPLATE_ZONES
        ).split()
        for is_boundary, group in groupby(
            content_tokens, lambda token: token.ends_block
        )
        if not is_boundary
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add `text`, the highest-scoring span of `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace within blocks is collapsed, and blocks are separated
    by a blank line. Boilerplate within the span, such as ads and forms, is removed. Features missing
    from `weights` are scored as if seen only in content. No shuffle is required.

    Null or empty pages and pages with no words produce an empty string. Long or malformed pages are
    parsed in full, and duplicate rows produce identical text. Other columns pass through unchanged,
    including nulls, and empty input produces an empty result.
    """
    text = map_text_blocks(
        lambda block: [_extract_page_text(page, weights) for page in block],
        "string",
        "html",
    )
    return pages.withColumn("text", evaluate_once(text)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
