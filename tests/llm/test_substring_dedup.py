"""Tests for substring deduplication."""

from __future__ import annotations

from random import Random

import pytest

from shelfcast.llm.substring_dedup import doubling_lengths, remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, select_columns, generate_text
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.faults import losing_executors

PASSAGE = generate_text(50, 20).split()
ROWS = [
    *corpora.make_edge_case_documents(),
    (1, " ".join(PASSAGE)),
    (2, " ".join(["nineteen", *PASSAGE[1:]])),
    (3, "Before.\n\n" + "\t".join(PASSAGE) + "  After.\n"),
    (4, " ".join(PASSAGE[:10])),
    (5, " ".join(PASSAGE[10:] + PASSAGE[:10])),
    (6, " ".join(PASSAGE).upper()),
    (7, "echo " * 70),
    *(
        (
            k,
            f"{generate_text(k, k % 30)} {generate_text(k % 3, 55)} {generate_text(-k, k % 4)}",
        )
        for k in range(10, 90)
    ),
    *((k, " ".join(Random(k).choices("ab", [5, 1], k=150))) for k in range(100, 130)),
]


def remove_repeated_substrings(rows, window_size):
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0], row[1])):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        result.append((doc_id, len(words), len(removed), remaining_words))
    return result


def summary(rows):
    columns = select_columns(rows, "doc_id", "n_words", "n_removed", "text")
    return [(*counts, (text or "").encode().split()) for *counts, text in columns]


def test_lengths_double_up_to_window_size():
    assert list(map(doubling_lengths, (20, 51, 8))) == [
        [5, 10, 20],
        [7, 13, 26, 51],
        [8],
    ]


def test_shuffles_text_once_and_tolerates_executor_loss(spark, tmp_path):
    create_documents_df(spark, ROWS).write.parquet(str(tmp_path / "documents"))
    deduped_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "documents"))
    )

    with losing_executors(spark, times=2, pause=1.0):
        rows = deduped_df.toArrow().to_pylist()

    assert_same_rows(summary(rows), remove_repeated_substrings(ROWS, 20))
    assert get_physical_plan(deduped_df).count(") ReusedExchange") == 3
