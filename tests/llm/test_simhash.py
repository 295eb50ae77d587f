"""Tests for SimHash deduplication, the Hamming trie join and connected components."""

from __future__ import annotations

import re
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import components, groups, hamming_trie
from shelfcast.llm.components import connected_components
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.sources.scratch import create_literal_table
from tests.llm import corpora
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    find_connected_components,
)
from tests.support.compare import assert_same_rows, get_physical_plan

ROWS = [
    *corpora.make_edge_case_documents(),
    *((k, generate_text(k % 5, 400) + f" variant {k}" * (k % 7)) for k in range(60)),
    *(
        (k, generate_text(1, 400).upper() if k % 2 else generate_text(99, 50))
        for k in range(100, 160)
    ),
]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[k : k + 3] for k in range(max(1, len(words) - 2))] if words else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority = ["01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)]
    return to_signed_int64(int("".join(majority) or "0", 2))


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in ROWS]
    roots = find_connected_components(
        {fp for _, fp in fingerprints}, lambda a, b: hamming_distance(a, b) <= 3
    )
    assert len(set(roots.values())) < len(roots)

    def get_min_doc_id(fp):
        ids = (
            doc_id
            for doc_id, doc_fp in fingerprints
            if roots[doc_fp] == roots[fp] and doc_id is not None
        )
        return min(ids, default=None)

    return [(doc_id, fp, get_min_doc_id(fp), roots[fp]) for doc_id, fp in fingerprints]


def test_drop_near_duplicates_shuffles_text_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(
        drop_near_duplicates(create_documents_df(spark, ROWS[-9:]))
    )
    assert len(re.findall(r"\) Exchange\nInput .*text#", plan)) == 1


@pytest.mark.parametrize(("budget", "task_leaves"), [(0, 1000), (5, 1000), (3, 120)])
def test_trie_join_preserves_connectivity_even_when_nodes_exceed_task_size(
    spark, budget, task_leaves
):
    rng, fingerprints = Random(budget), {0, -1}
    for _ in range(120):
        fp = 0xBEEF << 48 | rng.getrandbits(48)
        for _ in range(4):
            fingerprints.add(to_signed_int64(fp))
            for block in rng.choice([(0, 1, 2), (0, 1, 2, 2), (0, 0, 1, 1, 2)]):
                fp ^= 1 << 16 * block + rng.randrange(16)
    df = create_literal_table(spark, [(fp,) for fp in fingerprints], "fingerprint long")

    edges = set(
        map(frozenset, hamming_trie.hamming_links(df, budget, task_leaves).collect())
    )

    roots = find_connected_components(
        fingerprints, lambda a, b: frozenset((a, b)) in edges
    )
    assert roots == find_connected_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= budget
    )


def test_connected_components_merges_long_chains_and_large_stars_across_tasks(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(groups, "RUN_ROWS", 50)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    chain = Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 999) for leaf in range(100, 400)),
        (-5, -5),
    ]
    Random(2).shuffle(edges)

    roots_df = connected_components(
        create_literal_table(spark, edges, "left long, right long")
    )

    sizes_df = roots_df.groupBy("root").agg(F.count("*"), F.count_distinct("node"))
    assert_same_rows(sizes_df, [(0, 59, 59), (100, 300, 300)])
