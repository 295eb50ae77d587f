"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shelfcast.sources.scratch import create_literal_table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "record row copy shard rest salt root key value count further given a.b".split()
)
_SYLLABLES = "ka lo mi nu pe ra si tü ve zo an él".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text from random syllables and punctuation."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, blank, tiny, huge and duplicate texts, with null, duplicate and extreme IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, "two\u00a0words\u2003ÄÖ \U0001f95b\x00 İ"),
        (905, generate_text(905, 60_000)),
        (906, "x" * 5_000),
        *[(907, generate_text(907, 40))] * 2,
        (908, generate_text(1908, 30)),
        (908, generate_text(2908, 30)),
        (None, generate_text(907, 40) + " and more"),
        (-(2**63), "\n" + generate_text(909, 25).replace(" ", " \t ") + "\n"),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` rows, coalesced to three partitions."""
    return create_literal_table(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns that may collide with an operator's columns, each set to its own name."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def has_clashing_columns(row: Mapping) -> bool:
    """Return whether all columns in `CONFLICTING_COLUMN_NAMES` kept their original values."""
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def select_columns(rows: Sequence[Mapping], *names: str) -> list[tuple]:
    """Return the named columns of each row as a tuple."""
    return [tuple(row[name] for name in names) for row in rows]


def find_connected_components(nodes: Sequence, is_linked: Callable) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    roots = {}
    for start in sorted(nodes):
        stack = [] if start in roots else [start]
        while stack:
            node = stack.pop()
            roots[node] = start
            neighbors = [
                other
                for other in nodes
                if other not in roots and is_linked(node, other)
            ]
            roots.update(dict.fromkeys(neighbors, start))
            stack += neighbors
    return roots
