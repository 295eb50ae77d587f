"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 16
MAX_BROADCAST_ROWS = 100_000


def join_salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to a much smaller `lookup`, salting the join key with a hash of `spread_by`.

    Spark broadcasts the lookup if it is small enough. Otherwise the salt spreads a hot key across
    `NUM_SALT_BUCKETS` tasks. It also forces a separate shuffle of an aggregated lookup, which
    adaptive query execution needs in order to split skewed partitions further.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(NUM_SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def join_lookup_by_size(
    df: DataFrame,
    lookup: DataFrame,
    max_lookup_rows: int,
    on: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join to a narrow lookup table of at most `max_lookup_rows` rows.

    Uses a broadcast join for small lookups and a salted sort-merge join otherwise.
    """
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(on))
    return join_salted_lookup(df, lookup.hint("merge"), on, spread_by, how="inner")
