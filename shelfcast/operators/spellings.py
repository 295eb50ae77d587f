"""Detect codes that differ only in case, padding or leading zeros and may split a series' history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CODE_COLUMNS, SERIES_KEY
from shelfcast.sources.scratch import materialize

_PADDING = r"[ \t\x{A0}]"


def folded(code_col: str) -> Column:
    """Normalize a code: trim padding, lowercase it, and strip leading zeros if it is all digits."""
    trimmed = F.regexp_replace(
        code_col, rf"\A{_PADDING}++|(?<!{_PADDING}){_PADDING}++\z", ""
    )
    return F.regexp_replace(F.lower(trimmed), r"\A(?=[0-9]++\z)0+(?!\z)", "")


def group_spelling_variants(lines: DataFrame) -> DataFrame:
    """Return codes of the same kind that share a normalized form, with volumes and a `main_code`.

    `main_code` is the variant with the most lines; ties go to the smallest code. Variants are not
    merged, since `0042` and `42` can be distinct items.
    """
    volume_aggs = F.sum("n_lines").alias("n_lines"), F.sum("net_qty").alias("net_qty")
    kinds = F.lit([name.removesuffix("_code") for name in CODE_COLUMNS])
    unpivoted_codes = F.explode(F.map_from_arrays(kinds, F.array(*CODE_COLUMNS))).alias(
        "kind", "code"
    )
    subtotals = (
        lines.withColumn("n_lines", F.lit(1)).groupBy(*CODE_COLUMNS).agg(*volume_aggs)
    )
    codes = (
        subtotals.select("*", unpivoted_codes)
        .filter("code IS NOT NULL")
        .groupBy("kind", "code")
        .agg(*volume_aggs, F.count_distinct(*SERIES_KEY).alias("n_series"))
    )
    codes = materialize(codes.withColumn("folded", folded("code")), "codes")
    variant_groups = codes.groupBy("kind", "folded").agg(
        F.min_by("code", F.struct(-F.col("n_lines"), "code")).alias("main_code"),
        F.count("*").alias("n_spellings"),
    )
    return codes.join(
        variant_groups.filter("n_spellings > 1"), ["kind", "folded"]
    ).select(
        "kind", "code", "main_code", "n_spellings", "n_lines", "n_series", "net_qty"
    )
