"""Parse and validate raw sales lines, and audit the rows that are dropped."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CLEAN_COLUMNS, CODE_COLUMNS, RAW_COLUMNS
from shelfcast.functions.cells import (
    pushdown_barrier,
    is_blank,
    parse_code,
    parse_date,
    parse_quantity,
)

# Lines missing any of these values are dropped. The first missing column is the drop reason.
REQUIRED_VALUE_COLUMNS = ["sale_date", "item_code", "customer_code", "sales_quantity"]


def _parse_raw_columns(date_formats: Sequence[str]) -> Column:
    return pushdown_barrier(
        sale_date=parse_date("sale_date", date_formats),
        sales_qty=parse_quantity("sales_quantity"),
        stales_qty=parse_quantity("stales_quantity"),
    )


def _finalize_lines(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    return (
        parsed.fillna(0.0, "stales_qty")
        .withColumn("route_code", parse_code("route_code"))
        .withColumn("net_qty", F.expr("greatest(sales_qty - stales_qty, 0)"))
        .select(*keep, *CLEAN_COLUMNS)
    )


def clean_lines(
    raw: DataFrame, keep: Sequence[str] = (), date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the six raw columns, drop invalid lines and add `net_qty`; `keep` columns pass through.

    Missing stales default to 0 and a missing route is null. Net quantity is floored at 0 on each
    line, so a large return never cancels another line's demand. Supports batch and streaming input.
    """
    with_codes = raw.filter(~(is_blank("item_code") | is_blank("customer_code")))
    parsed = with_codes.select(*keep, *CODE_COLUMNS, _parse_raw_columns(date_formats))
    return _finalize_lines(parsed.dropna(subset=["sale_date", "sales_qty"]), keep)


def validate_lines(
    raw: DataFrame, keep: Sequence[str], date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse like `clean_lines`, but keep invalid rows with the failing column in `charged_to`."""
    missing_checks = (
        F.isnull("sale_date"),
        is_blank("item_code"),
        is_blank("customer_code"),
        F.isnull("sales_qty"),
    )
    parsed = raw.select(*keep, *CODE_COLUMNS, _parse_raw_columns(date_formats))
    flagged = parsed.withColumn(
        "charged_to", F.coalesce(*map(F.when, missing_checks, REQUIRED_VALUE_COLUMNS))
    )
    return _finalize_lines(flagged, [*keep, "charged_to"])


def clean_uploads(uploads: DataFrame) -> DataFrame:
    """Clean uploaded lines, keeping their id and upload time and adding `days_late`."""
    lines = clean_lines(uploads, keep=["line_id", "uploaded_at"])
    return lines.withColumn(
        "days_late", F.datediff(F.to_date("uploaded_at"), "sale_date")
    )


def _is_missing_or_invalid(cell: str) -> Column:
    if cell in CODE_COLUMNS:
        return is_blank(cell)
    return (parse_date(cell) if cell == "sale_date" else parse_quantity(cell)).isNull()


def add_drop_reason(raw: DataFrame) -> DataFrame:
    """Add `charged_to`: the column that makes `clean_lines` drop the row, or null if it is kept."""
    drop_reason = F.coalesce(
        *(F.when(_is_missing_or_invalid(name), name) for name in REQUIRED_VALUE_COLUMNS)
    )
    return raw.select("*", pushdown_barrier(charged_to=drop_reason))


def find_malformed_lines(raw: DataFrame) -> DataFrame:
    """Return rows with any blank or unparseable value, whether or not cleaning drops them."""
    return raw.filter(reduce(or_, map(_is_missing_or_invalid, RAW_COLUMNS)))


def dropped_lines(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_lines` drops, with the drop reason in `charged_to`."""
    return add_drop_reason(raw).dropna(subset="charged_to")


def audit_columns(raw: DataFrame) -> DataFrame:
    """Count blank values, unparseable values and dropped lines, with one row per input column."""

    def build_column_stats(cell: str) -> Column:
        n_blank = F.count_if(is_blank(cell))
        return F.struct(
            F.lit(cell).alias("column_name"),
            n_blank.alias("n_blank"),
            (F.count_if(_is_missing_or_invalid(cell)) - n_blank).alias("n_unreadable"),
            F.count_if(F.col("charged_to") == cell).alias("n_dropped"),
        )

    stats = add_drop_reason(raw).agg(
        F.array(*map(build_column_stats, RAW_COLUMNS)).alias("cells")
    )
    return stats.select(F.inline("cells"))
