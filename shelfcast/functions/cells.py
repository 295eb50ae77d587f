"""Parse raw sales fields as codes, dates or quantities.

Each parser takes the name of a string column. It returns null for invalid input and never raises,
with or without ANSI mode. The parsers run on every row of the history, so each uses a fast path
for the common format and falls back to a regex for the few remaining values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.errors import InputError

# Missing-value markers written by spreadsheets and export tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Valid year range for sale dates. Excludes sentinel dates such as 31-12-9999 and limits any
# per-month collection to 7,008 entries.
FIRST_YEAR, LAST_YEAR = 1678, 2261

# Supported date formats, each with a regex and a replacement that produces year-month-day.
DATE_FORMATS = {
    "hyphen": (r"(\d\d?)-(\d\d?)-(\d{4})", "$3-$2-$1"),
    "slash": (r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$2-$1"),
    "dot": (r"(\d\d?)\.(\d\d?)\.(\d{4})", "$3-$2-$1"),
    "short_year": (r"(\d\d?)-(\d\d?)-(\d\d)", "20$3-$2-$1"),
    "iso": (r"(\d{4})-(\d\d?)-(\d\d?)", "$1-$2-$3"),
}
_TIME_OF_DAY = r"(?: (?:[01]\d|2[0-3])(?::[0-5]\d){1,2})?"

_DAY_FIRST_DATE = r"r'\A *+([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) *+\z'"
_DECIMAL_NUMBER = (
    r"r'\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z'"
)


def is_blank(cell: str) -> Column:
    """Return true if the value is null or one of `MISSING_TOKENS`."""
    return F.expr(f"{cell} IS NULL OR {cell} IN {MISSING_TOKENS}")


def parse_code(cell: str) -> Column:
    """Return the code with case, whitespace and leading zeros preserved, or null if missing."""
    return F.expr(f"CASE WHEN {cell} NOT IN {MISSING_TOKENS} THEN {cell} END")


def _anchored_date_pattern(date_format: str) -> str:
    if date_format not in DATE_FORMATS:
        supported = ", ".join(DATE_FORMATS)
        raise InputError(
            f"Unknown date format {date_format!r}; choose from {supported}."
        )
    return rf"\A *+{DATE_FORMATS[date_format][0]}{_TIME_OF_DAY} *+\z"


def detect_date_format(cell: str, formats: Sequence[str]) -> Column:
    """Return the name of the first format in `formats` that matches the entire value."""
    return F.coalesce(
        *(
            F.when(F.col(cell).rlike(_anchored_date_pattern(name)), name)
            for name in formats
        )
    )


def parse_date(cell: str, formats: Sequence[str] = ()) -> Column:
    """Parse a date strictly, with no day/month swapping or rollover. Space padding is allowed.

    The default format is day-month-year with hyphens. If `formats` lists keys of `DATE_FORMATS`,
    any of those is accepted, optionally followed by a time of day, which is ignored.
    """

    def parse_format(name: str) -> Column:
        pattern = _anchored_date_pattern(name)
        reordered = F.regexp_replace(cell, pattern, DATE_FORMATS[name][1])
        year_in_range = reordered.between(str(FIRST_YEAR), str(LAST_YEAR + 1))
        return F.when(
            F.col(cell).rlike(pattern) & year_in_range, reordered.try_cast("date")
        )

    default_exprs = (
        [_parse_hyphenated(cell)] if not formats or "hyphen" in formats else []
    )
    return F.coalesce(*default_exprs, *map(parse_format, formats))


def _parse_hyphenated(cell: str) -> Column:
    def substr(start: int, length: int = 1) -> str:
        return f"substr(binary({cell}), {start}, {length})"

    in_year_range = f"BETWEEN binary('{FIRST_YEAR}') AND binary('{LAST_YEAR}')"
    # The cast validates every digit of the reordered text but the last, where it allows " " or "T".
    fast_path = f"""
        CASE WHEN octet_length({cell}) = 10 AND {substr(2)} BETWEEN binary('0') AND binary('9')
              AND {substr(3)} = binary('-') AND {substr(6)} = binary('-') AND {substr(7, 4)} {in_year_range}
        THEN try_cast(string(concat({substr(7, 4)}, {substr(3, 4)}, {substr(1, 2)})) AS DATE) END"""
    regex_fallback = f"""
        CASE WHEN {cell} RLIKE {_DAY_FIRST_DATE} AND binary(right(rtrim({cell}), 4)) {in_year_range}
        THEN try_cast(regexp_replace({cell}, {_DAY_FIRST_DATE}, '$3-$2-$1') AS DATE) END"""
    return F.expr(f"coalesce({fast_path}, {regex_fallback})")


def parse_quantity(cell: str) -> Column:
    """Parse a finite decimal number with optional sign, decimal point, exponent and space padding.

    The regex rejects strings that a plain cast would accept, such as `5d`, `0x1p3` or `inf`.
    """
    number = f"try_cast({cell} AS DOUBLE)"
    return F.expr(f"""
        CASE WHEN octet_length({cell}) BETWEEN 1 AND 9
              AND trim(LEADING '0123456789' FROM {cell}) = ''
             THEN double(try_cast({cell} AS INT))
             WHEN {cell} RLIKE {_DECIMAL_NUMBER} AND abs({number}) < double('inf')
             THEN {number} END""")


def is_finite(col_name: str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.expr(f"abs({col_name}) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def pushdown_barrier(**columns: Column) -> Column:
    """Project the named expressions through a generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse each value several times. It cannot push the filter below this single-row generator.
    """
    return F.stack(F.lit(1), *columns.values()).alias(*columns)
