"""Parse dates and timezone-naive timestamps from mixed formats.

A regex detects the format, the text is rewritten in ISO order, and a cast validates the date. This
avoids an exception for every format that does not match, and never uses the session time zone.
The parsers take the name of a trimmed string column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

# Sentinel values that the source systems use for a missing date.
MISSING_DATE_MARKERS = ("", "INVALID_DATE", "None")

# Start of the 100-year window used to resolve two-digit years.
DEFAULT_FIRST_YEAR = 1969
BIRTH_FIRST_YEAR = 1930

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_YEAR = r"((?!0000)\d{4})"
_MONTH = r"(0?[1-9]|1[0-2])"
_DAY = r"(\d\d?)"
_HOUR_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]?\d"
_SECOND = r"(?::[0-5]?\d)"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _if_matches_sql(col_name: str, pattern: str, iso_sql: str) -> str:
    """Build SQL that returns ``iso_sql`` if the whole value matches ``pattern``, and null otherwise."""
    return rf"if({col_name} RLIKE r'^{pattern}\z', {iso_sql}, NULL)"


def _reorder_date_sql(col_name: str, pattern: str, replacement: str) -> str:
    return _if_matches_sql(
        col_name, pattern, f"regexp_replace({col_name}, r'^{pattern}', '{replacement}')"
    )


def parse_date(col_name: str, first_year: int = DEFAULT_FIRST_YEAR) -> Column:
    """Parse a date using the first format that matches the whole value. Invalid values become null.

    Slash dates are day-first unless that is impossible. Dash dates are month-first with a two-digit
    year, resolved in the 100-year window from ``first_year``, and day-first with a four-digit one.
    """
    full_year = f"{first_year} + pmod(TRY_CAST(substr({col_name}, -2) AS INT) - {first_year}, 100)"
    candidates = (
        _if_matches_sql(
            col_name,
            f"{_YEAR}-{_MONTH}-{_DAY}(T{_HOUR_MINUTE}{_SECOND})?",
            f"substring_index({col_name}, 'T', 1)",
        ),
        _reorder_date_sql(col_name, f"{_DAY}/{_MONTH}/{_YEAR}", "$3-$2-$1"),
        _if_matches_sql(
            col_name,
            rf"{_MONTH}-{_DAY}-\d\d",
            f"concat({full_year}, '-', substring_index({col_name}, '-', 2))",
        ),
        _reorder_date_sql(col_name, f"{_MONTH}/{_DAY}/{_YEAR}", "$3-$1-$2"),
        _reorder_date_sql(col_name, rf"{_YEAR}(\d\d)(\d\d)", "$1-$2-$3"),
        _reorder_date_sql(col_name, f"{_DAY}-{_MONTH}-{_YEAR}", "$3-$2-$1"),
    )
    return expr(f"TRY_CAST(coalesce({', '.join(candidates)}) AS DATE)")


def date_parse_status(text: Column, parsed: Column) -> Column:
    """Classify the result of parsing a date as ``ok``, ``missing`` or ``unparseable``."""
    return (
        when(parsed.isNotNull(), "ok")
        .when(text.isin(*MISSING_DATE_MARKERS), "missing")
        .otherwise("unparseable")
    )


def parse_timestamp(col_name: str) -> Column:
    """Parse a naive timestamp in ISO, day-first slash or compact format. Date-only and zoned values become null."""
    time_pattern = f"{_HOUR_MINUTE}{_SECOND}?"
    year_and_time = f"substring_index({col_name}, '/', -1)"
    day_and_month = f"substring_index({col_name}, '/', 2)"
    from_slashes = (
        f"concat(substr({year_and_time}, 1, 4), '-', substring_index({day_and_month}, '/', -1), '-', "
        f"substring_index({col_name}, '/', 1), substr({year_and_time}, 5))"
    )
    from_digits = (
        f"concat(substr({col_name}, 1, 4), '-', substr({col_name}, 5, 2), '-', substr({col_name}, 7, 2), ' ', "
        f"substr({col_name}, 9, 2), ':', substr({col_name}, 11, 2), ':', substr({col_name}, 13, 2))"
    )

    # This runs on every ledger row, so branch on the separator to evaluate only one regex.
    with_dashes = _if_matches_sql(
        col_name, f"{_YEAR}-{_MONTH}-{_DAY}[T ]{time_pattern}", col_name
    )
    with_slashes = _if_matches_sql(
        col_name, f"{_DAY}/{_MONTH}/{_YEAR} {time_pattern}", from_slashes
    )
    compact = _if_matches_sql(col_name, rf"{_YEAR}\d{{10}}", from_digits)
    iso_sql = f"if(contains({col_name}, '-'), {with_dashes}, if(contains({col_name}, '/'), {with_slashes}, {compact}))"
    return expr(f"TRY_CAST({iso_sql} AS TIMESTAMP_NTZ)")


def parse_timestamp_or_date(col_name: str) -> Column:
    """Parse a naive timestamp, falling back to midnight for date-only values."""
    return coalesce(
        parse_timestamp(col_name), parse_date(col_name).cast("timestamp_ntz")
    )


def to_seconds(col_name: str) -> Column:
    """Convert a naive timestamp column to epoch seconds, treating every day as 24 hours."""
    return expr(f"CAST({col_name} - {_EPOCH} AS BIGINT)")


def from_seconds(col_name: str) -> Column:
    """Convert epoch seconds to a naive timestamp. This is the inverse of :func:`to_seconds`."""
    return expr(f"{_EPOCH} + {col_name} * INTERVAL '1' SECOND")
