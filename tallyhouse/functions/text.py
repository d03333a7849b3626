"""String trimming and case conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    expr,
    initcap,
    lit,
    nullif,
    regexp_extract_all,
    transform,
)

# The code points with Unicode's White_Space property.
WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# The same code points as escape sequences, valid in both SQL literals and regexes.
WHITE_SPACE = "".join(rf"\u{code_point:04x}" for code_point in WHITE_SPACE_CODE_POINTS)


def trim_whitespace(col_name: str) -> Column:
    """Trim leading and trailing Unicode whitespace from a column. Null becomes an empty string.

    Nearly every value starts and ends in printable ASCII. Testing for that first is several times
    cheaper than looking both ends up in the whitespace set.
    """
    last_char = f"substr({col_name}, -1)"
    has_printable_ends = f"{col_name} >= '!' AND {col_name} <= '~' AND {last_char} >= '!' AND {last_char} <= '~'"
    return expr(
        f"coalesce(if({has_printable_ends}, {col_name}, btrim({col_name}, '{WHITE_SPACE}')), '')"
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def title_case(text: Column | str) -> Column:
    """Convert to title case, treating any non-letter, including apostrophes and hyphens, as a word boundary."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, initcap), "")


def full_name() -> Column:
    """Concatenate a customer's first and last name with a space."""
    return concat_ws(" ", "first_name", "last_name")
